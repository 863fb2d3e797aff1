"""Structured Streaming versions of the load and its reports.

Sample lines (and, for the status report, file listings and manifest lines) are read
as streams. Each micro-batch is handled in ``foreachBatch``:

* progress lives in the query's checkpoint folder, so a restarted query resumes after
  the last committed batch;
* what a batch lands is written under a folder named for its batch id, so a batch
  replayed after a failure overwrites its own output instead of adding to it;
* lines land in buckets of (file, block of line numbers). Whatever a batch changes is worked
  out again from all lines landed in the blocks or files it touched, repeated lines counted once,
  so the result does not depend on the order of arrival;
* a small table tells which batches brought lines of a block, so only those are read again, and a
  batch costs what it touches however much has landed before;
* a backlog is taken in a few batches, larger ones the more files are waiting.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaykit.functions.columns import DEFAULT_DT
from swaykit.functions.columns import condition_label as condition_expr
from swaykit.operators import dims, samples, validation
from swaykit.plans.ingest import SAMPLE_COLUMNS, SAMPLE_SCHEMA, SAMPLES
from swaykit.session import materialize, shared_dir
from swaykit.sources import store
from swaykit.sources import study as sources

LINE_BUCKETS = 16
SAMPLE_BUCKETS = 64
MOST_BATCHES = 4  # in which the files of a table are taken when all of them are waiting
LINES_SCHEMA = ("file_name string, line_no long, fields array<double>, bad_line string, blk long, batch long, "
                "bucket int")
BLOCKS_SCHEMA = "file_name string, blk long, n_rows long, any_bad boolean, batch long"


def _stream_of(spark: SparkSession, folder: str, table: str, schema):
    """A file stream over one study table (each new file is new data)."""
    path = sources.table_path(folder, table)
    files_per_batch = max(1, -(-len(spark.read.schema(schema).parquet(path).inputFiles()) // MOST_BATCHES))
    # A glob that matches the table path itself, whether it is one file or a folder.
    pattern = path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(pattern))


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def line_bucket() -> Column:
    return F.pmod(F.xxhash64("file_name", "blk"), F.lit(LINE_BUCKETS)).cast("int")


class Landing:
    """What has landed so far: data lines, line statistics and file listings, by batch id."""

    def __init__(self, spark: SparkSession, work_dir: str, block_bits: int = samples.DEFAULT_BLOCK_BITS):
        self.spark = spark
        self.work_dir = work_dir
        self.block_bits = block_bits

    def read(self, name: str, schema) -> DataFrame:
        path = os.path.join(self.work_dir, name)
        if not store.list_names(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def write(self, name: str, df: DataFrame, batch_id: int, *partitions: str) -> None:
        df.write.mode("overwrite").partitionBy(*partitions).parquet(
            os.path.join(self.work_dir, name, f"batch={batch_id}"))

    def land_blocks(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record how many lines of each block a batch brings and whether any is bad; returns these blocks."""
        self.write("blocks", samples.block_line_stats(batch, self.block_bits), batch_id)
        return self.read("blocks", BLOCKS_SCHEMA).where(F.col("batch") == batch_id).select("file_name", "blk")

    def land_lines(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record a batch of lines; returns the blocks it touched."""
        lines = batch.select("file_name", "line_no", "fields", "bad_line",
                             F.shiftright("line_no", self.block_bits).cast("long").alias("blk"))
        self.write("lines", lines.withColumn("bucket", line_bucket()), batch_id, "bucket")
        return self.land_blocks(batch, batch_id)

    def lines_in(self, blocks: DataFrame) -> DataFrame:
        """All lines landed in the given blocks, from the batches and buckets that hold them."""
        held = self.read("blocks", BLOCKS_SCHEMA).join(blocks, ["file_name", "blk"], "left_semi")
        places = held.select("batch", line_bucket().alias("bucket")).distinct().collect()  # LINE_BUCKETS a batch at most
        root = os.path.join(self.work_dir, "lines")
        paths = [os.path.join(root, f"batch={p.batch}", f"bucket={p.bucket}") for p in places]
        if not paths:
            return self.spark.createDataFrame([], LINES_SCHEMA).drop("bucket", "batch")
        landed = self.spark.read.schema(LINES_SCHEMA).option("basePath", root).parquet(*paths)
        return landed.join(blocks, ["file_name", "blk"], "left_semi").drop("bucket", "batch")

    def blocks_of(self, files: DataFrame) -> DataFrame:
        """All blocks with lines of the given files."""
        return self.read("blocks", BLOCKS_SCHEMA).join(files, "file_name", "left_semi").select(
            "file_name", "blk").distinct()

    def stats(self) -> DataFrame:
        """Per file: total rows landed and whether any line failed to parse."""
        return samples.file_line_stats(blocks=self.read("blocks", BLOCKS_SCHEMA))

    def files(self) -> DataFrame:
        return self.read("files", sources.FILES_SCHEMA).dropDuplicates(["file_name"])


def streaming_ingest(spark: SparkSession, folder: str, work_dir: str | None = None,
                     block_bits: int = samples.DEFAULT_BLOCK_BITS) -> DataFrame:
    """Load sample lines as they land into a sample store; return the current samples.

    The manifest and file listing are read whole; ``plate_samples`` is a stream. A late line
    may shift the index of every later sample, so each batch replaces the trials it touched whole.
    """
    work_dir = work_dir or shared_dir(spark, "stream-ingest")
    manifest = dims.manifest_scan(sources.read_manifest(spark, folder))
    files = sources.read_files(spark, folder)
    landing = Landing(spark, work_dir, block_bits)
    target = store.Store(spark, os.path.join(work_dir, "store"))
    if not target.versions():
        none = spark.createDataFrame([], SAMPLE_SCHEMA)
        target.commit({SAMPLES: target.write_buckets(SAMPLES, none, "trial_id", "sample_idx", SAMPLE_BUCKETS)})

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched_files = landing.land_lines(batch, batch_id).select("file_name").distinct()
        touched = materialize(samples.trials_of_files(manifest, touched_files), "touched-trials")
        layout = samples.loadable_files(manifest, files, None, landing.stats()).join(touched, "trial_id", "left_semi")
        blocks = materialize(landing.blocks_of(touched_files), "touched-blocks")
        fresh = samples.trial_samples(landing.lines_in(blocks), materialize(layout, "touched-layout"),
                                      channels=samples.ALL_CHANNELS, block_bits=block_bits, blocks=blocks)
        target.commit({SAMPLES: target.replace_keys(SAMPLES, fresh.select(*SAMPLE_COLUMNS), touched, "sample_idx")})

    stream = _stream_of(spark, folder, sources.LINES, sources.LINES_SCHEMA)
    _run(stream.writeStream.foreachBatch(handle), os.path.join(work_dir, "checkpoint"))
    return target.read(SAMPLES)


def streaming_trial_metrics(spark: SparkSession, folder: str, work_dir: str | None = None,
                            block_bits: int = samples.DEFAULT_BLOCK_BITS, dt: float = DEFAULT_DT) -> DataFrame:
    """Trial path length and average speed, kept current while sample lines stream in.

    What is kept is a segment for each block of a file: its length, line count, and first and
    last point. A batch works out anew the segments of the blocks it touched, and reads no others.
    """
    work_dir = work_dir or shared_dir(spark, "stream-metrics")
    manifest = dims.manifest_scan(sources.read_manifest(spark, folder))
    files = sources.read_files(spark, folder)
    landing = Landing(spark, work_dir, block_bits)
    layout = materialize(samples.channel_layout(samples.file_status(manifest, files, None, landing.stats())), "layout")

    def handle(batch: DataFrame, batch_id: int) -> None:
        blocks = landing.land_lines(batch, batch_id)
        landing.write("segments", samples.path_segments(landing.lines_in(blocks), layout, blocks, block_bits), batch_id)

    stream = _stream_of(spark, folder, sources.LINES, sources.LINES_SCHEMA)
    _run(stream.writeStream.foreachBatch(handle), os.path.join(work_dir, "checkpoint"))
    return trial_metrics_now(spark, folder, work_dir, dt)


def trial_metrics_now(spark: SparkSession, folder: str, work_dir: str, dt: float = DEFAULT_DT) -> DataFrame:
    """The path metrics of every trial that loads, from the segments kept so far."""
    manifest = dims.manifest_scan(sources.read_manifest(spark, folder))
    landing = Landing(spark, work_dir)
    loaded = samples.loadable_files(manifest, sources.read_files(spark, folder), None, landing.stats())
    point = "struct<cop_x: double, cop_y: double>"
    kept = landing.read("segments", f"file_name string, blk long, trial_id string, inner_length double, n_lines long, "
                                    f"first_point {point}, last_point {point}, batch long")
    columns = ["trial_id", "inner_length", "n_lines", "first_point", "last_point"]
    newest = kept.groupBy("file_name", "blk").agg(F.max_by(F.struct(*columns), "batch").alias("_s")).select(
        "file_name", "blk", "_s.*")
    return samples.join_segments(newest.join(loaded.select("file_name"), "file_name", "left_semi"), dt)


def streaming_ingest_status(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Load status of every manifest line, kept current while files and sample lines stream in.

    Every batch of either stream updates the status of the trials it touches in one table, as a
    new version of the store in ``work_dir``/store. Nothing has landed in its first version.
    """
    work_dir = work_dir or shared_dir(spark, "stream-status")
    manifest = dims.manifest_scan(sources.read_manifest(spark, folder))
    landing = Landing(spark, work_dir)
    target = store.Store(spark, os.path.join(work_dir, "store"))
    if not target.versions():
        status = samples.ingest_status(manifest, landing.files(), None, landing.stats())
        target.commit({"status": target.write_buckets("status", status, "trial_id", "row_ord",
                                                      store.buckets_for(manifest.count()))})

    def update(names: DataFrame) -> None:
        touched = materialize(samples.trials_of_files(manifest, names), "touched-trials")
        lines = manifest.join(touched, "trial_id", "left_semi")
        status = samples.ingest_status(lines, landing.files(), None, landing.stats())
        target.commit({"status": target.replace_keys("status", status, touched, "row_ord")})

    def files_landed(batch: DataFrame, batch_id: int) -> None:
        landing.write("files", batch, batch_id)
        update(batch.select("file_name"))

    def lines_landed(batch: DataFrame, batch_id: int) -> None:
        update(landing.land_blocks(batch, batch_id).select("file_name").distinct())

    file_stream = _stream_of(spark, folder, sources.FILES, sources.FILES_SCHEMA)
    line_stream = _stream_of(spark, folder, sources.LINES, sources.LINES_SCHEMA)
    _run(file_stream.writeStream.foreachBatch(files_landed), os.path.join(work_dir, "checkpoint_files"))
    _run(line_stream.writeStream.foreachBatch(lines_landed), os.path.join(work_dir, "checkpoint_lines"))
    return target.read("status")


def streaming_condition_counts(spark: SparkSession, folder: str, work_dir: str | None = None) -> DataFrame:
    """Trials per subject and condition while manifest lines stream in.

    A streaming aggregation keeps, per trial id, its line with the smallest line number
    seen so far (state in the checkpoint); each batch writes the updated trials, and
    the counts are taken over the newest row of every trial.
    """
    work_dir = work_dir or shared_dir(spark, "stream-conditions")
    out_dir = os.path.join(work_dir, "first_lines")
    manifest = dims.manifest_scan(_stream_of(spark, folder, sources.MANIFEST, sources.MANIFEST_SCHEMA))
    first = manifest.groupBy("trial_id").agg(
        F.min_by(F.struct("row_ord", "subject_id", "vision", "surface"), "row_ord").alias("_f"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        (batch.select("trial_id", "_f.*").write.mode("overwrite")
         .parquet(os.path.join(out_dir, f"batch={batch_id}")))

    _run(first.writeStream.outputMode("update").foreachBatch(keep), os.path.join(work_dir, "checkpoint"))
    if not store.list_names(spark, out_dir):
        return spark.createDataFrame([], "subject_id long, condition string, n_trials long")
    rows = spark.read.parquet(out_dir)
    trials = (rows.groupBy("trial_id").agg(F.min_by(F.struct("subject_id", "vision", "surface"), "row_ord")
                                           .alias("_t"))
              .select("trial_id", "_t.subject_id",
                      condition_expr("_t.vision", "_t.surface").alias("condition")))
    return validation.condition_counts(trials)
