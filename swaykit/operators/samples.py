"""From landed data lines to per-trial sample series with centre-of-pressure steps.

Load rules for one manifest line (first that applies):

* ``duplicate``    an earlier manifest line has the same trial id;
* ``missing_file`` no file ``<trial>.txt`` is listed;
* ``bad_header``   the header lacks the exact column ``COPx[cm]`` or ``COPy[cm]``;
* ``empty``        the file has no data lines;
* ``malformed``    a data line did not parse as numbers;
* ``ok``           otherwise.

A failure only marks its trial; the rest of the load goes on.

Scale: sample lines are by far the largest input and one recording may hold a large
share of them. Lines are therefore never grouped by file alone. They are hash
partitioned once by ``(file_name, block)``, where a block is a fixed range of
``2**block_bits`` line numbers. Duplicate removal, channel extraction and the
previous-sample window all run inside that one partitioning. A small per-block
summary (line count and last coordinates) carries the running sample index and the
previous point across block boundaries, so no task ever holds more than one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaykit.functions.columns import (CHANNELS, COP_X_HEADER, COP_Y_HEADER, field_at,
                                       header_fields, header_position)

# Line numbers per block: 2**17 lines, a few MB of samples per task.
DEFAULT_BLOCK_BITS = 17

COP_CHANNELS = ("cop_x", "cop_y")
ALL_CHANNELS = tuple(name for name, _ in CHANNELS)

STATUS_OK = "ok"


def block_line_stats(lines: DataFrame, block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """Per file and block of line numbers: rows landed and whether any line failed to parse.

    One grouped aggregate (pre-aggregated per input partition) that serves both the load
    status (summed per file) and the list of blocks to build samples for.
    """
    return lines.groupBy("file_name", F.shiftright("line_no", block_bits).alias("blk")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.col("bad_line").isNotNull()).alias("any_bad"))


def file_line_stats(lines: DataFrame | None = None, blocks: DataFrame | None = None) -> DataFrame:
    """Per file: number of rows and whether any line failed to parse."""
    blocks = blocks if blocks is not None else block_line_stats(lines)
    return blocks.groupBy("file_name").agg(F.sum("n_rows").alias("n_rows"),
                                           F.max("any_bad").alias("any_bad"))


def trials_of_files(manifest: DataFrame, files: DataFrame) -> DataFrame:
    """Ids of the manifest's trials whose file is named in ``files``."""
    return manifest.select("trial_id").distinct().join(
        files, F.concat("trial_id", F.lit(".txt")) == F.col("file_name"), "left_semi")


def file_status(manifest: DataFrame, files: DataFrame, lines: DataFrame | None,
                stats: DataFrame | None = None) -> DataFrame:
    """Load status of each trial id's file: one row per distinct manifest trial id.

    Per-file line statistics come from ``lines`` or, when given, from ``stats``
    (file_name, n_rows, any_bad), as kept by a streaming load.
    Columns: trial_id, file_name, status (never 'duplicate'), header.
    """
    trial_ids = manifest.select("trial_id").distinct()
    listed = files.select("file_name", "header",
                          (F.array_contains(header_fields("header"), COP_X_HEADER)
                           & F.array_contains(header_fields("header"), COP_Y_HEADER)).alias("_good"))
    stats = stats if stats is not None else file_line_stats(lines)
    joined = (trial_ids.withColumn("file_name", F.concat("trial_id", F.lit(".txt")))
              .join(listed.withColumn("_listed", F.lit(True)), "file_name", "left")
              .join(stats, "file_name", "left"))
    status = (F.when(F.col("_listed").isNull(), "missing_file")
              .when(~F.coalesce(F.col("_good"), F.lit(False)), "bad_header")
              .when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, "empty")
              .when(F.col("any_bad"), "malformed")
              .otherwise(STATUS_OK))
    return joined.select("trial_id", "file_name", status.alias("status"), "header")


def ingest_status(manifest: DataFrame, files: DataFrame, lines: DataFrame | None,
                  stats: DataFrame | None = None) -> DataFrame:
    """Status of every manifest line: repeated trial ids are 'duplicate', others their file's."""
    first = manifest.groupBy("trial_id").agg(F.min("row_ord").alias("_first_ord"))
    per_trial = file_status(manifest, files, lines, stats).select("trial_id", "status")
    return (manifest.select("row_ord", "trial_id")
            .join(first, "trial_id")
            .join(per_trial, "trial_id")
            .select("row_ord", "trial_id",
                    F.when(F.col("row_ord") > F.col("_first_ord"), "duplicate")
                    .otherwise(F.col("status")).alias("status")))


def loadable_files(manifest: DataFrame, files: DataFrame, lines: DataFrame | None,
                   stats: DataFrame | None = None) -> DataFrame:
    """Files of trials whose load status is 'ok', with the 1-based position of each channel."""
    return channel_layout(file_status(manifest, files, lines, stats).where(F.col("status") == STATUS_OK))


def channel_layout(files: DataFrame) -> DataFrame:
    """The 1-based position of each channel in the given trial files (0: the header lacks it)."""
    return files.select("file_name", "trial_id", "header", *[header_position("header", header).alias(f"_pos_{name}")
                                                   for name, header in CHANNELS])


def _step(value, previous):
    """Per-axis difference: 0 without a previous sample or where either value is NULL, else NaN for a NaN."""
    return F.coalesce(value - previous, F.lit(0.0))


def trial_samples(lines: DataFrame, layout: DataFrame,
                  channels: Sequence[str] = COP_CHANNELS,
                  block_bits: int = DEFAULT_BLOCK_BITS,
                  carry: Sequence[str] = (),
                  blocks: DataFrame | None = None,
                  derived: dict[str, Column] | None = None) -> DataFrame:
    """Sample series of every loadable trial with its COP step distance.

    ``lines`` are raw data lines (file_name, line_no, fields); ``layout`` is
    :func:`loadable_files`. Repeated copies of a line count once. Returns
    trial_id, sample_idx (0-based rank of line_no in the trial), the requested
    channels, any ``carry`` columns of ``layout`` (per-trial labels, say, attached at
    block level so the sample rows need no join of their own), any ``derived`` columns (worked out
    from ``fields`` and the columns of ``layout``) and cop_distance, the
    Euclidean distance from the previous sample:
    per axis the difference is 0 when there is no previous sample or either value is
    NULL, and otherwise NaN propagates.
    """
    channels = list(dict.fromkeys(list(channels) + list(COP_CHANNELS)))
    derived = derived or {}
    keyed = lines.select("file_name", "line_no", "fields",
                         F.shiftright("line_no", block_bits).alias("blk"))

    # Only blocks of loadable files go on; this join is on small tables. ``blocks``
    # (from block_line_stats with the same block_bits) saves a pass over the lines.
    if blocks is None:
        blocks = keyed.select("file_name", "blk").distinct()
    block_layout = blocks.select("file_name", "blk").join(layout, "file_name")

    # The one shuffle of the sample lines: by (file, block).
    distinct_lines = (keyed.repartition("file_name", "blk")
                      .dropDuplicates(["file_name", "blk", "line_no"]))
    rows = distinct_lines.join(block_layout, ["file_name", "blk"]).select(
        "file_name", "blk", "line_no", "trial_id", *carry,
        *[field_at("fields", F.col(f"_pos_{name}")).alias(name) for name in channels],
        *[value.alias(name) for name, value in derived.items()])

    in_block = Window.partitionBy("file_name", "blk").orderBy("line_no")
    rows = (rows.withColumn("_rn", F.row_number().over(in_block))
            .withColumn("_px", F.lag("cop_x").over(in_block))
            .withColumn("_py", F.lag("cop_y").over(in_block)))

    # Per block: line count and last point; then running offsets over a file's blocks.
    summary = rows.groupBy("file_name", "blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct("cop_x", "cop_y"), "line_no").alias("_last"))
    across = Window.partitionBy("file_name").orderBy("blk")
    offsets = summary.select(
        "file_name", "blk",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_start"),
        F.lag("_last").over(across).alias("_prev"))

    joined = rows.join(offsets, ["file_name", "blk"])
    first_in_block = F.col("_rn") == 1
    prev_x = F.when(first_in_block, F.col("_prev.cop_x")).otherwise(F.col("_px"))
    prev_y = F.when(first_in_block, F.col("_prev.cop_y")).otherwise(F.col("_py"))
    dx = _step(F.col("cop_x"), prev_x)
    dy = _step(F.col("cop_y"), prev_y)
    return joined.select(
        "trial_id",
        (F.col("_start") + F.col("_rn") - 1).cast("long").alias("sample_idx"),
        *carry, *channels, *derived,
        F.sqrt(dx * dx + dy * dy).alias("cop_distance"))


def path_metrics_from_lines(lines: DataFrame, layout: DataFrame, blocks: DataFrame | None = None,
                            block_bits: int = DEFAULT_BLOCK_BITS, dt: float = 0.01) -> DataFrame:
    """Path length and average speed per trial straight from the data lines.

    The same numbers as :func:`trial_path_metrics` over :func:`trial_samples`, but only
    block-level partials leave the line partitions, so the rows are read once and never
    joined back.
    """
    return join_segments(path_segments(lines, layout, blocks, block_bits), dt)


def path_segments(lines: DataFrame, layout: DataFrame, blocks: DataFrame | None = None,
                  block_bits: int = DEFAULT_BLOCK_BITS) -> DataFrame:
    """The stretch of path inside each block of a file: length, line count, first and last point."""
    keyed = lines.select("file_name", "line_no", "fields",
                         F.shiftright("line_no", block_bits).alias("blk"))
    if blocks is None:
        blocks = keyed.select("file_name", "blk").distinct()
    block_layout = blocks.select("file_name", "blk").join(layout, "file_name")
    distinct_lines = (keyed.repartition("file_name", "blk")
                      .dropDuplicates(["file_name", "blk", "line_no"]))
    rows = distinct_lines.join(block_layout, ["file_name", "blk"]).select(
        "file_name", "blk", "line_no", "trial_id",
        field_at("fields", F.col("_pos_cop_x")).alias("cop_x"),
        field_at("fields", F.col("_pos_cop_y")).alias("cop_y"))
    in_block = Window.partitionBy("file_name", "blk").orderBy("line_no")
    dx = _step(F.col("cop_x"), F.lag("cop_x").over(in_block))
    dy = _step(F.col("cop_y"), F.lag("cop_y").over(in_block))
    stepped = rows.withColumn("_rn", F.row_number().over(in_block)).withColumn(
        "_d", F.sqrt(dx * dx + dy * dy))
    return stepped.groupBy("file_name", "blk", "trial_id").agg(
        F.sum(F.when(F.col("_rn") > 1, F.col("_d")).otherwise(0.0)).alias("inner_length"),
        F.count(F.lit(1)).alias("n_lines"),
        F.min_by(F.struct("cop_x", "cop_y"), "line_no").alias("first_point"),
        F.max_by(F.struct("cop_x", "cop_y"), "line_no").alias("last_point"))


def join_segments(segments: DataFrame, dt: float = 0.01) -> DataFrame:
    """Path length and average speed per trial from its segments and the steps between them."""
    prev = F.lag("last_point").over(Window.partitionBy("file_name").orderBy("blk"))
    bx = _step(F.col("first_point.cop_x"), prev["cop_x"])
    by = _step(F.col("first_point.cop_y"), prev["cop_y"])
    agg = segments.withColumn("_entry", F.sqrt(bx * bx + by * by)).groupBy("trial_id").agg(
        F.sum(F.col("inner_length") + F.col("_entry")).alias("path_length"),
        F.sum("n_lines").alias("_n"))
    return agg.select("trial_id", "path_length",
                      (F.col("path_length") / (F.col("_n") * F.lit(dt))).alias("avg_speed"))


def trial_path_metrics(samples: DataFrame, dt: float = 0.01) -> DataFrame:
    """Path length (sum of steps, cm) and average speed (path / (n * dt), cm/s) per trial.

    The mean includes the first sample's zero step. A NaN step makes both NaN.
    """
    agg = samples.groupBy("trial_id").agg(F.sum("cop_distance").alias("path_length"),
                                          F.count(F.lit(1)).alias("_n"))
    return agg.select("trial_id", "path_length",
                      (F.col("path_length") / (F.col("_n") * F.lit(dt))).alias("avg_speed"))


def trial_cop_ranges(samples: DataFrame) -> DataFrame:
    """Per trial: sample count, range and mean of the COP on each axis (cm).

    cop_x is anterior-posterior and cop_y medio-lateral. NULL coordinates are skipped;
    a NaN coordinate makes that axis's range and mean NaN. Grouped aggregates combined
    map-side, so a long recording costs one partial row per task.
    """
    return samples.groupBy("trial_id").agg(
        F.count(F.lit(1)).alias("n_samples"),
        (F.max("cop_x") - F.min("cop_x")).alias("ap_range"),
        (F.max("cop_y") - F.min("cop_y")).alias("ml_range"),
        F.avg("cop_x").alias("mean_cop_x"),
        F.avg("cop_y").alias("mean_cop_y"))


def trial_sway_area(samples: DataFrame, share: float = 0.95) -> DataFrame:
    """Area (cm^2) of the ellipse that holds ``share`` of a trial's normally distributed COP points.

    Samples with a NULL coordinate are skipped. The area is NULL below three samples, NaN
    with a NaN coordinate, and 0 for points on one line.
    """
    both = F.col("cop_x").isNotNull() & F.col("cop_y").isNotNull()
    x, y = F.when(both, F.col("cop_x")), F.when(both, F.col("cop_y"))
    spread = F.col("_sxx") * F.col("_syy")
    det = spread - F.col("_sxy") * F.col("_sxy")
    area = F.when(det <= 1e-12 * spread, 0.0).otherwise(  # a line, up to rounding
        math.pi * -2 * math.log(1 - share) * F.sqrt(det))
    return samples.groupBy("trial_id").agg(
        F.count(x).alias("_n"), F.var_samp(x).alias("_sxx"), F.var_samp(y).alias("_syy"),
        F.covar_samp(x, y).alias("_sxy"),
        F.coalesce(F.max(F.isnan(x) | F.isnan(y)), F.lit(False)).alias("_nan")).select(
        "trial_id", F.when(F.col("_n") < 3, None).when(F.col("_nan"), float("nan")).otherwise(area)
        .alias("sway_area"))


# ---------------------------------------------------------------------------------
# DuckDB SQL stating the same result over the raw tables, used by the tests to cross-check the
# operators. chr(9) is the tab that separates header fields.

INGEST_STATUS_SQL = """
WITH m AS (
  SELECT line_no, trial, min(line_no) OVER (PARTITION BY trial) AS first_no FROM study_manifest
), f AS (
  SELECT file_name,
         coalesce(list_contains(string_split(header, chr(9)), 'COPx[cm]')
                  AND list_contains(string_split(header, chr(9)), 'COPy[cm]'), false) AS good
  FROM recording_files
), s AS (
  SELECT file_name, count(*) AS n, count(bad_line) AS n_bad FROM plate_samples GROUP BY file_name
)
SELECT m.line_no AS row_ord, m.trial AS trial_id,
       CASE WHEN m.line_no > m.first_no THEN 'duplicate'
            WHEN f.file_name IS NULL THEN 'missing_file'
            WHEN NOT f.good THEN 'bad_header'
            WHEN s.n IS NULL THEN 'empty'
            WHEN s.n_bad > 0 THEN 'malformed'
            ELSE 'ok' END AS status
FROM m
LEFT JOIN f ON f.file_name = m.trial || '.txt'
LEFT JOIN s ON s.file_name = m.trial || '.txt'
"""

# All channels of every distinct line of every ok trial, with the step distance.
STORED_SAMPLES_SQL = f"""
WITH status AS ({INGEST_STATUS_SQL}),
ok AS (
  SELECT st.trial_id, f.file_name, string_split(f.header, chr(9)) AS cols
  FROM status st JOIN recording_files f ON f.file_name = st.trial_id || '.txt'
  WHERE st.status = 'ok'
),
d AS (
  SELECT file_name, line_no, first(fields) AS fields
  FROM plate_samples GROUP BY file_name, line_no
),
v AS (
  SELECT ok.trial_id, d.line_no,
         d.fields[list_position(ok.cols, 'Time[s]')] AS time_s,
         d.fields[list_position(ok.cols, 'Fx[N]')] AS fx,
         d.fields[list_position(ok.cols, 'Fy[N]')] AS fy,
         d.fields[list_position(ok.cols, 'Fz[N]')] AS fz,
         d.fields[list_position(ok.cols, 'Mx[Nm]')] AS mx,
         d.fields[list_position(ok.cols, 'My[Nm]')] AS my,
         d.fields[list_position(ok.cols, 'Mz[Nm]')] AS mz,
         d.fields[list_position(ok.cols, 'COPx[cm]')] AS cop_x,
         d.fields[list_position(ok.cols, 'COPy[cm]')] AS cop_y
  FROM d JOIN ok ON d.file_name = ok.file_name
),
w AS (
  SELECT *,
         row_number() OVER (PARTITION BY trial_id ORDER BY line_no) - 1 AS sample_idx,
         coalesce(cop_x - lag(cop_x) OVER (PARTITION BY trial_id ORDER BY line_no), 0) AS dx,
         coalesce(cop_y - lag(cop_y) OVER (PARTITION BY trial_id ORDER BY line_no), 0) AS dy
  FROM v
)
SELECT trial_id, CAST(sample_idx AS BIGINT) AS sample_idx, time_s, fx, fy, fz, mx, my, mz,
       cop_x, cop_y, sqrt(dx * dx + dy * dy) AS cop_distance
FROM w
"""

TRIAL_SAMPLES_SCAN_SQL = f"SELECT trial_id, sample_idx, cop_x, cop_y FROM ({STORED_SAMPLES_SQL})"

COP_STEP_DISTANCE_SQL = (
    f"SELECT trial_id, sample_idx, cop_x, cop_y, cop_distance FROM ({STORED_SAMPLES_SQL})")

STORE_READ_TRIAL_SQL = f"SELECT * FROM ({STORED_SAMPLES_SQL}) WHERE trial_id = 'T0000000000'"

TRIAL_PATH_METRICS_SQL = f"""
SELECT trial_id, sum(cop_distance) AS path_length,
       sum(cop_distance) / (count(*) * 0.01) AS avg_speed
FROM ({STORED_SAMPLES_SQL})
GROUP BY trial_id
"""

TRIAL_COP_RANGES_SQL = f"""
SELECT trial_id, count(*) AS n_samples, max(cop_x) - min(cop_x) AS ap_range,
       max(cop_y) - min(cop_y) AS ml_range, avg(cop_x) AS mean_cop_x, avg(cop_y) AS mean_cop_y
FROM ({STORED_SAMPLES_SQL})
GROUP BY trial_id
"""

TRIAL_SWAY_AREA_SQL = f"""
WITH p AS (
  SELECT trial_id, cop_x AS x, cop_y AS y,
         cop_x IS NOT NULL AND cop_y IS NOT NULL AS used,
         used AND NOT isnan(cop_x) AND NOT isnan(cop_y) AS sound
  FROM ({STORED_SAMPLES_SQL})
), a AS (
  SELECT trial_id, count(*) FILTER (used) AS n, count(*) FILTER (sound) AS n_sound,
         var_samp(x) FILTER (sound) * var_samp(y) FILTER (sound) AS spread,
         spread - covar_samp(y, x) FILTER (sound) ** 2 AS det
  FROM p GROUP BY trial_id
)
SELECT trial_id, CASE WHEN n < 3 THEN NULL
                      WHEN n_sound < n THEN CAST('NaN' AS DOUBLE)
                      WHEN det <= 1e-12 * spread THEN 0
                      ELSE pi() * -2 * ln(0.05) * sqrt(det) END AS sway_area
FROM a
"""
