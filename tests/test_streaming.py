"""Streaming loads over several micro-batches equal the batch load (rows made up for the tests)."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from conftest import HEADER, cop_line, write_study
from helpers import assert_same_rows, spark_rows
from swaykit.plans.study import StudyPlan
from swaykit.streaming import ingest as streams

LINE_SCHEMA = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()),
                         ("fields", pa.list_(pa.float64())), ("bad_line", pa.string())])


def write_lines_folder(folder: str, batches: list[list[tuple]]) -> None:
    """Replace the single lines file by a folder with one file per arrival."""
    os.remove(f"{folder}/plate_samples.parquet")
    os.makedirs(f"{folder}/plate_samples.parquet")
    for i, rows in enumerate(batches):
        table = pa.table({"file_name": [r[0] for r in rows], "line_no": [r[1] for r in rows],
                          "fields": [r[2] for r in rows], "bad_line": [r[3] if len(r) > 3 else None for r in rows]},
                         schema=LINE_SCHEMA)
        pq.write_table(table, f"{folder}/plate_samples.parquet/part-{i:03d}.parquet")
        os.utime(f"{folder}/plate_samples.parquet/part-{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_late_out_of_order_and_repeated_lines(spark):
    manifest = [dict(line_no=1, trial="X", subject=1, vision="Open", surface="Firm", age=30.0,
                     age_group="Young", best_t=20.0),
                dict(line_no=2, trial="Y", subject=2, vision="Closed", surface="Foam", age=70.0,
                     age_group="Old", best_t=15.0)]
    folder = write_study(tempfile.mkdtemp(prefix="swaykit-stream-"), manifest,
                         {"X.txt": HEADER, "Y.txt": HEADER}, [])
    x = {i: ("X.txt", i, cop_line(float(i), float(i * i))) for i in range(1, 7)}
    y = {i: ("Y.txt", i, cop_line(1.0, float(i))) for i in range(1, 4)}
    write_lines_folder(folder, [
        [x[4], x[5], x[6], x[1], y[1]],          # later lines first, one early line
        [x[2], x[3], x[1], y[2]],                # the gap, and a copy of line 1
        [x[3], x[6], y[3], ("Y.txt", 4, None, "bad\tline")],  # copies, and Y turns malformed
    ])
    expected = spark_rows(StudyPlan(spark, folder).stored_samples)
    work = tempfile.mkdtemp(prefix="swaykit-stream-work-")
    got = streams.streaming_ingest(spark, folder, work_dir=work)
    assert_same_rows(spark_rows(got), expected)
    assert {r["trial_id"] for r in got.collect()} == {"X"}
    metrics = {r["trial_id"]: r["path_length"] for r in
               streams.streaming_trial_metrics(spark, folder, tempfile.mkdtemp(prefix="swaykit-m-")).collect()}
    batch = {r["trial_id"]: r["path_length"] for r in StudyPlan(spark, folder).path_metrics.collect()}
    assert metrics.keys() == batch.keys() and all(abs(metrics[k] - batch[k]) < 1e-9 for k in batch)
    status = {r["trial_id"]: r["status"] for r in
              streams.streaming_ingest_status(spark, folder, tempfile.mkdtemp(prefix="swaykit-s-")).collect()}
    assert status == {"X": "ok", "Y": "malformed"}


def test_streams_take_a_study_without_sample_lines(spark):
    manifest = [dict(line_no=1, trial="A", subject=1, vision="Open", surface="Firm", age=30.0,
                     age_group="Young", best_t=20.0)]
    folder = write_study(tempfile.mkdtemp(prefix="swaykit-none-"), manifest, {"A.txt": HEADER}, [])
    for stream in (streams.streaming_ingest, streams.streaming_trial_metrics):
        assert stream(spark, folder, tempfile.mkdtemp(prefix="swaykit-w-")).count() == 0


def test_a_backlog_of_many_files_is_taken_in_few_batches(spark):
    trials = [f"T{i:02d}" for i in range(11)]
    manifest = [dict(line_no=i, trial=t, subject=i, vision="Open", surface="Firm", age=30.0) for i, t in enumerate(trials)]
    lines = [[(f"{t}.txt", i, cop_line(float(i), 0.0)) for i in range(3)] for t in trials]
    folder = write_study(tempfile.mkdtemp(prefix="swaykit-backlog-"), manifest, {f"{t}.txt": HEADER for t in trials}, [])
    write_lines_folder(folder, lines)
    work = tempfile.mkdtemp(prefix="swaykit-w-")
    got = spark_rows(streams.streaming_ingest(spark, folder, work))
    assert_same_rows(got, spark_rows(StudyPlan(spark, folder).stored_samples))
    landed = [name for name in os.listdir(f"{work}/lines") if name.startswith("batch=")]
    assert 1 < len(landed) <= streams.MOST_BATCHES
    first = streams.Landing(spark, work).lines_in(spark.createDataFrame([("T00.txt", 0)], "file_name string, blk long"))
    assert first.count() == 3
    assert {f.split("/batch=")[1][0] for f in first.inputFiles()} == {"0"}  # other batches are left alone


def test_manifest_lines_of_many_files_are_counted_in_few_batches(spark):
    folder = write_study(tempfile.mkdtemp(prefix="swaykit-manifest-"), [], {}, [])
    os.remove(f"{folder}/study_manifest.parquet")
    os.makedirs(f"{folder}/study_manifest.parquet")
    for i in range(9):
        one = write_study(tempfile.mkdtemp(prefix="swaykit-part-"), [
            dict(line_no=i, trial=f"T{i // 2}", subject=1, vision="Open", surface=("Firm", "Foam")[i % 2])], {}, [])
        os.link(f"{one}/study_manifest.parquet", f"{folder}/study_manifest.parquet/part-{i}.parquet")
    work = tempfile.mkdtemp(prefix="swaykit-w-")
    got = streams.streaming_condition_counts(spark, folder, work).collect()
    assert [tuple(r) for r in got] == [(1, "Open & Firm", 5)]
    assert len(os.listdir(f"{work}/first_lines")) <= streams.MOST_BATCHES
