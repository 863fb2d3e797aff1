"""The store: versions that switch whole, single buckets, and files that are delivered again."""

from __future__ import annotations

import datetime
import math
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from conftest import HEADER, cop_line, duck_for, write_study
from helpers import assert_same_rows, duck_rows, spark_rows
from swaykit.operators import deliveries, samples
from swaykit.plans import jobs
from swaykit.plans.study import StudyPlan
from swaykit.sources import study as sources

NOON = datetime.datetime(2025, 3, 1, 12, tzinfo=datetime.timezone.utc)


def write_redelivered(folder: str, files: list[tuple], lines: list[tuple]) -> None:
    """``files``: (delivery_id, file_name, header, landed_at); ``lines``: (delivery_id, line_no, fields, bad_line)."""
    pq.write_table(pa.table({
        "delivery_id": [f[0] for f in files], "file_name": [f[1] for f in files], "header": [f[2] for f in files],
        "size_bytes": [1] * len(files), "landed_at": [f[3] for f in files]},
        schema=pa.schema([("delivery_id", pa.int64()), ("file_name", pa.string()), ("header", pa.string()),
                          ("size_bytes", pa.int64()), ("landed_at", pa.timestamp("us", tz="UTC"))])),
        f"{folder}/redelivered_files.parquet")
    pq.write_table(pa.table({
        "delivery_id": [r[0] for r in lines], "line_no": [r[1] for r in lines], "fields": [r[2] for r in lines],
        "bad_line": [r[3] for r in lines]},
        schema=pa.schema([("delivery_id", pa.int64()), ("line_no", pa.int64()), ("fields", pa.list_(pa.float64())),
                          ("bad_line", pa.string())])),
        f"{folder}/redelivered_samples.parquet")


@pytest.fixture(scope="module")
def redelivered() -> str:
    """Seven trials, five of them with further deliveries; each file first holds (0, 0), (3, 4)."""
    names = ["same", "longer", "bad", "tie", "late", "first", "alone"]
    manifest = [dict(line_no=i, trial=t, subject=i, vision="Open", surface="Firm", age=30.0, age_group="Young")
                for i, t in enumerate(names, 1)]
    first = [(f"{t}.txt", i, cop_line(3.0 * i, 4.0 * i)) for t in names if t != "first" for i in range(2)]
    folder = write_study(tempfile.mkdtemp(prefix="swaykit-again-"), manifest,
                         {f"{t}.txt": HEADER for t in names if t != "first"}, first)
    before = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    tie = pq.read_table(f"{folder}/recording_files.parquet").to_pylist()[3]
    assert tie["file_name"] == "tie.txt"
    files = [(1, "same.txt", HEADER, NOON), (2, "longer.txt", HEADER, NOON), (9, "longer.txt", HEADER, before),
             (3, "bad.txt", HEADER, NOON), (4, "tie.txt", HEADER, tie["landed_at"]), (5, "tie.txt", HEADER, tie["landed_at"]),
             (6, "late.txt", HEADER, before), (7, "first.txt", HEADER, NOON), (8, "nobody.txt", HEADER, NOON)]
    length = {1: 2, 2: 3, 9: 5, 3: 2, 4: 4, 5: 1, 6: 4, 7: 2, 8: 2}
    lines = [(d, i, cop_line(3.0 * i, 4.0 * i), None) for d, n in length.items() for i in range(n)]
    write_redelivered(folder, files, lines + [(3, 7, None, "no number"), (2, 0, cop_line(0.0, 0.0), None)])
    return folder


def counted_study(spark, folder: str) -> StudyPlan:
    """The study when the folder holds just the deliveries that count."""
    every = deliveries.all_deliveries(sources.read_files(spark, folder), sources.read_redelivered_files(spark, folder))
    files = deliveries.that_count(every)
    lines = deliveries.lines_of(files, sources.read_lines(spark, folder), sources.read_redelivered_lines(spark, folder))
    return StudyPlan(spark, folder, files=files, lines=lines)


def test_which_delivery_counts(spark, redelivered):
    rows = jobs.redelivery_impact(spark, redelivered).collect()
    found = {r.trial_id: (r.n_deliveries, r.status_before, r.status_after, r.path_length_before, r.path_length_after)
             for r in rows}
    assert found == {"same": (1, "ok", "ok", 5, 5), "longer": (2, "ok", "ok", 5, 10), "bad": (1, "ok", "malformed", 5, None),
                     "tie": (2, "ok", "ok", 5, 0), "late": (1, "ok", "ok", 5, 5), "first": (1, "missing_file", "ok", None, 5)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_samples_equal_a_load_of_what_counts(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    expected = counted_study(spark, folder).stored_samples.select(*jobs.SAMPLE_COLUMNS)
    assert_same_rows(spark_rows(jobs.merge_redelivered_files(spark, folder)), spark_rows(expected))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_trial_from_the_store(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    columns, expected = duck_rows(duck_for(folder), samples.STORE_READ_TRIAL_SQL)
    found = jobs.store_read_trial_from_store(spark, folder)
    assert found.columns == columns
    assert_same_rows(spark_rows(found), expected)
