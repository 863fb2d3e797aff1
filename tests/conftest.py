"""Shared fixtures: one local Spark session, the test-data folders and a study builder."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from swaykit.session import build_session, ensure_checkpoint_dir

TABLES = ("study_manifest", "recording_files", "plate_samples", "trial_design", "flagged_subjects")
HEADER = "\t".join(["Time[s]", "Fx[N]", "Fy[N]", "Fz[N]", "Mx[Nm]", "My[Nm]", "Mz[Nm]",
                    "COPx[cm]", "COPy[cm]"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", "swaykit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="swaykit-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


DESIGN = [("Open & Firm", "Open", "Firm", 3), ("Closed & Firm", "Closed", "Firm", 3),
          ("Open & Foam", "Open", "Foam", 3), ("Closed & Foam", "Closed", "Foam", 3)]


def write_study(folder: str, manifest: list[dict], files: dict[str, str | None],
                lines: list[tuple], flagged: list[int] = (), design=DESIGN) -> str:
    """Write a small study (made up for the tests) as the five Parquet tables."""
    os.makedirs(folder, exist_ok=True)
    cols = ["line_no", "trial", "subject", "vision", "surface", "age", "age_group", "best_t",
            "sex", "height_cm", "weight_kg", "recorded_at", "notes"]
    m = {c: [row.get(c) for row in manifest] for c in cols}
    schema = pa.schema([("line_no", pa.int64()), ("trial", pa.string()), ("subject", pa.int64()),
                        ("vision", pa.string()), ("surface", pa.string()), ("age", pa.float64()),
                        ("age_group", pa.string()), ("best_t", pa.float64()), ("sex", pa.string()),
                        ("height_cm", pa.float64()), ("weight_kg", pa.float64()),
                        ("recorded_at", pa.timestamp("us", tz="UTC")), ("notes", pa.string())])
    pq.write_table(pa.table(m, schema=schema), f"{folder}/study_manifest.parquet")
    import datetime
    t0 = datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc)
    names = list(files)
    pq.write_table(pa.table({
        "file_name": names, "header": [files[n] for n in names],
        "size_bytes": [100] * len(names),
        "landed_at": [t0 + datetime.timedelta(minutes=i) for i in range(len(names))]},
        schema=pa.schema([("file_name", pa.string()), ("header", pa.string()),
                          ("size_bytes", pa.int64()), ("landed_at", pa.timestamp("us", tz="UTC"))])),
        f"{folder}/recording_files.parquet")
    pq.write_table(pa.table({
        "file_name": [r[0] for r in lines], "line_no": [r[1] for r in lines],
        "fields": [r[2] for r in lines], "bad_line": [r[3] if len(r) > 3 else None for r in lines]},
        schema=pa.schema([("file_name", pa.string()), ("line_no", pa.int64()),
                          ("fields", pa.list_(pa.float64())), ("bad_line", pa.string())])),
        f"{folder}/plate_samples.parquet")
    pq.write_table(pa.table({"condition": [d[0] for d in design], "vision": [d[1] for d in design],
                             "surface": [d[2] for d in design], "repeats": [d[3] for d in design]},
                            schema=pa.schema([("condition", pa.string()), ("vision", pa.string()),
                                              ("surface", pa.string()), ("repeats", pa.int32())])),
                   f"{folder}/trial_design.parquet")
    pq.write_table(pa.table({"subject": list(flagged), "reason": ["test"] * len(flagged)},
                            schema=pa.schema([("subject", pa.int64()), ("reason", pa.string())])),
                   f"{folder}/flagged_subjects.parquet")
    return folder


def cop_line(x, y, t=0.0):
    """A full data line in the usual header order with the given COP point."""
    return [t, 0.0, 0.0, 600.0, 0.0, 0.0, 0.0, x, y]


@pytest.fixture(scope="session")
def golden_study() -> str:
    """Eight trials of four subjects; trial k's file holds (0,0) (3k,4k) (3k,4k) (0,0); T8 has no file."""
    rows = [("T1", 1, "Open", "Firm", 20.0, "Young", 28.0), ("T2", 1, "Open", "Firm", 21.0, "Young", 28.0),
            ("T3", 1, "Closed", "Foam", 20.0, "Young", 28.0), ("T4", 2, "Open", "Firm", 30.5, "Young", 26.0),
            ("T5", 3, "Open", "Firm", 65.0, "Old", 20.0), ("T6", 3, "Closed", "Foam", 65.0, "Old", 20.0),
            ("T7", 59, "Open", "Firm", 80.0, "Old", 15.0), ("T8", 59, "Closed", "Foam", 80.0, "Old", 15.0)]
    manifest = [dict(line_no=i + 1, trial=t, subject=s, vision=v, surface=f, age=a, age_group=g, best_t=b)
                for i, (t, s, v, f, a, g, b) in enumerate(rows)]
    files = {f"T{k}.txt": HEADER for k in range(1, 8)}
    lines = []
    for k in range(1, 8):
        pts = [(0, 0), (3 * k, 4 * k), (3 * k, 4 * k), (0, 0)]
        lines += [(f"T{k}.txt", i + 1, cop_line(float(x), float(y), i * 0.01)) for i, (x, y) in enumerate(pts)]
    return write_study(tempfile.mkdtemp(prefix="swaykit-golden-"), manifest, files, lines, flagged=[59])
