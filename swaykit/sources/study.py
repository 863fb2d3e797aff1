"""Readers for the tables of a postural-sway study.

A study folder holds five Parquet tables:

* ``study_manifest``   one row per manifest line: trial, subject, trial factors and the
                       subject's attributes repeated on every line;
* ``recording_files``  one row per file in the study folder, with its header line;
* ``plate_samples``    one row per data line of a file, values in header order;
* ``trial_design``     trials expected per subject in each condition;
* ``flagged_subjects`` subjects the study team flagged as incomplete.

Two more hold files that were delivered again, where there are any:

* ``redelivered_files``    one row per further delivery of a file, as in ``recording_files``;
* ``redelivered_samples``  the data lines of those deliveries.

Every table is read with a declared schema, so a file that lacks a required column
fails at once with a clear message instead of deep inside a query, and extra columns
are never inferred. Renaming to the analysis names happens in the operators.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = "study_manifest"
FILES = "recording_files"
LINES = "plate_samples"
DESIGN = "trial_design"
FLAGGED = "flagged_subjects"
REDELIVERED_FILES = "redelivered_files"
REDELIVERED_LINES = "redelivered_samples"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("trial", T.StringType()),
    T.StructField("subject", T.LongType()),
    T.StructField("vision", T.StringType()),
    T.StructField("surface", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("best_t", T.DoubleType()),
    T.StructField("sex", T.StringType()),
    T.StructField("height_cm", T.DoubleType()),
    T.StructField("weight_kg", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])
# Columns the analysis cannot do without; the others are carried when present.
MANIFEST_REQUIRED = ("line_no", "trial", "subject", "vision", "surface", "age",
                     "age_group", "best_t")

FILES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])
FILES_REQUIRED = ("file_name", "header")

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("fields", T.ArrayType(T.DoubleType())),
    T.StructField("bad_line", T.StringType()),
])
LINES_REQUIRED = ("file_name", "line_no", "fields", "bad_line")

DESIGN_SCHEMA = T.StructType([
    T.StructField("condition", T.StringType()),
    T.StructField("vision", T.StringType()),
    T.StructField("surface", T.StringType()),
    T.StructField("repeats", T.IntegerType()),
])
DESIGN_REQUIRED = ("condition", "repeats")

FLAGGED_SCHEMA = T.StructType([
    T.StructField("subject", T.LongType()),
    T.StructField("reason", T.StringType()),
])
FLAGGED_REQUIRED = ("subject",)

DELIVERY_ID = T.StructField("delivery_id", T.LongType())
REDELIVERED_FILES_SCHEMA = T.StructType([DELIVERY_ID, *FILES_SCHEMA.fields])
REDELIVERED_FILES_REQUIRED = ("delivery_id", "file_name", "header", "landed_at")
REDELIVERED_LINES_SCHEMA = T.StructType([DELIVERY_ID, *LINES_SCHEMA.fields[1:]])
REDELIVERED_LINES_REQUIRED = ("delivery_id", "line_no", "fields", "bad_line")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def read_table(spark: SparkSession, path: str, schema: T.StructType,
               required: tuple[str, ...]) -> DataFrame:
    """Read a Parquet table with a declared schema after checking its required columns.

    The check reads only the file footers. Columns of the declared schema that the
    files do not hold come back as NULL.
    """
    present = set(spark.read.parquet(path).schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"{path}: required columns missing: {', '.join(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, MANIFEST), MANIFEST_SCHEMA, MANIFEST_REQUIRED)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, FILES), FILES_SCHEMA, FILES_REQUIRED)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, LINES), LINES_SCHEMA, LINES_REQUIRED)


def read_design(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, DESIGN), DESIGN_SCHEMA, DESIGN_REQUIRED)


def read_flagged(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, FLAGGED), FLAGGED_SCHEMA, FLAGGED_REQUIRED)


def read_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, REDELIVERED_FILES), REDELIVERED_FILES_SCHEMA,
                      REDELIVERED_FILES_REQUIRED)


def read_redelivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, REDELIVERED_LINES), REDELIVERED_LINES_SCHEMA,
                      REDELIVERED_LINES_REQUIRED)


def input_signature(spark: SparkSession, folder: str) -> tuple:
    """Path, size and modification time of every file of the study's tables.

    Lets derived tables (trial metrics, fitted models) be reused across jobs in one
    session only while the inputs are unchanged. Reads file-system metadata only.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    entries = []
    for name in (MANIFEST, FILES, LINES, DESIGN, FLAGGED, REDELIVERED_FILES, REDELIVERED_LINES):
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            entries.append((name, None))
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(entries, key=str))
