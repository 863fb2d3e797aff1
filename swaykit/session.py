"""Spark session defaults and shared-folder helpers for swaykit jobs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every swaykit job relies on. They are applied to a session built here;
# a session handed in by a caller keeps its own values.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app_name: str = "swaykit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the swaykit defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate tables, under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir`` (or the checkpoint folder already set
    on the SparkContext). Jobs write intermediate tables there so that lineage is cut with
    data every executor can reach. Raises when no shared folder is configured: a
    machine-local temporary folder is not safe on a cluster.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder all executors can reach")
    return os.path.join(base, f"swaykit-{purpose}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession, local_fallback: str) -> str:
    """Use the configured checkpoint folder, setting ``local_fallback`` only when none is set.

    Meant for tests and single-machine runs; on a cluster the folder is configured.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    spark.sparkContext.setCheckpointDir(local_fallback)
    return local_fallback


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage: later plans start from the written table, so a lost executor
    costs a re-read rather than a recomputation, and plans that reuse the table many
    times stay small.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
