"""Files that are delivered more than once: which delivery counts, and its lines.

A delivery is a whole file: its listing (``file_name``, ``header``, ``size_bytes``,
``landed_at``) and its data lines. The first delivery of a file has no ``delivery_id``, further ones have.
Of a file's deliveries the one that landed last counts; at equal times a further delivery beats the
first, and the larger id the smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELIVERY = ("file_name", "delivery_id", "header", "size_bytes", "landed_at")


def first_deliveries(files: DataFrame) -> DataFrame:
    """The listing of first deliveries, with a null ``delivery_id``."""
    return files.withColumn("delivery_id", F.lit(None).cast("long")).select(*DELIVERY)


def all_deliveries(files: DataFrame, redelivered: DataFrame) -> DataFrame:
    """First and further deliveries in one table."""
    return first_deliveries(files).unionByName(redelivered.select(*DELIVERY))


def that_count(deliveries: DataFrame, *within: str) -> DataFrame:
    """The one delivery of each file that counts, also ``within`` each value of other columns."""
    order = F.struct("landed_at", F.col("delivery_id").isNotNull(), "delivery_id")
    keys = ["file_name", *within]
    best = F.max_by(F.struct(*[c for c in deliveries.columns if c not in keys]), order)
    return deliveries.groupBy(*keys).agg(best.alias("_d")).select(*keys, "_d.*").select(*deliveries.columns)


def newer_than(deliveries: DataFrame, in_force: DataFrame) -> DataFrame:
    """For each file, the one of ``deliveries`` that takes the place of what is ``in_force``, if any does."""
    both = in_force.select(*DELIVERY, F.lit(True).alias("_held")).unionByName(
        deliveries.select(*DELIVERY, F.lit(False).alias("_held")))
    # A delivery that is in force already is there twice and stays held.
    once = both.groupBy("file_name", "delivery_id").agg(
        F.max_by(F.struct("header", "size_bytes", "landed_at", "_held"), "_held").alias("_d"))
    return that_count(once.select("file_name", "delivery_id", "_d.*")).where(~F.col("_held")).select(*DELIVERY)


def lines_of(deliveries: DataFrame, lines: DataFrame, redelivered_lines: DataFrame, *carry: str) -> DataFrame:
    """The data lines of the given deliveries, as ``file_name``, ``line_no``, ``fields`` and ``bad_line``.

    ``carry`` names columns of ``deliveries`` that their lines get too.
    """
    first = lines.join(deliveries.where("delivery_id IS NULL").select("file_name", *carry).distinct(), "file_name")
    further = redelivered_lines.join(
        deliveries.where("delivery_id IS NOT NULL").select("delivery_id", "file_name", *carry), "delivery_id")
    columns = ("file_name", "line_no", "fields", "bad_line", *carry)
    return first.select(*columns).unionByName(further.select(*columns))
