"""Exact order statistics without sorting a whole group in one task.

``values_at_ranks`` answers "which value sits at 0-based rank r of the sorted values of
this group?" for a small table of target ranks. It is how swaykit gets exact quantile
edges, box-plot quartiles and seeded split thresholds.

A window ``partitionBy(group).orderBy(value)`` would put each group in one task. Instead:

1. equal values are counted together (a grouped aggregate, combined map-side), so a
   value repeated a billion times is one row;
2. the distinct values of each group are cut into value-range buckets, either from an
   approximate quantile sketch of those values or from a caller-supplied monotone
   bucket expression (a hash prefix, say);
3. running totals over the buckets give each bucket's first rank (a window over at
   most ``n_buckets`` rows per group);
4. only buckets holding a target rank are sorted, each in its own task, to find the
   value whose rank range covers the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
SKETCH_ACCURACY = 10000


def values_at_ranks(values: DataFrame, value_col: str, targets: DataFrame,
                    group_cols: Sequence[str] = (), rank_col: str = "rank",
                    bucket: Column | None = None,
                    n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Attach to every ``targets`` row the value at its 0-based ``rank_col`` within its group.

    ``values`` holds ``group_cols`` and ``value_col`` (callers drop NULL and NaN first);
    ``targets`` holds ``group_cols``, ``rank_col`` and any tag columns. Returns the
    target rows with a ``value`` column, NULL where the rank is out of range.
    ``bucket``, when given, must be an integer expression over ``value_col`` that never
    decreases as the value grows.
    """
    groups = list(group_cols)
    if not groups:
        values = values.withColumn("_g", F.lit(0))
        targets = targets.withColumn("_g", F.lit(0))
        groups = ["_g"]

    counts = values.groupBy(*groups, value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    if bucket is None:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        bounds = counts.groupBy(*groups).agg(
            F.percentile_approx(value_col, probs, SKETCH_ACCURACY).alias("_bounds"))
        counts = (counts.join(bounds, groups)
                  .withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col(value_col))))
                  .drop("_bounds"))
    else:
        counts = counts.withColumn("_b", bucket)

    totals = counts.groupBy(*groups, "_b").agg(F.sum("_cnt").alias("_tot"))
    over_buckets = Window.partitionBy(*groups).orderBy("_b")
    totals = totals.withColumn(
        "_off", F.coalesce(F.sum("_tot").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))

    located = (targets.join(totals, groups)
               .where((F.col(rank_col) >= F.col("_off"))
                      & (F.col(rank_col) < F.col("_off") + F.col("_tot")))
               .select(*groups, rank_col, "_b"))
    needed = located.select(*groups, "_b").distinct()
    in_bucket = Window.partitionBy(*groups, "_b").orderBy(value_col)
    ranked = (counts.join(needed, [*groups, "_b"], "left_semi")
              .join(totals.select(*groups, "_b", "_off"), [*groups, "_b"])
              .withColumn("_lo", F.col("_off") + F.coalesce(
                  F.sum("_cnt").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .select(*groups, "_b", "_lo", "_cnt", F.col(value_col).alias("value")))
    found = (located.join(ranked, [*groups, "_b"])
             .where((F.col(rank_col) >= F.col("_lo")) & (F.col(rank_col) < F.col("_lo") + F.col("_cnt")))
             .select(*groups, rank_col, "value")
             .dropDuplicates([*groups, rank_col]))
    out = targets.join(found, [*groups, rank_col], "left")
    return out.drop("_g") if not list(group_cols) else out
