"""Per-age-bin summaries of sway metrics, and the numbers behind the box plot.

Input rows are binned trials (see :mod:`swaykit.operators.binning`): one row per trial
and bin count. Metrics are unpivoted to ``(metric, value)`` so both metrics share one
aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.functions.ranking import values_at_ranks

METRICS = ("path_length", "avg_speed")
QUARTILES = (0.25, 0.5, 0.75)
WHISKER_REACH = 1.5


def metric_rows(binned: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per binned trial and metric: ``metric`` name and its ``value``."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    keep = [c for c in binned.columns if c not in METRICS]
    return binned.select(*keep, F.explode(pairs).alias("_m")).select(
        *keep, F.col("_m.metric").alias("metric"), F.col("_m.value").alias("value"))


def summarize(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean and sample std of ``value``, trial count, trial-weighted mean age, distinct subjects."""
    return rows.groupBy(*keys).agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.count("value").alias("n_trials"),
        F.avg("age").alias("mean_age"),
        F.count_distinct("subject_id").alias("n_subjects"),
    )


def summary_by_bin(binned: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per metric and age-bin label (bins sharing a label merge)."""
    keys = (["n_bins"] if "n_bins" in binned.columns else []) + ["metric", "age_bin"]
    return summarize(metric_rows(binned, metrics), keys)


def summary_by_bin_condition(binned: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Per metric, age-bin label and exact condition label."""
    keys = (["n_bins"] if "n_bins" in binned.columns else []) + ["metric", "age_bin", "condition"]
    return summarize(metric_rows(binned, metrics), keys)


def dashboard_summaries(sweep: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Every summary of every bin count in ``sweep``: pooled (split false) and by condition."""
    rows = metric_rows(sweep, metrics)
    pooled = (summarize(rows, ["n_bins", "metric", "age_bin"])
              .select("n_bins", F.lit(False).alias("split"), F.lit(None).cast("string").alias("condition"),
                      "metric", "age_bin", "mean", "std", "n_trials", "mean_age", "n_subjects"))
    split = (summarize(rows, ["n_bins", "metric", "age_bin", "condition"])
             .select("n_bins", F.lit(True).alias("split"), "condition",
                     "metric", "age_bin", "mean", "std", "n_trials", "mean_age", "n_subjects"))
    return pooled.unionByName(split)


def box_stats(binned: DataFrame, keys: Sequence[str] = ("metric", "age_bin"),
              metrics: Sequence[str] = METRICS) -> DataFrame:
    """Quartiles, whiskers and outliers of each metric per group of ``keys``.

    Quantile p of n sorted values sits at position ``t = p*n - 0.5`` clamped to
    ``[0, n-1]``, interpolated between its neighbours. Whiskers reach the furthest value
    within 1.5 IQR of the box and never end inside it; outliers are the values beyond
    them, ascending, repeats kept. NaN values are left out.
    """
    keys = list(keys)
    rows = metric_rows(binned, metrics).where(~F.isnan("value") & F.col("value").isNotNull())
    values = rows.select(*keys, "value")
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    probs = F.array(*[F.lit(p) for p in QUARTILES])
    pos = F.least(F.greatest(F.col("_p") * F.col("_n") - 0.5, F.lit(0.0)), F.col("_n") - 1.0)
    targets = (sizes.select(*keys, "_n", F.posexplode(probs).alias("_q", "_p"))
               .withColumn("_t", pos)
               .select(*keys, "_q", "_t",
                       F.explode(F.array_distinct(F.array(F.floor("_t"), F.ceil("_t")))).alias("rank")))
    found = values_at_ranks(values, "value", targets, group_cols=keys)
    quart = found.groupBy(*keys, "_q").agg(
        F.first("_t").alias("_t"),
        F.max(F.when(F.col("rank") == F.floor("_t"), F.col("value"))).alias("_lo"),
        F.max(F.when(F.col("rank") == F.ceil("_t"), F.col("value"))).alias("_hi"))
    quart = quart.withColumn(
        "_v", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_t") - F.floor("_t")))
    box = quart.groupBy(*keys).agg(
        F.max(F.when(F.col("_q") == 0, F.col("_v"))).alias("q1"),
        F.max(F.when(F.col("_q") == 1, F.col("_v"))).alias("median"),
        F.max(F.when(F.col("_q") == 2, F.col("_v"))).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    box = (box.withColumn("_low_fence", F.col("q1") - WHISKER_REACH * iqr)
           .withColumn("_high_fence", F.col("q3") + WHISKER_REACH * iqr))
    reach = values.join(box, keys).groupBy(*keys).agg(
        F.min(F.when(F.col("value") >= F.col("_low_fence"), F.col("value"))).alias("_lw"),
        F.max(F.when(F.col("value") <= F.col("_high_fence"), F.col("value"))).alias("_uw"))
    box = (box.join(reach, keys)
           .withColumn("lower_whisker", F.least(F.col("_lw"), F.col("q1")))
           .withColumn("upper_whisker", F.greatest(F.col("_uw"), F.col("q3"))))
    outliers = (values.join(box.select(*keys, "lower_whisker", "upper_whisker"), keys)
                .groupBy(*keys).agg(F.array_sort(F.collect_list(
                    F.when((F.col("value") < F.col("lower_whisker"))
                           | (F.col("value") > F.col("upper_whisker")), F.col("value")))).alias("outliers")))
    return box.join(outliers, keys).select(*keys, "q1", "median", "q3", "lower_whisker",
                                           "upper_whisker", "outliers")


def approx_box_stats(binned: DataFrame, keys: Sequence[str] = ("age_bin",),
                     metric: str = "path_length", accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of ``metric`` per group from a mergeable quantile sketch.

    ``accuracy`` bounds the rank error at ``n / accuracy``; the sketch is built per task
    and merged, so no group is ever sorted.
    """
    v = F.col(metric)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (binned.where(v.isNotNull() & ~F.isnan(v)).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_trials"), q.alias("_q"))
            .select(*keys, "n_trials", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def approx_subjects_per_bin(binned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trial counts and HyperLogLog++ distinct-subject counts per age bin and condition."""
    return binned.groupBy("age_bin", "condition").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.approx_count_distinct("subject_id", rsd).alias("n_subjects_approx"))


# DuckDB SQL stating the same result over a binned-trials query.
def summary_sql(binned_sql: str, keys: Sequence[str],
                metrics: Sequence[str] = METRICS) -> str:
    union = " UNION ALL ".join(
        f"SELECT *, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM b" for m in metrics)
    k = ", ".join(keys)
    return f"""
WITH b AS ({binned_sql}), r AS ({union})
SELECT {k}, avg(value) AS mean, stddev_samp(value) AS std, count(value) AS n_trials,
       avg(age) AS mean_age, count(DISTINCT subject_id) AS n_subjects
FROM r GROUP BY {k}
"""


def box_stats_sql(binned_sql: str, keys: Sequence[str], metrics: Sequence[str] = METRICS) -> str:
    union = " UNION ALL ".join(
        f"SELECT *, '{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM b" for m in metrics)
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} = q.{c}" for c in keys)
    return f"""
WITH b AS ({binned_sql}),
r AS (SELECT * FROM ({union}) WHERE value IS NOT NULL AND NOT isnan(value)),
v AS (SELECT {k}, value, row_number() OVER (PARTITION BY {k} ORDER BY value) - 1 AS rk,
             count(*) OVER (PARTITION BY {k}) AS n FROM r),
p AS (SELECT unnest([0.25, 0.5, 0.75]) AS p),
t AS (SELECT DISTINCT {k}, p.p, least(greatest(p.p * n - 0.5, 0), n - 1) AS t FROM v, p),
qv AS (SELECT t.*, (SELECT value FROM v WHERE {" AND ".join(f"v.{c} = t.{c}" for c in keys)} AND v.rk = floor(t.t)) AS lo,
              (SELECT value FROM v WHERE {" AND ".join(f"v.{c} = t.{c}" for c in keys)} AND v.rk = ceil(t.t)) AS hi
       FROM t),
q AS (SELECT {k},
             max(CASE WHEN p = 0.25 THEN lo + (hi - lo) * (t - floor(t)) END) AS q1,
             max(CASE WHEN p = 0.5 THEN lo + (hi - lo) * (t - floor(t)) END) AS median,
             max(CASE WHEN p = 0.75 THEN lo + (hi - lo) * (t - floor(t)) END) AS q3
      FROM qv GROUP BY {k}),
w AS (SELECT q.*,
             least(q.q1, (SELECT min(value) FROM v WHERE {on} AND v.value >= q.q1 - 1.5 * (q.q3 - q.q1))) AS lower_whisker,
             greatest(q.q3, (SELECT max(value) FROM v WHERE {on} AND v.value <= q.q3 + 1.5 * (q.q3 - q.q1))) AS upper_whisker
      FROM q)
SELECT w.{", w.".join(keys)}, w.q1, w.median, w.q3, w.lower_whisker, w.upper_whisker,
       coalesce((SELECT list(value ORDER BY value) FROM v
                 WHERE {" AND ".join(f"v.{c} = w.{c}" for c in keys)}
                   AND (v.value < w.lower_whisker OR v.value > w.upper_whisker)), []) AS outliers
FROM w
"""
