"""Age quantile bins.

Edges are taken over **subjects** (one age per subject with loaded trials), by linear
interpolation between order statistics, computed in integers so that a position that
should be whole is whole: for edge ``i`` of ``k`` bins over ``n`` sorted ages,
``lo = i*(n-1) div k`` and ``r = i*(n-1) mod k``; the edge is ``x[lo]`` when ``r = 0``,
else ``x[lo] + (x[lo+1] - x[lo]) * r / k``.

Bins are ``[lo, hi)`` with the last one closed; with repeated edges a value goes to
the last bin that starts at it. Labels are ``"<int(lo)>-<int(hi)>"`` with truncated
edges, so different bins can share a label, and summaries group on the label.

The order statistics come from :func:`swaykit.functions.ranking.values_at_ranks`,
so no task ever sorts all ages. The edge table has ``k + 1`` rows per bin count, a
size fixed by the parameters, which is why it is broadcast to the trials.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swaykit.functions.columns import is_nan_or_null, trunc_text
from swaykit.functions.ranking import values_at_ranks

DEFAULT_BINS = 4
SWEEP_BINS = tuple(range(2, 17))


def usable_ages(ages: DataFrame) -> DataFrame:
    """Subject ages that can be binned: neither NULL nor NaN."""
    return ages.where(~is_nan_or_null(F.col("age")))


def age_bin_edges(ages: DataFrame, bin_counts: Sequence[int] = (DEFAULT_BINS,)) -> DataFrame:
    """Exact quantile edges for each bin count: n_bins, edge_idx, edge (k + 1 rows per k)."""
    valid = usable_ages(ages).select("age")
    ks = F.array(*[F.lit(int(k)) for k in bin_counts])
    grid = (valid.agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 0)
            .select("n", F.explode(ks).alias("n_bins"))
            .select("n", "n_bins", F.explode(F.sequence(F.lit(0), F.col("n_bins"))).alias("edge_idx"))
            .withColumn("_pos", F.col("edge_idx").cast("long") * (F.col("n") - 1))
            .withColumn("_lo", F.expr("_pos div n_bins"))
            .withColumn("_r", F.pmod(F.col("_pos"), F.col("n_bins").cast("long"))))
    targets = (grid.select("n_bins", "edge_idx", "_lo", "_r",
                           F.explode(F.array(F.lit(0), F.lit(1))).alias("_step"))
               .where((F.col("_step") == 0) | (F.col("_r") > 0))
               .withColumn("rank", F.col("_lo") + F.col("_step")))
    found = values_at_ranks(valid, "age", targets)
    edges = found.groupBy("n_bins", "edge_idx").agg(
        F.first("_r").alias("_r"),
        F.max(F.when(F.col("_step") == 0, F.col("value"))).alias("_x0"),
        F.max(F.when(F.col("_step") == 1, F.col("value"))).alias("_x1"))
    edge = F.when(F.col("_r") == 0, F.col("_x0")).otherwise(
        F.col("_x0") + (F.col("_x1") - F.col("_x0")) * F.col("_r") / F.col("n_bins"))
    return edges.select(F.col("n_bins").cast("int"), F.col("edge_idx").cast("int"),
                        edge.alias("edge"))


def age_bin_labels(edges: DataFrame) -> DataFrame:
    """Per bin: its edges and the label ``"<int(lo)>-<int(hi)>"``."""
    nxt = Window.partitionBy("n_bins").orderBy("edge_idx")
    bins = (edges.withColumn("hi", F.lead("edge").over(nxt))
            .where(F.col("hi").isNotNull())
            .select("n_bins", F.col("edge_idx").alias("bin_idx"), F.col("edge").alias("lo"), "hi"))
    return bins.withColumn("label", F.concat(trunc_text(F.col("lo")), F.lit("-"),
                                             trunc_text(F.col("hi"))))


def bin_lookup(labels: DataFrame) -> DataFrame:
    """One row per bin count with its edges and labels as arrays (at most 17 entries each)."""
    per_k = labels.groupBy("n_bins").agg(
        F.array_sort(F.collect_list(F.struct("bin_idx", "lo", "hi", "label"))).alias("_bins"))
    return per_k.select(
        "n_bins",
        F.concat(F.transform("_bins", lambda b: b["lo"]),
                 F.slice(F.transform("_bins", lambda b: b["hi"]), -1, 1)).alias("_edges"),
        F.transform("_bins", lambda b: b["label"]).alias("_labels"))


def assign_age_bins(trials: DataFrame, labels: DataFrame) -> DataFrame:
    """Each trial with a usable age, once per bin count, with its bin index and label."""
    # The lookup has one row per bin count (a parameter), each with at most 17 edges, so
    # broadcasting it is safe at any data size. Every trial meets every bin count: that
    # is the requested output, not a pairing of data rows.
    lookup = F.broadcast(bin_lookup(labels).withColumn("_one", F.lit(1)))
    binned = usable_ages(trials).withColumn("_one", F.lit(1)).join(lookup, "_one").drop("_one")
    idx = F.greatest(F.lit(0), F.least(
        F.col("n_bins") - 1,
        F.size(F.filter("_edges", lambda e: e <= F.col("age"))) - 1))
    return (binned.withColumn("bin_idx", idx.cast("int"))
            .withColumn("age_bin", F.element_at("_labels", F.col("bin_idx") + 1))
            .drop("_edges", "_labels"))


def age_bin_order(binned: DataFrame) -> DataFrame:
    """Distinct labels in use per bin count, numbered in plain string order."""
    order = Window.partitionBy("n_bins").orderBy("age_bin")
    return (binned.select("n_bins", "age_bin").distinct()
            .withColumn("position", F.row_number().over(order).cast("int")))


def approx_age_bin_edges(ages: DataFrame, k: int = DEFAULT_BINS, accuracy: int = 10000) -> DataFrame:
    """Approximate quantile edges from a mergeable sketch; the end edges are the exact extremes.

    Edge ``i`` targets rank ``i*(n-1)/k``; the sketch's rank error is at most
    ``n / accuracy``. The subject count is fetched first (one number) so the sketch can
    aim at that rank rather than at ``i*n/k``.
    """
    valid = usable_ages(ages).select("age")
    n = valid.count()
    if n == 0:
        return valid.select(F.lit(k).cast("int").alias("n_bins"), F.lit(0).cast("int").alias("edge_idx"),
                            F.col("age").alias("edge")).limit(0)
    probs = [min(1.0, max(0.0, (i * (n - 1) / k + 0.5) / n)) for i in range(k + 1)]
    stats = valid.agg(F.percentile_approx("age", probs, accuracy).alias("_q"),
                      F.min("age").alias("_min"), F.max("age").alias("_max"))
    edge = (F.when(F.col("edge_idx") == 0, F.col("_min"))
            .when(F.col("edge_idx") == k, F.col("_max"))
            .otherwise(F.element_at("_q", F.col("edge_idx") + 1)))
    return (stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("edge_idx"))
            .select(F.lit(k).cast("int").alias("n_bins"), F.col("edge_idx").cast("int"),
                    edge.alias("edge")))


# DuckDB SQL stating the same result, parameterised by the subject-age query and the bin counts.
def age_bin_edges_sql(ages_sql: str, bin_counts: Sequence[int] = (DEFAULT_BINS,)) -> str:
    ks = ", ".join(str(int(k)) for k in bin_counts)
    return f"""
WITH a AS (SELECT age FROM ({ages_sql}) WHERE age IS NOT NULL AND NOT isnan(age)),
x AS (SELECT age, row_number() OVER (ORDER BY age) - 1 AS rk FROM a),
n AS (SELECT count(*) AS n FROM a),
g AS (SELECT k AS n_bins, i AS edge_idx, (i * (n - 1)) // k AS lo, (i * (n - 1)) % k AS r
      FROM n, unnest([{ks}]) AS t(k), LATERAL (SELECT unnest(range(0, k + 1)) AS i)
      WHERE n > 0)
SELECT CAST(g.n_bins AS INTEGER) AS n_bins, CAST(g.edge_idx AS INTEGER) AS edge_idx,
       CASE WHEN g.r = 0 THEN x0.age ELSE x0.age + (x1.age - x0.age) * g.r / g.n_bins END AS edge
FROM g JOIN x x0 ON x0.rk = g.lo LEFT JOIN x x1 ON x1.rk = g.lo + 1
"""


def age_bin_labels_sql(edges_sql: str) -> str:
    return f"""
WITH e AS ({edges_sql}),
b AS (SELECT n_bins, edge_idx AS bin_idx, edge AS lo,
             lead(edge) OVER (PARTITION BY n_bins ORDER BY edge_idx) AS hi FROM e)
SELECT n_bins, bin_idx, lo, hi,
       CAST(CAST(trunc(lo) AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(trunc(hi) AS BIGINT) AS VARCHAR) AS label
FROM b WHERE hi IS NOT NULL
"""


def assign_age_bins_sql(trials_sql: str, edges_sql: str, labels_sql: str) -> str:
    return f"""
WITH tr AS (SELECT * FROM ({trials_sql}) WHERE age IS NOT NULL AND NOT isnan(age)),
e AS ({edges_sql}),
l AS ({labels_sql}),
c AS (SELECT tr.trial_id, e.n_bins, count(*) FILTER (WHERE e.edge <= tr.age) AS n_le
      FROM tr CROSS JOIN e GROUP BY tr.trial_id, e.n_bins),
bi AS (SELECT trial_id, n_bins, greatest(0, least(n_bins - 1, n_le - 1)) AS bin_idx FROM c)
SELECT tr.trial_id, tr.subject_id, tr.age, tr.condition, tr.path_length, tr.avg_speed,
       CAST(bi.n_bins AS INTEGER) AS n_bins, CAST(bi.bin_idx AS INTEGER) AS bin_idx,
       l.label AS age_bin
FROM tr JOIN bi ON bi.trial_id = tr.trial_id
JOIN l ON l.n_bins = bi.n_bins AND l.bin_idx = bi.bin_idx
"""
