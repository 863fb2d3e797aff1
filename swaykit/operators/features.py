"""Classifier inputs: per-subject COP totals, feature vectors and the seeded hold-out split.

Each subject's feature is the **sum** of its trials' path lengths in a condition group
(so a subject with fewer trials looks steadier). Groups are every exact condition label
plus the pooled 'All Conditions'; cohorts are all subjects ('with_incomplete') and the
subjects not on the flagged list ('without_incomplete'). Everything here works on
trial and subject rows, never on samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.functions.columns import OLD, POOLED_GROUP, YOUNG
from swaykit.functions.ranking import values_at_ranks

WITH_INCOMPLETE = "with_incomplete"
WITHOUT_INCOMPLETE = "without_incomplete"
COP_ONLY = "COP only"
COP_BEST_T = "COP + Best_T"
FEATURE_SETS = (COP_ONLY, COP_BEST_T)
TEST_FRACTION = 0.2
SPLIT_SEED = 31
MODEL_KEY = ("cohort", "condition_group", "feature_set")


def cohort_trials(trial_metrics: DataFrame, flagged: DataFrame) -> DataFrame:
    """Trial rows tagged with their cohort(s) and condition group(s).

    Every trial is in 'with_incomplete'; trials of unflagged subjects are also in
    'without_incomplete'. Each goes to its own condition and to 'All Conditions'.
    """
    flags = flagged.select(F.col("subject").alias("subject_id")).distinct().withColumn("_flag", F.lit(True))
    tagged = trial_metrics.join(flags, "subject_id", "left")
    cohorts = F.when(F.col("_flag").isNull(), F.array(F.lit(WITH_INCOMPLETE), F.lit(WITHOUT_INCOMPLETE))) \
        .otherwise(F.array(F.lit(WITH_INCOMPLETE)))
    return (tagged.select("*", F.explode(cohorts).alias("cohort"))
            .select("*", F.explode(F.array(F.col("condition"), F.lit(POOLED_GROUP))).alias("condition_group"))
            .drop("_flag"))


def subject_features(trial_metrics: DataFrame, subjects: DataFrame, flagged: DataFrame) -> DataFrame:
    """Per cohort, condition group and subject: total COP path length, age group and best_t."""
    sums = (cohort_trials(trial_metrics, flagged)
            .groupBy("cohort", "condition_group", "subject_id")
            .agg(F.sum("path_length").alias("cop_total")))
    return (sums.join(subjects.select("subject_id", "age_group", "best_t"), "subject_id", "left")
            .select("cohort", "condition_group", "subject_id", "age_group", "best_t", "cop_total"))


def feature_sets(features: DataFrame) -> DataFrame:
    """Unscaled vectors for 'COP only' and 'COP + Best_T'; label 1.0 for Young, 0.0 for Old.

    Subjects with another label, a NULL best_t or a NULL/NaN total are left out of both.
    """
    usable = features.where(F.col("age_group").isin(YOUNG, OLD)
                            & F.col("best_t").isNotNull()
                            & F.col("cop_total").isNotNull() & ~F.isnan("cop_total"))
    sets = F.array(
        F.struct(F.lit(COP_ONLY).alias("feature_set"), F.array("cop_total").alias("features")),
        F.struct(F.lit(COP_BEST_T).alias("feature_set"), F.array("cop_total", "best_t").alias("features")))
    return usable.select("cohort", "condition_group", "subject_id", "age_group",
                         F.explode(sets).alias("_s")).select(
        "cohort", "condition_group", F.col("_s.feature_set").alias("feature_set"), "subject_id",
        F.col("_s.features").alias("features"),
        F.when(F.col("age_group") == YOUNG, 1.0).otherwise(0.0).alias("label"))


def split_key(subject_id, seed: int = SPLIT_SEED):
    """md5 hex digest of '<seed>:<subject_id>': the subject's place in the hold-out order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(subject_id).cast("string")))


def train_test_split(sets: DataFrame, test_fraction: float = TEST_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded hold-out per cohort and condition group: the ceil(0.2 n) smallest keys are test.

    Membership depends only on the seed and the subject id, never on partitioning.
    The threshold key is found as an exact order statistic per group, bucketed by the
    first three hex digits of the key, so no group is sorted in one task.
    """
    groups = ["cohort", "condition_group"]
    subjects = sets.select(*groups, "subject_id").distinct().withColumn("_key", split_key("subject_id", seed))
    sizes = subjects.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    targets = sizes.select(*groups, (F.ceil(F.col("_n") * F.lit(test_fraction)) - 1).cast("long").alias("rank"))
    bucket = F.conv(F.substring("_key", 1, 3), 16, 10).cast("int")
    threshold = values_at_ranks(subjects.select(*groups, "_key"), "_key", targets,
                                group_cols=groups, bucket=bucket, n_buckets=4096)
    return (subjects.join(threshold.select(*groups, F.col("value").alias("_cut")), groups)
            .select(*groups, "subject_id", (F.col("_key") <= F.col("_cut")).alias("is_test")))


# DuckDB SQL stating the same result, parameterised by a trial-metrics query.
def subject_features_sql(trial_metrics_sql: str) -> str:
    return f"""
WITH tm AS ({trial_metrics_sql}),
tag AS (SELECT tm.*, subject_id IN (SELECT subject FROM flagged_subjects) AS flagged FROM tm),
c AS (SELECT 'with_incomplete' AS cohort, * FROM tag
      UNION ALL SELECT 'without_incomplete', * FROM tag WHERE NOT flagged),
g AS (SELECT cohort, condition AS condition_group, subject_id, path_length FROM c
      UNION ALL SELECT cohort, 'All Conditions', subject_id, path_length FROM c),
s AS (SELECT subject AS subject_id, age_group, best_t
      FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY line_no) AS rn
            FROM study_manifest) WHERE rn = 1)
SELECT g.cohort, g.condition_group, g.subject_id, s.age_group, s.best_t, sum(g.path_length) AS cop_total
FROM g LEFT JOIN s ON s.subject_id = g.subject_id
GROUP BY g.cohort, g.condition_group, g.subject_id, s.age_group, s.best_t
"""


def feature_sets_sql(features_sql: str) -> str:
    return f"""
WITH f AS (SELECT * FROM ({features_sql})
           WHERE age_group IN ('Young', 'Old') AND best_t IS NOT NULL
             AND cop_total IS NOT NULL AND NOT isnan(cop_total))
SELECT cohort, condition_group, 'COP only' AS feature_set, subject_id, [cop_total] AS features,
       CASE WHEN age_group = 'Young' THEN 1.0 ELSE 0.0 END AS label FROM f
UNION ALL
SELECT cohort, condition_group, 'COP + Best_T', subject_id, [cop_total, best_t],
       CASE WHEN age_group = 'Young' THEN 1.0 ELSE 0.0 END FROM f
"""


def train_test_split_sql(sets_sql: str) -> str:
    return f"""
WITH s AS (SELECT DISTINCT cohort, condition_group, subject_id FROM ({sets_sql})),
r AS (SELECT *, row_number() OVER (PARTITION BY cohort, condition_group
                                   ORDER BY md5('31:' || CAST(subject_id AS VARCHAR))) AS rk,
             count(*) OVER (PARTITION BY cohort, condition_group) AS n FROM s)
SELECT cohort, condition_group, subject_id, rk <= ceil(0.2 * n) AS is_test FROM r
"""
