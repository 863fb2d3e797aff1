"""Trial-level sway metrics joined to their subject and condition.

These operators work on trial rows (one per loaded recording), which are small next
to the samples; joins are to the dimension tables and Spark's adaptive execution
picks broadcast or sort-merge from the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.functions.columns import POOLED_GROUP


def path_lengths_by_age(metrics: DataFrame, trials: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per loaded trial: subject, subject age, path length and average speed (not grouped)."""
    return (metrics.join(trials.select("trial_id", "subject_id"), "trial_id")
            .join(subjects.select("subject_id", "age"), "subject_id", "left")
            .select("trial_id", "subject_id", "age", "path_length", "avg_speed"))


def metrics_with_condition(metrics: DataFrame, trials: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per loaded trial: path metrics, subject, age and the trial's condition label."""
    return (metrics.join(trials.select("trial_id", "subject_id", "condition"), "trial_id")
            .join(subjects.select("subject_id", "age"), "subject_id", "left")
            .select("trial_id", "subject_id", "age", "condition", "path_length", "avg_speed"))


def exclude_subjects(df: DataFrame, flagged: DataFrame) -> DataFrame:
    """Rows of subjects that are not on the flagged list (an anti-join on subject_id)."""
    return df.join(flagged.select(F.col("subject").alias("subject_id")), "subject_id", "left_anti")


def subject_ages(trial_metrics: DataFrame, subjects: DataFrame) -> DataFrame:
    """One age per subject with loaded trials: the population the age quantiles are taken over."""
    return (trial_metrics.select("subject_id").distinct()
            .join(subjects.select("subject_id", "age"), "subject_id", "left"))


def pool_conditions(trials_with_condition: DataFrame) -> DataFrame:
    """Each trial once under its own condition and once under 'All Conditions'."""
    return trials_with_condition.select(
        F.explode(F.array(F.col("condition"), F.lit(POOLED_GROUP))).alias("condition_group"),
        "trial_id", "subject_id", "path_length")


def trial_labels(trials: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per trial: subject, condition, age group and balance score, for tagging samples."""
    return (trials.select("trial_id", "subject_id", "condition")
            .join(subjects.select("subject_id", "age_group", "best_t"), "subject_id", "left"))


def vision_effect(binned: DataFrame, trials: DataFrame) -> DataFrame:
    """Sway speed with eyes closed against open, each subject compared with themselves.

    One row per age bin and surface, over subjects with trials of both kinds there and a
    speed above 0 with open eyes. Every subject weighs the same.
    """
    def speed(vision: str):
        return F.avg(F.when(F.col("vision") == vision, F.col("avg_speed")))

    per_subject = (binned.where(~F.isnan("avg_speed"))
                   .join(trials.where("surface IS NOT NULL").select("trial_id", "vision", "surface"), "trial_id")
                   .groupBy("age_bin", "surface", "subject_id")
                   .agg(speed("Open").alias("_open"), speed("Closed").alias("_closed"))
                   .where("_open != 0 AND _closed IS NOT NULL"))
    ratio = F.col("_closed") / F.col("_open")
    return per_subject.groupBy("age_bin", "surface").agg(
        F.count("*").alias("n_subjects"), F.avg("_open").alias("mean_speed_open"),
        F.avg("_closed").alias("mean_speed_closed"), F.avg(ratio).alias("mean_ratio"),
        F.stddev_samp(ratio).alias("std_ratio"))


# DuckDB SQL stating the same result fragments over the raw tables.
_DIMS_SQL = """
t AS (SELECT trial AS trial_id, subject AS subject_id,
             coalesce(vision, 'NA') || ' & ' || coalesce(surface, 'NA') AS condition
      FROM (SELECT *, row_number() OVER (PARTITION BY trial ORDER BY line_no) AS rn
            FROM study_manifest) WHERE rn = 1),
s AS (SELECT subject AS subject_id, age, age_group, best_t
      FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY line_no) AS rn
            FROM study_manifest) WHERE rn = 1)
"""


def trial_metrics_sql(path_metrics_sql: str) -> str:
    """SQL of per-trial metrics with subject, age and condition, from a path-metrics query."""
    return f"""
WITH pm AS ({path_metrics_sql}),
{_DIMS_SQL}
SELECT pm.trial_id, t.subject_id, s.age, t.condition, pm.path_length, pm.avg_speed
FROM pm JOIN t ON t.trial_id = pm.trial_id LEFT JOIN s ON s.subject_id = t.subject_id
"""


def vision_effect_sql(binned_sql: str) -> str:
    return f"""
WITH b AS ({binned_sql}),
v AS (SELECT trial, vision, surface
      FROM (SELECT *, row_number() OVER (PARTITION BY trial ORDER BY line_no) AS rn
            FROM study_manifest) WHERE rn = 1 AND surface IS NOT NULL),
p AS (SELECT age_bin, surface, subject_id,
             avg(avg_speed) FILTER (vision = 'Open') AS o, avg(avg_speed) FILTER (vision = 'Closed') AS c
      FROM b JOIN v ON trial = trial_id WHERE NOT isnan(avg_speed) GROUP BY ALL)
SELECT age_bin, surface, count(*) AS n_subjects, avg(o) AS mean_speed_open, avg(c) AS mean_speed_closed,
       avg(c / o) AS mean_ratio, stddev_samp(c / o) AS std_ratio
FROM p WHERE o != 0 AND c IS NOT NULL GROUP BY age_bin, surface
"""
