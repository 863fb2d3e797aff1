"""Study completeness checks: trials per condition, shortfalls, cohort balance, one report.

These read only the manifest-derived dimension tables and the study design, never the
samples. The design (trials expected per condition) is a small protocol table, so it is
folded into one row and broadcast; every other step is a grouped aggregate or a join
on subject id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.functions.columns import NA, OLD, YOUNG

# Participants the study design expects.
EXPECTED_PARTICIPANTS = 163
BALANCE_LABELS = (YOUNG, OLD)


def condition_counts(trials: DataFrame) -> DataFrame:
    """Trials per subject and exact condition label (files not needed)."""
    return trials.groupBy("subject_id", "condition").agg(F.count(F.lit(1)).alias("n_trials"))


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row of ``left``."""
    return (left.withColumn("_one", F.lit(1))
            .join(F.broadcast(right.withColumn("_one", F.lit(1))), "_one").drop("_one"))


def dataset_counts(manifest: DataFrame, design: DataFrame,
                   expected_participants: int = EXPECTED_PARTICIPANTS) -> DataFrame:
    """Distinct subjects and trials, expected trials and the net number missing (may be < 0)."""
    counts = manifest.agg(F.count_distinct("subject_id").alias("n_subjects"),
                          F.count_distinct("trial_id").alias("n_trials"))
    per_subject = design.agg(F.coalesce(F.sum("repeats"), F.lit(0)).cast("long").alias("_per"))
    out = _one_row_join(counts, per_subject)
    expected = (F.lit(expected_participants).cast("long") * F.col("_per")).alias("expected_trials")
    return out.select("n_subjects", "n_trials", expected,
                      (F.lit(expected_participants).cast("long") * F.col("_per")
                       - F.col("n_trials")).alias("missing_trials_total"))


def missing_trials(trials: DataFrame, design: DataFrame) -> DataFrame:
    """Each subject's shortfall against the design, per condition with fewer trials than expected.

    Subjects are those with trials; conditions outside the design and surpluses give no row.
    """
    plan = design.agg(F.collect_list(F.struct("condition", "repeats")).alias("_design"))
    subjects = trials.select("subject_id").distinct()
    expected = (_one_row_join(subjects, plan)
                .select("subject_id", F.explode("_design").alias("_d"))
                .select("subject_id", F.col("_d.condition").alias("condition"),
                        F.col("_d.repeats").cast("long").alias("_repeats")))
    have = condition_counts(trials)
    return (expected.join(have, ["subject_id", "condition"], "left")
            .withColumn("_n", F.coalesce("n_trials", F.lit(0)))
            .where(F.col("_n") < F.col("_repeats"))
            .select("subject_id", "condition", (F.col("_repeats") - F.col("_n")).alias("shortfall")))


def age_group_balance(subjects_normalized: DataFrame, flagged: DataFrame) -> DataFrame:
    """Subjects per age-group label, with and without flagged subjects; Young and Old always shown."""
    flags = flagged.select(F.col("subject").alias("subject_id"), F.lit(True).alias("_flagged")).distinct()
    counted = (subjects_normalized.select("subject_id", F.coalesce("age_group", F.lit(NA)).alias("age_group"))
               .join(flags, "subject_id", "left")
               .groupBy("age_group").agg(
                   F.count(F.lit(1)).alias("with_incomplete"),
                   F.count_if(F.col("_flagged").isNull()).alias("without_incomplete")))
    labels = counted.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(x) for x in BALANCE_LABELS])).alias("age_group"))
    return (labels.join(counted, "age_group", "full")
            .select("age_group",
                    F.coalesce("with_incomplete", F.lit(0)).cast("long").alias("with_incomplete"),
                    F.coalesce("without_incomplete", F.lit(0)).cast("long").alias("without_incomplete")))


def derived_exclusion_list(missing: DataFrame) -> DataFrame:
    """Subjects with any shortfall: total shortfall and number of conditions short."""
    return missing.groupBy("subject_id").agg(
        F.sum("shortfall").cast("long").alias("total_shortfall"),
        F.count(F.lit(1)).alias("n_conditions"))


def validation_report(counts: DataFrame, missing: DataFrame, balance: DataFrame) -> DataFrame:
    """One-row nested report: net missing total, shortfalls by subject and condition, balance.

    The report is a single row by design; for very large studies read the flat
    ``missing_trials`` table instead of the nested map.
    """
    per_subject = missing.groupBy("subject_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("condition", "shortfall")))).alias("_m"))
    by_key = lambda a, b: F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)
    missing_map = per_subject.agg(F.map_from_entries(F.array_sort(F.collect_list(
        F.struct(F.col("subject_id").cast("string").alias("key"), F.col("_m").alias("value"))),
        by_key)).alias("subjects_with_missing_data"))
    balance_maps = balance.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("age_group", "with_incomplete")))).alias("_w"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("age_group", "without_incomplete")))).alias("_wo"))
    out = _one_row_join(_one_row_join(counts.select("missing_trials_total"), missing_map), balance_maps)
    empty = F.create_map().cast("map<string,map<string,bigint>>")
    return out.select(
        "missing_trials_total",
        F.coalesce("subjects_with_missing_data", empty).alias("subjects_with_missing_data"),
        F.struct(F.col("_w").alias("with_incomplete"),
                 F.col("_wo").alias("without_incomplete")).alias("age_group_balance"))


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON document per row, in column ``report``."""
    return report.select(F.to_json(F.struct(*report.columns)).alias("report"))


def exclusion_list_audit(flagged: DataFrame, derived: DataFrame, manifest: DataFrame) -> DataFrame:
    """Subjects on the flagged list or short of trials: which list they are on, and if they have trials."""
    flags = flagged.select(F.col("subject").alias("subject_id")).distinct().withColumn("flagged", F.lit(True))
    short = derived.select("subject_id").withColumn("short", F.lit(True))
    present = manifest.select("subject_id").distinct().withColumn("has_trials", F.lit(True))
    both = flags.join(short, "subject_id", "full")
    return (both.join(present, "subject_id", "left")
            .select("subject_id",
                    F.coalesce("flagged", F.lit(False)).alias("flagged"),
                    F.coalesce("short", F.lit(False)).alias("short"),
                    F.coalesce("has_trials", F.lit(False)).alias("has_trials")))


# DuckDB SQL stating the same result over the raw tables, used by the tests.
_TRIALS_SQL = """
SELECT trial AS trial_id, subject AS subject_id,
       coalesce(vision, 'NA') || ' & ' || coalesce(surface, 'NA') AS condition
FROM (SELECT *, row_number() OVER (PARTITION BY trial ORDER BY line_no) AS rn FROM study_manifest)
WHERE rn = 1
"""

CONDITION_COUNTS_SQL = f"""
SELECT subject_id, condition, count(*) AS n_trials FROM ({_TRIALS_SQL}) GROUP BY ALL
"""

DATASET_COUNTS_SQL = """
SELECT count(DISTINCT subject) AS n_subjects, count(DISTINCT trial) AS n_trials,
       CAST(163 * (SELECT sum(repeats) FROM trial_design) AS BIGINT) AS expected_trials,
       CAST(163 * (SELECT sum(repeats) FROM trial_design) - count(DISTINCT trial) AS BIGINT)
         AS missing_trials_total
FROM study_manifest
"""

MISSING_TRIALS_SQL = f"""
WITH t AS ({_TRIALS_SQL}),
c AS (SELECT subject_id, condition, count(*) AS n FROM t GROUP BY ALL)
SELECT s.subject_id, d.condition, CAST(d.repeats - coalesce(c.n, 0) AS BIGINT) AS shortfall
FROM (SELECT DISTINCT subject_id FROM t) s CROSS JOIN trial_design d
LEFT JOIN c ON c.subject_id = s.subject_id AND c.condition = d.condition
WHERE coalesce(c.n, 0) < d.repeats
"""

AGE_GROUP_BALANCE_SQL = """
WITH s AS (SELECT subject, coalesce(age_group, 'NA') AS age_group
           FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY line_no) AS rn
                 FROM study_manifest) WHERE rn = 1),
c AS (SELECT age_group, count(*) AS w,
             count(*) FILTER (WHERE subject NOT IN (SELECT subject FROM flagged_subjects)) AS wo
      FROM s GROUP BY age_group),
l AS (SELECT age_group FROM c UNION SELECT 'Young' UNION SELECT 'Old')
SELECT l.age_group, CAST(coalesce(c.w, 0) AS BIGINT) AS with_incomplete,
       CAST(coalesce(c.wo, 0) AS BIGINT) AS without_incomplete
FROM l LEFT JOIN c ON c.age_group = l.age_group
"""

DERIVED_EXCLUSION_LIST_SQL = f"""
SELECT subject_id, CAST(sum(shortfall) AS BIGINT) AS total_shortfall, count(*) AS n_conditions
FROM ({MISSING_TRIALS_SQL}) GROUP BY subject_id
"""

EXCLUSION_LIST_AUDIT_SQL = f"""
WITH f AS (SELECT DISTINCT subject AS subject_id FROM flagged_subjects),
d AS (SELECT subject_id FROM ({DERIVED_EXCLUSION_LIST_SQL})),
u AS (SELECT subject_id FROM f UNION SELECT subject_id FROM d)
SELECT u.subject_id,
       u.subject_id IN (SELECT subject_id FROM f) AS flagged,
       u.subject_id IN (SELECT subject_id FROM d) AS short,
       u.subject_id IN (SELECT subject FROM study_manifest) AS has_trials
FROM u
"""

VALIDATE_STUDY_SQL = f"""
WITH m AS ({MISSING_TRIALS_SQL}),
per AS (SELECT subject_id, map_from_entries(list((condition, shortfall))) AS mm FROM m GROUP BY subject_id),
b AS ({AGE_GROUP_BALANCE_SQL})
SELECT (SELECT missing_trials_total FROM ({DATASET_COUNTS_SQL})) AS missing_trials_total,
       coalesce((SELECT map_from_entries(list((CAST(subject_id AS VARCHAR), mm))) FROM per),
                MAP {{}}) AS subjects_with_missing_data,
       {{'with_incomplete': (SELECT map_from_entries(list((age_group, with_incomplete))) FROM b),
        'without_incomplete': (SELECT map_from_entries(list((age_group, without_incomplete))) FROM b)}}
         AS age_group_balance
"""
