"""Manifest projections: the trial and subject dimension tables of a study.

The manifest has one line per trial recording; subject attributes are repeated on
every line and may disagree between lines. The first line in file order (smallest
``line_no``) wins, nulls included. The "first line" is taken with ``min_by`` inside a
grouped aggregation, which Spark combines map-side, so a subject or trial id that
fills a large share of the manifest never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.functions.columns import NA, condition_label as condition_expr

SUBJECT_ATTRIBUTES = ("age", "age_group", "best_t", "sex", "height_cm", "weight_kg")
TEXT_ATTRIBUTES = ("age_group", "sex")
NUMERIC_ATTRIBUTES = ("age", "best_t", "height_cm", "weight_kg")


def manifest_scan(manifest_raw: DataFrame) -> DataFrame:
    """The manifest in analysis names: ``row_ord`` is the line number, ids are snake_case.

    Values are untouched; repeated trial ids and disagreeing attributes stay.
    """
    return manifest_raw.select(
        F.col("line_no").alias("row_ord"),
        F.col("trial").alias("trial_id"),
        F.col("subject").alias("subject_id"),
        "vision", "surface", "age", "age_group", "best_t", "sex",
        "height_cm", "weight_kg", "recorded_at", "notes",
    )


def _first_line(manifest: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per ``key`` holding ``columns`` of its line with the smallest ``row_ord``."""
    first = F.min_by(F.struct(*columns), F.col("row_ord")).alias("_first")
    return (manifest.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in columns]))


def trials_dim(manifest: DataFrame) -> DataFrame:
    """One row per trial id: subject and factors of its first manifest line, and its condition."""
    trials = _first_line(manifest, "trial_id", ("subject_id", "vision", "surface"))
    return trials.withColumn("condition", condition_expr("vision", "surface"))


def subjects_dim(manifest: DataFrame) -> DataFrame:
    """One row per subject with the attributes of its first manifest line."""
    return _first_line(manifest, "subject_id", SUBJECT_ATTRIBUTES)


def normalize_attributes(subjects: DataFrame) -> DataFrame:
    """Subject attributes as stored: a missing text value becomes 'NA'; numbers keep NULL."""
    return subjects.select(
        "subject_id", "age",
        F.coalesce("age_group", F.lit(NA)).alias("age_group"),
        "best_t",
        F.coalesce("sex", F.lit(NA)).alias("sex"),
        "height_cm", "weight_kg",
    )


def subjects_with_all_columns(manifest_raw: DataFrame) -> DataFrame:
    """One row per subject with all columns of its first manifest line, except those of the trial.

    As in :func:`normalize_attributes`, a missing text becomes 'NA'.
    """
    of_trials = ("line_no", "trial", "subject", "vision", "surface")
    own = [f for f in manifest_raw.schema.fields if f.name not in of_trials]
    first = F.min_by(F.struct(*[F.col(f"`{f.name}`") for f in own]), "line_no").alias("_first")
    values = {f.name: F.col("_first").getField(f.name) for f in own}
    return manifest_raw.groupBy(F.col("subject").alias("subject_id")).agg(first).select("subject_id", *[
        (F.coalesce(values[f.name], F.lit(NA)) if f.dataType.simpleString() == "string" else values[f.name]).alias(f.name)
        for f in own])


def condition_label(trials: DataFrame) -> DataFrame:
    """Each trial's condition: vision and surface joined by ' & ', as stored."""
    return trials.select("trial_id", condition_expr("vision", "surface").alias("condition"))


def subject_trials(manifest: DataFrame, subject_id: int | None = None) -> DataFrame:
    """Manifest lines of one subject in file order; the smallest subject id by default."""
    if subject_id is None:
        chosen = manifest.agg(F.min("subject_id").alias("subject_id"))
        lines = manifest.join(chosen, "subject_id", "left_semi")
    else:
        lines = manifest.where(F.col("subject_id") == F.lit(subject_id))
    return lines.select("row_ord", "trial_id", "vision", "surface").orderBy("row_ord")


# DuckDB SQL stating the same result over the raw tables, used by the tests to cross-check the operators.
MANIFEST_SCAN_SQL = """
SELECT line_no AS row_ord, trial AS trial_id, subject AS subject_id, vision, surface, age,
       age_group, best_t, sex, height_cm, weight_kg, recorded_at, notes
FROM study_manifest
"""

FIRST_TRIAL_LINES_SQL = """
SELECT trial AS trial_id, subject AS subject_id, vision, surface,
       coalesce(vision, 'NA') || ' & ' || coalesce(surface, 'NA') AS condition
FROM (SELECT *, row_number() OVER (PARTITION BY trial ORDER BY line_no) AS rn
      FROM study_manifest)
WHERE rn = 1
"""
TRIALS_DIM_SQL = FIRST_TRIAL_LINES_SQL

CONDITION_LABEL_SQL = f"SELECT trial_id, condition FROM ({FIRST_TRIAL_LINES_SQL})"

SUBJECTS_DIM_SQL = """
SELECT subject AS subject_id, age, age_group, best_t, sex, height_cm, weight_kg
FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY line_no) AS rn
      FROM study_manifest)
WHERE rn = 1
"""

NORMALIZE_ATTRIBUTES_SQL = f"""
SELECT subject_id, age, coalesce(age_group, 'NA') AS age_group, best_t,
       coalesce(sex, 'NA') AS sex, height_cm, weight_kg
FROM ({SUBJECTS_DIM_SQL})
"""

SUBJECT_TRIALS_SQL = """
SELECT line_no AS row_ord, trial AS trial_id, vision, surface
FROM study_manifest
WHERE subject = (SELECT min(subject) FROM study_manifest)
"""
