"""Jobs over a study folder: each takes a SparkSession and the folder, returns a DataFrame.

These are the entry points a data team runs. Each one reads only the tables it needs,
and the result columns are fixed so downstream reports can rely on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaykit.functions.columns import DEFAULT_DT
from swaykit.operators import (binning, dims, evaluation, features, metrics, quality, samples, subjects,
                               summary, svm, validation)
from swaykit.plans import ingest
from swaykit.plans.study import StudyPlan
from swaykit.session import shared_dir
from swaykit.streaming import ingest as streams

DEFAULT_TRIAL = "T0000000000"
SAMPLE_COLUMNS = ("trial_id", "sample_idx", "time_s", "fx", "fy", "fz", "mx", "my", "mz",
                  "cop_x", "cop_y", "cop_distance")
BINNED_COLUMNS = ("trial_id", "subject_id", "age", "condition", "path_length", "avg_speed",
                  "n_bins", "bin_idx", "age_bin")
SUMMARY_COLUMNS = ("mean", "std", "n_trials", "mean_age", "n_subjects")


# --- manifest ---------------------------------------------------------------------

def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The trial manifest with analysis names, one row per line, ``row_ord`` = line number."""
    return StudyPlan(spark, folder).manifest


def trials_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One row per trial id: subject, factors and condition of its first manifest line."""
    return StudyPlan(spark, folder).trials


def subjects_dim(spark: SparkSession, folder: str) -> DataFrame:
    """One row per subject with the attributes of its first manifest line."""
    return StudyPlan(spark, folder).subjects


def normalize_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Subject attributes as stored: missing text is 'NA', missing numbers stay NULL."""
    return dims.normalize_attributes(StudyPlan(spark, folder).subjects)


def condition_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each trial's condition label."""
    return dims.condition_label(StudyPlan(spark, folder).trials)


def subject_trials(spark: SparkSession, folder: str, subject_id: int | None = None) -> DataFrame:
    """Manifest lines of one subject (the smallest id by default) in file order."""
    return dims.subject_trials(StudyPlan(spark, folder).manifest, subject_id)


# --- load -------------------------------------------------------------------------

def ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Load status of every manifest line, with the reason a trial failed."""
    return StudyPlan(spark, folder).status


def trial_samples_scan(spark: SparkSession, folder: str) -> DataFrame:
    """COP coordinates of every distinct data line of every loadable trial, in time order."""
    return StudyPlan(spark, folder).samples.select("trial_id", "sample_idx", "cop_x", "cop_y")


def cop_step_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample with the distance its centre of pressure moved since the previous one."""
    return StudyPlan(spark, folder).samples.select("trial_id", "sample_idx", "cop_x", "cop_y",
                                                   "cop_distance")


def store_read_trial(spark: SparkSession, folder: str, trial_id: str = DEFAULT_TRIAL) -> DataFrame:
    """One trial's series with all named channels; the file filter reaches the Parquet scan."""
    study = StudyPlan(spark, folder)
    own_file = F.col("file_name") == f"{trial_id}.txt"
    lines = study.lines.where(own_file)
    layout = samples.loadable_files(study.manifest.where(F.col("trial_id") == trial_id),
                                    study.files.where(own_file), lines)
    return (samples.trial_samples(lines, layout, channels=samples.ALL_CHANNELS,
                                  block_bits=study.block_bits)
            .select(*SAMPLE_COLUMNS))


def trial_path_metrics(spark: SparkSession, folder: str, dt: float = DEFAULT_DT) -> DataFrame:
    """COP path length and average speed of every loaded trial."""
    return StudyPlan(spark, folder, dt=dt).path_metrics


def trial_cop_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Anterior-posterior and medio-lateral sway range and mean COP position of every trial."""
    return samples.trial_cop_ranges(StudyPlan(spark, folder).samples)


def trial_sway_area(spark: SparkSession, folder: str) -> DataFrame:
    """Area of the 95% ellipse of every trial's centre of pressure."""
    return samples.trial_sway_area(StudyPlan(spark, folder).samples)


def path_lengths_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded trial: subject, age, path length and average speed."""
    plan = StudyPlan(spark, folder)
    return metrics.path_lengths_by_age(plan.path_metrics, plan.trials, plan.subjects)


def metrics_with_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded trial: path metrics, subject, age and condition."""
    return StudyPlan(spark, folder).trial_metrics


def exclude_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Trial metrics without the subjects on the flagged list."""
    plan = StudyPlan(spark, folder)
    return metrics.exclude_subjects(plan.trial_metrics, plan.flagged).select(
        "trial_id", "subject_id", "age", "condition", "path_length", "avg_speed")


def subject_ages(spark: SparkSession, folder: str) -> DataFrame:
    """One age per subject with loaded trials."""
    return StudyPlan(spark, folder).ages


def pool_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Each loaded trial under its own condition and under 'All Conditions'."""
    return metrics.pool_conditions(StudyPlan(spark, folder).trial_metrics)


def labelled_samples(spark: SparkSession, folder: str, exclude: bool = True) -> DataFrame:
    """Every sample tagged with subject, condition, age group and balance score.

    The labels are attached per file before the samples are built, so the samples need
    no join of their own (one long recording cannot skew it).
    """
    plan = StudyPlan(spark, folder)
    labels = metrics.trial_labels(plan.trials, plan.subjects)
    if exclude:
        labels = metrics.exclude_subjects(labels, plan.flagged)
    layout = plan.layout.join(labels, "trial_id")
    carry = ("subject_id", "condition", "age_group", "best_t")
    out = samples.trial_samples(plan.lines, layout, block_bits=plan.block_bits, carry=carry)
    return out.select("trial_id", "sample_idx", *carry, "cop_distance")


# --- age bins ------------------------------------------------------------------------

def age_bin_edges(spark: SparkSession, folder: str, k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Exact quantile edges of subject ages for ``k`` equally populated bins."""
    return StudyPlan(spark, folder).edges((k,))


def age_bin_labels(spark: SparkSession, folder: str, k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Label of each age bin from its truncated edges."""
    return StudyPlan(spark, folder).labels((k,))


def assign_age_bins(spark: SparkSession, folder: str, k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Every loaded trial with a usable age, with its age bin."""
    return StudyPlan(spark, folder).binned((k,)).select(*BINNED_COLUMNS)


def age_bin_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Every loaded trial binned for each bin count from 2 to 16."""
    return StudyPlan(spark, folder).binned(binning.SWEEP_BINS).select(
        "n_bins", "trial_id", "bin_idx", "age_bin", "age", "condition", "path_length", "avg_speed")


def age_bin_order(spark: SparkSession, folder: str, k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Age-bin labels in use, numbered in the order a chart shows them."""
    return binning.age_bin_order(StudyPlan(spark, folder).binned((k,)))


# --- summaries -------------------------------------------------------------------------

def summary_by_bin(spark: SparkSession, folder: str, k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Per metric and age bin: mean, std, trial and subject counts, mean age."""
    binned = StudyPlan(spark, folder).binned((k,)).drop("n_bins")
    return summary.summary_by_bin(binned).select("metric", "age_bin", *SUMMARY_COLUMNS)


def summary_by_bin_condition(spark: SparkSession, folder: str,
                             k: int = binning.DEFAULT_BINS) -> DataFrame:
    """The per-age-bin summary split by trial condition."""
    binned = StudyPlan(spark, folder).binned((k,)).drop("n_bins")
    return summary.summary_by_bin_condition(binned).select(
        "metric", "age_bin", "condition", *SUMMARY_COLUMNS)


def sway_by_age_quartile(spark: SparkSession, folder: str) -> DataFrame:
    """How sway path length varies by age quartile and trial condition, from the raw tables."""
    binned = StudyPlan(spark, folder).binned((4,)).drop("n_bins")
    out = summary.summary_by_bin_condition(binned, metrics=("path_length",))
    return out.select("age_bin", "condition",
                      F.col("mean").alias("mean_path_length"),
                      F.col("std").alias("std_path_length"),
                      "n_trials", "mean_age", "n_subjects")


def complete_cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Age-bin by condition path-length summary without flagged subjects (edges from all)."""
    plan = StudyPlan(spark, folder)
    binned = metrics.exclude_subjects(plan.binned((4,)).drop("n_bins"), plan.flagged)
    return summary.summary_by_bin_condition(binned, metrics=("path_length",)).select(
        "age_bin", "condition", *SUMMARY_COLUMNS)


def vision_effect_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """How much more people sway with eyes closed than open, per age bin and surface."""
    plan = StudyPlan(spark, folder)
    return metrics.vision_effect(plan.binned((4,)), plan.trials)


def repeat_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How well a subject's repeated trials agree, next to the differences between subjects."""
    return subjects.repeat_reliability(StudyPlan(spark, folder).trial_metrics)


def adjusted_age_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Sway speed per year of age, alone and with height, weight and sex allowed for."""
    plan = StudyPlan(spark, folder)
    return subjects.adjusted_age_effect(plan.trial_metrics, plan.subjects)


def dashboard_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Every summary the age-binning dashboard can show: 15 bin counts, pooled or split.

    The fifteen binnings are written once per study, and later calls read them again.
    """
    return summary.dashboard_summaries(StudyPlan(spark, folder).sweep)


def box_stats(spark: SparkSession, folder: str, k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Quartiles, whiskers and outliers of both metrics per age bin."""
    binned = StudyPlan(spark, folder).binned((k,))
    return summary.box_stats(binned, ("metric", "age_bin"))


def box_stats_by_condition(spark: SparkSession, folder: str,
                           k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Box-plot numbers of both metrics per age bin and condition."""
    binned = StudyPlan(spark, folder).binned((k,))
    return summary.box_stats(binned, ("metric", "age_bin", "condition"))


def approx_age_bin_edges(spark: SparkSession, folder: str, k: int = binning.DEFAULT_BINS) -> DataFrame:
    """Approximate age quantile edges (rank error below 1% of the subjects)."""
    return binning.approx_age_bin_edges(StudyPlan(spark, folder).ages, k)


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate path-length quartiles per age bin from a quantile sketch."""
    return summary.approx_box_stats(StudyPlan(spark, folder).binned((4,)))


def approx_subjects_per_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Trial counts and approximate distinct subjects per age bin and condition."""
    return summary.approx_subjects_per_bin(StudyPlan(spark, folder).binned((4,)))


# --- study checks ------------------------------------------------------------------------

def condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trials per subject and exact condition label."""
    return validation.condition_counts(StudyPlan(spark, folder).trials)


def dataset_counts(spark: SparkSession, folder: str,
                   expected_participants: int = validation.EXPECTED_PARTICIPANTS) -> DataFrame:
    """Subjects, trials, expected trials and the net number of trials missing."""
    plan = StudyPlan(spark, folder)
    return validation.dataset_counts(plan.manifest, plan.design, expected_participants)


def missing_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's shortfall against the expected trials per condition."""
    plan = StudyPlan(spark, folder)
    return validation.missing_trials(plan.trials, plan.design)


def age_group_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects per age group, with and without the flagged subjects."""
    plan = StudyPlan(spark, folder)
    return validation.age_group_balance(dims.normalize_attributes(plan.subjects), plan.flagged)


def derived_exclusion_list(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects with any shortfall, to exclude instead of the hand-kept list."""
    plan = StudyPlan(spark, folder)
    return validation.derived_exclusion_list(validation.missing_trials(plan.trials, plan.design))


def validate_study(spark: SparkSession, folder: str,
                   expected_participants: int = validation.EXPECTED_PARTICIPANTS) -> DataFrame:
    """One nested report of missing trials and age-group balance; it never fails the study.

    ``validation.report_json`` turns the row into a JSON document.
    """
    plan = StudyPlan(spark, folder)
    return validation.validation_report(
        validation.dataset_counts(plan.manifest, plan.design, expected_participants),
        validation.missing_trials(plan.trials, plan.design),
        validation.age_group_balance(dims.normalize_attributes(plan.subjects), plan.flagged))


def validate_study_json(spark: SparkSession, folder: str,
                        expected_participants: int = validation.EXPECTED_PARTICIPANTS) -> DataFrame:
    """The study check as one JSON document (column ``report``), for logs and hand-off."""
    return validation.report_json(validate_study(spark, folder, expected_participants))


def exclusion_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The flagged list next to the subjects that actually miss trials."""
    plan = StudyPlan(spark, folder)
    derived = validation.derived_exclusion_list(validation.missing_trials(plan.trials, plan.design))
    return validation.exclusion_list_audit(plan.flagged, derived, plan.manifest)


# --- data quality ----------------------------------------------------------------------------

def subject_attribute_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Subjects whose manifest lines disagree on an attribute."""
    return quality.subject_attribute_conflicts(StudyPlan(spark, folder).manifest)


def sample_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed file: lines landed, repeated, unparsable, or without usable coordinates."""
    plan = StudyPlan(spark, folder)
    return quality.sample_line_quality(plan.files, plan.lines)


def quarantine_bad_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Data lines that did not parse, with their file and trial, set aside in their own table.

    The table is written to ``out_dir`` (a fresh folder under the shared checkpoint
    folder by default) and returned as read back from there.
    """
    plan = StudyPlan(spark, folder)
    out_dir = out_dir or shared_dir(spark, "quarantine")
    quality.quarantine_bad_lines(plan.lines, plan.manifest).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def unlisted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files in the study folder that no manifest line names."""
    plan = StudyPlan(spark, folder)
    return quality.unlisted_files(plan.files, plan.manifest, plan.lines)


# --- age-group classification ---------------------------------------------------------------

def subject_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each subject's total COP travel per cohort and condition group."""
    return StudyPlan(spark, folder).features


def feature_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled feature vectors and labels of the two classifier variants."""
    return StudyPlan(spark, folder).feature_sets


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of subjects per cohort and condition group."""
    return StudyPlan(spark, folder).split


def svm_fit(spark: SparkSession, folder: str) -> DataFrame:
    """A soft-margin linear classifier per cohort, condition group and feature set."""
    return StudyPlan(spark, folder).models.select(*svm.FIT_COLUMNS)


def svm_score(spark: SparkSession, folder: str) -> DataFrame:
    """Decision value and predicted age group of every test subject under each model."""
    return StudyPlan(spark, folder).scores


def model_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy and F1 for Young of every fitted model."""
    return StudyPlan(spark, folder).model_metrics


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """True against predicted counts per fitted model, zeros included."""
    plan = StudyPlan(spark, folder)
    return svm.confusion_matrix(plan.models, plan.scores)


def decision_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Plot range of each model's test points, padded by one unit."""
    return StudyPlan(spark, folder).bounds


def decision_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Decision values of each fitted model on a 100 by 100 grid over its plot range."""
    plan = StudyPlan(spark, folder)
    return svm.decision_grid(plan.models, plan.bounds)


def model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Printable accuracy and F1 of every model, pooled group first."""
    plan = StudyPlan(spark, folder)
    return svm.model_report(plan.model_metrics, plan.group_order)


def best_t_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and F1 with and without the balance score, side by side."""
    return svm.best_t_effect(StudyPlan(spark, folder).model_metrics)


def age_group_classification(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Train and evaluate every Young-versus-Old model; write models, predictions, metrics, report.

    Results go to ``out_dir`` (a fresh folder under the shared checkpoint folder by
    default) as Parquet tables ``models``, ``predictions``, ``metrics`` and ``report``.
    """
    plan = StudyPlan(spark, folder)
    out_dir = out_dir or shared_dir(spark, "classification")
    plan.models.select(*svm.FIT_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/models")
    plan.scores.write.mode("overwrite").parquet(f"{out_dir}/predictions")
    metrics_table = plan.model_metrics
    metrics_table.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    svm.model_report(metrics_table, plan.group_order).write.mode("overwrite").parquet(f"{out_dir}/report")
    written = spark.read.parquet(f"{out_dir}/metrics")
    keys = list(features.MODEL_KEY)
    return (plan.feature_sets.select(*keys).distinct()
            .join(plan.models.select(*keys, "status", "n_train"), keys, "left")
            .join(written, keys, "left")
            .select(*keys, "status", "n_train", "n_test", "accuracy", "f1"))


def cross_validated_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and F1 of every kind of model when each subject is held out once."""
    return evaluation.cross_validated_classification(StudyPlan(spark, folder).feature_sets)


def predict_unlabelled_subjects(spark: SparkSession, folder: str) -> DataFrame:
    """The age group that each fitted model gives to subjects without a usable label."""
    plan = StudyPlan(spark, folder)
    return evaluation.predict_unlabelled_subjects(plan.models, plan.features)


def prediction_dashboard_data(spark: SparkSession, folder: str) -> DataFrame:
    """Everything the prediction view shows for subjects not flagged, for both models of every group.

    ``kind`` tells the rows apart: the decision surface ('grid'), the test subjects ('point'),
    the confusion counts ('confusion') and accuracy and F1 ('metrics'). Columns that a kind
    does not have are null.
    """
    plan = StudyPlan(spark, folder)
    keys = list(features.MODEL_KEY)
    x = F.col("features")[0]
    points = plan.scores.join(plan.feature_sets.select(*keys, "subject_id", "features"), [*keys, "subject_id"])
    parts = {
        "grid": svm.decision_grid(plan.models, plan.bounds),
        "point": points.withColumns({"x": x, "y": F.coalesce(F.try_element_at("features", F.lit(2)), x)}),
        "confusion": svm.confusion_matrix(plan.models, plan.scores)
        .withColumnRenamed("predicted_label", "predicted"),
        "metrics": plan.model_metrics.withColumnRenamed("n_test", "n"),
    }
    out = None
    for kind, rows in parts.items():
        rows = rows.where(F.col("cohort") == features.WITHOUT_INCOMPLETE).withColumn("kind", F.lit(kind))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("condition_group", "feature_set", "kind", "subject_id", "i", "j", "x", "y",
                      "decision_value", "true_label", "predicted", "n", "accuracy", "f1")


# --- store and streams ---------------------------------------------------------------------

def ingest_study(spark: SparkSession, folder: str) -> DataFrame:
    """Load the study into its Parquet store once (under the shared folder); the sample table."""
    return ingest.ingest_study(spark, folder).select(*SAMPLE_COLUMNS)


def upsert_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load files landed by the median landing time, then merge the later ones by trial."""
    return ingest.upsert_landed_files(spark, folder).select(*SAMPLE_COLUMNS)


def store_read_trial_from_store(spark: SparkSession, folder: str, trial_id: str = DEFAULT_TRIAL) -> DataFrame:
    """One trial's series from the written store, without reading the other trials."""
    return ingest.study_store(spark, folder).read_key(ingest.SAMPLES, trial_id).select(*SAMPLE_COLUMNS)


def merge_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The sample table once each file's newest delivery has replaced the older one whole."""
    return ingest.redelivered_store(spark, folder).read(ingest.SAMPLES).select(*SAMPLE_COLUMNS)


def redelivery_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Status and path length of each trial with re-delivered files, before and after."""
    return ingest.redelivery_impact(spark, folder)


def study_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded trials, samples and mean path length per condition, as the study stood at each month's end."""
    return ingest.study_versions(spark, folder)


def streaming_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sample lines into the sample store; the sample table after the stream."""
    return streams.streaming_ingest(spark, folder).select(*SAMPLE_COLUMNS)


def streaming_ingest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Load status of every manifest line, kept current as files and lines stream in."""
    return streams.streaming_ingest_status(spark, folder)


def streaming_trial_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Trial path metrics kept current while sample lines stream in."""
    return streams.streaming_trial_metrics(spark, folder)


def streaming_condition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trials per subject and condition while manifest lines stream in."""
    return streams.streaming_condition_counts(spark, folder)


def svm_exact_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Optimal weights and intercept of every Young-versus-Old model, with the objective.

    ``gap`` is how far the objective can be above the minimum at most, proven by a lower bound.
    """
    return StudyPlan(spark, folder).models.select(*svm.FIT_COLUMNS, "gap")


# --- DuckDB SQL stating the same result over the raw tables, used by the tests -----------------------

TRIAL_METRICS_SQL = metrics.trial_metrics_sql(samples.TRIAL_PATH_METRICS_SQL)
METRICS_WITH_CONDITION_SQL = TRIAL_METRICS_SQL

PATH_LENGTHS_BY_AGE_SQL = f"""
SELECT trial_id, subject_id, age, path_length, avg_speed FROM ({TRIAL_METRICS_SQL})
"""

EXCLUDE_INCOMPLETE_SQL = f"""
SELECT * FROM ({TRIAL_METRICS_SQL})
WHERE subject_id NOT IN (SELECT subject FROM flagged_subjects)
"""

SUBJECT_AGES_SQL = f"""
SELECT subject_id, any_value(age) AS age FROM ({TRIAL_METRICS_SQL}) GROUP BY subject_id
"""

POOL_CONDITIONS_SQL = f"""
SELECT condition AS condition_group, trial_id, subject_id, path_length FROM ({TRIAL_METRICS_SQL})
UNION ALL
SELECT 'All Conditions', trial_id, subject_id, path_length FROM ({TRIAL_METRICS_SQL})
"""

LABELLED_SAMPLES_SQL = f"""
WITH smp AS ({samples.STORED_SAMPLES_SQL}),
{metrics._DIMS_SQL}
SELECT smp.trial_id, smp.sample_idx, t.subject_id, t.condition, s.age_group, s.best_t,
       smp.cop_distance
FROM smp JOIN t ON t.trial_id = smp.trial_id LEFT JOIN s ON s.subject_id = t.subject_id
WHERE t.subject_id NOT IN (SELECT subject FROM flagged_subjects)
"""

AGE_BIN_EDGES_SQL = binning.age_bin_edges_sql(SUBJECT_AGES_SQL, (4,))
AGE_BIN_LABELS_SQL = binning.age_bin_labels_sql(AGE_BIN_EDGES_SQL)
ASSIGN_AGE_BINS_SQL = binning.assign_age_bins_sql(TRIAL_METRICS_SQL, AGE_BIN_EDGES_SQL,
                                                  AGE_BIN_LABELS_SQL)
_SWEEP_EDGES_SQL = binning.age_bin_edges_sql(SUBJECT_AGES_SQL, binning.SWEEP_BINS)
AGE_BIN_SWEEP_SQL = f"""
SELECT n_bins, trial_id, bin_idx, age_bin, age, condition, path_length, avg_speed
FROM ({binning.assign_age_bins_sql(TRIAL_METRICS_SQL, _SWEEP_EDGES_SQL,
                                   binning.age_bin_labels_sql(_SWEEP_EDGES_SQL))})
"""
AGE_BIN_ORDER_SQL = f"""
SELECT n_bins, age_bin, CAST(row_number() OVER (PARTITION BY n_bins ORDER BY age_bin) AS INTEGER) AS position
FROM (SELECT DISTINCT n_bins, age_bin FROM ({ASSIGN_AGE_BINS_SQL}))
"""

VISION_EFFECT_BY_AGE_SQL = metrics.vision_effect_sql(ASSIGN_AGE_BINS_SQL)
SUMMARY_BY_BIN_SQL = summary.summary_sql(ASSIGN_AGE_BINS_SQL, ("metric", "age_bin"))
SUMMARY_BY_BIN_CONDITION_SQL = summary.summary_sql(ASSIGN_AGE_BINS_SQL,
                                                   ("metric", "age_bin", "condition"))
SWAY_BY_AGE_QUARTILE_SQL = f"""
SELECT age_bin, condition, mean AS mean_path_length, std AS std_path_length, n_trials,
       mean_age, n_subjects
FROM ({summary.summary_sql(ASSIGN_AGE_BINS_SQL, ("age_bin", "condition"), ("path_length",))})
"""
COMPLETE_COHORT_SUMMARY_SQL = summary.summary_sql(
    f"SELECT * FROM ({ASSIGN_AGE_BINS_SQL}) WHERE subject_id NOT IN (SELECT subject FROM flagged_subjects)",
    ("age_bin", "condition"), ("path_length",))
_SWEEP_BINNED_SQL = binning.assign_age_bins_sql(TRIAL_METRICS_SQL, _SWEEP_EDGES_SQL,
                                                binning.age_bin_labels_sql(_SWEEP_EDGES_SQL))
DASHBOARD_SUMMARIES_SQL = f"""
SELECT n_bins, false AS split, CAST(NULL AS VARCHAR) AS condition, metric, age_bin,
       mean, std, n_trials, mean_age, n_subjects
FROM ({summary.summary_sql(_SWEEP_BINNED_SQL, ("n_bins", "metric", "age_bin"))})
UNION ALL
SELECT n_bins, true, condition, metric, age_bin, mean, std, n_trials, mean_age, n_subjects
FROM ({summary.summary_sql(_SWEEP_BINNED_SQL, ("n_bins", "metric", "age_bin", "condition"))})
"""
BOX_STATS_SQL = summary.box_stats_sql(ASSIGN_AGE_BINS_SQL, ("metric", "age_bin"))
BOX_STATS_BY_CONDITION_SQL = summary.box_stats_sql(ASSIGN_AGE_BINS_SQL,
                                                   ("metric", "age_bin", "condition"))

SUBJECT_FEATURES_SQL = features.subject_features_sql(TRIAL_METRICS_SQL)
FEATURE_SETS_SQL = features.feature_sets_sql(SUBJECT_FEATURES_SQL)
TRAIN_TEST_SPLIT_SQL = features.train_test_split_sql(FEATURE_SETS_SQL)
