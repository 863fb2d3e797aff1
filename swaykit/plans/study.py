"""A study's derived DataFrames, built lazily and shared between jobs.

``StudyPlan`` wires the operators together: each property is one logical table of the
analysis (trials, subjects, load status, samples, trial metrics, ...), defined once
from the raw tables. Nothing runs until a job asks for rows; Catalyst then prunes what
the job does not need.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swaykit.functions.columns import DEFAULT_DT
from swaykit.operators import binning, dims, features, metrics, samples, svm
from swaykit.session import materialize
from swaykit.sources import study as sources


# Written intermediate tables per study and session, reused while the inputs are unchanged.
_WRITTEN: dict[tuple, dict[str, DataFrame]] = {}


class StudyPlan:
    """Logical tables of one study folder.

    Tables that many jobs share and that are expensive to rebuild (trial metrics,
    subject features, the split and the fitted models) are written once to the shared
    folder and reused by later jobs of the same session on the same, unchanged inputs.
    """

    def __init__(self, spark: SparkSession, folder: str, dt: float = DEFAULT_DT,
                 block_bits: int = samples.DEFAULT_BLOCK_BITS,
                 files: DataFrame | None = None, lines: DataFrame | None = None,
                 manifest: DataFrame | None = None):
        """``files``, ``lines`` and the scanned ``manifest`` replace the folder's when given (a partial load)."""
        self.spark = spark
        self._files_override = files
        self._lines_override = lines
        self._manifest_override = manifest
        self.folder = folder
        self.dt = dt
        self.block_bits = block_bits
        self._labels: dict[tuple, DataFrame] = {}
        self._cache_key = None

    def _written(self, name: str, build) -> DataFrame:
        """The table ``name``, written to the shared folder once per unchanged study."""
        if any(df is not None for df in (self._files_override, self._lines_override, self._manifest_override)):
            return materialize(build(), name)
        if self._cache_key is None:
            self._cache_key = (self.spark.sparkContext.applicationId, self.folder, self.dt,
                               self.block_bits, sources.input_signature(self.spark, self.folder))
        tables = _WRITTEN.setdefault(self._cache_key, {})
        if name not in tables:
            tables[name] = materialize(build(), name)
        return tables[name]

    # raw tables ---------------------------------------------------------------
    @cached_property
    def manifest_raw(self) -> DataFrame:
        return sources.read_manifest(self.spark, self.folder)

    @cached_property
    def files(self) -> DataFrame:
        if self._files_override is not None:
            return self._files_override
        return sources.read_files(self.spark, self.folder)

    @cached_property
    def lines(self) -> DataFrame:
        if self._lines_override is not None:
            return self._lines_override
        return sources.read_lines(self.spark, self.folder)

    @cached_property
    def design(self) -> DataFrame:
        return sources.read_design(self.spark, self.folder)

    @cached_property
    def flagged(self) -> DataFrame:
        return sources.read_flagged(self.spark, self.folder)

    # dimensions -----------------------------------------------------------------
    @cached_property
    def manifest(self) -> DataFrame:
        if self._manifest_override is not None:
            return self._manifest_override
        return dims.manifest_scan(self.manifest_raw)

    @cached_property
    def trials(self) -> DataFrame:
        return dims.trials_dim(self.manifest)

    @cached_property
    def subjects(self) -> DataFrame:
        return dims.subjects_dim(self.manifest)

    @cached_property
    def flagged_ids(self) -> DataFrame:
        return self.flagged.selectExpr("subject AS subject_id").distinct()

    # load -------------------------------------------------------------------------
    @cached_property
    def block_stats(self) -> DataFrame:
        """Rows and parse failures per file and block of lines: one pass over the lines."""
        return samples.block_line_stats(self.lines, self.block_bits)

    @cached_property
    def file_stats(self) -> DataFrame:
        return samples.file_line_stats(blocks=self.block_stats)

    @cached_property
    def status(self) -> DataFrame:
        return samples.ingest_status(self.manifest, self.files, None, self.file_stats)

    @cached_property
    def layout(self) -> DataFrame:
        return samples.loadable_files(self.manifest, self.files, None, self.file_stats)

    def samples_with(self, channels=samples.COP_CHANNELS) -> DataFrame:
        return samples.trial_samples(self.lines, self.layout, channels=channels,
                                     block_bits=self.block_bits, blocks=self.block_stats)

    @cached_property
    def samples(self) -> DataFrame:
        return self.samples_with(samples.COP_CHANNELS)

    @cached_property
    def stored_samples(self) -> DataFrame:
        return self.samples_with(samples.ALL_CHANNELS)

    # trial metrics ----------------------------------------------------------------
    @cached_property
    def path_metrics(self) -> DataFrame:
        return samples.path_metrics_from_lines(self.lines, self.layout, self.block_stats,
                                               self.block_bits, self.dt)

    @cached_property
    def trial_metrics(self) -> DataFrame:
        """Per loaded trial: subject, age, condition, path_length, avg_speed.

        Written once to the shared folder: every summary, binning and model reads it,
        often several times per plan, and it is small next to the samples.
        """
        return self._written("trial-metrics", lambda: metrics.metrics_with_condition(
            self.path_metrics, self.trials, self.subjects))

    @cached_property
    def ages(self) -> DataFrame:
        return metrics.subject_ages(self.trial_metrics, self.subjects)

    # binning ----------------------------------------------------------------------
    def edges(self, bin_counts=(binning.DEFAULT_BINS,)) -> DataFrame:
        return binning.age_bin_edges(self.ages, bin_counts)

    def labels(self, bin_counts=(binning.DEFAULT_BINS,)) -> DataFrame:
        key = tuple(bin_counts)
        if key not in self._labels:
            self._labels[key] = materialize(binning.age_bin_labels(self.edges(key)), "age-bins")
        return self._labels[key]

    def binned(self, bin_counts=(binning.DEFAULT_BINS,)) -> DataFrame:
        return binning.assign_age_bins(self.trial_metrics, self.labels(bin_counts))

    @cached_property
    def sweep(self) -> DataFrame:
        """Every trial binned for each bin count the dashboard offers."""
        return self._written("age-bin-sweep", lambda: self.binned(binning.SWEEP_BINS))

    # classification -----------------------------------------------------------------
    @cached_property
    def features(self) -> DataFrame:
        """Subject features of both cohorts, built once and written for every model step."""
        return self._written("subject-features", lambda: features.subject_features(
            self.trial_metrics, self.subjects, self.flagged))

    @cached_property
    def feature_sets(self) -> DataFrame:
        return features.feature_sets(self.features)

    @cached_property
    def split(self) -> DataFrame:
        return self._written("split", lambda: features.train_test_split(self.feature_sets))

    @cached_property
    def models(self) -> DataFrame:
        """Fitted models: weights and intercept per cohort, condition group and feature set."""
        def fit() -> DataFrame:
            rows = materialize(svm.training_rows(self.feature_sets, self.split), "training-rows")
            return svm.with_all_models(svm.fit_linear_svm(rows), self.feature_sets)
        return self._written("models", fit)

    @cached_property
    def scores(self) -> DataFrame:
        return svm.svm_score(self.models, self.feature_sets, self.split)

    @cached_property
    def model_metrics(self) -> DataFrame:
        return svm.model_metrics(self.models, self.scores)

    @cached_property
    def bounds(self) -> DataFrame:
        return svm.decision_bounds(self.models, self.feature_sets, self.split)

    @cached_property
    def group_order(self) -> DataFrame:
        """Each cohort's condition groups with their smallest trial id, for report order."""
        tagged = features.cohort_trials(self.trial_metrics, self.flagged)
        return tagged.groupBy("cohort", "condition_group").agg(F.min("trial_id").alias("first_trial"))
