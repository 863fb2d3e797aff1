"""The Young-versus-Old classifiers on subjects they have not seen: folds, and subjects without a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.functions.columns import OLD, YOUNG
from swaykit.functions.ranking import values_at_ranks
from swaykit.operators import svm
from swaykit.operators.features import COP_BEST_T, COP_ONLY, MODEL_KEY, SPLIT_SEED, split_key
from swaykit.session import materialize

FOLDS = 5
GROUP = ["cohort", "condition_group"]


def subject_folds(sets: DataFrame, folds: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """The fold of every subject, per cohort and condition group: ``folds`` equal runs of the hold-out order.

    The first keys of the folds are found as exact order statistics, so no group is sorted in one task.
    """
    subjects = sets.select(*GROUP, "subject_id").distinct().withColumn("_key", split_key("subject_id", seed))
    firsts = subjects.groupBy(*GROUP).agg(F.count("*").alias("_n")).select(
        *GROUP, "_n", F.explode(F.sequence(F.lit(1), F.lit(folds - 1))).alias("_fold")).select(
        *GROUP, F.ceil(F.col("_fold") * F.col("_n") / folds).cast("long").alias("rank"))
    bucket = F.conv(F.substring("_key", 1, 3), 16, 10).cast("int")
    firsts = values_at_ranks(subjects.select(*GROUP, "_key"), "_key", firsts, group_cols=GROUP, bucket=bucket,
                             n_buckets=4096)
    firsts = firsts.groupBy(*GROUP).agg(F.collect_list("value").alias("_firsts"))  # one for each fold at most
    passed = F.size(F.filter("_firsts", lambda first: first <= F.col("_key")))
    return subjects.join(firsts, GROUP).select(*GROUP, "subject_id", passed.alias("fold"))


def cross_validated_classification(sets: DataFrame, folds: int = FOLDS, seed: int = SPLIT_SEED) -> DataFrame:
    """Accuracy and F1 of each kind of model when every subject is held out once.

    The models of all folds are fitted together. A fold whose training rows give no model is left out.
    """
    dealt = materialize(sets.join(subject_folds(sets, folds, seed), [*GROUP, "subject_id"]), "folds")
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda fold: fold != F.col("fold"))
    held = dealt.select(*GROUP, "fold").distinct()
    train = dealt.select(*MODEL_KEY, "features", "label", F.explode(others).alias("fold")).join(
        held, [*GROUP, "fold"], "left_semi")
    keys = [*MODEL_KEY, "fold"]
    rows = train.select(*MODEL_KEY, F.col("fold").cast("string").alias("fold"), *svm.solver_columns())
    models = svm.fit_linear_svm(materialize(rows, "fold-rows"), keys=keys).where(F.col("status") == svm.STATUS_OK)

    scored = dealt.join(models.select(*MODEL_KEY, F.col("fold").cast("int").alias("fold"), "weights", "intercept"), keys)
    scored = scored.select(
        *keys, F.when(F.col("label") == 1.0, YOUNG).otherwise(OLD).alias("true_label"),
        svm.decision_value(F.col("weights"), F.col("intercept"), F.col("features")).alias("decision_value")).withColumn(
        "predicted", svm.predicted_group())
    scored = materialize(scored, "fold-scores")
    whole = scored.groupBy(*MODEL_KEY).agg(F.count("*").alias("n_tested"), svm.accuracy().alias("accuracy"),
                                           svm.f1().alias("f1"))
    single = scored.groupBy(*keys).agg(svm.accuracy().alias("_a")).groupBy(*MODEL_KEY).agg(
        F.count("*").alias("n_folds"), F.min("_a").alias("min_accuracy"), F.max("_a").alias("max_accuracy"))
    return (sets.select(*MODEL_KEY).distinct().join(single, list(MODEL_KEY), "left").join(whole, list(MODEL_KEY), "left")
            .fillna(0, ["n_folds", "n_tested"])
            .select(*MODEL_KEY, "n_folds", "n_tested", "accuracy", "f1", "min_accuracy", "max_accuracy"))


def predict_unlabelled_subjects(models: DataFrame, features: DataFrame) -> DataFrame:
    """What every fitted model says of the subjects whose age group is neither 'Young' nor 'Old'.

    A subject without one of a model's features gets no row for that model.
    """
    rest = features.where(~F.coalesce(F.col("age_group").isin(YOUNG, OLD), F.lit(False)))
    sets = F.array(F.struct(F.lit(COP_ONLY).alias("feature_set"), F.array("cop_total").alias("features")),
                   F.struct(F.lit(COP_BEST_T).alias("feature_set"), F.array("cop_total", "best_t").alias("features")))
    rows = rest.select(*GROUP, "subject_id", "age_group", F.explode(sets).alias("_s")).select(
        *GROUP, "subject_id", "age_group", "_s.*").where(F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x)))
    ok = models.where(F.col("status") == svm.STATUS_OK).select(*MODEL_KEY, "weights", "intercept")
    value = svm.decision_value(F.col("weights"), F.col("intercept"), F.col("features"))
    return rows.join(ok, list(MODEL_KEY)).withColumn("decision_value", value).select(
        *MODEL_KEY, "subject_id", "age_group", "decision_value", svm.predicted_group().alias("predicted"))
