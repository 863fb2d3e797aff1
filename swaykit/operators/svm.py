"""Soft-margin linear SVMs (Young against Old), trained for all models at once.

Objective per model: ``0.5*|w|^2 + C * sum(max(0, 1 - y*(w.x + b)))`` with ``y = +1`` for
Young and ``-1`` for Old, unscaled features and an unpenalised intercept.

Training uses cutting planes. The rows stay on the executors, and each pass over them is one
grouped aggregation for all models (cohort x condition group x feature set): at a few points
per model it returns the sum of the losses and their slope. Such a plane lies below the loss
everywhere, so the lowest point of all planes together, a problem in three coefficients that
the driver solves, bounds the minimum from below. Passes go on until the best point seen is
proven to be within ``GAP`` of the minimum. ``gap`` in the result is what was proven.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swaykit.functions.columns import OLD, POOLED_GROUP, YOUNG
from swaykit.operators.features import COP_BEST_T, COP_ONLY, MODEL_KEY

STATUS_OK = "ok"
STATUS_ONE_CLASS = "one_class"
STATUS_NOT_FINITE = "not_finite"  # a feature is NaN or infinite, so no objective has a value
GAP = 1e-9  # wanted distance to the minimum, as a share of the objective
STEPS = 100  # of the interior-point method, which takes 10 to 20; the bound holds after any number
POINTS = 12  # of the way to the lowest point of the planes, tried in the next pass
FIT_COLUMNS = ("cohort", "condition_group", "feature_set", "status", "n_train", "weights",
               "intercept", "objective")


def model_schema(keys: Sequence[str] = MODEL_KEY) -> T.StructType:
    """One row per model: its keys and what the fit found."""
    return T.StructType([*[T.StructField(k, T.StringType()) for k in keys],
                         T.StructField("status", T.StringType()),
                         T.StructField("n_train", T.LongType()),
                         T.StructField("weights", T.ArrayType(T.DoubleType())),
                         T.StructField("intercept", T.DoubleType()),
                         T.StructField("objective", T.DoubleType()),
                         T.StructField("gap", T.DoubleType())])


def training_rows(sets: DataFrame, split: DataFrame) -> DataFrame:
    """Training rows per model: x1, x2 (0 for one feature), y in {-1, +1}, dim."""
    keys = ["cohort", "condition_group"]
    train = sets.join(split.where(~F.col("is_test")).select(*keys, "subject_id"), [*keys, "subject_id"])
    return train.select(*MODEL_KEY, *solver_columns())


def solver_columns() -> list:
    """``features`` and ``label`` as the solver takes them."""
    return [F.col("features")[0].alias("x1"),
            F.coalesce(F.try_element_at("features", F.lit(2)), F.lit(0.0)).alias("x2"),
            (F.col("label") * 2 - 1).alias("y"), F.size("features").alias("dim")]


def lowest_point(planes: np.ndarray, ridge: np.ndarray) -> tuple[list[np.ndarray], float]:
    """Minimise ``0.5 * sum(ridge * w^2) + max(height - slope . (w, b))`` over all planes.

    A row of ``planes`` is a slope in (w1, w2, b) and a height. Returns the points on the way
    to the minimum, the last one nearest, and a proven lower bound of it. The way, that of an
    interior-point method, keeps off the planes, so its points make good next trials.
    """
    slope, height = planes[:, :3], planes[:, 3]
    sides = np.column_stack([slope, np.ones(len(planes))])
    curve = np.diag([*ridge, 0.0, 0.0])
    x = np.array([0.0, 0.0, 0.0, height.max() + 1])  # w1, w2, b and a level above all planes
    slack, price = sides @ x - height, np.full(len(planes), 1 / len(planes))
    way, bound = [], -np.inf

    def step(target: np.ndarray | float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        push = (target - slack * price) / slack
        steep = curve @ x + [0, 0, 0, 1] - sides.T @ price
        normal = curve + sides.T @ (sides * (price / slack)[:, None])
        unit = np.sqrt(normal.diagonal())  # losses can be a million times smaller than heights
        dx = np.linalg.lstsq(normal / np.outer(unit, unit), (sides.T @ push - steep) / unit,
                             rcond=0)[0] / unit
        return dx, sides @ dx, push - price * (sides @ dx) / slack

    def reach(values: np.ndarray, change: np.ndarray) -> float:
        falls = change < 0
        return min(1.0, 0.995 * np.min(-values[falls] / change[falls], initial=np.inf))

    for _ in range(STEPS):
        way.append(x[:3].copy())
        # Prices that add up to one and balance the intercept prove a bound.
        share = price / price.sum()
        tilt = share @ slope[:, 2]
        against = np.argmin(slope[:, 2] * np.sign(tilt))
        part = tilt / (tilt - slope[against, 2]) if tilt else 0.0
        share = (1 - part) * share
        share[against] += part
        proven = share @ height - 0.5 * ((share @ slope[:, :2]) ** 2 / ridge).sum()
        bound = max(bound, proven)
        here = 0.5 * (ridge * x[:2] ** 2).sum() + (height - slope @ x[:3]).max()
        if here - bound <= 0.1 * GAP * here or slack @ price <= 1e-18:  # the limit of double precision
            break
        _, ds, dz = step(0.0)
        mean = (slack * price).mean()
        ahead = ((slack + reach(slack, ds) * ds) * (price + reach(price, dz) * dz)).mean()
        dx, ds, dz = step(mean * (ahead / mean) ** 3 - ds * dz)
        along, across = reach(slack, ds), reach(price, dz)
        x, slack, price = x + along * dx, slack + along * ds, price + across * dz
    return way, bound


class Fit:
    """What the driver knows of one model: its planes, its best point and the bound.

    Points are in centred features of unit spread, and losses are means over the rows.
    """

    def __init__(self, info, c: float):
        self.n, self.dim, self.c = info["n"], info["dim"], c
        self.centre = np.array([info["m1"], info["m2"]])
        self.spread = np.array([info["s1"] or 1.0, info["s2"] or 1.0])
        self.status = (STATUS_ONE_CLASS if not (info["pos"] and info["neg"])
                       else STATUS_OK if np.isfinite([*self.centre, *self.spread]).all()
                       else STATUS_NOT_FINITE)
        self.ridge = 1 / (self.spread ** 2 * c * self.n)
        self.planes = np.zeros((1, 4))  # no loss is negative
        self.best, self.value, self.bound = np.zeros(3), np.inf, 0.0
        # Both signs of the intercept, so that the planes have a lowest point.
        self.trials = [np.zeros(3), np.array([0.0, 0.0, 2.0]), np.array([0.0, 0.0, -2.0])]
        self.open = self.status == STATUS_OK

    def coefficients(self, point: np.ndarray) -> tuple[float, float, float]:
        """A point as w1, w2 and b for the features as they are."""
        w = point[:2] / self.spread
        return float(w[0]), float(w[1]), float(point[2] - w @ self.centre)

    def learn(self, sums: list) -> None:
        """Take in the sums at the trial points and choose the next ones."""
        before = self.value, self.bound, len(np.unique(self.planes.round(12), axis=0))
        planes = []
        for r in sums:
            point = self.trials[r["trial"]]
            value = 0.5 * (self.ridge * point[:2] ** 2).sum() + r["loss"] / self.n
            if value < self.value:
                self.best, self.value = point, value
            slope = (np.array([r["yx1"], r["yx2"]]) - self.centre * r["y"]) / self.spread
            planes.append(np.array([*slope, r["y"], r["inside"]]) / self.n)
        self.planes = np.unique(np.vstack([self.planes, *planes]), axis=0)
        way, bound = lowest_point(self.planes, self.ridge)
        self.bound = max(self.bound, bound)
        # A pass that finds nothing new has reached the limit of double precision.
        after = self.value, self.bound, len(np.unique(self.planes.round(12), axis=0))
        self.open = self.value - self.bound > GAP * self.value and after != before
        self.trials = way[-POINTS:] + [self.best + t * (way[-1] - self.best) for t in (0.5, 0.25, 0.1)]

    def row(self) -> tuple:
        if self.status != STATUS_OK:
            return self.status, self.n, None, None, None, None
        w1, w2, b = self.coefficients(self.best)
        scale = self.c * self.n
        return (self.status, self.n, [w1, w2][:self.dim], b, float(self.value * scale),
                float(max(self.value - self.bound, 0.0) * scale))


def fit_linear_svm(rows: DataFrame, c: float = 1.0, keys: Sequence[str] = MODEL_KEY) -> DataFrame:
    """Fit one linear SVM for each combination of ``keys``, text columns of ``rows`` (see :func:`training_rows`).

    Returns one row per model: status, n_train, weights, intercept, the objective at them and
    ``gap``, how far above the minimum it can be at most. A model whose rows are all of one
    class is 'one_class', and one with a NaN or infinite feature 'not_finite'; neither has
    weights, and neither keeps the others from being fitted.
    """
    spark = rows.sparkSession
    keys = list(keys)
    y, x1, x2 = F.col("y"), F.col("x1"), F.col("x2")
    fits = {tuple(r[k] for k in keys): Fit(r, c) for r in rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.count_if(y > 0).alias("pos"), F.count_if(y < 0).alias("neg"),
        F.max("dim").alias("dim"), F.avg(x1).alias("m1"), F.avg(x2).alias("m2"),
        F.stddev_pop(x1).alias("s1"), F.stddev_pop(x2).alias("s2")).collect()}
    trial_schema = ", ".join(f"{k} string" for k in keys) + ", trial int, w1 double, w2 double, b double"
    slack = 1 - y * (F.col("w1") * x1 + F.col("w2") * x2 + F.col("b"))

    def inside(value):
        return F.sum(F.when(F.col("slack") > 0, value).otherwise(0.0))

    while any(fit.open for fit in fits.values()):
        trials = spark.createDataFrame(
            [(*k, i, *fit.coefficients(point)) for k, fit in fits.items() if fit.open
             for i, point in enumerate(fit.trials)], trial_schema)
        sums: dict = {}
        for r in (rows.join(trials, keys).withColumn("slack", slack).groupBy(*keys, "trial").agg(
                inside(F.col("slack")).alias("loss"), inside(F.lit(1.0)).alias("inside"),
                inside(y).alias("y"), inside(y * x1).alias("yx1"), inside(y * x2).alias("yx2")).collect()):
            sums.setdefault(tuple(r[k] for k in keys), []).append(r)
        for key, found in sums.items():
            fits[key].learn(found)
    return spark.createDataFrame([(*k, *fit.row()) for k, fit in fits.items()], model_schema(keys))


def decision_value(weights, intercept, features):
    """w . x + b for array columns of equal length."""
    dot = F.aggregate(F.zip_with(weights, features, lambda w, x: w * x), F.lit(0.0), lambda a, v: a + v)
    return dot + intercept


def predicted_group(value: str = "decision_value"):
    """'Young' above 0, else 'Old'. Spark holds NaN to be above every number; here it is not."""
    return F.when((F.col(value) > 0) & ~F.isnan(value), YOUNG).otherwise(OLD)


def svm_score(models: DataFrame, sets: DataFrame, split: DataFrame) -> DataFrame:
    """Decision value and predicted group of every test subject under each fitted model."""
    keys = ["cohort", "condition_group"]
    test = sets.join(split.where(F.col("is_test")).select(*keys, "subject_id"), [*keys, "subject_id"])
    ok = models.where(F.col("status") == STATUS_OK).select(*MODEL_KEY, "weights", "intercept")
    scored = test.join(ok, list(MODEL_KEY)).withColumn(
        "decision_value", decision_value(F.col("weights"), F.col("intercept"), F.col("features")))
    return scored.select(*MODEL_KEY, "subject_id",
                         F.when(F.col("label") == 1.0, YOUNG).otherwise(OLD).alias("true_label"),
                         "decision_value",
                         predicted_group().alias("predicted"))


def model_metrics(models: DataFrame, scores: DataFrame) -> DataFrame:
    """Hold-out accuracy and F1 for Young (0 when undefined) of every fitted model."""
    agg = scores.groupBy(*MODEL_KEY).agg(F.count(F.lit(1)).alias("n_test"), accuracy().alias("accuracy"), f1().alias("f1"))
    ok = models.where(F.col("status") == STATUS_OK).select(*MODEL_KEY)
    return ok.join(agg, list(MODEL_KEY), "left").select(
        *MODEL_KEY, F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "accuracy",
        F.coalesce("f1", F.lit(0.0)).alias("f1"))


def accuracy():
    """The share of scored rows that are predicted right."""
    return F.avg((F.col("true_label") == F.col("predicted")).cast("double"))


def f1():
    """F1 for the class Young over scored rows; 0 when undefined."""
    young = (F.col("true_label") == YOUNG).cast("int") + (F.col("predicted") == YOUNG).cast("int")
    return F.coalesce(F.try_divide(2.0 * F.count_if(young == 2), F.sum(young).cast("double")), F.lit(0.0))


def confusion_matrix(models: DataFrame, scores: DataFrame) -> DataFrame:
    """Four rows per fitted model: counts of each (true, predicted) pair, zeros included."""
    pairs = F.array(*[F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted_label"))
                      for t in (YOUNG, OLD) for p in (YOUNG, OLD)])
    grid = (models.where(F.col("status") == STATUS_OK).select(*MODEL_KEY, F.explode(pairs).alias("_p"))
            .select(*MODEL_KEY, "_p.true_label", "_p.predicted_label"))
    counts = (scores.groupBy(*MODEL_KEY, "true_label", F.col("predicted").alias("predicted_label"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, [*MODEL_KEY, "true_label", "predicted_label"], "left")
            .select(*MODEL_KEY, "true_label", "predicted_label",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def decision_bounds(models: DataFrame, sets: DataFrame, split: DataFrame) -> DataFrame:
    """Range of each fitted model's test points, padded by 1; one-feature models repeat x for y."""
    keys = ["cohort", "condition_group"]
    test = sets.join(split.where(F.col("is_test")).select(*keys, "subject_id"), [*keys, "subject_id"])
    ok = models.where(F.col("status") == STATUS_OK).select(*MODEL_KEY)
    two = F.size("features") > 1
    agg = test.join(ok, list(MODEL_KEY), "left_semi").groupBy(*MODEL_KEY).agg(
        (F.min(F.col("features")[0]) - 1).alias("x_min"), (F.max(F.col("features")[0]) + 1).alias("x_max"),
        (F.min(F.when(two, F.col("features")[1])) - 1).alias("_y_min"),
        (F.max(F.when(two, F.col("features")[1])) + 1).alias("_y_max"))
    return agg.select(*MODEL_KEY, "x_min", "x_max",
                      F.coalesce("_y_min", "x_min").alias("y_min"),
                      F.coalesce("_y_max", "x_max").alias("y_max"))


def decision_grid(models: DataFrame, bounds: DataFrame, size: int = 100) -> DataFrame:
    """Decision values on a size x size grid over each model's bounds, ends included."""
    steps = F.sequence(F.lit(0), F.lit(size - 1))
    grid = (bounds.join(models.select(*MODEL_KEY, "weights", "intercept"), list(MODEL_KEY))
            .select("*", F.explode(steps).alias("i")).select("*", F.explode(steps).alias("j")))
    x = F.col("x_min") + F.col("i") * (F.col("x_max") - F.col("x_min")) / (size - 1)
    y = F.col("y_min") + F.col("j") * (F.col("y_max") - F.col("y_min")) / (size - 1)
    grid = grid.withColumn("x", x).withColumn("y", y)
    value = (F.col("weights")[0] * F.col("x")
             + F.when(F.size("weights") > 1, F.col("weights")[1] * F.col("y")).otherwise(0.0)
             + F.col("intercept"))
    return grid.select(*MODEL_KEY, F.col("i").cast("int"), F.col("j").cast("int"), "x", "y",
                       value.alias("decision_value"))


def with_all_models(fitted: DataFrame, sets: DataFrame) -> DataFrame:
    """Fit results for every model key of ``sets``; keys with no training rows are 'one_class'."""
    keys = sets.select(*MODEL_KEY).distinct()
    return keys.join(fitted, list(MODEL_KEY), "left").select(
        *MODEL_KEY, F.coalesce("status", F.lit(STATUS_ONE_CLASS)).alias("status"),
        F.coalesce("n_train", F.lit(0)).cast("long").alias("n_train"),
        "weights", "intercept", "objective", "gap")


def model_report(model_metrics: DataFrame, group_order: DataFrame) -> DataFrame:
    """Printable accuracy ('60.00%') and F1 ('0.67') with a position per cohort.

    ``group_order`` holds cohort, condition_group and first_trial (the group's smallest
    trial id); the pooled group comes first, then groups by first_trial, and 'COP only'
    before 'COP + Best_T'. Numbers round half to even on their exact binary value.
    """
    order = Window.partitionBy("cohort").orderBy(
        (F.col("condition_group") != POOLED_GROUP), F.col("first_trial"), F.col("condition_group"),
        (F.col("feature_set") != COP_ONLY))
    return (model_metrics.join(group_order, ["cohort", "condition_group"], "left")
            .select(*MODEL_KEY, F.row_number().over(order).cast("int").alias("position"),
                    F.concat(F.format_number(F.col("accuracy") * 100, 2), F.lit("%")).alias("accuracy_text"),
                    F.format_number("f1", 2).alias("f1_text")))


def best_t_effect(model_metrics: DataFrame) -> DataFrame:
    """Accuracy and F1 of both feature sets side by side, with the gain from adding best_t."""
    keys = ["cohort", "condition_group"]
    one = model_metrics.where(F.col("feature_set") == COP_ONLY).select(
        *keys, F.col("accuracy").alias("accuracy_cop"), F.col("f1").alias("f1_cop"))
    two = model_metrics.where(F.col("feature_set") == COP_BEST_T).select(
        *keys, F.col("accuracy").alias("accuracy_cop_best_t"), F.col("f1").alias("f1_cop_best_t"))
    return one.join(two, keys).select(
        *keys, "accuracy_cop", "accuracy_cop_best_t", "f1_cop", "f1_cop_best_t",
        (F.col("accuracy_cop_best_t") - F.col("accuracy_cop")).alias("accuracy_gain"),
        (F.col("f1_cop_best_t") - F.col("f1_cop")).alias("f1_gain"))
