"""Sway of subjects compared: with their own repeats, and with age and body size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.operators.summary import metric_rows

BODY = ("age", "height_cm", "weight_kg", "male")


def repeat_reliability(trial_metrics: DataFrame) -> DataFrame:
    """How well repeated trials of a subject agree, per sway metric and condition.

    ``within_sd`` is the spread of a subject's repeats. ``icc``, the intraclass correlation, is 1 when
    repeats agree fully, and null with one subject or without any spread. Subjects with a single usable
    trial take no part. Subjects are reduced to their moments first, so a large group is never sorted.
    """
    keys = ["metric", "condition"]
    value = F.col("value")
    # The mean of equal values is that value, free of rounding.
    mean = F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))
    each = metric_rows(trial_metrics).where(value.isNotNull() & ~F.isnan(value)).groupBy(*keys, "subject_id").agg(
        F.count("*").alias("n"), mean.alias("mean"), F.var_pop(value).alias("var")).where("n > 1")
    lowest = each.groupBy(*keys).agg(F.min("mean").alias("low"))
    whole = each.join(lowest, keys).groupBy(*keys).agg(
        (F.max("low") + F.sum(F.col("n") * (F.col("mean") - F.col("low"))) / F.sum("n")).alias("m"))
    sums = each.join(whole, keys).groupBy(*keys).agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"),
        F.sum(F.col("n") * F.col("var")).alias("within"),
        F.sum(F.col("n") * F.pow(F.col("mean") - F.col("m"), F.lit(2))).alias("between"))
    msw = F.col("within") / (F.col("n") - F.col("k"))
    msb = F.try_divide(F.col("between"), F.col("k") - 1)
    n0 = F.try_divide(F.col("n") - F.col("squares") / F.col("n"), F.col("k") - 1)
    return sums.select(*keys, F.col("k").alias("n_subjects"), F.col("n").alias("n_trials"),
                       F.sqrt(msw).alias("within_sd"), F.try_divide(msb - msw, msb + (n0 - 1) * msw).alias("icc"))


def subject_speeds(trial_metrics: DataFrame) -> DataFrame:
    """Each subject's mean sway speed under each condition, over trials whose speed isn't NaN."""
    return (trial_metrics.where(F.col("avg_speed").isNotNull() & ~F.isnan("avg_speed"))
            .groupBy("condition", "subject_id").agg(F.avg("avg_speed").alias("speed")))


def adjusted_age_effect(trial_metrics: DataFrame, subjects: DataFrame) -> DataFrame:
    """Sway speed per year of age and condition, alone and with height, weight and sex allowed for.

    Both are least-squares fits over subjects with all four attributes. Spark reduces them to one row of
    means and covariances for each condition, from which the slopes follow.
    """
    def finite(name: str):
        return F.col(name).isNotNull() & (F.abs(name) < float("inf"))

    people = subjects.where(finite("age") & finite("height_cm") & finite("weight_kg") & F.col("sex").isin("F", "M")).select(
        "subject_id", "age", "height_cm", "weight_kg", (F.col("sex") == "M").cast("double").alias("male"))
    names = [*BODY, "speed"]
    moments = [F.covar_pop(a, b).alias(f"{a}-{b}") for i, a in enumerate(names) for b in names[i:]]
    rows = subject_speeds(trial_metrics).join(people, "subject_id").groupBy("condition").agg(
        F.count("*").alias("n_subjects"), *moments)

    def slopes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(r["condition"], r["n_subjects"], *age_slopes(r, names)) for _, r in batch.iterrows()],
                               columns=["condition", "n_subjects", "age_slope", "adjusted_slope", "adjusted_se"])

    return rows.mapInPandas(slopes, "condition string, n_subjects long, age_slope double, adjusted_slope double, "
                                    "adjusted_se double")


def age_slopes(moments, names: list[str]) -> tuple[float | None, float | None, float | None]:
    """The slope of speed over age, the adjusted slope and its standard error."""
    size, n = len(names), int(moments["n_subjects"])
    c = np.array([[moments["-".join(names[k] for k in sorted((i, j)))] for j in range(size)] for i in range(size)])
    x, y = c[:-1, :-1], c[:-1, -1]
    alone = y[0] / x[0, 0] if x[0, 0] > 0 else None
    spread = np.sqrt(x.diagonal())
    if n <= size or not spread.all():
        return alone, None, None
    alike = x / np.outer(spread, spread)
    if np.linalg.eigvalsh(alike)[0] < 1e-10:  # one term follows from the others
        return alone, None, None
    inverse = np.linalg.inv(alike) / np.outer(spread, spread)
    slope = inverse @ y
    rest = max(c[-1, -1] - slope @ y, 0.0)  # mean square left over
    return alone, slope[0], float(np.sqrt(rest / (n - size) * inverse[0, 0]))
