"""The distributed SVM against closed-form optima and a brute-force search (made-up points)."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from swaykit.operators import svm

ROW_SCHEMA = "cohort string, condition_group string, feature_set string, x1 double, x2 double, y double, dim int"


def fit(spark, rows):
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    return {r["condition_group"]: r for r in svm.fit_linear_svm(df).collect()}


def one_feature(name, old, young):
    return ([("c", name, "COP only", float(x), 0.0, -1.0, 1) for x in old]
            + [("c", name, "COP only", float(x), 0.0, 1.0, 1) for x in young])


def objective(X, y, w, b):
    return 0.5 * float(np.dot(w, w)) + float(np.maximum(0.0, 1 - y * (X @ w + b)).sum())


def brute_force(X, y):
    """Coordinate search with shrinking steps from several starts (no solver library)."""
    best = None
    for start in ([0.0, 0.0, 0.0], [0.01, 0.1, -5.0], [0.02, 0.3, -12.0]):
        theta = np.array(start)
        step = np.array([0.01, 0.1, 1.0])
        f = objective(X, y, theta[:2], theta[2])
        while step.max() > 1e-10:
            moved = False
            for d in range(3):
                for sign in (1, -1):
                    cand = theta.copy()
                    cand[d] += sign * step[d]
                    fc = objective(X, y, cand[:2], cand[2])
                    if fc < f:
                        theta, f, moved = cand, fc, True
            if not moved:
                step /= 2
        best = f if best is None else min(best, f)
    return best


def test_closed_form_cases(spark):
    got = fit(spark, one_feature("separable", [0, 1], [3, 4]) + one_feature("binds", [0], [1])
              + one_feature("large", [1600, 3000], [1000, 1400]))
    assert got["separable"]["weights"][0] == pytest.approx(1.0, rel=1e-3)
    assert got["separable"]["intercept"] == pytest.approx(-2.0, rel=1e-3)
    assert got["binds"]["weights"][0] == pytest.approx(1.0, rel=1e-3)
    assert -1.0 - 1e-6 <= got["binds"]["intercept"] <= 1e-6
    assert got["large"]["weights"][0] == pytest.approx(-0.01, rel=1e-3)
    assert got["large"]["intercept"] == pytest.approx(15.0, rel=1e-3)
    assert all(got[name]["gap"] <= 1e-6 * got[name]["objective"] for name in ("separable", "binds", "large"))


def test_two_features_reach_the_minimum(spark):
    rng = np.random.default_rng(3)
    label = rng.random(200) < 0.5
    X = np.column_stack([rng.normal(300 + 80 * label, 60), rng.normal(20 + 3 * label, 3)])
    y = np.where(label, 1.0, -1.0)
    rows = [("c", "two", "COP + Best_T", float(a), float(b), float(t), 2) for (a, b), t in zip(X, y)]
    model = fit(spark, rows)["two"]
    w = np.array(model["weights"])
    assert model["objective"] == pytest.approx(objective(X, y, w, model["intercept"]), rel=1e-9)
    assert model["objective"] <= brute_force(X, y) * 1.01
    assert model["objective"] <= brute_force(X, y) + 1e-6
    assert model["gap"] <= 1e-6


def test_hundreds_of_rows_on_the_margin(spark):
    # The best line through 0 and 1 has all 600 of these rows exactly on its margin.
    got = fit(spark, one_feature("margin", [0.0] * 300, [1.0] * 300)
              + one_feature("mixed", [0.0, 1.0] * 150, [0.0, 1.0] * 150))
    assert got["margin"]["weights"] == pytest.approx([2.0], abs=1e-4)
    assert got["margin"]["intercept"] == pytest.approx(-1.0, abs=1e-4)
    assert got["margin"]["objective"] == pytest.approx(2.0, abs=1e-6)
    assert got["mixed"]["objective"] == pytest.approx(600.0, abs=1e-6)
    assert all(model["gap"] <= 1e-6 for model in got.values())


def test_one_class_is_reported(spark):
    got = fit(spark, [("c", "same", "COP only", 1.0, 0.0, 1.0, 1), ("c", "same", "COP only", 2.0, 0.0, 1.0, 1)])
    assert got["same"]["status"] == "one_class" and got["same"]["weights"] is None


def test_decision_grid_covers_bounds(spark):
    models = spark.createDataFrame([("c", "g", "COP only", "ok", 3, [2.0], -1.0, 0.0, 0.0)], svm.model_schema())
    bounds = spark.createDataFrame([("c", "g", "COP only", 0.0, 9.9, 0.0, 9.9)],
                                   "cohort string, condition_group string, feature_set string, "
                                   "x_min double, x_max double, y_min double, y_max double")
    grid = svm.decision_grid(models, bounds)
    assert grid.count() == 10000
    corner = grid.where((F.col("i") == 99) & (F.col("j") == 0)).collect()[0]
    assert corner["x"] == pytest.approx(9.9) and corner["decision_value"] == pytest.approx(2 * 9.9 - 1)


def test_a_nan_feature_spoils_only_its_own_model(spark):
    models = fit(spark, one_feature("good", [1, 2, 3], [7, 8, 9])
                 + one_feature("spoilt", [1, float("nan"), 3], [7, 8, 9]))
    assert models["good"]["status"] == svm.STATUS_OK
    assert models["good"]["weights"] == pytest.approx([0.5], abs=1e-6)
    assert models["spoilt"]["status"] == svm.STATUS_NOT_FINITE
    assert models["spoilt"]["weights"] is None
