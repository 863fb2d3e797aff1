"""Fitted models on real tables: scores, metrics and objectives recomputed by hand."""

from __future__ import annotations

import numpy as np
import pytest

from swaykit.operators import samples
from swaykit.plans import jobs
from test_svm import brute_force, objective

KEY = ("cohort", "condition_group", "feature_set")


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    models = {tuple(r[k] for k in KEY): r for r in jobs.svm_fit(spark, folder).collect()}
    sets = jobs.feature_sets(spark, folder).collect()
    split = {(r["cohort"], r["condition_group"], r["subject_id"]): r["is_test"]
             for r in jobs.train_test_split(spark, folder).collect()}
    return folder, models, sets, split


def rows_of(sets, split, key, test):
    return [r for r in sets if tuple(r[k] for k in KEY) == key
            and split[(r["cohort"], r["condition_group"], r["subject_id"])] == test]


def test_objectives_and_optimality(fitted):
    _, models, sets, split = fitted
    assert any(m["status"] == "ok" for m in models.values())
    for key, m in models.items():
        train = rows_of(sets, split, key, False)
        assert m["n_train"] == len(train)
        labels = {r["label"] for r in train}
        assert (m["status"] == "ok") == (labels == {0.0, 1.0})
        if m["status"] != "ok":
            continue
        X = np.array([list(r["features"]) + [0.0] * (2 - len(r["features"])) for r in train])
        y = np.array([1.0 if r["label"] == 1.0 else -1.0 for r in train])
        w = np.array(list(m["weights"]) + [0.0] * (2 - len(m["weights"])))
        assert m["objective"] == pytest.approx(objective(X, y, w, m["intercept"]), rel=1e-9)
        assert m["objective"] <= brute_force(X, y) * 1.01 + 1e-9


def test_scores_metrics_and_confusion(spark, fitted):
    folder, models, sets, split = fitted
    scores = {(r["cohort"], r["condition_group"], r["feature_set"], r["subject_id"]): r
              for r in jobs.svm_score(spark, folder).collect()}
    metrics = {tuple(r[k] for k in KEY): r for r in jobs.model_metrics(spark, folder).collect()}
    confusion = jobs.confusion_matrix(spark, folder).collect()
    for key, m in models.items():
        if m["status"] != "ok":
            assert key not in metrics
            continue
        test = rows_of(sets, split, key, True)
        right = tp = fp = fn = 0
        for r in test:
            s = scores[(*key, r["subject_id"])]
            value = float(np.dot(m["weights"], r["features"]) + m["intercept"])
            assert s["decision_value"] == pytest.approx(value, rel=1e-9, abs=1e-9)
            truth = "Young" if r["label"] == 1.0 else "Old"
            predicted = "Young" if s["decision_value"] > 0 else "Old"
            assert (s["true_label"], s["predicted"]) == (truth, predicted)
            right += truth == predicted
            tp += truth == predicted == "Young"
            fp += truth == "Old" and predicted == "Young"
            fn += truth == "Young" and predicted == "Old"
        got = metrics[key]
        assert got["n_test"] == len(test)
        if test:
            assert got["accuracy"] == pytest.approx(right / len(test))
        assert got["f1"] == pytest.approx(0.0 if 2 * tp + fp + fn == 0 else 2 * tp / (2 * tp + fp + fn))
        cells = [c for c in confusion if tuple(c[k] for k in KEY) == key]
        assert len(cells) == 4 and sum(c["n"] for c in cells) == len(test)


def test_prediction_view_agrees_with_itself(spark, data_dir):
    rows = jobs.prediction_dashboard_data(spark, f"{data_dir}/sf0.1").collect()
    models = {}
    for r in rows:
        models.setdefault((r["condition_group"], r["feature_set"]), {}).setdefault(r["kind"], []).append(r)
    assert len(models) == 10
    for kinds in models.values():
        (metrics,), points = kinds["metrics"], kinds["point"]
        assert metrics["n"] == len(points) == sum(r["n"] for r in kinds["confusion"])
        right = sum(p["predicted"] == p["true_label"] for p in points)
        assert metrics["accuracy"] == pytest.approx(right / len(points))
        assert len(kinds["grid"]) == 10_000
        # The surface covers the points, with one unit to spare on every side.
        for axis in "xy":
            on_grid, tested = [g[axis] for g in kinds["grid"]], [p[axis] for p in points]
            assert min(on_grid) == pytest.approx(min(tested) - 1)
            assert max(on_grid) == pytest.approx(max(tested) + 1)


def test_one_trial_is_read_without_the_others(spark, data_dir):
    df = jobs.store_read_trial(spark, f"{data_dir}/sf0.01")
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    above_scans = [plan[i - 1] for i, line in enumerate(plan) if "Relation" in line and "bad_line" in line]
    assert above_scans and all("= T0000000000.txt" in line for line in above_scans)


def test_sway_area_of_known_shapes(spark):
    nan = float("nan")
    shapes = {"square": [(0, 0), (0, 2), (2, 0), (2, 2)], "line": [(0, 0), (1, 2), (2, 4)],
              "few": [(0, 0), (1, 3), (None, 5)], "nan": [(0, 0), (1, 3), (nan, 5)]}
    df = spark.createDataFrame([(k, *(None if v is None else float(v) for v in p))
                                for k, points in shapes.items() for p in points],
                               "trial_id string, cop_x double, cop_y double")
    got = {r["trial_id"]: r["sway_area"] for r in samples.trial_sway_area(df).collect()}
    assert got["square"] == pytest.approx(3.141593 * 5.991465 * 4 / 3, rel=1e-6)
    assert got["line"] == 0 and got["few"] is None and got["nan"] != got["nan"]
