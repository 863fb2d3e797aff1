"""Folds, unlabelled subjects and comparisons of subjects, against plain Python."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from swaykit.operators import evaluation, subjects, svm
from swaykit.plans import jobs
from test_svm import brute_force, objective

KEY = ("cohort", "condition_group", "feature_set")
SETS = "cohort string, condition_group string, feature_set string, subject_id long, features array<double>, label double"


def folds_of(ids):
    ranked = sorted(ids, key=lambda s: hashlib.md5(f"31:{s}".encode()).hexdigest())
    return {s: 5 * i // len(ranked) for i, s in enumerate(ranked)}


@pytest.mark.parametrize("n", [1, 3, 4, 23])
def test_folds_are_runs_of_the_holdout_order(spark, n):
    rows = [("c", "g", s, i, [1.0], 1.0) for i in range(n) for s in ("COP only", "COP + Best_T")]
    found = evaluation.subject_folds(spark.createDataFrame(rows, SETS)).collect()
    assert {r.subject_id: r.fold for r in found} == folds_of(range(n)) and len(found) == n


def test_every_subject_is_held_out_once(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    groups = defaultdict(list)
    for r in jobs.feature_sets(spark, folder).collect():
        groups[tuple(r[k] for k in KEY)].append(r)
    found = {tuple(r[k] for k in KEY): r for r in jobs.cross_validated_classification(spark, folder).collect()}
    assert found.keys() == groups.keys()
    first_fold = {(r.cohort, r.condition_group, r.subject_id) for r in jobs.train_test_split(spark, folder).collect() if r.is_test}
    for key, rows in groups.items():
        fold = folds_of({r.subject_id for r in rows})
        assert {s for s, f in fold.items() if f == 0} == {s for c, g, s in first_fold if (c, g) == key[:2]}
        used = [f for f in set(fold.values()) if {r.label for r in rows if fold[r.subject_id] != f} == {0.0, 1.0}]
        assert found[key].n_folds == len(used)
        assert found[key].n_tested == sum(fold[r.subject_id] in used for r in rows)
        if used:
            assert found[key].min_accuracy <= found[key].accuracy <= found[key].max_accuracy
            assert 0 <= found[key].f1 <= 1


def test_fold_models_do_not_see_the_fold(spark):
    # Made-up subjects on a line, all young ones above 10, but for one fold with its labels turned round.
    fold = folds_of(range(40))
    rows = [("c", "g", "COP only", i, [float(i % 20)], float((i % 20 > 10) != (fold[i] == 2))) for i in range(40)]
    (r,) = evaluation.cross_validated_classification(spark.createDataFrame(rows, SETS)).collect()
    assert (r.n_folds, r.n_tested) == (5, 40)
    assert r.min_accuracy <= 0.25 and r.max_accuracy >= 0.75
    train = [x for x in rows if fold[x[3]] != 2]
    X, y = np.array([[x[4][0], 0.0] for x in train]), np.array([2 * x[5] - 1 for x in train])
    model = svm.fit_linear_svm(spark.createDataFrame(
        [("m", float(a), 0.0, float(b), 1) for (a, _), b in zip(X, y)], "fold string, x1 double, x2 double, y double, dim int"),
        keys=["fold"]).first()
    assert objective(X, y, np.array([model.weights[0], 0.0]), model.intercept) <= brute_force(X, y) * 1.01


def test_one_class_gives_no_folds(spark):
    rows = [("c", "g", "COP only", i, [1.0], 1.0) for i in range(9)]
    (r,) = evaluation.cross_validated_classification(spark.createDataFrame(rows, SETS)).collect()
    assert tuple(r)[3:] == (0, 0, None, None, None, None)


def test_subjects_without_a_label(spark):
    features = spark.createDataFrame(
        [("c", "g", 1, None, 3.0, 1.0), ("c", "g", 2, "Middle", None, 2.0), ("c", "g", 3, "Young", 1.0, 1.0),
         ("c", "g", 4, "young", math.nan, 5.0), ("c", "g", 5, "Old", 1.0, 1.0), ("c", "g", 6, "", 1.0, math.nan)],
        "cohort string, condition_group string, subject_id long, age_group string, best_t double, cop_total double")
    models = spark.createDataFrame([("c", "g", "COP only", "ok", [1.0], -1.0), ("c", "g", "COP + Best_T", "ok", [1.0, -1.0], 2.0),
                                    ("d", "g", "COP only", "one_class", None, None)],
                                   "cohort string, condition_group string, feature_set string, status string, "
                                   "weights array<double>, intercept double")
    rows = evaluation.predict_unlabelled_subjects(models, features).collect()
    assert {(r.feature_set, r.subject_id, r.age_group, r.decision_value, r.predicted) for r in rows} == {
        ("COP only", 1, None, 0.0, "Old"), ("COP only", 2, "Middle", 1.0, "Young"), ("COP only", 4, "young", 4.0, "Young"),
        ("COP + Best_T", 1, None, 0.0, "Old")}


def test_a_decision_that_is_no_number_is_not_young(spark):
    values = spark.createDataFrame([(1.0,), (0.0,), (math.nan,), (-1.0,), (math.inf,)], "decision_value double")
    assert [r[0] for r in values.select(svm.predicted_group()).collect()] == ["Young", "Old", "Old", "Old", "Young"]


METRICS = "trial_id string, subject_id long, age double, condition string, path_length double, avg_speed double"


def test_reliability_of_repeats(spark, data_dir):
    trials = [("a", 1, 1.0), ("a", 1, 3.0), ("a", 2, 7.0), ("a", 2, 8.0), ("a", 2, 9.5), ("a", 3, 100.0), ("a", 4, math.nan), ("a", 4, 5.0),
              ("one", 1, 1.0), ("one", 1, 2.0), ("flat", 1, 0.1), ("flat", 1, 0.1), ("flat", 1, 0.1), ("flat", 2, 0.1), ("flat", 2, 0.1),
              ("agree", 1, 0.3), ("agree", 1, 0.3), ("agree", 1, 0.3), ("agree", 2, 0.7), ("agree", 2, 0.7), ("single", 1, 1.0)]
    rows = spark.createDataFrame([("t", s, 30.0, c, x, x * 1000) for c, s, x in trials], METRICS)
    found = {(r["metric"], r.condition): r for r in subjects.repeat_reliability(rows).collect()}
    assert {c for _, c in found} == {"a", "one", "flat", "agree"}
    for c in ("a", "one", "flat", "agree"):
        groups = defaultdict(list)
        for name, s, x in trials:
            if name == c and not math.isnan(x):
                groups[s].append(x)
        groups = [g for g in groups.values() if len(g) > 1]
        n, k = sum(map(len, groups)), len(groups)
        msw = sum((x - np.mean(g)) ** 2 for g in groups for x in g) / (n - k)
        r = found[("path_length", c)]
        assert (r.n_subjects, r.n_trials, r.within_sd) == (k, n, pytest.approx(math.sqrt(msw), abs=1e-12))
        if c == "a":
            m = np.mean([x for g in groups for x in g])
            msb = sum(len(g) * (np.mean(g) - m) ** 2 for g in groups) / (k - 1)
            n0 = (n - sum(len(g) ** 2 for g in groups) / n) / (k - 1)
            assert r.icc == pytest.approx((msb - msw) / (msb + (n0 - 1) * msw))
            assert found[("avg_speed", c)].icc == pytest.approx(r.icc)
    assert [found[("path_length", c)].icc for c in ("one", "flat", "agree")] == [None, None, 1.0]


def test_age_effect_with_body_size_allowed_for(spark):
    random = np.random.default_rng(4)
    n = 60
    body = np.column_stack([random.uniform(20, 80, n), random.normal(170, 9, n), random.normal(70, 12, n), random.integers(0, 2, n)])
    speed = 0.5 + body @ [0.02, -0.01, 0.005, 0.1] + random.normal(0, 0.1, n)
    people = [(i, *map(float, b[:3]), "FM"[int(b[3])]) for i, b in enumerate(body)]
    people += [(100, None, 170.0, 70.0, "F"), (101, 30.0, math.nan, 70.0, "F"), (102, 30.0, 170.0, 70.0, "f")]
    trials = [(i, "all", s + d) for i, s in enumerate(speed) for d in (-0.1, 0.1)] + [(i, "all", 9.0) for i in (100, 101, 102)]
    trials += [(0, "all", math.nan)] + [(i, "five", speed[i]) for i in range(5)] + [(0, "one", 1.0)]
    rows = spark.createDataFrame([("t", s, 1.0, c, 0.0, float(x)) for s, c, x in trials], METRICS)
    found = {r.condition: r for r in subjects.adjusted_age_effect(rows, spark.createDataFrame(
        people, "subject_id long, age double, height_cm double, weight_kg double, sex string")).collect()}
    terms = np.column_stack([np.ones(n), body])
    slope, rest, *_ = np.linalg.lstsq(terms, speed)
    error = math.sqrt(rest[0] / (n - 5) * np.linalg.inv(terms.T @ terms)[1, 1])
    alone = np.polyfit(body[:, 0], speed, 1)[0]
    assert tuple(found["all"])[1:] == (n, pytest.approx(alone), pytest.approx(slope[1]), pytest.approx(error))
    assert tuple(found["five"])[1:] == (5, pytest.approx(np.polyfit(body[:5, 0], speed[:5], 1)[0]), None, None)
    assert tuple(found["one"])[1:] == (1, None, None, None)
    assert jobs.adjusted_age_effect.__doc__


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_run_on_whole_studies(spark, data_dir, scale):
    for job in (jobs.repeat_reliability, jobs.adjusted_age_effect, jobs.predict_unlabelled_subjects):
        assert job(spark, f"{data_dir}/{scale}").count() > 0 or scale == "sf0.001"
