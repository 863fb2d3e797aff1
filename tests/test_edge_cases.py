"""Edge cases of the load, binning, box plot, split and report rules (rows made up for the tests)."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import HEADER, cop_line, write_study
from swaykit.functions.ranking import values_at_ranks
from swaykit.operators import binning, summary, svm
from swaykit.plans import jobs


def one_subject_study(trials: dict, files: dict, lines: list, ages=None) -> str:
    manifest = []
    for i, (trial, (vision, surface)) in enumerate(trials.items()):
        age = (ages or {}).get(trial, 30.0)
        manifest.append(dict(line_no=10 * (i + 1), trial=trial, subject=i + 1, vision=vision,
                             surface=surface, age=age, age_group="Young", best_t=20.0))
    return write_study(tempfile.mkdtemp(prefix="swaykit-edge-"), manifest, files, lines)


def test_null_and_nan_steps(spark):
    lines = [("A.txt", 1, cop_line(0.0, 0.0)), ("A.txt", 2, cop_line(None, 4.0)),
             ("A.txt", 3, cop_line(6.0, 8.0)), ("A.txt", 4, cop_line(9.0, 12.0)),
             ("A.txt", 4, cop_line(9.0, 12.0)),  # a repeated copy counts once
             ("B.txt", 7, cop_line(1.0, 1.0)),
             ("C.txt", 1, cop_line(float("nan"), 0.0)), ("C.txt", 2, cop_line(1.0, 0.0))]
    folder = one_subject_study({"A": ("Open", "Firm"), "B": ("Open", "Firm"), "C": ("Open", "Firm")},
                               {"A.txt": HEADER, "B.txt": HEADER, "C.txt": HEADER}, lines)
    rows = {(r["trial_id"], r["sample_idx"]): r["cop_distance"]
            for r in jobs.cop_step_distance(spark, folder).collect()}
    assert [rows[("A", i)] for i in range(4)] == pytest.approx([0, 4, 4, 5])
    assert rows[("B", 0)] == 0
    assert rows[("C", 0)] == 0  # no previous sample, whatever its own value
    assert rows[("C", 1)] != rows[("C", 1)]  # NaN propagates
    metrics = {r["trial_id"]: r for r in jobs.trial_path_metrics(spark, folder).collect()}
    assert (metrics["B"]["path_length"], metrics["B"]["avg_speed"]) == (0.0, 0.0)


def test_failed_files_are_isolated(spark):
    swapped = HEADER.replace("COPx[cm]\tCOPy[cm]", "COPy[cm]\tCOPx[cm]")
    files = {"A.txt": swapped, "B.txt": HEADER, "C.txt": HEADER.replace("COPx[cm]", "COPX"),
             "D.txt": HEADER, "X.txt": HEADER}
    lines = [("A.txt", 1, cop_line(0.0, 0.0)), ("A.txt", 2, cop_line(3.0, 4.0)),
             ("C.txt", 1, cop_line(0.0, 0.0)),
             ("D.txt", 1, None, "1.0\tabc"), ("D.txt", 2, cop_line(0.0, 0.0)),
             ("X.txt", 1, cop_line(0.0, 0.0))]
    trials = {"A": ("Open", "Firm"), "B": ("Open", "Firm"), "C": ("Open", "Firm"),
              "D": ("Open", "Firm"), "E": ("Open", "Firm")}
    folder = one_subject_study(trials, files, lines)
    status = {r["trial_id"]: r["status"] for r in jobs.ingest_status(spark, folder).collect()}
    assert status == {"A": "ok", "B": "empty", "C": "bad_header", "D": "malformed", "E": "missing_file"}
    a = jobs.trial_samples_scan(spark, folder).orderBy("sample_idx").collect()
    # Columns are found by name: the swapped header puts y first.
    assert [(r["cop_x"], r["cop_y"]) for r in a] == [(0.0, 0.0), (4.0, 3.0)]
    assert [r["file_name"] for r in jobs.unlisted_files(spark, folder).collect()] == ["X.txt"]
    assert [r["trial_id"] for r in jobs.quarantine_bad_lines(spark, folder).collect()] == ["D"]


def test_repeated_trial_id_keeps_first_line(spark):
    manifest = [dict(line_no=5, trial="T", subject=1, vision="Open", surface="Firm", age=30.0,
                     age_group="Young", best_t=20.0),
                dict(line_no=9, trial="T", subject=1, vision="Closed", surface="Foam", age=31.0,
                     age_group="Young", best_t=20.0),
                dict(line_no=7, trial="U", subject=2, vision=None, surface="Firm", age=40.0,
                     age_group="Middle", best_t=None)]
    folder = write_study(tempfile.mkdtemp(prefix="swaykit-edge-"), manifest, {}, [])
    status = {r["row_ord"]: r["status"] for r in jobs.ingest_status(spark, folder).collect()}
    assert status == {5: "missing_file", 9: "duplicate", 7: "missing_file"}
    cond = {r["trial_id"]: r["condition"] for r in jobs.condition_label(spark, folder).collect()}
    assert cond == {"T": "Open & Firm", "U": "NA & Firm"}
    balance = {r["age_group"]: r["with_incomplete"] for r in jobs.age_group_balance(spark, folder).collect()}
    assert balance == {"Young": 1, "Old": 0, "Middle": 1}


def test_exact_edges_at_whole_positions(spark):
    ages = spark.range(43).select(F.col("id").cast("double").alias("age"))
    edges = {r["edge_idx"]: r["edge"] for r in binning.age_bin_edges(ages, (14,)).collect()}
    assert edges[9] == 27.0
    labels = binning.age_bin_labels(binning.age_bin_edges(ages, (14,)))
    trials = spark.createDataFrame([("t", 1, 27.0, "c", 1.0, 1.0)],
                                   "trial_id string, subject_id long, age double, condition string, "
                                   "path_length double, avg_speed double")
    assert binning.assign_age_bins(trials, labels).collect()[0]["bin_idx"] == 9


def test_repeated_edges_go_to_last_bin(spark):
    ages = spark.createDataFrame([(a,) for a in (20.0, 20.0, 20.0, 20.0, 40.0)], "age double")
    edges = [r["edge"] for r in binning.age_bin_edges(ages, (2,)).orderBy("edge_idx").collect()]
    assert edges == [20.0, 20.0, 40.0]
    labels = binning.age_bin_labels(binning.age_bin_edges(ages, (2,)))
    trials = spark.createDataFrame([(f"t{i}", i, a, "c", 1.0, 1.0) for i, a in enumerate((20.0, 40.0))],
                                   "trial_id string, subject_id long, age double, condition string, "
                                   "path_length double, avg_speed double")
    assert {r["bin_idx"] for r in binning.assign_age_bins(trials, labels).collect()} == {1}


def test_box_plot_rule(spark):
    rows = spark.createDataFrame([("b", float(v), float(v), 30.0, 1) for v in (1, 2, 3, 4, 5, 100)],
                                 "age_bin string, path_length double, avg_speed double, age double, "
                                 "subject_id long")
    box = summary.box_stats(rows, ("metric", "age_bin")).where(F.col("metric") == "path_length").collect()[0]
    assert (box["q1"], box["median"], box["q3"]) == (2.0, 3.5, 5.0)
    assert (box["lower_whisker"], box["upper_whisker"], box["outliers"]) == (1.0, 5.0, [100.0])


def test_values_at_ranks_against_sorting(spark):
    import random
    rnd = random.Random(7)
    values = [(g, float(rnd.randint(0, 50))) for g in ("a", "b") for _ in range(500)]
    df = spark.createDataFrame(values, "g string, v double")
    targets = spark.createDataFrame([(g, r) for g in ("a", "b") for r in (0, 1, 137, 250, 499, 600)],
                                    "g string, rank long")
    got = {(r["g"], r["rank"]): r["value"]
           for r in values_at_ranks(df, "v", targets, group_cols=["g"], n_buckets=8).collect()}
    for g in ("a", "b"):
        ordered = sorted(v for gg, v in values if gg == g)
        for r in (0, 1, 137, 250, 499):
            assert got[(g, r)] == ordered[r]
        assert got[(g, 600)] is None


def test_split_sizes_and_independence_from_partitioning(spark):
    from swaykit.operators.features import train_test_split
    sets = spark.createDataFrame([("c", "g", "COP only", s, [1.0], 1.0) for s in range(158)],
                                 "cohort string, condition_group string, feature_set string, "
                                 "subject_id long, features array<double>, label double")
    first = {r["subject_id"]: r["is_test"] for r in train_test_split(sets).collect()}
    assert sum(first.values()) == 32
    again = {r["subject_id"]: r["is_test"] for r in train_test_split(sets.repartition(7)).collect()}
    assert first == again
    more = spark.createDataFrame([("c", "g", "COP only", s, [1.0], 1.0) for s in range(163)],
                                 sets.schema)
    assert sum(r["is_test"] for r in train_test_split(more).collect()) == 33


def test_metrics_confusion_and_report(spark):
    models = spark.createDataFrame([("c", "g", "COP only", "ok", 5, [1.0], 0.0, 0.0, 0.0)], svm.model_schema())
    truth = ["Young", "Young", "Young", "Old", "Old"]
    predicted = ["Young", "Young", "Old", "Young", "Old"]
    scores = spark.createDataFrame(
        [("c", "g", "COP only", i, t, 1.0 if p == "Young" else -1.0, p)
         for i, (t, p) in enumerate(zip(truth, predicted))],
        "cohort string, condition_group string, feature_set string, subject_id long, "
        "true_label string, decision_value double, predicted string")
    m = svm.model_metrics(models, scores).collect()[0]
    assert (m["n_test"], m["accuracy"]) == (5, 0.6)
    assert m["f1"] == pytest.approx(2 / 3)
    cm = {(r["true_label"], r["predicted_label"]): r["n"] for r in svm.confusion_matrix(models, scores).collect()}
    assert cm == {("Young", "Young"): 2, ("Young", "Old"): 1, ("Old", "Young"): 1, ("Old", "Old"): 1}
    order = spark.createDataFrame([("c", "g", "T1")], "cohort string, condition_group string, first_trial string")
    metrics = spark.createDataFrame([("c", "g", "COP only", 5, 0.6, 0.125)],
                                    "cohort string, condition_group string, feature_set string, "
                                    "n_test long, accuracy double, f1 double")
    rep = svm.model_report(metrics, order).collect()[0]
    assert (rep["accuracy_text"], rep["f1_text"]) == ("60.00%", "0.12")


def test_all_old_gives_zero_f1_and_four_rows(spark):
    models = spark.createDataFrame([("c", "g", "COP only", "ok", 3, [1.0], 0.0, 0.0, 0.0)], svm.model_schema())
    scores = spark.createDataFrame([("c", "g", "COP only", i, "Old", -1.0, "Old") for i in range(3)],
                                   "cohort string, condition_group string, feature_set string, "
                                   "subject_id long, true_label string, decision_value double, "
                                   "predicted string")
    m = svm.model_metrics(models, scores).collect()[0]
    assert (m["accuracy"], m["f1"]) == (1.0, 0.0)
    assert svm.confusion_matrix(models, scores).count() == 4
