"""Hand-computed results on a small study (rows made up for the tests)."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from swaykit.plans import jobs


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_load_status_and_steps(spark, golden_study):
    status = as_dict(jobs.ingest_status(spark, golden_study), "trial_id", "status")
    assert status == {**{f"T{k}": "ok" for k in range(1, 8)}, "T8": "missing_file"}
    steps = jobs.cop_step_distance(spark, golden_study)
    for r in steps.where(F.col("trial_id") == "T3").orderBy("sample_idx").collect():
        assert r["cop_distance"] == pytest.approx([0, 15, 0, 15][r["sample_idx"]])
    metrics = {r["trial_id"]: r for r in jobs.trial_path_metrics(spark, golden_study).collect()}
    assert len(metrics) == 7
    for k in range(1, 8):
        assert metrics[f"T{k}"]["path_length"] == pytest.approx(10 * k)
        assert metrics[f"T{k}"]["avg_speed"] == pytest.approx(250 * k)


def test_subjects_take_first_line(spark, golden_study):
    subjects = as_dict(jobs.subjects_dim(spark, golden_study), "subject_id", "age")
    assert subjects == {1: 20.0, 2: 30.5, 3: 65.0, 59: 80.0}


def test_validation(spark, golden_study):
    counts = jobs.dataset_counts(spark, golden_study).collect()[0]
    assert counts["missing_trials_total"] == 1948
    missing = jobs.missing_trials(spark, golden_study)
    assert missing.count() == 16
    per_subject = {r["subject_id"]: r["s"] for r in
                   missing.groupBy("subject_id").agg(F.sum("shortfall").alias("s")).collect()}
    assert per_subject == {1: 9, 2: 11, 3: 10, 59: 10}
    balance = {r["age_group"]: (r["with_incomplete"], r["without_incomplete"])
               for r in jobs.age_group_balance(spark, golden_study).collect()}
    assert balance == {"Young": (2, 2), "Old": (2, 1)}
    import json
    report = json.loads(jobs.validate_study_json(spark, golden_study).collect()[0]["report"])
    assert report["missing_trials_total"] == 1948
    assert report["subjects_with_missing_data"]["1"]["Closed & Foam"] == 2
    assert report["age_group_balance"]["without_incomplete"] == {"Old": 1, "Young": 2}


def test_two_bins(spark, golden_study):
    edges = jobs.age_bin_edges(spark, golden_study, k=2).orderBy("edge_idx").collect()
    assert [r["edge"] for r in edges] == [20.0, 47.75, 80.0]
    labels = [r["label"] for r in jobs.age_bin_labels(spark, golden_study, k=2).orderBy("bin_idx").collect()]
    assert labels == ["20-47", "47-80"]
    summary = {(r["metric"], r["age_bin"]): r for r in jobs.summary_by_bin(spark, golden_study, k=2).collect()}
    young = summary[("path_length", "20-47")]
    assert (young["mean"], young["n_trials"], young["n_subjects"]) == (25.0, 4, 2)
    assert young["std"] == pytest.approx(12.909944, abs=1e-6)
    assert young["mean_age"] == pytest.approx(22.625)
    old = summary[("path_length", "47-80")]
    assert (old["mean"], old["std"], old["n_trials"], old["mean_age"], old["n_subjects"]) == (60, 10, 3, 70, 2)
    split = jobs.summary_by_bin_condition(spark, golden_study, k=2).where(F.col("metric") == "path_length")
    assert split.count() == 4
    assert all(r["std"] is None for r in split.where(F.col("condition") == "Closed & Foam").collect())
    box = {r["age_bin"]: r for r in jobs.box_stats(spark, golden_study, k=2)
           .where(F.col("metric") == "path_length").collect()}
    b = box["20-47"]
    assert (b["q1"], b["median"], b["q3"], b["lower_whisker"], b["upper_whisker"], b["outliers"]) == \
        (15.0, 25.0, 35.0, 10.0, 40.0, [])


def test_subject_features(spark, golden_study):
    rows = jobs.subject_features(spark, golden_study).where(F.col("cohort") == "with_incomplete").collect()
    got = {(r["condition_group"], r["subject_id"]): r["cop_total"] for r in rows}
    assert {s: got[("All Conditions", s)] for s in (1, 2, 3, 59)} == {1: 60, 2: 40, 3: 110, 59: 70}
    assert {s: got[("Open & Firm", s)] for s in (1, 2, 3, 59)} == {1: 30, 2: 40, 3: 50, 59: 70}
    assert {s: got[("Closed & Foam", s)] for s in (1, 3)} == {1: 30, 3: 60}
    flagged_out = jobs.subject_features(spark, golden_study).where(
        (F.col("cohort") == "without_incomplete") & (F.col("subject_id") == 59))
    assert flagged_out.count() == 0
