"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from conftest import duck_for
from swaykit.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_edges_within_one_percent_rank(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duck_for(folder)
    ages = sorted(a for (a,) in con.execute(f"SELECT age FROM ({jobs.SUBJECT_AGES_SQL}) "
                                            "WHERE age IS NOT NULL AND NOT isnan(age)").fetchall())
    n, k = len(ages), 4
    edges = {r["edge_idx"]: r["edge"] for r in jobs.approx_age_bin_edges(spark, folder).collect()}
    assert sorted(edges) == list(range(k + 1))
    assert edges[0] == ages[0] and edges[k] == ages[-1]
    for i in range(k + 1):
        a = max(0, math.floor(i * (n - 1) / k - 0.01 * n))
        b = min(n - 1, math.ceil(i * (n - 1) / k + 0.01 * n))
        assert ages[a] <= edges[i] <= ages[b]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quartiles_within_rank_tolerance(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duck_for(folder)
    rows = con.execute(f"SELECT age_bin, path_length FROM ({jobs.ASSIGN_AGE_BINS_SQL}) "
                       "WHERE NOT isnan(path_length)").fetchall()
    by_bin: dict[str, list[float]] = {}
    for label, value in rows:
        by_bin.setdefault(label, []).append(value)
    got = {r["age_bin"]: r for r in jobs.approx_box_stats(spark, folder).collect()}
    assert set(got) == set(by_bin)
    for label, values in by_bin.items():
        values.sort()
        n = len(values)
        assert got[label]["n_trials"] == n
        for p, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            # Path lengths are sums, so the two engines may differ in the last bits.
            ranks = [i for i, v in enumerate(values)
                     if math.isclose(v, got[label][col], rel_tol=1e-9, abs_tol=1e-12)]
            assert ranks and min(abs(r - p * (n - 1)) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_subject_counts_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    con = duck_for(folder)
    exact = {(b, c): (t, s) for b, c, t, s in con.execute(
        f"SELECT age_bin, condition, count(*), count(DISTINCT subject_id) "
        f"FROM ({jobs.ASSIGN_AGE_BINS_SQL}) GROUP BY ALL").fetchall()}
    got = {(r["age_bin"], r["condition"]): r for r in jobs.approx_subjects_per_bin(spark, folder).collect()}
    assert set(got) == set(exact)
    for key, (trials, subjects) in exact.items():
        assert got[key]["n_trials"] == trials
        assert abs(got[key]["n_subjects_approx"] - subjects) <= 0.05 * subjects
