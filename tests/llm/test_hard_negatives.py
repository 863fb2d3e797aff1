"""Hard negatives against a search over all pairs in plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from swaykit.llm import hard_negatives
from swaykit.llm.hard_negatives import mine_hard_negatives, strassen

COLUMNS = "vec_id long, embedding array<float>, label int, rank string"


def all_pairs(rows, every, positives=5, negatives=10):
    usable = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            usable[key] = ([math.floor(256 * float(np.float32(x))) for x in vector], label)
    width = len(rows[0][1])
    usable = {k: v for k, v in usable.items() if len(v[0]) == width}
    found = []
    for anchor, (a, label) in usable.items():
        if anchor % every:
            continue
        scores = sorted((-sum(map(int.__mul__, a, b)), key, other) for key, (b, other) in usable.items() if key != anchor)
        for best, positive, _ in [s for s in scores if s[2] == label][:positives]:
            window = [(key, -s) for s, key, other in scores
                      if other != label and 30 * -best <= 100 * -s <= 90 * -best][:negatives]
            found += [(anchor, positive, i + 1, key, -best, score) for i, (key, score) in enumerate(window)]
    return sorted(found)


def made_up_vectors(n, seed=1):
    random = np.random.default_rng(seed)
    labels = np.where(random.random(n) < 0.4, 3, random.integers(0, 5, n))  # one label has more than a third
    x = random.normal(size=(n, 6)) * 0.3 + np.eye(6)[labels]
    return [(i, [float(v) for v in x[i]], int(labels[i]), "x") for i in range(n)]


@pytest.mark.parametrize("tiles", [(1024, 8192), (7, 30)])
def test_same_as_all_pairs(spark, monkeypatch, tiles):
    monkeypatch.setattr(hard_negatives, "ANCHORS", tiles[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATES", tiles[1])
    rows = made_up_vectors(300)
    rows[50:60] = [(i, rows[7][1], rows[7][2], "x") for i in range(50, 60)]  # copies tie
    rows[20] = (20, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1, "x")
    rows[21] = (21, [math.nan] * 6, 1, "x")
    rows[22:26] = [(22, None, 1, "x"), (23, [], 1, "x"), (24, [1.0, 2.0], 1, "x"), (30, rows[30][1], None, "x")]
    rows[40] = (40, [0.0] * 6, 2, "x")
    found = mine_hard_negatives(spark.createDataFrame(rows, COLUMNS), F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = all_pairs(rows, 10)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 500


def test_rows_that_repeat_count_once(spark):
    rows = made_up_vectors(60)
    twice = spark.createDataFrame(rows + rows, COLUMNS)
    assert sorted(map(tuple, mine_hard_negatives(twice, F.col("vec_id") % 10 == 0).collect())) == all_pairs(rows, 10)


def test_no_rows_and_lonely_anchors(spark):
    none = spark.createDataFrame([], COLUMNS)
    assert mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    lonely = spark.createDataFrame([(0, [1.0, 0.0], 1, "x"), (1, [1.0, 0.0], 2, "x")], COLUMNS)
    assert mine_hard_negatives(lonely, F.col("vec_id") % 10 == 0).count() == 0


def test_products_of_odd_sides():
    random = np.random.default_rng(2)
    for n, k, m in [(1, 1, 1), (33, 65, 129), (100, 40, 70), (67, 67, 67)]:
        a, b = random.integers(-1 << 20, 1 << 20, (n, k)), random.integers(-1 << 20, 1 << 20, (k, m))
        assert (strassen(a, b) == a @ b).all()
