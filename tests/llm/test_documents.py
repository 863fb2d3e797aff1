"""Quality rules, near duplicates and source mixing against plain versions of the same rules."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from swaykit.llm import near_duplicates
from swaykit.llm.mixing import mix_sources, mixed_texts, share_out
from swaykit.llm.near_duplicates import (COORDINATES, fewest_matches, group_near_duplicates, links_in_lists,
                                         whole_groups)
from swaykit.llm.quality_rules import apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_words(seed: int, n: int) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefgh", k=4)) for _ in range(n)]


def changed(words: list[str], every: int) -> str:
    return " ".join("CHANGED" if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Documents made up for the tests: copies, near copies at every distance, and odd texts."""
    texts: list[str | None] = [None, "", " \n ", "one two", "One  TWO", "a b c d e", "a b c d e", "É x", "é x"]
    for seed in range(6):
        words = made_up_words(seed, 400)
        texts += [" ".join(words), " ".join(words).upper(), *(changed(words, n) for n in (30, 60, 70, 90, 200))]
        texts += [" ".join(words[:n]) for n in (300, 345, 390)]
    texts += ["same line here\n" * 9 + "other\n\n \nother", " ".join(made_up_words(50, 12) * 4), "# * $ %"]
    return [(i, t, ["b", "a", None, "c"][i % 4], True) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept boolean").repartition(4)


def shingles(text: str | None) -> frozenset:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    size = min(5, len(words))
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1)) if words else frozenset()


@pytest.mark.parametrize("similar, list_members, block_members", [(80, 256, 2000), (85, 256, 2000), (85, 3, 4)])
def test_near_duplicates_equal_all_pairs(docs, rows, monkeypatch, similar, list_members, block_members):
    monkeypatch.setattr(near_duplicates, "LIST_MEMBERS", list_members)
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", block_members)
    sets = [shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= similar * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for row in group_near_duplicates(docs, similar=similar).collect():
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == group[row.doc_id]
        assert row.kept == (row.doc_id == group[row.doc_id])


@pytest.mark.parametrize("kind", ["near copies", "a common passage"])
def test_long_lists_take_linear_work(spark, monkeypatch, kind):
    random = np.random.default_rng(5)
    n = 10_000
    if kind == "near copies":
        signatures = np.where(random.random((n, COORDINATES)) < 0.05, random.integers(0, 256, (n, COORDINATES)),
                              random.integers(0, 256, COORDINATES))
        pairs = {(0, i) for i in range(n)}
    else:  # a fifth of all coordinates agrees, and only the last ten texts have a copy
        signatures = np.where(random.random((n, COORDINATES)) < 0.2, random.integers(0, 256, COORDINATES),
                              random.integers(0, 256, (n, COORDINATES)))
        signatures[-10:] = signatures[:10]
        pairs = {(i, n - 10 + i) for i in range(10)}
    members = spark.createDataFrame([(1, i, bytearray(x.astype(np.uint8).tobytes()), 0) for i, x in enumerate(signatures)],
                                    "list long, id long, signature binary, weight int")
    compared = []

    def compare(blocks):
        blocks = near_duplicates.materialize(blocks, "compared")
        sizes = [r["count"] for r in blocks.groupBy("block").count().collect()]
        compared.extend(sizes)
        return near_duplicates.sorted_blocks(blocks).mapInArrow(near_duplicates.candidate_links(85), "a long, b long")

    links = near_duplicates.links_in_lists(members, compare, split=True)
    found = near_duplicates.connected_components(links).where("id != component_id").collect()
    assert {(r.component_id, r.id) for r in found} | {(0, 0)} == pairs | {(0, 0)}
    assert sum(compared) < 8 * n and max(compared) < 4000


@pytest.mark.parametrize("parts", [
    [[1, 1, 2, 3], [3, 3]], [[1, 2], [2], [], [2, 2], [2, 3]], [[1], [1], [2, 2], [3]], [[1, 2], [3], [3, 4]]])
def test_groups_stay_whole_across_batches(parts):
    tables = [t["block"].to_pylist() for t in whole_groups(
        (pa.record_batch({"block": pa.array(part, pa.int64())}) for part in parts), "block")]
    assert sum(tables, []) == sum(parts, [])
    for i, table in enumerate(tables):
        assert not any(set(table) & set(other) for other in tables[:i])


@pytest.mark.parametrize("similar", [80, 85, 90])
def test_signatures_of_a_borderline_pair_match_often_enough(similar):
    p, n = similar / 100, COORDINATES
    assert sum(comb(n, k) * p ** k * (1 - p) ** (n - k) for k in range(fewest_matches(similar))) < 1e-7


def test_measures_equal_a_plain_count(docs, rows):
    result = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert len(result) == len(rows)
    for key, text, *_ in rows:
        text, row = text or "", result[key]
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        places = defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {i + k for found in places.values() if len(found) > 1 for i in found for k in range(8)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.kept and row.base_failed)


def test_a_host_of_failures_is_rejected_whole(spark):
    good, bad = " ".join(made_up_words(1, 60)), "too short"
    rows = [(bad, "bad.example")] * 300 + [(good, "bad.example")] * 2 + [(good, "fine.example")] * 200
    rows += [(good, None), (bad, "fine.example")]
    result = apply_quality_rules(spark.createDataFrame(rows, "text string, source string"))
    kept = {(r.source, r.text == good): r.kept for r in result.collect()}
    assert kept == {("bad.example", False): False, ("bad.example", True): False,
                    ("fine.example", True): True, ("fine.example", False): False, (None, True): True}


def test_the_rate_of_a_host_sets_its_limits(spark):
    words = made_up_words(1, 100)
    texts = {"clean": " ".join(words), "some symbols": " ".join(["#"] * 12 + words[12:]),
             "symbols": " ".join(["#"] * 40 + words[40:]), "lines": "same line\n" * 9 + " ".join(words)}
    hosts = {"fine.example": ["clean"] * 100 + list(texts), None: list(texts),
             "noisy.example": ["symbols", "lines"] * 40 + ["clean"] * 20 + list(texts)}
    rows = [(name, texts[name], host) for host, names in hosts.items() for name in names]
    result = apply_quality_rules(spark.createDataFrame(rows, "name string, text string, source string"))
    assert {(r.source, r.name) for r in result.where("kept").collect()} == {
        ("fine.example", "clean"), ("fine.example", "some symbols"), (None, "clean"), (None, "some symbols"),
        ("noisy.example", "clean")}


def test_targets_stop_at_three_passes():
    assert share_out([10, 1000, 1000], [5, 2, 1], 3) == pytest.approx([30, 1320, 660])
    assert share_out([0, 50], [5, 2], 3) == [0, 50]
    assert share_out([], [], 3) == []


def test_mix_meets_its_targets_and_repeats_itself(docs, rows):
    mix = mix_sources(docs)
    first = {r.doc_id: r for r in mix.collect()}
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(2)).collect()}
    assert {k: r.taken for k, r in first.items()} == again
    size, taken = defaultdict(int), defaultdict(int)
    for key, text, source, _ in rows:
        assert first[key].size == len(WORD.findall(text or ""))
        assert 0 <= first[key].taken <= 3 * first[key].size
        size[source] += first[key].size
        taken[source] += first[key].taken
    for row in first.values():
        assert row.source_size == size[row.source]
        assert taken[row.source] == pytest.approx(row.target, rel=0.03)
    written = mixed_texts(mix).collect()
    assert sum(len(WORD.findall(r.text)) for r in written) == sum(taken.values())


def test_mix_with_a_source_at_its_limit(spark):
    # Made-up texts: the small source can't take five eighths of all words.
    rows = [(i, "word " * 10, "a") for i in range(5)] + [(i, "word " * 50, "b") for i in range(5, 60)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.source: r.target for r in mixed} == {"a": 150.0, "b": 2650.0}
    assert {r.taken for r in mixed if r.source == "a"} == {30}
    assert sum(r.taken for r in mixed if r.source == "b") == pytest.approx(2650, rel=0.03)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert group_near_duplicates(none).count() == 0
    assert apply_quality_rules(none).count() == 0
    assert mix_sources(none).count() == 0


def test_texts_are_joined_to_the_mix_once(spark):
    docs = spark.createDataFrame([(i, f"word{i} " * 40, "ab"[i % 2]) for i in range(50)],
                                 "doc_id long, text string, source string")
    plan = mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    scans = [columns for columns in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "row#" in columns]
    assert scans and not any("place#" in columns for columns in scans)


def test_comparisons_of_lists_are_written_before_they_are_joined(spark):
    members = spark.range(20).select(
        (F.col("id") % 4).alias("list"), "id", F.lit(bytes(128)).alias("signature"), F.lit(1).alias("weight"))

    def neighbours(blocks):
        return blocks.groupBy("block").agg(F.min("id").alias("a"), F.max("id").alias("b")).select("a", "b")

    links = links_in_lists(members, neighbours, split=True)
    assert {tuple(r) for r in links.collect()} == {(i, i + 16) for i in range(4)}
    assert "Aggregate" not in links._jdf.queryExecution().executedPlan().toString()
