"""Test text in documents, against a search for every window in every text."""

from __future__ import annotations

import hashlib
import os
import re

import pytest

from swaykit.llm.decontamination import WORD, find_test_text
from swaykit.llm.queries import benchmark_leaks


def spans(text):
    """Words with only A to Z lower-cased, and their places."""
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in re.finditer(WORD, lower)]


def plain_search(text, items):
    words = [w for w, *_ in spans(text)]
    hit, found = set(), set()
    for item, item_text in items:
        own = [w for w, *_ in spans(item_text)]
        n = min(10, len(own))
        windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if own else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                if item is not None:
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


QUESTION = "Which of these rivers, in the year 1900, was the longest river of Öland?"
ITEMS = [(1, QUESTION), (10, "Short answer!"), (2, QUESTION + " None of them is longer than that"), (3, None), (4, "..."),
         (5, "a " * 14), (5, "a " * 14), (None, "An item that nobody has ever given an id, but that still counts")]
TEXTS = ["before. " + QUESTION.upper().replace("Ö", "Ö") + " after", QUESTION.replace(" ", "\n-- "), "a short ANSWER", "short", None, "",
         "?!", "é 😀 " * 9 + QUESTION[:50] + " and something else", "a " * 30 + "b " + "a " * 9, "ÖLAND " + QUESTION * 3,
         "an item that nobody has ever given an id but", " ".join([QUESTION] * 2000), "a short answera"]


@pytest.mark.parametrize("most", [10_000_000, 200])
def test_same_as_a_search_for_every_window(spark, most):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], 7)], "doc_id long, text string, Runs int")
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_test_text(docs, benchmark, most_characters=most)
    assert found.columns == ["doc_id", "text", "n_words", "n_hit", "items", "runs"]
    rows = found.collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert (row.n_words, row.n_hit, row["items"]) == plain_search(row.text, ITEMS), row.doc_id
        words = spans(row.text)
        for run in row.runs:
            assert (words[run["first"]][1], words[run.end - 1][2]) == (run.start_char, run.end_char)
        assert sum(run.end - run["first"] for run in row.runs) == row.n_hit


def test_whole_tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = benchmark_leaks(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    for r in rows:
        n_words, n_hit, found = plain_search(texts[r.doc_id], items)
        assert (r.n_words, r.n_hit, r.n_items) == (n_words, n_hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_nothing_to_find_and_nowhere_to_look(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_test_text(docs, none).collect()] == [0, 0]
    assert find_test_text(docs.limit(0), spark.createDataFrame(ITEMS, none.schema)).count() == 0
