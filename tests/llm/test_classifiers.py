"""Learned operators on held-out rows, vector search against all pairs, and main text of pages."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from swaykit.llm.language_id import identify_language
from swaykit.llm.main_text import extract_main_text, main_text
from swaykit.llm.quality_classifier import QualityModel, learn_quality, score_quality
from swaykit.llm.queries import document_languages, quality_scores
from swaykit.llm.vector_search import TABLES, Tables, nearest_neighbours


def test_quality_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    told = quality_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert len(told) > 50
    assert np.mean([r.predicted == r.quality for r in told]) > 0.95


def test_quality_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "some text", 9.0), (2, None, 9.0), (3, "", 9.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, None), (7, 1)], "doc_id long, quality int")
    rows = score_quality(docs, learn_quality(docs, labels)).collect()
    assert [(r.score, r.predicted) for r in rows] == [(0.5, 1)] * 3
    assert QualityModel(["a", "b"], [0, 0]).prior == 0


def test_language_of_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    told = document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert len(told) > 100
    assert np.mean([r.lang_pred == r.lang for r in told]) > 0.95


def test_language_of_odd_texts(spark):
    rows = [(1, "the cat sat on the mat and the dog ran", "en"), (2, "der hund lief über die straße", "de"),
            (3, None, None), (4, "123 ... !", "en"), (5, "", None), (6, "the dog sat on the cat", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, F.lit(True)).collect()}
    assert [found[k].lang_pred for k in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = identify_language(docs, F.lit(False)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_language_with_long_texts_only_and_letters_of_high_planes(spark):
    rows = [(1, "the cat sat on the mat and the dog ran", "en"), (2, "hun så en hund over gaten og løp " * 500, "no"),
            (3, "𐌰𐌱𐌲𐌳 𐌴𐌵𐌶 𐌰𐌱𐌲", "got"), (4, "en hund løp over gaten", None), (5, "𐌰𐌱𐌲 𐌴𐌵", None), (6, "😀 😀", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_language(docs, F.lit(True)).collect()}
    assert found == {1: "en", 2: "no", 3: "got", 4: "no", 5: "got", 6: "und"}


@pytest.mark.parametrize("n", [15, 9000])
def test_vector_search_against_all_pairs(spark, n):
    random = np.random.default_rng(1)
    centres = random.normal(size=(40, 24))
    x = centres[random.integers(0, 40, n)] + 0.4 * random.normal(size=(n, 24))
    x[n // 2:n // 2 + n // 3] = x[0]  # a third of the vectors are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(20 * n, None), (20 * n + 20, [0.0] * 24), (20 * n + 40, [float("nan")] * 24),
           (20 * n + 60, [None] + [1.0] * 23), (20 * n + 80, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    found: dict[int, list] = {}
    for r in nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).sort("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    assert set(found) == set(range(0, n, 20))
    hits = total = 0
    for query, near in found.items():
        scores = (x * x[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort([np.arange(n), -scores])[:min(20, n - 1)]
        assert [r["rank"] for r in near] == list(range(1, len(best) + 1))
        assert [r.score for r in near] == pytest.approx([scores[r.vec_id] for r in near])
        hits += len(set(best.tolist()) & {r.vec_id for r in near})
        total += len(best)
    assert hits >= 0.9 * total


def test_many_vectors_keep_the_chance_of_a_hit():
    random = np.random.default_rng(2)
    x = random.normal(size=(400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tables = Tables(100_000_000, 64, 1.0, x[:100], 1.0, 0.95)
    similarity = 1 - tables.distance ** 2 / 2
    hits = []
    for query in x[300:]:
        aside = random.normal(size=(10, 64))
        aside -= (aside @ query)[:, None] * query
        aside /= np.linalg.norm(aside, axis=1, keepdims=True)
        near = similarity * query + (1 - similarity ** 2) ** 0.5 * aside
        for table in range(TABLES):
            visits = tables.visits(query, table)
            hits.append(np.isin(tables.buckets(near, table), visits).mean() if len(visits) else 1)
    assert np.mean(hits) > tables.wanted - 0.05


def test_lonely_queries_get_a_full_list(spark):
    random = np.random.default_rng(3)
    x = 0.01 * random.normal(size=(9000, 8)) + np.eye(8)[0]
    x[:100:20] = -np.eye(8)[:5]  # far from all others
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id").isin(*range(0, 100, 20))).collect()
    for query in range(0, 100, 20):
        assert sorted(r["rank"] for r in found if r.query_id == query) == list(range(1, 21))


# A page made up for the test.
PAGE = """<!DOCTYPE html><html><head><title>Title</title><style>p{}</style></head><body>
<header><a href="/">Home</a></header><nav><ul><li>One<li>Two</ul></nav>
<div class="cookie-notice">We use cookies, as everyone does.</div>
<article><h1>A headline</h1><p>First   paragraph, with &eacute; &amp; <b>bold</b> text.
<p>Second paragraph; it has more to say, and says it.<script>var x = "<p>no</p>";</script>
<ul><li>An item, listed.</li></ul></article>
<div id="comments"><p>A reader writes, at length, that this is wrong.</p></div>
<aside>Related: other pages.</aside><footer>Imprint</footer></body></html>"""


def test_main_text_of_a_page():
    assert main_text(PAGE).split("\n") == [
        "A headline", "First paragraph, with é & bold text.",
        "Second paragraph; it has more to say, and says it.", "An item, listed."]


@pytest.mark.parametrize("wrapper", ['div class="page has-sidebar"', "form", "div"])
def test_main_text_in_a_wrapper_and_in_sibling_sections(wrapper):
    long, short = "A long part, which says much. " * 8, "A shorter part, which says less. " * 2
    page = (f"<body><{wrapper}><div><p>{long}</p></div><div><p>{short}</p></div>"
            f"<div class='comments'><p>A reader, at length.</p></div></{wrapper.split()[0]}></body>")
    assert main_text(page).split("\n") == [long.strip(), short.strip()]


def test_long_comments_do_not_replace_a_short_text():
    page = f"<div><p>{'A text, as it is. ' * 5}</p></div><div class='comments'><p>{'I say, no. ' * 30}</p></div>"
    assert main_text(page) == ("A text, as it is. " * 5).strip()


TEXT = "A short text, as it is. It says what it says."
LONG = "I say no, and I say why. " * 40


@pytest.mark.parametrize("page, expected", [
    (f"<div><h1>Title</h1><p>{TEXT}</p></div><div class='comments'><p>{LONG}</p></div>", ["Title", TEXT]),
    (f"<article><p>{TEXT}</p></article><section id='comments'><p>{LONG}</p></section>", [TEXT]),
    (f"<article><p>{TEXT}</p><div class='commentList'><p>{LONG}</p></div></article>", [TEXT]),
    (f"<article><p>{TEXT}</p></article><div class='comments'><article><p>{LONG}</p></article></div>", [TEXT]),
    (f"<article><p>{TEXT}</p></article><article class='comment'><p>{LONG}</p></article>", [TEXT]),
    (f"<div class='cookie-notice'><h1>Cookies</h1><p>{LONG}</p></div><h1>Title</h1><p>{TEXT}</p>", ["Title", TEXT]),
    (f"<article><p>{TEXT}</p></article><article><p>{TEXT[::-1]}.</p></article>", [TEXT, f"{TEXT[::-1]}."]),
    (f"<div><a>Home</a> <a>News</a> <a>About us</a></div><div><p>{TEXT}</p></div>", [TEXT]),
    (f"<p>{TEXT}</p><object data='x'><p>{TEXT}</p>", [TEXT, TEXT]),
    (f"<div class='has-ads page'><div class='ads'>{LONG}</div><p>{TEXT}</p></div>", [TEXT]),
    (f"<div class='menu-page'><main><p>{TEXT}</p></main></div><p>{TEXT[:9]}", [TEXT]),
    (f"<div><div><h2>Part one</h2></div><div><p>{TEXT}</p></div><div><blockquote>So it is.</blockquote></div></div>",
     ["Part one", TEXT, "So it is."])])
def test_comments_notices_and_menus_are_no_text(page, expected):
    assert main_text(f"<html><body>{page}</body></html>").split("\n") == expected


def test_main_text_of_odd_pages(spark):
    pages = ["", None, "<p>", "plain text", "<div><p>cut off", "</p></div><p>a < b</p>", "<nav>menu</nav>"]
    docs = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id int, html string, text string")
    rows = extract_main_text(docs).sort("page_id").collect()
    assert [r.text for r in rows] == ["", "", "", "plain text", "cut off", "a < b", ""]
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows]
    assert extract_main_text(docs.limit(0)).count() == 0
