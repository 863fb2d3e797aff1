"""Token ids, token files and token counts against the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import sentencepiece
from tokenizers import Tokenizer

from swaykit.llm import word_cache
from swaykit.llm.bpe import encode_and_decode
from swaykit.llm.text import SLICE_BYTES, text_function
from swaykit.llm.token_counts import token_counts
from swaykit.llm.token_files import read_token_files, write_token_files
from swaykit.session import shared_dir

# Made up for the tests: no text, white space only, special strings, accents, marks, long texts.
TEXTS = [None, "", " \n\t ", "The cat sat.", "the CAT  sat .", "a<|endoftext|>b <|startoftext|>",
         "Straße, naïve İstanbul é ﬁn", "x" * 3000, "don't we'll 12345 $5.00!!", "日本語 text 🙂",
         "line one\nline two\n\n  indented", "word " * 5000, "▁ under", "  wide　gaps", "The cat sat."]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i, "kept") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_tokens int, other string").repartition(3)


def word_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def word_ids() -> tuple[Tokenizer, list[list[int]]]:
    tokenizer = Tokenizer.from_file(word_file())
    return tokenizer, [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_pair_merging_equals_the_library(docs):
    tokenizer, ids = word_ids()
    for row in encode_and_decode(docs, word_file()).collect():
        assert row.ids == ids[row.doc_id]
        assert row.decoded == tokenizer.decode(row.ids, skip_special_tokens=False)
        assert row.other == "kept"


def test_token_files_give_back_all_ids_in_order(spark, docs):
    _, ids = word_ids()
    folder = shared_dir(spark, "token-test")
    write_token_files(docs, folder, word_file(), end_id=2)
    rows = read_token_files(spark, folder).sort("doc_id").collect()
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    start = 0
    for row, expected in zip(rows, ids):
        assert np.frombuffer(row.ids, "<u4").tolist() == [*expected, 2]
        assert (row.start, row.n_tokens) == (start, len(expected) + 1)
        start += row.n_tokens


def test_counts_equal_the_library(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=file)
    result = token_counts(docs, file, limit=100)
    assert result.columns == ["doc_id", "text", "other", "n_bytes", "n_tokens", "over_limit"]
    for row in result.collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(model.encode(text))
        assert row.n_bytes == len(text.encode())
        assert row.over_limit == (row.n_tokens > 100)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert encode_and_decode(none, word_file()).count() == 0
    folder = shared_dir(spark, "token-test")
    write_token_files(none, folder, word_file(), end_id=2)
    assert read_token_files(spark, folder).count() == 0


def test_long_texts_are_handed_over_slice_by_slice():
    same = text_function("string", lambda: lambda texts: texts)
    texts = pa.array([None, "a" * SLICE_BYTES, "b" * SLICE_BYTES, "c"])
    results = list(same.func(iter([texts, texts.slice(0, 0)])))
    assert [len(r) for r in results] == [2, 1, 1]
    assert pa.concat_arrays(results).to_pylist() == ["", *texts.to_pylist()[1:]]


def test_a_batch_is_let_go_before_the_next_is_read():
    before, held = pa.total_allocated_bytes(), []

    def batches():
        for _ in range(3):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.array(["x" * 1000] * 3000)

    lengths = text_function("int", lambda: lambda texts: pc.binary_length(texts))
    assert sum(len(part) for part in lengths.func(batches())) == 9000
    assert max(held) < 1_000_000


def test_each_word_is_encoded_once_until_the_cache_is_full(monkeypatch):
    asked = []

    def lengths(words):
        asked.append(words)
        return pa.array([[len(w)] if w else [] for w in words], pa.list_(pa.int32()))

    monkeypatch.setattr(word_cache, "MOST_WORDS", 4)
    encode = word_cache.WordCache(lengths)
    assert encode(pa.array(["a bb a", "", "bb"])).to_pylist() == [[1, 2, 1], [], [2]]
    assert encode(pa.array(["bb ccc"])).to_pylist() == [[2, 3]]
    assert encode(pa.array(["dddd a"])).to_pylist() == [[4, 1]]
    assert encode(pa.array([], pa.string())).to_pylist() == []
    assert asked == [["a", "bb", ""], ["ccc"], ["dddd", "a"]]
    assert isinstance(encode.words, pa.Array) and len(encode.words) == 2
