"""Byte-pair encoding and decoding with an index of pair occurrences.

The tokenizer file gives the vocabulary, the merges and the rules that clean and split a
text. Merging runs over all new words of a batch at once: an index maps each mergeable pair
to the places where it stands; the pair of lowest rank is merged at all its places, left to
right, and the pairs that this makes are added to the index. Ranks are taken in ascending
order until none is left. Texts are then put together from the ids of their words.

It handles tokenizers whose split pattern drops white space and whose words end in a suffix.

Odd rows: a null or empty text, or one of white space only, gives no ids and decodes to an
empty text. Special tokens written out in a text become their ids. Texts of any length are
encoded whole. Input columns named like a result column are replaced; others are kept.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from swaykit.llm.text import text_function, without
from swaykit.llm.word_cache import WordCache, ragged

MERGE_WORDS = 10_000  # words merged together; bounds the size of the index


class PairMerger:
    """Encodes distinct words and decodes ids by the rules of one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            model = json.load(f)["model"]
        rules = Tokenizer.from_file(tokenizer_file)
        # Only these two are kept; the library's own tables of words and merges are let go.
        self.normalizer, self.pre_tokenizer = rules.normalizer, rules.pre_tokenizer
        if rules.decoder is not None or not model["end_of_word_suffix"]:
            raise ValueError("needs a tokenizer with a word suffix and no decoder of its own")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t.content: i for i, t in rules.get_added_tokens_decoder().items()}
        self.special_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")"
            if self.special else "(?!)")
        top = 1 + max([*vocabulary.values(), *self.special.values()])
        tokens: list[str | None] = [None] * top
        for token, i in [*vocabulary.items(), *self.special.items()]:
            tokens[i] = token
        self.tokens = pa.array(tokens, pa.string())
        self.width = top
        # Ids of single characters inside a word and at its end, by code point.
        letters = [t for t in vocabulary if len(t) == 1]
        self.inside = np.zeros(1 + max(map(ord, letters)), np.int64)
        self.ending = np.zeros_like(self.inside)
        for t in letters:
            self.inside[ord(t)] = vocabulary[t]
            self.ending[ord(t)] = vocabulary[t + suffix]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {a * top + b: r for r, (a, b, _) in enumerate(self.merges)}
        keys = np.fromiter(self.ranks, np.int64, len(self.ranks))
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Ids of each word; words hold no white space."""
        parts = [self._encode(words[i:i + MERGE_WORDS])
                 for i in range(0, len(words), MERGE_WORDS)]
        return pa.concat_arrays(parts)

    def _encode(self, words: list[str]) -> pa.ListArray:
        mixed = {i: self._with_special(w) for i, w in enumerate(words)
                 if self.special_pattern.search(w)}
        plain = np.array([i for i, w in enumerate(words) if w and i not in mixed], np.int64)
        line = self.normalizer.normalize_str(" ".join(words[i] for i in plain))
        pieces = self.pre_tokenizer.pre_tokenize_str(line)
        gaps = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        owner = plain[np.searchsorted(gaps, [span[0] for _, span in pieces])]
        ids, counts = self._merge([p for p, _ in pieces])
        per_word = np.bincount(owner, weights=counts, minlength=len(words)).astype(np.int64)
        found = ragged(ids, per_word)
        if mixed:
            found = pa.array([mixed.get(i, ids) for i, ids in enumerate(found.to_pylist())],
                             pa.list_(pa.int32()))
        return found

    def _with_special(self, word: str) -> list[int]:
        ids: list[int] = []
        for part in self.special_pattern.split(word):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                ids += self._encode([part]).values.to_pylist()
        return ids

    def _merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many belong to each."""
        if not pieces:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        points = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(p) for p in pieces])
        at_end = np.zeros(len(points), bool)
        at_end[ends - 1] = True
        start = np.where(at_end, self.ending[points], self.inside[points])
        keys = np.where(at_end[:-1], -1, start[:-1] * self.width + start[1:])
        slot = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        places_of = np.flatnonzero(self.keys[slot] == keys)
        rank = self.by_key[slot[places_of]]
        order = np.argsort(rank, kind="stable")
        first = np.flatnonzero(np.diff(rank[order], prepend=-1))
        index = defaultdict(list, {
            int(rank[order[i]]): places.tolist()
            for i, places in zip(first, np.split(places_of[order], first[1:]))})

        token = start.tolist()
        after = np.where(at_end, -1, np.arange(1, len(points) + 1)).tolist()
        before = np.where(np.roll(at_end, 1), -1, np.arange(-1, len(points) - 1)).tolist()
        active = sorted(index)
        ranks, width = self.ranks, self.width
        while active:
            now = heapq.heappop(active)
            left, right, merged = self.merges[now]
            for i in sorted(index.pop(now)):
                j = after[i]
                if token[i] != left or j < 0 or token[j] != right:
                    continue  # an earlier merge took one of the two
                token[i], token[j] = merged, -1
                k, h = after[j], before[i]
                after[i] = k
                if k >= 0:
                    before[k] = i
                    new = ranks.get(merged * width + token[k])
                    if new is not None:
                        if new not in index:
                            heapq.heappush(active, new)
                        index[new].append(i)
                if h >= 0:
                    new = ranks.get(token[h] * width + merged)
                    if new is not None:
                        if new not in index:
                            heapq.heappush(active, new)
                        index[new].append(h)
        ids = np.array(token)
        left_over = ids >= 0
        return ids[left_over], np.add.reduceat(left_over, np.concatenate([[0], ends[:-1]]),
                                               dtype=np.int64)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of id lists: without a decoder of its own, tokens are joined by a space."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


@functools.cache
def merger(tokenizer_file: str) -> tuple[PairMerger, WordCache]:
    """One merger per worker process and tokenizer, with the words it has encoded."""
    pairs = PairMerger(tokenizer_file)
    return pairs, WordCache(pairs.encode_words)


def encode_and_decode(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of the text, and ``decoded``, the text they decode to."""
    def start():
        pairs, encode = merger(tokenizer_file)

        def both(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            return pa.StructArray.from_arrays([ids, pairs.decode(ids)], ["ids", "decoded"])
        return both

    coded = text_function("ids array<int>, decoded string", start)
    return docs.select(*without(docs, ["ids", "decoded"]),
                       coded(F.col(f"`{text}`")).alias("coded")).select(
        *without(docs, ["ids", "decoded"]), "coded.ids", "coded.decoded")
