"""Encode texts by way of their distinct words, for tokenizers that drop white space."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Every character that the split pattern of such tokenizers takes for white space.
SPACES = "\\t-\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
# A mark after a letter starts a piece of its own, so cutting there makes more words alike.
# Only Latin letters that stay a single letter in lower case and in normal form are cut after.
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}"
CUTS = rf"([{LETTERS}])([.,!*$%&#])|[{SPACES}]+"
MOST_WORDS = 1_000_000  # distinct words a worker remembers before it starts afresh


class WordCache:
    """Token ids of texts, put together from the ids of their words.

    ``encode`` maps a list of distinct words to their ids, an Arrow list array. It is asked
    once for each word that the worker meets.
    """

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]):
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        # Arrow arrays: as Python strings in a dict, the same words take ten times the memory.
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pc.split_pattern(pc.replace_substring_regex(texts, CUTS, r"\1 \2"), " ")
        coded = words.flatten().dictionary_encode()
        slots = self.slots(coded.dictionary)
        found = self.ids.take(slots.take(coded.indices))
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(found.offsets.to_numpy()[bounds]), found.values)

    def slots(self, distinct: pa.Array) -> pa.Array:
        """The place of each word among those remembered; new ones are encoded and added."""
        places = pc.index_in(distinct, self.words)
        if len(self.words) + places.null_count > MOST_WORDS:
            self.forget()
            places = pa.nulls(len(distinct), pa.int32())
        if places.null_count:
            new = distinct.filter(places.is_null())
            added = pa.array(range(len(self.words), len(self.words) + len(new)), pa.int32())
            places = pc.replace_with_mask(places, places.is_null(), added)
            self.ids = pa.concat_arrays([self.ids, self.encode(new.to_pylist())])
            self.words = pa.concat_arrays([self.words, new])
        return places


def ragged(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values``, one list for each of ``counts``."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
