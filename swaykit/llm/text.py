"""Helpers shared by the text operators: words, Arrow text columns and result columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space ends a word: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20  # the operators take up to ten times a slice while they work on it


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def without(docs: DataFrame, results: list[str]) -> list[Column]:
    """The columns of ``docs`` that no result column replaces."""
    taken = {name.lower() for name in results}
    return [F.col(f"`{c}`") for c in docs.columns if c.lower() not in taken]


def text_function(kind: str, start: Callable[[], Callable[[pa.Array], pa.Array]]):
    """A column function over texts that works on Arrow slices of bounded size.

    ``start`` runs once per task and returns the function that maps a string array without
    nulls (a null text counts as empty) to an array of type ``kind``. A batch with long
    texts is cut into slices of at most ``SLICE_BYTES``, or a single text, so that memory
    depends on the longest text and not on how many long ones arrive together.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = start()
        for texts in batches:
            # Spark takes the result of each slice by itself, so no more than one is ever held.
            for part in slices(pc.fill_null(texts, "")):
                yield compute(part)
                pa.default_memory_pool().release_unused()  # Arrow keeps what it has freed
            texts = part = None  # else this batch is held while the next one is read

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a string array into runs of at most ``most`` bytes, or one text each."""
    if not len(texts):
        return
    ends = pc.cumulative_sum(pc.cast(pc.binary_length(texts), pa.int64())).to_numpy()
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(ends.searchsorted(before + most, side="right")), first + 1)
        yield texts.slice(first, last - first)
        first = last
