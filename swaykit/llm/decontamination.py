"""Find the questions and answers of test sets in training documents.

Texts are compared by their words: letters A to Z are lower-cased, and everything in ASCII that is
neither a letter nor a digit separates words. Each test item gives its windows of ten consecutive
words, or a single shorter one. All windows go into one Aho-Corasick automaton, and one scan of a
document finds every window that occurs in it, however many there are. A document word inside any
occurrence is hit. Runs of hit words are mapped back to the original text, so that they can be
cut out.

The automaton is built on the driver and broadcast. It takes at most ``most_characters`` of
windows, at 40 bytes of memory each; larger test sets get several automata, each with a scan of
its own, whose hits are put together by text.

Odd rows: a null or empty text, or one without words, has no words and no hits; such items have no
windows. Items that repeat count once. An item without an id marks words as hit, but is not listed.
An empty benchmark hits nothing, and an empty table gives no rows. Input columns named like a
result column are replaced.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaykit.llm.text import text_function, without
from swaykit.session import materialize

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
RESULTS = ["n_words", "n_hit", "items", "runs"]

# Bytes of UTF-8: those of ASCII that end a word become spaces, all others stay.
SPACED = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

RUN = pa.struct([("first", pa.int32()), ("end", pa.int32()), ("start_char", pa.int32()), ("end_char", pa.int32())])
FOUND = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("runs", pa.list_(RUN))])
FOUND_SQL = ("struct<n_words: long, items: array<string>, "
             "runs: array<struct<first: int, end: int, start_char: int, end_char: int>>>")


def item_windows(benchmark: DataFrame, key: str, text: str) -> DataFrame:
    """The distinct windows of all items: ``window``, its words joined by a space, and ``item``."""
    lower = F.translate(F.col(f"`{text}`"), string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lower, F.lit(f"({WORD})"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = F.transform(starts, lambda i: F.array_join(F.slice("words", i, WINDOW), " "))
    return (benchmark.select(F.col(f"`{key}`").cast("string").alias("item"), words.alias("words"))
            .where(F.size("words") > 0).select("item", F.explode(windows).alias("window")).distinct())


def automaton_of(windows: Iterable[tuple[str, str | None]]) -> ahocorasick.Automaton:
    """An automaton over windows with a space on either side; a match gives its words and items."""
    items: dict[str, list[str]] = {}
    for window, item in windows:
        items.setdefault(window, []).extend([item] if item is not None else [])
    automaton = ahocorasick.Automaton()
    for window, owners in items.items():
        # A character stands for a byte, so positions are those of the bytes.
        automaton.add_word(f" {window} ".encode().decode("latin-1"), (window.count(" ") + 1, owners))
    automaton.make_automaton()
    return automaton


def hit_runs(text: bytes, spaced: bytes, covered: np.ndarray) -> list[dict]:
    """Runs of covered words, by number and by their characters in the original text."""
    inside = np.frombuffer(b" " + spaced + b" ", np.uint8) != 32
    edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)  # first byte and end of each word
    characters = np.cumsum((np.frombuffer(text + b" ", np.uint8) & 0xC0) != 0x80) - 1
    steps = np.flatnonzero(np.diff(np.pad(covered.astype(np.int8), 1))).reshape(-1, 2)
    return [{"first": a, "end": b, "start_char": characters[edges[a, 0]], "end_char": characters[edges[b - 1, 1]]}
            for a, b in steps.tolist()]


def scan(text: bytes, automaton: ahocorasick.Automaton) -> dict:
    """Words, hit items and hit runs of a document."""
    spaced = text.translate(SPACED)
    words = spaced.split()
    found = {"n_words": len(words), "items": [], "runs": []}
    if not words or automaton.kind != ahocorasick.AHOCORASICK:  # an automaton without windows can't scan
        return found
    line = b" " + b" ".join(words) + b" "
    matches = list(automaton.iter(line.decode("latin-1")))
    if matches:
        gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        ends = np.searchsorted(gaps, [at for at, _ in matches])
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, ends - [n for _, (n, _) in matches], 1)
        np.add.at(change, ends, -1)
        found["items"] = sorted({item for _, (_, items) in matches for item in items})
        found["runs"] = hit_runs(text, spaced, np.cumsum(change[:-1]) > 0)
    return found


def scanner(automaton: Broadcast):
    """A column function that scans texts with one automaton."""
    return text_function(FOUND_SQL, lambda: lambda texts: pa.array(
        [scan(text, automaton.value) for text in texts.cast(pa.binary()).to_pylist()], FOUND))


def joined_runs(runs: Column) -> Column:
    """Runs of several scans put together, those that overlap or touch as one."""
    def join(batches):
        for column in batches:
            told = []
            for found in column.to_pylist():
                whole: list[dict] = []
                for run in sorted(found, key=lambda r: r["first"]):
                    if whole and run["first"] <= whole[-1]["end"]:
                        if run["end"] > whole[-1]["end"]:
                            whole[-1] |= {"end": run["end"], "end_char": run["end_char"]}
                    else:
                        whole.append(run)
                told.append(whole)
            yield pa.array(told, pa.list_(RUN))

    join.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(join, "array<struct<first: int, end: int, start_char: int, end_char: int>>")(runs)


def find_test_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text", most_characters: int = 10_000_000) -> DataFrame:
    """The documents with what they hold of the test items in ``benchmark``.

    ``n_words`` counts the words of a document and ``n_hit`` those that are hit; ``items`` lists
    the ids of the items found, as sorted strings. ``runs`` holds the runs of hit words: their
    numbers from ``first`` up to ``end``, and the characters from ``start_char`` up to ``end_char``.
    """
    spark = docs.sparkSession
    windows = materialize(item_windows(benchmark, item, item_text), "test-windows")
    parts = 1 + (windows.agg(F.sum(F.length("window"))).first()[0] or 0) // most_characters
    value = F.col(f"`{text}`")

    def found_by(part: int) -> Column:
        rows = windows.where(F.pmod(F.xxhash64("window", "item"), F.lit(parts)) == part).select("window", "item")
        return scanner(spark.sparkContext.broadcast(automaton_of(map(tuple, rows.toLocalIterator()))))(value)

    found = docs.withColumn("found", found_by(0))
    if parts > 1:
        same = {"text_1": F.xxhash64(value), "text_2": F.xxhash64(value, F.lit(1))}
        scans = None
        for part in range(1, parts):
            hits = docs.select(*[c.alias(name) for name, c in same.items()], found_by(part).alias("more"))
            hits = materialize(hits.where(F.size("more.runs") > 0).dropDuplicates([*same]), "test-text-hits")
            scans = hits if scans is None else scans.union(hits)
        more = scans.groupBy(*same).agg(F.collect_list("more").alias("more"))
        found = found.withColumns(same).join(more, [*same], "left").withColumn("more", F.coalesce("more", F.array()))
        found = found.withColumn("found", F.struct(
            "found.n_words", F.array_sort(F.array_union("found.items", F.flatten("more.items"))).alias("items"),
            joined_runs(F.concat("found.runs", F.flatten("more.runs"))).alias("runs")))
    n_hit = F.aggregate("found.runs", F.lit(0).cast("long"), lambda n, run: n + run.end - run.first)
    return found.select(*without(docs, RESULTS), "found.n_words", n_hit.alias("n_hit"), "found.items", "found.runs")
