"""Language of a text by cross-parsing it against labelled text of each language.

The letters of a bounded sample per language go into a suffix automaton, which recognises
every passage of the sample. A text is then cut greedily into phrases, each the longest match
that the sample still has. Text in the sample's own language needs few phrases. The counts
are divided by the text's length, and the language with the lowest rate wins.

Letters count in lower case; all between two words counts as one gap. Long texts are parsed in
pieces of ``PIECE`` letters whose phrases are added up, so many pieces advance side by side.

Odd rows: a null text, or one without a letter, is ``und`` with score 0. Without any labelled
row, every text is. A tie goes to the language first in code point order. Input columns named
like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaykit.llm.text import text_function, without

UNKNOWN = "und"
SAMPLE_TEXTS = 200  # most texts of a language to learn from
SAMPLE_LETTERS = 60_000  # and most characters in them
LONG = SAMPLE_LETTERS // 4  # characters from which a text is learned from only if all others are longer
PIECE = 512
GAP, OTHER = 0, 1  # codes of a gap and of a letter that no sample has


def suffix_automaton(codes: list[int], letters: int) -> np.ndarray:
    """Transitions of the automaton of all passages of ``codes``; -1 where none goes on."""
    follow, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(follow)
        follow.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in follow[at]:
            follow[at][code] = new
            at = link[at]
        if at >= 0:
            other = follow[at][code]
            if length[at] + 1 == length[other]:
                link[new] = other
            else:
                copy = len(follow)
                follow.append(dict(follow[other]))
                length.append(length[at] + 1)
                link.append(link[other])
                link[other] = link[new] = copy
                while at >= 0 and follow[at].get(code) == other:
                    follow[at][code] = copy
                    at = link[at]
        last = new
    table = np.full((len(follow), letters), -1, np.int32)
    for state, steps in enumerate(follow):
        table[state, list(steps)] = list(steps.values())
    return table


class LanguageParser:
    """Counts the phrases of texts against samples of several languages."""

    def __init__(self, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        lowered = {name: text.lower() for name, text in samples.items()}
        known = sorted({c for text in lowered.values() for c in text if c.isalpha()})
        self.letters = len(known) + 2
        # Code of every character of the basic plane, upper case like lower case.
        self.number = {c: i for i, c in enumerate(known, 2)}
        self.codes = self.codes_of(range(1 << 16))
        # All automata share one table. An entry is twice the place of the next state's row,
        # plus one if a new phrase starts; so one step of a parse is one look-up.
        tables, self.roots, base = [], [], 0
        for name in self.languages:
            steps = suffix_automaton(self.encode(lowered[name])[0].tolist(), self.letters)
            ends = steps < 0
            steps = np.where(ends, np.maximum(steps[0], 0), steps)
            tables.append((base + steps) * self.letters * 2 + ends)
            self.roots.append(base * self.letters * 2)
            base += len(steps)
        self.table = np.concatenate(tables).astype(np.int32).ravel() if tables else None

    def codes_of(self, points: Iterable[int]) -> np.ndarray:
        return np.array([self.number.get(chr(p).lower(), OTHER) if chr(p).isalpha() else GAP for p in points],
                        np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, bool]:
        """Letter codes with every gap as one, and whether there is a letter."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.codes[points & 0xFFFF]
        high = points >= 1 << 16
        if high.any():
            found, at = np.unique(points[high], return_inverse=True)
            codes[high] = self.codes_of(found.tolist())[at]
        gap = codes == GAP
        return codes[~(gap & np.roll(gap, 1))] if len(codes) > 1 else codes, not gap.all()

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases of each encoded text (rows) against each language (columns)."""
        lengths = np.array([len(t) for t in texts])
        per_text = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), per_text)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        starts = (np.cumsum(lengths) - lengths)[owner] + nth * PIECE
        sizes = np.minimum(PIECE, lengths[owner] - nth * PIECE)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes, owner = starts[order], sizes[order], owner[order]
        line = np.concatenate(texts)
        state = np.repeat(np.array(self.roots, np.int64)[:, None], len(owner), axis=1)
        count = np.ones(state.shape, np.int32)
        running = np.searchsorted(-sizes, -np.arange(PIECE), side="left")
        for step, n in enumerate(running):
            if not n:
                break
            entry = self.table[(state[:, :n] >> 1) + line[starts[:n] + step]]
            count[:, :n] += entry & 1
            state[:, :n] = entry
        return np.stack([np.bincount(owner, c, len(texts)) for c in count], axis=1)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a score from 0 to 1: how far the next one is behind."""
        coded = [self.encode(t) for t in texts]
        told = [i for i, (_, letters) in enumerate(coded) if letters]
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if told and self.languages:
            counts = self.phrases([coded[i][0] for i in told])
            best = counts.argmin(axis=1)
            ranked = np.sort(counts, axis=1)
            if len(self.languages) > 1:
                scores[told] = 1 - ranked[:, 0] / ranked[:, 1] * 0.5 * (1 + (ranked[:, 0] == ranked[:, 1]))
            else:
                scores[told] = 1
            for i, b in zip(told, best):
                names[i] = self.languages[b]
        return names, scores


def sample_languages(docs: DataFrame, learn_from: Column, key: str, text: str,
                     label: str) -> dict[str, str]:
    """Whole labelled texts of each language, chosen by a hash of their key, within the bounds.

    A language with long texts only is learned from the start of its shortest one. There are few languages, so the samples fit on the driver.
    """
    size = F.length(f"`{text}`")
    known = docs.where(learn_from & F.col(f"`{label}`").isNotNull() & (size > 0))
    place = F.xxhash64(f"`{key}`", size)
    chosen = known.select(F.col(f"`{label}`").alias("lang"), size.alias("size"), place.alias("place"))
    turn = Window.partitionBy("lang").orderBy(F.greatest("size", F.lit(LONG)), "place", "size")
    chosen = (chosen.withColumn("nth", F.row_number().over(turn)).where(f"nth <= {SAMPLE_TEXTS}")
              .withColumn("total", F.sum("size").over(turn)).where(
                     f"nth = 1 or size <= {LONG} and total <= {SAMPLE_LETTERS}")
              .select("lang", "place").distinct())
    # At most SAMPLE_TEXTS rows for each language.
    rows = known.select(F.col(f"`{label}`").alias("lang"), place.alias("place"),
                        F.substring(f"`{text}`", 1, SAMPLE_LETTERS).alias("text")).join(F.broadcast(chosen), ["lang", "place"])
    samples: dict[str, list[str]] = {}
    for row in rows.dropDuplicates(["lang", "place"]).sort("lang", "place").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {name: " ".join(texts) for name, texts in samples.items()}


def identify_language(docs: DataFrame, learn_from: Column, key: str = "doc_id",
                      text: str = "text", label: str = "lang") -> DataFrame:
    """Add ``lang_pred`` and ``score``, learned from the rows where ``learn_from`` holds."""
    samples = docs.sparkSession.sparkContext.broadcast(
        sample_languages(docs, learn_from, key, text, label))

    def start():
        parser = LanguageParser(samples.value)

        def predict(texts: pa.Array) -> pa.Array:
            names, scores = parser.predict(texts.to_pylist())
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)],
                                              ["lang_pred", "score"])
        return predict

    found = text_function("lang_pred string, score double", start)
    rest = without(docs, ["lang_pred", "score"])
    return docs.select(*rest, found(F.col(f"`{text}`")).alias("found")).select(
        *rest, "found.lang_pred", "found.score")
