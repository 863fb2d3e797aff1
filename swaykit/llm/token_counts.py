"""Token counts of whole texts with a SentencePiece model, returning lengths only.

Texts go through Arrow batches that are balanced by bytes. Each text is cut where no token
can cross: before a line break, and before a space that follows another character. The
pieces repeat a lot, so a worker encodes each distinct piece once and adds up lengths.

Odd rows: a null or empty text has 0 bytes and 0 tokens. A text of any length is counted
whole. Input columns named like a result column are replaced; all others are kept.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swaykit.llm.text import text_function, without

SPACE = "▁"  # how the model writes a space
PIECE = re.compile(r"\n[^ \n]*| +[^ \n]*")
MOST_PIECES = 500_000  # distinct pieces a worker remembers before it starts afresh


class PieceCounter:
    """Counts the tokens of texts, remembering the pieces it has met."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        vocabulary = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.divisible = not any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p)
                                 for p in vocabulary)
        self.known: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.model.encode(texts, num_threads=1)]

    def learn(self, pieces: list[str]) -> None:
        # The model puts a space before every text it encodes. A piece that starts with a
        # space gives it up for that one, and a line break at its end keeps it from being
        # empty; before a line break the extra space is a token of its own.
        alone = [p[1:] + "\n" if p[0] == " " else p for p in pieces]
        self.known.update(zip(pieces, (n - 1 for n in self.lengths(alone))))

    def counts(self, texts: list[str]) -> list[int]:
        cut = [PIECE.findall(" " + t) if t and SPACE not in t and self.divisible else None
               for t in texts]
        pieces = set().union(*filter(None, cut))
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > MOST_PIECES:
            self.known.clear()
            new = list(pieces)
        self.learn(new)
        known = self.known.__getitem__
        return [sum(map(known, c)) if c else self.lengths([t])[0] for c, t in zip(cut, texts)]


@functools.cache
def counter(model_file: str) -> PieceCounter:
    """One counter per worker process and model."""
    return PieceCounter(model_file)


def token_counts(docs: DataFrame, model_file: str, limit: int = 4096,
                 text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens)."""
    def start():
        counts = counter(model_file).counts
        return lambda texts: pa.array(counts(texts.to_pylist()), pa.int64())

    lengths = text_function("bigint", start)
    value = F.col(f"`{text}`")
    return (docs.select(*without(docs, ["n_bytes", "n_tokens", "over_limit"]),
                        F.coalesce(F.octet_length(value), F.lit(0)).cast("long").alias("n_bytes"),
                        lengths(value).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
