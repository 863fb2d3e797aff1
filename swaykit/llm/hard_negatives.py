"""Hard negatives for contrastive training: rows of another label that are almost as near.

Vectors are scaled to integers, so every score, the inner product with an anchor, is exact.
For each anchor the nearest rows of its own label are its positives. For each positive, its
hard negatives are the nearest rows of other labels whose score lies in a window set by the
score of the positive: below it, as nearer rows may well be mislabelled, but not far below.

Anchors and candidates are dealt into tiles. The scores of a tile are one matrix product, by
Strassen's recursion over quarters: seven products instead of eight, on 64-bit integers, with
zeros where a side is odd. Every tile keeps only the best rows of each heap, and the heaps of
all tiles are merged by rank. Positives are looked for among rows of the same label only, so
each pair of rows is multiplied about once.

Every anchor meets every row, as an exact search asks. Work therefore grows with anchors times
rows, while a task never holds more than one tile.

Odd rows: rows whose id or label is null take no part, nor do vectors that are null or empty, hold null or
non-finite components, differ in length from most, or are too long for their products to fit
in 64 bits. Rows that repeat an id count once. Ties go to the smaller id. An anchor without
another row of its label has no positives and no result rows. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaykit.session import materialize

ANCHORS = 1024  # most anchors of a tile, about
CANDIDATES = 8192  # most candidates of a tile, about
LEAF = 32  # side from which quarters are multiplied directly


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of integer matrices."""
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, n % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, m % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as the rows of an integer matrix."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def tile(anchors: pa.Table, candidates: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """The scores of a tile, a row for each anchor, and its candidates in the order of their ids."""
    candidates = candidates.sort_by("id")
    return strassen(matrix(anchors["vector"]), matrix(candidates["vector"]).T), candidates


def positive_heaps(anchors: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of each anchor in a tile of one label."""
    owner, found, score = [], [], []
    if len(anchors) and len(candidates):
        scores, candidates = tile(anchors, candidates)
        ids = candidates["id"].to_numpy()
        for anchor, row in zip(anchors["id"].to_pylist(), scores):
            best = np.argsort(-row, kind="stable")[:k + 1]
            best = best[ids[best] != anchor][:k]
            owner.append(np.full(len(best), anchor))
            found.append(ids[best])
            score.append(row[best])
    return columns(anchor_id=owner, positive_id=found, positive_score=score)


def window_heaps(anchors: pa.Table, candidates: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For each positive of each anchor, the k best candidates of a tile inside its window."""
    owner, positive, reach, found, score = [], [], [], [], []
    if len(anchors) and len(candidates):
        scores, candidates = tile(anchors, candidates)
        ids, labels = candidates["id"].to_numpy(), candidates["label"].to_numpy()
        for anchor, label, own, row in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(),
                                           anchors["positives"].to_pylist(), scores):
            others = np.flatnonzero(labels != label)
            others = others[np.argsort(-row[others], kind="stable")]
            falling = -row[others]
            for p in own:
                # low * positive <= 100 * negative <= high * positive, in whole numbers
                first = np.searchsorted(falling, -(high * p["positive_score"] // 100), "left")
                last = np.searchsorted(falling, low * -p["positive_score"] // 100, "right")
                best = others[first:last][:k]
                owner.append(np.full(len(best), anchor))
                positive.append(np.full(len(best), p["positive_id"]))
                reach.append(np.full(len(best), p["positive_score"]))
                found.append(ids[best])
                score.append(row[best])
    return columns(anchor_id=owner, positive_id=positive, positive_score=reach, negative_id=found,
                   negative_score=score)


def columns(**parts: list[np.ndarray]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *runs]) for name, runs in parts.items()})


def meet(anchors: DataFrame, candidates: DataFrame, heaps, schema: str, place: str | None = None) -> DataFrame:
    """Let every anchor meet every candidate, or those with the same ``place``, in tiles."""
    where = F.lit(0) if place is None else F.col(place)
    anchors, candidates = anchors.withColumn("place", where), candidates.withColumn("place", where)

    def sides(df: DataFrame, most: int, name: str) -> DataFrame:
        return df.groupBy("place").agg(F.ceil(F.count("*") / most).cast("int").alias(name))

    grid = sides(anchors, ANCHORS, "rows").join(sides(candidates, CANDIDATES, "cols"), "place")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(grid, "place").withColumns({
            f"{own}_no": F.pmod(F.xxhash64("id"), own).cast("int"),
            f"{other}_no": F.explode(F.sequence(F.lit(0), F.col(other) - 1))}).drop("rows", "cols")

    tiles = ["place", "rows_no", "cols_no"]
    return dealt(anchors, "rows", "cols").groupBy(*tiles).cogroup(
        dealt(candidates, "cols", "rows").groupBy(*tiles)).applyInArrow(heaps, schema)


def best_ranked(heaps: DataFrame, keys: list[str], score: str, key: str, k: int) -> DataFrame:
    """Merge heaps: the k best rows of each group with their ``rank`` from 1.

    Spark drops rows beyond the k-th before the shuffle already.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc(score), key)
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable_rows(vectors: DataFrame, is_anchor: Column, scale: int, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label``, ``vector`` in whole numbers and ``is_anchor`` of the rows that take part."""
    value = F.col(f"`{vector}`")
    sound = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    scaled = F.transform(value, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    length = F.aggregate(value, F.lit(0.0), lambda a, x: a + F.pow(scale * F.abs(x.cast("double")) + 1, F.lit(2.0)))
    rows = (vectors.where(F.col(f"`{key}`").isNotNull() & F.col(f"`{label}`").isNotNull() & sound)
            .where(length < float(1 << 62))
            .select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").alias("label"),
                    scaled.alias("vector"), is_anchor.alias("is_anchor"))
            .dropDuplicates(["id"]))
    rows = materialize(rows, "scaled-vectors")
    width = rows.groupBy(F.size("vector").alias("width")).count().sort(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (width.width if width else 0))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """The ``negatives`` best hard negatives for each of the ``positives`` nearest of each anchor.

    A negative scores between ``low`` and ``high`` percent of its positive. Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Components are multiplied by ``scale`` and rounded down.
    """
    rows = usable_rows(vectors, is_anchor, scale, key, vector, label)
    anchors, all_rows = materialize(rows.where("is_anchor"), "anchors").drop("is_anchor"), rows.drop("is_anchor")

    near = meet(anchors, all_rows, lambda a, c: positive_heaps(a, c, positives),
                "anchor_id long, positive_id long, positive_score long", place="label")
    near = best_ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    own = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = materialize(anchors.join(own, "id"), "anchors-with-positives")

    hard = meet(anchors, all_rows, lambda a, c: window_heaps(a, c, negatives, low, high),
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best_ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
