"""Approximate nearest neighbours by multiprobe p-stable hashing.

Nearness is the inner product. Vectors are first scaled to unit length at most and given one
more component that makes it exactly one; then the largest inner product is the smallest
distance. Each table hashes a vector with several functions ``floor((a.x + b) / width)`` and
files it under the combined value, its bucket. A query visits its own bucket and perturbed
ones, in order of the estimated chance that a near neighbour fell there, until the chances add
up to what ``recall`` asks of a table. There are only so many functions that this takes at most
``MOST_BUCKETS`` buckets. Queries that would need more all the same, and those whose buckets hold
too few vectors, are compared with every vector. Visited buckets are compared with the original vectors
in double precision, and the best of all tables are merged.

How far away neighbours are is found exactly for up to ``TRIED`` vectors, in one pass over all. Every
vector is indexed. A bucket larger than ``BLOCK`` is compared in several blocks, so no task holds
more, whatever share of the vectors are copies.

Odd rows: vectors that are null, zero, or hold null or non-finite components take no part, nor
do those whose length is not the most common one. Rows that repeat count once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaykit.session import materialize

TRIED = 100  # queries whose neighbours are found exactly, to measure their distance
TABLES = 2
WIDTH = 1.2  # of a hash interval; projections of unit vectors have spread 1
BUCKET_ROWS = 8000  # wanted size of a bucket, far above what each one returns for a query
BLOCK = 16000  # most vectors, and most queries, compared in one call
REACH = 4  # perturbation of one function, in intervals to either side
MOST_BUCKETS = 4096  # considered for a query in each table


class Tables:
    """The hash functions, and where to look for the neighbours of a query."""

    def __init__(self, rows: int, width: int, longest: float, tried: np.ndarray, distance: float,
                 recall: float, seed: int = 3):
        random = np.random.default_rng(seed)
        self.longest, self.distance = longest, distance
        # A function splits the vectors into about four well-filled intervals.
        self.functions = max(1, math.ceil(math.log(max(rows, 1) / BUCKET_ROWS, 4)))
        self.slopes = random.normal(size=(TABLES, width + 1, self.functions))
        self.shifts = random.random((TABLES, self.functions)) * WIDTH
        self.wanted = 1 - (1 - recall) ** (1 / TABLES)
        # Fewer functions make larger buckets, of which fewer hold the same share of neighbours.
        while not all(len(self.visits(q, table)) for q in tried for table in range(TABLES)):
            self.functions -= 1
            self.slopes, self.shifts = self.slopes[..., :-1], self.shifts[..., :-1]

    def lift(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Unit vectors with one more component, whose distances follow the inner product."""
        if query:
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            return np.pad(unit, ((0, 0), (0, 1)))
        unit = vectors / self.longest
        rest = np.sqrt(np.clip(1 - (unit ** 2).sum(axis=1), 0, None))
        return np.column_stack([unit, rest])

    def code(self, intervals: np.ndarray) -> np.ndarray:
        """One number for the intervals of all functions."""
        code = np.zeros(intervals.shape[:-1], np.int64)
        for i in range(self.functions):
            code = code * 1_000_003 + intervals[..., i]
        return code

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        at = self.lift(vectors) @ self.slopes[table] + self.shifts[table]
        return self.code(np.floor(at / WIDTH).astype(np.int64))

    def visits(self, query: np.ndarray, table: int) -> np.ndarray:
        """Buckets to visit for one query, most promising first; none if it takes too many."""
        at = self.lift(query[None], query=True)[0] @ self.slopes[table] + self.shifts[table]
        chosen, chance = np.zeros((1, 0), np.int64), np.ones(1)
        for place in at:
            intervals = math.floor(place / WIDTH) + np.arange(-REACH, REACH + 1)
            edges = (np.append(intervals, intervals[-1] + 1) * WIDTH - place) / self.distance
            mass = np.diff([0.5 * (1 + math.erf(e / math.sqrt(2))) for e in edges])
            together = (chance[:, None] * mass).ravel()
            best = np.argsort(-together, kind="stable")[:MOST_BUCKETS]
            chosen = np.column_stack([chosen[best // len(mass)], intervals[best % len(mass)]])
            chance = together[best]
        enough = int(np.searchsorted(np.cumsum(chance), self.wanted)) + 1
        return self.code(chosen[:enough] if enough <= len(chosen) else chosen[:0])


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_in_block(vectors: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """For each query its k nearest of the block: ``query_id``, ``score``, ``vec_id``."""
    owner, score, found = [], [], []
    if len(vectors) and len(queries):
        ids, x = vectors["id"].to_numpy(), matrix(vectors["vector"])
        asked, q = queries["id"].to_numpy(), matrix(queries["vector"])
        for i in range(0, len(q), 512):
            rough = q[i:i + 512] @ x.T
            rough[asked[i:i + 512, None] == ids] = -np.inf
            cut = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else rough.min(axis=1)
            # Products of whole blocks round in their own way: rank again, one by one.
            for query, row, least, vector in zip(asked[i:i + 512], rough, cut, q[i:i + 512]):
                slack = 1e-9 * abs(least) if least > -np.inf else 0
                close = np.flatnonzero((row >= least - slack) & (row > -np.inf))
                exact = (x[close] * vector).sum(axis=1)
                best = np.lexsort([ids[close], -exact])[:k]
                owner.append(np.full(len(best), query))
                score.append(exact[best])
                found.append(ids[close][best])
    return pa.table({"query_id": np.concatenate([np.zeros(0, np.int64), *owner]),
                     "score": np.concatenate([np.zeros(0), *score]),
                     "vec_id": np.concatenate([np.zeros(0, np.int64), *found])})


def best_of_each(near: DataFrame, k: int) -> DataFrame:
    """The k nearest of each query with their ``rank``; a vector found in several tables counts once.

    Spark drops rows beyond the k-th before the shuffle already.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).dropDuplicates(
        ["query_id", "vec_id"])


def neighbour_distance(rows: DataFrame, tried: np.ndarray, longest: float, k: int) -> float:
    """How far away the k-th neighbour of a query is, for a query whose neighbours are rather far.

    The k best products of every tried query with all vectors, found in one pass.
    """
    unit = tried / np.linalg.norm(tried, axis=1, keepdims=True)

    def products(batches):
        best = np.zeros((len(unit), 0))
        for batch in batches:
            best = np.column_stack([best, unit @ matrix(batch["vector"]).T / longest])
            best = np.sort(best, axis=1)[:, -k - 1:]  # with the query itself
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(unit)), best.shape[1])), pa.array(best.ravel())],
                                         ["query", "product"])

    order = Window.partitionBy("query").orderBy(F.desc("product"))
    last = (rows.select("vector").mapInArrow(products, "query long, product double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k + 1)
            .groupBy("query").agg(F.min("product").alias("product")).toPandas()["product"])
    return math.sqrt(max(2 - 2 * last.quantile(0.25), 0.02)) if len(last) else 1.0


def nearest_in_buckets(index: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """For each query the k nearest vectors of the buckets it visits.

    The vectors and the queries of a bucket are dealt into parts, and all parts of the one meet
    all parts of the other.
    """
    place = ["table", "bucket"]

    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    blocks = parts(index, "v_parts").join(parts(probes, "q_parts"), place)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(blocks, place).select(
            *place, F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int").alias(f"{own}_part"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"),
            "id", "vector")

    block = [*place, "v_part", "q_part"]
    return best_of_each(dealt(index, "v", "q").groupBy(*block).cogroup(
        dealt(probes, "q", "v").groupBy(*block)).applyInArrow(
        lambda v, q: nearest_in_block(v, q, k), "query_id long, score double, vec_id long"), k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The k nearest vectors found for each query, without itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the
    original vectors. Ties go to the smaller id. ``recall`` is what the tables aim at.
    """
    value = F.col(f"`{vector}`")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate(value, F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    rows = vectors.where(F.col(f"`{key}`").isNotNull() & sound).select(
        F.col(f"`{key}`").cast("long").alias("id"), value.cast("array<double>").alias("vector"),
        is_query.alias("is_query"), norm.alias("norm")).where("norm > 0").dropDuplicates(["id"])
    found = (rows.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max("norm").alias("norm"))
             .sort(F.desc("n"), "width").first())
    n, width, longest = (found.n, found.width, found.norm) if found else (0, 0, 1.0)
    rows = rows.where(F.size("vector") == width)
    rows = materialize(rows.select("id", "vector", "is_query"), "unit-vectors")
    tried = rows.sort(F.xxhash64("id")).limit(TRIED).select("vector").toPandas()["vector"]
    tried = np.array(tried.tolist(), float).reshape(len(tried), width)
    tables = Tables(n, width, longest, tried, neighbour_distance(rows, tried, longest, k), recall)

    def filed(batches):
        for batch in batches:
            x = matrix(batch["vector"])
            for table in range(TABLES if tables.functions else 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), table, np.int32)), pa.array(tables.buckets(x, table)),
                     batch["id"], batch["vector"]], ["table", "bucket", "id", "vector"])

    def asked(batches):
        for batch in batches:
            x = matrix(batch["vector"])
            each = [[tables.visits(q, table) for table in range(TABLES if tables.functions else 1)] for q in x]
            # A query that one table cannot serve is left to the exact search.
            each = [own if all(map(len, own)) else [v[:0] for v in own] for own in each]
            for table, visits in enumerate(zip(*each)):
                owner = pa.array(np.repeat(np.arange(len(x)), [len(v) for v in visits]))
                if len(owner):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(owner), table, np.int32)), pa.array(np.concatenate(visits)),
                         batch["id"].take(owner), batch["vector"].take(owner)],
                        ["table", "bucket", "id", "vector"])

    entry = "table int, bucket long, id long, vector array<double>"
    index = materialize(rows.select("id", "vector").mapInArrow(filed, entry), "vector-index")
    probes = materialize(rows.where("is_query").select("id", "vector").mapInArrow(asked, entry), "vector-probes")

    best = materialize(nearest_in_buckets(index, probes, k), "vector-nearest")
    full = best.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select("query_id")
    rest = rows.where("is_query").select("id", "vector").join(full, F.col("id") == F.col("query_id"), "left_anti")
    rest = materialize(rest.select(F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket"), "id", "vector"),
                       "vector-rest")
    if not rest.isEmpty():
        everything = index.where("table = 0").withColumn("bucket", F.lit(0).cast("long"))
        best = best.join(full, "query_id", "left_semi").unionByName(nearest_in_buckets(everything, rest, k))
    return best.select("query_id", "rank", "vec_id", "score")
