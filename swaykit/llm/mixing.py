"""Mix sources to target weights by drawing fixed-length blocks of words.

The documents of a source are laid end to end and cut into blocks of equal length. The mix
is planned as a row of output shards. For each shard, the number of blocks from each source
is a multinomial draw over what every source still owes; so the draws of all shards add up
to each source's target. The k-th block drawn from a source is found by passing k through a
pseudorandom permutation of the source's blocks, and a new pass over them starts only when
all have been taken. Joining blocks to documents by block number gives every document its
share. All draws follow from ``seed``: the same input gives the same mix.

Targets: sources in code point order, a null source last, take ``weights`` in turn, and share
as many words as the input has. A target stops at ``most_passes`` times its source's size;
what it cannot take is shared among the others by weight.

Only the list of sources with their sizes is held on the driver. A mix weights its sources
by hand, so that list is short.

Odd rows: a null or empty text has size 0 and is taken 0 times. Rows that repeat are separate
documents. An empty table gives an empty mix. Input columns named like a result column are
replaced.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swaykit.llm.text import GAP, without, words_of
from swaykit.session import materialize

BLOCK_WORDS = 256
FEWEST_BLOCKS = 64  # a small source gets shorter blocks, so that it can meet its target
RUN_DOCUMENTS = 2000  # documents laid end to end in one task
SHARDS = 256
RESULTS = ["size", "source_size", "target", "taken", "parts"]


def share_out(sizes: Sequence[int], weights: Sequence[float], most_passes: float) -> list[float]:
    """Words to take from each source; they add up to the words there are."""
    targets = [0.0] * len(sizes)
    open_ones = [i for i, size in enumerate(sizes) if size]
    left = float(sum(sizes))
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = [i for i in open_ones if unit * weights[i] > most_passes * sizes[i]]
        for i in full or open_ones:
            targets[i] = float(most_passes * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ones = [i for i in open_ones if i not in full] if full else []
    return targets


def draw_shards(quotas: np.ndarray, seed: int) -> np.ndarray:
    """Blocks per shard (rows) and source (columns); each column adds up to its quota."""
    random = np.random.default_rng(seed)
    left, counts = quotas.astype(np.int64).copy(), []
    for shard in range(SHARDS, 0, -1):
        wanted, drawn = int(left.sum()) // shard, np.zeros_like(left)
        while wanted > drawn.sum():
            rest = left - drawn
            more = random.multinomial(wanted - drawn.sum(), rest / rest.sum())
            drawn += np.minimum(more, rest)
        left -= drawn
        counts.append(drawn)
    return np.array(counts)


def permutation(blocks: int, random: np.random.Generator) -> tuple[int, int]:
    """Factor and offset that permute block numbers: i becomes (factor * i + offset) % blocks."""
    most = min(blocks, (1 << 62) // blocks)
    factor = int(random.integers(most // 2, most, endpoint=True)) or 1
    while math.gcd(factor, blocks) != 1:
        factor = factor - 1 or 1
    return factor, int(random.integers(blocks))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_passes: int = 3,
                seed: int = 7, key: str = "doc_id", text: str = "text", source: str = "source",
                carry: list[str] | None = None) -> DataFrame:
    """The documents with their share in the mix.

    ``size`` is the number of words, ``source_size`` that of the source, ``target`` the words
    the mix is to take from the source, and ``taken`` those it takes from the document,
    repeats counted. ``parts`` says which: runs of words (``first``, from 0, and ``n``) with
    the number of times each is taken. ``carry`` names the input columns to return.
    """
    spark = docs.sparkSession
    carried = docs.columns if carry is None else carry
    texts = materialize(docs.select(
        F.monotonically_increasing_id().alias("at"),  # numbers the rows as they are written
        F.struct(*without(docs.select(*carried), RESULTS)).alias("row"),
        F.col(f"`{source}`").cast("string").alias("source"),
        F.xxhash64(f"`{key}`", f"`{text}`").alias("place"),
        F.size(words_of(F.col(f"`{text}`"))).cast("long").alias("size")), "mix-sizes")

    # The plan needs no texts; these are joined to it once, at the end.
    rows = texts.drop("row")
    totals = rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    totals.sort(key=lambda r: (r[0] is None, r[0] or ""))
    plan = plan_sources([tuple(r) for r in totals], weights, most_passes, seed)
    sources = spark.createDataFrame(
        [p["row"] for p in plan], "source string, no int, source_size long, target double, "
        "block long, runs long")
    # One row for each source of the list on the driver.
    rows = rows.join(F.broadcast(sources), rows.source.eqNullSafe(sources.source)).drop("source")

    # Where each document starts in its source: documents fall into runs by a hash, a run is
    # summed up in one task, and the totals of the runs before it are added.
    rows = rows.withColumn("run", F.pmod("place", "runs"))
    before = Window.partitionBy("no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("no", "run").agg(F.sum("size").alias("words")).select(
        "no", "run", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("no", "run").orderBy("place", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        bases, ["no", "run"]).withColumn("start", F.col("base") + F.col("inside"))

    block_no = F.explode(F.sequence(F.expr("start div block"), F.expr("(start + size - 1) div block")))
    pieces = placed.where("size > 0").select("no", "start", "size", "block", block_no.alias("block_no"))
    low = F.greatest(F.col("start"), F.col("block_no") * F.col("block"))
    high = F.least(F.col("start") + F.col("size"), (F.col("block_no") + 1) * F.col("block"))
    shares = pieces.join(drawn_blocks(spark, plan), ["no", "block_no"]).groupBy("no", "start").agg(
        F.sum((high - low) * F.col("times")).alias("taken"),
        F.array_sort(F.collect_list(F.struct((low - F.col("start")).cast("int").alias("first"),
                                             (high - low).cast("int").alias("n"), "times")))
        .alias("parts"))
    has_words = F.col("size") > 0  # a document without words starts where the next one does
    found = placed.join(shares, ["no", "start"], "left").select(
        "at", "size", "source_size", "target",
        F.when(has_words, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"),
        F.when(has_words, F.col("parts")).alias("parts"))
    return texts.select("at", "row").join(found, "at").select("row.*", *RESULTS)


def plan_sources(totals: list[tuple], weights: Sequence[float], most_passes: int,
                 seed: int) -> list[dict]:
    """For each source its target, block length, shard counts and permutations."""
    sizes = [size for _, size, _ in totals]
    targets = share_out(sizes, [weights[i % len(weights)] for i in range(len(totals))], most_passes)
    lengths = [min(BLOCK_WORDS, max(1, size // FEWEST_BLOCKS)) for size in sizes]
    blocks = [-(-size // length) for size, length in zip(sizes, lengths)]
    quotas = [min(most_passes * n, round(target / length))
              for n, target, length in zip(blocks, targets, lengths)]
    counts = draw_shards(np.array(quotas, np.int64), seed) if totals else None
    plan = []
    for no, (source, size, documents) in enumerate(totals):
        random = np.random.default_rng([seed, no])
        plan.append({
            "row": (source, no, size, targets[no], lengths[no], 1 + documents // RUN_DOCUMENTS),
            "blocks": blocks[no], "counts": counts[:, no],
            "passes": [permutation(blocks[no], random) for _ in range(most_passes)] if size else []})
    return plan


def drawn_blocks(spark: SparkSession, plan: list[dict]) -> DataFrame:
    """How many times the mix takes each block: ``no``, ``block_no``, ``times``."""
    draws = []
    for no, p in enumerate(plan):
        firsts = np.concatenate([[0], np.cumsum(p["counts"])])
        draws += [(no, p["blocks"], int(a), int(b) - 1, [list(x) for x in p["passes"]])
                  for a, b in zip(firsts, firsts[1:]) if b > a]
    shards = spark.createDataFrame(
        draws, "no int, blocks long, first long, last long, passes array<array<long>>")
    slots = shards.repartition(SHARDS, "no", "first").select(
        "no", "blocks", "passes", F.explode(F.sequence("first", "last")).alias("slot"))
    step = F.get("passes", F.expr("cast(slot div blocks as int)"))
    index = (F.get(step, F.lit(0)) * (F.col("slot") % F.col("blocks")) + F.get(step, F.lit(1)))
    return (slots.select("no", (index % F.col("blocks")).alias("block_no"))
            .groupBy("no", "block_no").agg(F.count("*").alias("times")))


def mixed_texts(mix: DataFrame, text: str = "text") -> DataFrame:
    """Write out a mix: a row for each pass over a document, with the words taken in it.

    A pass that takes the whole document keeps its text as it is; otherwise the text holds
    the runs of words taken, with the white space before each word.
    """
    row = F.struct(*without(mix, [*RESULTS, text])).alias("row")
    value = F.col(f"`{text}`")
    passes = F.explode(F.sequence(F.lit(1), F.array_max(F.transform("parts", lambda p: p.times))))
    parts = mix.where("taken > 0").select(row, value.alias("text"), "size", "parts", passes.alias("pass"))
    parts = parts.withColumn("now", F.filter("parts", lambda p: p.times >= F.col("pass")))
    whole = F.aggregate("now", F.lit(0), lambda a, p: a + p.n) == F.col("size")
    words = F.regexp_extract_all("text", F.lit(rf"({GAP})?[^\x20\x09-\x0D]+"), F.lit(0))
    parts = parts.withColumn("words", F.when(~whole, words))
    cut = F.array_join(F.flatten(F.transform("now", lambda p: F.slice("words", p.first + 1, p.n))), "")
    return parts.select("row.*", F.when(whole, F.col("text")).otherwise(F.trim(cut)).alias(text))
