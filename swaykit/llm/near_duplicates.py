"""Near-duplicate documents by MinHash, with every link confirmed on the full sets.

A document's set holds its distinct shingles of five words. Two documents are linked if their
sets are at least ``similar`` percent alike (intersection by union), and documents connected
by links form a group.

1. Documents with equal sets form a class; one stands for all of them from here on.
2. Every class has a signature of ``COORDINATES`` minima. It is posted under coordinate-value
   pairs, but only for a prefix of the coordinates: a link agrees in each coordinate with a
   chance of 0.85 or more, so all ``PREFIX`` of them miss it with a chance of 3e-7 at most.
3. In each list of postings, members count the coordinates on which they collide. Those with
   ``fewest_matches`` collisions or more (a link has fewer with a chance of about 1e-8) join a
   candidate group; a list passes on links that connect its groups, never all pairs.
4. Each candidate group gets the full texts of its classes, and a pair is linked if its sets
   pass the test.

Long lists don't compare all pairs. One member meets all others first. Those it links to are
connected, and need not meet each other; if few are left, only these meet all others. So a large
group of copies takes linear work. A list with many left is one of different texts with a common
passage: it is split by the values of a few more coordinates, again and again, until it is short. Members
are dealt into blocks of bounded size, so no task holds a whole group. Components are found by
joins, not on the driver. Sets hold 64-bit hashes of shingles, and equal sets are told by a 128-bit hash.

Odd rows: a null or empty text, or one without words, has an empty set and is linked with
nothing. With fewer than five words, all words together are the one shingle. Rows without an
id are kept, with a null ``component_id``. Rows that repeat an id count as one document with
the texts of both. An empty table gives no groups. Input columns named like a result column
are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaykit.llm.text import slices, text_function, without
from swaykit.session import materialize

SHINGLE = 5
SIMILAR = 85  # percent
COORDINATES = 128
PREFIX = 8
LIST_MEMBERS = 256  # up to which all members of a list meet each other
SPLITS = 3  # coordinates by which a long list is split
LEVELS = 5  # of splitting, before all that are left in a list meet all others
BLOCK_MEMBERS = 2000
BLOCK_SHINGLES = 4_000_000
RESULTS = ["n_shingles", "component_id", "kept"]

_random = np.random.default_rng(11)
FACTORS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses nothing


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted set of shingle hashes of each text."""
    plain = pc.replace_substring_regex(pc.ascii_lower(texts), r"[\t-\r ]+", " ")
    lists = pc.split_pattern(pc.ascii_trim(plain, " "), " ")
    words = lists.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()], np.uint64)
    hashes = hashes[words.indices.to_numpy()]
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    empty = pc.equal(pc.binary_length(plain), 0) if len(texts) else []
    blank = pc.or_(empty, pc.equal(plain, " ")).to_pylist() if len(texts) else []
    for first, last, no_words in zip(bounds, bounds[1:], blank):
        own = hashes[first:last]
        size = min(SHINGLE, len(own))
        if no_words:
            yield own[:0]
            continue
        rolled = np.full(len(own) - size + 1, size, np.uint64)
        for i in range(size):
            rolled = (rolled ^ own[i:len(own) - size + 1 + i]) * MIX
            rolled ^= rolled >> np.uint64(32)
        yield np.unique(rolled)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[i:i + 4096, None] ^ MASKS) * FACTORS).min(axis=0))
    return least


def describe(texts: pa.Array) -> pa.Array:
    """Set size, hash of the set, one byte per coordinate, and the values to post."""
    sizes, names, bytes_, posts = [], [], [], []
    for shingles in shingle_sets(texts):
        least = signature(shingles)
        sizes.append(len(shingles))
        names.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        bytes_.append((least >> np.uint64(40)).astype(np.uint8).tobytes())
        posts.append((least[:PREFIX] >> np.uint64(1)).astype(np.int64))
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), pa.array(bytes_, pa.binary()),
         pa.array(posts, pa.list_(pa.int64()))], ["n_shingles", "set_hash", "signature", "posts"])


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows sorted by ``key``, regrouped so that every table holds whole groups."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key]
        if not len(keys):
            continue
        if waiting and waiting[0][key][0] != keys[len(keys) - 1]:
            # All but the last group are complete.
            start = len(keys) - len(pc.index_in(keys, pa.array([keys[len(keys) - 1].as_py()])).drop_null())
            before = waiting[-1][key]
            if start or before[len(before) - 1] != keys[0]:
                yield pa.Table.from_batches([*waiting, batch.slice(0, start)])
                waiting = [batch.slice(start)]
                continue
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)
    waiting.clear()
    pa.default_memory_pool().release_unused()  # the worker process goes on to other tasks


def fewest_matches(similar: float) -> int:
    """Collisions that a link has at least: six standard deviations below the expected number."""
    chance = similar / 100
    return int(COORDINATES * chance - 6 * (COORDINATES * chance * (1 - chance)) ** 0.5)


def connect(groups: np.ndarray, probes: np.ndarray, signatures: np.ndarray, matches: int,
            confirm: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """A tree of links between probes and other rows of a group that collide on enough coordinates.

    Rows of a group are consecutive. Each is compared with the next one, then the one after
    that, and so on; pairs that are connected already are skipped.
    """
    parent = np.arange(len(groups))
    links = []

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    at = np.arange(len(groups))
    for step in range(1, len(groups)):
        at = at[at + step < len(groups)]
        at = at[groups[at] == groups[at + step]]
        if not len(at):
            break
        while (above := parent[parent]) is not None and not np.array_equal(above, parent):
            parent = above
        apart = at[(probes[at] | probes[at + step]) & (parent[at] != parent[at + step])]
        for i in range(0, len(apart), 4096):
            a = apart[i:i + 4096]
            same = np.count_nonzero(signatures[a] == signatures[a + step], axis=1)
            for one in a[same >= matches].tolist():
                x, y = root(one), root(one + step)
                if x != y and (confirm is None or confirm(one, one + step)):
                    parent[max(x, y)] = min(x, y)
                    links.append((one, one + step))
    return links


def link_table(table: pa.Table, links: list[tuple[int, int]]) -> list[pa.RecordBatch]:
    ids = table["id"].to_numpy()
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return [pa.RecordBatch.from_arrays([pa.array(ids[pairs[:, 0]]), pa.array(ids[pairs[:, 1]])], ["a", "b"])]


def columns_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks, probes and signatures."""
    signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
    return table["block"].to_numpy(), table["probe"].to_numpy(), signatures


def candidate_links(similar: float):
    """A function for ``mapInArrow`` that links members of a block by their signatures."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            yield from link_table(table, connect(
                *columns_of(table), fewest_matches(similar)))
    return link


def confirmed_links(similar: float):
    """The same, but a link also has to hold on the full shingle sets."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            texts = table["text"].combine_chunks()
            sets = [s for part in slices(texts) for s in shingle_sets(part)]

            def alike(i: int, j: int) -> bool:
                small, large = sorted((sets[i], sets[j]), key=len)
                if 100 * len(small) < similar * len(large):
                    return False
                common = int((large.take(large.searchsorted(small), mode="clip") == small).sum())
                return 100 * common >= similar * (len(small) + len(large) - common)

            yield from link_table(table, connect(
                *columns_of(table), fewest_matches(similar), alike))
    return link


def part_count(members: Column, weight: Column) -> Column:
    """Blocks that so many members with so many shingles take."""
    return F.ceil(F.greatest(members / BLOCK_MEMBERS, weight / BLOCK_SHINGLES)).cast("int")


def probe_blocks(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Blocks in which all ``probes`` of a list meet all of its ``members``."""
    counts = probes.groupBy("list").agg(part_count(F.count("*"), F.sum("weight")).alias("probe_parts"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.join(counts, "list").select(
            "id", "signature", F.lit(own == "probe_parts").alias("probe"), "list",
            F.pmod(F.xxhash64("id"), own).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    both = dealt(members, "parts", "probe_parts").unionByName(dealt(probes, "probe_parts", "parts"))
    return both.select(F.xxhash64("list", "parts", "probe_parts").alias("block"), "id", "signature", "probe")


def sorted_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("block").sortWithinPartitions("block")


def links_in_lists(members: DataFrame, compare: Callable[[DataFrame], DataFrame], split: bool) -> DataFrame:
    """Links that connect the members of each list that belong together.

    ``members`` have ``list``, ``id``, ``signature`` and ``weight``. ``compare`` takes blocks of rows
    and returns the links ``a``, ``b`` of their probes. With ``split``, long lists of different members are split; a
    pair may then part, so this is for members that share several lists.
    """
    def linked(blocks: DataFrame) -> DataFrame:
        # Written one by one: a single plan of all comparisons takes much of the driver's memory.
        return materialize(compare(blocks), "links")

    links = []
    for level in range(LEVELS + 1):
        lists = members.groupBy("list").agg(
            F.count("*").alias("n"), part_count(F.count("*"), F.sum("weight")).alias("parts"),
            F.min("id").alias("centre")).where("n > 1")
        members = materialize(members.join(lists, "list"), "lists")
        short = (F.col("n") <= LIST_MEMBERS) & (F.col("parts") <= 1)
        links.append(linked(members.where(short).select(
            F.col("list").alias("block"), "id", "signature", F.lit(True).alias("probe"))))
        members = members.where(~short)
        if members.isEmpty():
            break
        star = linked(probe_blocks(members, members.where("id = centre")))
        links.append(star)
        reached = star.select(F.least("a", "b").alias("centre"), F.greatest("a", "b").alias("id"))
        left = materialize(members.where("id != centre").join(reached, ["centre", "id"], "left_anti"), "not-reached")
        if not split or level == LEVELS:
            links.append(linked(probe_blocks(members, left)))
            break
        few = left.groupBy("list").agg((F.count("*") <= BLOCK_MEMBERS).alias("few"))
        links.append(linked(probe_blocks(members, left.join(few.where("few"), "list", "left_semi"))))
        places = F.array(*[F.lit(i) for i in range(SPLITS)])
        at = F.pmod(F.xxhash64("list", F.lit(level), "place"), F.lit(COORDINATES)).cast("int")
        members = members.join(few.where("not few"), "list", "left_semi").withColumn("place", F.explode(places)).select(
            F.xxhash64("list", "place", F.substring("signature", at + 1, F.lit(1))).alias("list"), "id", "signature", "weight")
    return reduce(DataFrame.union, links)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id connected with it, for links ``a``, ``b``.

    Alternates two steps until nothing changes: every node points its larger neighbours at its
    smallest one, then its smaller neighbours. Each step is a group-by and a join.
    """
    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        links = materialize(links.distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.where("b > a").join(lowest(both), "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = lowest(large)
        links = (large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(low.select("a", F.col("low").alias("b"))))


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          carry: list[str] | None = None, similar: float = SIMILAR) -> DataFrame:
    """The documents with ``n_shingles``, ``component_id`` and ``kept``, true for one of a group.

    ``carry`` names the input columns to return, all if omitted. ``similar`` is the least
    similarity of a link in percent.
    """
    texts = docs.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text"))
    described = text_function(
        "n_shingles long, set_hash binary, signature binary, posts array<long>", lambda: describe)
    sets = materialize(texts.select("id", described("text").alias("d")).select("id", "d.*"), "shingle-sets")
    told = sets.where("id is not null and n_shingles > 0")
    classes = materialize(told.groupBy("set_hash").agg(
        F.min(F.struct("id", "n_shingles", "signature", "posts")).alias("one")), "set-classes")
    ones = classes.select("one.*")

    def by_signature(blocks: DataFrame) -> DataFrame:
        return sorted_blocks(blocks).mapInArrow(candidate_links(similar), "a long, b long")

    posted = ones.select("id", "signature", F.posexplode("posts").alias("at", "value")).select(
        F.xxhash64("at", "value").alias("list"), "id", "signature", F.lit(0).alias("weight"))
    candidates = connected_components(links_in_lists(posted, by_signature, split=True))
    groups = candidates.union(candidates.select("component_id", "component_id").distinct())
    members = groups.join(ones, "id").select(
        F.col("component_id").alias("list"), "id", "signature", F.col("n_shingles").alias("weight"))
    own = materialize(texts.join(members.select("id"), "id", "left_semi"), "candidate-texts")

    def by_text(blocks: DataFrame) -> DataFrame:
        return sorted_blocks(blocks.join(own, "id")).mapInArrow(confirmed_links(similar), "a long, b long")

    linked = connected_components(links_in_lists(members, by_text, split=False))

    groups = classes.select("set_hash", F.col("one.id").alias("id")).join(linked, "id", "left").select(
        "set_hash", F.coalesce("component_id", "id").alias("component_id"))
    found = sets.join(groups, "set_hash", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    if carry == [key]:
        result = found.withColumnRenamed("id", key)
    else:
        carried = docs.select(*without(docs.select(*(carry or docs.columns)), RESULTS),
                              F.col(f"`{key}`").cast("long").alias("id"))
        result = carried.join(found.dropDuplicates(["id"]), "id", "left").drop("id")
    return result.withColumn("kept", F.coalesce(F.col("component_id") == F.col(f"`{key}`"), F.lit(True)))
