"""The trie of conversation prefixes: which conversations begin alike, and what sharing them saves.

Each distinct sequence of first turns is a node, from the root without turns down. A training
or serving job that works off a node once, instead of once for each conversation through it, saves
the characters of its last turn for all but one of them.

The turns of a conversation stand side by side in columns, ``WIDTH`` to a block, and one ROLLUP
over these columns aggregates the prefixes of all lengths together; the number of columns not
rolled up tells a prefix's length. A longer conversation goes on in further blocks, each keyed by the
node where the block before it ended. A node's key combines 64-bit hashes of all its turns with their
positions, two of them, by exclusive or, so the keys of all blocks come from running totals and no
block waits for another.

What a node's subtree holds also comes from one ROLLUP. Every node is put down to its smallest
conversation, so each conversation stands for one unbroken run of nodes down to at most one leaf, and
what it shares with smaller conversations is a single number. Subtrees only add these up.

A conversation may be long: turns are numbered in ranges of the sorted table, never all in
one group. Parents with very many children are left to Spark's handling of skewed joins.

Odd rows: turns are ordered by ``turn`` with nulls first, ties by role and text, and a null role or text
counts as empty. Rows that repeat are separate turns. Rows without a conversation take no part. Other
input columns are ignored. Without any conversation there are no nodes.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swaykit.session import materialize

WIDTH = 8
KEY = ["depth", "a", "b"]
SLOTS = [f"turn_{i}" for i in range(1, WIDTH + 1)]


def before(rows: DataFrame, total, combine, start: int, **values: Column) -> DataFrame:
    """Add the totals of ``values`` over the turns that precede each one in its conversation.

    Totals run within ``part``, a range of the sorted turns. Only a conversation cut by the
    end of a part goes on in the next, so at most one row for each part is broadcast.
    """
    rows = rows.withColumns({f"_{name}": value for name, value in values.items()})
    parts = rows.groupBy("conv_id", "part").agg(*[total(f"_{name}").alias(name) for name in values])
    across = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("conv_id", "part", *[total(name).over(across).alias(f"{name}_before") for name in values])
    carried = carried.where(F.col(carried.columns[-1]).isNotNull())
    within = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(F.broadcast(carried), ["conv_id", "part"], "left").withColumns({
        name: combine(F.coalesce(f"{name}_before", F.lit(start)), F.coalesce(total(f"_{name}").over(within), F.lit(start)))
        for name in values}).drop(*[f"{name}_before" for name in values])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``position``, hashes ``_a`` and ``_b`` and characters, and the totals before it."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    clean = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = materialize(clean.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.xxhash64("role", "text").alias("u"), F.xxhash64("text", "role", F.lit(1)).alias("v"),
        F.length("text").cast("long").alias("n"), F.monotonically_increasing_id().alias("at")), "turns")
    rows = rows.withColumn("part", F.shiftrightunsigned("at", 33))
    rows = before(rows, F.sum, Column.__add__, 0, position=F.lit(1), chars=F.col("n"))
    return before(rows, F.bit_xor, Column.bitwiseXOR, 0, a=F.xxhash64("position", "u", "v"),
                  b=F.xxhash64("v", "position", "u"))


def turn_blocks(turns: DataFrame) -> DataFrame:
    """A row for each block of a conversation: the node before it, and its turns side by side."""
    slot = F.col("position") % WIDTH
    turn = F.struct(F.col("_a").alias("a"), F.col("_b").alias("b"), "n")
    first = {name: F.max(F.when(slot == 0, F.col(name))).alias(name) for name in ("a", "b", "chars")}
    return turns.groupBy("conv_id", F.expr(f"position div {WIDTH}").alias("block")).agg(
        *first.values(), *[F.max(F.when(slot == i, turn)).alias(name) for i, name in enumerate(SLOTS)])


def roll_up(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` over the conversations of every node, with the node's key and its parent's.

    ``chars`` counts the characters before the node's last turn.
    """
    rows = blocks.sparkSession.sql(
        f"SELECT block, a, b, chars, {', '.join(SLOTS)}, {WIDTH} - bit_count(grouping_id()) AS level, {totals} "
        f"FROM {{blocks}} GROUP BY block, a, b, chars, ROLLUP ({', '.join(SLOTS)})", blocks=blocks)
    # A conversation that ends inside a block has empty columns, which are no turns.
    told = reduce(add, [F.col(name).isNotNull().cast("int") for name in SLOTS])
    rows = rows.where((told == F.col("level")) & ((F.col("level") > 0) | (F.col("block") == 0)))
    last = F.coalesce(*reversed(SLOTS))

    def over_turns(field: str, combine, names=SLOTS) -> Column:
        return reduce(combine, [F.coalesce(F.col(name)[field], F.lit(0)) for name in names], F.col(field if field != "n" else "chars"))

    rest = [c for c in rows.columns if c not in ("block", "a", "b", "chars", "level", *SLOTS)]
    return rows.select(
        (F.col("block") * WIDTH + F.col("level")).alias("depth"),
        *[over_turns(x, Column.bitwiseXOR).alias(x) for x in "ab"],
        *[over_turns(x, Column.bitwiseXOR).bitwiseXOR(last[x]).alias(f"parent_{x}") for x in "ab"],
        (over_turns("n", add) - F.coalesce(last["n"], F.lit(0))).alias("chars"), *rest)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where each conversation ends.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may
    name further ones in ``conv_id``, which have no turns. Nodes are told by ``depth`` and ``conv_id``, the
    smallest conversation through them, and have

    * ``parent_conv_id``, the same of the node above;
    * ``n_convs`` conversations through the node, and ``n_children`` nodes right below it;
    * ``n_leaves`` and ``saved_chars`` of its subtree, itself included.

    The second table has ``conv_id``, and ``depth`` and ``node_conv_id`` of its last node.
    """
    numbered = materialize(numbered_turns(turns), "numbered-turns")
    whole = numbered.groupBy("conv_id").agg(
        F.count("*").alias("depth"), F.bit_xor("_a").alias("a"), F.bit_xor("_b").alias("b"), F.sum("n").alias("chars"))
    blocks = turn_blocks(numbered)
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        silent = silent.join(whole, "conv_id", "left_anti")
        nothing = {name: F.lit(0).cast("long") for name in ("depth", "a", "b", "chars")}
        whole = whole.unionByName(silent.withColumns(nothing))
        blocks = blocks.unionByName(silent.withColumns(nothing | {"block": F.lit(0).cast("long")}).drop("depth"),
                                    allowMissingColumns=True)
    blocks, whole = materialize(blocks, "turn-blocks"), materialize(whole, "conversations")

    nodes = materialize(roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs"), "prefixes")
    above = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "prefixes-with-children")

    # What a conversation shares with smaller ones is what precedes its own first node, or all of it.
    own = nodes.groupBy("conv_id").agg(F.min_by("chars", "depth").alias("shared"),
                                       F.count_if(F.col("n_children") == 0).alias("leaf"))
    share = whole.select("conv_id", "chars").join(own, "conv_id", "left").select(
        "conv_id", F.coalesce("shared", "chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    subtrees = roll_up(blocks.join(share, "conv_id"),
                       "sum(shared) - min_by(shared, conv_id) AS shared, sum(leaf) AS n_leaves")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    trie = nodes.join(subtrees.select(*KEY, "shared", "n_leaves"), KEY).join(
        parents, ["depth", "parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("shared") - (F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    ends = whole.drop("chars").join(nodes.select(*KEY, F.col("conv_id").alias("node_conv_id")), KEY).select(
        "conv_id", "depth", "node_conv_id")
    return trie, ends
