"""The prefix trie against a trie of plain dictionaries."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from swaykit.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(rows, silent=()):
    turns = defaultdict(list)
    for c in silent:
        turns[c] = []
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    ends = {}
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[conv] = path
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def subtree(path):
        waiting = [path]
        while waiting:
            node = waiting.pop()
            waiting += children[node]
            yield node

    nodes = {(members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]),
              sum(not children[q] for q in subtree(p)),
              sum((len(members[q]) - 1) * len(q[-1][1]) for q in subtree(p) if q)) for p in list(members)}
    return nodes, {(c, len(p), members[p][0]) for c, p in ends.items()}


def made_up_turns(conversations, longest, seed):
    """Chat turns made up for the test: few different ones, so that prefixes are shared."""
    r = random.Random(seed)
    return [(c, t, r.choice(["user", "assistant", None]) if t % 3 == 0 else "user", r.choice(["hi", "", "yö", None][:1 + t % 4]), "x")
            for c in r.sample(range(10 * conversations), conversations) for t in range(r.randint(1, longest))]


@pytest.mark.parametrize("rows, silent", [
    (made_up_turns(60, 5, 1), [1001, 2]), (made_up_turns(40, 40, 2), []),
    ([(7, t, "user", "x" * (t % 5), "x") for t in range(300)] + [(3, t, "user", "x" * (t % 5), "x") for t in range(290)], []),
    ([(1, None, "user", "b", "x"), (1, 0, "user", "a", "x"), (1, 0, "user", "a", "x"), (2, None, "user", "b", "x"),
      (None, 1, "user", "c", "x")], [1, 2]), ([], [5, 6]), ([], [])])
def test_same_as_a_plain_trie(spark, rows, silent):
    turns = spark.createDataFrame(rows, COLUMNS).repartition(5)
    trie, ends = prefix_trie(turns, spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None)
    assert trie.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    nodes, last = plain_trie(rows, silent)
    found = trie.collect()
    assert set(map(tuple, found)) == nodes and len(found) == len(nodes)
    assert sorted(map(tuple, ends.collect())) == sorted(last)
