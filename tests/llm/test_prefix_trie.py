"""The prefix trie against one built conversation by conversation."""

from __future__ import annotations

import hashlib
import random

import pytest

from switchboard.llm.prefix_trie import summarised_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def expected(convs):
    """Rows of all nodes of {conv_id: [(role, text), ...]}."""
    nodes = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(convs[c]) == len(path))
        out.append((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1 << 13, 7])
def test_nodes_equal_those_of_all_prefixes(spark, shard):
    rng = random.Random(4)  # made-up chats of few different turns, so that many openings are shared
    convs = {rng.randrange(-50, 10**6): [(rng.choice("ua"), rng.choice(["hi", "", "é", "x" * 50])) for _ in range(rng.choice([1, 2, 3, 5, 30]))] for _ in range(60)}
    convs |= {2_000_000 + i: [("u", "hi"), ("a", "same")] for i in range(40)}
    convs |= {3_000_000 + i: [("u", "hi")] * 25 + [("a", str(i % 2))] for i in range(4)}
    rows = [(c, t, *turn, 0) for c, turns in convs.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    empty = spark.createDataFrame([(5_000_000,), (1_500_000,), (None,)], "conv_id long")
    got = summarised_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), empty, shard)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(convs | {5_000_000: [], 1_500_000: []})


def test_odd_rows(spark):
    rows = [(1, None, None, "first", 0), (1, 0, "u", None, 0), (2, 5, "", "first", 0), (2, 5, "", "first", 0), (None, 1, "u", "lost", 0)]
    got = summarised_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    want = {1: [("", "first"), ("u", "")], 2: [("", "first"), ("", "first")]}
    assert sorted((tuple(r) for r in got), key=str) == expected(want)
    assert summarised_trie(spark.createDataFrame([], SCHEMA)).count() == 0
