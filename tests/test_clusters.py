"""Connected components and name clusters against a plain union-find."""

from __future__ import annotations

import random

from switchboard.operators.clusters import component_roots
from switchboard.plans.offices import name_clusters


def smallest_reachable(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent if find(x) != x}


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    edges = list(zip(order, order[1:]))
    got = {r.v: r.root for r in component_roots(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {v: 0 for v in range(1, 300)}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += edges[:20] + [(5, 5)]
    frame = spark.createDataFrame([*edges, (None, 3), (4, None)], "src long, dst long")
    assert {r.v: r.root for r in component_roots(frame).collect()} == smallest_reachable(edges)


def test_no_edges(spark):
    assert component_roots(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_chain_of_nested_names_is_one_cluster(spark):
    # Made-up names: each shares a key of four letters with the next only.
    letters = "abcdefghijklmnopqrstuvwxyz"
    links = [letters[i % 26] * 2 + letters[(i // 26) % 26] + letters[(i * 7) % 26] for i in range(60)]
    names = [(links[i] + links[i + 1],) for i in range(59)] + [(x,) for x in links]
    got = name_clusters(spark, spark.createDataFrame(names, "name string").distinct()).collect()
    assert len({r.cluster for r in got}) == 1
