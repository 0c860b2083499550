"""Near-duplicate vectors against all pairs, and shards that a permutation fills evenly."""

from __future__ import annotations

import numpy as np
import pytest

from switchboard.llm.sharding import permuted, sharded
from switchboard.llm.vector_dedup import near_vectors, needed_passes

from .made_up import smallest_reachable


def test_groups_and_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((900, 24))
    near = base[rng.integers(0, 60, 500)] + 0.12 * rng.standard_normal((500, 24))
    dense = base[0] + 0.05 * rng.standard_normal((700, 24))
    rows = np.concatenate([base, near, dense, base[:50], base[:50]]).astype(np.float32)
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    np.fill_diagonal(close, False)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [float("inf")] * 24, [1.0, 2.0], [1.0, 2.0]]
    data = [(i, r.tolist()) for i, r in enumerate(rows)] + [(10_000 + i, r) for i, r in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>").repartition(5)).collect()}
    assert len(got) == len(data)
    found, there = sum(got[i].n_links for i in range(len(rows))), close.sum()
    assert 0.98 * there <= found <= there
    want = smallest_reachable(range(len(rows)), np.argwhere(np.triu(close)).tolist())
    assert np.mean([got[i].component_id == want[i] for i in want]) > 0.98
    assert all(got[i].n_links <= close[i].sum() for i in want)
    assert [(r.n_links, r.component_id, r.kept) for _, r in sorted(got.items()) if r.vec_id >= 10_000] == [
        *[(0, 10_000 + i, True) for i in range(6)], (1, 10_006, True), (1, 10_006, False)]


def test_passes_follow_the_number_of_vectors():
    assert needed_passes(100, 0.9) == 1 < needed_passes(50_000, 0.9) < needed_passes(5_000_000, 0.9)


@pytest.mark.parametrize("total", [1, 2, 3, 7, 64, 1000, 4097])
def test_numbers_are_permuted(total):
    assert sorted(permuted(np.arange(total), total, 5)) == list(range(total))
    assert total < 64 or (permuted(np.arange(total), total, 5) != permuted(np.arange(total), total, 6)).mean() > 0.9


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(i, f"t{i}", 1) for i in range(201)] + [(None, None, 1), (3, "t3", 1), (3, "t3", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row int")
    first, again = ([tuple(r) for r in sharded(frame.repartition(n), ["doc_id", "text"], 5).collect()] for n in (2, 7))
    assert sorted(map(str, first)) == sorted(map(str, again)) and len(first) == len(rows)
    for k in range(5):
        slots = sorted(r[4] for r in first if r[3] == k)
        assert slots == list(range(len(slots))) and len(slots) in (40, 41)
    assert sharded(frame.where("false"), ["doc_id"], 5).count() == 0
