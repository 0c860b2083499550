"""Near-duplicate vectors: groups and counts of links against known ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from switchboard.llm.vector_dedup import near_vectors


def test_a_vector_joins_all_that_it_is_close_to(spark):
    # Five centres with eight variants each at a cosine of 0.92; two variants of one centre are at 0.85.
    data = []
    for c in range(5):
        centre = np.eye(45)[9 * c]
        data += [centre, *(0.92 * centre + (1 - 0.92**2) ** 0.5 * np.eye(45)[9 * c + k] for k in range(1, 9))]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(frame).collect()}
    assert got == {i: (1 if i % 9 else 8, i - i % 9) for i in range(45)}


def test_pairs_are_found_where_all_vectors_share_a_direction(spark):
    rng = np.random.default_rng(5)

    def beside(rows: np.ndarray, cosine: float) -> np.ndarray:
        away = rng.standard_normal(rows.shape)
        away -= (away * rows).sum(axis=1, keepdims=True) * rows
        return cosine * rows + (1 - cosine**2) ** 0.5 * away / np.linalg.norm(away, axis=1, keepdims=True)

    pairs = 6000
    ones = beside(np.tile(np.eye(64)[0], (pairs, 1)), 0.84)
    data = np.concatenate([ones, beside(ones, 0.91)])
    frame = spark.createDataFrame(pa.table({"vec_id": np.arange(2 * pairs), "embedding": pa.array(list(data))}))
    table = near_vectors(frame).where(f"vec_id >= {pairs}").toArrow()
    assert np.mean(np.asarray(table.column("n_links")) == 0) < 0.04
