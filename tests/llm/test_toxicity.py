"""Toxic passages: segments against a search of all, held-out accuracy, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from switchboard.llm.toxicity import scored, segments, trained

from .made_up import prose

STEMS = ["gruft", "blarg", "snork", "wazzo"]  # made-up insults


def all_segments(scores, low=0):
    """The best run, the longest where some are equal, and then those to its left and right."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), key=lambda x: (round(x[0], 6), x[1]), default=(0,))
    if best[0] <= 0:
        return []
    total, _, i, j = best
    return all_segments(scores[:i], low) + [(low + i, low + j, total)] + all_segments(scores[j:], low + j)


def test_segments_equal_a_search_of_all():
    rng = np.random.default_rng(3)
    for size in [0, 1, 5, 25, 25, 25, 25, 25]:
        scores = rng.normal(-0.2, 1, size)
        got, want = segments(scores), all_segments(scores.tolist())
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert np.allclose([s for *_, s in got], [s for *_, s in want])


@pytest.fixture(scope="module")
def chats(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        words, toxic = prose(rng, rng.choice([8, 60, 400])).split(" "), i % 5 == 0
        for _ in range(rng.choice([2, 5]) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(STEMS) + str(rng.randrange(30)))
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)


def test_held_out_documents(spark, chats):
    model = trained(chats, chats.where("doc_id >= 200").select("doc_id", "toxic"))
    got = scored(chats.where("doc_id < 200"), model).collect()
    assert sum((r.score >= 0.5) == r.row.toxic for r in got) >= 194
    found = next(r for r in got if r.row.toxic and r.passages)
    first = found.passages[0]
    assert " ".join(found.row.text.split(" ")[first.first_word : first.first_word + first.words]) == first.text


def test_odd_rows(spark, chats):
    model = trained(chats, chats.select("doc_id", "toxic"))
    rows = [(1, None, 7.0), (1, "", 7.0), (None, "gruft1 blarg2 snork3 gruft9 wazzo1", 7.0), (2, "w1 " * 200_000, None)]
    got = scored(spark.createDataFrame(rows, "doc_id long, text string, score double"), model).collect()
    assert [len(r.passages) > 0 for r in got] == [False, False, True, False]
    assert got[0].score == got[1].score < 0.5 <= got[2].score and got[2].row.score == 7.0
    assert scored(chats.where("false"), model).count() == 0
    none = trained(chats, chats.where("toxic = 0").select("doc_id", "toxic"))
    assert max(r.score for r in scored(chats, none).collect()) < 0.5
    assert max(r.score for r in scored(chats, trained(chats, chats.where("false"))).collect()) < 0.5
