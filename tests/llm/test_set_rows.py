"""Set joins: what regions learn of each class."""

from __future__ import annotations

import numpy as np

from switchboard.llm.line_dedup import line_words
from switchboard.llm.ngram_join import shingles
from switchboard.llm.set_join import REGION, SKETCH, compare, possible, prefix_rows, profile


def test_equal_lines_count_from_their_smallest_document_in_any_row_order():
    texts = [b"one line of five words", b"quite another line with words", b"one line of five words"]
    offsets = np.cumsum([0, *map(len, texts)]).astype(np.int64)
    sets = line_words(np.frombuffer(b"".join(texts), np.uint8), offsets)
    found = prefix_rows(sets, np.array([9, 5, 2]), np.zeros(SKETCH, np.uint8), 0.8)
    keys = sets.keys()
    assert dict(zip(found["key"].tolist(), found["doc"].tolist())) == {int(keys[0]): 2, int(keys[1]): 5}


def region_row(key: int, low: int, more: int = 0, place: int = 0) -> tuple:
    """A class of 50 tokens in region 1, whose token stands `place` 255ths down its first ones."""
    return 1, key, low, more << 32 | place << 24 | 50, 0


def test_only_classes_with_partners_left_are_compared_again(spark):
    rng = np.random.default_rng(2)
    near = [region_row(k, 1 << k) for k in range(12)]
    others = [region_row(100 + k, int(rng.integers(1 << 62)), int(rng.integers(1 << 31))) for k in range(300)]
    found = compare(spark.createDataFrame(near + others, REGION).coalesce(1), 0.85, 4096, 4, ordered=False).collect()
    assert {r.key for r in found if r.token is not None} == set(range(12))
    assert {k for r in found if r.token is None for k in (r.one, r.two)} == set(range(12))


def test_classes_that_first_meet_too_late_in_their_order_are_no_pair(spark):
    early, late = ([region_row(k, 0, place=p) for k in (1, 2)] for p in (100, 255))
    pairs = [compare(spark.createDataFrame(rows, REGION).coalesce(1), 0.8, 4096, 4, ordered=False).count() for rows in (early, late)]
    assert pairs == [1, 0]


def test_long_texts_that_share_a_passage_are_not_compared_in_full(spark):
    words = [f"w{i}" for i in range(900)]
    texts = [words[:500], [*words[:250], "new", *words[251:530]], [*words[:200], *words[600:]]]  # the second has over 512 shingles
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    classes = profile(docs, shingles(4))[0].selectExpr("key", "struct(doc_id) AS first", "size", "sign")
    keys = [r.key for r in classes.orderBy("first").collect()]
    pairs = spark.createDataFrame([(keys[1], keys[0]), (keys[0], keys[2]), (keys[2], keys[1])], "one long, two long")
    assert [tuple(r) for r in possible(pairs, classes, 0.85).collect()] == [(keys[0], keys[1])]
