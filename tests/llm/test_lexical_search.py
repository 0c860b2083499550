"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from switchboard.llm import lexical_search
from switchboard.llm.lexical_search import lexical_index, search

from .made_up import documents, lower, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def expected(docs, queries, k):
    words = [(i, Counter(WORD.findall(lower(text or "")))) for i, text in docs]
    words = [(i, own, sum(own.values())) for i, own in words]
    held, total = sum(n > 0 for *_, n in words), sum(n for *_, n in words)
    df = Counter(w for _, own, _ in words for w in own)
    for query, text in queries:
        scores = []
        for i, own, n in words:
            m = 75 + 25 * n * held // max(total, 1)
            score = sum(times * math.floor(1000 * math.log((2 * held + 2) / (2 * df[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * m))
                        for w, times in Counter(WORD.findall(lower(text or ""))).items() if own[w])
            scores += [(-score, i)] if score > 0 else []
        yield from ((query, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("block_docs, queries_at_once", [(1 << 15, 256), (40, 3)])
def test_best_documents_equal_those_of_all_scores(spark, monkeypatch, block_docs, queries_at_once):
    monkeypatch.setattr(lexical_search, "QUERIES", queries_at_once)
    rng = random.Random(6)
    docs = documents(6, 130)
    queries = [(i, prose(rng, rng.choice([1, 4, 40]))) for i in range(12)] + [(20, docs[3][1]), (21, None), (22, "w0 w0 W0, w1"), (23, "absent")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, term int").repartition(3)
    got = search(lexical_index(frame, block_docs), spark.createDataFrame(queries, "query long, text string"), 20)
    assert sorted(map(tuple, got.collect())) == sorted(expected(docs, queries, 20))


def test_odd_tables(spark):
    docs = [(7, "same words"), (7, "same words"), (3, "same words"), (9, "other text"), (8, None)]
    frame, queries = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "words"), (None, "words")], "query long, text string")
    assert [(r["rank"], r.doc_id) for r in search(lexical_index(frame), queries).orderBy("rank").collect()] == [(1, 3), (2, 7), (3, 7)]
    assert search(lexical_index(frame.where("false")), queries).count() == 0
    assert search(lexical_index(frame), queries.where("false")).count() == 0
