"""Benchmark passages against a search of every window, with odd documents and items."""

from __future__ import annotations

import random
import re

import pytest

from switchboard.llm.decontamination import marked, without_benchmark_text

from .made_up import lower, prose

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORD.findall(lower(text or ""))


def expected(docs, items, window=10):
    for doc, text in docs:
        own = words(text)
        hit, ids = set(), set()
        for item, other in items:
            theirs = words(other)
            size = min(window, len(theirs))
            windows = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
        yield doc, len(own), len(hit), sorted(ids)


def longest_there(own, theirs, match):
    """Whether the words are equal, and differ or end just before and after."""
    a, b, size = match.start, match.item_start, match.length
    before = a and b and own[a - 1] == theirs[b - 1]
    after = a + size < len(own) and b + size < len(theirs) and own[a + size] == theirs[b + size]
    return own[a : a + size] == theirs[b : b + size] and not before and not after


@pytest.mark.parametrize("block_bytes", [32 << 20, 900])
def test_hits_equal_those_of_every_window(spark, block_bytes):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.choice([11, 25, 60]), 40)) for i in range(12)]
    items += [(12, items[0][1]), (0, "quite another Text"), (13, None), (14, ""), (15, "w1 w2 rare"), (16, "Été")]
    docs = []
    for i in range(60):
        text = prose(rng, rng.choice([0, 5, 80, 400]), 40)
        if i % 3 == 0:
            item = rng.choice(items[:12])[1].split(" ")
            cut = rng.randrange(len(item))
            text += "\n" + " ".join(item[cut:]).upper() + ". " + prose(rng, 9, 40)
        docs.append((i, text))
    docs += [(100, None), (101, ""), (102, "w1 W2-rare,été été"), (103, items[3][1]), (103, items[3][1]), (104, "long " * 300_000 + items[4][1])]
    got = marked(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    want = sorted(expected(docs, items))
    assert sorted((r.row.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in got) == want
    texts = {d: words(t) for d, t in docs}
    for r in got:
        own, covered = texts[r.row.doc_id], set()
        for m in r.matches:
            covered.update(range(m.start, m.start + m.length))
            for item in m["items"]:
                assert any(longest_there(own, words(t), m) for i, t in items if str(i) == item)
        assert len(covered) == r.n_hit
    whole = next(r for r in got if r.row.doc_id == 103)
    assert whole.longest == len(words(items[3][1])) == whole.n_hit


def test_clean_documents_stay_with_their_columns(spark):
    passage = "this made up passage has more than ten words in one row for sure"
    docs = spark.createDataFrame([(1, "x " + passage, 5), (2, "clean", 6), (None, None, 7)], "doc_id long, text string, n_hit long")
    bench = spark.createDataFrame([(9, passage)], "item_id long, text string")
    kept = without_benchmark_text(docs, bench)
    assert kept.columns == docs.columns and sorted(r.n_hit for r in kept.collect()) == [6, 7]
    assert without_benchmark_text(docs, bench.where("false")).count() == 3
    assert without_benchmark_text(docs.where("false"), bench).count() == 0
