"""The n-gram join and line removal against comparisons of all pairs, and on odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from switchboard.llm import set_join
from switchboard.llm.line_dedup import repeated_lines, without_repeated_lines
from switchboard.llm.ngram_join import similar_documents

from .made_up import SPACE, changed, documents, lower, prose, smallest_reachable

SCHEMA = "doc_id long, text string"


def shingle_set(text, width):
    words = SPACE.findall(lower(text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


@pytest.mark.parametrize("heads", [2, 4096])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, heads):
    monkeypatch.setattr(set_join, "HEADS", heads)
    monkeypatch.setattr(set_join, "PARTNERS", min(heads, 4))
    rows = documents()
    sets = {i: shingle_set(t, 4) for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    got = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), want[i]) for i in sets}
    assert len(got) == len(rows)


@pytest.mark.parametrize("heads", [2, 4096])
def test_lines_equal_those_of_all_pairs(spark, monkeypatch, heads):
    import random

    monkeypatch.setattr(set_join, "HEADS", heads)
    monkeypatch.setattr(set_join, "PARTNERS", min(heads, 4))
    rng = random.Random(3)
    pool = [prose(rng, rng.choice([1, 2, 4, 5, 9, 25, 60])) for _ in range(60)]
    rows = [(i, "\n".join(changed(rng, rng.choice(pool), rng.choice([0, 0.05, 0.1, 0.2])) for _ in range(rng.randrange(6)))) for i in range(80)]
    rows += [(1000, None), (1001, ""), (1002, "\n\n\n"), (1003, pool[3] + "\n")]
    lines = [(i, k, set(SPACE.findall(lower(x)))) for i, t in rows for k, x in enumerate((t or "").split("\n")) if SPACE.findall(x)]
    want = {(i, k) for n, (i, k, s) in enumerate(lines) if any(10 * len(s & e) >= 8 * len(s | e) for _, _, e in lines[:n])}
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert {(r.doc_id, r.line) for r in repeated_lines(frame).collect()} == want
    texts = {r.doc_id: r.text for r in without_repeated_lines(frame).collect()}
    for i, t in rows:
        left = None if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if (i, k) not in want)
        assert texts.get(i) == left if i in texts else (t.strip() and not left.strip())


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    text = "a line of seven words stands here\nanother line with other words in it"
    rows = [(5, text, 1, "x"), (5, text, 2, "y"), (5, "some other text under the same number", 3, "z"), (None, text, 4, None), (6, None, 5, "v")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, key long, label string")
    groups = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_documents(frame).collect())
    assert [g[:2] for g in groups] == [("5", 4), ("5", 11), ("5", 11), ("6", 0), ("None", 11)]
    kept = without_repeated_lines(frame)
    assert kept.columns == frame.columns
    assert sorted(r.key for r in kept.collect()) == [3, 4, 5]


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == repeated_lines(empty).count() == without_repeated_lines(empty).count() == 0
    assert similar_documents(empty.withColumn("text", F.lit(None).cast("string"))).columns == ["doc_id", "n_shingles", "component_id"]
