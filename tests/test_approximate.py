"""Queries without an exact reference: approximate sketches, clustering and the topic model."""

from __future__ import annotations

import math

import duckdb

from switchboard.plans import chat_analytics, offices, topics
from switchboard.sources.tables import Tables


def test_distinct_visitors_within_five_percent(spark, tables_01):
    got = {(r["skill"], r["month"]): r["visitors"] for r in chat_analytics.distinct_visitors_approx(spark, tables_01).collect()}
    tok = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-nan', '#N/A', '<NA>')"
    exact = duckdb.sql(f"""
        WITH r AS (SELECT CASE WHEN skill IN {tok} THEN NULL ELSE skill END AS skill,
                          CASE WHEN visitor_id IN {tok} THEN NULL ELSE visitor_id END AS v,
                          try_strptime(CASE WHEN start_utc IN {tok} THEN NULL ELSE start_utc END, '%Y-%m-%d %H:%M:%S') AS s
                   FROM read_parquet('{tables_01}/chat_export.parquet'))
        SELECT skill, CAST(date_trunc('month', s) AS DATE), COUNT(DISTINCT v) FROM r
        WHERE v IS NOT NULL AND s IS NOT NULL GROUP BY 1, 2""").fetchall()
    assert len(got) == len(exact)
    for skill, month, n in exact:
        assert abs(got[(skill, month)] - n) <= 0.05 * n


def test_length_quantiles_within_rank_bounds(spark, tables_01):
    lengths: dict = {}
    for r in chat_analytics.chats(spark, tables_01).select("skill", "length_seconds").collect():
        if r["length_seconds"] is not None and r["length_seconds"].isdigit():
            lengths.setdefault(r["skill"], []).append(int(r["length_seconds"]))
    for r in chat_analytics.chat_length_quantiles(spark, tables_01).collect():
        xs = sorted(lengths[r["skill"]])
        n = len(xs)
        assert r["chats"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = min(max(math.ceil((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert xs[lo - 1] <= v <= xs[hi - 1]


def brute_clusters(names: list[str]) -> dict[str, tuple[str, int]]:
    import re

    def key(s):
        s = s.split("(", 1)[0].replace(",", "").lower()
        return re.sub(r"\s+", " ", s).strip()

    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {n: key(n) for n in names}
    for a in names:
        for b in names:
            ka, kb = keys[a], keys[b]
            short, long_ = (ka, kb) if len(ka) <= len(kb) else (kb, ka)
            if a != b and len(short) >= 4 and short in long_:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comps: dict[str, list[str]] = {}
    for n in names:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_name_clusters_match_brute_force(spark, small_tables):
    names = [r["name"] for r in offices.all_office_names(Tables(spark, small_tables)).collect()]
    want = brute_clusters(names)
    got = {r["name"]: (r["cluster"], r["size"]) for r in offices.office_name_clusters(spark, small_tables).collect()}
    assert got == want


def test_name_clusters_ignore_case(spark):
    names = ["Oakham Advice", "OAKHAM", "oak", "Elm (North)", "elm north"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["cluster"] for r in offices.name_clusters(spark, df).collect()}
    assert got == {n: c for n, (c, _) in brute_clusters(names).items()}


def test_topic_model_beats_majority(spark, tables_01):
    pred, report = topics.classify_chat_topics(spark, tables_01)
    assert report.holdout_accuracy >= report.holdout_majority_share + 0.25
    got = pred.collect()
    assert {r["predicted_topic"] for r in got} <= set(topics.TOPICS)
    assert len(got) == chat_analytics.chats(spark, tables_01).where("transcript IS NOT NULL").count()
