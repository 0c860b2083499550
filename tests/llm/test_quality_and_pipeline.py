"""Held-out accuracy of the quality classifier, its priors, and the stages run after each other."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from switchboard.llm.quality import bad_labels, good_documents, prior, scored


def test_held_out_labels_are_met(spark, tables_01):
    docs, labels = spark.read.parquet(f"{tables_01}/documents.parquet"), bad_labels(spark, tables_01)
    train = labels.where("doc_id % 3 > 0")
    found = scored(docs, train, F.col("source"), F.col("lang")).select("row.doc_id", (F.col("bad") > 0.5).cast("int").alias("guess"))
    right = found.join(labels.where("doc_id % 3 = 0"), "doc_id").select(F.avg((F.col("guess") == F.col("bad")).cast("int"))).first()[0]
    assert right > 0.85


def test_sites_that_differ_weigh_more(spark):
    alike = spark.createDataFrame([(100, 20.0)] * 10, "n long, bad double")
    apart = spark.createDataFrame([(100, 0.0), (100, 40.0)] * 5, "n long, bad double")
    assert prior(alike)[0] == pytest.approx(0.2) == prior(apart)[0]
    assert prior(alike)[1] > 100 * prior(apart)[1]


def test_site_moves_doubtful_documents(spark):
    # Made-up hosts: the same short text stands on a host of junk and on one of prose.
    junk, good = "$$$ ### BUY!! BUY!! BUY!! ### $$$", "A calm line of ordinary words, which says one thing after another."
    rows = [(i, f"{junk} {i}" if i % 2 else f"{good} {i}", "spam" if i % 2 else "press", "a") for i in range(200)]
    rows += [(1000, "word BUY!! word", "spam", "a"), (1001, "word BUY!! word", "press", "a"), (1002, None, None, None), (1003, "", "press", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, bad int")
    got = {r.row.doc_id: r for r in scored(docs, labels, F.col("host"), F.col("path")).collect()}
    assert len(got) == len(rows) and got[1000].bad > got[1001].bad and got[1000].text_bad == got[1001].text_bad
    kept = good_documents(docs, labels, F.col("host"), F.col("path"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} >= set(range(0, 200, 2))
    assert good_documents(docs, labels.where("false"), F.col("host"), F.col("path")).count() == len(rows)
    assert good_documents(docs.where("false"), labels, F.col("host"), F.col("path")).count() == 0


def test_a_document_alone_is_judged_by_its_text(spark):
    # Made-up hosts: one with many documents, and one with a single one; a copy stands beside the many.
    rows = [(i, f"BUY!! {i} $$$" if i % 2 else f"a calm line number {i}", "many", "a") for i in range(200)] + [(900, "BUY!! $$$", "alone", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, bad int")
    found = scored(docs, labels, F.col("host"), F.col("path"))
    texts = {r.row.doc_id: r.text_bad for r in found.collect()}
    alone = found.where("host = 'alone'").first()
    assert alone.site_bad == pytest.approx(sum(texts.values()) / len(texts)) and alone.bad == pytest.approx(alone.text_bad)


def test_long_texts_and_repeated_rows_are_scored(spark):
    rows = [(1, "calm words " * 200_000), (1, "calm words " * 200_000), (2, None), (3, "BUY!! " * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, bad int")
    assert scored(docs, labels, F.lit(None), F.lit(None), kept=["doc_id"]).count() == 4


def test_stages_take_odd_documents(spark, small_tables):
    # Made-up rows: nulls, an empty text, copies, and columns named like those that the stages use inside.
    names = "doc_id long, text string, lang string, source string, n_chars long, key string, label long, row string, path string"
    calm = "One calm line of ordinary words says a thing and the next one says another, as people do."
    rows = [(1, calm, "en", "web", 5, "k", 1, "r", "p"), (1, calm, "en", "web", 5, "k", 1, "r", "p"), (2, calm + " Yes.", None, None, None, None, None, None, None),
            (3, "", "en", "web", 0, "", 0, "", ""), (4, None, "en", "web", 0, "", 0, "", ""), (None, "Nobody numbered this short note.", "en", "web", 1, "", 0, "", "")]
    for docs in (spark.createDataFrame(rows, names), spark.createDataFrame([], names)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, small_tables)
            assert after.columns == docs.columns
            docs = after.checkpoint()
        assert corpus_pipeline.pack_sequences(spark, docs, small_tables).columns[0] == "doc_id"


def test_stages_keep_clean_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, small_tables)
        assert after.columns == docs.columns
        assert docs.count() >= after.count() > 0.5 * docs.count()
        docs = after
    pieces = corpus_pipeline.run(spark, small_tables)
    assert pieces.select("doc_id").distinct().count() == docs.count()
