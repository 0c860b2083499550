"""Piece counts against greedy cutting, and languages of made-up pages with known ones."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from switchboard.llm.language import identified, language_model
from switchboard.llm.packing import tokenizer_file
from switchboard.llm.token_counts import token_counts, vocabulary

from .made_up import documents


def greedy(word, pieces, longest):
    count, word = 0, b" " + word
    while word:
        size = next(k for k in range(min(longest, len(word)), 0, -1) if k == 1 or word[:k] in pieces)
        count, word = count + 1, word[size:]
    return count


def test_counts_equal_greedy_cuts(spark):
    rng = random.Random(6)
    made = [b"ab", b"abcde", b"bc", b"cd", b"cde", b" ab", b" abcdx", b"xx", b"xxxx", b" b"]
    rows = [(i, " ".join("".join(rng.choice("abcdex") for _ in range(rng.randrange(1, 14))) for _ in range(30))) for i in range(40)]
    rows += documents(count=20) + [(9000, "Straße and 你好\tGone\nGONE " + "x" * 5000)]
    for pieces in (made, vocabulary(tokenizer_file("byte_bpe_50k.json"))):
        known, longest = set(pieces), max(map(len, pieces))
        got = token_counts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), pieces).collect()
        want = []
        for i, text in rows:
            words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
            want.append((i, len(words), sum(greedy(w, known, longest) for w in words)))
        assert sorted((r.doc_id, r.n_words, r.n_tokens) for r in got) == sorted(want)


def test_very_long_words_and_no_rows(spark):
    pieces = vocabulary(tokenizer_file("byte_bpe_50k.json"))
    rows = [(1, "abcdefghij" * 1_000_000 + " end"), (2, "x")]
    start = time.monotonic()
    got = {r.doc_id: r for r in token_counts(spark.createDataFrame(rows, "doc_id long, text string"), pieces).collect()}
    assert time.monotonic() - start < 60 and got[1].n_words == 2
    known, longest = set(pieces), max(map(len, pieces))
    assert greedy(b"abcdefghij" * 1000, known, longest) * 900 < got[1].n_tokens < greedy(b"abcdefghij" * 1000, known, longest) * 1100
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0


def test_languages_of_pages(spark, tables_01):
    docs = spark.read.parquet(f"{tables_01}/documents.parquet")
    langs, model = language_model(docs.where("doc_id % 2 = 0"))
    # Made-up pages around documents that the model has not seen; some declare a wrong language.
    pages = docs.where("doc_id % 2 = 1").select(
        F.col("doc_id").alias("page_id"), "lang", F.concat(F.lit("https://"), "lang", F.lit(".example.org/x")).alias("url"),
        F.concat(F.lit("<html lang='"), F.when(F.col("doc_id") % 10 == 1, F.lit("en")).otherwise(F.col("lang")), F.lit("'><p>"), "text").alias("html"))
    found = identified(pages, langs, model).select("page_id", F.col("lang").alias("guess"))
    assert found.join(pages, "page_id").where("guess = lang").count() > 0.98 * pages.count()
    odd = [(1, None, None), (1, None, None), (2, "no address", "<html lang=de>"), (3, "https://de.example.org", ""), (None, "x://y", "<p>der die das und nicht")]
    got = identified(pages.select("page_id", "url", "html").union(spark.createDataFrame(odd, "page_id long, url string, html string")), langs, model)
    assert got.count() == pages.count() + len(odd)
    assert {r.page_id: r.lang for r in got.where("host IS NULL").collect()}[2] == "de"
    assert identified(pages.where("false"), langs, model).count() == 0
