"""Repeated lines: which lines of which documents are found."""

from __future__ import annotations

from switchboard.llm.line_dedup import repeated_lines, without_repeated_lines
from tests.helpers import rows


def test_short_lines_count_like_all_others(spark):
    # Made-up documents.
    texts = ["All rights reserved.\nred green\n\na first line of six words", "green red\n\nall rights  reserved.\nred",
             "red\nA first line of six words\nnew", "All rights reserved.\nred red"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert rows(repeated_lines(docs), "doc_id", "line", "copy") == [(1, 0, True), (1, 2, True), (2, 0, True), (2, 1, True), (3, 0, True), (3, 1, True)]
    assert rows(without_repeated_lines(docs)) == [(0, texts[0]), (1, "\nred"), (2, "new")]
