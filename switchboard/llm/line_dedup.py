"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.set_join import TokenSets, profile, similar_classes, token_sets
from switchboard.llm.words import NOT_SPACE, spans
from switchboard.operators.storage import stored

_LINES = 31  # bits of a line's number; the checksum of its text stands above


def line_words(data: np.ndarray, offsets: np.ndarray) -> TokenSets:
    """A line's set: its distinct lower-cased words. Lines without words have none."""
    words = spans(data, offsets, NOT_SPACE)
    text = words.texts()
    breaks = np.flatnonzero(words.data == 10)
    # Spans puts one byte between texts, so text i begins i bytes later there.
    before = np.searchsorted(breaks, offsets[:-1] + np.arange(len(offsets) - 1))
    line = np.searchsorted(breaks, words.starts) - before[text]
    edge = np.ones(len(line), dtype=bool)
    edge[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(edge)
    sums = np.array([zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], dtype=np.int64)
    return token_sets(words.hashes(), np.cumsum(edge) - 1, text[first], (sums[text[first]] << _LINES) + line[first])


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Lines whose words match those of an earlier line with at least the Jaccard similarity `threshold`.

    ``docs`` has doc_id (an integer) and text; other columns are ignored. Lines stand in the order of doc_id
    and of their place in the text; a null doc_id comes first, and texts that share a doc_id follow each other
    by checksum. Equal rows count as one document, so neither loses lines to the other. Lines without
    words match none. Texts and lines may be of any length. Returns doc_id, line (from 0), text_crc32, the checksum of
    the document's text, and copy, whether the earlier line has exactly the same set of words.
    """
    found, rarity = profile(docs, line_words)
    classes = stored(found.groupBy("key").agg(F.min(F.struct("doc_id", "part")).alias("first"), F.max("size").alias("size"), F.max("sign").alias("sign")),
                     "line-classes")

    def later(links: DataFrame) -> DataFrame:
        return links.select(F.col("two").alias("key")).distinct()

    links = similar_classes(docs, line_words, threshold, classes, rarity, lambda links: later(links).withColumn("label", F.lit(0).cast("long")), ordered=True)
    settled = classes.select("key", "first").join(later(links).withColumn("_near", F.lit(True)), "key", "left")
    return (found.join(settled, "key").withColumn("copy", F.struct("doc_id", "part") != F.col("first"))
            .where(F.col("copy") | F.col("_near"))
            .select("doc_id", F.expr(f"part & {(1 << _LINES) - 1}").alias("line"), F.shiftright("part", _LINES).alias("text_crc32"), "copy"))


def without_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents, all columns kept, without the lines that `repeated_lines` finds.

    A document that loses its last words this way is dropped; one that had none from the start stays as it is.
    """
    gone = (repeated_lines(docs, threshold).groupBy("doc_id", "text_crc32")
            .agg(F.collect_set("line").alias("_gone")).withColumnsRenamed({"doc_id": "_id", "text_crc32": "_sum"}))
    rows = docs.join(gone, F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.crc32("text") == F.col("_sum")), "left")
    lines = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("_gone", i.cast("long")))
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return (rows.withColumn("_text", text).where(F.col("_gone").isNull() | F.col("_text").rlike(r"[^\x20\x09-\x0D]"))
            .select(*[F.col("_text").alias(c) if c == "text" else F.col(c) for c in docs.columns]))


def repeated_document_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All lines of all documents that match an earlier line."""
    return repeated_lines(spark.read.parquet(f"{tables}/documents.parquet"))
