"""Documents joined by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.set_join import Maker, TokenSets, profile, similar_classes, token_sets
from switchboard.llm.words import NOT_SPACE, shingle_hashes, spans
from switchboard.operators.clusters import component_roots
from switchboard.operators.storage import stored


def shingles(width: int) -> Maker:
    """A document's set: its runs of `width` lower-cased words, or its whole sequence where that is shorter."""

    def make(data: np.ndarray, offsets: np.ndarray) -> TokenSets:
        words = spans(data, offsets, NOT_SPACE)
        tokens, begin = shingle_hashes(words.hashes(), words.first, width)
        texts = np.arange(len(offsets) - 1)
        return token_sets(tokens, np.repeat(texts, np.diff(begin)), texts, np.zeros_like(texts))

    return make


def similar_documents(docs: DataFrame, width: int = 4, threshold: float = 0.85) -> DataFrame:
    """Groups of documents that links of at least `threshold` join, directly or over others.

    ``docs`` has doc_id (an integer) and text; other columns are ignored. Returns doc_id, n_shingles, the size
    of its set, and component_id, the smallest doc_id of its group. Every link between different sets that
    could join two groups is looked for; copies of a set share its row in the join. A text without words, or
    null, has an empty set and links with nothing. Rows that repeat come back as often as they are given; a
    null doc_id counts as smaller than any other only where no other is in its group.
    """
    found, rarity = profile(docs, shingles(width))
    classes = stored(found.where("size > 0").groupBy("key").agg(F.struct(F.min("doc_id").alias("doc_id")).alias("first"), F.max("size").alias("size"),
                                                                F.max("sign").alias("sign")), "document-classes")

    def labels(links: DataFrame) -> DataFrame:
        roots = component_roots(links.select(F.col("one").alias("src"), F.col("two").alias("dst")))
        return roots.select(F.col("v").alias("key"), F.col("root").alias("label")).union(roots.select("root", "root").distinct())

    roots = labels(similar_classes(docs, shingles(width), threshold, classes, rarity, labels))
    classes = classes.select("key", "first.doc_id")
    joined = classes.join(roots, "key")
    smallest = joined.groupBy("label").agg(F.min("doc_id").alias("_linked"))
    linked = joined.join(smallest, "label").select("key", "_linked")
    named = classes.join(linked, "key", "left").select("key", F.coalesce("_linked", "doc_id").alias("_first"))
    return (found.join(named, (found["key"] == named["key"]) & (found["size"] > 0), "left")
            .select(found["doc_id"], F.col("size").alias("n_shingles"), F.coalesce("_first", found["doc_id"]).alias("component_id")))


def one_of_each_group(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents, all columns kept, without those whose group has a smaller doc_id.

    Documents without words stay. Rows that share a doc_id stay together if one of them does.
    """
    firsts = (similar_documents(docs, width, threshold).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .select(F.col("doc_id").alias("_first")).distinct())
    return docs.join(firsts, F.col("doc_id").cast("long").eqNullSafe(F.col("_first")), "left_semi")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles at a similarity of 0.85."""
    return similar_documents(spark.read.parquet(f"{tables}/documents.parquet"))
