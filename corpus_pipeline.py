"""From raw documents to packed training sequences, one stage after the other.

Each stage gets what the one before it kept; all but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.decontamination import without_benchmark_text
from switchboard.llm.line_dedup import without_repeated_lines
from switchboard.llm.ngram_join import one_of_each_group
from switchboard.llm.packing import packed, tokenizer_file
from switchboard.llm.quality import bad_labels, good_documents
from switchboard.operators.storage import stored


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are probably neither toxic nor of low quality, by their text and their site."""
    return good_documents(docs, bad_labels(spark, tables), F.col("source"), F.col("lang"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has already."""
    return without_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return without_benchmark_text(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The remaining documents as pieces of token sequences."""
    return packed(docs, tokenizer_file())


STAGES = [
    ("quality classifier", drop_bad_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again before the next."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables), "corpus-stage")
    return docs
