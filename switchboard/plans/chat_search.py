"""Search in chat transcripts: a stored index of words, and ranked answers from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .transcripts import chat_transcript_messages

SEARCHES = ("eviction by my landlord", "Bailiff repayment plan", "refund", "benefit sanction appeal")
_CHAT = ["source_file", "row_no", "engagement_id"]


def words_of(text: str | Column) -> Column:
    """The lower-cased runs of letters of a text."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def write_search_index(messages: DataFrame, path: str) -> None:
    """Store which chats hold which words, and how often; ``messages`` has source_file, row_no, engagement_id and text.

    Rows are sorted by word, so that a search reads few of them. `chats` holds the number of words of every chat.
    """
    said = messages.select(*_CHAT, words_of("text").alias("words"))
    said.groupBy(*_CHAT).agg(F.sum(F.size("words")).alias("length")).write.mode("overwrite").parquet(f"{path}/chats")
    counts = said.select(*_CHAT, F.explode("words").alias("word")).groupBy("word", *_CHAT).agg(F.count(F.lit(1)).alias("times"))
    counts.repartitionByRange("word", "source_file", "row_no").sortWithinPartitions("word").write.mode("overwrite").parquet(f"{path}/words")


def search_chats(spark: SparkSession, path: str, searches: Sequence[str], top: int = 20) -> DataFrame:
    """The chats that match each search best, from the stored index: (search, rank, source_file, row_no, engagement_id, score).

    A chat's score adds up over the search's distinct words: rare words count more, repeats less and less, long chats less.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select("search", F.explode(F.array_distinct(words_of("search"))).alias("word"))
    wanted = sorted({r.word for r in asked.collect()})
    chats = spark.read.parquet(f"{path}/chats")
    total = chats.agg(F.count(F.lit(1)).alias("chats"), F.avg("length").alias("length")).first()
    hits = (spark.read.parquet(f"{path}/words").where(F.col("word").isin(wanted))
            .join(chats.select("source_file", "row_no", "length"), ["source_file", "row_no"]))
    held = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total.chats) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    often = F.col("times") * 2.2 / (F.col("times") + 0.3 + 0.9 * F.col("length") / F.lit(total.length or 1.0))
    scores = (hits.join(held, "word").join(F.broadcast(asked), "word").groupBy("search", *_CHAT).agg(F.round(F.sum(rarity * often), 6).alias("score")))
    order = Window.partitionBy("search").orderBy(F.desc("score"), "source_file", "row_no")
    return (scores.where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("search", "rank", *_CHAT, "score"))


def chat_transcript_search(spark: SparkSession, tables: str, searches: Sequence[str] = SEARCHES, path: str | None = None) -> DataFrame:
    """Index all transcripts, then answer the searches from the index."""
    path = path or scratch_path(spark, "chat-index")
    write_search_index(chat_transcript_messages(spark, tables), path)
    return search_chats(spark, path, searches)
