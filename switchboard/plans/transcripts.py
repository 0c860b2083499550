"""What visitors and agents wrote: chat transcripts split into messages, and words on the rise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..sources.tables import Tables
from .chat_export import latest_copy_rows

# A message starts with a line 'HH:MM:SS name: text'.
_START = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [^:\n]+: "


def message_texts(transcript: str) -> Column:
    """The messages of a transcript, each with its first line's time and name; lines may end with CRLF."""
    lines = F.regexp_replace(F.regexp_replace(transcript, "\r\n", "\n"), r"\n\z", "")
    return F.split(lines, rf"\n(?={_START})", -1)


def speaker_of(message: Column) -> Column:
    """Who wrote a message; null for lines that stand before the first message."""
    return F.when(message.rlike("^" + _START), F.substring_index(F.substr(message, F.lit(10)), ":", 1))


def transcript_messages(chats: DataFrame, keep: str = "engagement_id") -> DataFrame:
    """One row per message of chats (source_file, row_no, agent_name, transcript), with the chat's column `keep`."""
    texts = message_texts("transcript")
    time = lambda m: F.when(m.rlike("^" + _START), F.substring(m, 1, 8))
    # Each message is paired with the time before it; the list of times is one longer, so its end has no message.
    pairs = F.arrays_zip(texts.alias("m"), F.concat(F.array(F.lit(None).cast("string")), F.transform(texts, time)).alias("before"))
    rows = (chats.where(F.col("transcript").isNotNull())
            .select("source_file", "row_no", keep, "agent_name", F.posexplode(pairs).alias("_at", "_pair"))
            .select("source_file", "row_no", keep, "agent_name", (F.col("_at") + 1).alias("message_no"),
                    F.col("_pair")["m"].alias("_m"), F.col("_pair")["before"].alias("_before"))
            .where(F.col("_m").isNotNull()).withColumns({"sent_time": time(F.col("_m")), "speaker": speaker_of(F.col("_m"))}))
    seconds = lambda c: sum(F.substring(c, at, 2).cast("int") * unit for at, unit in ((1, 3600), (4, 60), (7, 1)))
    text = F.when(F.col("speaker").isNull(), F.col("_m")).otherwise(F.substr("_m", F.length("speaker") + 12))
    return rows.select("source_file", "row_no", "message_no", keep, "sent_time", "speaker",
                       F.coalesce(F.col("speaker") == F.col("agent_name"), F.lit(False)).alias("by_agent"), text.alias("text"),
                       F.pmod(seconds("sent_time") - seconds("_before"), F.lit(86400)).alias("wait_s"))


def chat_transcript_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The messages of every chat, its latest copy counting, with the seconds that each took to follow."""
    return transcript_messages(latest_copy_rows(Tables(spark, tables), columns=("agent_name", "transcript")))


def emerging_words(messages: DataFrame, top: int = 20, months_before: int = 3) -> DataFrame:
    """Per month, the words whose share of chats rose most against the months before.

    ``messages`` has source_file, row_no, month and text: what visitors wrote. A chat counts a word once.
    """
    chat = ["source_file", "row_no", "month"]
    words = F.transform(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)), F.lower)
    said = messages.select(*chat, F.explode_outer(F.array_distinct(words)).alias("word")).distinct()

    def beside(counts: DataFrame, own: str, before: str) -> DataFrame:
        """Counts of each month, next to those of the months before it together."""
        shifted = counts.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(months_before))))
        keys = [c for c in counts.columns if c not in ("month", "_n")]
        return (shifted.groupBy(F.to_date(F.add_months("month", F.col("_k"))).alias("month"), *keys)
                .agg(F.sum(F.when(F.col("_k") == 0, F.col("_n")).otherwise(0)).alias(own),
                     F.sum(F.when(F.col("_k") > 0, F.col("_n")).otherwise(0)).alias(before)))

    totals = beside(messages.select(*chat).distinct().groupBy("month").agg(F.count(F.lit(1)).alias("_n")), "_all", "_all_before")
    counts = beside(said.where("word IS NOT NULL").groupBy("month", "word").agg(F.count(F.lit(1)).alias("_n")), "chats", "_before")
    # Within a month, shares differ as these whole numbers do, without rounding.
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    rise = whole("chats") * whole("_all_before") - whole("_before") * whole("_all")
    order = Window.partitionBy("month").orderBy(F.col("_rise").desc(), "word")
    return (counts.where("chats > 0").join(totals.where("_all > 0 AND _all_before > 0"), "month").withColumn("_rise", rise)
            .where("_rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("month", "rank", "word", "chats", (F.col("chats") / F.col("_all")).alias("share"),
                    (F.col("_before") / F.col("_all_before")).alias("prev_share")))


def chat_emerging_words(spark: SparkSession, tables: str) -> DataFrame:
    chats = latest_copy_rows(Tables(spark, tables), columns=("agent_name", "transcript", "start_utc")).where("start_utc IS NOT NULL")
    said = transcript_messages(chats.withColumn("month", month_start("start_utc")), keep="month")
    return emerging_words(said.where(~F.col("by_agent")))
