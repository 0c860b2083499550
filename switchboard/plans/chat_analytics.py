"""Analyses of deduplicated chats: waiting, concurrency, workload, topics, visitors and lengths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import clock_seconds, month_start, try_parse_timestamp
from ..functions.text import null_if_missing, strip_space
from ..operators.sequences import previous_value, running_count
from ..session import scratch_path
from ..sources.tables import Tables
from .chat_export import latest_copy_rows

DIGITS = r"^[0-9]+\z"


def length_or_null(c: str = "length_seconds") -> Column:
    """Chat length in whole seconds when the cell is only digits, else null."""
    return F.when(F.col(c).rlike(DIGITS), F.col(c).try_cast("long"))


def chats(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Deduplicated cleaned chats, carrying only ``columns`` (all when none are named)."""
    return latest_copy_rows(Tables(spark, tables), columns=columns)


def chat_wait_times_by_skill_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per skill and day, the wait from chat request to start: count, mean, max and waits over 5 min."""
    wait = clock_seconds("start_utc") - clock_seconds("chat_requested_utc")
    rows = (chats(spark, tables, "skill", "start_utc", "chat_requested_utc")
            .where(F.col("start_utc").isNotNull() & F.col("chat_requested_utc").isNotNull())
            .select("skill", F.to_date("start_utc").alias("day"), wait.alias("w")))
    return (rows.groupBy("skill", "day")
            .agg(F.count(F.lit(1)).alias("chats"), F.avg("w").alias("mean_wait_s"),
                 F.max("w").cast("long").alias("max_wait_s"),
                 F.count(F.when(F.col("w") > 300, F.lit(1))).alias("over_5_min")))


def chat_concurrency_peak(spark: SparkSession, tables: str) -> DataFrame:
    """Per skill and start day, the most chats in progress at one instant (half-open intervals).

    Starts add one and ends subtract one; events at one instant are netted first (so an end and a
    start at the same second do not overlap), then a running sum per (skill, day) gives the load.
    """
    base = (chats(spark, tables, "skill", "start_utc", "length_seconds").where(F.col("start_utc").isNotNull())
            .select("skill", F.to_date("start_utc").alias("day"), clock_seconds("start_utc").alias("s"),
                    length_or_null().alias("len"))
            .where(F.col("len").isNotNull()))
    busy = base.where(F.col("len") > 0)
    events = (busy.select("skill", "day", F.col("s").alias("t"), F.lit(1).alias("d"))
              .unionByName(busy.select("skill", "day", (F.col("s") + F.col("len")).alias("t"), F.lit(-1).alias("d")))
              .groupBy("skill", "day", "t").agg(F.sum("d").alias("d")))
    w = Window.partitionBy("skill", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    peaks = (events.select("skill", "day", F.sum("d").over(w).alias("load"))
             .groupBy("skill", "day").agg(F.max("load").alias("peak")))
    groups = base.select("skill", "day").distinct()
    return (groups.join(peaks, [groups["skill"].eqNullSafe(peaks["skill"]), groups["day"] == peaks["day"]], "left")
            .select(groups["skill"], groups["day"], F.coalesce(F.col("peak"), F.lit(0)).cast("long").alias("peak_concurrent")))


def agent_daily_workload(spark: SparkSession, tables: str) -> DataFrame:
    """Per agent login and day: chats, total chat seconds and distinct skills."""
    rows = chats(spark, tables, "agent_login_name", "start_utc", "length_seconds", "skill").where(F.col("start_utc").isNotNull())
    return (rows.groupBy("agent_login_name", F.to_date("start_utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("chats"),
                 F.coalesce(F.sum(length_or_null()), F.lit(0)).cast("long").alias("total_seconds"),
                 F.count_distinct("skill").alias("skills")))


def chat_topic_monthly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Chats per month and pre-chat advice topic (outer white space removed, case kept)."""
    rows = chats(spark, tables, "start_utc", "survey_advice_topic").where(F.col("start_utc").isNotNull())
    return (rows.groupBy(month_start("start_utc").alias("month"), strip_space("survey_advice_topic").alias("topic"))
            .agg(F.count(F.lit(1)).alias("chats")))


def chat_survey_response_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Per skill and month, the share of chats with a pre-chat and with an exit survey."""
    rows = chats(spark, tables, "skill", "start_utc", "pre_chat_survey_exists", "post_chat_survey_exists").where(
        F.col("start_utc").isNotNull())

    def share(c: str) -> Column:
        return F.avg(F.when(F.col(c) == F.lit("Yes"), F.lit(1.0)).otherwise(F.lit(0.0)))

    return (rows.groupBy("skill", month_start("start_utc").alias("month"))
            .agg(F.count(F.lit(1)).alias("chats"), share("pre_chat_survey_exists").alias("pre_rate"),
                 share("post_chat_survey_exists").alias("post_rate")))


def visits(chats: DataFrame) -> DataFrame:
    """Chats with a known visitor and start, and the columns that sequences of them need."""
    return (chats.where(F.col("visitor_id").isNotNull() & F.col("start_utc").isNotNull())
            .withColumn("s", clock_seconds("start_utc")).withColumn("bucket", month_start("start_utc")))


def visitor_rows(spark: SparkSession, tables: str) -> DataFrame:
    return visits(chats(spark, tables, "visitor_id", "start_utc", "skill"))


def visitor_instants(rows: DataFrame) -> DataFrame:
    """Distinct (visitor, start second) with their chat count and the previous start of that visitor.

    The previous start comes from month-bucketed windows (``operators.sequences``), so a visitor
    with a very large share of chats is still spread over many tasks.
    """
    instants = rows.groupBy("visitor_id", "bucket", "s").agg(F.count(F.lit(1)).alias("n"))
    return previous_value(instants, "visitor_id", "s", "bucket", "prev")


def contact_sessions(rows: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Contact sessions per visitor of `visits`: a new session starts after a gap longer than ``gap_seconds``."""
    instants = visitor_instants(rows).withColumn(
        "_new", F.when(F.col("prev").isNull() | (F.col("s") - F.col("prev") > gap_seconds), 1).otherwise(0))
    sessions = running_count(instants, "visitor_id", "s", "bucket", "_new", "_sid").select("visitor_id", "s", "_sid")
    return (rows.join(sessions, ["visitor_id", "s"])
            .groupBy("visitor_id", "_sid")
            .agg(F.min("start_utc").alias("session_start"), F.max("start_utc").alias("session_end"),
                 F.count(F.lit(1)).alias("chats"), F.count_distinct("skill").alias("skills"))
            .drop("_sid"))


def visitor_chat_sessions(spark: SparkSession, tables: str) -> DataFrame:
    return contact_sessions(visitor_rows(spark, tables))


def visitor_repeat_contacts(spark: SparkSession, tables: str, window_seconds: int = 7 * 86400) -> DataFrame:
    """Per month: chats, chats by visitors who chatted in the previous seven days, distinct visitors.

    A chat is a repeat when another chat of the visitor started at the same second, or the visitor's
    previous distinct start lies at most ``window_seconds`` earlier.
    """
    instants = visitor_instants(visitor_rows(spark, tables))
    repeat = (F.col("n") > 1) | (F.col("prev").isNotNull() & (F.col("s") - F.col("prev") <= window_seconds))
    return (instants.groupBy(F.col("bucket").alias("month"))
            .agg(F.sum("n").alias("chats"), F.sum(F.when(repeat, F.col("n")).otherwise(0)).alias("repeats"),
                 F.count_distinct("visitor_id").alias("visitors")))


def distinct_visitors_approx(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per skill and month over all export rows."""
    raw = Tables(spark, tables).chat_export
    start = try_parse_timestamp(null_if_missing("start_utc"))
    rows = raw.select(null_if_missing("skill").alias("skill"), null_if_missing("visitor_id").alias("visitor_id"),
                      start.alias("start_utc")).where(F.col("visitor_id").isNotNull() & F.col("start_utc").isNotNull())
    return (rows.groupBy("skill", month_start("start_utc").alias("month"))
            .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors")))


def chat_length_quantiles(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Per skill: chats with a numeric length, and approximate 50th, 90th and 99th percentile lengths."""
    rows = (chats(spark, tables, "skill", "length_seconds").select("skill", length_or_null().alias("len"))
            .where(F.col("len").isNotNull()))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("skill").agg(F.count(F.lit(1)).alias("chats"), q.alias("_q"))
            .select("skill", "chats", *[F.col("_q")[i].cast("double").alias(n) for i, n in
                                        enumerate(("p50", "p90", "p99"))]))


# --- distinct visitors of any period ----------------------------------------------------------------

SKETCH_BITS = 14  # an error of 0.8% (one standard deviation), in at most 16 kB a sketch
LAST_DAYS = 28


def write_visitor_sketches(raw: DataFrame, path: str) -> None:
    """Store one small summary of the visitors per skill and day (skill, day, visitors); summaries of any days can be merged."""
    rows = raw.select(null_if_missing("skill").alias("skill"), null_if_missing("visitor_id").alias("visitor_id"),
                      F.to_date(try_parse_timestamp(null_if_missing("start_utc"))).alias("day"))
    (rows.where("visitor_id IS NOT NULL AND day IS NOT NULL").groupBy("skill", "day")
     .agg(F.hll_sketch_agg("visitor_id", F.lit(SKETCH_BITS)).alias("visitors")).write.mode("overwrite").parquet(path))


def visitors_of_last_days(sketches: DataFrame, first: dt.date, last: dt.date, days: int = LAST_DAYS) -> DataFrame:
    """Distinct visitors per skill in the `days` days up to each day from `first` to `last`, from stored summaries alone."""
    day = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    near = sketches.where(F.col("day").between(F.lit(first - dt.timedelta(days=days - 1)), F.lit(last)))
    return (near.select("skill", day.alias("day"), "visitors").where(F.col("day").between(F.lit(first), F.lit(last)))
            .groupBy("skill", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double").alias("visitors")))


def active_visitors_28_day(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Distinct visitors per skill over the 28 days up to each day, from daily summaries that are stored first."""
    path = path or scratch_path(spark, "visitor-sketches")
    write_visitor_sketches(Tables(spark, tables).chat_export, path)
    return visitors_of_last_days(spark.read.parquet(path), dt.date(2023, 1, 28), dt.date(2024, 12, 31))
