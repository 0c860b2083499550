"""Online and offline chat channel: per-office chat sums, name matching and chat data checks.

Chat-system names are matched to offices by substring: the office's name stem must occur in the
chat name.  The substring test runs once per pair of distinct names (a small bridge); the daily
chat rows then take an equi-join on the chat name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.frames import date_spine, filter_between
from ..operators.joins import broadcast_if_small, stem_bridge
from ..session import scratch_path
from ..sources.tables import COUNT_COLUMNS, Tables, table_path
from .calls import write_phone_view
from .chat_export import clean_exports, latest_copies
from .phone import office_keys, per_office_row
from .rules import DEFAULT_RULES, Rules


def name_bridge(offices: DataFrame, chat_daily: DataFrame) -> DataFrame:
    """(lca, member_number, chat_lca): distinct office keys with each chat name containing their stem."""
    names = chat_daily.select(F.col("lca").alias("chat_lca")).distinct()
    return stem_bridge(office_keys(offices), names, "lca", "chat_lca")


def chat_sums(offices: DataFrame, chat_daily: DataFrame, prefix: str = "", start=None, end=None) -> DataFrame:
    """Per chat_date and distinct office, the eight chat counts summed over stem-matching rows.

    Every matching row counts (repeats included), and one row may count for several offices.
    """
    chats = filter_between(chat_daily, "chat_date", start, end)
    bridge = name_bridge(offices, chat_daily)
    # One row per day and name meets the bridge, however many rows a busy name has.
    daily = chats.groupBy("chat_date", F.col("lca").alias("_name")).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    return (daily.join(bridge, F.col("_name") == F.col("chat_lca"))
            .groupBy("chat_date", "lca", "member_number")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(prefix + c) for c in COUNT_COLUMNS]))


def chat_metrics_by_office(spark: SparkSession, tables: str) -> DataFrame:
    """Online chat sums per day and offices row, all dates."""
    t = Tables(spark, tables)
    return per_office_row(chat_sums(t.offices, t.chat_daily), t.offices)


def offline_chat_metrics_by_office(spark: SparkSession, tables: str) -> DataFrame:
    """Offline chat request sums per day and offices row, under 'offline_' names."""
    t = Tables(spark, tables)
    return per_office_row(chat_sums(t.offices, t.offline_chat_daily, "offline_"), t.offices)


def chat_name_bridge(spark: SparkSession, tables: str) -> DataFrame:
    """Each distinct (office name, chat-system name) pair that the stem rule matches."""
    t = Tables(spark, tables)
    return name_bridge(t.offices, t.chat_daily).select(F.col("lca").alias("office_lca"), "chat_lca").distinct()


def chat_unmatched_names(spark: SparkSession, tables: str) -> DataFrame:
    """Chat-system names (null included) containing no office stem, with the rows and chats lost."""
    t = Tables(spark, tables)
    per_name = t.chat_daily.groupBy("lca").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("chats"), F.lit(0)).cast("long").alias("chats"))
    matched = name_bridge(t.offices, t.chat_daily).select("chat_lca").distinct()
    return per_name.join(matched, per_name["lca"] == matched["chat_lca"], "left_anti")


def volume_grid(spark: SparkSession, offices: DataFrame, chat_daily: DataFrame, out_col: str,
                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Chats per calendar day for every distinct office name, exact name match, quiet days as 0."""
    days = date_spine(spark, rules.first_day, rules.last_day, "answered_date")
    names = offices.select("lca").distinct()
    grid = days.crossJoin(broadcast_if_small(names, bound=offices))
    daily = (filter_between(chat_daily, "chat_date", rules.first_day, rules.last_day)
             .groupBy(F.col("chat_date").alias("answered_date"), "lca")
             .agg(F.sum("chats").alias(out_col)))
    return (grid.join(daily, ["answered_date", "lca"], "left")
            .select("answered_date", "lca", F.coalesce(F.col(out_col), F.lit(0)).cast("long").alias(out_col)))


def chat_volume_grid(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return volume_grid(spark, t.offices, t.chat_daily, "no_of_chats")


def offline_chat_volume_grid(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return volume_grid(spark, t.offices, t.offline_chat_daily, "no_of_offline_chats")


def active_chat_days(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calendar days on which any chat row exists."""
    t = Tables(spark, tables)
    return (filter_between(t.chat_daily, "chat_date", rules.first_day, rules.last_day)
            .select(F.col("chat_date").alias("day")).distinct())


# Exit-survey ratings and the chat view columns they feed.
RATING_COLUMNS = {"Very good": "csat_very_good", "Fairly good": "csat_fairly_good",
                  "Neither good nor poor": "csat_neither_good_nor_poor", "Fairly poor": "csat_fairly_poor",
                  "Very poor": "csat_very_poor"}
SATISFIED_RATINGS = ("Very good", "Fairly good")


def chat_view_from_records(chats: DataFrame) -> DataFrame:
    """The daily chat view (chat_daily's columns) rebuilt from deduplicated chat records.

    One row per start date and handling office (agent group): chats, answered exit surveys (an
    overall rating given), the five rating counts, and satisfied = very or fairly good.
    """
    rating = F.col("exit_overall_rating")
    counts = [F.count(F.when(rating == F.lit(r), F.lit(1))).alias(c) for r, c in RATING_COLUMNS.items()]
    return (chats.where(F.col("start_utc").isNotNull())
            .groupBy(F.to_date("start_utc").alias("chat_date"), F.col("agent_group").alias("lca"))
            .agg(F.count(F.lit(1)).alias("chats"), F.count(F.when(rating != F.lit(""), F.lit(1))).alias("post_chat_surveys"),
                 *counts, F.count(F.when(rating.isin(*SATISFIED_RATINGS), F.lit(1))).alias("csat_satisfied")))


def write_channel_views(t: Tables, out: str) -> Tables:
    """Build the chat and phone views from single chats and calls, as tables of the folder `out` that the reports can read."""
    chats = latest_copies(clean_exports(t.chat_export).select("engagement_id", "source_file", "row_no", "start_utc", "agent_group", "exit_overall_rating"))
    chat_view_from_records(chats).write.mode("overwrite").parquet(table_path(out, "chat_daily"))
    write_phone_view(t.phone_calls, out)
    return Tables(t.spark, out)


def channel_views_from_raw_records(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Build both views and return their contacts: one row per channel, day and the office as that channel names it."""
    views = write_channel_views(Tables(spark, tables), out or scratch_path(spark, "channel-views"))
    chats = views.chat_daily.select(F.lit("chat").alias("channel"), F.col("chat_date").alias("day"), F.col("lca").alias("office"), F.col("chats").alias("contacts"))
    calls = (views.phone_daily.groupBy(F.lit("phone").alias("channel"), F.col("answered_date").alias("day"), F.col("member_number").alias("office"))
             .agg(F.sum("number_of_calls").alias("contacts")))
    return chats.union(calls)
