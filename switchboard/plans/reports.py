"""Reports derived from the dense joint table: monthly, weekly, rolling, ranked and grouped views.

All start from the keyed joint rows (one per day and distinct office), so windows partition by a
single office's 730 days and never by anything that grows with the fact tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start, week_start
from ..operators.runs import day_runs
from ..sources.tables import Tables
from .joint import expand_offices, joint_keyed, joint_rows
from .phone import BUCKET_COLUMNS, INBOUND_COLUMNS, OFFICE_KEYS, OUTBOUND_COLUMNS


def total(cols: list[str]) -> Column:
    return reduce(lambda a, b: a + b, [F.col(c) for c in cols])


def contacts() -> Column:
    """All calls, emails and chats of a joint row."""
    return total(BUCKET_COLUMNS) + F.col("no_of_emails") + F.col("no_of_chats")


def keyed_rows(spark: SparkSession, tables: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, tables)
    return t, joint_keyed(spark, t)


def office_monthly_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly per-office totals from the joint table's rows (quiet offices give zero rows)."""
    rows = joint_rows(spark, Tables(spark, tables))
    return (rows.groupBy(month_start("answered_date").alias("month"), "lca", "member_number")
            .agg(F.sum(total(INBOUND_COLUMNS)).alias("inbound_calls"),
                 F.sum(total(OUTBOUND_COLUMNS)).alias("outbound_calls"),
                 F.sum("no_of_emails").alias("emails"), F.sum("responded_in_four_days").alias("within_four"),
                 F.sum("no_of_chats").alias("chats"), F.sum("chat_surveys_answered").alias("surveys"),
                 F.sum("chat_csat_total_satisfied").alias("satisfied")))


def line_group_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per day and line group (null is a group): offices, calls, emails and chats."""
    rows = joint_rows(spark, Tables(spark, tables))
    return (rows.groupBy("answered_date", "line_group")
            .agg(F.count(F.lit(1)).alias("offices"), F.sum(total(BUCKET_COLUMNS)).alias("calls"),
                 F.sum("no_of_emails").alias("emails"), F.sum("no_of_chats").alias("chats")))


def network_contact_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly contacts per office, per line group and per month, in one rollup aggregation."""
    rows = joint_rows(spark, Tables(spark, tables)).select(
        month_start("answered_date").alias("month"), "line_group", "member_number", contacts().alias("c"))
    gid = F.col("_gid")
    level = F.when(gid == 0, F.lit("office")).when(gid == 1, F.lit("group")).otherwise(F.lit("month"))
    return (rows.rollup("month", "line_group", "member_number")
            .agg(F.sum("c").alias("contacts"), F.grouping_id("month", "line_group", "member_number").alias("_gid"))
            .where(F.col("_gid").isin(0, 1, 3))
            .select(level.alias("level"), "month", "line_group", "member_number", "contacts"))


def _office_window() -> Window:
    return Window.partitionBy(*OFFICE_KEYS).orderBy(F.unix_date(F.col("answered_date")))


def phone_rolling_28_day(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing 28-day inbound calls per office and day, windows clipped at the calendar start."""
    t, keyed = keyed_rows(spark, tables)
    w = _office_window().rangeBetween(-27, 0)
    out = keyed.select("answered_date", "lca", "member_number",
                       F.sum(total(INBOUND_COLUMNS)).over(w).alias("inbound_28d"),
                       F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"))
    return expand_offices(out, t.offices).select(*out.columns)


def chat_rolling_7_day(spark: SparkSession, tables: str) -> DataFrame:
    """Chats over the trailing seven days and over the seven before, per office and day."""
    t, keyed = keyed_rows(spark, tables)
    cur = F.coalesce(F.sum("no_of_chats").over(_office_window().rangeBetween(-6, 0)), F.lit(0))
    prev = F.coalesce(F.sum("no_of_chats").over(_office_window().rangeBetween(-13, -7)), F.lit(0))
    out = keyed.select("answered_date", "lca", "member_number", cur.alias("chats_7d"), prev.alias("prev_7d"))
    out = out.withColumn("change", F.col("chats_7d") - F.col("prev_7d"))
    return expand_offices(out, t.offices).select(*out.columns)


def phone_week_over_week(spark: SparkSession, tables: str) -> DataFrame:
    """Weekly inbound and outbound calls per office with the change on the week before."""
    t, keyed = keyed_rows(spark, tables)
    weekly = (keyed.groupBy(week_start("answered_date").alias("week"), "lca", "member_number")
              .agg(F.sum(total(INBOUND_COLUMNS)).alias("inbound"), F.sum(total(OUTBOUND_COLUMNS)).alias("outbound")))
    w = Window.partitionBy(*OFFICE_KEYS).orderBy("week")
    prev_ok = F.lag("week").over(w) == F.date_sub(F.col("week"), 7)
    out = weekly.select("week", "lca", "member_number", "inbound", "outbound",
                        F.when(prev_ok, F.lag("inbound").over(w)).alias("prev_inbound"))
    out = out.withColumn("inbound_change", F.col("inbound") - F.col("prev_inbound"))
    return expand_offices(out, t.offices).select(*out.columns)


def zero_activity_streaks(spark: SparkSession, tables: str, min_days: int = 7) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days without calls, emails or chats, per office."""
    t, keyed = keyed_rows(spark, tables)
    quiet = keyed.where(contacts() == 0).select(F.col("answered_date").alias("day"), "lca", "member_number")
    runs = day_runs(quiet, OFFICE_KEYS, "day").where(F.col("days") >= min_days)
    return expand_offices(runs, t.offices).select("lca", "member_number", "first_day", "last_day", "days")


def top_offices_by_contacts_monthly(spark: SparkSession, tables: str, top: int = 10) -> DataFrame:
    """The ``top`` offices by contacts in each month (ties by member number, then name)."""
    t, keyed = keyed_rows(spark, tables)
    monthly = (keyed.groupBy(month_start("answered_date").alias("month"), "lca", "member_number")
               .agg(F.sum(contacts()).alias("contacts")))
    monthly = expand_offices(monthly, t.offices).select("month", "lca", "member_number", "contacts")
    w = Window.partitionBy("month").orderBy(F.col("contacts").desc(), "member_number", "lca")
    return (monthly.select("month", F.row_number().over(w).cast("int").alias("rank"), "lca", "member_number",
                           "contacts").where(F.col("rank") <= top))


def _monthly_office(spark: SparkSession, tables: str, *aggs: Column) -> tuple[Tables, DataFrame]:
    t, keyed = keyed_rows(spark, tables)
    return t, keyed.groupBy(month_start("answered_date").alias("month"), "lca", "member_number").agg(*aggs)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) == 0, F.lit(None).cast("double")).otherwise(F.col(num) / F.col(den))


def csat_rate_by_office_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly share of satisfied chat survey answers per office."""
    t, m = _monthly_office(spark, tables, F.sum("chat_surveys_answered").alias("surveys"),
                           F.sum("chat_csat_total_satisfied").alias("satisfied"))
    out = m.select("month", "lca", "member_number", "surveys", "satisfied", _ratio("satisfied", "surveys").alias("rate"))
    return expand_offices(out, t.offices).select(*out.columns)


def email_sla_rate_by_office_month(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly share of emails answered within four and within two working days, per office."""
    t, m = _monthly_office(spark, tables, F.sum("no_of_emails").alias("emails"),
                           F.sum("responded_in_four_days").alias("_r4"), F.sum("responded_in_two_days").alias("_r2"))
    out = m.select("month", "lca", "member_number", "emails", _ratio("_r4", "emails").alias("rate_4"),
                   _ratio("_r2", "emails").alias("rate_2"))
    return expand_offices(out, t.offices).select(*out.columns)


def pearson(x: str, y: str) -> Column:
    """Pearson correlation from one pass of sums; null when either series is constant."""
    n = F.count(F.lit(1)).cast("double")
    sx, sy = F.sum(F.col(x).cast("double")), F.sum(F.col(y).cast("double"))
    sxx = F.sum(F.col(x).cast("double") * F.col(x))
    syy = F.sum(F.col(y).cast("double") * F.col(y))
    sxy = F.sum(F.col(x).cast("double") * F.col(y))
    cov = n * sxy - sx * sy
    var = (n * sxx - sx * sx) * (n * syy - sy * sy)
    constant = (F.min(x) == F.max(x)) | (F.min(y) == F.max(y))
    return F.when(constant, F.lit(None).cast("double")).otherwise(F.try_divide(cov, F.sqrt(var)))


def chat_phone_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Per office, Pearson correlation of daily chats with daily inbound calls (null if either is constant)."""
    t, keyed = keyed_rows(spark, tables)
    out = (keyed.select("lca", "member_number", total(INBOUND_COLUMNS).alias("x"), F.col("no_of_chats").alias("y"))
           .groupBy("lca", "member_number")
           .agg(F.count(F.lit(1)).alias("days"), pearson("x", "y").alias("correlation")))
    return expand_offices(out, t.offices).select("lca", "member_number", "days", "correlation")


__all__ = ["office_monthly_summary", "line_group_daily_totals", "network_contact_rollup", "phone_rolling_28_day",
           "chat_rolling_7_day", "phone_week_over_week", "zero_activity_streaks", "top_offices_by_contacts_monthly",
           "csat_rate_by_office_month", "email_sla_rate_by_office_month", "chat_phone_correlation",
           "office_channel_coverage"]


def office_channel_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per month and office: which channels carry any activity, to spot offices missing from a system's mapping."""
    t, keyed = keyed_rows(spark, tables)
    monthly = (keyed.groupBy(month_start("answered_date").alias("month"), "lca", "member_number")
               .agg(F.sum(total(BUCKET_COLUMNS)).alias("calls"), F.sum("no_of_emails").alias("emails"),
                    F.sum("no_of_chats").alias("chats")))
    out = monthly.select("month", "lca", "member_number", (F.col("calls") > 0).alias("has_phone"),
                         (F.col("emails") > 0).alias("has_email"), (F.col("chats") > 0).alias("has_chat"),
                         ((F.col("calls") > 0).cast("int") + (F.col("emails") > 0).cast("int")
                          + (F.col("chats") > 0).cast("int")).alias("channels"))
    return expand_offices(out, t.offices).select(*out.columns)
