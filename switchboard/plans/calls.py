"""Reports built from single calls: the daily phone view, demand by hour, and a forecast of inbound calls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.frames import date_spine
from ..session import scratch_path
from ..sources.tables import Tables, read_table, table_path
from .chat_export import latest_copy_rows
from .rules import DEFAULT_RULES, Rules

#: Office hours, Monday to Friday; a call at the closing hour is outside them.
OPENS, CLOSES = 9, 17
LONG_CALL_SECONDS = 31
FORECAST_FROM = dt.date(2024, 12, 4)
FORECAST_DAYS = 28
LEARN_DAYS = 364  # whole weeks, so that every weekday counts equally often


def single_calls(calls: DataFrame) -> DataFrame:
    """Each call once; rows that share a call_id are copies."""
    return calls.dropDuplicates(["call_id"])


def inbound(calls: DataFrame) -> DataFrame:
    return single_calls(calls.where(F.lower("direction") == "inbound"))


def phone_view(calls: DataFrame) -> DataFrame:
    """The daily phone view: calls per day, number, answering line, direction, office hours and length."""
    direction, started = F.lower("direction"), F.col("started_at")
    open_now = (F.weekday(started) < 5) & F.hour(started).between(OPENS, CLOSES - 1)
    return (single_calls(calls)
            .select(F.to_date(started).alias("answered_date"), "member_number", "answered_member",
                    F.when(direction == "outbound", True).when(direction == "inbound", False).alias("outbound_any"),
                    open_now.alias("within_office_hours"),
                    (F.col("duration_seconds") > LONG_CALL_SECONDS).alias("duration_greater_than_31"))
            .groupBy("answered_date", "member_number", "answered_member", "outbound_any", "within_office_hours",
                     "duration_greater_than_31")
            .agg(F.count(F.lit(1)).alias("number_of_calls")))


def write_phone_view(calls: DataFrame, tables: str) -> DataFrame:
    """Store the view as the table ``phone_daily`` of a folder, which office reports can read in its place, and return it."""
    phone_view(calls).write.mode("overwrite").parquet(table_path(tables, "phone_daily"))
    return read_table(calls.sparkSession, tables, "phone_daily")


def phone_view_from_call_records(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Build the daily phone view from call records and store it in the folder `out`."""
    return write_phone_view(Tables(spark, tables).phone_calls, out or scratch_path(spark, "phone-view"))


def contact_demand_by_hour(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls, chats and emails that arrive per weekday (1 is Monday) and hour, quiet hours included."""
    t = Tables(spark, tables)
    lists = t.task_lists.where(F.col("title") == rules.email_list_title).select(F.col("id").alias("task_list_id"))
    times = {"phone": inbound(t.phone_calls).select(F.col("started_at").alias("at")),
             "chat": latest_copy_rows(t, columns=("start_utc",)).select(F.col("start_utc").alias("at")),
             "email": t.tasks.join(lists, "task_list_id").select(F.col("created_at").alias("at"))}
    period = F.to_date("at").between(F.lit(rules.first_day), F.lit(rules.last_day))
    slots = ["channel", "weekday", "hour"]
    counts = None
    for channel, rows in times.items():
        own = (rows.where(period).groupBy(F.lit(channel).alias("channel"), (F.weekday("at") + 1).alias("weekday"), F.hour("at").alias("hour"))
               .agg(F.count(F.lit(1)).alias("contacts")))
        counts = own if counts is None else counts.unionByName(own)
    days = (date_spine(spark, rules.first_day, rules.last_day, "day").groupBy((F.weekday("day") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("_days")))
    grid = (days.withColumn("channel", F.explode(F.array(*[F.lit(c) for c in times])))
            .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    contacts = F.coalesce("contacts", F.lit(0))
    return grid.join(counts, slots, "left").select(*slots, contacts.alias("contacts"), (contacts / F.col("_days")).alias("mean_per_day"))


def forecast_calls(calls: DataFrame, start: dt.date = FORECAST_FROM, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected inbound calls per number and day, learned from calls before `start` alone.

    A number's own daily mean over the last year is spread over the week as the whole network's calls are:
    most numbers have too few calls for a week of their own. A number without calls in that year gets 0.
    """
    before = (inbound(calls).where((F.col("started_at") < F.lit(start)) & F.col("member_number").isNotNull())
              .groupBy("member_number", F.to_date("started_at").alias("_day")).agg(F.count(F.lit(1)).alias("_calls")))
    recent = F.col("_day") >= F.lit(start - dt.timedelta(days=LEARN_DAYS))
    level = before.groupBy("member_number").agg((F.coalesce(F.sum(F.when(recent, F.col("_calls"))), F.lit(0)) / LEARN_DAYS).alias("_level"))
    week = before.where(recent).groupBy(F.weekday("_day").alias("_weekday")).agg(F.sum("_calls").alias("_sum"))
    share = week.crossJoin(week.agg(F.sum("_sum").alias("_all"))).select("_weekday", (7 * F.col("_sum") / F.col("_all")).alias("_share"))
    coming = F.explode(F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=days - 1))))
    return (level.withColumn("day", coming).join(share, F.weekday("day") == F.col("_weekday"), "left")
            .select("day", "member_number", (F.col("_level") * F.coalesce("_share", F.lit(0.0))).alias("forecast")))


def forecast_errors(calls: DataFrame, start: dt.date = FORECAST_FROM, days: int = FORECAST_DAYS) -> DataFrame:
    """One row that sets the forecast's errors beside those of a flat forecast, once the days have passed.

    day_error and flat_day_error sum the absolute errors of the daily totals; number_error and flat_number_error
    sum the squared errors of the numbers' totals, the flat forecast being spread evenly over the numbers.
    """
    end = start + dt.timedelta(days=days)
    forecast = forecast_calls(calls, start, days)
    known = forecast.select("member_number").distinct()
    real = (inbound(calls).where(F.col("started_at") < F.lit(end)).join(known, "member_number", "left_semi")
            .groupBy("member_number", F.to_date("started_at").alias("day")).agg(F.count(F.lit(1)).alias("_real")))
    both = forecast.join(real, ["member_number", "day"], "left").fillna(0, ["_real"])
    flat = (real.where(F.col("day").between(F.lit(start - dt.timedelta(days=LEARN_DAYS)), F.lit(start - dt.timedelta(days=1))))
            .agg((F.coalesce(F.sum("_real"), F.lit(0)) / LEARN_DAYS).alias("_flat")))
    by_day = (both.groupBy("day").agg(F.sum("_real").alias("r"), F.sum("forecast").alias("f")).crossJoin(flat)
              .agg(F.sum(F.abs(F.col("r") - F.col("f"))).alias("day_error"), F.sum(F.abs(F.col("r") - F.col("_flat"))).alias("flat_day_error")))
    even = flat.crossJoin(known.agg(F.count(F.lit(1)).alias("_n"))).select((F.col("_flat") * days / F.col("_n")).alias("_even"))
    by_number = (both.groupBy("member_number").agg(F.sum("_real").alias("r"), F.sum("forecast").alias("f")).crossJoin(even)
                 .agg(F.sum((F.col("r") - F.col("f")) ** 2).alias("number_error"), F.sum((F.col("r") - F.col("_even")) ** 2).alias("flat_number_error")))
    return by_day.crossJoin(by_number)


def run_call_forecast(spark: SparkSession, tables: str, path: str, start: dt.date = FORECAST_FROM) -> DataFrame:
    """Batch job: store the forecast, and report its errors beside those of the flat forecast as far as the days have passed."""
    calls = Tables(spark, tables).phone_calls
    forecast_calls(calls, start).write.mode("overwrite").parquet(f"{path}/forecast")
    forecast_errors(calls, start).write.mode("overwrite").parquet(f"{path}/errors")
    return spark.read.parquet(f"{path}/errors")


def inbound_call_forecast(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Run the job and return the stored forecast; its errors lie beside it."""
    path = path or scratch_path(spark, "call-forecast")
    run_call_forecast(spark, tables, path)
    return spark.read.parquet(f"{path}/forecast")
