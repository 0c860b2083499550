"""Phone channel: call buckets per office and day, number matching and phone data checks.

Office numbers are matched to phone-system numbers by exact equality with one of their
'|'-separated alternatives, so the match is an equi-join on an exploded key table, never a regex scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.text import remap_key
from ..operators.frames import exclude_values, filter_between
from ..operators.joins import PART_FANOUT, broadcast_if_small, explode_parts
from ..sources.tables import Tables
from .rules import DEFAULT_RULES, Rules

OFFICE_KEYS = ["lca", "member_number"]


def bucket_specs() -> list[tuple[str, bool, bool, bool]]:
    """(column name, outbound, within office hours, long duration) for the eight call buckets."""
    specs = []
    for direction, outbound in (("inbound", False), ("outbound", True)):
        for hours, within in (("within", True), ("outside", False)):
            for length, long_call in (("short", False), ("long", True)):
                specs.append((f"no_of_{direction}_{hours}_office_hours_{length}_duration_calls",
                              outbound, within, long_call))
    return specs


BUCKET_COLUMNS = [s[0] for s in bucket_specs()]
INBOUND_COLUMNS = [c for c in BUCKET_COLUMNS if "_inbound_" in c]
OUTBOUND_COLUMNS = [c for c in BUCKET_COLUMNS if "_outbound_" in c]
HEADLINE_INBOUND = "no_of_inbound_within_office_hours_long_duration_calls"
HEADLINE_OUTBOUND = "no_of_outbound_within_office_hours_long_duration_calls"


def bucket_sums(calls: str = "number_of_calls") -> list:
    """Eight conditional sums; a null flag lands in no bucket, null counts are skipped, empty gives 0."""
    out = []
    for name, outbound, within, long_call in bucket_specs():
        cond = ((F.col("outbound_any") == F.lit(outbound)) & (F.col("within_office_hours") == F.lit(within))
                & (F.col("duration_greater_than_31") == F.lit(long_call)))
        out.append(F.coalesce(F.sum(F.when(cond, F.col(calls))), F.lit(0)).cast("long").alias(name))
    return out


def office_keys(offices: DataFrame) -> DataFrame:
    """Distinct (lca, member_number) pairs of the office dimension."""
    return offices.select(*OFFICE_KEYS).distinct()


def per_office_row(keyed: DataFrame, offices: DataFrame) -> DataFrame:
    """Repeat results computed per distinct office for every offices row carrying that key."""
    return offices.select(*OFFICE_KEYS).join(keyed, OFFICE_KEYS).select(*keyed.columns)


def phone_office_keys(offices: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(lca, member_number, part): each office's phone-system numbers after the shared-line rewrite."""
    return explode_parts(office_keys(offices), "member_number",
                         key=remap_key(F.col("member_number"), rules.shared_line_codes))


def report_phone_rows(phone_daily: DataFrame, rules: Rules = DEFAULT_RULES, start=None, end=None) -> DataFrame:
    """Phone view rows the reports use: dated within the bounds, specialist lines left out."""
    start = rules.first_day if start is None else start
    return exclude_values(filter_between(phone_daily, "answered_date", start, end),
                          "answered_member", rules.specialist_lines)


def phone_buckets(offices: DataFrame, phone_daily: DataFrame, rules: Rules = DEFAULT_RULES,
                  start=None, end=None) -> DataFrame:
    """Per answered_date and distinct office, the eight bucket sums over matching phone rows.

    The office key table is tiny and broadcast after a size check, so phone rows never shuffle
    before the partial (map-side) aggregation; hot numbers collapse to one row per task and day.
    """
    keys = broadcast_if_small(phone_office_keys(offices, rules), bound=offices, fanout=PART_FANOUT)
    calls = report_phone_rows(phone_daily, rules, start, end)
    return (calls.join(keys, calls["member_number"] == keys["part"])
            .groupBy("answered_date", keys["lca"], keys["member_number"])
            .agg(*bucket_sums()))


def phone_buckets_by_office(spark: SparkSession, tables: str) -> DataFrame:
    """Eight call buckets per day and offices row, for days from the reporting start."""
    t = Tables(spark, tables)
    return per_office_row(phone_buckets(t.offices, t.phone_daily), t.offices)


def phone_headline_by_office(spark: SparkSession, tables: str) -> DataFrame:
    """Headline inbound and outbound totals: long calls inside office hours only."""
    return phone_buckets_by_office(spark, tables).select(
        "answered_date", "lca", "member_number",
        F.col(HEADLINE_INBOUND).alias("no_of_inbound_calls"),
        F.col(HEADLINE_OUTBOUND).alias("no_of_outbound_calls"))


def number_bridge(offices: DataFrame, phone_daily: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct (office_number, phone_number) pairs matched by the phone rule."""
    keys = phone_office_keys(offices, rules).select("member_number", "part").distinct()
    numbers = phone_daily.select(F.col("member_number").alias("phone_number")).where(
        F.col("phone_number").isNotNull()).distinct()
    return (numbers.join(broadcast_if_small(keys, bound=offices, fanout=PART_FANOUT), F.col("phone_number") == F.col("part"))
            .select(F.col("member_number").alias("office_number"), "phone_number").distinct())


def phone_number_bridge(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    return number_bridge(t.offices, t.phone_daily)


def phone_unmatched_numbers(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Phone-system numbers (null included) that reach no office, with their volume and date span."""
    t = Tables(spark, tables)
    per_number = (report_phone_rows(t.phone_daily, rules).groupBy("member_number")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.coalesce(F.sum("number_of_calls"), F.lit(0)).cast("long").alias("calls"),
                       F.min("answered_date").alias("first_date"), F.max("answered_date").alias("last_date")))
    parts = broadcast_if_small(phone_office_keys(t.offices, rules).select("part").distinct(), bound=t.offices,
                               fanout=PART_FANOUT)
    return per_number.join(parts, per_number["member_number"] == parts["part"], "left_anti")


PHONE_COLUMNS = ["answered_date", "member_number", "answered_member", "outbound_any",
                 "within_office_hours", "duration_greater_than_31", "number_of_calls"]


def phone_duplicate_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Phone view rows occurring more than once with identical values (nulls equal nulls)."""
    t = Tables(spark, tables)
    return (t.phone_daily.groupBy(*PHONE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def phone_calls_by_line(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Calls per answering line and month over all rows, flagging the lines office reports leave out."""
    t = Tables(spark, tables)
    return (t.phone_daily.groupBy(month_start("answered_date").alias("month"), "answered_member")
            .agg(F.coalesce(F.sum("number_of_calls"), F.lit(0)).cast("long").alias("calls"),
                 F.coalesce(F.sum(F.when(F.col("outbound_any") == F.lit(False), F.col("number_of_calls"))),
                            F.lit(0)).cast("long").alias("inbound"))
            .withColumn("excluded", F.coalesce(F.col("answered_member").isin(list(rules.specialist_lines)),
                                               F.lit(False))))


def busiest_network_days(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES, top: int = 20) -> DataFrame:
    """The ``top`` days with most inbound calls network-wide; ties go to the earlier day."""
    t = Tables(spark, tables)
    daily = (report_phone_rows(t.phone_daily, rules, rules.first_day, rules.last_day)
             .where(F.col("outbound_any") == F.lit(False))
             .groupBy("answered_date")
             .agg(F.coalesce(F.sum("number_of_calls"), F.lit(0)).cast("long").alias("inbound")))
    best = daily.orderBy(F.col("inbound").desc(), F.col("answered_date").asc()).limit(top)
    w = Window.orderBy(F.col("inbound").desc(), F.col("answered_date").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "answered_date", "inbound")
