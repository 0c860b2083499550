"""The dense day-by-office joint table and the ways it is stored.

Each channel is reduced to one row per (day, distinct office) before it meets the grid, so the
grid joins are between tables no larger than days x offices, all hash-partitioned on the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..operators.frames import as_date
from ..operators.joins import attach_measures, broadcast_if_small, prime_counts
from ..session import scratch_path
from ..sources.delimited import write_delimited
from ..sources.tables import ReplacedTables, Tables, WarehouseTables
from ..sources.warehouse import read_query
from .chat import chat_sums
from .email import email_daily, email_sums
from .groups import group_on_day
from .phone import BUCKET_COLUMNS, HEADLINE_INBOUND, HEADLINE_OUTBOUND, OFFICE_KEYS, phone_buckets
from .rules import DEFAULT_RULES, Rules

KEYS = ["answered_date", "lca", "member_number"]
EMAIL_COLUMNS = ["no_of_emails", "responded_in_four_days", "responded_in_two_days"]
CHAT_RENAMES = [("chats", "no_of_chats"), ("post_chat_surveys", "chat_surveys_answered"),
                ("csat_very_good", "chat_csat_very_good"), ("csat_fairly_good", "chat_csat_fairly_good"),
                ("csat_neither_good_nor_poor", "chat_csat_neither_good_nor_poor"),
                ("csat_fairly_poor", "chat_csat_fairly_poor"), ("csat_very_poor", "chat_csat_very_poor"),
                ("csat_satisfied", "chat_csat_total_satisfied")]
CHAT_COLUMNS = [new for _, new in CHAT_RENAMES]
JOINT_COLUMNS = (["PK_ID", "answered_date", "lca", "line_group", "member_number"] + BUCKET_COLUMNS
                 + EMAIL_COLUMNS + CHAT_COLUMNS)
HEADLINE_COLUMNS = (["PK_ID", "answered_date", "lca", "line_group", "member_number",
                     "no_of_inbound_calls", "no_of_outbound_calls"] + EMAIL_COLUMNS + CHAT_COLUMNS)


def joint_keyed(spark: SparkSession, t: Tables, rules: Rules = DEFAULT_RULES, start=None, end=None) -> DataFrame:
    """The joint table for distinct office keys (no PK_ID), days ``start``..``end``."""
    start = as_date(start or rules.first_day)
    end = as_date(end or rules.last_day)
    offices = t.offices
    prime_counts(offices, t.office_history, t.locations, t.task_lists)
    phone = phone_buckets(offices, t.phone_daily, rules, start, end)
    email = (email_sums(offices, email_daily(t, rules), t.locations, rules)
             .where(F.col("closed_date").between(F.lit(start), F.lit(end)))
             .withColumnRenamed("closed_date", "answered_date"))
    chat = chat_sums(offices, t.chat_daily, "", start, end).select(
        F.col("chat_date").alias("answered_date"), "lca", "member_number",
        *[F.col(old).alias(new) for old, new in CHAT_RENAMES])
    groups = group_on_day(spark, offices, t.office_history, rules, start, end).withColumnRenamed("day", "answered_date")
    grid = groups
    grid = attach_measures(grid, phone, KEYS, BUCKET_COLUMNS)
    grid = attach_measures(grid, email, KEYS, EMAIL_COLUMNS)
    grid = attach_measures(grid, chat, KEYS, CHAT_COLUMNS)
    return grid


def expand_offices(keyed: DataFrame, offices: DataFrame) -> DataFrame:
    """One copy of each keyed row per offices row (a repeated offices row repeats its rows)."""
    return keyed.join(broadcast_if_small(offices.select(*OFFICE_KEYS), bound=offices), OFFICE_KEYS)


def joint_rows(spark: SparkSession, t: Tables, rules: Rules = DEFAULT_RULES, start=None, end=None) -> DataFrame:
    """Unsorted joint-table rows with the published 24 columns."""
    rows = expand_offices(joint_keyed(spark, t, rules, start, end), t.offices)
    return rows.withColumn("PK_ID", F.lit("")).select(*JOINT_COLUMNS)


def joint_table_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Dense day x office table of calls, emails, chats and satisfaction, sorted by day."""
    return joint_rows(spark, Tables(spark, tables)).orderBy("answered_date")


def headline_rows(rows: DataFrame) -> DataFrame:
    return rows.select("PK_ID", "answered_date", "lca", "line_group", "member_number",
                       F.col(HEADLINE_INBOUND).alias("no_of_inbound_calls"),
                       F.col(HEADLINE_OUTBOUND).alias("no_of_outbound_calls"), *EMAIL_COLUMNS, *CHAT_COLUMNS)


def joint_table_headline(spark: SparkSession, tables: str) -> DataFrame:
    """The joint table with two headline phone totals in place of the eight buckets."""
    return headline_rows(joint_rows(spark, Tables(spark, tables))).orderBy("answered_date")


def write_joint_table(df: DataFrame, path: str) -> None:
    """Overwrite a comma-separated output with a header, rows in day order."""
    write_delimited(df.orderBy("answered_date"), path, sep=",")


def run_joint_table(spark: SparkSession, tables: str | Tables, out_path: str, headline: bool = False,
                    start=None, end=None, rules: Rules = DEFAULT_RULES) -> None:
    """Batch job: build the joint table (or its headline variant) and write it as CSV.

    ``tables`` is a folder, or `WarehouseTables` for tables of the catalog. Days default to those of the rules.
    """
    rows = joint_rows(spark, tables if isinstance(tables, Tables) else Tables(spark, tables), rules, start, end)
    write_joint_table(headline_rows(rows) if headline else rows, out_path)


#: A region with its own shared line, email team and task list.
REGIONAL_RULES = Rules(
    first_day=dt.date(2024, 2, 1), last_day=dt.date(2024, 2, 29), specialist_lines=("Consumer line",),
    shared_line_codes={"60/0117": "SHARED-ALDER"}, email_team_names={"20/0103-1": "Specialist Gateway North"},
    group_overrides={"70/0122": "Western Isles"}, default_group="Unassigned", email_list_title="Regional email task list")


def joint_table_period_run(spark: SparkSession, tables: str, out_path: str | None = None, rules: Rules = REGIONAL_RULES) -> DataFrame:
    """The joint table for a period and rules of the caller's, from catalog tables, written as CSV and returned."""
    prefix = "joint_period_"
    source = Tables(spark, tables)
    for name in ("offices", "office_history", "phone_daily", "chat_daily", "tasks", "task_lists", "users", "locations"):
        getattr(source, name).createOrReplaceTempView(prefix + name)
    warehouse = WarehouseTables(spark, prefix)
    run_joint_table(spark, warehouse, out_path or scratch_path(spark, "joint-period"), rules=rules)
    return joint_rows(spark, warehouse, rules).orderBy("answered_date")


#: Phone rows from a day on, without those of one answering line.
PHONE_QUERY = """
SELECT * FROM joint_query_phone
WHERE answered_date >= :first_day AND (answered_member IS NULL OR answered_member <> :line)
"""
PHONE_QUERY_PARAMETERS = {"first_day": dt.date(2024, 1, 1), "line": "Main line' and '1'='2"}


def joint_table_from_query(spark: SparkSession, tables: str, out_path: str | None = None) -> DataFrame:
    """The joint table with its phone rows given as a query text with parameters, written as CSV and returned.

    The line in the parameters is no real one but text that would change the query if it were pasted in.
    """
    source = Tables(spark, tables)
    source.phone_daily.createOrReplaceTempView("joint_query_phone")
    source = ReplacedTables(source, phone_daily=read_query(spark, PHONE_QUERY, PHONE_QUERY_PARAMETERS))
    run_joint_table(spark, source, out_path or scratch_path(spark, "joint-from-query"))
    return joint_rows(spark, source).orderBy("answered_date")


# --- stored forms -------------------------------------------------------------------------------

def refresh_joint_table(spark: SparkSession, t: Tables, path: str, refresh_start, refresh_end,
                        rules: Rules = DEFAULT_RULES) -> None:
    """Replace stored days from ``refresh_start`` on with freshly computed rows; keep earlier days.

    The store is Parquet partitioned by answered_date and written with dynamic partition overwrite,
    so only recomputed days are replaced.  The recomputed range is extended to the latest stored day,
    so every stored day from the refresh start is replaced; rerunning with the same inputs is idempotent.
    """
    refresh_start, refresh_end = as_date(refresh_start), as_date(refresh_end)
    try:
        stored_max = spark.read.parquet(path).agg(F.max("answered_date")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # anything else is no sign of a new store
            raise
        stored_max = None
    end = max(refresh_end, stored_max) if stored_max else refresh_end
    fresh = joint_rows(spark, t, rules, refresh_start, end)
    write_day_partitions(fresh, path)


def write_day_partitions(rows: DataFrame, path: str) -> None:
    (rows.repartition("answered_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("answered_date").parquet(path))


def joint_table_incremental_refresh(spark: SparkSession, tables: str, path: str | None = None,
                                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the store for an initial span, refresh it from mid-span onwards, and return its rows."""
    t = Tables(spark, tables)
    path = path or scratch_path(spark, "joint_table_store")
    write_day_partitions(joint_rows(spark, t, rules, rules.first_day, dt.date(2024, 6, 30)), path)
    refresh_joint_table(spark, t, path, dt.date(2024, 6, 1), rules.last_day, rules)
    return spark.read.parquet(path).select(
        "answered_date", "lca", "member_number", "line_group",
        HEADLINE_INBOUND, "no_of_emails", "no_of_chats")


def write_month_partitions(rows: DataFrame, path: str) -> None:
    """Store joint rows partitioned by month, replacing only the months present in ``rows``."""
    (rows.withColumn("month", month_start("answered_date")).repartition("month").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


def joint_table_monthly_partitions(spark: SparkSession, tables: str, path: str | None = None,
                                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    t = Tables(spark, tables)
    path = path or scratch_path(spark, "joint_table_monthly")
    write_month_partitions(joint_rows(spark, t, rules), path)
    return spark.read.parquet(path).select("month", "answered_date", "lca", "member_number", "line_group",
                                           "no_of_emails", "no_of_chats")


__all__ = ["joint_keyed", "joint_rows", "joint_table_daily", "joint_table_headline", "write_joint_table",
           "run_joint_table", "refresh_joint_table", "joint_table_incremental_refresh",
           "joint_table_monthly_partitions", "write_month_partitions"]
