"""Audits of the joint table: which contacts it counts how often, and what a new version of it changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import month_start
from ..operators.frames import filter_between
from ..session import scratch_path
from ..sources.tables import Tables
from .chat import name_bridge
from .email import email_daily, email_routes, location_routes
from .joint import KEYS, REGIONAL_RULES, joint_rows
from .phone import OFFICE_KEYS, phone_office_keys, report_phone_rows
from .rules import DEFAULT_RULES, Rules


def attributed(contacts: DataFrame, bridge: DataFrame, offices: DataFrame, day: str, keys: dict[str, str], count: str) -> DataFrame:
    """Contacts per month and number of offices rows that they count for.

    ``bridge`` says which office (lca, member_number) gets the contacts of which key; ``keys`` names the key's columns
    in the contacts and in the bridge. Contacts are summed by month and key before they meet the bridge, so a busy key
    has no more rows there than any other.
    """
    copies = offices.groupBy(*OFFICE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    reached = bridge.join(copies, OFFICE_KEYS).groupBy(*keys.values()).agg(F.sum("_copies").alias("_offices"))
    monthly = contacts.groupBy(month_start(day).alias("month"), *keys).agg(F.sum(count).alias("_contacts"))
    same = [monthly[a].eqNullSafe(reached[b]) for a, b in keys.items()]
    return (monthly.join(reached, same, "left")
            .groupBy("month", F.coalesce("_offices", F.lit(0)).cast("int").alias("offices"))
            .agg(F.coalesce(F.sum("_contacts"), F.lit(0)).cast("long").alias("contacts")))


def contact_attribution(t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month and channel, the contacts that the joint table counts for no office, for one, or for several.

    Contacts of no office are lost to every report; those of several are in the totals more than once. Summed over a
    month, offices x contacts is what the joint table has. Calls with a missing flag are in no bucket and left out.
    """
    offices, days = t.offices, (rules.first_day, rules.last_day)
    calls = report_phone_rows(t.phone_daily, rules, *days).dropna(subset=["outbound_any", "within_office_hours", "duration_greater_than_31"])
    phone = attributed(calls, phone_office_keys(offices, rules), offices, "answered_date", {"member_number": "part"}, "number_of_calls")
    chat = attributed(filter_between(t.chat_daily, "chat_date", *days), name_bridge(offices, t.chat_daily), offices,
                      "chat_date", {"lca": "chat_lca"}, "chats")
    emails = filter_between(email_daily(t, rules), "closed_date", *days).withColumnRenamed("member_number", "number")
    email = attributed(emails, email_routes(offices, location_routes(t.locations), rules), offices, "closed_date",
                       {"name": "name", "number": "route_number"}, "number_of_emails")
    parts = [rows.select("month", F.lit(channel).alias("channel"), "offices", "contacts")
             for channel, rows in (("phone", phone), ("chat", chat), ("email", email))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def contact_attribution_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Contacts per month, channel and number of offices that the joint table counts them for."""
    return contact_attribution(Tables(spark, tables))


def as_text(column: str, kind: T.DataType) -> Column:
    """A value as text; whole numbers in plain digits, whatever their type."""
    value = F.col(column)
    if isinstance(kind, (T.FractionalType, T.DecimalType)):
        return F.coalesce(F.when(value % 1 == 0, value.try_cast("decimal(38,0)").cast("string")), value.cast("string"))
    return value.cast("string")


def version_changes(old: DataFrame, new: DataFrame, keys: Sequence[str] = tuple(KEYS), ignored: Sequence[str] = ("PK_ID",)) -> DataFrame:
    """Every value that differs between two versions of a table, as text: keys, column_name, old_value, new_value.

    Rows belong together by their keys, where null equals null. A key or column that one version lacks is null there.
    Repeated rows count once; a version with two different rows for a key has no single value and fails the job.
    """
    columns = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c not in {*keys, *ignored}]

    def side(version: DataFrame, name: str, other: str) -> DataFrame:
        texts = [(as_text(c, version.schema[c].dataType) if c in version.columns else F.lit(None).cast("string")).alias(c) for c in columns]
        row = F.struct(*texts)
        return version.select(*keys, row.alias(name)).distinct().withColumn(other, F.lit(None).cast(T.StructType([T.StructField(c, T.StringType()) for c in columns])))

    both = side(old, "_old", "_new").unionByName(side(new, "_new", "_old")).groupBy(*keys).agg(
        *[F.first(v, ignorenulls=True).alias(v) for v in ("_old", "_new")], F.greatest(F.count("_old"), F.count("_new")).alias("_rows"))
    single = F.when(F.col("_rows") > 1, F.raise_error(F.lit("one version has different rows for the same key")).cast("boolean")).otherwise(F.lit(True))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_old")[c].alias("old_value"), F.col("_new")[c].alias("new_value")) for c in columns])
    return both.where(single).select(*keys, F.inline(values)).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def joint_table_version_changes(spark: SparkSession, tables: str, rules: Rules = REGIONAL_RULES) -> DataFrame:
    """What the joint table of a period would change under other rules; both versions are stored first."""
    t, versions = Tables(spark, tables), []
    for used in (DEFAULT_RULES, rules):
        path = scratch_path(spark, "joint-version")
        joint_rows(spark, t, used, rules.first_day, rules.last_day).write.parquet(path)
        versions.append(spark.read.parquet(path))
    return version_changes(*versions)
