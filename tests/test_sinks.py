"""Writers and stored tables: CSV fidelity, NULL dumps, refusing loads, partial refresh and partitions."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard.plans import joint, offices
from switchboard.plans.rules import DEFAULT_RULES
from switchboard.sources.delimited import read_delimited, write_delimited
from switchboard.sources.tables import Tables
from switchboard.sources.warehouse import load_table


def test_delimited_keeps_spaces_and_empties(spark, scratch):
    df = spark.createDataFrame([("a", " ", ""), ("b", "x\ty", 'quote " in')], "k string, v string, w string")
    path = os.path.join(scratch, "out")
    write_delimited(df.coalesce(1), path, sep="\t")
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    # Like a pandas export: header, a single space survives, an empty string is an empty field.
    assert text.splitlines() == ["k\tv\tw", "a\t \t", 'b\t"x\ty"\t"quote "" in"']
    back = read_delimited(spark, path, T.StructType.fromJson(df.schema.jsonValue()), sep="\t")
    assert sorted((r["k"], r["v"]) for r in back.collect()) == [("a", " "), ("b", "x\ty")]


def test_office_dump_writes_null_text(spark, small_tables, scratch):
    df = spark.createDataFrame([("G", "A ", "1", None)], "group_name string, lca string, member_number string, line_group string")
    back = offices.dump_offices(spark, df, os.path.join(scratch, "dump")).collect()
    assert [tuple(r) for r in back] == [("G", "A ", "1", "NULL")]


def test_load_refuses_existing_table(spark, scratch):
    df = spark.createDataFrame([(1,)], "x int")
    load_table(spark, df, "refuse_check", os.path.join(scratch, "t"))
    with pytest.raises(Exception):
        load_table(spark, spark.createDataFrame([(2,)], "x int"), "refuse_check", os.path.join(scratch, "t2"))
    assert [r["x"] for r in spark.table("refuse_check").collect()] == [1]


def test_refresh_replaces_only_recent_days_and_is_idempotent(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    path = os.path.join(scratch, "store")
    cut = dt.date(2024, 6, 1)
    joint.write_day_partitions(joint.joint_rows(spark, t, DEFAULT_RULES, DEFAULT_RULES.first_day, dt.date(2024, 6, 30)), path)
    early_files = sorted(os.listdir(os.path.join(path, "answered_date=2023-01-02")))
    joint.refresh_joint_table(spark, t, path, cut, DEFAULT_RULES.last_day)
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    joint.refresh_joint_table(spark, t, path, cut, DEFAULT_RULES.last_day)
    second = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert first == second
    assert sorted(os.listdir(os.path.join(path, "answered_date=2023-01-02"))) == early_files
    full = joint.joint_rows(spark, t)
    stored = spark.read.parquet(path).select(*full.columns)
    assert stored.exceptAll(full).count() == 0 and full.exceptAll(stored).count() == 0


def test_month_partitions_replace_only_computed_months(spark, small_tables, scratch):
    t = Tables(spark, small_tables)
    path = os.path.join(scratch, "monthly")
    joint.write_month_partitions(joint.joint_rows(spark, t), path)
    jan = os.path.join(path, "month=2023-01-01")
    before = sorted(os.listdir(jan))
    joint.write_month_partitions(joint.joint_rows(spark, t, DEFAULT_RULES, dt.date(2024, 12, 1), dt.date(2024, 12, 31)), path)
    assert sorted(os.listdir(jan)) == before
    assert spark.read.parquet(path).where(F.col("month") == F.lit(dt.date(2024, 12, 1))).count() == 31 * t.offices.count()


def test_email_extract_job_overwrites_csv_with_header(spark, small_tables, scratch):
    from switchboard.plans.email import email_sla_extract, run_email_sla_extract
    out = os.path.join(scratch, "emails")
    run_email_sla_extract(spark, small_tables, out)
    run_email_sla_extract(spark, small_tables, out)  # a rerun replaces the output
    schema = "number_of_emails int, responses_under_4_days int, responses_under_2_days int, closed_date date, member_number string"
    back = spark.read.schema(schema).option("header", "true").csv(out)
    want = email_sla_extract(spark, small_tables)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    first = [f for f in sorted(os.listdir(out)) if f.startswith("part")][0]
    assert open(os.path.join(out, first)).readline().strip() == ",".join(want.columns)


def test_joint_table_job_writes_sorted_csv(spark, small_tables, scratch):
    out = os.path.join(scratch, "joint")
    joint.run_joint_table(spark, small_tables, out, headline=True)
    parts = [f for f in sorted(os.listdir(out)) if f.startswith("part")]
    lines = [ln.rstrip("\n") for f in parts for ln in open(os.path.join(out, f))]
    header = lines[0].split(",")
    assert header[:7] == ["PK_ID", "answered_date", "lca", "line_group", "member_number", "no_of_inbound_calls",
                          "no_of_outbound_calls"]
    days = [ln.split(",")[1] for ln in lines if ln and ln.split(",")[0] != "PK_ID"]
    assert days == sorted(days) and len(days) == 730 * Tables(spark, small_tables).offices.count()


def test_latest_copy_store_is_replaced(spark, small_tables, scratch):
    from switchboard.plans.chat_export import chat_export_latest_copy, write_latest_copy
    path = os.path.join(scratch, "latest")
    df = chat_export_latest_copy(spark, small_tables)
    write_latest_copy(df, path)
    write_latest_copy(df, path)
    stored = spark.read.parquet(path)
    assert stored.count() == df.count()
    ids = stored.where(F.col("engagement_id").isNotNull())
    assert ids.select("engagement_id").distinct().count() == ids.count()
