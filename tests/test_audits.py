"""Audits of the joint table: hand-worked attributions and version changes, and the laws that tie them to the table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from switchboard.__main__ import main
from switchboard.plans.audits import contact_attribution_audit, joint_table_version_changes, version_changes
from switchboard.plans.joint import joint_table_daily, joint_table_period_run
from switchboard.plans.phone import BUCKET_COLUMNS

from .helpers import rows, write_tables

D = dt.date
KEYS = "answered_date date, lca string, member_number string"


def test_contacts_of_no_one_and_several_offices(spark, scratch):
    # Made-up offices: a repeated row, and two that share a name stem.
    offices = [("x", "Oak", "1", ""), ("x", "Oak", "1", ""), ("x", "Oakham", "2|3", "")]
    phone = [(D(2024, 2, 1), "1", "L", False, True, True, 5), (D(2024, 2, 9), "3", "L", True, True, True, 7), (D(2024, 2, 9), "3", "L", None, True, True, 100),
             (D(2024, 2, 9), None, "L", True, True, True, 11), (D(2024, 3, 1), "9", "L", True, True, True, None), (D(2022, 3, 1), "1", "L", True, True, True, 1)]
    chats = [(D(2024, 2, 1), "Oakham Web", 2, *[0] * 6, 0), (D(2024, 2, 1), "Oak", 3, *[0] * 6, 0), (D(2024, 2, 2), None, 4, *[0] * 6, 0)]
    tables = write_tables(spark, f"{scratch}/in", offices=offices, phone_daily=phone, chat_daily=[c[:10] for c in chats])
    assert rows(contact_attribution_audit(spark, tables)) == sorted([
        (D(2024, 2, 1), "phone", 2, 5), (D(2024, 2, 1), "phone", 1, 7), (D(2024, 2, 1), "phone", 0, 11), (D(2024, 3, 1), "phone", 0, 0),
        (D(2024, 2, 1), "chat", 3, 2), (D(2024, 2, 1), "chat", 2, 3), (D(2024, 2, 1), "chat", 0, 4)], key=lambda r: tuple(map(str, r)))


def test_attributed_contacts_are_those_of_the_joint_table(spark, small_tables):
    got = contact_attribution_audit(spark, small_tables).groupBy("month", "channel").agg(F.sum(F.col("offices") * F.col("contacts")).alias("n"))
    joint = joint_table_daily(spark, small_tables).groupBy(F.trunc("answered_date", "month").alias("month")).agg(
        F.sum(sum(F.col(c) for c in BUCKET_COLUMNS)).alias("phone"), F.sum("no_of_chats").alias("chat"), F.sum("no_of_emails").alias("email"))
    want = {(r.month, c): r[c] for r in joint.collect() for c in ("phone", "chat", "email")}
    found = {(r.month, r.channel): r.n for r in got.collect()}
    assert {k: n for k, n in want.items() if n} == {k: n for k, n in found.items() if n}


def test_changes_between_two_versions(spark):
    old = spark.createDataFrame([(D(2024, 1, 1), "a", "1", "P", 5, "x", 1.0), (D(2024, 1, 1), "a", "1", "P", 5, "x", 1.0), (D(2024, 1, 1), "b", None, "P", None, "y", 0.5),
                                 (D(2024, 1, 2), "a", "1", "P", 7, None, None)], f"{KEYS}, PK_ID string, calls long, line string, share double")
    new = spark.createDataFrame([(D(2024, 1, 1), "a", "1", "Q", Decimal(5), "x ", 1), (D(2024, 1, 1), "b", None, "Q", Decimal(12000000000), "y", 2),
                                 (D(2024, 1, 3), "a", "1", "Q", None, None, 3)], f"{KEYS}, PK_ID string, calls decimal(20,2), line string, fresh int")
    want = [(D(2024, 1, 1), "a", "1", "fresh", None, "1"), (D(2024, 1, 1), "a", "1", "line", "x", "x "), (D(2024, 1, 1), "a", "1", "share", "1", None),
            (D(2024, 1, 1), "b", None, "calls", None, "12000000000"), (D(2024, 1, 1), "b", None, "fresh", None, "2"), (D(2024, 1, 1), "b", None, "share", "0.5", None),
            (D(2024, 1, 2), "a", "1", "calls", "7", None), (D(2024, 1, 3), "a", "1", "fresh", None, "3")]
    assert sorted(rows(version_changes(old, new)), key=str) == sorted(want, key=str)
    assert sorted(rows(version_changes(new, old)), key=str) == sorted([(*r[:4], r[5], r[4]) for r in want], key=str)
    assert version_changes(old, old).count() == 0 == version_changes(old.where("false"), old.where("false")).count()
    with pytest.raises(Exception, match="different rows for the same key"):
        version_changes(old, old.union(old.withColumn("line", F.lit("z")))).collect()


def test_changes_that_other_rules_make(spark, small_tables, scratch):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in joint_table_version_changes(spark, small_tables).collect()}
    old = joint_table_daily(spark, small_tables).where("answered_date BETWEEN '2024-02-01' AND '2024-02-29'")
    new = joint_table_period_run(spark, small_tables)
    sides = [{(r.answered_date, r.lca, r.member_number): r.asDict() for r in v.collect()} for v in (old, new)]
    want = {(*k, c): (str(sides[0][k][c]), str(sides[1][k][c])) for k in sides[0] for c in old.columns[1:] if sides[0][k][c] != sides[1][k][c]}
    assert sides[0].keys() == sides[1].keys() and got == want and want
    old.write.parquet(f"{scratch}/old"), new.write.parquet(f"{scratch}/new")
    main(["compare-joint", f"{scratch}/old", f"{scratch}/new", f"{scratch}/out"])
    assert spark.read.csv(f"{scratch}/out", header=True, multiLine=True).count() == len(want)
