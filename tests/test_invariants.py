"""Laws of the joint table and its variants, checked on the smallest tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from switchboard.plans import joint
from switchboard.plans.joint import EMAIL_COLUMNS, JOINT_COLUMNS
from switchboard.plans.phone import BUCKET_COLUMNS
from switchboard.sources.tables import Tables


def test_joint_laws(spark, small_tables):
    t = Tables(spark, small_tables)
    rows = joint.joint_rows(spark, t)
    assert rows.columns == JOINT_COLUMNS
    days = 730
    assert rows.count() == days * t.offices.count()
    measures = [c for c in JOINT_COLUMNS if c.startswith(("no_of", "responded", "chat_"))]
    bad = rows.where(reduce(lambda a, b: a | b, [F.col(c).isNull() | (F.col(c) < 0) for c in measures]))
    assert bad.count() == 0
    assert rows.where(F.col("responded_in_two_days") > F.col("responded_in_four_days")).count() == 0
    assert rows.where(F.col("PK_ID") != "").count() == 0


def test_headline_matches_buckets(spark, small_tables):
    full = joint.joint_table_daily(spark, small_tables)
    head = joint.joint_table_headline(spark, small_tables)
    keys = ["answered_date", "lca", "member_number"]
    j = head.alias("h").join(full.alias("f"), keys)
    shared = [c for c in head.columns if c in full.columns and c not in keys]
    mism = j.where(reduce(lambda a, b: a | b, [~F.col(f"h.{c}").eqNullSafe(F.col(f"f.{c}")) for c in shared])
                   | (F.col("h.no_of_inbound_calls") != F.col("f.no_of_inbound_within_office_hours_long_duration_calls"))
                   | (F.col("h.no_of_outbound_calls") != F.col("f.no_of_outbound_within_office_hours_long_duration_calls")))
    assert mism.count() == 0 and j.count() == full.count()


def test_sorted_by_day(spark, small_tables):
    days = [r["answered_date"] for r in joint.joint_table_daily(spark, small_tables).select("answered_date").collect()]
    assert days == sorted(days)


def test_repartitioning_inputs_changes_nothing(spark, small_tables):
    t = Tables(spark, small_tables)

    class Shuffled(Tables):
        def __getattr__(self, name):
            return super().__getattr__(name).repartition(7)

    a = joint.joint_rows(spark, t)
    b = joint.joint_rows(spark, Shuffled(spark, small_tables))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert set(BUCKET_COLUMNS + EMAIL_COLUMNS) <= set(a.columns)
