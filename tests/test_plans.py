"""Physical plan checks: filters reach the scan, no Python in the hot path, dimension sides broadcast."""

from __future__ import annotations

from switchboard.plans import joint, phone
from switchboard.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_phone_scan_prunes_and_pushes(spark, small_tables):
    t = Tables(spark, small_tables)
    p = plan_text(phone.phone_buckets(t.offices, t.phone_daily))
    assert "PushedFilters: [IsNotNull(answered_date), GreaterThanOrEqual(answered_date,2023-01-02)" in p
    assert "BroadcastHashJoin" in p


def test_joint_plan_stays_in_the_jvm(spark, small_tables):
    p = plan_text(joint.joint_table_daily(spark, small_tables))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in p
    assert "CartesianProduct" not in p
