"""The command line runs jobs for a chosen period, rules and query."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from switchboard.__main__ import main
from switchboard.plans.rules import read_rules

from .helpers import write_tables

D = dt.date


def test_joint_table_for_a_period_rules_and_a_query(spark, scratch):
    phone = [(D(2024, 2, d), "1", line, False, True, True, 1) for d in (1, 2, 3) for line in ("L", "M")]
    tables = write_tables(spark, f"{scratch}/in", offices=[("x", "Oak", "1", "")], phone_daily=phone)
    spark.read.parquet(f"{tables}/phone_daily.parquet").createOrReplaceTempView("cli_phone")
    with open(f"{scratch}/q.sql", "w") as f:
        f.write("SELECT * FROM cli_phone WHERE answered_member = :line")
    with open(f"{scratch}/rules.json", "w") as f:
        json.dump({"default_group": "Nowhere", "specialist_lines": []}, f)
    main(["joint-table", tables, f"{scratch}/out", "--headline", "--start", "2024-02-02", "--end", "2024-02-03", "--rules", f"{scratch}/rules.json",
          "--query", f"phone_daily={scratch}/q.sql", "--param", "line=M"])
    got = spark.read.csv(f"{scratch}/out", header=True).collect()
    assert [(r.answered_date, r.line_group, r.no_of_inbound_calls) for r in got] == [("2024-02-02", "Nowhere", "1"), ("2024-02-03", "Nowhere", "1")]


def test_rules_from_json():
    assert read_rules('{"first_day": "2024-01-05", "specialist_lines": ["A"]}').first_day == D(2024, 1, 5)
    with pytest.raises(TypeError):
        read_rules('{"frist_day": "2024-01-05"}')
