"""Matching rules on small hand-made tables: substring, alternatives, shared lines, routing, groups."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.plans import chat, email, groups, joint, offices, phone
from switchboard.plans.rules import DEFAULT_RULES
from switchboard.sources.tables import SCHEMAS

from .helpers import rows, write_tables

# Office names, numbers, tasks and calls below are made up for the tests.
D = dt.date
DAY = D(2024, 1, 10)


def office(lca, number, group="G"):
    return (group, lca, number, "None")


def chat_row(day, lca, chats):
    return (day, lca, chats, 0, 0, 0, 0, 0, 0, 0)


def call(number, calls, member="Line", out=False, within=True, long_call=True, day=DAY):
    return (day, number, member, out, within, long_call, calls)


def test_chat_stems_nest_and_double_count(spark):
    o = spark.createDataFrame([office("Oak", "1"), office("Oakham", "2"), office("Oak (North)", "3")], SCHEMAS["offices"])
    c = spark.createDataFrame([chat_row(DAY, "Oak", 2), chat_row(DAY, "Oakham", 3), chat_row(DAY, None, 9)],
                              SCHEMAS["chat_daily"])
    got = rows(chat.chat_sums(o, c), "lca", "chats")
    assert got == [("Oak", 5), ("Oak (North)", 5), ("Oakham", 3)]


def test_empty_stem_matches_every_name(spark):
    o = spark.createDataFrame([office("(Regional)", "1")], SCHEMAS["offices"])
    c = spark.createDataFrame([chat_row(DAY, "A", 1), chat_row(DAY, "B", 2), chat_row(DAY, None, 4)], SCHEMAS["chat_daily"])
    assert rows(chat.chat_sums(o, c), "chats") == [(3,)]


def test_number_alternatives_count_once(spark):
    o = spark.createDataFrame([office("Alt", "01/0001|01/0002|01/0001")], SCHEMAS["offices"])
    p = spark.createDataFrame([call("01/0001", 2), call("01/0002", 3), call("01/0002-1", 7), call(" 01/0001", 11)],
                              SCHEMAS["phone_daily"])
    got = phone.phone_buckets(o, p, DEFAULT_RULES, D(2024, 1, 1)).first()
    assert got["no_of_inbound_within_office_hours_long_duration_calls"] == 5


def test_shared_line_replaces_number(spark):
    rules = dataclasses.replace(DEFAULT_RULES, shared_line_codes={"01/0003": "ALIAS"})
    o = spark.createDataFrame([office("Shared", "01/0003")], SCHEMAS["offices"])
    p = spark.createDataFrame([call("01/0003", 4), call("ALIAS", 6)], SCHEMAS["phone_daily"])
    got = phone.phone_buckets(o, p, rules, D(2024, 1, 1)).first()
    assert (got["member_number"], got["no_of_inbound_within_office_hours_long_duration_calls"]) == ("01/0003", 6)


def test_phone_nulls_and_exclusions(spark):
    o = spark.createDataFrame([office("A", "01/0001")], SCHEMAS["offices"])
    p = spark.createDataFrame([
        call("01/0001", 1, member=None),                      # null line: kept
        call("01/0001", 100, member="Private Tenancy Line"),  # specialist line: dropped
        call("01/0001", 10, within=None),                     # null flag: matched, in no bucket
        call(None, 1000),                                     # null number: matches nobody
        call("01/0001", 5, out=True, within=False, long_call=False),
        call("01/0001", 7, day=D(2022, 12, 31)),              # before the reporting start
    ], SCHEMAS["phone_daily"])
    r = phone.phone_buckets(o, p, DEFAULT_RULES).collect()
    assert len(r) == 1
    r = r[0].asDict()
    assert r["no_of_inbound_within_office_hours_long_duration_calls"] == 1
    assert r["no_of_outbound_outside_office_hours_short_duration_calls"] == 5
    assert sum(v for k, v in r.items() if k.startswith("no_of_")) == 6


def test_email_routing_by_team_name_and_parent_number(spark, scratch):
    rules = dataclasses.replace(DEFAULT_RULES, email_team_names={"01/0004-1": "Remote"})
    t0 = dt.datetime(2024, 1, 8, 9)
    t1 = dt.datetime(2024, 1, 9, 9)
    folder = write_tables(
        spark, scratch,
        offices=[office("Parent", "01/0004"), office("Remote arm", "01/0004-1"), office("Unmapped arm", "01/0004-2")],
        task_lists=[(1, "National email task list")],
        users=[(10, 100)],
        locations=[(100, "Remote Team", 200, None), (200, "Parent office", 200, "01/0004")],
        tasks=[(1, 1, 10, t0, t1, "completed"), (2, 1, 10, t0, t1, "completed"), (3, 1, 10, t0, t1, "Completed")],
    )
    from switchboard.sources.tables import Tables
    t = Tables(spark, folder)
    got = rows(email.email_sums(t.offices, email.email_daily(t, rules), t.locations, rules), "member_number", "no_of_emails")
    assert got == [("01/0004", 2), ("01/0004-1", 2)]


def test_email_rows_without_assignee_or_with_placeholder(spark, scratch):
    t0, t1 = dt.datetime(2024, 1, 8, 9), dt.datetime(2024, 1, 12, 9)
    folder = write_tables(
        spark, scratch,
        task_lists=[(1, "National email task list")],
        users=[(10, 100)],
        locations=[(100, "Team", 200, None), (200, "Main", 200, "0")],
        tasks=[(1, 1, None, t0, t1, "completed"), (2, 1, 10, t0, t1, "completed")],
    )
    daily = email.email_sla_daily(spark, folder)
    assert rows(daily, "name", "member_number", "number_of_emails") == [(None, None, 1), ("Team", "0", 1)]
    assert email.email_sla_extract(spark, folder).count() == 0
    reasons = rows(email.email_unrouted_tasks(spark, folder), "id", "reason")
    assert reasons == [(1, "no_assignee"), (2, "placeholder")]


def hist(number, name, group, start, end):
    return (number, name, group, start, end)


def test_group_lookup_priorities(spark):
    o = spark.createDataFrame([office("ByNumber", "01/0001"), office("ByName", "01/0002"), office("NullGroup", "01/0003"),
                               office("Override", "70/0122"), office("Nothing", "01/0005")], SCHEMAS["offices"])
    h = spark.createDataFrame([
        hist("01/0001", "ByNumber", "Number group", D(2024, 1, 10), D(2024, 1, 10)),
        hist("01/0001", "ByNumber", "Later", D(2024, 1, 10), D(2024, 1, 20)),
        hist(None, "ByNumber", "Name group", D(2024, 1, 1), D(2024, 1, 31)),
        hist("99/9999", "ByName", "Name group", D(2024, 1, 1), D(2024, 1, 31)),
        hist("01/0003", "NullGroup", None, D(2024, 1, 1), D(2024, 1, 31)),
        hist("01/0005", "Nothing", "Open ended", D(2024, 1, 1), None),
    ], SCHEMAS["office_history"])
    g = groups.group_on_day(spark, o, h, DEFAULT_RULES, D(2024, 1, 10), D(2024, 1, 11))
    got = {(r["lca"], r["day"]): r["line_group"] for r in g.collect()}
    assert got[("ByNumber", D(2024, 1, 10))] == "Number group"   # number beats name; first by start, end
    assert got[("ByNumber", D(2024, 1, 11))] == "Later"
    assert got[("ByName", D(2024, 1, 10))] == "Name group"
    assert got[("NullGroup", D(2024, 1, 10))] is None             # matched row with a null group
    assert got[("Override", D(2024, 1, 10))] == "Riverside"
    assert got[("Nothing", D(2024, 1, 10))] == "Not in network"   # a null end never matches


def test_sheet_cut_and_reconciliation(spark, scratch):
    folder = write_tables(
        spark, scratch,
        contact_sheet=[(1, "A"), (2, "B,"), (3, "C"), (4, "Consortia"), (5, "D"), (6, "Consortia")],
        offices=[office("A", "1"), office("A", "2"), office("Z", "3")],
        call_origins=[("B", "main"), ("B", "wales"), (None, "main"), ("A", "main")],
    )
    assert rows(offices.contact_sheet_offices(spark, folder)) == [(1, "A"), (2, "B")]
    got = rows(offices.office_name_reconciliation(spark, folder), "list", "name")
    assert sorted(got, key=str) == sorted([("offices_not_in_sheet", "Z"), ("sheet_not_in_offices", "B"),
                                           ("origins_not_in_offices", "B"), ("origins_not_in_offices", None)], key=str)


def test_missing_marker_fails(spark, scratch):
    folder = write_tables(spark, scratch, contact_sheet=[(1, "A"), (2, "B")])
    with pytest.raises(Exception):
        offices.contact_sheet_offices(spark, folder).collect()


def test_quiet_member_gets_zero_rows_every_day(spark, scratch):
    rules = dataclasses.replace(DEFAULT_RULES, first_day=D(2024, 1, 1), last_day=D(2024, 1, 3))
    folder = write_tables(spark, scratch, offices=[office("Quiet", "01/0009"), office("Quiet", "01/0009")])
    from switchboard.sources.tables import Tables
    got = joint.joint_rows(spark, Tables(spark, folder), rules).collect()
    assert len(got) == 6  # repeated offices row repeats its rows
    assert all(v == 0 for r in got for k, v in r.asDict().items() if k.startswith(("no_of", "resp", "chat_")))
    assert {r["line_group"] for r in got} == {"Not in network"}


def test_rows_are_key_unique_per_channel(spark, small_tables):
    from switchboard.sources.tables import Tables
    t = Tables(spark, small_tables)
    for df, keys in [(phone.phone_buckets(t.offices, t.phone_daily), ["answered_date", "lca", "member_number"]),
                     (chat.chat_sums(t.offices, t.chat_daily), ["chat_date", "lca", "member_number"])]:
        assert df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0
