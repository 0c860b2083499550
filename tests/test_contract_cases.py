"""Small made-up rows with hand-worked results: strict times, long cells, line ends in numbers, broken intervals."""

from __future__ import annotations

import datetime as dt

import pytest

from switchboard.functions.dates import clock_seconds, parse_timestamp, try_parse_timestamp
from switchboard.plans.calls import phone_view_from_call_records
from switchboard.plans.chat_analytics import length_or_null
from switchboard.plans.groups import office_history_overlaps
from switchboard.plans.offices import office_dimension_dump
from switchboard.plans.phone import phone_headline_by_office
from switchboard.sources.exports import read_exports
from switchboard.sources.tables import CHAT_EXPORT, Tables, table_path
from switchboard.streaming.hourly_starts import hour_starts

from .helpers import rows, write_tables

D = dt.date


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_times_ignore_the_session_zone_and_bad_ones_fail(spark, ansi):
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        frame = spark.createDataFrame([("2024-03-31 01:30:00",), ("2024-03-31 01:30",), (None,)], "t string")
        assert [r[0] for r in frame.select(try_parse_timestamp("t")).collect()] == [dt.datetime(2024, 3, 31, 1, 30), None, None]
        assert frame.where("t IS NULL OR t LIKE '%:00'").select(parse_timestamp("t")).count() == 2
        with pytest.raises(Exception, match="cannot parse"):
            frame.select(parse_timestamp("t")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_transcript_of_a_million_characters(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as f:
        f.write("\n" * 8 + 'Transcript,Start Time (UTC)\n"' + "x" * 1_000_000 + '",t\n')
    assert [len(r["transcript"] or "") for r in read_exports(spark, scratch).collect()] == [1_000_000]


def test_export_file_cut_into_many_blocks(spark, scratch):
    """Blocks that start inside of quotation marks, blank lines in and between records, and a name with a space."""
    cells = [f'note {i}, "quoted"\n\n' + "line\r\n" * (i % 7) + "end" for i in range(300)]
    with open(f"{scratch}/a b.csv", "w", newline="") as f:
        f.write('one " mark\n' + "\n" * 7 + "Transcript,Engagement ID\r\n")
        f.write("\r\n".join('"' + c.replace('"', '""') + f'",{i}' + "\r\n" * (i % 5 == 0) for i, c in enumerate(cells)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "400")
    try:
        got = read_exports(spark, scratch).orderBy("row_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r.source_file, r.row_no, r.engagement_id, r.transcript) for r in got] == [("a b.csv", i + 1, str(i), c) for i, c in enumerate(cells)]


def test_length_with_a_line_break_is_no_number(spark):
    frame = spark.createDataFrame([("12",), ("12\n",), ("",)], "length_seconds string")
    assert [r[0] for r in frame.select(length_or_null()).collect()] == [12, None, None]


def test_interval_that_ends_before_it_starts_overlaps_nothing(spark, scratch):
    history = [("1", "Oak", "A", D(2024, 1, 1), D(2024, 1, 31)), ("1", "Oak", "B", D(2024, 1, 20), D(2024, 1, 10)),
               ("1", "Oak", "C", D(2024, 1, 31), D(2024, 2, 9))]
    got = rows(office_history_overlaps(spark, write_tables(spark, scratch, office_history=history)), "first_group", "second_group", "overlap_days")
    assert got == [("A", "C", 1)]


@pytest.mark.parametrize("zone", ["UTC", "Europe/London"])
def test_clock_times_ignore_the_session_zone(spark, zone):
    """01:30 on the last Sunday of March does not exist in London, and 1970 was an hour ahead of UTC there."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = {f: None for f in CHAT_EXPORT.fieldNames()} | {"source_file": "a", "row_no": 1, "engagement_id": "1", "start_utc": "2024-03-31 01:30:05", "answers": []}
        got = hour_starts(spark.createDataFrame([row], CHAT_EXPORT)).first().hour
        assert got == (dt.datetime(2024, 3, 31, 1) - dt.datetime(1970, 1, 1)).total_seconds()
        frame = spark.sql("SELECT TIMESTAMP_NTZ'2040-07-01 00:00:01' AS t")
        assert frame.select(clock_seconds("t")).first()[0] == (dt.datetime(2040, 7, 1, 0, 0, 1) - dt.datetime(1970, 1, 1)).total_seconds()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_dumped_empty_text_stays_empty(spark, scratch):
    tables = write_tables(spark, f"{scratch}/in", offices=[("", " Oak ", "1", None)])
    assert rows(office_dimension_dump(spark, tables, f"{scratch}/out")) == [("", " Oak ", "1", "NULL")]


def test_office_report_on_the_view_built_from_calls(spark, scratch):
    """Two copies of one call and one call of a specialist line, which the report leaves out."""
    at = dt.datetime(2024, 3, 4, 9)
    calls = [(1, at, 40, "Inbound", "L", "1"), (1, at, 40, "Inbound", "L", "1"), (2, at, 40, "inbound", "Private Tenancy Line", "1")]
    tables = write_tables(spark, f"{scratch}/in", offices=[("x", "Oak", "1", "")], phone_calls=calls)
    view = phone_view_from_call_records(spark, tables, f"{scratch}/views")
    assert view.count() == 2
    Tables(spark, tables).offices.write.parquet(table_path(f"{scratch}/views", "offices"))
    got = rows(phone_headline_by_office(spark, f"{scratch}/views"))
    assert got == [(D(2024, 3, 4), "Oak", "1", 1, 0)]
