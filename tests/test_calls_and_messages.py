"""Messages, words on the rise, call forecasts and joint tables of a chosen period, on rows with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from switchboard.plans import calls, joint
from switchboard.plans.chat_export import latest_copies
from switchboard.plans.rules import Rules
from switchboard.plans.transcripts import emerging_words, transcript_messages
from switchboard.sources.tables import Tables, WarehouseTables

from .helpers import rows

CHAT = "source_file string, row_no long, engagement_id string, agent_name string, transcript string"


def test_transcripts_split_into_messages(spark):
    # Chat turns made up for the test.
    text = "joined\r\n23:59:50 Ann: hello\r\nstill: me\n00:00:05 Bo B: yes: no\n25:00:00 Ann: not a time\n00:00:06 Ann: \n"
    chats = spark.createDataFrame([("f", 1, "e", "Ann", text), ("f", 2, None, None, "\n"), ("f", 3, None, None, None)], CHAT)
    got = rows(transcript_messages(chats), "row_no", "message_no", "sent_time", "speaker", "by_agent", "text", "wait_s")
    assert got == [
        (1, 1, None, None, False, "joined", None),
        (1, 2, "23:59:50", "Ann", True, "hello\nstill: me", None),
        (1, 3, "00:00:05", "Bo B", False, "yes: no\n25:00:00 Ann: not a time", 15),
        (1, 4, "00:00:06", "Ann", True, "", 1),
        (2, 1, None, None, False, "", None),
    ]


def test_words_that_rise_by_equal_shares_are_ranked_by_name(spark):
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    said = [("f", 1, jan, "Rent rent"), ("f", 2, jan, "heating"), ("f", 3, mar, "Été b2a"), ("f", 3, mar, "rent"), ("f", 4, mar, "42")]
    got = emerging_words(spark.createDataFrame(said, "source_file string, row_no long, month date, text string"))
    assert rows(got) == [(mar, 1, "a", 1, 0.5, 0.0), (mar, 2, "b", 1, 0.5, 0.0), (mar, 3, "été", 1, 0.5, 0.0)]


def test_forecast_beats_a_flat_one_and_ignores_later_calls(spark, tables_01):
    records = Tables(spark, tables_01).phone_calls
    errors = calls.forecast_errors(records).first()
    assert errors.day_error <= 0.9 * errors.flat_day_error
    assert errors.number_error <= 0.5 * errors.flat_number_error
    forecast = calls.forecast_calls(records)
    assert forecast.where("forecast IS NULL OR forecast < 0").isEmpty()
    assert rows(forecast) == rows(calls.forecast_calls(records.where(F.col("started_at") < F.lit(calls.FORECAST_FROM))))


def test_repeated_rows_without_an_engagement_count_once(spark):
    once = spark.createDataFrame([("f", 1, None), ("f", 2, None), ("f", 3, "e"), ("g", 1, "e")], "source_file string, row_no long, engagement_id string")
    want = [(None, "f", 1), (None, "f", 2), ("e", "g", 1)]
    assert rows(latest_copies(once)) == want == rows(latest_copies(once.union(once)))


def test_joint_table_from_the_catalog_equals_the_one_from_files(spark, small_tables, scratch):
    files = Tables(spark, small_tables)
    joint.joint_table_period_run(spark, small_tables)  # makes the catalog's names known
    month = (dt.date(2024, 5, 1), dt.date(2024, 5, 31))
    joint.run_joint_table(spark, WarehouseTables(spark, "joint_period_"), scratch + "/out", start=month[0], end=month[1])
    written = spark.read.option("header", True).csv(scratch + "/out")
    want = joint.joint_rows(spark, files, Rules()).where(F.col("answered_date").between(*map(F.lit, month)))
    assert written.count() == want.count() > 0
    total = F.sum("no_of_chats").cast("long"), F.sum("no_of_emails").cast("long")
    assert written.agg(*total).first() == want.agg(*total).first()


def test_period_run_takes_the_callers_rules(spark, small_tables):
    got = joint.joint_table_period_run(spark, small_tables)
    assert got.agg(F.min("answered_date"), F.max("answered_date")).first() == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert got.where("line_group = 'Not in network'").isEmpty()
