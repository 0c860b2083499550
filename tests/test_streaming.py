"""Streaming jobs on hand-made arrivals: restarts, late copies and keyed updates."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from switchboard.plans.chat_export import INGEST_COLUMNS, clean_exports
from switchboard.plans.compare import normalise
from switchboard.sources.tables import CHAT_EXPORT, SCHEMAS
from switchboard.streaming.export_ingest import start_export_ingest
from switchboard.streaming.hourly_starts import read_hourly, start_hourly_starts
from switchboard.streaming import hourly_starts, phone_buckets
from switchboard.streaming.phone_buckets import read_phone_buckets, start_phone_buckets


def export_row(source_file, row_no, engagement, start, skill="General advice"):
    """A made-up export row for the tests."""
    row = {f.name: None for f in CHAT_EXPORT.fields}
    row.update(source_file=source_file, row_no=row_no, engagement_id=engagement, start_utc=start, skill=skill, answers=[])
    return row


def land(spark, rows, schema, landing, name):
    """Write one arrival unit as a single Parquet file into the landing folder."""
    tmp = os.path.join(os.path.dirname(landing), "stage-" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(landing, name + ".parquet"))


def test_ingest_restart_gives_each_row_once(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    a = [export_row("f1", 1, "1", "2024-01-01 10:00:00"), export_row("f1", 2, "2", "NA")]
    b = [export_row("f2", 1, "1", "2024-01-01 10:00:00")]  # a repeat in the next file is kept
    land(spark, a, CHAT_EXPORT, landing, "f1")
    start_export_ingest(spark, landing, sink, ckpt).awaitTermination()
    land(spark, b, CHAT_EXPORT, landing, "f2")
    start_export_ingest(spark, landing, sink, ckpt).awaitTermination()
    start_export_ingest(spark, landing, sink, ckpt).awaitTermination()
    got = normalise(spark.read.parquet(sink).select(*INGEST_COLUMNS).collect())
    want = normalise(clean_exports(spark.createDataFrame(a + b, CHAT_EXPORT)).select(*INGEST_COLUMNS).collect())
    assert got == want and sum(got.values()) == 3


def test_hourly_counts_move_with_later_copies(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    land(spark, [export_row("2024-02", 1, "e1", "2024-01-31 23:10:00"), export_row("2024-02", 2, "e2", "2024-01-31 23:20:00"),
                 export_row("2024-02", 3, None, "2024-01-31 23:20:00"), export_row("2024-02", 4, "e3", "bad")],
         CHAT_EXPORT, landing, "u1")
    start_hourly_starts(spark, landing, sink, ckpt).awaitTermination()
    H = dt.datetime
    assert sorted(tuple(r) for r in read_hourly(spark, sink).collect()) == [("General advice", H(2024, 1, 31, 23), 2)]
    # A later file corrects e1's start; an older file's copy of e2 must not win.
    land(spark, [export_row("2024-03", 7, "e1", "2024-02-01 00:05:00", skill="Debt")], CHAT_EXPORT, landing, "u2")
    land(spark, [export_row("2024-01", 9, "e2", "2024-01-05 09:00:00")], CHAT_EXPORT, landing, "u3")
    start_hourly_starts(spark, landing, sink, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in read_hourly(spark, sink).collect())
    assert got == [("Debt", H(2024, 2, 1, 0), 1), ("General advice", H(2024, 1, 31, 23), 1)]


def test_hourly_counts_over_many_batches_and_a_crash(spark, scratch, monkeypatch):
    """Copies of made-up engagements arrive in any order, one file a batch; one batch is lost after writing."""
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    monkeypatch.setattr(hourly_starts, "WHOLE", 2)
    best = {}
    for unit, month in enumerate([3, 1, 5, 2, 4]):
        copies = [(f"2024-0{month}", n, f"e{n}", f"2024-01-0{1 + (n * month) % 3} 10:00:00", None if (n + month) % 4 == 0 else "Debt")
                  for n in range(9) if n % 5 != month % 5]
        best = {c[2]: max(c, best.get(c[2], c), key=lambda x: x[0]) for c in copies} | {e: c for e, c in best.items() if e not in {x[2] for x in copies}}
        land(spark, [export_row(*c) for c in copies], CHAT_EXPORT, landing, f"u{unit}")
        if unit == 3:
            fold = hourly_starts._fold

            def crashing(sink):
                def write(rows, batch_id):
                    fold(sink)(rows, batch_id)
                    raise RuntimeError("lost after writing")
                return write

            with monkeypatch.context() as patch:
                patch.setattr(hourly_starts, "_fold", crashing)
                with pytest.raises(Exception, match="lost after writing"):
                    start_hourly_starts(spark, landing, sink, ckpt).awaitTermination()
        query = start_hourly_starts(spark, landing, sink, ckpt)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]  # copies are kept in files, not in memory
        want = Counter((c[4], dt.datetime.fromisoformat(c[3])) for c in best.values())
        assert {(r["skill"], r["hour"]): r["chats"] for r in read_hourly(spark, sink).collect()} == want


def test_a_folder_of_files_arrives_as_one_unit(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    day = dt.date(2024, 3, 1)
    for name in ("a", "b"):
        land(spark, [(day, "01/0001", "Line", False, True, True, 3)], SCHEMAS["phone_daily"], os.path.join(landing, "unit"), name)
    start_phone_buckets(spark, landing, sink, ckpt).awaitTermination()
    assert [r["rows"] for r in read_phone_buckets(spark, sink).collect()] == [2]


def test_phone_totals_update_existing_keys(spark, scratch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    d = dt.date(2024, 3, 1)
    r1 = [(d, "01/0001", "Line", False, True, True, 3), (d, None, "Line", False, True, True, 2),
          (d, "01/0001", "Private Tenancy Line", False, True, True, 50)]
    r2 = [(d, "01/0001", "Line", False, True, True, 3), (dt.date(2023, 1, 5), "01/0001", None, True, False, False, 4)]
    land(spark, r1, SCHEMAS["phone_daily"], landing, "p1")
    start_phone_buckets(spark, landing, sink, ckpt).awaitTermination()
    land(spark, r2, SCHEMAS["phone_daily"], landing, "p2")
    start_phone_buckets(spark, landing, sink, ckpt).awaitTermination()
    start_phone_buckets(spark, landing, sink, ckpt).awaitTermination()
    got = {(r["answered_date"], r["member_number"]): (r["rows"], r["no_of_inbound_within_office_hours_long_duration_calls"],
                                                      r["no_of_outbound_outside_office_hours_short_duration_calls"])
           for r in read_phone_buckets(spark, sink).collect()}
    assert got == {(d, "01/0001"): (2, 6, 0), (d, None): (1, 2, 0), (dt.date(2023, 1, 5), "01/0001"): (1, 0, 4)}


def test_phone_totals_survive_a_crash_after_writing(spark, scratch, monkeypatch):
    landing, sink, ckpt = (os.path.join(scratch, p) for p in ("landing", "sink", "ckpt"))
    d = dt.date(2024, 3, 1)
    land(spark, [(d, "01/0001", "Line", False, True, True, 3), (d, "01/0002", "Line", False, True, True, 1)], SCHEMAS["phone_daily"], landing, "p1")
    start_phone_buckets(spark, landing, sink, ckpt).awaitTermination()
    land(spark, [(d, "01/0001", "Line", False, True, True, 4)], SCHEMAS["phone_daily"], landing, "p2")
    append = phone_buckets._append

    def crashing(sink):
        def write(updates, batch_id):
            append(sink)(updates, batch_id)
            raise RuntimeError("lost after writing")
        return write

    monkeypatch.setattr(phone_buckets, "_append", crashing)
    with pytest.raises(Exception, match="lost after writing"):
        start_phone_buckets(spark, landing, sink, ckpt).awaitTermination()
    monkeypatch.undo()
    start_phone_buckets(spark, landing, sink, ckpt).awaitTermination()
    assert {(r["member_number"], r["rows"]) for r in read_phone_buckets(spark, sink).collect()} == {("01/0001", 2), ("01/0002", 1)}
