"""Transcript search, visitor summaries and live sessions against plain Python over the same chats."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter

from switchboard.plans.chat_analytics import active_visitors_28_day, visitor_chat_sessions
from switchboard.plans.chat_search import chat_transcript_search
from switchboard.plans.transcripts import chat_transcript_messages
from switchboard.sources.tables import CHAT_EXPORT, read_table
from switchboard.streaming.visitor_sessions import read_late_chats, read_visitor_sessions, start_visitor_sessions

from .helpers import rows


def test_search_equals_scoring_every_chat(spark, small_tables, scratch):
    searches = ["eviction by my landlord", "refund", "REFUND landlord Landlord", "", "zzz"]
    chats, ids = {}, {}
    for r in chat_transcript_messages(spark, small_tables).collect():
        key = r.source_file, r.row_no
        chats.setdefault(key, Counter()).update(re.findall(r"[^\W\d_]+", r.text.lower()))
        ids[key] = r.engagement_id
    mean = sum(c.total() for c in chats.values()) / len(chats)
    want = []
    for search in searches:
        scores = Counter()
        for word in set(re.findall(r"[^\W\d_]+", search.lower())):
            n = sum(word in c for c in chats.values())
            for key, c in chats.items():
                if c[word]:
                    scores[key] += math.log(1 + (len(chats) - n + 0.5) / (n + 0.5)) * 2.2 * c[word] / (c[word] + 0.3 + 0.9 * c.total() / mean)
        best = sorted((-round(s, 6), *key) for key, s in scores.items())[:20]
        want += [(search, i, f, n, ids[f, n], -s) for i, (s, f, n) in enumerate(best, 1)]
    got = chat_transcript_search(spark, small_tables, searches, f"{scratch}/index").collect()
    key = lambda r: (r[0], r[1])
    assert [tuple(r) for r in sorted(got, key=key)] == sorted(want, key=key) and want


def test_visitors_of_any_28_days(spark, tables_01, scratch):
    days = {}
    for r in read_table(spark, tables_01, "chat_export").where("visitor_id IS NOT NULL").select("skill", "visitor_id", "start_utc").collect():
        if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", r.start_utc or ""):
            days.setdefault((r.skill, dt.date.fromisoformat(r.start_utc[:10])), set()).add(r.visitor_id)
    want = {}
    for (skill, day), visitors in days.items():
        for k in range(28):
            if dt.date(2023, 1, 28) <= day + dt.timedelta(days=k) <= dt.date(2024, 12, 31):
                want.setdefault((skill, day + dt.timedelta(days=k)), set()).update(visitors)
    got = {(r.skill, r.day): r.visitors for r in active_visitors_28_day(spark, tables_01, f"{scratch}/sketches").collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in want.items())


def test_live_sessions_and_late_chats(spark, scratch):
    """Made-up chats: file b repeats one, extends a session of file a, and brings one chat that is a second too late."""
    def chat(file, row, engagement, visitor, start):
        return {f: None for f in CHAT_EXPORT.fieldNames()} | {"source_file": file, "row_no": row, "engagement_id": engagement, "visitor_id": visitor,
                                                              "start_utc": start, "skill": "Debt", "answers": []}

    a = [chat("a", 1, "1", "v", "2024-03-10 10:00:00"), chat("a", 2, "2", "w", "2024-01-01 00:00:00"), chat("a", 3, None, "v", "2024-03-10 10:30:01")]
    b = [chat("b", 1, "1", "v", "2024-03-10 12:00:00"), chat("b", 2, "3", "v", "2024-03-10 10:15:00"), chat("b", 3, "4", "w", "2024-03-03 10:30:00"),
         chat("b", 4, "5", "w", "2024-03-03 10:30:01"), chat("b", 5, "6", None, "2024-03-20 00:00:00"), chat("b", 6, "7", "w", None)]
    landing, sink, ckpt = (f"{scratch}/{x}" for x in ("landing", "sink", "ckpt"))
    for part in (a, b):
        spark.createDataFrame(part, CHAT_EXPORT).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # a restart without new files changes nothing
            start_visitor_sessions(spark, landing, sink, ckpt).awaitTermination()
    at = lambda text: dt.datetime.fromisoformat(text)
    assert rows(read_visitor_sessions(spark, sink)) == [
        ("v", at("2024-03-10 10:00:00"), at("2024-03-10 10:30:01"), 3, 1), ("w", at("2024-01-01 00:00:00"), at("2024-01-01 00:00:00"), 1, 1),
        ("w", at("2024-03-03 10:30:01"), at("2024-03-03 10:30:01"), 1, 1)]
    assert [r.engagement_id for r in read_late_chats(spark, sink).collect()] == ["4"]


def test_sessions_of_stored_chats_by_hand(spark, scratch):
    from .helpers import write_tables
    row = lambda n, visitor, start: (("f", n, start, visitor, *[None] * 28, None, []))
    tables = write_tables(spark, scratch, chat_export=[row(1, "v", "2024-01-31 23:50:00"), row(2, "v", "2024-02-01 00:20:00"), row(3, "v", "2024-02-01 00:50:01"), row(4, None, "2024-02-01 00:50:01")])
    at = lambda text: dt.datetime.fromisoformat(text)
    assert rows(visitor_chat_sessions(spark, tables)) == [("v", at("2024-01-31 23:50:00"), at("2024-02-01 00:20:00"), 2, 0), ("v", at("2024-02-01 00:50:01"), at("2024-02-01 00:50:01"), 1, 0)]
