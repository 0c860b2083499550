"""Raw export files round-trip into export rows; drifting headers, preambles and CSV quirks are kept."""

from __future__ import annotations

import csv
import io
import os

from switchboard.plans.chat_export import clean_exports
from switchboard.sources.exports import SESSION_HEADERS, TRANSCRIPT_HEADER, dedupe_headers, read_exports
from switchboard.sources.tables import EXPORT_SESSION_COLUMNS, read_table

PREAMBLE = "Report: chats\nGenerated: today\n\nFilter: all\nA\nB\nC\nD\n"  # made-up preamble for the test


def write_export(path: str, header: list[str], rows: list[list]) -> None:
    buf = io.StringIO(newline="")
    w = csv.writer(buf, lineterminator="\r\n")
    w.writerow(header)
    w.writerows(rows)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(PREAMBLE + buf.getvalue())


def test_dedupe_headers():
    assert dedupe_headers(["Q", "Q", "R", "Q"]) == ["Q", "Q.1", "R", "Q.2"]


def test_files_round_trip_from_table(spark, small_tables, scratch):
    """Rebuild each export file from the table's rows, read the files back, and get the same rows."""
    table = read_table(spark, small_tables, "chat_export")
    src = table.collect()
    by_file: dict[str, list] = {}
    for r in src:
        by_file.setdefault(r["source_file"], []).append(r)
    for name, rs in by_file.items():
        questions = [a["question"] for a in rs[0]["answers"]]
        header = SESSION_HEADERS + [TRANSCRIPT_HEADER] + questions
        body = []
        for r in sorted(rs, key=lambda r: r["row_no"]):
            assert [a["question"] for a in r["answers"]] == questions
            body.append([r[c] if r[c] is not None else "" for c in EXPORT_SESSION_COLUMNS]
                        + [r["transcript"] or ""] + [a["answer"] if a["answer"] is not None else "" for a in r["answers"]])
        write_export(os.path.join(scratch, name), header, body)
    back = read_exports(spark, scratch)
    assert back.count() == len(src)

    # Empty cells read back as '' where the table had null; both clean to null, so compare cleaned rows.
    def cleaned(df):
        return sorted(tuple(r) for r in clean_exports(df).drop("pk_id").collect())

    assert cleaned(back) == cleaned(table)


def test_preamble_blank_lines_duplicates_and_crlf(spark, scratch):
    # The chat lines, answers and postcodes here are made up for the test.
    header = ["Start (UTC)", "Engagement ID", "Transcript", "Pre-Chat Survey - S - Q", "Pre-Chat Survey - S - Q",
              "Pre-Chat Survey - S - \r\nPostcode"]
    write_export(os.path.join(scratch, "e1.csv"), header,
                 [["2024-01-01 10:00:00", "1", "line one\r\nline two", "debt", "rent", "wd23"]])
    r = read_exports(spark, scratch).first()
    assert r["row_no"] == 1 and r["engagement_id"] == "1"
    assert r["transcript"] == "line one\r\nline two"
    assert [a["question"] for a in r["answers"]] == ["Pre-Chat Survey - S - Q", "Pre-Chat Survey - S - Q.1",
                                                     "Pre-Chat Survey - S - \r\nPostcode"]


def test_missing_header_gives_null_answer(spark, scratch):
    write_export(os.path.join(scratch, "a.csv"), ["Start (UTC)", "Engagement ID", "Pre-Chat Survey - Web pre-chat - Your name"],
                 [["2024-01-01 10:00:00", "1", "Ann"]])
    write_export(os.path.join(scratch, "b.csv"), ["Start (UTC)", "Engagement ID"], [["2024-01-02 10:00:00", "1"]])
    got = sorted((r["source_file"], r["survey_name"]) for r in clean_exports(read_exports(spark, scratch)).collect())
    assert got == [("a.csv", "Ann"), ("b.csv", "")]


def test_cleaning_rules(spark):
    # Made-up answers, including missing-value tokens and an overlong answer.
    from switchboard.sources.tables import CHAT_EXPORT
    topic = "Pre-Chat Survey - Web pre-chat - What is your question about?"
    answers = [{"question": topic, "answer": "debt"}, {"question": topic + ".1", "answer": "rent"},
               {"question": "Pre-Chat Survey - Web pre-chat - Your postcode", "answer": "m1 1ae"},
               {"question": "Pre-Chat Survey - Z - Postcode", "answer": "NA"},
               {"question": "Pre-Chat Survey - A - home POSTCODE", "answer": "b2"},
               {"question": "Pre-Chat Survey - Web pre-chat - Your name", "answer": "nan"},
               {"question": "Exit Survey - After-chat survey - Would recommend", "answer": "x" * 80}]
    row = {f.name: None for f in CHAT_EXPORT.fields}
    row.update(source_file="f", row_no=1, start_utc="2024-01-01 10:00:00", chat_requested_utc="NA", answers=answers)
    df = clean_exports(spark.createDataFrame([row], CHAT_EXPORT))
    r = df.first()
    assert r["survey_advice_topic"] == "rentdebt"
    assert r["survey_postcode"] == "M11A EB2"
    assert r["survey_name"] == ""
    assert r["exit_would_recommend"] == "x" * 49
    assert r["chat_requested_utc"] is None


def test_bad_timestamp_fails_the_ingest(spark):
    from switchboard.sources.tables import CHAT_EXPORT
    row = {f.name: None for f in CHAT_EXPORT.fields}
    row.update(source_file="f", row_no=1, start_utc="01/02/2024 10:00", answers=[])
    df = clean_exports(spark.createDataFrame([row], CHAT_EXPORT))
    try:
        df.collect()
    except Exception as e:
        assert "parse" in str(e).lower() or "CANNOT" in str(e)
    else:
        raise AssertionError("a malformed timestamp must fail the ingest")


def test_ingest_job_writes_sorted_tsv_and_reports(spark, small_tables, scratch):
    from switchboard.plans.chat_export import INGEST_COLUMNS, run_chat_ingest
    from switchboard.sources.delimited import read_delimited
    from pyspark.sql import types as T
    out = os.path.join(scratch, "converted")
    profile = {r["source_file"]: r for r in run_chat_ingest(spark, read_table(spark, small_tables, "chat_export"), out).collect()}
    table = read_table(spark, small_tables, "chat_export")
    assert profile[None]["rows"] == table.count() == sum(r["rows"] for k, r in profile.items() if k is not None)
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in INGEST_COLUMNS])
    back = read_delimited(spark, out, text_schema, sep="\t")
    starts = [r["start_utc"] for r in back.collect()]
    assert len(starts) == table.count()
    known = [s for s in starts if s is not None]
    assert known == sorted(known) and starts[:len(known)] == known  # ascending, nulls last
    assert str(profile[None]["earliest_start"]) == known[0] and str(profile[None]["latest_start"]) == known[-1]


def test_duplicate_engagements_compare_content_with_nulls(spark):
    from switchboard.plans.chat_export import duplicate_engagements
    from switchboard.sources.tables import CHAT_EXPORT

    def row(f, n, eid, skill, answer):
        r = {c.name: None for c in CHAT_EXPORT.fields}
        r.update(source_file=f, row_no=n, engagement_id=eid, skill=skill, answers=[{"question": "Q", "answer": answer}])
        return r

    df = spark.createDataFrame([row("a", 1, "same", None, None), row("b", 4, "same", None, None),
                                row("a", 2, "diff", "x", None), row("b", 5, "diff", "x", "y"),
                                row("a", 3, "single", "x", None)], CHAT_EXPORT)
    got = {r["engagement_id"]: (r["copies"], r["files"], r["same_content"]) for r in duplicate_engagements(df).collect()}
    assert got == {"same": (2, 2, True), "diff": (2, 2, False)}


def test_sheet_reader_keeps_positions_and_skips_preamble(spark, scratch):
    from switchboard.plans.offices import sheet_offices
    from switchboard.sources.delimited import read_sheet
    # A made-up contact sheet: one preamble line, a header, then names in sheet order.
    with open(os.path.join(scratch, "sheet.tsv"), "w", newline="") as f:
        f.write("Contact list\nRD Name\tNotes\nAlder, North \tx\n  Team B\t\nHeading\nConsortia\nLater\n")
    df = read_sheet(spark, scratch, ["RD Name"], sep="\t", skip_lines=1)
    assert [(r["row_no"], r["RD Name"]) for r in df.orderBy("row_no").collect()] == [
        (1, "Alder, North "), (2, "  Team B"), (3, "Heading"), (4, "Consortia"), (5, "Later")]
    sheet = df.withColumnRenamed("RD Name", "rd_name")
    assert [(r["row_no"], r["name"]) for r in sheet_offices(sheet).orderBy("row_no").collect()] == [
        (1, "Alder North"), (2, "Team B")]
