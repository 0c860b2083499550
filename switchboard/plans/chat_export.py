"""Web-chat exports: cleaning drifting survey columns into one chat table, and its companion tables.

Export rows arrive with their session cells as text and their survey answers as a list of
(question, answer) pairs whose headers drift from file to file.  Cleaning is one projection of
built-in expressions over that list, so it runs in whole-stage code generation on every executor.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp, try_parse_timestamp
from ..functions.text import (MISSING_TOKENS, blank_missing, is_answered, merge_text, normalize_postcode,
                              null_if_missing, strip_space, truncate_text)
from ..session import scratch_path
from ..sources.delimited import write_delimited
from ..sources.warehouse import load_table
from ..sources.tables import EXPORT_SESSION_COLUMNS, Tables

SURVEY_PREFIXES = ("Pre-Chat Survey - ", "Exit Survey - ")


@dataclass(frozen=True)
class ExportLayout:
    """Which export survey headers feed which cleaned column, and how long each may be."""

    # The advice topic question; a duplicated copy of it carries this suffix and is merged in first.
    topic_header: str = "Pre-Chat Survey - Web pre-chat - What is your question about?"
    copy_suffix: str = ".1"
    name_header: str = "Pre-Chat Survey - Web pre-chat - Your name"
    # The main postcode question; every other header mentioning the marker (any case) is merged after it.
    postcode_header: str = "Pre-Chat Survey - Web pre-chat - Your postcode"
    postcode_marker: str = "postcode"
    # Exit survey headers, by cleaned column name.
    exit_headers: dict[str, str] = field(default_factory=lambda: {
        "exit_overall_rating": "Exit Survey - After-chat survey - Overall rating",
        "exit_ease_of_use": "Exit Survey - After-chat survey - Ease of use",
        "exit_way_forward": "Exit Survey - After-chat survey - Found a way forward",
        "exit_resolved": "Exit Survey - After-chat survey - Problem resolved",
        "exit_would_recommend": "Exit Survey - After-chat survey - Would recommend",
    })
    # Character caps of the cleaned survey columns.
    caps: dict[str, int] = field(default_factory=lambda: {
        "survey_advice_topic": 354, "survey_name": 99, "survey_postcode": 40,
        "exit_overall_rating": 99, "exit_ease_of_use": 99, "exit_way_forward": 49,
        "exit_resolved": 49, "exit_would_recommend": 49,
    })
    missing_tokens: tuple[str, ...] = tuple(MISSING_TOKENS)


DEFAULT_LAYOUT = ExportLayout()
SURVEY_COLUMNS = ["survey_advice_topic", "survey_name", "survey_postcode", "exit_overall_rating",
                  "exit_ease_of_use", "exit_way_forward", "exit_resolved", "exit_would_recommend"]
INGEST_COLUMNS = ["pk_id"] + EXPORT_SESSION_COLUMNS + SURVEY_COLUMNS
TIME_COLUMNS = ("start_utc", "chat_requested_utc")


def answer_of(header: str, layout: ExportLayout = DEFAULT_LAYOUT) -> Column:
    """The answer a row gives under ``header`` exactly; null when absent or a missing token."""
    hit = F.filter(F.col("answers"), lambda a: a["question"] == F.lit(header))
    return null_if_missing(F.try_element_at(hit, F.lit(1))["answer"], layout.missing_tokens)


def other_postcodes(layout: ExportLayout = DEFAULT_LAYOUT) -> Column:
    """Answers to every other postcode question of the row, in code-point order of header, concatenated."""
    marker = layout.postcode_marker.lower()
    others = F.filter(F.col("answers"), lambda a: F.lower(a["question"]).contains(marker)
                      & (a["question"] != F.lit(layout.postcode_header)))
    texts = F.transform(F.array_sort(others),
                        lambda a: F.coalesce(null_if_missing(a["answer"], layout.missing_tokens), F.lit("")))
    return F.array_join(texts, "")


def session_cells(strict: bool = True, layout: ExportLayout = DEFAULT_LAYOUT) -> list[Column]:
    """The 30 session columns: missing tokens to null, the two times parsed (strictly by default)."""
    out = []
    for c in EXPORT_SESSION_COLUMNS:
        v = null_if_missing(c, layout.missing_tokens)
        if c in TIME_COLUMNS:
            v = parse_timestamp(v) if strict else try_parse_timestamp(v)
        out.append(v.alias(c))
    return out


def survey_values(layout: ExportLayout = DEFAULT_LAYOUT) -> dict[str, Column]:
    """The eight cleaned survey values by column: merge, normalise the postcode, cap, then blank missing."""
    topic = merge_text(answer_of(layout.topic_header + layout.copy_suffix, layout), answer_of(layout.topic_header, layout))
    postcode = normalize_postcode(merge_text(answer_of(layout.postcode_header, layout), other_postcodes(layout)))
    raw = {"survey_advice_topic": topic, "survey_name": answer_of(layout.name_header, layout),
           "survey_postcode": postcode}
    raw.update({k: answer_of(h, layout) for k, h in layout.exit_headers.items()})
    return {c: blank_missing(truncate_text(raw[c], layout.caps[c])) for c in SURVEY_COLUMNS}


def survey_cells(layout: ExportLayout = DEFAULT_LAYOUT) -> list[Column]:
    return [v.alias(c) for c, v in survey_values(layout).items()]


def clean_exports(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT, strict: bool = True) -> DataFrame:
    """Every export row cleaned: source_file, row_no, pk_id, 30 session, transcript, 8 survey columns."""
    return raw.select("source_file", "row_no", F.lit("").alias("pk_id"), *session_cells(strict, layout),
                      null_if_missing("transcript", layout.missing_tokens).alias("transcript"),
                      *survey_cells(layout))


def ingest_rows(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The cleaned 39-column chat table, sorted by start time (nulls last).

    Rows are sorted on the parsed start alone and cleaned after the sort, so the range sampling
    that plans the sort does not run the (heavier) survey cleaning a second time.
    """
    start = parse_timestamp(null_if_missing("start_utc", layout.missing_tokens))
    ordered = raw.withColumn("_start", start).orderBy(F.col("_start").asc_nulls_last())
    return clean_exports(ordered, layout).select(*INGEST_COLUMNS)


def chat_export_ingest(spark: SparkSession, tables: str) -> DataFrame:
    return ingest_rows(Tables(spark, tables).chat_export)


def ingest_profile(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Rows per export file plus an overall row (null source_file), with earliest and latest start."""
    start = parse_timestamp(null_if_missing("start_utc", layout.missing_tokens))
    return (raw.select("source_file", start.alias("start_utc")).rollup("source_file")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("start_utc").alias("earliest_start"),
                 F.max("start_utc").alias("latest_start")))


def export_ingest_profile(spark: SparkSession, tables: str) -> DataFrame:
    return ingest_profile(Tables(spark, tables).chat_export)


def run_chat_ingest(spark: SparkSession, raw: DataFrame, out_path: str, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Batch job: clean, sort, overwrite a tab-separated output, and return the ingest profile.

    The cleaned rows are persisted first: the global sort samples its input, which would otherwise
    parse the exports twice.
    """
    cleaned = clean_exports(raw, layout).select("source_file", *INGEST_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_delimited(cleaned.select(*INGEST_COLUMNS).orderBy(F.col("start_utc").asc_nulls_last()), out_path, sep="\t")
        profile = (cleaned.select("source_file", "start_utc").rollup("source_file")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("start_utc").alias("earliest_start"),
                        F.max("start_utc").alias("latest_start")))
        return spark.createDataFrame(profile.collect(), profile.schema)
    finally:
        cleaned.unpersist()


# --- companion tables -------------------------------------------------------------------------

def session_rows(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    return raw.select(F.lit("").alias("pk_id"), *session_cells(True, layout))


def transcript_rows(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    tokens = layout.missing_tokens
    return raw.select(parse_timestamp(null_if_missing("start_utc", tokens)).alias("start_utc"),
                      *[null_if_missing(c, tokens).alias(c) for c in
                        ("visitor_id", "skill", "engagement_id", "chat_start_url", "transcript")])


def survey_answer_rows(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per survey answer of every export row, headers verbatim, missing tokens as null."""
    tokens = layout.missing_tokens
    q = F.col("_a.question")
    prefix_ok = q.startswith(SURVEY_PREFIXES[0])
    for p in SURVEY_PREFIXES[1:]:
        prefix_ok = prefix_ok | q.startswith(p)
    return (raw.select("source_file", "row_no", null_if_missing("engagement_id", tokens).alias("engagement_id"),
                       parse_timestamp(null_if_missing("start_utc", tokens)).alias("start_utc"),
                       F.explode("answers").alias("_a"))
            .where(prefix_ok)
            .select("source_file", "row_no", "engagement_id", "start_utc", q.alias("question"),
                    null_if_missing(F.col("_a.answer"), tokens).alias("answer")))


def chat_transcripts(spark: SparkSession, tables: str) -> DataFrame:
    return transcript_rows(Tables(spark, tables).chat_export)


def chat_survey_answers(spark: SparkSession, tables: str) -> DataFrame:
    return survey_answer_rows(Tables(spark, tables).chat_export)


def split_export(raw: DataFrame, out_dir: str, layout: ExportLayout = DEFAULT_LAYOUT) -> dict[str, str]:
    """Write the session, transcript and survey tables from one read of the export rows."""
    src = raw.persist(StorageLevel.MEMORY_AND_DISK)
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in ("sessions", "transcripts", "surveys")}
    try:
        session_rows(src, layout).write.mode("overwrite").parquet(paths["sessions"])
        transcript_rows(src, layout).write.mode("overwrite").parquet(paths["transcripts"])
        survey_answer_rows(src, layout).write.mode("overwrite").parquet(paths["surveys"])
    finally:
        src.unpersist()
    return paths


def chat_export_split_sessions(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    paths = split_export(Tables(spark, tables).chat_export, out_dir or scratch_path(spark, "chat_split"))
    return spark.read.parquet(paths["sessions"])


def postcode_rows(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per export row the cleaned postcode and its outward part (text before the last space)."""
    pc = survey_values(layout)["survey_postcode"]
    rows = raw.select("source_file", "row_no",
                      null_if_missing("engagement_id", layout.missing_tokens).alias("engagement_id"),
                      pc.alias("postcode"))
    return rows.withColumn("outward", strip_space(F.regexp_extract("postcode", r"(?s)^(.*) ", 1)))


def chat_postcodes_normalized(spark: SparkSession, tables: str) -> DataFrame:
    return postcode_rows(Tables(spark, tables).chat_export)


def duplicate_engagements(raw: DataFrame) -> DataFrame:
    """Engagements present in more than one export row, and whether all copies carry the same content."""
    # All copies agree exactly when the smallest and largest content are equal; min and max aggregate
    # in constant memory per engagement, unlike a distinct set of contents.
    content = F.struct(*[F.col(c) for c in raw.columns if c not in ("source_file", "row_no")])
    return (raw.where(F.col("engagement_id").isNotNull())
            .groupBy("engagement_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"),
                 F.min("source_file").alias("first_file"), F.max("source_file").alias("last_file"),
                 F.min(content).alias("_lo"), F.max(content).alias("_hi"))
            .where(F.col("copies") > 1)
            .select("engagement_id", "copies", "files", "first_file", "last_file",
                    F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_content")))


def chat_duplicate_engagements(spark: SparkSession, tables: str) -> DataFrame:
    return duplicate_engagements(Tables(spark, tables).chat_export)


def latest_copies(cleaned: DataFrame) -> DataFrame:
    """One cleaned row per engagement: the copy from the largest source_file, then largest row_no.

    A ``max`` over a struct led by (source_file, row_no) is a partial aggregation, so copies collapse
    on the map side. A row without an engagement id stands for itself; only repeats of that very row collapse.
    """
    rest = [c for c in cleaned.columns if c not in ("engagement_id", "source_file", "row_no")]
    none = F.col("engagement_id").isNull()
    own = [F.when(none, F.col(c)).alias(f"_{c}") for c in ("source_file", "row_no")]
    return (cleaned.groupBy("engagement_id", *own).agg(F.max(F.struct("source_file", "row_no", *rest)).alias("_b"))
            .select("engagement_id", "_b.*"))


def latest_copy_rows(t: Tables, layout: ExportLayout = DEFAULT_LAYOUT, columns: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated cleaned chats; with ``columns`` only those are cleaned and carried through the dedupe."""
    cleaned = clean_exports(t.chat_export, layout)
    if columns:
        cleaned = cleaned.select("engagement_id", "source_file", "row_no",
                                 *[c for c in columns if c not in ("engagement_id", "source_file", "row_no")])
    return latest_copies(cleaned)


LATEST_COLUMNS = ["engagement_id", "source_file", "row_no", "start_utc", "skill", "visitor_id",
                  "survey_advice_topic", "survey_postcode"]


def write_latest_copy(df: DataFrame, path: str) -> None:
    """Replace the stored deduplicated chat table."""
    df.write.mode("overwrite").parquet(path)


def chat_export_latest_copy(spark: SparkSession, tables: str) -> DataFrame:
    return latest_copy_rows(Tables(spark, tables), columns=tuple(LATEST_COLUMNS)).select(*LATEST_COLUMNS)


def run_latest_copy(spark: SparkSession, tables: str, path: str) -> None:
    """Batch job: replace the stored deduplicated chat table."""
    write_latest_copy(chat_export_latest_copy(spark, tables), path)


def late_arrivals(cleaned: DataFrame) -> DataFrame:
    """Engagements whose first copy came in an export file of a later month than the chat's own.

    A file's month is the first yyyy-MM in its name; files without one are left out.
    """
    month = F.regexp_extract("source_file", "([0-9]{4})-(0[1-9]|1[0-2])", 0)
    first = (cleaned.where(F.col("engagement_id").isNotNull() & (month != "")).groupBy("engagement_id")
             .agg(F.min(F.struct(month.alias("month"), "source_file", "row_no", "skill", "start_utc")).alias("_f"))
             .select("engagement_id", "_f.*"))
    late = (F.substring("month", 1, 4).cast("int") - F.year("start_utc")) * 12 + F.substring("month", 6, 2).cast("int") - F.month("start_utc")
    return (first.withColumn("months_late", late).where("months_late > 0")
            .select("engagement_id", "skill", "start_utc", "source_file", "months_late"))


def chat_export_late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    return late_arrivals(clean_exports(Tables(spark, tables).chat_export))


def drift_report(raw: DataFrame, layout: ExportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Per export file and survey header: rows carrying it, rows answering it, and whether it is new."""
    per_file = (raw.select("source_file", F.explode("answers").alias("_a"))
                .groupBy("source_file", F.col("_a.question").alias("question"))
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count(F.when(is_answered(F.col("_a.answer"), layout.missing_tokens), F.lit(1))).alias("answered")))
    first_seen = per_file.groupBy(F.col("question").alias("_q")).agg(F.min("source_file").alias("_first"))
    return (per_file.join(first_seen, F.col("question").eqNullSafe(F.col("_q")))
            .select("source_file", "question", "rows", "answered",
                    (F.col("source_file") == F.col("_first")).alias("new_in_file")))


def chat_export_schema_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    return drift_report(Tables(spark, tables).chat_export)


def chat_sessions_table_load(spark: SparkSession, tables: str, table: str | None = None) -> DataFrame:
    """Load the cleaned chat table into a new table and return its contents."""
    target = table or ("chat_sessions_" + scratch_path(spark, "t").rsplit("-", 1)[-1])
    location = scratch_path(spark, "chat_sessions_table")
    load_table(spark, clean_exports(Tables(spark, tables).chat_export).select(*INGEST_COLUMNS), target, location)
    return spark.table(target).select("pk_id", "start_utc", "engagement_id", "visitor_id", "skill",
                                      "survey_advice_topic", "survey_postcode")
