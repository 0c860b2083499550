"""Declared schemas of the contact tables and a reader that applies them.

Every table is read with its schema declared, never inferred: keys such as office numbers
(``40/0309``) stay text, and timestamps are zone-less UTC wall-clock values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DateType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COUNT_COLUMNS = ["chats", "post_chat_surveys", "csat_very_good", "csat_fairly_good",
                 "csat_neither_good_nor_poor", "csat_fairly_poor", "csat_very_poor", "csat_satisfied"]

CHAT_DAILY = _schema(("chat_date", D), ("lca", S), *[(c, L) for c in COUNT_COLUMNS])

# Session cells of a chat export, in export order, under their snake_case names.
EXPORT_SESSION_COLUMNS = [
    "start_utc", "visitor_id", "visitor_name", "mcs", "skill", "engagement_id", "agent_name",
    "agent_login_name", "agent_full_name", "agent_group", "chat_start_reason", "chat_end_reason",
    "chat_requested_utc", "length_seconds", "campaign", "target_audience", "engagement_name",
    "country", "state", "city", "isp", "organization", "ip_address", "device", "browser",
    "operating_system", "chat_start_page", "chat_start_url", "pre_chat_survey_exists",
    "post_chat_survey_exists",
]

ANSWER = T.StructType([T.StructField("question", S, True), T.StructField("answer", S, True)])

CHAT_EXPORT = T.StructType(
    [T.StructField("source_file", S, True), T.StructField("row_no", L, True)]
    + [T.StructField(c, S, True) for c in EXPORT_SESSION_COLUMNS]
    + [T.StructField("transcript", S, True), T.StructField("answers", T.ArrayType(ANSWER, True), True)]
)

SCHEMAS: dict[str, T.StructType] = {
    "offices": _schema(("group_name", S), ("lca", S), ("member_number", S), ("line_group", S)),
    "office_history": _schema(("old_membership_number", S), ("old_lca_name", S), ("old_ops_group", S),
                              ("start_date", D), ("end_date", D)),
    "task_lists": _schema(("id", L), ("title", S)),
    "locations": _schema(("id", L), ("name", S), ("office_group_id", L), ("member_number", S)),
    "contact_sheet": _schema(("row_no", L), ("rd_name", S)),
    "call_origins": _schema(("lca", S), ("origin", S)),
    "users": _schema(("id", L), ("location_id", L)),
    "tasks": _schema(("id", L), ("task_list_id", L), ("user_id", L), ("created_at", TS),
                     ("closed_at", TS), ("task_status", S)),
    "chat_daily": CHAT_DAILY,
    "offline_chat_daily": CHAT_DAILY,
    "phone_daily": _schema(("answered_date", D), ("member_number", S), ("answered_member", S),
                           ("outbound_any", B), ("within_office_hours", B),
                           ("duration_greater_than_31", B), ("number_of_calls", L)),
    "chat_export": CHAT_EXPORT,
    "phone_calls": _schema(("call_id", L), ("started_at", TS), ("duration_seconds", L), ("direction", S),
                           ("answered_member", S), ("member_number", S)),
}


def table_path(tables: str, name: str) -> str:
    """Location of one table inside a folder of Parquet tables."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one Parquet table from the folder ``tables`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables, name))


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, path).phone_daily``."""

    def __init__(self, spark: SparkSession, tables: str):
        self.spark = spark
        self.path = tables
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)


class WarehouseTables(Tables):
    """The same tables read by name from the session's catalog: ``prefix`` is a schema ('contact.') or a name's start."""

    def _read(self, name: str) -> DataFrame:
        return self.spark.table(self.path + name).to(SCHEMAS[name])


class ReplacedTables(Tables):
    """Another source's tables with some of them replaced, for example by a query's result: ``ReplacedTables(t, phone_daily=rows)``."""

    def __init__(self, source: Tables, **frames: DataFrame):
        super().__init__(source.spark, source.path)
        self._source = source
        self._frames = {name: frame.to(SCHEMAS[name]) for name, frame in frames.items()}

    def _read(self, name: str) -> DataFrame:
        return getattr(self._source, name)
