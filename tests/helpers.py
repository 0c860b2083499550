"""Test helpers: find a query function by name, load tables into DuckDB, compare results."""

from __future__ import annotations

import duckdb

from switchboard.plans import (audits, calls, chat, chat_analytics, chat_export, email, groups, joint, offices, phone,
                               reports, staffing, topics, transcripts)
from switchboard.plans.compare import diff_rows

PLAN_MODULES = [joint, phone, chat, email, groups, reports, offices, chat_export, chat_analytics, topics,
                calls, transcripts, staffing, audits]
TABLES = ["offices", "office_history", "task_lists", "locations", "contact_sheet", "call_origins", "users",
          "tasks", "chat_daily", "offline_chat_daily", "phone_daily", "chat_export", "phone_calls"]


def find_query(name: str):
    for m in PLAN_MODULES:
        f = getattr(m, name, None)
        if callable(f):
            return f
    raise KeyError(name)


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    return con


def assert_same(df, sql: str, con) -> None:
    cur = con.execute(sql)
    want = cur.fetchall()
    assert df.columns == [d[0] for d in cur.description]
    msg = diff_rows([tuple(r) for r in df.collect()], want)
    assert not msg, msg


def _key(row):
    return tuple((v is not None, str(v)) for v in row)


def rows(df, *cols):
    """Result rows as sorted tuples (nulls sort first)."""
    return sorted((tuple(r[c] for c in cols) if cols else tuple(r) for r in df.collect()), key=_key)


def write_tables(spark, folder: str, **tables) -> str:
    """Write hand-made rows as Parquet tables under their declared schemas; other tables are empty."""
    from switchboard.sources.tables import SCHEMAS, table_path
    for name, schema in SCHEMAS.items():
        data = tables.get(name, [])
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder
