"""Command line: run a batch job over a folder of tables.

    python -m switchboard joint-table   TABLES OUT [--headline] [--start DAY] [--end DAY] [--catalog] [--rules RULES.json]
                                        [--query TABLE=FILE.sql] [--param NAME=VALUE]
    python -m switchboard email-extract TABLES OUT
    python -m switchboard chat-ingest   EXPORTS OUT [--raw] [--preamble-lines 8]
    python -m switchboard load-exports  EXPORTS TABLES [--preamble-lines 8]
    python -m switchboard split-export  TABLES OUT
    python -m switchboard names         TABLES OUT
    python -m switchboard refresh-joint TABLES STORE --start 2024-06-01 [--end 2024-12-31]
    python -m switchboard compare-joint OLD NEW OUT

TABLES is a folder of <table>.parquet files; with --catalog, it is the start of table names in the catalog, such as
'contact.'.  RULES.json sets fields of the network's rules.  --query takes one input of the joint table from a query text
over catalog tables, whose parameters (:NAME) --param sets.  load-exports turns a folder of export CSV files into the
table chat_export, split-export writes its session, transcript and survey tables, and names lists the office names that
each source lacks.  compare-joint lists every value that differs between two stored joint tables (Parquet).  With --raw, EXPORTS is a folder of export CSV files;
otherwise it is a tables folder holding chat_export.  Run under spark-submit on a cluster, or locally.
"""

from __future__ import annotations

import argparse
import datetime as dt
from pathlib import Path

from .plans import audits, chat_export, email, joint, offices
from .plans.rules import DEFAULT_RULES, read_rules
from .session import build_session
from .sources.delimited import write_delimited
from .sources.exports import load_exports, read_exports
from .sources.tables import ReplacedTables, Tables, WarehouseTables
from .sources.warehouse import read_query


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="switchboard")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("joint-table", help="dense day x office table as CSV")
    p.add_argument("tables"), p.add_argument("out"), p.add_argument("--headline", action="store_true")
    p.add_argument("--start", type=dt.date.fromisoformat), p.add_argument("--end", type=dt.date.fromisoformat)
    p.add_argument("--catalog", action="store_true"), p.add_argument("--rules")
    p.add_argument("--query", action="append", default=[]), p.add_argument("--param", action="append", default=[])
    p = sub.add_parser("email-extract", help="completed email tasks with service-level flags as CSV")
    p.add_argument("tables"), p.add_argument("out")
    p = sub.add_parser("chat-ingest", help="cleaned 39-column chat table as TSV, with an ingest report")
    p.add_argument("exports"), p.add_argument("out"), p.add_argument("--raw", action="store_true")
    p.add_argument("--preamble-lines", type=int, default=8)
    p = sub.add_parser("load-exports", help="raw export CSV files into the table chat_export")
    p.add_argument("exports"), p.add_argument("tables"), p.add_argument("--preamble-lines", type=int, default=8)
    p = sub.add_parser("split-export", help="session, transcript and survey tables of the exported chats")
    p.add_argument("tables"), p.add_argument("out")
    p = sub.add_parser("names", help="office names that each source lacks, as CSV")
    p.add_argument("tables"), p.add_argument("out")
    p = sub.add_parser("refresh-joint", help="replace recent days of a stored joint table")
    p.add_argument("tables"), p.add_argument("store")
    p.add_argument("--start", required=True, type=dt.date.fromisoformat)
    p.add_argument("--end", type=dt.date.fromisoformat, default=DEFAULT_RULES.last_day)
    p = sub.add_parser("compare-joint", help="values that differ between two stored joint tables, as CSV")
    p.add_argument("old"), p.add_argument("new"), p.add_argument("out")
    for sp in sub.choices.values():
        sp.add_argument("--master", default=None, help="Spark master when not run under spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(f"switchboard-{args.job}", master=args.master)
    if args.job == "joint-table":
        source = (WarehouseTables if args.catalog else Tables)(spark, args.tables)
        parameters = dict(p.split("=", 1) for p in args.param)
        queries = {name: read_query(spark, Path(file).read_text(), parameters) for name, file in (q.split("=", 1) for q in args.query)}
        joint.run_joint_table(spark, ReplacedTables(source, **queries), args.out, args.headline, args.start, args.end,
                              read_rules(Path(args.rules).read_text()) if args.rules else DEFAULT_RULES)
    elif args.job == "email-extract":
        email.run_email_sla_extract(spark, args.tables, args.out)
    elif args.job == "chat-ingest":
        raw = (read_exports(spark, args.exports, args.preamble_lines) if args.raw
               else Tables(spark, args.exports).chat_export)
        for row in chat_export.run_chat_ingest(spark, raw, args.out).orderBy("source_file").collect():
            print(f"{row['source_file'] or 'all files'}: {row['rows']} rows, "
                  f"{row['earliest_start']} to {row['latest_start']}")
    elif args.job == "load-exports":
        load_exports(spark, args.exports, args.tables, args.preamble_lines)
    elif args.job == "split-export":
        chat_export.split_export(Tables(spark, args.tables).chat_export, args.out)
    elif args.job == "names":
        write_delimited(offices.office_name_reconciliation(spark, args.tables), args.out)
    elif args.job == "refresh-joint":
        joint.refresh_joint_table(spark, Tables(spark, args.tables), args.store, args.start, args.end)
    elif args.job == "compare-joint":
        write_delimited(audits.version_changes(spark.read.parquet(args.old), spark.read.parquet(args.new)), args.out)


if __name__ == "__main__":
    main()
