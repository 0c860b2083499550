"""Raw chat export files: CSV with a preamble, one header per file, survey columns that drift.

Cells may hold line ends, so a file can't be cut at just any line. Its lines are read in blocks, in parallel; the
number of quotation marks before a line tells whether it starts a record, and the lines of each record are then
joined. No task holds more than a record at once, whatever the size of a file.

Output rows have the ``chat_export`` table's shape: source_file, row_no (1-based within the file), the 30 session
cells and the transcript as raw text, and every survey column as an ordered list of (question, answer) pairs with
the header verbatim.
"""

from __future__ import annotations

import csv
import io
import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import is_answered, null_if_missing
from ..operators.storage import stored
from .tables import CHAT_EXPORT, EXPORT_SESSION_COLUMNS, read_table, table_path

# Headers are named in Python workers; pickle this module by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Export header of each session cell, in export order, followed by the transcript header.
SESSION_HEADERS = [
    "Start (UTC)", "Visitor ID", "Visitor Name", "MCS", "Skill", "Engagement ID", "Agent Name",
    "Agent Login Name", "Agent Full Name", "Agent Group", "Chat Start Reason", "Chat End Reason",
    "Chat Requested Time (UTC)", "Length (seconds)", "Campaign", "Target Audience", "Engagement Name",
    "Country", "State", "City", "ISP", "Organization", "IP Address", "Device", "Browser",
    "Operating System", "Chat Start Page", "Chat Start URL", "Pre-Chat Survey Exists",
    "Post-Chat Survey Exists",
]
TRANSCRIPT_HEADER = "Transcript"
SURVEY_PREFIXES = ("Pre-Chat Survey - ", "Exit Survey - ")


def dedupe_headers(headers: list[str]) -> list[str]:
    """Name repeated headers 'Q', 'Q.1', 'Q.2', ... (headers are otherwise kept verbatim)."""
    seen: dict[str, int] = {}
    out = []
    for h in headers:
        if h in seen:
            seen[h] += 1
            name = f"{h}.{seen[h]}"
            while name in seen:
                seen[h] += 1
                name = f"{h}.{seen[h]}"
            seen[name] = 0
            out.append(name)
        else:
            seen[h] = 0
            out.append(h)
    return out


def header_names(record: str) -> list[str]:
    """The names of a header record's columns."""
    csv.field_size_limit(max(csv.field_size_limit(), len(record) + 1))
    return dedupe_headers(next(csv.reader(io.StringIO(record, newline="")), []))


def csv_records(spark: SparkSession, path: str, preamble_lines: int, glob: str) -> DataFrame:
    """The records of CSV files as text: (file, record, text), numbered from 1 after the preamble; blank lines are none.

    A quotation mark inside a cell must be doubled and the cell quoted, as CSV writers do.
    """
    where = F.struct("_metadata.file_name", "_metadata.file_path").alias("file")
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).text(path)
             .select(where, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"), "value"))
    order = Window.partitionBy("file", "block").orderBy("id")

    def placed(rows: DataFrame) -> DataFrame:
        """Lines after the preamble, each with the quotation marks in the block before it."""
        own = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
        rows = rows.select("*", own.alias("quotes"), F.col("value").isin("", "\r").alias("blank")).withColumn("line", F.row_number().over(order))
        return (rows.where((F.col("block") > 0) | (F.col("line") > preamble_lines))
                .withColumn("before", F.sum("quotes").over(order) - F.col("quotes")))

    def starts(quotes_before) -> F.Column:
        return (quotes_before % 2 == 0) & ~F.col("blank")

    # How many records start in a block depends on whether the block itself starts inside of quotation marks.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed(lines).groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), F.count_if(starts(F.col("before"))).alias("outside"),
                                                        F.count_if(starts(F.col("before") + 1)).alias("inside"))
    blocks = (blocks.withColumn("entry", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)))
              .withColumn("records", F.when(F.col("entry") % 2 == 0, F.col("outside")).otherwise(F.col("inside")))
              .select(F.col("file").alias("_file"), F.col("block").alias("_block"), "entry",
                      F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("first")))
    rows = placed(lines).join(blocks, (F.col("file") == F.col("_file")) & (F.col("block") == F.col("_block")))
    open_before = (F.col("entry") + F.col("before")) % 2 == 1
    rows = (rows.withColumn("record", F.col("first") + F.count_if(starts(F.col("entry") + F.col("before"))).over(order))
            .where(open_before | ~F.col("blank")))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "id", "value"))), lambda x: x["value"]), "\n")
    return rows.groupBy("file", "record").agg(F.regexp_replace(text, "\r\\z", "").alias("text"))


def read_exports(spark: SparkSession, path: str, preamble_lines: int = 8, glob: str = "*.csv") -> DataFrame:
    """Read every export file directly in ``path`` (or one file) into ``chat_export``-shaped rows.

    Headers that repeat in a file are named 'Q', 'Q.1' and so on. Empty cells and those of missing columns are null.
    """
    records = stored(csv_records(spark, path, preamble_lines, glob), "export-records")
    names = F.udf(lambda record: header_names(record), "array<string>")
    headers = stored(records.where("record = 1").select(F.col("file").alias("_file"), names(F.regexp_replace("text", "^\ufeff", "")).alias("names")), "export-headers")
    width = headers.agg(F.max(F.size("names"))).first()[0] or 1
    cells = F.from_csv("text", ", ".join(f"c{i} STRING" for i in range(width)), {"escape": '"', "multiLine": "true", "maxColumns": str(width + 1)})
    rows = (records.where("record > 1").join(headers, F.col("file") == F.col("_file"))
            .select(F.url_decode(F.replace("file.file_name", F.lit("+"), F.lit("%2B"))).alias("source_file"), (F.col("record") - 1).alias("row_no"), "names", cells.alias("_c"))
            .withColumn("cells", F.array(*[F.col(f"_c.c{i}") for i in range(width)])))

    def cell(header: str) -> F.Column:
        return F.get("cells", (F.array_position("names", header) - 1).cast("int"))

    answers = F.filter(F.transform("names", lambda name, i: F.struct(name.alias("question"), F.get("cells", i).alias("answer"))),
                       lambda a: a["question"].startswith(SURVEY_PREFIXES[0]) | a["question"].startswith(SURVEY_PREFIXES[1]))
    return rows.select("source_file", "row_no", *[cell(h).alias(c) for h, c in zip(SESSION_HEADERS, EXPORT_SESSION_COLUMNS)],
                       cell(TRANSCRIPT_HEADER).alias("transcript"), answers.alias("answers"))


def parsed_exports(raw: DataFrame) -> DataFrame:
    """Export rows without missing tokens: cells that hold one are null, and only real answers stay, by question."""
    texts = [f.name for f in CHAT_EXPORT.fields if f.name not in ("source_file", "row_no", "answers")]
    answers = F.array_sort(F.filter("answers", lambda a: a["question"].isNotNull() & is_answered(a["answer"])))
    return raw.select("source_file", "row_no", *[null_if_missing(c).alias(c) for c in texts], answers.alias("answers"))


def load_exports(spark: SparkSession, path: str, tables: str, preamble_lines: int = 8) -> DataFrame:
    """Batch job: parse a folder of export files into the table ``chat_export`` of the folder ``tables``, which the chat jobs read.

    The table is replaced as a whole, and returned.
    """
    parsed_exports(read_exports(spark, path, preamble_lines)).write.mode("overwrite").parquet(table_path(tables, "chat_export"))
    return read_table(spark, tables, "chat_export")
