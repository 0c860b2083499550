"""Delimited text files: reading with declared schemas and writing pandas-compatible CSV/TSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Options that keep values exactly as they are: quoted empties stay empty, single spaces survive.
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def write_delimited(df: DataFrame, path: str, sep: str = ",", null_value: str | None = None) -> None:
    """Overwrite ``path`` with a header and the given separator; parts keep the frame's row order."""
    opts = dict(_WRITE_OPTIONS, sep=sep)
    if null_value is not None:
        opts["nullValue"] = null_value
    df.write.mode("overwrite").options(**opts).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True, null_value: str | None = None) -> DataFrame:
    """Read CSV/TSV under a declared schema (no inference), multi-line quoted cells allowed."""
    reader = (spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep)
              .option("multiLine", "true").option("escape", '"')
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def export_table(df: DataFrame, path: str, sep: str = ",") -> None:
    """Dump a table with a header, writing nulls as the text NULL."""
    write_delimited(df, path, sep=sep, null_value="NULL")


def _sheet_parser(columns: list[str], sep: str, skip_lines: int, encoding: str):
    def parse(batches):
        import csv
        import io
        import os

        import pandas as pd
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                text = bytes(content).decode(encoding)
                pos = 0
                for _ in range(skip_lines):
                    nxt = text.find("\n", pos)
                    pos = len(text) if nxt < 0 else nxt + 1
                reader = csv.reader(io.StringIO(text[pos:], newline=""), delimiter=sep)
                header = next(reader, None)
                if header is None:
                    continue
                index = {h: i for i, h in enumerate(header)}
                out = []
                for row_no, cells in enumerate(reader, start=1):
                    if not cells:
                        continue
                    rec = [os.path.basename(path), row_no]
                    for c in columns:
                        i = index.get(c)
                        v = cells[i] if i is not None and i < len(cells) else None
                        rec.append(None if v == "" else v)
                    out.append(rec)
                if out:
                    yield pd.DataFrame(out, columns=["source_file", "row_no"] + columns)
    return parse


def read_sheet(spark: SparkSession, path: str, columns: list[str], sep: str = "\t", skip_lines: int = 0,
               encoding: str = "utf-8-sig", glob: str = "*") -> DataFrame:
    """Read hand-kept sheets (CSV/TSV) keeping each row's position: (source_file, row_no, columns...).

    ``skip_lines`` physical lines (blank ones included) are dropped before the header; blank rows are
    skipped but still counted, and empty cells are null.  Every cell is text.  Each file is parsed
    whole in one task, so the row numbers come from the file itself, not from partition order.
    """
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("row_no", T.LongType())]
                          + [T.StructField(c, T.StringType()) for c in columns])
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.mapInPandas(_sheet_parser(list(columns), sep, skip_lines, encoding), schema)
