"""Streaming file sources for export rows and phone view rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import SCHEMAS


def stream_table(spark: SparkSession, landing: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in a folder under a table's declared schema.

    A file, or a folder of files moved there in one step, is one unit of arrival and appears whole; the
    processed-file log in the query's checkpoint makes restarts resume without re-reading or skipping files.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)
