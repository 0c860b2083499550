"""Continuous chat export ingest: the batch cleaning applied to export files as they arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.chat_export import DEFAULT_LAYOUT, INGEST_COLUMNS, ExportLayout, clean_exports
from .sources import stream_table


def start_export_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        layout: ExportLayout = DEFAULT_LAYOUT, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append cleaned 39-column rows of every arriving export file to a Parquet sink.

    The file sink commits each micro-batch in its own log and the checkpoint records which files
    were read, so a stop at any point followed by a restart yields every row exactly once.  A
    malformed timestamp fails the stream, as it fails the batch ingest.
    """
    rows = clean_exports(stream_table(spark, landing, "chat_export", max_files_per_trigger), layout)
    writer = (rows.select(*INGEST_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("path", sink).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
