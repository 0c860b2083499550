"""Visitors' contact sessions, kept up to date while chat export files arrive.

Files are taken in order of their names. A chat counts in the first file that has it. One that starts more than a week
before the latest start of all earlier files comes too late: it joins no session and is listed apart.

Each micro-batch writes folders under its own number and reads only those of earlier ones, so a batch that runs again
after a failure replaces what it had begun. A sink belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import clock_seconds, parse_timestamp
from ..functions.text import null_if_missing
from ..plans.chat_analytics import contact_sessions, visits
from .sources import stream_table

LATEST_SECONDS = 7 * 86400
_SEEN = "engagement_id string, batch long"
_VISITS = "source_file string, row_no long, engagement_id string, visitor_id string, skill string, start_utc timestamp_ntz, late boolean, batch long"


def _earlier(spark: SparkSession, path: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """What earlier batches wrote; nothing before the first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    if not root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if batch_id is None else rows.where(F.col("batch") < batch_id)


def _add(sink: str):
    def add(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        cells = [null_if_missing(c).alias(c) for c in ("engagement_id", "visitor_id", "skill")]
        rows = rows.select("source_file", "row_no", *cells, parse_timestamp(null_if_missing("start_utc")).alias("start_utc")).distinct()
        whole = F.struct(*rows.columns)
        own = F.when(F.col("engagement_id").isNull(), F.struct("source_file", "row_no"))
        first = rows.groupBy(F.col("engagement_id").alias("id"), own.alias("own")).agg(F.min(whole).alias("row")).select("row.*")
        known = _earlier(spark, f"{sink}/seen", _SEEN, batch_id).select("engagement_id")
        first = first.join(known, "engagement_id", "left_anti").persist()
        try:
            before = _earlier(spark, f"{sink}/visits", _VISITS, batch_id).agg(F.max("start_utc").alias("before"))
            counted = first.where("visitor_id IS NOT NULL AND start_utc IS NOT NULL")
            # A few rows, one for each file: the latest start of all files before it.
            files = counted.groupBy(F.col("source_file").alias("file")).agg(F.max("start_utc").alias("latest")).crossJoin(F.broadcast(before))
            earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
            files = files.select("file", F.greatest("before", F.max("latest").over(earlier)).alias("before"))
            late = F.coalesce(clock_seconds("before") - clock_seconds("start_utc") > LATEST_SECONDS, F.lit(False))
            (counted.join(files, F.col("source_file") == F.col("file"))
             .select("source_file", "row_no", "engagement_id", "visitor_id", "skill", "start_utc", late.alias("late"))
             .write.mode("overwrite").parquet(f"{sink}/visits/batch={batch_id}"))
            first.select("engagement_id").where("engagement_id IS NOT NULL").write.mode("overwrite").parquet(f"{sink}/seen/batch={batch_id}")
        finally:
            first.unpersist()
    return add


def start_visitor_sessions(spark: SparkSession, landing: str, sink: str, checkpoint: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; read its results with `read_visitor_sessions` and `read_late_chats`."""
    rows = stream_table(spark, landing, "chat_export", max_files_per_trigger)
    writer = rows.writeStream.foreachBatch(_add(sink.rstrip("/"))).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_visitor_sessions(spark: SparkSession, sink: str) -> DataFrame:
    """The sessions of all chats so far that came in time, whatever files they came in."""
    rows = _earlier(spark, f"{sink.rstrip('/')}/visits", _VISITS)
    return contact_sessions(visits(rows.where("NOT late").select("visitor_id", "start_utc", "skill")))


def read_late_chats(spark: SparkSession, sink: str) -> DataFrame:
    """Each chat that came too late, once."""
    return _earlier(spark, f"{sink.rstrip('/')}/visits", _VISITS).where("late").drop("late", "batch")
