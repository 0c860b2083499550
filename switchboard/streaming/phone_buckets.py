"""Phone bucket totals per day and phone number, maintained from a stream of phone view rows.

Running totals live in Spark's state store (durable in the query checkpoint).  Each micro-batch
writes the full new totals of the keys it touched to a folder of its own, and readers take the newest
totals of each key.  No earlier file is ever replaced, so a crash while writing loses nothing: the
batch runs again and overwrites only what it had begun.  A sink belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.frames import exclude_values
from ..plans.phone import BUCKET_COLUMNS, bucket_sums
from ..plans.rules import DEFAULT_RULES, Rules
from .sources import stream_table

KEY = ["answered_date", "member_number"]
SINK_COLUMNS = KEY + ["rows"] + BUCKET_COLUMNS


def bucket_totals(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per (answered_date, member_number): input rows and the eight bucket sums, specialist lines left out."""
    kept = exclude_values(rows, "answered_member", rules.specialist_lines)
    return kept.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"), *bucket_sums())


def _append(sink: str):
    def append(updates: DataFrame, batch_id: int) -> None:
        updates.select(*SINK_COLUMNS).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch={batch_id}")
    return append


def start_phone_buckets(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        rules: Rules = DEFAULT_RULES, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    totals = bucket_totals(stream_table(spark, landing, "phone_daily", max_files_per_trigger), rules)
    writer = (totals.writeStream.outputMode("update").foreachBatch(_append(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_phone_buckets(spark: SparkSession, sink: str) -> DataFrame:
    """The newest totals of each day and number."""
    newest = F.max(F.struct("batch", *SINK_COLUMNS[len(KEY):])).alias("_newest")
    return spark.read.parquet(sink).groupBy(*KEY).agg(newest).select(*KEY, *[F.col("_newest")[c].alias(c) for c in SINK_COLUMNS[len(KEY):]])
