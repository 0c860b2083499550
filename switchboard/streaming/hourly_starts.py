"""Continuously maintained chat starts per skill and hour, each engagement counted once.

Exports overlap and arrive late, so an engagement's counted copy can change long after it was first
seen.  Each micro-batch finds the best copy (largest source_file, then row_no) of its engagements, and
writes those that beat all earlier copies under its batch id, with the copy counted before.  So it is known
which hour an engagement leaves and which it joins; these moves are folded into a new snapshot of the hourly
table.  Re-running a batch after a failure rewrites the same folders instead of adding twice.  A sink
belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.dates import clock_seconds, try_parse_timestamp
from ..functions.text import null_if_missing
from .sources import stream_table

COPY = ["source_file", "row_no", "skill", "hour"]
_COPY = "struct<source_file: string, row_no: bigint, skill: string, hour: bigint>"
_COPIES = f"engagement_id string, copy {_COPY}, before {_COPY}"
_HOURLY = "skill string, hour bigint, chats bigint"
WHOLE = 32  # every so many batches write the copies of all engagements, so that few folders are read


def hour_starts(rows: DataFrame) -> DataFrame:
    """Export rows with a usable engagement and start: (engagement_id, source_file, row_no, skill, hour)."""
    start = try_parse_timestamp(null_if_missing("start_utc"))
    seconds = clock_seconds(start)
    return (rows.select(null_if_missing("engagement_id").alias("engagement_id"), "source_file", "row_no",
                        null_if_missing("skill").alias("skill"),
                        (seconds - seconds % 3600).alias("hour"))
            .where(F.col("engagement_id").isNotNull() & F.col("hour").isNotNull()))


def _snapshots(spark: SparkSession, sink: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_hourly(spark: SparkSession, sink: str) -> DataFrame:
    """The current hourly table: the newest complete snapshot, with hours as timestamps."""
    ids = _snapshots(spark, sink)
    df = spark.read.schema(_HOURLY).parquet(f"{sink}/batch_id={ids[-1]}") if ids else spark.createDataFrame([], _HOURLY)
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return df.where(F.col("chats") > 0).select(
        "skill", F.timestamp_add("SECOND", F.col("hour"), epoch).alias("hour"), "chats")


def _drop(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _first_read(batch_id: int) -> int:
    """The latest batch before this one that wrote the copies of all engagements."""
    return max(0, batch_id - 1) // WHOLE * WHOLE


def _write_copies(rows: DataFrame, sink: str, batch_id: int) -> DataFrame:
    """Write the engagements whose counted copy changes (every so often, all of them); return what was written."""
    spark = rows.sparkSession
    found = rows.select("engagement_id", F.struct(*COPY).alias("new"), F.lit(None).cast(_COPY).alias("old"))
    if batch_id:
        earlier = [f"{sink}/copies/batch={i}" for i in range(_first_read(batch_id), batch_id)]
        known = spark.read.schema(_COPIES).parquet(*earlier).select("engagement_id", F.lit(None).cast(_COPY).alias("new"), F.col("copy").alias("old"))
        if batch_id % WHOLE:
            known = known.join(rows.select("engagement_id").distinct(), "engagement_id", "left_semi")
        found = found.unionByName(known)
    best = found.groupBy("engagement_id").agg(F.max("new").alias("new"), F.max("old").alias("old"))
    if batch_id % WHOLE:
        best = best.where("old IS NULL OR new > old")
    path = f"{sink}/copies/batch={batch_id}"
    best.select("engagement_id", F.greatest("new", "old").alias("copy"), F.col("old").alias("before")).write.mode("overwrite").parquet(path)
    return spark.read.schema(_COPIES).parquet(path)


def _fold(sink: str):
    written: list[int] = []  # batches this run wrote; their folders are removed once superseded
    copied: list[int] = []

    def fold(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        copies = _write_copies(rows, sink, batch_id)
        joined = copies.select("copy.skill", "copy.hour", F.lit(1).cast("long").alias("chats"))
        left = copies.where("before IS NOT NULL").select("before.skill", "before.hour", F.lit(-1).cast("long").alias("chats"))
        counts = joined.unionByName(left)
        prior = [i for i in _snapshots(spark, sink) if i < batch_id]
        if prior:
            counts = counts.unionByName(spark.read.schema(_HOURLY).parquet(f"{sink}/batch_id={prior[-1]}"))
        (counts.groupBy("skill", "hour").agg(F.sum("chats").alias("chats")).where("chats != 0")
         .write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}"))
        # Keep what a re-run of this batch starts from; drop older folders of this run.
        for old_id in [i for i in written if i < batch_id - 1]:
            _drop(spark, f"{sink}/batch_id={old_id}")
            written.remove(old_id)
        for old_id in [i for i in copied if i < _first_read(batch_id)]:
            _drop(spark, f"{sink}/copies/batch={old_id}")
            copied.remove(old_id)
        for ids in (written, copied):
            if batch_id not in ids:
                ids.append(batch_id)
    return fold


def start_hourly_starts(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that keeps (skill, hour, chats) up to date in ``sink``; read it with ``read_hourly``."""
    rows = hour_starts(stream_table(spark, landing, "chat_export", max_files_per_trigger))
    writer = rows.writeStream.foreachBatch(_fold(sink.rstrip("/"))).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
