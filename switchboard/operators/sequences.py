"""Ordered per-key computations split into time buckets, so one hot key is never a single window task.

A window partitioned by key alone sorts all of a key's rows in one task.  Here rows are windowed per
(key, bucket), and whatever crosses a bucket boundary (the previous value, a running count) is carried
from a per-(key, bucket) summary whose size grows with the number of buckets, not with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, key: str, order: str, bucket: str, out: str = "prev") -> DataFrame:
    """Add ``out``: the previous ``order`` value of the same key (null for the key's first row).

    ``bucket`` must be monotone in ``order`` (for example the month of a timestamp).
    """
    local = df.withColumn("_local_prev", F.lag(order).over(Window.partitionBy(key, bucket).orderBy(order)))
    carry = (df.groupBy(key, bucket).agg(F.max(order).alias("_last"))
             .select(key, bucket, F.lag("_last").over(Window.partitionBy(key).orderBy(bucket)).alias("_carry")))
    return (local.join(carry, [key, bucket])
            .withColumn(out, F.coalesce(F.col("_local_prev"), F.col("_carry")))
            .drop("_local_prev", "_carry"))


def running_count(df: DataFrame, key: str, order: str, bucket: str, flag: str, out: str = "running") -> DataFrame:
    """Add ``out``: the number of rows with ``flag`` = 1 at or before each row of the same key."""
    w_local = Window.partitionBy(key, bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("_local_run", F.sum(flag).over(w_local))
    before = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(key, bucket).agg(F.sum(flag).alias("_n"))
               .select(key, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    return (local.join(offsets, [key, bucket])
            .withColumn(out, F.col("_local_run") + F.col("_offset"))
            .drop("_local_run", "_offset"))
