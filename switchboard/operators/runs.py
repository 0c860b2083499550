"""Runs of consecutive calendar days (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def day_runs(df: DataFrame, keys: Sequence[str], day: str = "day") -> DataFrame:
    """Maximal runs of consecutive days per key: (keys..., first_day, last_day, days).

    Consecutive days share ``day - row_number`` within their key, so one sort per key finds them.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    island = F.date_sub(F.col(day), F.row_number().over(w))
    return (df.select(*keys, day, island.alias("_island"))
            .groupBy(*keys, "_island")
            .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("_n"))
            .select(*keys, "first_day", "last_day", F.col("_n").cast("int").alias("days")))
