"""Single-table DataFrame operators: calendars, filters, cuts, picks and ordering."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import col_of


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both inclusive; an inverted range gives none."""
    first, last = as_date(start), as_date(end)
    n = max((last - first).days + 1, 0)
    return spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias(name))


def exclude_values(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values``; rows where it is null are kept."""
    c = F.col(column)
    return df.where(c.isNull() | ~c.isin(list(values)))


def filter_between(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Inclusive date bounds; either may be omitted."""
    c = F.col(column)
    if start is not None:
        df = df.where(c >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(c <= F.lit(as_date(end)))
    return df


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: present columns are cast, absent ones are null."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def union_drifting(*dfs: DataFrame) -> DataFrame:
    """Union all by column name, filling columns a frame lacks with null; repeats are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def rows_before_marker(df: DataFrame, column: str, marker: str, order: str, back: int = 1) -> DataFrame:
    """Rows strictly before the first ``marker`` row, also dropping the ``back`` rows just before it.

    The cut point is one aggregate row; a sheet without the marker fails the job.
    """
    cut = (df.where(F.col(column) == F.lit(marker)).agg(F.min(order).alias("_cut"))
           .select(F.when(F.col("_cut").isNull(),
                          F.raise_error(F.lit(f"marker row {marker!r} not found"))).otherwise(F.col("_cut"))
                   .cast("long").alias("_cut")))
    return (df.crossJoin(F.broadcast(cut)).where(F.col(order) < F.col("_cut") - F.lit(back)).drop("_cut"))


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def sort_by_time(df: DataFrame, column: str, *tiebreak: str | Column) -> DataFrame:
    """Ascending global sort with nulls last."""
    return df.orderBy(F.col(column).asc_nulls_last(), *[col_of(t) for t in tiebreak])


def add_constant(df: DataFrame, name: str, value, first: bool = True) -> DataFrame:
    """Add a constant column, by default in front."""
    c = F.lit(value).alias(name)
    return df.select(c, "*") if first else df.select("*", c)
