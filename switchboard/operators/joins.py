"""Join operators: grids, key bridges, interval joins and anti joins.

The expensive matching predicates (substring, alternatives) run once per pair of distinct keys
in a small *bridge*; the fact rows then take an ordinary equi-join.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import name_stem, number_parts

# Largest row count a side may have to be broadcast after its size has been checked.
BROADCAST_MAX_ROWS = 2_000_000


# Row counts of checked tables by logical plan, with the time they were taken.
_COUNTS: dict[int, tuple[int, float]] = {}
COUNT_TTL_SECONDS = 300.0


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, bound: DataFrame | None = None,
                       fanout: int = 1) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the choice to the planner.

    Meant for sides derived from fixed-size dimension tables.  When ``df`` is derived from a base
    table by filters, projections, distincts and explodes of at most ``fanout`` rows per input row,
    pass that table as ``bound``: counting the base table (cheap, and remembered per logical plan)
    then proves the size of ``df``.  Above the bound the join stays a shuffle join (adaptive
    execution may still convert it from run-time sizes).  Counts are reused for a few minutes so a
    plan that reads one dimension many times counts it once.  Sides derived from growing fact tables
    are not counted here: adaptive execution measures them after their shuffle and decides then.
    """
    base = df if bound is None else bound
    key = base.semanticHash()
    hit = _COUNTS.get(key)
    if hit is None or time.monotonic() - hit[1] > COUNT_TTL_SECONDS:
        hit = (base.count(), time.monotonic())
        _COUNTS[key] = hit
    return F.broadcast(df) if hit[0] * fanout <= max_rows else df


def prime_counts(*tables: DataFrame) -> None:
    """Count several dimension tables in one job and remember the counts for ``broadcast_if_small``."""
    todo = [t for t in tables if t.semanticHash() not in _COUNTS]
    if not todo:
        return
    parts = [t.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, t in enumerate(todo)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    now = time.monotonic()
    for r in union.collect():
        _COUNTS[todo[r["i"]].semanticHash()] = (r["n"], now)


def dense_grid(days: DataFrame, members: DataFrame) -> DataFrame:
    """Every day with every member row (repeated member rows repeat)."""
    return days.crossJoin(broadcast_if_small(members))


# Office numbers hold a handful of '|' alternatives at most; explodes of them are bounded by this.
PART_FANOUT = 16


def explode_parts(df: DataFrame, number_col: str, part_col: str = "part", key: Column | None = None) -> DataFrame:
    """One row per distinct '|'-separated alternative of an office number (after an optional rewrite)."""
    src = key if key is not None else F.col(number_col)
    return df.select("*", F.explode(number_parts(src)).alias(part_col))


def stem_bridge(members: DataFrame, names: DataFrame, lca_col: str = "lca", name_col: str = "name") -> DataFrame:
    """Pairs (member row, fact name) where the fact name contains the member's name stem.

    Literal and case-sensitive; a null fact name matches nothing, an empty stem matches every name.
    ``names`` must already be distinct; the nested-loop join runs over distinct keys only.
    """
    stems = members.select("*", name_stem(F.col(lca_col)).alias("_stem"))
    distinct_names = names.select(F.col(name_col).alias("_name")).where(F.col("_name").isNotNull())
    return (distinct_names.join(broadcast_if_small(stems, bound=members), F.col("_name").contains(F.col("_stem")))
            .drop("_stem").withColumnRenamed("_name", name_col))


def valid_at(left: DataFrame, intervals: DataFrame, on: Column, day: Column, start: Column, end: Column) -> DataFrame:
    """Point-in-time join: equi-join on ``on`` keeping interval rows with start <= day <= end.

    A null bound never matches.
    """
    return left.join(intervals, on & start.isNotNull() & end.isNotNull() & (day >= start) & (day <= end))


def missing_from(left: DataFrame, right: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Rows of ``left`` whose value occurs nowhere in ``right``; nulls equal nulls, repeats kept."""
    r = right.select(F.col(right_col).alias("_r")).distinct()
    return left.join(r, F.col(left_col).eqNullSafe(F.col("_r")), "left_anti")


def attach_measures(grid: DataFrame, measures: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Left-join per-key measures onto the grid; a key with no measures gets 0, never null."""
    joined = grid.join(measures, list(keys), "left")
    return joined.select(*[c for c in joined.columns if c not in columns],
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])
