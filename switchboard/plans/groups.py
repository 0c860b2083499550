"""Line-group membership over time: which group an office belonged to on each day, and history checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import map_lookup
from ..operators.frames import date_spine
from ..operators.joins import broadcast_if_small, explode_parts
from ..operators.runs import day_runs
from ..sources.tables import Tables
from .phone import OFFICE_KEYS, office_keys, per_office_row
from .rules import DEFAULT_RULES, Rules


def office_days(spark: SparkSession, offices: DataFrame, rules: Rules = DEFAULT_RULES,
                start=None, end=None, day: str = "day") -> DataFrame:
    """Calendar days crossed with the distinct office keys."""
    days = date_spine(spark, start or rules.first_day, end or rules.last_day, day)
    return days.crossJoin(broadcast_if_small(office_keys(offices), bound=offices))


def valid_history(history: DataFrame) -> DataFrame:
    return history.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())


def group_on_day(spark: SparkSession, offices: DataFrame, history: DataFrame, rules: Rules = DEFAULT_RULES,
                 start=None, end=None) -> DataFrame:
    """(day, lca, member_number, line_group) for the distinct office keys.

    Candidates valid on the day come first by number (any '|' part), and only when there are none
    by exact name; the first by start, end, then group (nulls last) wins.  A winning row with a null
    group yields null; no candidate at all falls back to the override or the default.  The pick is a
    ``min`` over a struct, a partial aggregation rather than a sorted window.
    """
    hist = broadcast_if_small(valid_history(history), bound=history)
    grid = office_days(spark, offices, rules, start, end)
    by_number = (explode_parts(grid, "member_number")
                 .join(hist, (F.col("part") == hist["old_membership_number"])
                       & (F.col("day") >= hist["start_date"]) & (F.col("day") <= hist["end_date"]))
                 .select("day", "lca", "member_number", F.lit(0).alias("_priority"),
                         "start_date", "end_date", "old_ops_group"))
    by_name = (grid.join(hist, (grid["lca"] == hist["old_lca_name"])
                         & (F.col("day") >= hist["start_date"]) & (F.col("day") <= hist["end_date"]))
               .select("day", "lca", "member_number", F.lit(1).alias("_priority"),
                       "start_date", "end_date", "old_ops_group"))
    best = (by_number.unionByName(by_name)
            .groupBy("day", "lca", "member_number")
            .agg(F.min(F.struct(F.col("_priority"), F.col("start_date"), F.col("end_date"),
                                F.col("old_ops_group").isNull().alias("_group_null"),
                                F.col("old_ops_group"))).alias("_best")))
    fallback = F.coalesce(map_lookup(F.col("member_number"), rules.group_overrides), F.lit(rules.default_group))
    return (grid.join(best, ["day", "lca", "member_number"], "left")
            .select("day", "lca", "member_number",
                    F.when(F.col("_best").isNotNull(), F.col("_best.old_ops_group")).otherwise(fallback)
                    .alias("line_group")))


def office_group_on_day(spark: SparkSession, tables: str) -> DataFrame:
    t = Tables(spark, tables)
    keyed = group_on_day(spark, t.offices, t.office_history)
    return per_office_row(keyed, t.offices).select("day", "lca", "member_number", "line_group")


def office_group_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Days on which an office's group differs from the day before (null-safe comparison)."""
    t = Tables(spark, tables)
    g = group_on_day(spark, t.offices, t.office_history)
    w = Window.partitionBy(*OFFICE_KEYS).orderBy("day")
    changes = (g.select("*", F.lag("line_group").over(w).alias("old_group"),
                        F.lag("day").over(w).alias("_prev_day"))
               .where(F.col("_prev_day").isNotNull() & ~F.col("line_group").eqNullSafe(F.col("old_group")))
               .select("day", "lca", "member_number", "old_group", F.col("line_group").alias("new_group")))
    return per_office_row(changes, t.offices).select("day", "lca", "member_number", "old_group", "new_group")


def office_history_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of intervals of one office number that share at least one day.

    Rows are numbered within their office number (ties between equal rows are interchangeable), and
    each pair is emitted once by joining on the number with a < b; only overlapping pairs are produced, and
    an interval that ends before it starts overlaps nothing.
    """
    t = Tables(spark, tables)
    h = valid_history(t.office_history).where(F.col("old_membership_number").isNotNull())
    order = [F.col("start_date"), F.col("end_date"), F.col("old_ops_group").asc_nulls_last()]
    w = Window.partitionBy("old_membership_number").orderBy(*order)
    h = h.select("old_membership_number", "start_date", "end_date", "old_ops_group",
                 F.row_number().over(w).alias("rn"))
    a, b = h.alias("a"), h.alias("b")
    pairs = a.join(b, (F.col("a.old_membership_number") == F.col("b.old_membership_number"))
                   & (F.col("a.rn") < F.col("b.rn"))
                   & (F.greatest("a.start_date", "b.start_date") <= F.least("a.end_date", "b.end_date")))
    return pairs.select(
        F.col("a.old_membership_number").alias("number"),
        F.col("a.start_date").alias("first_start"), F.col("a.end_date").alias("first_end"),
        F.col("a.old_ops_group").alias("first_group"),
        F.col("b.start_date").alias("second_start"), F.col("b.end_date").alias("second_end"),
        F.col("b.old_ops_group").alias("second_group"),
        (F.datediff(F.least("a.end_date", "b.end_date"), F.greatest("a.start_date", "b.start_date")) + 1)
        .cast("int").alias("overlap_days"))


def office_history_gaps(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Runs of calendar days on which no history interval covers an office by number."""
    t = Tables(spark, tables)
    grid = office_days(spark, t.offices, rules)
    hist = broadcast_if_small(valid_history(t.office_history).where(F.col("old_membership_number").isNotNull()),
                              bound=t.office_history)
    covered = (explode_parts(grid, "member_number")
               .join(hist, (F.col("part") == hist["old_membership_number"])
                     & (F.col("day") >= hist["start_date"]) & (F.col("day") <= hist["end_date"]))
               .select("day", "lca", "member_number").distinct())
    uncovered = grid.join(covered, ["day", "lca", "member_number"], "left_anti")
    runs = day_runs(uncovered, OFFICE_KEYS, "day")
    return per_office_row(runs, t.offices).select("lca", "member_number", "first_day", "last_day", "days")


__all__ = ["group_on_day", "office_group_on_day", "office_group_changes", "office_history_overlaps",
           "office_history_gaps"]
