"""Planning of phone staff: demand per line group, weekday and hour, and lasting shifts in offices' calls."""

from __future__ import annotations

import bisect
import datetime as dt
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import week_start
from ..operators.frames import date_spine, exclude_values
from ..operators.joins import explode_parts
from ..functions.text import remap_key
from ..sources.tables import Tables
from .calls import inbound
from .groups import group_on_day
from .phone import INBOUND_COLUMNS, OFFICE_KEYS, office_keys, phone_buckets
from .rules import DEFAULT_RULES, Rules

# Weekly series are cut in Python workers; pickle this module by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANSWERED_SHARE, ANSWERED_SECONDS = 0.8, 20
SHIFT_WEEKS = 104
LEAST_WEEKS = 4
SHIFT_COST = 10  # of usual weekly changes


def fewest_staff(load: Column, mean_s: Column, share: float = ANSWERED_SHARE, seconds: float = ANSWERED_SECONDS) -> Column:
    """The fewest staff that answer a share of calls within some seconds, for a load in busy staff (Erlang C).

    The chance that all n are busy is built up from n - 1, so no factorials arise. The condition holds at the
    latest once fewer calls than 1 - share have to wait at all, which is so within three square roots above the load.
    """
    tries = F.sequence(F.lit(1), (load + 3 * F.sqrt(load) + 10).cast("int"))
    none = F.struct(F.lit(1.0).alias("blocked"), F.lit(None).cast("int").alias("staff"))

    def more(state: Column, n: Column) -> Column:
        blocked = load * state["blocked"] / (n + load * state["blocked"])
        waits = n * blocked / (n - load * (1 - blocked))
        enough = (n > load) & (1 - waits * F.exp(-(n - load) * seconds / mean_s) >= share)
        return F.struct(blocked.alias("blocked"), F.coalesce(state["staff"], F.when(enough, n)).alias("staff"))

    return F.when(load > 0, F.aggregate(tries, none, more)["staff"]).otherwise(1)


def line_group_numbers(spark: SparkSession, t: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(day, number, line_group): the distinct line groups that a phone-system number's calls reach on each day."""
    groups = group_on_day(spark, t.offices, t.office_history, rules)
    parts = explode_parts(groups, "member_number", "number", remap_key("member_number", rules.shared_line_codes))
    return parts.select("day", "number", "line_group").distinct()


def phone_staff_by_hour(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Fewest staff that each line group needs per weekday (1 is Monday) and hour to answer 80% of calls within 20 seconds.

    Calls are first added up per number, day and hour, so a number with very many calls meets its groups in few rows.
    """
    t = Tables(spark, tables)
    day = F.to_date("started_at")
    calls = exclude_values(inbound(t.phone_calls), "answered_member", rules.specialist_lines)
    calls = (calls.where(day.between(F.lit(rules.first_day), F.lit(rules.last_day)) & (F.col("duration_seconds") >= 0))
             .groupBy(day.alias("day"), F.col("member_number").alias("number"), F.hour("started_at").alias("hour"))
             .agg(F.count(F.lit(1)).alias("calls"), F.sum("duration_seconds").alias("seconds")))
    slots = (calls.join(line_group_numbers(spark, t, rules), ["day", "number"])
             .groupBy("line_group", (F.weekday("day") + 1).alias("weekday"), "hour").agg(F.sum("calls").alias("calls"), F.sum("seconds").alias("seconds")))
    days = date_spine(spark, rules.first_day, rules.last_day, "day").groupBy((F.weekday("day") + 1).alias("weekday")).agg(F.count(F.lit(1)).alias("days"))
    mean = F.col("seconds") / F.col("calls")
    slots = slots.join(days, "weekday").select("line_group", "weekday", "hour", "calls", mean.alias("mean_s"),
                                               (F.col("calls") * mean / 3600 / F.col("days")).alias("load"))
    return slots.withColumn("staff", fewest_staff(F.col("load"), F.col("mean_s")))


def stretches(values: Sequence[float], least: int = LEAST_WEEKS, cost: float = SHIFT_COST) -> list[int]:
    """Where to cut a series so that each stretch stays close to its median: the starts of all stretches.

    The absolute distances to the medians are added up, and each cut costs `cost` times the usual change between
    neighbours, or `cost` if that is smaller. Among equals, the fewest stretches win, then the earliest cuts.
    """
    x = np.asarray(values, dtype=float)
    n = len(x)
    if n < 2 * least:
        return [0]
    fine = cost * max(1.0, float(np.median(np.abs(np.diff(x)))))
    best: list[tuple[float, int, int]] = [(np.inf, 0, 0)] * n + [(0.0, 0, n)]  # from each start on: cost, stretches, the next start
    values = x.tolist()
    for i in range(n - least, -1, -1):
        options, own = [], sorted(values[i : i + least - 1])
        for j in range(i + least, n + 1):
            bisect.insort(own, values[j - 1])
            if best[j][0] < np.inf:
                away = sum(own[(len(own) + 1) // 2 :]) - sum(own[: len(own) // 2])  # the distances to the median, in total
                options.append((away + best[j][0] + (fine if j < n else 0), best[j][1] + 1, j))
        best[i] = min(options)
    starts = [0]
    while (after := best[starts[-1]][2]) < n:
        starts.append(after)
    return starts


def weekly_shifts(weekly: DataFrame, keys: list[str], first_week: dt.date, weeks: int = SHIFT_WEEKS) -> DataFrame:
    """The stretches of each key's weekly `calls`: (keys, first_week, weeks, median_calls, change).

    ``weekly`` has one row per key and week, or a null week for a key without any; weeks without a row count 0 calls.
    """
    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        known = rows.dropna(subset=["week"])
        series = np.zeros(weeks)
        series[[(w - first_week).days // 7 for w in known["week"]]] = known["calls"].to_numpy(dtype=float)
        edges = [*stretches(series), weeks]
        level = [float(np.median(series[a:b])) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({**{k: rows[k].iloc[0] for k in keys}, "first_week": [first_week + dt.timedelta(weeks=a) for a in edges[:-1]],
                             "weeks": np.diff(edges), "median_calls": level, "change": [None, *np.diff(level)]})

    texts = ", ".join(f"{k} string" for k in keys)
    return weekly.groupBy(*keys).applyInPandas(cut, f"{texts}, first_week date, weeks int, median_calls double, change double")


def office_call_shifts(spark: SparkSession, tables: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lasting shifts in each office's weekly inbound calls, with the level of each stretch and the change before it."""
    t = Tables(spark, tables)
    first = rules.first_day
    buckets = phone_buckets(t.offices, t.phone_daily, rules, first, first + dt.timedelta(weeks=SHIFT_WEEKS, days=-1))
    weekly = buckets.groupBy(*OFFICE_KEYS, week_start("answered_date").alias("week")).agg(
        F.sum(sum((F.col(c) for c in INBOUND_COLUMNS[1:]), F.col(INBOUND_COLUMNS[0]))).alias("calls"))
    return weekly_shifts(office_keys(t.offices).join(weekly, OFFICE_KEYS, "left"), OFFICE_KEYS, first)
