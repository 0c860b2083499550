"""Phone staff, shifts and closing times against plain formulas, full searches and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from switchboard.plans.email import email_closing_curve
from switchboard.plans.staffing import fewest_staff, office_call_shifts, phone_staff_by_hour, stretches
from switchboard.sources.warehouse import read_query

from .helpers import rows, write_tables

T = dt.datetime


def plain_staff(load, mean):
    """The textbook formula, with factorials."""
    n = math.floor(load) + 1
    while True:
        top = load**n / math.factorial(n) * n / (n - load)
        waits = top / (sum(load**k / math.factorial(k) for k in range(n)) + top)
        if 1 - waits * math.exp(-(n - load) * 20 / mean) >= 0.8:
            return n
        n += 1


def test_staff_equal_those_of_the_plain_formula(spark):
    cases = [(a, m) for a in (0.001, 0.5, 0.99, 1.0, 3.7, 12.0, 60.25) for m in (1.0, 90.0, 3000.0)]
    frame = spark.createDataFrame([*cases, (0.0, 0.0)], "load double, mean double")
    got = {(r.load, r.mean): r.staff for r in frame.withColumn("staff", fewest_staff(F.col("load"), F.col("mean"))).collect()}
    assert got == {c: plain_staff(*c) for c in cases} | {(0.0, 0.0): 1}


def test_staff_rows_by_hand(spark, scratch):
    """Two offices of one group share a number: a call counts once there, and once for the other group."""
    offices = [("x", "Oak", "1", ""), ("x", "Elm", "1|2", ""), ("x", "Fir", "1", "")]
    history = [(None, "Oak", "North", dt.date(2023, 1, 1), dt.date(2024, 12, 31)), (None, "Elm", "North", dt.date(2023, 1, 1), dt.date(2024, 12, 31)),
               (None, "Fir", None, dt.date(2023, 1, 1), dt.date(2024, 12, 31))]
    monday = T(2023, 1, 2, 9, 30)
    calls = [(1, monday, 3600 * 105, "Inbound", "L", "1"), (1, monday, 3600 * 105, "Inbound", "L", "1"), (2, monday, 0, "inbound", None, "2"),
             (3, monday, 5, "outbound", "L", "1"), (4, monday, 5, "inbound", "Private Tenancy Line", "1"), (5, T(2023, 1, 1, 9), 5, "inbound", "L", "1"),
             (6, monday, -1, "inbound", "L", "1"), (7, monday, 5, "inbound", "L", "9")]
    got = rows(phone_staff_by_hour(spark, write_tables(spark, scratch, offices=offices, office_history=history, phone_calls=calls)))
    assert got == [(None, 1, 9, 1, 378000.0, 1.0, plain_staff(1.0, 378000.0)), ("North", 1, 9, 2, 189000.0, 1.0, plain_staff(1.0, 189000.0))]


def search(x, least=2, cost=3):
    """All ways to cut, tried one by one."""
    fine, found = cost * max(1, np.median(np.abs(np.diff(x)))), []
    for k in range(len(x) // least):
        for cuts in itertools.combinations(range(1, len(x)), k):
            edges = [0, *cuts, len(x)]
            if min(np.diff(edges)) >= least:
                away = sum(np.abs(x[a:b] - np.median(x[a:b])).sum() for a, b in zip(edges, edges[1:]))
                found.append((away + fine * k, k, edges[:-1]))
    return min(found)[2]


def test_stretches_equal_a_full_search():
    rng = random.Random(8)
    for size in [4, 5, 9, 11, 11, 11, 12, 12]:
        x = np.array([rng.choice([0, 20]) * (i // 4 % 2) + rng.randrange(5) for i in range(size)])
        assert stretches(x, 2, 3) == search(x)
    assert stretches([5.0, 9.0, 1.0], 2) == [0]


def test_an_office_that_lost_a_line(spark, scratch):
    day = lambda week: dt.date(2023, 1, 2) + dt.timedelta(weeks=week)
    phone = [(day(w), "1", "L", False, True, True, 40 if w < 60 else 5) for w in range(104)]
    tables = write_tables(spark, scratch, offices=[("x", "Oak", "1", ""), ("x", "Oak", "1", ""), ("x", "Elm", "2", "")], phone_daily=phone)
    assert rows(office_call_shifts(spark, tables)) == [("Elm", "2", day(0), 104, 0.0, None), ("Oak", "1", day(0), 60, 40.0, None), ("Oak", "1", day(60), 44, 5.0, -35.0)]


def test_closing_curve_by_hand(spark, scratch):
    """Office 1: closed after 0, 1 and 1 days, open since 1 and 3 days: 4/5, then 4/5 * 2/4."""
    end = dt.date(2024, 12, 31)  # a Tuesday
    at = lambda back: T(2024, 12, 31 - back, 12)
    tasks = [(1, 1, 1, at(1), at(1), "completed"), (2, 1, 1, at(1), at(0), "open"), (3, 1, 1, at(7), at(6), "x"), (4, 1, 1, at(1), None, "open"),
             (5, 1, 1, at(5), None, "open"), (6, 1, 1, at(0), at(3), "completed"), (7, 1, 1, None, at(3), "completed"), (8, 2, 1, at(1), at(1), "completed"),
             (9, 1, None, at(4), T(2025, 1, 9), "completed"), (10, 1, None, at(4), at(3), "completed")]
    assert end.weekday() == 1
    tables = write_tables(spark, scratch, tasks=tasks, task_lists=[(1, "National email task list"), (2, "Other")], users=[(1, 1)], locations=[(1, "Oak", 1, "1")])
    got = rows(email_closing_curve(spark, tables))
    assert [r[:4] for r in got] == [(None, 1, 2, 1), ("1", 0, 5, 1), ("1", 1, 4, 2)]
    assert [r[4] for r in got] == pytest.approx([0.5, 0.8, 0.4])


def test_query_text_only_reads(spark):
    spark.range(5).createOrReplaceTempView("five")
    assert read_query(spark, "SELECT id FROM five WHERE id < :most -- few", {"most": 2}).count() == 2
    assert read_query(spark, "SELECT :word AS w", {"word": "x' OR '1'='1"}).first().w == "x' OR '1'='1"
    for text in ("DROP VIEW five", "CREATE TABLE t AS SELECT 1", "SELECT 1); DROP VIEW five; (SELECT 1", "INSERT INTO five SELECT 1"):
        with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
            read_query(spark, text)
    assert spark.table("five").count() == 5
