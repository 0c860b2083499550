"""Column functions on hand-made values: postcodes, working days, names, numbers, missing tokens."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from switchboard.functions import (blank_missing, clean_name, merge_text, name_stem, normalize_postcode,
                                   null_if_missing, number_parts, sla_flag, squash_name, week_start, working_days)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("raw,want", [("sw1a1aa", "SW1A 1AA"), (" m1  1ae ", "M1 1AE"), ("wd23", "W D23"),
                                      ("ab", " AB"), ("", " ")])
def test_postcode(spark, raw, want):
    assert one(spark, normalize_postcode(F.col("v")), raw) == want


def test_postcode_merges_by_concatenation(spark):
    df = spark.createDataFrame([("m1 1ae", "b2 4qa"), (None, None)], "a string, b string")
    got = [r["p"] for r in df.select(normalize_postcode(merge_text("a", "b")).alias("p")).collect()]
    assert got == ["M11AEB2 4QA", " "]


D = dt.date


@pytest.mark.parametrize("start,end,days,f4,f2", [
    (D(2022, 2, 7), D(2022, 2, 9), 2, 1, 1),
    (D(2022, 2, 7), D(2022, 2, 11), 4, 1, 0),
    (D(2022, 2, 7), D(2022, 2, 14), 5, 0, 0),
    (D(2022, 2, 11), D(2022, 2, 14), 1, 1, 1),
    (D(2022, 2, 12), D(2022, 2, 13), -1, 1, 1),
    (D(2022, 2, 13), D(2022, 2, 16), 3, 1, 0),
    (None, D(2022, 2, 14), None, 0, 0),
])
def test_working_days(spark, start, end, days, f4, f2):
    df = spark.createDataFrame([(start, end)], "s date, e date").select(working_days("s", "e").alias("w"))
    r = df.select("w", sla_flag("w", 4).alias("f4"), sla_flag("w", 2).alias("f2")).first()
    assert (r["w"], r["f4"], r["f2"]) == (days, f4, f2)


@pytest.mark.parametrize("raw,want", [("Oak (North)", "Oak"), ("\tOak  ", "Oak"), ("(x)", ""), ("A (b) (c)", "A")])
def test_name_stem(spark, raw, want):
    assert one(spark, name_stem(F.col("v")), raw) == want


def test_clean_and_squash(spark):
    assert one(spark, clean_name(F.col("v")), " \tOak, North  ") == "Oak North"
    assert one(spark, squash_name(F.col("v")), "  Oak,  NORTH\t (x) ") == "oak north (x)"


def test_number_parts(spark):
    assert one(spark, number_parts(F.col("v")), "01/0001|01/0002|01/0001") == ["01/0001", "01/0002"]


@pytest.mark.parametrize("raw,want", [("NA", None), ("nan", None), ("nana", "nana"), ("", None), (" ", " "),
                                      ("N/A", None), ("NULL", None), ("None", None)])
def test_missing_tokens(spark, raw, want):
    assert one(spark, null_if_missing(F.col("v")), raw) == want


def test_blank_missing(spark):
    assert one(spark, blank_missing(F.col("v")), None) == ""
    assert one(spark, blank_missing(F.col("v")), "nan") == ""
    assert one(spark, blank_missing(F.col("v")), "nana") == "nana"


def test_week_start(spark):
    got = [r["w"] for r in spark.createDataFrame([(D(2024, 1, 1),), (D(2024, 1, 7),), (D(2024, 1, 8),)], "d date")
           .select(week_start("d").alias("w")).collect()]
    assert got == [D(2024, 1, 1), D(2024, 1, 1), D(2024, 1, 8)]
