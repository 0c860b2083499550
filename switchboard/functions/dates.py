"""Date and time Column expressions: working days, service-level flags, calendar buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

EXPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def try_parse_timestamp(c: str | Column) -> Column:
    """A zone-less timestamp from ``yyyy-MM-dd HH:mm:ss``, whatever the session's zone; null for anything else."""
    return F.when(col_of(c).rlike(EXPORT_TIME_PATTERN), col_of(c).try_cast("timestamp_ntz"))


def parse_timestamp(c: str | Column) -> Column:
    """The same, but text that is no such time fails the job, with ANSI mode on or off."""
    wrong = F.raise_error(F.concat(F.lit("cannot parse as a time: "), col_of(c))).cast("timestamp_ntz")
    return F.coalesce(try_parse_timestamp(c), F.when(col_of(c).isNotNull(), wrong))


def clock_seconds(c: str | Column) -> Column:
    """Seconds from 1970-01-01 to a zone-less timestamp, as its clock shows it: no session zone moves it."""
    c = col_of(c)
    return F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def sunday_weeks(d: str | Column) -> Column:
    """Index of the Sunday-started week holding date ``d`` (weeks counted from Sunday 1970-01-04)."""
    return F.floor((F.unix_date(col_of(d)) - F.lit(3)) / F.lit(7))


def working_days(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end`` minus two for every Sunday week boundary crossed.

    Holidays are ignored; Saturday to Sunday gives -1.  Null when either date is null.
    """
    s, e = col_of(start), col_of(end)
    return (F.datediff(e, s) - F.lit(2) * (sunday_weeks(e) - sunday_weeks(s))).cast("int")


def sla_flag(days: str | Column, limit: int) -> Column:
    """1 when ``days`` <= ``limit``, else 0; a null day count gives 0."""
    return F.when(col_of(days) <= F.lit(limit), F.lit(1)).otherwise(F.lit(0))


def month_start(d: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_of(d)), "month")


def week_start(d: str | Column) -> Column:
    """The Monday on or before a date."""
    d = col_of(d)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))
