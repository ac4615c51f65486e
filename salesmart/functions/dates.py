"""Calendar expressions.

Date keys are ``yyyyMMdd`` integers (note ``MM``: ``mm`` would be minutes).
The calendar's ``year`` is the ISO week-numbering year while month and
quarter are calendar ones, so 2017-01-01 falls in year 2016.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """Date to an integer key such as 20170309."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column) -> Column:
    """Integer key back to a date."""
    return F.make_date((k / 10000).cast("int"), ((k / 100).cast("int") % 100), k % 100)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def year_month(d: Column) -> Column:
    """Text label such as ``2017-03``."""
    return F.date_format(d, "yyyy-MM")


def iso_year(d: Column) -> Column:
    """ISO week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("int")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d)


def day_of_week_sunday0(d: Column) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(d) - 1


def period_start(d: Column, grain: str) -> Column:
    """First day of the day, week, month, quarter or year containing ``d``."""
    if grain == "day":
        return d.cast("date")
    if grain in ("week", "month", "quarter", "year"):
        return F.date_trunc(grain, d).cast("date")
    raise ValueError(f"unknown grain {grain!r}")


def date_range_filter(d: Column, start: str, end_inclusive: str) -> Column:
    """``start <= d <= end`` written as a range the Parquet scan can use."""
    return (d >= F.lit(start).cast("date")) & (d <= F.lit(end_inclusive).cast("date"))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))
