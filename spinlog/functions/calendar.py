"""Calendar bounds as half-open ranges, so filters reach the Parquet scan as plain comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    """First instant of the month and of the next month."""
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def in_range(ts: Column, start: dt.datetime, end: dt.datetime) -> Column:
    """``start <= ts < end`` with timestamp-without-zone literals (no session time zone involved)."""
    return (ts >= ntz(start)) & (ts < ntz(end))


def ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")
