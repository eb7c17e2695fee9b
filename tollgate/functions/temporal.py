"""Time arithmetic on zone-less timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_floor(c: Column) -> Column:
    return F.date_trunc("minute", c).cast("timestamp_ntz")


def duration_minutes(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both ends truncated to the minute,
    then subtracted. 10:00:59 → 10:01:01 is 1; negative when ``end`` precedes ``start``."""
    return F.timestamp_diff("MINUTE", minute_floor(start), minute_floor(end))


def calendar_date(c: Column) -> Column:
    return F.to_date(c)


def month_start(c: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(c), "month")


def day_start(c: Column) -> Column:
    """Midnight at the start of the day, as a zone-less timestamp."""
    return F.to_date(c).cast("timestamp_ntz")


def period_label(c: Column, pattern: str = "yyyy-MM") -> Column:
    """Format a date or timestamp as a batch label such as ``2024-04`` or ``2024_04``."""
    return F.date_format(c, pattern)


def date_bound(value: str | dt.date | dt.datetime) -> Column:
    """A literal bound; a date means midnight at the start of that day."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp_ntz")
    if isinstance(value, dt.date):
        return F.lit(dt.datetime(value.year, value.month, value.day)).cast("timestamp_ntz")
    return F.lit(value).cast("timestamp_ntz")


def month_label_from_filename(c: Column) -> tuple[Column, Column]:
    """(year, month) of a monthly file named ``<service>_tripdata_<yyyy>-<MM>.csv``."""
    year = F.regexp_extract(c, r"_(\d{4})-(\d{2})", 1).cast("int")
    month = F.regexp_extract(c, r"_(\d{4})-(\d{2})", 2).cast("int")
    return year, month


def service_from_filename(c: Column) -> Column:
    """``yellow``, ``green`` or ``fhv`` from a monthly file name."""
    return F.regexp_extract(c, r"^(?:.*/)?([A-Za-z]+)_tripdata_", 1)


def truncate_time(c: Column, unit: str) -> Column:
    """Start of the ``unit`` holding the timestamp: ``day`` (midnight, zone-less timestamp),
    ``date`` (calendar date) or ``month`` (first day of the month, a date)."""
    if unit == "day":
        return day_start(c)
    if unit == "date":
        return calendar_date(c)
    if unit == "month":
        return month_start(c)
    raise ValueError(f"unknown unit {unit!r}")
