"""Row filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.temporal import date_bound


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def filter_time_window(df: DataFrame, column: str, start, end) -> DataFrame:
    """Half-open range ``start <= column < end``; bounds that are dates mean midnight."""
    c = F.col(column)
    return df.where((c >= date_bound(start)) & (c < date_bound(end)))


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Closed range ``lo <= column <= hi``; a date bound means midnight at the start of that day,
    so nearly all of the upper day is outside."""
    return df.where(F.col(column).between(date_bound(lo), date_bound(hi)))


def filter_after_high_water(df: DataFrame, column: str, target: DataFrame, target_column: str | None = None) -> DataFrame:
    """Keep rows strictly later than the target's latest value of the column.

    The maximum is planned as a scalar subquery, so the target's rows never reach the driver.
    An empty target (maximum NULL) keeps every row."""
    high_water: Column = target.agg(F.max(target_column or column)).scalar()
    return df.where(high_water.isNull() | (F.col(column) > high_water))
