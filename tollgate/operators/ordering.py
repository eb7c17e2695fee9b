"""Sorting, top-k and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_desc(df: DataFrame, column: str) -> DataFrame:
    return df.orderBy(F.col(column).desc_nulls_last())


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Planned as a per-task top-k followed by a merge of the
    k-row partial results (``TakeOrderedAndProject``), so no full sort happens."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, order: Sequence[Column] = ()) -> DataFrame:
    """First ``n`` rows; pass ``order`` for a reproducible choice."""
    return (df.orderBy(*order) if order else df).limit(n)
