"""Deduplication: keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_keep_first(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """One row per key (NULL equal to NULL): the row with the smallest ``order_by`` value.

    Expressed as ``min(struct(order_by, other columns…))`` per key rather than a row-number
    window: the minimum is an aggregate, so each task reduces a hot key to a single row before
    the shuffle, and a key holding a third of all rows never lands whole in one task. Rows tied
    on ``order_by`` are broken by the remaining columns, which makes the choice deterministic.
    NULL ``order_by`` values sort first."""
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by).alias(order_by), *[F.col(c).alias(c) for c in rest])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*[F.col(k) for k in keys], *[F.col(f"__best.{c}").alias(c) for c in [order_by, *rest]]).select(
        *df.columns
    )
