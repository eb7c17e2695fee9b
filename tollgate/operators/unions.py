"""Unions of frames with unlike schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_aligned(frames: Sequence[tuple[DataFrame, Mapping[str, object]]], columns: Sequence[str],
                  types: Mapping[str, str]) -> DataFrame:
    """UNION ALL of frames that lack some columns.

    Each frame comes with constants for the columns it lacks (a service tag, a default); the
    result has ``columns`` in that order, cast to ``types`` where given."""
    out = None
    for df, constants in frames:
        filled = df.withColumns({k: F.lit(v) for k, v in constants.items()})
        aligned = filled.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in columns])
        out = aligned if out is None else out.unionByName(aligned)
    return out
