"""Column selection, renaming, defaults and lineage stamps."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.sources.files import file_name_column


def rename_columns(df: DataFrame, mapping: Mapping[str, str], keep_others: bool = False) -> DataFrame:
    """Rename columns (old → new) and select them in mapping order; other columns are dropped
    unless ``keep_others``."""
    picked = [F.col(old).alias(new) for old, new in mapping.items()]
    rest = [F.col(c) for c in df.columns if c not in mapping] if keep_others else []
    return df.select(*picked, *rest)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the named columns by their defaults; other columns are untouched."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def stamp_lineage(df: DataFrame, constants: Mapping[str, object] | None = None, file_name: str | None = None) -> DataFrame:
    """Add constant columns to every row and, with ``file_name``, a column holding the name of
    the file each row was read from (``.gz`` removed). The file name comes from the scan's
    metadata, so ``df`` must be a file scan."""
    out = df.withColumns({k: F.lit(v) for k, v in (constants or {}).items()})
    return out.withColumn(file_name, file_name_column()) if file_name else out
