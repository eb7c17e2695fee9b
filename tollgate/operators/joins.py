"""Equi-joins against lookups and anti-joins for merges.

Lookups are broadcast only after their row count has been checked against a bound; a lookup
above the bound is joined with an ordinary shuffle join instead, so a lookup that grows cannot
exhaust executor memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest lookup (in rows) that is shipped whole to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
# And in bytes, with texts, binaries and nested values measured.
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024


def _row_bytes(df: DataFrame) -> Column:
    """What a row of ``df`` takes, about."""
    size = F.lit(8 * len(df.columns))
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size += F.coalesce(F.octet_length(F.to_json(F.struct(field.name))), F.lit(0))
    return size


def sized_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Return ``broadcast(lookup)`` when it holds at most ``max_rows`` rows and
    ``BROADCAST_BYTE_LIMIT`` bytes, else ``lookup``.

    Measuring a lookup is one cheap scan; it proves the bound instead of trusting file-size
    estimates."""
    n, size = lookup.limit(max_rows + 1).select(_row_bytes(lookup).alias("size")).agg(F.count("size"), F.sum("size")).first()
    return F.broadcast(lookup) if n <= max_rows and (size or 0) <= BROADCAST_BYTE_LIMIT else lookup


class Lookup:
    """A lookup table whose size has been checked once: ``frame`` carries a broadcast hint when
    the lookup is within the bound, and is a plain frame (shuffle join) otherwise. Reusing one
    ``Lookup`` for several joins (a dimension in several roles) checks it once."""

    def __init__(self, frame: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
        self.frame = sized_broadcast(frame, max_rows)


def _dimension_side(dim: DataFrame | Lookup, dim_key: str, columns: dict[str, str]) -> DataFrame:
    lookup = dim if isinstance(dim, Lookup) else Lookup(dim)
    return lookup.frame.select(F.col(dim_key).alias("__dim_key"), *[F.col(k).alias(v) for k, v in columns.items()])


def left_join_dimension(fact: DataFrame, dim: DataFrame | Lookup, fact_key: str, dim_key: str,
                        columns: dict[str, str]) -> DataFrame:
    """Attach ``columns`` (dimension column → output name) to every fact row; unmatched facts
    keep NULLs. The dimension key must be unique."""
    d = _dimension_side(dim, dim_key, columns)
    return fact.join(d, F.col(fact_key) == F.col("__dim_key"), "left").drop("__dim_key")


def inner_join_dimension(fact: DataFrame, dim: DataFrame | Lookup, fact_key: str, dim_key: str,
                         columns: dict[str, str]) -> DataFrame:
    """As :func:`left_join_dimension`, dropping facts without a dimension row."""
    d = _dimension_side(dim, dim_key, columns)
    return fact.join(d, F.col(fact_key) == F.col("__dim_key"), "inner").drop("__dim_key")


def lookup_with_default(fact: DataFrame, dim: DataFrame | Lookup, fact_key: str, dim_key: str, label_column: str,
                        output: str, null_key: int = 0, default_label: str = "Unknown") -> DataFrame:
    """Replace a NULL key by ``null_key`` and attach the dimension's label, ``default_label``
    when no dimension row matches."""
    keyed = fact.withColumn(fact_key, F.coalesce(F.col(fact_key), F.lit(null_key)))
    joined = left_join_dimension(keyed, dim, fact_key, dim_key, {label_column: output})
    return joined.withColumn(output, F.coalesce(F.col(output), F.lit(default_label)))


def role_playing_join(fact: DataFrame, dim: DataFrame, dim_key: str, roles: dict[str, tuple[str, dict[str, str]]],
                      how: str = "left") -> DataFrame:
    """Join one dimension several times in different roles.

    ``roles`` maps a role name to (fact key column, {dimension column: output column})."""
    out = fact
    for _role, (fact_key, cols) in roles.items():
        out = (left_join_dimension if how == "left" else inner_join_dimension)(out, dim, fact_key, dim_key, cols)
    return out


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right`` (NULL keys never match)."""
    return left.join(right.select(*keys), list(keys), "left_anti")
