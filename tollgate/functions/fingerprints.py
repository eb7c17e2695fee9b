"""Row fingerprints and surrogate keys.

A fingerprint is an MD5 digest of several fields printed as text and concatenated. How a value
prints decides which rows collide, so the printing rules are fixed here:

* text appears unchanged,
* timestamps as ``yyyy-MM-dd HH:mm:ss``,
* money and distance with exactly two decimals (``-5.50``, ``0.00``; negative zero as ``0.00``),
* NULL as empty text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampNTZType, TimestampType

# Placeholder printed for a NULL key part inside a surrogate key, so that NULL and '' differ.
NULL_KEY_PART = "__null__"


def timestamp_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def two_decimals_text(c: Column) -> Column:
    """Print a double with exactly two decimals, rounding half away from zero.

    Going through ``decimal(18,2)`` also turns negative zero into ``0.00``."""
    return c.cast("decimal(18,2)").cast("string")


def printed(c: Column, dtype: DataType) -> Column:
    """Print one fingerprint field according to its type."""
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return timestamp_text(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        return two_decimals_text(c)
    return c.cast("string")


def fingerprint_hex(parts: Sequence[Column], separator: str = "") -> Column:
    """Lower-case hexadecimal MD5 of the printed parts; a NULL part prints as empty text."""
    return F.md5(F.concat_ws(separator, *parts))


def fingerprint_bytes(parts: Sequence[Column], separator: str = "") -> Column:
    """The 16-byte MD5 digest of the printed parts; a NULL part prints as empty text."""
    return F.unhex(fingerprint_hex(parts, separator))


def surrogate_key(parts: Sequence[Column]) -> Column:
    """32-character hexadecimal key determined by the key values.

    Parts are joined by ``-`` and a NULL part prints as a fixed placeholder, so NULL, empty text
    and different part boundaries all give different keys."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_KEY_PART)) for p in parts]))


def rows_digest(columns: Sequence[str]) -> Column:
    """Aggregate: a digest of a set of rows that depends on their values and on how often each occurs, but
    not on their order. NULL and empty text differ."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])
    hashes = [F.sum(F.xxhash64(F.lit(seed), missing, *columns).cast("decimal(20,0)")) for seed in range(3)]
    return F.sha2(F.concat_ws(",", F.count(F.lit(1)).cast("string"), *[h.cast("string") for h in hashes]), 256)
