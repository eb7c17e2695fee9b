"""Casts between the raw source types and the warehouse types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money and distance are stored as exact decimals in the warehouse.
MONEY_TYPE = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number_or_null(c: Column | str) -> Column:
    """The whole number held by a text (or numeric) value, NULL when it holds none.

    ``'12'`` and ``' 12'`` give 12; ``'1.0'``, ``'NA'``, ``' '`` and ``'unknown'`` give NULL.
    The result does not depend on the session's ANSI setting."""
    return _col(c).try_cast("bigint")


def whole_number_strict(c: Column | str, what: str) -> Column:
    """Like :func:`whole_number_or_null`, but a non-NULL value that is not a whole number
    stops the job with an error naming ``what`` and the offending value."""
    c = _col(c)
    parsed = c.try_cast("bigint")
    return F.when(c.isNull(), F.lit(None).cast("bigint")).when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot convert {what} to a whole number: '"), c.cast("string"), F.lit("'"))).cast(
            "bigint"
        )
    )


def float_id_to_whole(c: Column | str) -> Column:
    """A zone id stored as a float (``47.0``) as a whole number, rounding before the cast so
    that a value such as ``2.9999999`` does not truncate to 2."""
    return F.round(_col(c)).cast("bigint")


def exact_decimal(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    """A double as the decimal of its shortest decimal form (``0.1`` stays ``0.1``)."""
    return _col(c).cast(dtype)


def flag_to_boolean(c: Column | str) -> Column:
    """A 0/1 flag as a boolean; any non-zero value is true, NULL stays NULL."""
    return _col(c) != F.lit(0)


def text_to_timestamp(c: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse zone-less timestamp text; NULL stays NULL."""
    return F.to_timestamp_ntz(_col(c), F.lit(pattern))


def double_as_text(c: Column | str) -> Column:
    """A double rendered as text the way the loaders print it (``1.0``)."""
    return _col(c).cast("string")


def strict_cast(c: Column | str, dtype: str, what: str | None = None) -> Column:
    """Cast to ``dtype``; a non-NULL value that does not convert stops the job, whatever the
    session's ANSI setting. For whole numbers, text must hold a whole number ('1.0' fails)."""
    c = _col(c)
    parsed = c.try_cast(dtype)
    label = what or "value"
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot convert {label} to {dtype}: '"), c.cast("string"), F.lit("'"))).cast(dtype)
    )


def safe_cast(c: Column | str, dtype: str) -> Column:
    """Cast to ``dtype``; a value that does not convert becomes NULL."""
    return _col(c).try_cast(dtype)


def coalesce_default(c: Column | str, value) -> Column:
    """Replace NULL by a constant."""
    return F.coalesce(_col(c), F.lit(value))
