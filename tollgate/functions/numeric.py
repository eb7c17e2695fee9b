"""Exact rounding of money aggregates and percentages.

Doubles summed in different orders give different results, and rounding a rounded value twice
can move a half-cent. Money aggregates are therefore summed as decimals, and means and
percentages are rounded half away from zero with exact integer arithmetic before they become
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, digits: int) -> Column:
    """Round a double half away from zero on its shortest decimal form (1.005 → 1.01)."""
    return F.round(c, digits)


def decimal_of(c: Column, digits: int = 2) -> Column:
    """A money value as a decimal with ``digits`` places."""
    return c.cast(f"decimal(38,{digits})")


def exact_sum(c: Column, digits: int = 2) -> Column:
    """Aggregate: exact sum of the non-NULL values, read as decimals of ``digits`` places,
    returned as a double; NULL when every value is NULL."""
    return F.sum(decimal_of(c, digits)).cast("double")


def exact_mean(c: Column, digits: int = 2, input_digits: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL values rounded half away from zero to ``digits``
    places, as a double; NULL when there are none.

    Values are read as decimals with ``input_digits`` places (money in cents by default)."""
    dec = decimal_of(c, input_digits)
    return rounded_ratio(F.sum(dec), F.count(dec), digits, input_digits)


def floor_divide(num: Column, den: Column) -> Column:
    """``floor(num / den)`` for a non-negative decimal ``num`` and a positive whole ``den``.

    Decimal division rounds its quotient at a fixed scale, which can carry it up to the next
    whole number; the result is corrected by one step when that happened."""
    approx = F.floor(num / den)
    return F.when(approx * den > num, approx - F.lit(1)).otherwise(approx)


def rounded_ratio(num: Column, den: Column, digits: int, num_digits: int = 6) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` places, as a double.

    ``den`` is a count and ``num`` is exact at ``num_digits`` places. Computed as
    ``floor((2·|num|·10^d + den) / (2·den))`` units of ``10^-d``, so no intermediate rounding
    can move a half. NULL when ``den`` is 0 or NULL or ``num`` is NULL."""
    scale = 10**digits
    den_dec = den.cast("decimal(20,0)")
    # decimal(28, d) times a 5-digit factor stays within 38 digits, so Spark keeps all d decimals
    # instead of trimming the scale to fit.
    factor = F.lit(2 * scale).cast("decimal(5,0)")
    numerator = F.abs(num).cast(f"decimal(28,{num_digits})") * factor + den_dec
    units = floor_divide(numerator, den_dec * F.lit(2))
    signed = F.when(num < 0, -units).otherwise(units)
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(None).cast("double")).otherwise(
        signed.cast("double") / F.lit(float(scale))
    )


def percent(part: Column, whole: Column, digits: int) -> Column:
    """``part × 100 / whole`` for non-negative counts, rounded half away from zero to ``digits``
    places, exactly."""
    return rounded_ratio(part.cast("decimal(38,0)") * F.lit(100), whole, digits)


def unrounded_percent(part: Column, whole: Column) -> Column:
    """``part × 100 / whole`` as an unrounded double; NULL when ``whole`` is 0 (nothing to take a
    share of)."""
    return F.when(whole != 0, part.cast("double") * F.lit(100.0) / whole.cast("double"))
