"""Exact half-up rounding of ratios of whole numbers.

Rounding a floating-point quotient can land on the wrong side of a half (201/200 is stored
just below 1.005). These helpers round the exact rational value instead, using integral
division over DECIMAL(38, 0), and return NULL for a NULL or zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_D = "decimal(38,0)"


def exact_product(a: str, b: str) -> Column:
    """The product of two whole-number columns, which may exceed BIGINT."""
    return F.col(a).cast(_D) * F.col(b).cast(_D)


def _round_half_up(num: Column, den: Column, scale: int, factor: int) -> Column:
    """round_half_up(factor * num / den, scale) for num >= 0, den > 0; NULL when den is 0."""
    unit = 10**scale
    n = num.cast(_D) * F.lit(2 * factor * unit).cast(_D) + den.cast(_D)
    d = den.cast(_D) * F.lit(2).cast(_D)
    # (n - n mod d) / d is a whole number, so the decimal division is exact.
    q = F.when(den != 0, ((n - F.pmod(n, d)) / d).cast("bigint"))
    return q.cast("double") / F.lit(float(unit))


def half_up_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """num / den rounded half up to `scale` decimals, for non-negative whole numbers."""
    return _round_half_up(num, den, scale, 1)


def half_up_percent(num: Column, den: Column, scale: int = 2) -> Column:
    """100 * num / den rounded half up to `scale` decimals, for non-negative whole numbers."""
    return _round_half_up(num, den, scale, 100)
