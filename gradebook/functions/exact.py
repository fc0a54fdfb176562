"""Exact decimal arithmetic for means and rates.

Spark's ``avg`` over decimals rounds at a fixed scale and ``avg`` over doubles
depends on summation order, so the reports sum exact integers (tenths of a
point, or scores scaled to six places), divide once and round half away from
zero with integer arithmetic. All helpers work on any integral or decimal
column and stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
# Comparison operands stay below 38 digits: Spark widens both sides of a
# decimal comparison to one type and, past 38 digits, drops fractional digits.
NARROW = "decimal(28,0)"


def _int_div(x: Column, y: Column) -> Column:
    """Floor of ``x / y`` for a positive ``y``, exact, as ``decimal(38,0)``."""
    return ((x - F.pmod(x, y)) / y).cast(WIDE)


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` must hold exact integers and ``den`` positive integers; the result
    is ``decimal(precision, scale)`` and null when ``den`` is null or zero.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    unit = 10 ** scale
    q = _int_div(F.abs(n) * (2 * unit) + d, d * 2)
    signed = F.when(n < 0, -q).otherwise(q)
    value = (signed / F.lit(Decimal(unit))).cast(f"decimal({precision},{scale})")
    return F.when(d > 0, value)


def ratio_at_least(num: Column, den: Column, threshold) -> Column:
    """Exact test ``num / den >= threshold`` for a positive ``den``."""
    return num.cast(NARROW) >= den.cast(NARROW) * F.lit(Decimal(str(threshold)))


def ratio_above(num: Column, den: Column, threshold) -> Column:
    """Exact test ``num / den > threshold`` for a positive ``den``."""
    return num.cast(NARROW) > den.cast(NARROW) * F.lit(Decimal(str(threshold)))


def ratio_below(num: Column, den: Column, threshold) -> Column:
    """Exact test ``num / den < threshold`` for a positive ``den``."""
    return num.cast(NARROW) < den.cast(NARROW) * F.lit(Decimal(str(threshold)))


def ratio_sort_key(num: Column, den: Column) -> Column:
    """A struct that orders like the exact fraction ``num / den`` (positive ``den``).

    Holds the floor of the fraction and eighteen further digits, so two
    fractions with denominators below 10^9 never compare equal unless they are.
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    whole = _int_div(n, d)
    rest = F.pmod(n, d) * (10 ** 18)
    return F.struct(whole.alias("whole"), _int_div(rest, d).alias("digits"))


def scaled_units(value: Column, scale: int = 6) -> Column:
    """A double rounded half up to ``scale`` places, as an exact integer count of units.

    Summing these integers is exact and independent of row order.
    """
    rounded = value.cast(f"decimal(38,{scale})")
    return (rounded * (10 ** scale)).cast(WIDE)
