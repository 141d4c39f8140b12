"""Exact money arithmetic and rounding.

Amounts stay decimal end to end.  Ratios are computed from unrounded sums and
rounded once, half away from zero, with integer arithmetic so that no
intermediate rounding of Spark's decimal division can move the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = "decimal(38,0)"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def revenue(amount: Column | str = "amount_mad", rate: Column | str = "commission_rate") -> Column:
    """Commission earned on one payment: amount x rate, exact (decimal(16,6))."""
    return col_(amount) * col_(rate)


def round_money(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero and widen to decimal(38, places)."""
    return F.round(col_(c), places).cast(f"decimal(38,{places})")


def _units(c: Column) -> Column:
    # Every measure here has at most 6 decimals, so this is an exact integer.
    return (c.cast("decimal(38,6)") * F.lit(1000000)).cast(_UNITS)


def round_ratio(num: Column | str, den: Column | str, places: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded once to ``places`` decimals, half away from zero.

    Null when either side is null or the denominator is zero.  The quotient is
    formed as ``floor((2A + B) / 2B)`` over integers and corrected by exact
    multiplication, so the result is exact for any magnitude that fits 38 digits.
    """
    n = _units(col_(num))
    d = _units(col_(den))
    a = (F.abs(n) * F.lit(factor * 10 ** places)).cast(_UNITS)
    b = F.abs(d)
    top = (a * 2 + b).cast(_UNITS)
    bottom = (b * 2).cast(_UNITS)
    k0 = F.floor(F.try_divide(top, bottom)).cast(_UNITS)
    k1 = F.when((k0 * bottom).cast(_UNITS) > top, k0 - 1).otherwise(k0).cast(_UNITS)
    k = F.when(((k1 + 1) * bottom).cast(_UNITS) <= top, k1 + 1).otherwise(k1).cast(_UNITS)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -k).otherwise(k)
    scaled = (signed.cast(f"decimal(38,{places})") / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(d != 0, scaled)


def pct(num: Column | str, den: Column | str, places: int) -> Column:
    """100 x num / den, rounded once (see :func:`round_ratio`)."""
    return round_ratio(num, den, places, factor=100)


def null_to_sentinel(c: Column | str, value: int = -1) -> Column:
    """Write a nullable integer id as ``value`` where it is null (CSV exchange format)."""
    return F.coalesce(col_(c), F.lit(value))


def sentinel_to_null(c: Column | str, value: int = -1) -> Column:
    """Read an integer id back from text such as ``1``, ``1.0`` or ``-1``; ``value`` becomes null.

    The text goes through a double because exported ids of a nullable column
    are often written with a fractional part.  A real id equal to ``value``
    also becomes null.
    """
    as_int = col_(c).cast("string").cast("double").cast("bigint")
    return F.when(as_int != value, as_int)
