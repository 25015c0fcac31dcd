"""Parsing typed-in numbers and NumPy-style rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction, optional exponent.
NUMERAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# Characters trimmed as white space: blank, tab, line feed, carriage return,
# form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\x0b"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def parse_number(c: Column) -> Column:
    """Double value of a text that is a decimal numeral after trimming, else null.

    ``' 40 '`` and ``'1.5e2'`` are numbers; ``'x'``, ``'NaN'``, ``'12d'`` and
    ``'Rp 2.500'`` are not. The pattern guard matters: a bare cast would accept
    ``'12d'``, ``'NaN'`` and ``'Infinity'``. A numeral beyond the double range
    is treated as no number, so every parsed value is finite.
    """
    t = strip_ws(c)
    v = t.try_cast("double")
    return F.when(t.rlike(NUMERAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def number_or_zero(c: Column) -> Column:
    """As :func:`parse_number`, with 0 for anything that is not a number."""
    return F.coalesce(parse_number(c), F.lit(0.0))


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round as NumPy does: scale, round half to even, scale back; never -0."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def rounded_mean(column: str, places: int = 2) -> Column:
    """Aggregate: mean of a column whose values are rounded to ``places``.

    They are added up as whole numbers, so the mean is exact in any order.
    """
    scale = float(10 ** places)
    return F.avg(F.rint(F.col(column) * F.lit(scale))) / F.lit(scale)


def weighted_margin(profit_sum: Column, revenue_sum: Column) -> Column:
    """Ratio of sums as a percentage to two places; null when revenue sums to 0."""
    return round_half_even(F.try_divide(profit_sum, revenue_sum) * F.lit(100.0))
