"""Display text, bands and list columns used by the finished reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fmt(x: Column, pattern: str) -> Column:
    # SQL format_number with a pattern: no grouping, half-even on the exact binary value.
    return F.call_function("format_number", x, F.lit(pattern))


def rupiah_text(x: Column) -> Column:
    """Compact rupiah text: 'M' (1e9, two decimals), 'jt' (1e6) and 'rb' (1e3,
    one decimal), else the grouped integer with its sign.

    The unit is chosen before rounding, so 999,999 reads 'Rp 1000.0rb'; amounts
    below 1,000, negative ones included, are never shortened.
    """
    body = (
        F.when(x >= F.lit(1e9), F.concat(_fmt(x / F.lit(1e9), "0.00"), F.lit("M")))
        .when(x >= F.lit(1e6), F.concat(_fmt(x / F.lit(1e6), "0.0"), F.lit("jt")))
        .when(x >= F.lit(1e3), F.concat(_fmt(x / F.lit(1e3), "0.0"), F.lit("rb")))
        .otherwise(F.format_number(x, 0))
    )
    return F.concat(F.lit("Rp "), body)


def percent_text(x: Column) -> Column:
    """Percentage with one decimal and a '%' sign, e.g. '18.3%'."""
    return F.concat(_fmt(x, "0.0"), F.lit("%"))


def grouped_integer(x: Column, suffix: str = "") -> Column:
    """Integer text with ',' thousands grouping and an optional suffix."""
    return F.concat(F.format_number(x, 0), F.lit(suffix)) if suffix else F.format_number(x, 0)


def margin_band(x: Column, high: float = 30.0, low: float = 10.0) -> Column:
    """'high' from ``high`` (inclusive), 'medium' from ``low``, else 'low'."""
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(x >= F.lit(high), "high").when(x >= F.lit(low), "medium").otherwise("low"))


def product_label(model: Column, category: Column) -> Column:
    """'model [category]'."""
    return F.concat(model, F.lit(" ["), category, F.lit("]"))


def distinct_list(c: Column, sep: str) -> Column:
    """Aggregate: distinct non-null values in code-point order joined by ``sep``;
    null when the group has none."""
    values = F.array_sort(F.collect_set(c))
    return F.when(F.size(values) > 0, F.array_join(values, sep))
