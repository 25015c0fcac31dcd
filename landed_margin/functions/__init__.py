"""Column expressions: number and date parsing, rounding and display text."""

from landed_margin.functions.numbers import (
    number_or_zero,
    parse_number,
    round_half_even,
    rounded_mean,
    strip_ws,
    weighted_margin,
)
from landed_margin.functions.dates import (
    date_text,
    month_name,
    parse_order_date,
    quarter_label,
    with_calendar,
)
from landed_margin.functions.text import (
    distinct_list,
    grouped_integer,
    margin_band,
    percent_text,
    product_label,
    rupiah_text,
)

__all__ = [
    "date_text", "distinct_list", "grouped_integer", "margin_band", "month_name", "number_or_zero",
    "parse_number", "parse_order_date", "percent_text", "product_label",
    "quarter_label", "round_half_even", "rounded_mean", "rupiah_text", "strip_ws", "weighted_margin", "with_calendar",
]
