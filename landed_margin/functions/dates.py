"""Order-date parsing and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landed_margin.config import MONTH_NAMES_ID
from landed_margin.functions.numbers import strip_ws

# Accepted order-date layouts: 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS[.fraction]'.
ORDER_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


def parse_order_date(c: Column) -> Column:
    """Timestamp (no zone) of a trimmed ISO date or date-time, else null.

    A well-formed text that is no real calendar time (``2025-02-30``) is null
    too; the line itself stays.
    """
    t = strip_ws(c)
    return F.when(t.rlike(ORDER_DATE_PATTERN), t.try_cast("timestamp_ntz"))


def month_name(month: Column, names: tuple[str, ...] = MONTH_NAMES_ID) -> Column:
    """Name of month 1-12 from ``names``; null for a null month."""
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), month)


def quarter_label(date: Column) -> Column:
    """'Q1' .. 'Q4' of a date, null for a null date."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def with_calendar(df: DataFrame, date_col: str = "order_date",
                  names: tuple[str, ...] = MONTH_NAMES_ID) -> DataFrame:
    """Add month, month_name, year and quarter derived from ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        "month": F.month(d),
        "month_name": month_name(F.month(d), names),
        "year": F.year(d),
        "quarter": quarter_label(d),
    })


def date_text(date: Column, pattern: str = "dd MMM yyyy") -> Column:
    """Date as display text, e.g. '03 May 2025' (English month abbreviations)."""
    return F.date_format(date, pattern)
