"""Reusable SQL snippets (DuckDB dialect) for the reference queries that tests
compare the DataFrame operators with."""

from __future__ import annotations

from landed_margin.config import MISSING_MARKERS, MONTH_NAMES_ID

NUMERAL_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?$"


WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def trim_ws(expr: str) -> str:
    return f"trim({expr}, {WS})"


def missing_to_null(col: str) -> str:
    markers = ", ".join(f"'{m}'" for m in MISSING_MARKERS)
    t = trim_ws(col)
    return f"CASE WHEN {t} = '' OR {t} IN ({markers}) THEN NULL ELSE {col} END"


def number(expr: str) -> str:
    t = trim_ws(expr)
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (f"CASE WHEN regexp_matches({t}, '{NUMERAL_RE}') AND NOT isnan({v}) "
            f"AND NOT isinf({v}) THEN {v} END")


def number_or_zero(expr: str) -> str:
    return f"coalesce({number(expr)}, 0.0)"


def order_date(expr: str) -> str:
    t = trim_ws(expr)
    return f"CASE WHEN regexp_matches({t}, '{DATE_RE}') THEN TRY_CAST({t} AS TIMESTAMP) END"


def month_name(month_expr: str) -> str:
    names = ", ".join(f"'{n}'" for n in MONTH_NAMES_ID)
    return f"[{names}][{month_expr}]"


def round2(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100 + 0.0)"


def weighted_margin(profit_sum: str, revenue_sum: str) -> str:
    return f"{round2(f'{profit_sum} / nullif({revenue_sum}, 0) * 100')}"


def rupiah(expr: str) -> str:
    x = expr
    return (f"('Rp ' || CASE WHEN {x} >= 1e9 THEN format('{{:.2f}}', {x} / 1e9) || 'M' "
            f"WHEN {x} >= 1e6 THEN format('{{:.1f}}', {x} / 1e6) || 'jt' "
            f"WHEN {x} >= 1e3 THEN format('{{:.1f}}', {x} / 1e3) || 'rb' "
            f"ELSE format('{{:,.0f}}', {x}) END)")


def percent(expr: str) -> str:
    return f"(format('{{:.1f}}', {expr}) || '%')"


def band(expr: str) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} >= 30 THEN 'high' "
            f"WHEN {expr} >= 10 THEN 'medium' ELSE 'low' END")
