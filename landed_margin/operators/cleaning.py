"""Cleaning of the uploaded order lines and of the product sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.functions.dates import parse_order_date, with_calendar
from landed_margin.functions.numbers import number_or_zero, parse_number
from landed_margin.operators import sql_parts as q
from landed_margin.schema import CLEAN_LINE_COLUMNS, ORDER_LINE_FIELDS

KEY_COLUMNS = ("order_id", "customer_id", "product_id")
RAW_COLUMNS = [n for n, _ in ORDER_LINE_FIELDS]


def _keys_present():
    cond = F.lit(True)
    for k in KEY_COLUMNS:
        cond = cond & F.col(k).isNotNull()
    return cond


def clean_order_lines(lines: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG, carried: tuple[str, ...] = ()) -> DataFrame:
    """Typed, valid order lines with calendar columns, followed by the ``carried`` ones as they are.

    ``lines`` is the output of ``read_order_lines`` (missing markers already
    null). A line is kept when its three keys are present and its quantity is
    a number above 0; returns, zeros and text quantities are dropped before
    any costing. Prices and costs that are not numbers count as 0, a bad date
    leaves the calendar columns null, and a missing category becomes 'nan'.
    """
    qty = parse_number(F.col("qty"))
    kept = lines.where(_keys_present() & (qty > F.lit(0.0)))
    typed = kept.withColumns({
        "order_date": parse_order_date(F.col("order_date")),
        "qty": parse_number(F.col("qty")),
        "unit_price": number_or_zero(F.col("unit_price")),
        "line_total": number_or_zero(F.col("line_total")),
        "unit_cost": number_or_zero(F.col("unit_cost")),
        "category": F.coalesce(F.col("category"), F.lit("nan")),
    })
    return with_calendar(typed, "order_date", cfg.month_names).select(*CLEAN_LINE_COLUMNS, *carried)


def rejection_reason():
    """'missing_key', 'bad_qty' or null (the line is kept) for a read order line."""
    qty = parse_number(F.col("qty"))
    return (F.when(~_keys_present(), F.lit("missing_key"))
            .when(qty.isNull() | (qty <= F.lit(0.0)), F.lit("bad_qty")))


def rejected_order_lines(lines: DataFrame) -> DataFrame:
    """The read order lines that cleaning drops, as read, with the reason.

    Together with :func:`clean_order_lines` it accounts for every input row
    exactly once.
    """
    return (lines.select(*RAW_COLUMNS, rejection_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def impute_sack_capacity(products: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fill an empty units-per-sack with sack weight / unit weight.

    A unit weight of 0 gives infinite capacity (freight-free), a missing
    weight leaves the capacity missing, and an explicit capacity of 0 then
    becomes missing. Nothing is floored; every other column is unchanged.
    """
    w = F.col("unit_weight_g")
    derived = F.when(w == F.lit(0.0), F.lit(float("inf"))).otherwise(F.lit(cfg.sack_grams) / w)
    filled = F.coalesce(F.col("units_per_sack"), derived)
    return products.withColumn("units_per_sack", F.nullif(filled, F.lit(0.0)))


# Reference SQL (DuckDB) over the raw ``order_lines`` table.
_RAW_TEXT = [n for n, _ in ORDER_LINE_FIELDS if n != "loaded_at"]
READ_ORDER_LINES_SQL = (
    "SELECT " + ", ".join(f"{q.missing_to_null(c)} AS {c}" for c in _RAW_TEXT)
    + ", loaded_at FROM order_lines"
)

CLEAN_ORDER_LINES_SQL = f"""
WITH read_lines AS ({READ_ORDER_LINES_SQL}),
typed AS (
  SELECT *, {q.order_date('order_date')} AS order_ts, {q.number('qty')} AS qty_num
  FROM read_lines
)
SELECT order_id, order_ts AS order_date,
       CAST(month(order_ts) AS INTEGER) AS month,
       {q.month_name('month(order_ts)')} AS month_name,
       CAST(year(order_ts) AS INTEGER) AS year,
       'Q' || CAST(quarter(order_ts) AS VARCHAR) AS quarter,
       customer_id, customer_name, region, province, city, product_id, model,
       coalesce(category, 'nan') AS category,
       qty_num AS qty,
       {q.number_or_zero('unit_price')} AS unit_price,
       {q.number_or_zero('line_total')} AS line_total,
       {q.number_or_zero('unit_cost')} AS unit_cost,
       remarks, source_file, loaded_at
FROM typed
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND qty_num > 0
"""

REJECTED_ORDER_LINES_SQL = f"""
WITH read_lines AS ({READ_ORDER_LINES_SQL}),
tagged AS (
  SELECT *, CASE
      WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL THEN 'missing_key'
      WHEN {q.number('qty')} IS NULL OR {q.number('qty')} <= 0 THEN 'bad_qty' END AS reason
  FROM read_lines
)
SELECT * FROM tagged WHERE reason IS NOT NULL
"""

IMPUTE_SACK_CAPACITY_SQL = """
SELECT product_id, model, model_category, unit_weight_g,
       nullif(coalesce(units_per_sack,
              CASE WHEN unit_weight_g = 0 THEN 'inf'::DOUBLE ELSE 10000.0 / unit_weight_g END),
              0) AS units_per_sack,
       list_price
FROM product_master
"""
