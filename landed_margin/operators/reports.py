"""Finished reports: display text, flags and the load profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.functions.dates import date_text
from landed_margin.functions.numbers import round_half_even
from landed_margin.functions.text import grouped_integer, margin_band, percent_text, rupiah_text
from landed_margin.operators import sql_parts as q
from landed_margin.operators.cleaning import CLEAN_ORDER_LINES_SQL as CLEAN_ORDER_LINES_SQL_REF
from landed_margin.operators.cleaning import clean_order_lines
from landed_margin.operators.products import CUSTOMER_LOYALTY_SQL as CUSTOMER_LOYALTY_SQL_REF
from landed_margin.operators.products import PRODUCTS_CTES
from landed_margin.operators.regional import KPI_SUMMARY_SQL, PROVINCE_PROFITABILITY_SQL
from landed_margin.operators.slicing import SLICE_CTES
from landed_margin.sources.readers import SourceTables

_col = F.col


def kpi_report(kpis: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The headline row as display text, with a profit flag and margin band."""
    return kpis.select(
        rupiah_text(_col("revenue")).alias("revenue_text"),
        rupiah_text(_col("landed_cost")).alias("landed_cost_text"),
        rupiah_text(_col("gross_profit")).alias("gross_profit_text"),
        percent_text(_col("avg_margin_pct")).alias("avg_margin_text"),
        grouped_integer(_col("volume")).alias("volume_text"),
        grouped_integer(_col("orders")).alias("orders_text"),
        (_col("gross_profit") >= F.lit(0.0)).alias("profitable"),
        margin_band(_col("avg_margin_pct"), cfg.high_margin, cfg.low_margin).alias("margin_band"),
    )


def province_report(provinces: DataFrame) -> DataFrame:
    """The province table as displayed: compact rupiah amounts, margin to two places."""
    return provinces.select(
        "region", "province",
        rupiah_text(_col("revenue")).alias("revenue_text"),
        rupiah_text(_col("landed_cost")).alias("landed_cost_text"),
        rupiah_text(_col("gross_profit")).alias("gross_profit_text"),
        round_half_even(_col("avg_margin_pct")).alias("margin_pct"),
    )


def loyalty_report(customers: DataFrame) -> DataFrame:
    """The loyalty table as displayed, with units, revenue and margin as text."""
    return customers.select(
        "region", "customer_id", "customer_name", "city", "orders",
        grouped_integer(_col("volume"), " unit").alias("volume_text"),
        rupiah_text(_col("revenue")).alias("revenue_text"),
        percent_text(_col("avg_margin_pct")).alias("margin_text"),
        "models",
    )


def top_products_report(top: DataFrame) -> DataFrame:
    """Top-five bars with their caption of profit and margin."""
    caption = F.concat(rupiah_text(_col("gross_profit")), F.lit("  |  GPM: "),
                       percent_text(_col("avg_margin_pct")))
    return top.select("region", "rank", "product_label", "margin_band", caption.alias("caption"))


def region_insight(best: DataFrame, weakest: DataFrame) -> DataFrame:
    """Per region, the facts of the automatic insight: best performer with
    profit, margin and units, and the weakest product with its margin."""
    b = best.select(
        "region",
        _col("product_label").alias("best_label"),
        rupiah_text(_col("gross_profit")).alias("best_profit_text"),
        percent_text(_col("avg_margin_pct")).alias("best_margin_text"),
        _col("volume").cast("bigint").alias("best_units"))
    w = weakest.select(
        "region",
        _col("product_label").alias("weakest_label"),
        percent_text(_col("avg_margin_pct")).alias("weakest_margin_text"))
    return b.join(w, "region", "full")


def costing_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` costed lines in landing order, for a quick visual check."""
    order = [F.asc_nulls_first(c) for c in ("loaded_at", "order_id", "product_id", "city", "unit_freight")]
    return (fact.orderBy(*order).limit(n)
            .select("product_id", "city", "unit_cost", "unit_freight", "unit_landed_cost", "margin_pct"))


def load_profile(src: SourceTables, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows delivered per source, clean order lines, and the period covered."""
    no_ts = F.lit(None).cast("timestamp_ntz")
    no_text = F.lit(None).cast("string")

    def master(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"), "row_count",
            no_ts.alias("first_order_date"), no_ts.alias("last_order_date"),
            no_text.alias("first_date_text"), no_text.alias("last_date_text"))

    lines = (clean_order_lines(src.order_lines, cfg)
             .agg(F.count(F.lit(1)).alias("row_count"),
                  F.min("order_date").alias("first_order_date"),
                  F.max("order_date").alias("last_order_date"))
             .select(F.lit("order_lines").alias("source"), "row_count",
                     "first_order_date", "last_order_date",
                     date_text(_col("first_order_date")).alias("first_date_text"),
                     date_text(_col("last_order_date")).alias("last_date_text")))
    return (master("product_master", src.product_master)
            .unionByName(master("freight_tariffs", src.freight_tariffs))
            .unionByName(master("customer_master", src.customer_master))
            .unionByName(lines))


KPI_REPORT_SQL = f"""WITH k AS ({KPI_SUMMARY_SQL})
SELECT {q.rupiah('revenue')} AS revenue_text, {q.rupiah('landed_cost')} AS landed_cost_text,
       {q.rupiah('gross_profit')} AS gross_profit_text, {q.percent('avg_margin_pct')} AS avg_margin_text,
       format('{{:,.0f}}', volume) AS volume_text, format('{{:,}}', orders) AS orders_text,
       gross_profit >= 0 AS profitable, {q.band('avg_margin_pct')} AS margin_band
FROM k"""

PROVINCE_REPORT_SQL = f"""WITH p AS ({PROVINCE_PROFITABILITY_SQL})
SELECT region, province, {q.rupiah('revenue')} AS revenue_text, {q.rupiah('landed_cost')} AS landed_cost_text,
       {q.rupiah('gross_profit')} AS gross_profit_text, {q.round2('avg_margin_pct')} AS margin_pct
FROM p"""

TOP_PRODUCTS_REPORT_SQL = f"""WITH {PRODUCTS_CTES}
SELECT region, rank, product_label, {q.band('avg_margin_pct')} AS margin_band,
       {q.rupiah('gross_profit')} || '  |  GPM: ' || {q.percent('avg_margin_pct')} AS caption
FROM by_profit WHERE rank <= 5"""

REGION_INSIGHT_SQL = f"""WITH {PRODUCTS_CTES}
SELECT b.region, b.product_label AS best_label, {q.rupiah('b.gross_profit')} AS best_profit_text,
       {q.percent('b.avg_margin_pct')} AS best_margin_text, CAST(trunc(b.volume) AS BIGINT) AS best_units,
       w.product_label AS weakest_label, {q.percent('w.avg_margin_pct')} AS weakest_margin_text
FROM by_profit b JOIN by_margin w ON b.region = w.region AND w.rank = 1
WHERE b.rank = 1"""

COSTING_PREVIEW_SQL = f"""WITH {SLICE_CTES}
SELECT product_id, city, unit_cost, unit_freight, unit_landed_cost, margin_pct FROM fact
ORDER BY loaded_at NULLS FIRST, order_id NULLS FIRST, product_id NULLS FIRST, city NULLS FIRST,
         unit_freight NULLS FIRST
LIMIT 5"""

LOAD_PROFILE_SQL = f"""WITH clean AS ({CLEAN_ORDER_LINES_SQL_REF})
SELECT 'product_master' AS source, count(*) AS row_count, NULL::TIMESTAMP AS first_order_date,
       NULL::TIMESTAMP AS last_order_date, NULL::VARCHAR AS first_date_text, NULL::VARCHAR AS last_date_text
FROM product_master
UNION ALL SELECT 'freight_tariffs', count(*), NULL, NULL, NULL, NULL FROM freight_tariffs
UNION ALL SELECT 'customer_master', count(*), NULL, NULL, NULL, NULL FROM customer_master
UNION ALL SELECT 'order_lines', count(*), min(order_date), max(order_date),
       strftime(min(order_date), '%d %b %Y'), strftime(max(order_date), '%d %b %Y') FROM clean"""

LOYALTY_REPORT_SQL = f"""WITH c AS ({CUSTOMER_LOYALTY_SQL_REF})
SELECT region, customer_id, customer_name, city, orders,
       format('{{:,.0f}}', volume) || ' unit' AS volume_text, {q.rupiah('revenue')} AS revenue_text,
       {q.percent('avg_margin_pct')} AS margin_text, models
FROM c"""
