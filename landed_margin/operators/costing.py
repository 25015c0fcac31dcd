"""Freight allocation and landed-cost measures of every order line.

The chain is enrich -> allocate -> measure. Allocation needs whole orders: the
per-shipment tariff of an order is shared over all of its shipment-rated
units, so nothing may filter lines before :func:`allocate_freight`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.functions.numbers import number_or_zero, round_half_even
from landed_margin.operators import sql_parts as q
from landed_margin.operators.cleaning import (
    CLEAN_ORDER_LINES_SQL,
    IMPUTE_SACK_CAPACITY_SQL,
    clean_order_lines,
    impute_sack_capacity,
)
from landed_margin.schema import ALLOCATED_COLUMNS, ENRICHED_COLUMNS, FACT_COLUMNS
from landed_margin.sources.readers import SourceTables

SHIPMENT, SACK, NONE = "shipment", "sack", "none"


def basis_class(rate_basis: Column, cfg: CostingConfig = DEFAULT_CONFIG) -> Column:
    """'shipment', 'sack' or 'none' from a tariff's free-text basis.

    Case-insensitive substring match; a basis naming both words is charged
    per shipment, and a missing or unknown basis costs nothing.
    """
    b = F.lower(rate_basis)
    return (F.when(b.contains(cfg.shipment_keyword), F.lit(SHIPMENT))
            .when(b.contains(cfg.sack_keyword), F.lit(SACK))
            .otherwise(F.lit(NONE)))


def tariff_basis_classes(tariffs: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every tariff row with its rate as a number and its basis class."""
    return tariffs.select(
        "city", "rate_basis", "freight_rate",
        number_or_zero(F.col("freight_rate")).alias("freight_rate_value"),
        basis_class(F.col("rate_basis"), cfg).alias("basis_class"),
    )


def enrich_lines(lines: DataFrame, products: DataFrame, tariffs: DataFrame,
                 cfg: CostingConfig = DEFAULT_CONFIG, carried: tuple[str, ...] = ()) -> DataFrame:
    """Attach sack capacity and weight (by exact product_id) and the city tariff; the ``carried`` columns follow as they are.

    Both joins are left joins, so an unmatched line is kept once with default
    costing (capacity 1, rate 0), and a key listed twice in a master yields
    the line twice. A null city matches a null tariff city. Spark broadcasts
    masters that are small in bytes, so the order lines don't shuffle then.
    """
    prod = products.select("product_id", "units_per_sack", "unit_weight_g")
    tar = tariffs.select(
        F.col("city").alias("tariff_city"),
        number_or_zero(F.col("freight_rate")).alias("freight_rate"),
        "rate_basis", "freight_payer", "carrier",
    )
    joined = (lines
              .join(prod, "product_id", "left")
              .join(tar, F.col("city").eqNullSafe(F.col("tariff_city")), "left"))
    return joined.withColumns({
        "units_per_sack": F.coalesce(F.col("units_per_sack"), F.lit(cfg.fallback_capacity)),
        "freight_rate": F.coalesce(F.col("freight_rate"), F.lit(0.0)),
    }).select(*ENRICHED_COLUMNS, *carried)


def with_basis_class(enriched: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return enriched.withColumn("basis_class", basis_class(F.col("rate_basis"), cfg))


def order_shipment_qty(enriched: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units of each order on per-shipment tariffs, over all its cities.

    A plain aggregation: Spark adds partial sums map-side, so even an order
    holding a large share of all lines reaches the shuffle as a few rows.
    """
    return (with_basis_class(enriched, cfg)
            .where(F.col("basis_class") == SHIPMENT)
            .groupBy("order_id")
            .agg(F.sum("qty").alias("shipment_qty"),
                 F.count(F.lit(1)).alias("shipment_lines")))


def with_unit_freight(lines: DataFrame) -> DataFrame:
    """Freight per unit of enriched lines that have their basis class and their order's shipment units."""
    basis = F.col("basis_class")
    shared = F.when(F.coalesce(F.col("shipment_qty"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("shipment_qty"))
    freight = (F.when(basis == SHIPMENT, F.col("freight_rate") / shared)
               .when(basis == SACK, F.try_divide(F.col("freight_rate"), F.col("units_per_sack")))
               .otherwise(F.lit(0.0)))
    return lines.withColumn("unit_freight", freight).select(*ALLOCATED_COLUMNS)


def allocate_freight(enriched: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Freight per unit of every enriched line.

    Sack tariffs divide the rate by the units per sack (infinite capacity is
    free); shipment tariffs divide each line's own city rate by its order's
    shipment units; other lines pay nothing. Only lines on shipment tariffs are
    joined to the totals of their orders, so the others don't shuffle; adaptive
    execution splits an oversized order's partition in that join.
    """
    totals = order_shipment_qty(enriched, cfg).select("order_id", "shipment_qty")
    basis = F.col("basis_class")
    lines = with_basis_class(enriched, cfg)
    others = lines.where(basis != SHIPMENT).withColumn("shipment_qty", F.lit(None).cast("double"))
    return with_unit_freight(lines.where(basis == SHIPMENT).join(totals, "order_id", "left").unionByName(others))


def with_shipment_qty(lines: DataFrame, products: DataFrame, tariffs: DataFrame,
                      cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean lines with the shipment units of their orders, before they are enriched.

    Lines to cities without a per-shipment tariff get null and don't shuffle.
    """
    totals = order_shipment_qty(enrich_lines(lines, products, tariffs, cfg), cfg).select("order_id", "shipment_qty")
    cities = with_basis_class(tariffs, cfg).where(F.col("basis_class") == SHIPMENT).select(F.col("city").alias("tariff_city")).distinct()
    shipped = F.col("city").eqNullSafe(F.col("tariff_city"))
    others = lines.join(cities, shipped, "left_anti").withColumn("shipment_qty", F.lit(None).cast("double"))
    return lines.join(cities, shipped, "left_semi").join(totals, "order_id", "left").unionByName(others)


def cost_gathered_lines(lines: DataFrame, products: DataFrame, tariffs: DataFrame,
                        cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean lines -> sales fact rows gathered by region and month, the same rows as :func:`cost_lines` gives.

    Lines are gathered before they meet the masters, so what those add to every
    line isn't shuffled. A master too large to broadcast spreads the lines again.
    """
    gathered = with_shipment_qty(lines, products, tariffs, cfg).hint("rebalance", "region", "month")
    enriched = enrich_lines(gathered, products, tariffs, cfg, carried=("shipment_qty",))
    return line_profitability(with_unit_freight(with_basis_class(enriched, cfg)), cfg)


def line_profitability(allocated: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Landed cost, profit and margin of every allocated line: the sales fact.

    Revenue is the stated line total, while profit comes from the unit price,
    so revenue minus landed cost can differ from gross profit by design.
    The margin is rounded half to even to two places and is 0 without a
    positive price.
    """
    ulc = F.col("unit_cost") + F.col("unit_overhead") + F.col("unit_freight")
    return (allocated
            .withColumn("unit_overhead", F.lit(float(cfg.overhead_per_unit)))
            .withColumn("unit_landed_cost", ulc)
            .withColumn("unit_profit", F.col("unit_price") - F.col("unit_landed_cost"))
            .withColumns({
                "gross_profit": F.col("unit_profit") * F.col("qty"),
                "margin_pct": F.when(
                    F.col("unit_price") > F.lit(0.0),
                    round_half_even(F.col("unit_profit") / F.col("unit_price") * F.lit(100.0)),
                ).otherwise(F.lit(0.0)),
                "revenue": F.col("line_total"),
                "landed_cost": F.col("unit_landed_cost") * F.col("qty"),
            })
            .withColumn("total_profit", F.col("gross_profit"))
            .select(*FACT_COLUMNS))


def enriched_from_sources(src: SourceTables, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean the sources and enrich every clean line."""
    return enrich_lines(clean_order_lines(src.order_lines, cfg),
                        impute_sack_capacity(src.product_master, cfg),
                        src.freight_tariffs, cfg)


def cost_lines(clean_lines: DataFrame, products: DataFrame, tariffs: DataFrame,
               cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Clean lines -> sales fact rows (products as cleaned by impute_sack_capacity)."""
    return line_profitability(allocate_freight(enrich_lines(clean_lines, products, tariffs, cfg), cfg), cfg)


def costed_from_sources(src: SourceTables, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """The sales fact computed from the four sources (unstored)."""
    return line_profitability(allocate_freight(enriched_from_sources(src, cfg), cfg), cfg)


# Reference SQL (DuckDB): the whole costing chain as common table expressions.
FACT_CTES = f"""
clean AS ({CLEAN_ORDER_LINES_SQL}),
products AS ({IMPUTE_SACK_CAPACITY_SQL}),
tariffs AS (
  SELECT city AS tariff_city, {q.number_or_zero('freight_rate')} AS freight_rate,
         rate_basis, freight_payer, carrier
  FROM freight_tariffs
),
enriched AS (
  SELECT c.*, coalesce(p.units_per_sack, 1.0) AS units_per_sack, p.unit_weight_g,
         coalesce(t.freight_rate, 0.0) AS freight_rate, t.rate_basis, t.freight_payer, t.carrier
  FROM clean c
  LEFT JOIN products p ON c.product_id = p.product_id
  LEFT JOIN tariffs t ON c.city IS NOT DISTINCT FROM t.tariff_city
),
classified AS (
  SELECT *, CASE WHEN lower(rate_basis) LIKE '%pengiriman%' THEN 'shipment'
                 WHEN lower(rate_basis) LIKE '%karung%' THEN 'sack' ELSE 'none' END AS basis_class
  FROM enriched
),
ship_totals AS (
  SELECT order_id, sum(qty) AS shipment_qty, count(*) AS shipment_lines
  FROM classified WHERE basis_class = 'shipment' GROUP BY order_id
),
allocated AS (
  SELECT c.*, CASE
      WHEN c.basis_class = 'shipment' THEN c.freight_rate /
           CASE WHEN s.shipment_qty IS NULL OR s.shipment_qty = 0 THEN 1.0 ELSE s.shipment_qty END
      WHEN c.basis_class = 'sack' THEN c.freight_rate / c.units_per_sack
      ELSE 0.0 END AS unit_freight
  FROM classified c LEFT JOIN ship_totals s ON c.order_id = s.order_id
),
measured AS (
  SELECT *, 0.0 AS unit_overhead, unit_cost + 0.0 + unit_freight AS unit_landed_cost
  FROM allocated
),
fact AS (
  SELECT {', '.join(c for c in FACT_COLUMNS[:FACT_COLUMNS.index('unit_overhead')])},
         unit_overhead, unit_landed_cost,
         unit_price - unit_landed_cost AS unit_profit,
         (unit_price - unit_landed_cost) * qty AS gross_profit,
         CASE WHEN unit_price > 0 THEN {q.round2('(unit_price - unit_landed_cost) / unit_price * 100')}
              ELSE 0.0 END AS margin_pct,
         line_total AS revenue,
         unit_landed_cost * qty AS landed_cost,
         (unit_price - unit_landed_cost) * qty AS total_profit
  FROM measured
)"""

ENRICH_LINES_SQL = f"WITH {FACT_CTES} SELECT {', '.join(ENRICHED_COLUMNS)} FROM enriched"
TARIFF_BASIS_CLASSES_SQL = f"""
SELECT city, rate_basis, freight_rate, {q.number_or_zero('freight_rate')} AS freight_rate_value,
       CASE WHEN lower(rate_basis) LIKE '%pengiriman%' THEN 'shipment'
            WHEN lower(rate_basis) LIKE '%karung%' THEN 'sack' ELSE 'none' END AS basis_class
FROM freight_tariffs"""
ORDER_SHIPMENT_QTY_SQL = f"WITH {FACT_CTES} SELECT * FROM ship_totals"
ALLOCATE_FREIGHT_SQL = f"WITH {FACT_CTES} SELECT {', '.join(ALLOCATED_COLUMNS)} FROM allocated"
LINE_PROFITABILITY_SQL = f"WITH {FACT_CTES} SELECT * FROM fact"
