"""The three published report views over all reportable lines.

Unlike the dashboard reports, the views keep null group values as groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landed_margin.functions.numbers import rounded_mean
from landed_margin.functions.text import distinct_list
from landed_margin.operators import sql_parts as q
from landed_margin.operators.slicing import SLICE_CTES, reportable

_col = F.col

VIEW_NAMES = ("regional_profitability", "product_region_fit", "customer_loyalty")


def regional_profitability_view(fact: DataFrame) -> DataFrame:
    """Orders, units, money and means by region, province, month and quarter."""
    return (reportable(fact)
            .groupBy("region", "province", "month", "month_name", "quarter")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("qty").alias("volume"),
                 F.sum("revenue").alias("revenue"),
                 F.sum("landed_cost").alias("landed_cost"),
                 F.sum("gross_profit").alias("gross_profit"),
                 rounded_mean("margin_pct").alias("avg_margin_pct"),
                 F.avg("unit_freight").alias("avg_unit_freight")))


def product_region_fit_view(fact: DataFrame) -> DataFrame:
    """Units, money and means by region, province, product and month."""
    return (reportable(fact)
            .groupBy("region", "province", "product_id", "model", "category", "month", "month_name")
            .agg(F.sum("qty").alias("volume"),
                 F.sum("revenue").alias("revenue"),
                 F.sum("landed_cost").alias("landed_cost"),
                 F.sum("gross_profit").alias("gross_profit"),
                 rounded_mean("margin_pct").alias("avg_margin_pct"),
                 F.avg("unit_landed_cost").alias("avg_unit_landed_cost"),
                 F.avg("unit_price").alias("avg_unit_price")))


def customer_loyalty_view(fact: DataFrame) -> DataFrame:
    """Orders, units, money, mean margin and models (joined with ',') per customer
    id, name, region, province and city."""
    return (reportable(fact)
            .groupBy("customer_id", "customer_name", "region", "province", "city")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.sum("qty").alias("volume"),
                 F.sum("revenue").alias("revenue"),
                 F.sum("gross_profit").alias("gross_profit"),
                 rounded_mean("margin_pct").alias("avg_margin_pct"),
                 distinct_list(_col("model"), ",").alias("favourite_models")))


def publish(name: str, df: DataFrame) -> DataFrame:
    """Make ``df`` readable as the session temporary view ``name``; returns it."""
    df.createOrReplaceTempView(name)
    return df


def register_views(fact: DataFrame, prefix: str = "") -> dict[str, DataFrame]:
    """Publish the three views as session temporary views named
    ``<prefix>regional_profitability`` etc.; returns them by name."""
    views = {
        "regional_profitability": regional_profitability_view(fact),
        "product_region_fit": product_region_fit_view(fact),
        "customer_loyalty": customer_loyalty_view(fact),
    }
    return {name: publish(f"{prefix}{name}", df) for name, df in views.items()}


REGIONAL_PROFITABILITY_VIEW_SQL = f"""WITH {SLICE_CTES}
SELECT region, province, month, month_name, quarter, count(DISTINCT order_id) AS orders,
       sum(qty) AS volume, sum(revenue) AS revenue, sum(landed_cost) AS landed_cost,
       sum(gross_profit) AS gross_profit, avg(round_even(margin_pct * 100, 0)) / 100 AS avg_margin_pct,
       avg(unit_freight) AS avg_unit_freight
FROM reportable GROUP BY region, province, month, month_name, quarter"""

PRODUCT_REGION_FIT_VIEW_SQL = f"""WITH {SLICE_CTES}
SELECT region, province, product_id, model, category, month, month_name,
       sum(qty) AS volume, sum(revenue) AS revenue, sum(landed_cost) AS landed_cost,
       sum(gross_profit) AS gross_profit, avg(round_even(margin_pct * 100, 0)) / 100 AS avg_margin_pct,
       avg(unit_landed_cost) AS avg_unit_landed_cost, avg(unit_price) AS avg_unit_price
FROM reportable GROUP BY region, province, product_id, model, category, month, month_name"""

CUSTOMER_LOYALTY_VIEW_SQL = f"""WITH {SLICE_CTES}
SELECT customer_id, customer_name, region, province, city, count(DISTINCT order_id) AS orders,
       sum(qty) AS volume, sum(revenue) AS revenue, sum(gross_profit) AS gross_profit,
       avg(round_even(margin_pct * 100, 0)) / 100 AS avg_margin_pct,
       CASE WHEN count(model) > 0 THEN array_to_string(list_sort(list_distinct(list(model))), ',') END
         AS favourite_models
FROM reportable GROUP BY customer_id, customer_name, region, province, city"""
