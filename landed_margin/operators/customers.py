"""Customers by segment, and the units they bought as exact text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landed_margin.functions.numbers import weighted_margin
from landed_margin.operators.slicing import Selection, narrow_models


def latest_registrations(customers: DataFrame) -> DataFrame:
    """Each customer's segment by its latest registration; of equally late ones, the smallest segment."""
    by_time = customers.groupBy("customer_id", "registered_at").agg(F.min("segment").alias("segment"))
    latest = by_time.groupBy("customer_id").agg(F.max(F.struct("registered_at", "segment")).alias("latest"))
    return latest.select("customer_id", F.col("latest.segment").alias("segment"), F.lit(True).alias("registered"))


def customer_segment_profitability(slice_: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders, units and profit by region and customer segment.

    Lines are added up by order before they meet the registrations, of which each
    customer has one, so repeated registrations multiply nothing. Customers
    without any are shown as not registered.
    """
    orders = slice_.groupBy("region", "customer_id", "order_id").agg(
        F.sum("qty").alias("volume"), F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"))
    return (orders.join(latest_registrations(customers), "customer_id", "left")
            .groupBy("region", F.coalesce("registered", F.lit(False)).alias("registered"), "segment")
            .agg(F.count_distinct("customer_id").alias("customers"), F.count_distinct("order_id").alias("orders"),
                 *(F.sum(name).alias(name) for name in ("volume", "revenue", "gross_profit")))
            .withColumn("weighted_margin_pct", weighted_margin(F.col("gross_profit"), F.col("revenue"))))


def loyalty_unit_totals(slice_: DataFrame, models: Selection = None) -> DataFrame:
    """The loyalty table's unit totals as text, rounded exactly.

    Quantities are added as decimals, so 0.1 + 0.2 + 0.2 is one half. A total that
    ends in one half goes to the even neighbour, and ``on_half`` says so.
    """
    exact = F.sum(F.col("qty").cast("decimal(38,16)"))
    named = narrow_models(slice_, models).where(F.col("customer_name").isNotNull() & F.col("city").isNotNull())
    totals = named.groupBy("region", "customer_id", "customer_name", "city").agg(F.sum("qty").alias("volume"), exact.alias("total"))
    text = F.concat(F.format_number(F.bround("total", 0), 0), F.lit(" unit"))
    return totals.select("region", "customer_id", "customer_name", "city", "volume", text.alias("volume_text"), (F.col("total") % 1 == F.expr("0.5BD")).alias("on_half"))
