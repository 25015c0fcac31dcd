"""How the business developed: months restated by late lines, profit from year to year, returning customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landed_margin.operators.costing import SHIPMENT


def monthly_restatement(fact: DataFrame) -> DataFrame:
    """Per region, year and month: what it showed when it closed, and what it shows now.

    A month closes when the next one begins. Lines that land later are missing
    from its closing figures, and also from the units over which their order's
    shipment freight was shared then. So an order's shipment units are totalled by
    landing month, and the total of the months before the close is looked up for
    every month that the order has lines in. No month is costed again.
    """
    landed, close = F.trunc("loaded_at", "month"), F.add_months(F.make_date("year", "month", F.lit(1)), 1)
    shipped = F.col("basis_class") == SHIPMENT
    units = fact.where(shipped).groupBy("order_id", landed.alias("landed")).agg(F.sum("qty").alias("units"))

    closed = landed < close
    own_profit = F.col("unit_price") - F.col("unit_cost") - F.col("unit_overhead") - F.when(shipped, 0.0).otherwise(F.col("unit_freight"))
    orders = (fact.where(F.col("region").isNotNull() & F.col("month").isNotNull())
              .groupBy("region", "year", "month", close.alias("close"), "order_id")
              .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit"),
                   F.count(F.when(closed, 1)).alias("closing_lines"),
                   F.sum(F.when(closed, F.col("revenue"))).alias("closing_revenue"),
                   F.sum(F.when(closed, own_profit * F.col("qty"))).alias("own_profit"),
                   F.sum(F.when(closed & shipped, F.col("freight_rate") * F.col("qty"))).alias("shared_freight")))
    closes = orders.where(F.col("shared_freight").isNotNull()).select("order_id", "close").distinct()
    known = (closes.join(units, "order_id").where(F.col("landed") < F.col("close"))
             .groupBy("order_id", "close").agg(F.sum("units").alias("units")))
    freight = F.coalesce(F.col("shared_freight") / F.col("units"), F.lit(0.0))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    return (orders.join(known, ["order_id", "close"], "left").groupBy("region", "year", "month")
            .agg(F.sum("closing_lines").alias("closing_lines"), total("closing_revenue").alias("closing_revenue"),
                 total(F.col("own_profit") - freight).alias("closing_profit"),
                 F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit")))


def profit_change_bridge(slice_: DataFrame) -> DataFrame:
    """Per region and year: the change in gross profit since the year before, split into six effects.

    Products sold in both years change profit by volume (at the earlier unit
    profit), price, production cost and freight (at the later volume); new and
    dropped products by their whole profit. The effects add up to the change.
    Only years whose region also sold something the year before are shown.
    """
    weighted = lambda column: F.sum(column * F.col("qty"))
    totals = (slice_.where(F.col("year").isNotNull()).groupBy("region", "year", "product_id")
              .agg(F.sum("qty").alias("q"), F.sum("gross_profit").alias("profit"),
                   weighted(F.col("unit_price")).alias("p"), weighted(F.col("unit_cost") + F.col("unit_overhead")).alias("c"),
                   weighted(F.col("unit_freight")).alias("f"))
              .withColumns({name: F.col(name) / F.col("q") for name in ("p", "c", "f")}))
    earlier = totals.select("region", (F.col("year") + 1).alias("year"), "product_id", *(F.col(name).alias(f"{name}0") for name in ("q", "profit", "p", "c", "f")))
    q, p, c, f, q0, p0, c0, f0 = map(F.col, ("q", "p", "c", "f", "q0", "p0", "c0", "f0"))
    effects = {
        "volume_effect": (q - q0) * (p0 - c0 - f0),
        "price_effect": (p - p0) * q,
        "cost_effect": (c0 - c) * q,
        "freight_effect": (f0 - f) * q,
        "new_effect": F.when(q0.isNull(), F.col("profit")),
        "dropped_effect": F.when(q.isNull(), -F.col("profit0")),
    }
    total = lambda column: F.coalesce(F.sum(column), F.lit(0.0))
    return (totals.join(earlier, ["region", "year", "product_id"], "full").groupBy("region", "year")
            .agg(F.count("q").alias("sold"), F.count("q0").alias("sold_before"), F.sum("profit0").alias("previous_profit"),
                 F.sum("profit").alias("gross_profit"), *(total(effect).alias(name) for name, effect in effects.items()))
            .where((F.col("sold") > 0) & (F.col("sold_before") > 0)).drop("sold", "sold_before"))


def customer_retention(fact: DataFrame) -> DataFrame:
    """Per region and quarter of the first order: how many of its customers order in later quarters, and what they bring."""
    quarter = F.year("order_date") * 4 + F.quarter("order_date") - 1
    active = (fact.where(F.col("region").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("region", "customer_id", quarter.alias("quarter"))
              .agg(F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit")))
    first = F.min("quarter").over(Window.partitionBy("region", "customer_id"))
    cohorts = (active.withColumn("first", first).groupBy("region", "first", (F.col("quarter") - F.col("first")).alias("quarters_later"))
               .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"), F.sum("gross_profit").alias("gross_profit")))
    # All customers of a cohort order in its first quarter.
    size = F.max(F.when(F.col("quarters_later") == 0, F.col("active_customers"))).over(Window.partitionBy("region", "first"))
    name = F.concat(F.floor(F.col("first") / 4).cast("string"), F.lit("-Q"), (F.col("first") % 4 + 1).cast("string"))
    return cohorts.withColumn("cohort_customers", size).select(
        "region", name.alias("first_quarter"), "quarters_later", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers") * 100).alias("retention_pct"), "revenue", "gross_profit")
