"""Incremental refresh of the stored fact as new order-line uploads land.

A late shipment-rated line changes the freight of its order's earlier lines, so
every batch costs the orders it touches from all of their lines landed so far,
and appends them. The stored fact is each order's latest costing. Progress is
recorded after a batch's rows, so a stop repeats the batch at most, and a
repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.operators.cleaning import clean_order_lines, impute_sack_capacity
from landed_margin.operators.costing import cost_lines
from landed_margin.schema import CLEAN_LINE_COLUMNS, FACT_COLUMNS, FACT_SCHEMA
from landed_margin.sources.readers import read_sources
from landed_margin.sources.warehouse import append_batch, read_batches, set_aside, state_root

PROGRESS = T.StructType([T.StructField("period", T.StringType()), T.StructField("lines", T.LongType())])


def refreshed_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact: every order as the latest batch that touched it has costed it.

    Few orders are touched twice; only these are looked up.
    """
    rows = read_batches(spark, f"{root}/orders", FACT_SCHEMA)
    batches = rows.groupBy(F.col("order_id").alias("again")).agg(F.min("batch").alias("first"), F.max("batch").alias("latest"))
    replaced = set_aside(batches.where("first < latest").drop("first"))
    return rows.join(replaced, (F.col("order_id") == F.col("again")) & (F.col("batch") < F.col("latest")), "left_anti").select(*FACT_COLUMNS)


def recurring_orders(lines: DataFrame, unit: str) -> DataFrame:
    """Hashes of the orders whose lines landed in more than one period."""
    period = F.date_trunc(unit, F.col("loaded_at"))
    spans = lines.groupBy(F.xxhash64("order_id").alias("order_hash")).agg(F.min(period).alias("first"), F.max(period).alias("last"))
    return set_aside(spans.where("first < last").select("order_hash"))


def landing_periods(lines: DataFrame, unit: str) -> list:
    """Start and line count of every landing period (``unit`` as in ``date_trunc``)
    present, in order; one row per period, so the list is short."""
    period = F.date_trunc(unit, F.col("loaded_at")).cast("timestamp_ntz")
    return lines.groupBy(period.alias("start")).count().orderBy("start").collect()


def refresh_fact(spark: SparkSession, source_dir: str, root: str, unit: str = "quarter",
                 cfg: CostingConfig = DEFAULT_CONFIG, max_batches: int | None = None) -> list[str]:
    """Consume ``source_dir``'s order lines in landing order, one ``unit`` of
    landing time per batch, resuming after the last stored batch.

    A period whose lines have grown since it was stored runs again.
    ``max_batches`` stops after that many batches. Returns the periods that ran.
    """
    src = read_sources(spark, source_dir)
    products = impute_sack_capacity(src.product_master, cfg)
    done = {row["period"]: row for row in read_batches(spark, f"{root}/progress", PROGRESS).orderBy("batch").collect()}
    number = max((row["batch"] for row in done.values()), default=-1) + 1
    at = lambda moment: F.lit(str(moment)).cast("timestamp_ntz")
    periods, ran, recurring = landing_periods(src.order_lines, unit), [], None
    ends = [at(period["start"]) for period in periods[1:]]
    furthest = max((place for place, period in enumerate(periods) if str(period["start"]) in done), default=0)
    for place, period in enumerate(periods):
        start, lines = str(period["start"]), period["count"]
        if start in done and done[start]["lines"] == lines:
            continue
        if max_batches is not None and len(ran) >= max_batches:
            break
        recurring = recurring or recurring_orders(src.order_lines, unit)
        landed = [F.col("loaded_at") < end for end in ends[max(place, furthest) :][:1]]
        lines_so_far = src.order_lines.where(landed[0]) if landed else src.order_lines
        within = (F.col("loaded_at") >= at(start)) & (F.col("loaded_at") < ends[place] if place < len(ends) else F.lit(True))
        again = lambda part: clean_order_lines(part.join(recurring, F.xxhash64("order_id") == F.col("order_hash"), "left_semi"), cfg)
        touched = again(lines_so_far.where(within)).select("order_id").distinct()
        others = set_aside(again(lines_so_far.where(~within)).join(touched, "order_id", "left_semi"))
        batch = clean_order_lines(lines_so_far.where(within), cfg).unionByName(others.select(*CLEAN_LINE_COLUMNS))
        fact = cost_lines(batch, products, src.freight_tariffs, cfg)
        append_batch(fact, f"{root}/orders", number)
        append_batch(spark.createDataFrame([(start, lines)], PROGRESS), f"{root}/progress", number)
        number, ran = number + 1, [*ran, start]
    return ran


def incremental_fact_refresh(spark: SparkSession, source_dir: str, state: str | None = None,
                             unit: str = "quarter", cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the refresh to the end of the landed lines and return the stored fact."""
    root = state or state_root(spark, "refresh", source_dir)
    refresh_fact(spark, source_dir, root, unit, cfg)
    return refreshed_fact(spark, root)
