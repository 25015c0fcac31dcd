"""The whole warehouse build: read, clean, cost, store, publish.

Runs cleaning, capacity imputation, enrichment, freight allocation and the
line measures over the whole of every source, stores the fact partitioned
by region and month, the cleaned dimensions, the lines that cleaning rejects
and the load profile, and publishes the three report views. A new build
replaces the previous one for all readers once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.operators.cleaning import clean_order_lines, impute_sack_capacity, rejected_order_lines
from landed_margin.operators.costing import cost_gathered_lines
from landed_margin.operators.reports import load_profile
from landed_margin.operators.views import register_views
from landed_margin.sources.readers import SOURCE_NAMES, SourceTables, read_sources
from landed_margin.sources.warehouse import (
    LOAD_PROFILE,
    SALES_FACT,
    latest_build,
    new_write_id,
    read_table,
    state_root,
    write_fact,
    write_table,
)


def build_warehouse(spark: SparkSession, src: SourceTables, root: str,
                    cfg: CostingConfig = DEFAULT_CONFIG, view_prefix: str = "") -> DataFrame:
    """Build the warehouse under ``root`` from ``src``; returns the stored load profile.

    The profile counts the stored sources and, of the order lines, those that
    cleaning kept; it is stored last and completes the build. Lines are gathered by
    region and month before they are enriched and measured, so that only their own
    columns shuffle and each partition gets few, well-sized files; adaptive execution splits a large
    one (a hot region) over several tasks.
    """
    build = new_write_id()
    products = impute_sack_capacity(src.product_master, cfg)
    write_fact(cost_gathered_lines(clean_order_lines(src.order_lines, cfg), products, src.freight_tariffs, cfg), root, build)
    write_table(rejected_order_lines(src.order_lines), root, "rejected_order_lines", build)
    write_table(products, root, "product_dimension", build)
    write_table(src.freight_tariffs, root, "tariff_dimension", build)
    write_table(src.customer_master, root, "customer_dimension", build)
    load_profile(src, cfg).withColumn("build", F.lit(build)).coalesce(1).write.mode("append").parquet(f"{root}/{LOAD_PROFILE}")
    register_views(read_table(spark, root, SALES_FACT), view_prefix)
    return read_table(spark, root, LOAD_PROFILE)


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The default warehouse folder of a source folder, another one for every state of its files."""
    paths = [f"{source_dir.rstrip('/')}/{name}.parquet" for name in SOURCE_NAMES]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    state = files.agg(F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")), F.count("*")).first()
    return state_root(spark, f"warehouse-{abs(int(state[0] or 0)):x}-{state[1]}", source_dir)


def built_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> str:
    """The folder of a warehouse over ``source_dir``, which is built first if none is stored."""
    root = warehouse or warehouse_root(spark, source_dir)
    if latest_build(spark, root) is None:
        build_warehouse(spark, read_sources(spark, source_dir), root)
    return root


def build_sales_fact(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                     cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build the warehouse from ``source_dir`` and return the stored fact.

    ``warehouse`` defaults to a folder under the session's shared checkpoint folder.
    """
    root = warehouse or warehouse_root(spark, source_dir)
    build_warehouse(spark, read_sources(spark, source_dir), root, cfg)
    return read_table(spark, root, SALES_FACT)


def read_sales_fact(spark: SparkSession, source_dir: str, regions=None, months=None,
                    warehouse: str | None = None) -> DataFrame:
    """Stored fact rows of the chosen regions and month numbers, reading only
    their partitions; builds the warehouse first when none is stored yet."""
    fact = read_table(spark, built_warehouse(spark, source_dir, warehouse), SALES_FACT)
    for column, values in (("region", regions), ("month", months)):
        if values is not None:
            fact = fact.where(F.col(column).isin(list(values)))
    return fact


def customer_dimension(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The customer sheet as the warehouse stores it, unchanged."""
    return read_table(spark, built_warehouse(spark, source_dir, warehouse), "customer_dimension")


def product_dimension(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The product sheet as the warehouse stores it, with capacity imputed."""
    return read_table(spark, built_warehouse(spark, source_dir, warehouse), "product_dimension")


def rejected_lines(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The order lines that cleaning drops, as the warehouse stores them beside the fact."""
    return read_table(spark, built_warehouse(spark, source_dir, warehouse), "rejected_order_lines")


# Reference SQL (DuckDB): the stored customer dimension is the sheet as it is.
CUSTOMER_DIMENSION_SQL = "SELECT * FROM customer_master"
