"""Reading a built warehouse back, to see whether its tables and views agree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landed_margin.operators.views import VIEW_NAMES
from landed_margin.plans.build import build_warehouse, warehouse_root
from landed_margin.sources.readers import read_sources
from landed_margin.sources.warehouse import DIMENSIONS, SALES_FACT, read_table


def reconcile(spark: SparkSession, root: str, view_prefix: str = "") -> DataFrame:
    """Rows, units, revenue and profit of every stored table and published view, each read by its name.

    Fails if one is missing. The fact's sums leave out lines without region, as
    the views do; the dimensions have none.
    """
    def figures(df: DataFrame, name: str, kind: str, volume: str | None) -> DataFrame:
        reported = F.col("region").isNotNull() if volume else None
        total = lambda column: F.coalesce(F.sum(F.when(reported, F.col(column))), F.lit(0.0)) if volume else F.lit(None).cast("double")
        return df.agg(F.count("*").alias("row_count"), total(volume).alias("volume"), total("revenue").alias("revenue"),
                      total("gross_profit").alias("gross_profit")).select(F.lit(name).alias("object"), F.lit(kind).alias("kind"), "*")

    tables = [figures(read_table(spark, root, SALES_FACT), SALES_FACT, "table", "qty")]
    tables += [figures(read_table(spark, root, name), name, "table", None) for name in DIMENSIONS]
    views = [figures(spark.table(f"{view_prefix}{name}"), f"{name}_view", "view", "volume") for name in VIEW_NAMES]
    return reduce(DataFrame.unionByName, tables + views)


def warehouse_reconciliation(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the warehouse and read everything it stored and published back."""
    root = warehouse or warehouse_root(spark, source_dir)
    build_warehouse(spark, read_sources(spark, source_dir), root)
    return reconcile(spark, root)
