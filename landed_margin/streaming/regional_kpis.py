"""Running regional totals kept current as order-line uploads stream in.

A late line changes the freight of its order's earlier lines. So every
micro-batch costs the orders it touches twice, with and without its own lines,
and appends the difference per region. The totals are the sum of all
differences. A batch that runs again after a stop replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.functions.numbers import weighted_margin
from landed_margin.operators.cleaning import clean_order_lines, impute_sack_capacity
from landed_margin.operators.costing import cost_lines
from landed_margin.schema import CLEAN_LINE_SCHEMA
from landed_margin.sources.readers import read_sources
from landed_margin.sources.warehouse import append_batch, read_batches, state_root
from landed_margin.streaming.ingest import order_line_files, order_line_stream

MEASURES = {"qty": "volume", "revenue": "revenue", "landed_cost": "landed_cost", "gross_profit": "gross_profit"}
CHANGES = T.StructType(
    [T.StructField("region", T.StringType()), T.StructField("lines", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in MEASURES.values()])


def regional_totals(fact: DataFrame, sign: int = 1) -> DataFrame:
    """Lines and measures per region, negated with ``sign`` -1."""
    return fact.groupBy("region").agg(
        (F.count("*") * sign).alias("lines"), *((F.sum(column) * sign).alias(name) for column, name in MEASURES.items()))


def added_up(totals: DataFrame) -> DataFrame:
    return totals.groupBy("region").agg(F.sum("lines").alias("lines"), *(F.sum(name).alias(name) for name in MEASURES.values()))


def regional_kpis(changes: DataFrame) -> DataFrame:
    """Regional totals and weighted margin from the changes of all batches."""
    totals = added_up(changes).where(F.col("region").isNotNull() & (F.col("lines") > 0))
    return totals.withColumn("weighted_margin_pct", weighted_margin(F.col("gross_profit"), F.col("revenue")))


def run_regional_kpis(spark: SparkSession, source_dir: str, root: str, cfg: CostingConfig = DEFAULT_CONFIG,
                      files_per_batch: int | None = None, uploads: str | None = None, pattern: str = "*") -> DataFrame:
    """Stream the landed order lines into the running totals, stop, and return the regional KPIs.

    Masters come from ``source_dir``; uploads are the files matching
    ``pattern`` in ``uploads`` (default: the order lines of ``source_dir``).
    Clean lines are kept under ``root``, to cost touched orders anew.
    """
    src = read_sources(spark, source_dir)
    products = impute_sack_capacity(src.product_master, cfg)

    def merge(batch: DataFrame, number: int) -> None:
        append_batch(clean_order_lines(batch, cfg), f"{root}/landed", number)
        landed = read_batches(spark, f"{root}/landed", CLEAN_LINE_SCHEMA).where(F.col("batch") <= number)
        own = landed.where(F.col("batch") == number)
        earlier = landed.where(F.col("batch") < number).join(own.select("order_id").distinct(), "order_id", "left_semi")
        costed = lambda part: cost_lines(part, products, src.freight_tariffs, cfg)
        change = regional_totals(costed(own.unionByName(earlier))).unionByName(regional_totals(costed(earlier), -1))
        append_batch(added_up(change).coalesce(1), f"{root}/changes", number)

    lines = order_line_stream(spark, uploads or order_line_files(source_dir), pattern, files_per_batch)
    (lines.writeStream.foreachBatch(merge)
     .option("checkpointLocation", f"{root}/_checkpoints/regional_kpis")
     .trigger(availableNow=True).start().awaitTermination())
    return regional_kpis(read_batches(spark, f"{root}/changes", CHANGES))


def streaming_regional_kpis(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Run the stream over everything landed so far; returns the regional KPIs."""
    return run_regional_kpis(spark, source_dir, state or state_root(spark, "stream-kpis", source_dir))


# Reference SQL (DuckDB): the same figures from a batch costing of all lines.
def _regional_kpis_sql() -> str:
    from landed_margin.operators import sql_parts as q
    from landed_margin.operators.costing import FACT_CTES
    return f"""WITH {FACT_CTES},
agg AS (SELECT region, count(*) AS lines, sum(qty) AS volume, sum(revenue) AS revenue,
               sum(landed_cost) AS landed_cost, sum(gross_profit) AS gross_profit
        FROM fact WHERE region IS NOT NULL GROUP BY region)
SELECT *, {q.weighted_margin('gross_profit', 'revenue')} AS weighted_margin_pct FROM agg"""


STREAMING_REGIONAL_KPIS_SQL = _regional_kpis_sql()
