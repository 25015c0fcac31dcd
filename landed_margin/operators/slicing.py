"""Selections of the stored fact, as every dashboard report applies them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.operators.costing import FACT_CTES

Selection = Sequence[str] | None


def reportable(fact: DataFrame) -> DataFrame:
    """Lines with a region; lines without one are stored but never reported."""
    return fact.where(F.col("region").isNotNull())


def _select(df: DataFrame, column: str, values: Selection) -> DataFrame:
    if values is None:
        return df.where(F.col(column).isNotNull())
    if len(values) == 0:
        return df
    return df.where(F.col(column).isin(list(values)))


def slice_fact(fact: DataFrame, regions: Selection = None, months: Selection = None,
               models: Selection = None, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Reportable lines matching the chosen regions, month names and models.

    Each selection is ``None`` (every non-null value, the dashboard default),
    an empty list (no filter on that column, nulls included) or a list of
    exact values. The predicates are plain column filters, and month names are
    looked up as numbers too, so on a stored fact only the partitions of the
    chosen regions and months are read.
    """
    df = reportable(fact)
    if months:
        df = df.where(F.col("month").isin([number for number, name in enumerate(cfg.month_names, 1) if name in months]))
    df = _select(df, "region", regions)
    df = _select(df, "month_name", months)
    return _select(df, "model", models)


def focus_region(slice_: DataFrame, region: str | None = None, models: Selection = None) -> DataFrame:
    """Narrow a slice to one region and optionally some models.

    Without ``region`` the least region value of the slice (code-point order)
    is used; it is found by a one-row aggregate that is broadcast into a
    semi join, so nothing is collected to the driver.
    """
    if region is None:
        first = slice_.agg(F.min("region").alias("focus_region"))
        focused = slice_.join(F.broadcast(first), F.col("region") == F.col("focus_region"), "left_semi")
    else:
        focused = slice_.where(F.col("region") == F.lit(region))
    if models:
        focused = focused.where(F.col("model").isin(list(models)))
    return focused


def narrow_models(slice_: DataFrame, models: Selection = None) -> DataFrame:
    """Apply the product page's optional model list to every region at once."""
    return slice_.where(F.col("model").isin(list(models))) if models else slice_


def selection_is_empty(slice_: DataFrame) -> DataFrame:
    """One row: is_empty is true when the slice has no line.

    Reads at most one row of the slice.
    """
    return slice_.limit(1).agg((F.count(F.lit(1)) == 0).alias("is_empty"))


def _options(df: DataFrame) -> DataFrame:
    values = (df.select(F.lit("region").alias("field"), F.col("region").alias("value"))
              .unionByName(df.select(F.lit("model").alias("field"), F.col("model").alias("value")))
              .where(F.col("value").isNotNull())
              .distinct())
    position = F.row_number().over(Window.partitionBy("field").orderBy("value"))
    return values.withColumn("position", position)


def filter_options(fact: DataFrame) -> DataFrame:
    """Distinct regions and models on reportable lines, numbered in code-point order."""
    return _options(reportable(fact))


def cascading_options(slice_: DataFrame) -> DataFrame:
    """As :func:`filter_options`, over a selection instead of all reportable lines."""
    return _options(slice_)


def month_options(fact: DataFrame) -> DataFrame:
    """Months present on reportable lines, whatever the year, in calendar order."""
    return (reportable(fact).where(F.col("month").isNotNull())
            .select("month", "month_name").distinct().orderBy("month"))


# Reference SQL (DuckDB) for the default selection.
SLICE_CTES = f"""{FACT_CTES},
slice AS (SELECT * FROM fact WHERE region IS NOT NULL AND month_name IS NOT NULL AND model IS NOT NULL),
reportable AS (SELECT * FROM fact WHERE region IS NOT NULL)"""

SLICE_FACT_SQL = f"WITH {SLICE_CTES} SELECT * FROM slice"
FOCUS_REGION_SQL = f"WITH {SLICE_CTES} SELECT * FROM slice WHERE region = (SELECT min(region) FROM slice)"
SELECTION_IS_EMPTY_SQL = f"WITH {SLICE_CTES} SELECT count(*) = 0 AS is_empty FROM slice"
_OPTIONS = """SELECT field, value, CAST(row_number() OVER (PARTITION BY field ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT 'region' AS field, region AS value FROM {src} WHERE region IS NOT NULL
      UNION SELECT DISTINCT 'model', model FROM {src} WHERE model IS NOT NULL)"""
FILTER_OPTIONS_SQL = f"WITH {SLICE_CTES} " + _OPTIONS.format(src="reportable")
CASCADING_OPTIONS_SQL = f"WITH {SLICE_CTES} " + _OPTIONS.format(src="slice")
MONTH_OPTIONS_SQL = (f"WITH {SLICE_CTES} SELECT DISTINCT month, month_name FROM reportable "
                     "WHERE month IS NOT NULL ORDER BY month")
