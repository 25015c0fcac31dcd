"""The two dashboard pages, each as one table over one selection of the stored fact.

A page's sections lie below each other; ``section`` names them, and columns
that a section lacks are null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.functions.numbers import weighted_margin
from landed_margin.functions.text import product_label
from landed_margin.operators import products as prod
from landed_margin.operators.slicing import Selection, narrow_models, slice_fact
from landed_margin.plans.build import read_sales_fact
from landed_margin.schema import D, B, I, L, S
from landed_margin.sources.warehouse import shared_dir

REGIONAL_PAGE = [
    ("section", S), ("region", S), ("province", S), ("month", I), ("month_name", S), ("lines", L), ("orders", L), ("volume", D),
    ("revenue", D), ("landed_cost", D), ("gross_profit", D), ("avg_margin_pct", D), ("weighted_margin_pct", D), ("meets_target", B),
]
PRODUCT_REGION_PAGE = [
    ("section", S), ("region", S), ("model", S), ("category", S), ("product_label", S), ("rank", I), ("customer_id", S),
    ("customer_name", S), ("city", S), ("orders", L), ("volume", D), ("revenue", D), ("gross_profit", D), ("avg_margin_pct", D),
    ("avg_unit_landed_cost", D), ("avg_unit_price", D), ("popularity_pct", D), ("high_volume", B), ("high_margin", B),
    ("margin_band", S), ("models", S),
]
#: The measures that each section of the regional page shows.
REGIONAL_SECTIONS = {
    "kpi": ["lines", "orders", "volume", "revenue", "landed_cost", "gross_profit", "avg_margin_pct"],
    "province": ["revenue", "landed_cost", "gross_profit", "avg_margin_pct"],
    "region": ["revenue", "landed_cost", "gross_profit", "weighted_margin_pct", "meets_target"],
    "month": ["revenue", "gross_profit", "weighted_margin_pct"],
}


def regional_page(slice_: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline figures, provinces, regional margins and monthly trend of a slice.

    Lines are totalled once by region, province and month. Grouping sets then
    add the few totals up for all four sections; only the number of distinct
    orders needs the lines again. An empty slice gives no rows.
    """
    measures = {"volume": F.col("qty"), "revenue": F.col("revenue"), "landed_cost": F.col("landed_cost"), "gross_profit": F.col("gross_profit"),
                "margins": F.rint(F.col("margin_pct") * 100)}  # margins have two places, so whole numbers keep their mean exact
    totals = slice_.groupBy("region", "province", "month", "month_name").agg(
        F.count("*").alias("lines"), *(F.sum(column).alias(name) for name, column in measures.items()))
    region, province, month, month_name = (F.col(name) for name in ("region", "province", "month", "month_name"))
    grouped = totals.groupingSets([[], [region, province], [region], [region, month, month_name]], region, province, month, month_name).agg(
        F.grouping_id().alias("level"), *(F.sum(name).alias(name) for name in ["lines", *measures]))
    # A level has a bit for each column that it adds up over: region 8, province 4, month 2, month name 1.
    section = F.when(F.col("level") == 15, "kpi").when(F.col("level") == 3, "province").when(F.col("level") == 7, "region").otherwise("month")
    margin = weighted_margin(F.col("gross_profit"), F.col("revenue"))
    rows = grouped.where(F.col("lines") > 0).withColumns({
        "section": section,
        "orders": slice_.agg(F.count_distinct("order_id")).scalar(),
        "avg_margin_pct": F.col("margins") / F.col("lines") / 100,
        "weighted_margin_pct": margin,
        "meets_target": margin >= cfg.margin_target,
    })
    named = ((F.col("section") != "province") | province.isNotNull()) & ((F.col("section") != "month") | month.isNotNull())
    shown = lambda name: F.col("section").isin([key for key, names in REGIONAL_SECTIONS.items() if name in names])
    keys = ("section", "region", "province", "month", "month_name")
    return rows.where(named).select(*((F.col(name) if name in keys else F.when(shown(name), F.col(name))).cast(kind).alias(name) for name, kind in REGIONAL_PAGE))


def product_region_page(slice_: DataFrame, focus_models: Selection = None, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Products, top five, model comparison, customers, best and weakest product of every region.

    Lines are totalled once by region and product. These totals, whose number is
    bounded by the catalogue, are stored and feed every section but the
    customers. ``focus_models`` narrows all sections but the comparison.
    """
    shared_dir(slice_.sparkSession)
    measures = ["qty", "revenue", "gross_profit", "unit_landed_cost", "unit_price"]
    margins = F.sum(F.rint(F.col("margin_pct") * 100)).alias("margins")
    totals = slice_.groupBy("region", "model", "category").agg(F.count("*").alias("lines"), margins, *(F.sum(name).alias(name) for name in measures)).checkpoint()

    products = narrow_models(totals, focus_models).where(F.col("model").isNotNull()).select(
        "region", "model", "category", product_label(F.col("model"), F.col("category")).alias("product_label"),
        F.col("qty").alias("volume"), "revenue", "gross_profit", (F.col("margins") / F.col("lines") / 100).alias("avg_margin_pct"),
        (F.col("unit_landed_cost") / F.col("lines")).alias("avg_unit_landed_cost"), (F.col("unit_price") / F.col("lines")).alias("avg_unit_price"))
    keys = ["region", "model", "category"]
    quadrants = prod.product_quadrants(products, cfg).select(*keys, "high_volume", "high_margin")
    bands = prod.product_margin_bands(products, cfg).select(*keys, "margin_band")
    models = totals.groupBy("region", "model").agg(F.sum("qty").alias("volume"), (F.sum("margins") / F.sum("lines") / 100).alias("avg_margin_pct"), F.sum("revenue").alias("revenue"))
    sections = {
        "product": products.join(quadrants, keys).join(bands, keys),
        "top": prod.top_products(products, cfg),
        "comparison": prod.with_popularity(models),
        "customer": prod.customer_loyalty(slice_, focus_models),
        "best": prod.best_product(products),
        "weakest": prod.weakest_product(products),
    }
    named = [rows.withColumn("section", F.lit(name)) for name, rows in sections.items()]
    page = reduce(lambda above, below: above.unionByName(below, allowMissingColumns=True), named)
    return page.select(*(F.col(name).cast(kind).alias(name) for name, kind in PRODUCT_REGION_PAGE))


def regional_profitability_page(spark: SparkSession, source_dir: str, regions: Selection = None,
                                months: Selection = None, models: Selection = None) -> DataFrame:
    """The regional page of a selection."""
    return regional_page(slice_fact(read_sales_fact(spark, source_dir), regions, months, models))


def product_region_fit_page(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                            models: Selection = None, focus_models: Selection = None) -> DataFrame:
    """The product-region page of a selection, for every region's focus."""
    return product_region_page(slice_fact(read_sales_fact(spark, source_dir), regions, months, models), focus_models)


def focused_product_region_page(spark: SparkSession, source_dir: str, region: str | None = None,
                                regions: Selection = None, months: Selection = None, models: Selection = None,
                                focus_models: Selection = None) -> DataFrame:
    """The product-region page as shown for one region, by default the first in code-point order.

    The comparison keeps all regions.
    """
    page = product_region_fit_page(spark, source_dir, regions, months, models, focus_models)
    slice_ = slice_fact(read_sales_fact(spark, source_dir), regions, months, models)
    focus = F.lit(region) if region is not None else slice_.agg(F.min("region")).scalar()
    return page.where((F.col("section") == "comparison") | (F.col("region") == focus))
