"""One job per report or check, each reading a folder of source tables.

``source_dir`` holds ``order_lines``, ``product_master``, ``freight_tariffs``
and ``customer_master`` as Parquet datasets named ``<table>.parquet``. A job
returns a lazy DataFrame; nothing is collected. Report jobs read the stored
fact, which is built first if the folder has none, and apply the dashboard
selection, whose defaults are the dashboard's defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.operators import costing, customers, history, products, quality, regional, reports, slicing, views
from landed_margin.operators.cleaning import clean_order_lines as _clean
from landed_margin.operators.cleaning import impute_sack_capacity as _impute
from landed_margin.operators.cleaning import rejected_order_lines as _rejected
from landed_margin.operators.slicing import Selection
from landed_margin.plans.build import customer_dimension, read_sales_fact
from landed_margin.sources.readers import SourceTables, read_raw_order_lines, read_sources, read_unconverted


def _src(spark: SparkSession, source_dir: str) -> SourceTables:
    return read_sources(spark, source_dir)


def _slice(spark, source_dir, regions, months, models) -> DataFrame:
    return slicing.slice_fact(read_sales_fact(spark, source_dir), regions, months, models)


def _products(spark, source_dir, regions, months, models, focus_models) -> DataFrame:
    return products.product_performance(_slice(spark, source_dir, regions, months, models), focus_models)


# --- reading and cleaning -------------------------------------------------

def read_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _src(spark, source_dir).order_lines


def clean_order_lines(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return _clean(_src(spark, source_dir).order_lines, cfg)


def rejected_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return _rejected(_src(spark, source_dir).order_lines)


def repeated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_order_lines(read_raw_order_lines(spark, f"{source_dir.rstrip('/')}/order_lines.parquet"))


def impute_sack_capacity(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return _impute(_src(spark, source_dir).product_master, cfg)


def load_profile(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return reports.load_profile(_src(spark, source_dir), cfg)


def late_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.late_order_lines(clean_order_lines(spark, source_dir))


def region_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.region_spelling_variants(clean_order_lines(spark, source_dir))


def customer_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.customer_name_variants(clean_order_lines(spark, source_dir))


# --- costing --------------------------------------------------------------

def enrich_lines(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return costing.enriched_from_sources(_src(spark, source_dir), cfg)


def tariff_basis_classes(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return costing.tariff_basis_classes(_src(spark, source_dir).freight_tariffs, cfg)


def order_shipment_qty(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return costing.order_shipment_qty(enrich_lines(spark, source_dir, cfg), cfg)


def allocate_freight(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return costing.allocate_freight(enrich_lines(spark, source_dir, cfg), cfg)


def line_profitability(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return costing.costed_from_sources(_src(spark, source_dir), cfg)


def costing_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    return reports.costing_preview(read_sales_fact(spark, source_dir), n)


def duplicate_master_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return quality.duplicate_master_keys(_clean(src.order_lines), src.product_master, src.freight_tariffs)


def unmatched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    return quality.unmatched_lines(_clean(src.order_lines), _impute(src.product_master), src.freight_tariffs)


def mixed_freight_orders(spark: SparkSession, source_dir: str, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    return quality.mixed_freight_orders(enrich_lines(spark, source_dir, cfg), cfg)


def shipment_freight_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.shipment_freight_by_order(allocate_freight(spark, source_dir))


def freight_cost_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.freight_cost_by_city(read_sales_fact(spark, source_dir))


def unprofitable_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unprofitable_lines(read_sales_fact(spark, source_dir))


# --- selections -----------------------------------------------------------

def slice_fact(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
               models: Selection = None) -> DataFrame:
    return _slice(spark, source_dir, regions, months, models)


def focus_region(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                 models: Selection = None, region: str | None = None,
                 focus_models: Selection = None) -> DataFrame:
    return slicing.focus_region(_slice(spark, source_dir, regions, months, models),
                                region, focus_models)


def selection_is_empty(spark: SparkSession, source_dir: str, regions: Selection = None,
                       months: Selection = None, models: Selection = None) -> DataFrame:
    return slicing.selection_is_empty(_slice(spark, source_dir, regions, months, models))


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return slicing.filter_options(read_sales_fact(spark, source_dir))


def month_options(spark: SparkSession, source_dir: str) -> DataFrame:
    return slicing.month_options(read_sales_fact(spark, source_dir))


def cascading_options(spark: SparkSession, source_dir: str, regions: Selection = None,
                      months: Selection = None, models: Selection = None) -> DataFrame:
    return slicing.cascading_options(_slice(spark, source_dir, regions, months, models))


# --- regional page --------------------------------------------------------

def kpi_summary(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                models: Selection = None) -> DataFrame:
    return regional.kpi_summary(_slice(spark, source_dir, regions, months, models))


def kpi_report(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
               models: Selection = None) -> DataFrame:
    return reports.kpi_report(kpi_summary(spark, source_dir, regions, months, models))


def province_profitability(spark: SparkSession, source_dir: str, regions: Selection = None,
                           months: Selection = None, models: Selection = None) -> DataFrame:
    return regional.province_profitability(_slice(spark, source_dir, regions, months, models))


def province_report(spark: SparkSession, source_dir: str, regions: Selection = None,
                    months: Selection = None, models: Selection = None) -> DataFrame:
    return reports.province_report(province_profitability(spark, source_dir, regions, months, models))


def region_margin(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                  models: Selection = None) -> DataFrame:
    return regional.region_margin(_slice(spark, source_dir, regions, months, models))


def monthly_margin_trend(spark: SparkSession, source_dir: str, regions: Selection = None,
                         months: Selection = None, models: Selection = None) -> DataFrame:
    return regional.monthly_margin_trend(_slice(spark, source_dir, regions, months, models))


def trend_series(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                 models: Selection = None) -> DataFrame:
    return regional.trend_series(monthly_margin_trend(spark, source_dir, regions, months, models))


def year_month_margin_trend(spark: SparkSession, source_dir: str, regions: Selection = None,
                            months: Selection = None, models: Selection = None) -> DataFrame:
    return regional.year_month_margin_trend(_slice(spark, source_dir, regions, months, models))


def quarterly_margin(spark: SparkSession, source_dir: str, regions: Selection = None,
                     months: Selection = None, models: Selection = None) -> DataFrame:
    return regional.quarterly_margin(_slice(spark, source_dir, regions, months, models))


def approx_orders_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.approx_orders_by_region(read_sales_fact(spark, source_dir))


def approx_customers_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    return regional.approx_customers_by_province(read_sales_fact(spark, source_dir))


# --- product-region page --------------------------------------------------

def product_performance(spark: SparkSession, source_dir: str, regions: Selection = None,
                        months: Selection = None, models: Selection = None,
                        focus_models: Selection = None) -> DataFrame:
    return _products(spark, source_dir, regions, months, models, focus_models)


def product_margin_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_margin_bands(product_performance(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                 models: Selection = None, focus_models: Selection = None) -> DataFrame:
    return products.top_products(product_performance(spark, source_dir, regions, months, models, focus_models))


def top_products_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_report(top_products(spark, source_dir))


def portfolio_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.portfolio_thresholds(product_performance(spark, source_dir))


def product_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_quadrants(product_performance(spark, source_dir))


def best_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.best_product(product_performance(spark, source_dir))


def weakest_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.weakest_product(product_performance(spark, source_dir))


def region_insight(spark: SparkSession, source_dir: str) -> DataFrame:
    perf = product_performance(spark, source_dir)
    return reports.region_insight(products.best_product(perf), products.weakest_product(perf))


def approx_median_product_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.approx_median_product_volume(product_performance(spark, source_dir))


def cross_region_comparison(spark: SparkSession, source_dir: str, regions: Selection = None,
                            months: Selection = None, models: Selection = None) -> DataFrame:
    return products.cross_region_comparison(_slice(spark, source_dir, regions, months, models))


def customer_loyalty(spark: SparkSession, source_dir: str, regions: Selection = None,
                     months: Selection = None, models: Selection = None,
                     focus_models: Selection = None) -> DataFrame:
    return products.customer_loyalty(_slice(spark, source_dir, regions, months, models),
                                     focus_models)


def loyalty_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.loyalty_report(customer_loyalty(spark, source_dir))


# --- published views ------------------------------------------------------

def regional_profitability_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.publish("regional_profitability", views.regional_profitability_view(read_sales_fact(spark, source_dir)))


def product_region_fit_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.publish("product_region_fit", views.product_region_fit_view(read_sales_fact(spark, source_dir)))


def customer_loyalty_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return views.publish("customer_loyalty", views.customer_loyalty_view(read_sales_fact(spark, source_dir)))


# --- developments and checks ----------------------------------------------

def monthly_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.monthly_restatement(read_sales_fact(spark, source_dir))


def profit_change_bridge(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                         models: Selection = None) -> DataFrame:
    return history.profit_change_bridge(_slice(spark, source_dir, regions, months, models))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.customer_retention(read_sales_fact(spark, source_dir))


def customer_segment_profitability(spark: SparkSession, source_dir: str, regions: Selection = None,
                                   months: Selection = None, models: Selection = None) -> DataFrame:
    return customers.customer_segment_profitability(_slice(spark, source_dir, regions, months, models),
                                                    customer_dimension(spark, source_dir))


def loyalty_unit_totals(spark: SparkSession, source_dir: str, regions: Selection = None, months: Selection = None,
                        models: Selection = None, focus_models: Selection = None) -> DataFrame:
    return customers.loyalty_unit_totals(_slice(spark, source_dir, regions, months, models), focus_models)


def double_counted_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    src = _src(spark, source_dir)
    raw = read_raw_order_lines(spark, f"{source_dir.rstrip('/')}/order_lines.parquet")
    return quality.double_counted_revenue(raw, src.product_master, src.freight_tariffs)


def source_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing and unreadable values of all columns; fails if a source lacks a required one."""
    profiles = [quality.source_profile(name, df) for name, df in read_unconverted(spark, source_dir).items()]
    return reduce(DataFrame.unionByName, profiles)
