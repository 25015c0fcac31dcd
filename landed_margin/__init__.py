"""Landed-cost and sales-profitability analytics on Spark.

The package cleans uploaded order lines, joins them to the product sheet and the
city freight tariffs, allocates per-sack and per-shipment freight to every line,
derives landed cost, profit and margin, stores the result as a partitioned fact
table, and answers the dashboard's reports from it.

Every operator is a function from DataFrames (and plain parameters) to a lazy
DataFrame, so Catalyst sees one plan per report and can prune, push down and
pipeline across the whole chain.
"""

from landed_margin.config import CostingConfig, DEFAULT_CONFIG

__all__ = ["CostingConfig", "DEFAULT_CONFIG"]
