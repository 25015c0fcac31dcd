"""Refreshing and streaming order lines that land late, in parts, and against duplicate master entries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landed_margin.plans import jobs
from landed_margin.plans.refresh import recurring_orders, refresh_fact, refreshed_fact
from landed_margin.schema import struct, L
from landed_margin.sources.warehouse import append_batch, read_batches
from landed_margin.streaming.ingest import streaming_order_line_ingest
from landed_margin.streaming.regional_kpis import streaming_regional_kpis

MASTERS = ["customer_master", "product_master", "freight_tariffs"]


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def growing(spark, small, tmp_path_factory):
    """A source folder with doubled master entries; returns it and a function that lands half of the order lines."""
    folder = str(tmp_path_factory.mktemp("growing"))
    for name in MASTERS:
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        rows.unionByName(rows).write.parquet(f"{folder}/{name}.parquet")
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    lines = lines.withColumn("loaded_at", F.lit("2026-02-03").cast(lines.schema["loaded_at"].dataType))
    half = F.pmod(F.xxhash64("order_id", "product_id", "qty"), F.lit(2))

    def land(part):
        lines.where(half == part).coalesce(2).write.mode("append").parquet(f"{folder}/order_lines.parquet")

    return folder, land


def rows(df):
    """The rows as text, numbers to 9 digits."""
    shown = lambda value: f"{value:.8e}" if isinstance(value, float) else str(value)
    return sorted(str([shown(value) for value in row]) for row in df.select(sorted(df.columns)).collect())


def test_only_orders_of_several_periods_are_looked_up_again(spark):
    landed = [("A", "2024-01-02"), ("A", "2024-03-30"), ("B", "2024-03-31"), ("B", "2024-04-01"), (None, "2024-01-01")]
    lines = spark.createDataFrame(landed, "order_id string, loaded_at string").withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
    expected = spark.range(1).select(F.xxhash64(F.lit("B")).alias("order_hash"))
    assert recurring_orders(lines, "quarter").collect() == expected.collect()


def test_lines_that_land_later_in_known_periods_are_neither_lost_nor_doubled(spark, growing, tmp_path):
    folder, land = growing
    land(0)
    refresh_fact(spark, folder, str(tmp_path / "refresh"), unit="year")
    first = streaming_order_line_ingest(spark, folder, str(tmp_path / "ingest")).count()
    streaming_regional_kpis(spark, folder, str(tmp_path / "kpis"))
    assert first == jobs.clean_order_lines(spark, folder).count() > 0

    land(1)
    assert streaming_order_line_ingest(spark, folder, str(tmp_path / "ingest")).count() == jobs.clean_order_lines(spark, folder).count() > first
    whole = jobs.line_profitability(spark, folder)
    again = streaming_regional_kpis(spark, folder, str(tmp_path / "kpis"))
    assert {r["region"]: r["lines"] for r in again.collect()} == {r["region"]: r["count"] for r in whole.where("region is not null").groupBy("region").count().collect()}
    refresh_fact(spark, folder, str(tmp_path / "refresh"), unit="year")
    assert rows(refreshed_fact(spark, str(tmp_path / "refresh"))) == rows(whole)


def test_a_repeated_batch_replaces_its_first_attempt(spark, tmp_path):
    numbers = lambda *values: spark.createDataFrame([(value,) for value in values], "n long")
    shape, path = struct([("n", L)]), str(tmp_path / "batches")
    assert read_batches(spark, path, shape).count() == 0
    append_batch(numbers(1, 2), path, 0)
    append_batch(numbers(7), path, 1)
    (tmp_path / "batches" / "batch=2" / "attempt=0" / "_temporary").mkdir(parents=True)
    append_batch(numbers(8, 9), path, 1)
    assert sorted(map(tuple, read_batches(spark, path, shape).collect())) == [(1, 0), (2, 0), (8, 1), (9, 1)]
