"""The stored warehouse: round trip, partition pruning, reading back by name, refresh and streams."""

import os

import pytest
from pyspark.sql import functions as F

from landed_margin.operators.cleaning import clean_order_lines, impute_sack_capacity, rejected_order_lines
from landed_margin.operators.costing import costed_from_sources
from landed_margin.operators.slicing import slice_fact
from landed_margin.plans.build import build_warehouse, built_warehouse, read_sales_fact, warehouse_root
from landed_margin.plans.reconcile import reconcile
from landed_margin.plans.refresh import refresh_fact, refreshed_fact
from landed_margin.schema import CLEAN_LINE_SCHEMA
from landed_margin.sources.readers import read_sources
from landed_margin.sources.warehouse import latest_build, read_table
from landed_margin.streaming.ingest import run_ingest
from landed_margin.streaming.regional_kpis import regional_totals, run_regional_kpis


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def same_fact(a, b):
    """Equal rows, with computed numbers to 9 digits: the order in which an order's units are added may differ."""
    rounded = lambda df: df.select(*(F.format_string("%.8e", c) if t == "double" else F.col(c) for c, t in df.dtypes))
    return same(rounded(a), rounded(b))


@pytest.mark.data
def test_build_round_trip_and_pruning(spark, small, scratch):
    src = read_sources(spark, small)
    profile = build_warehouse(spark, src, scratch)
    expected = costed_from_sources(src)
    fact = read_table(spark, scratch, "sales_fact")
    assert fact.dtypes == expected.dtypes and same_fact(fact, expected)
    assert {r.source: r.row_count for r in profile.collect()}["order_lines"] == clean_order_lines(src.order_lines).count()
    assert same(read_table(spark, scratch, "rejected_order_lines"), rejected_order_lines(src.order_lines))
    assert same(read_table(spark, scratch, "product_dimension"), impute_sack_capacity(src.product_master))
    assert same(read_table(spark, scratch, "customer_dimension"), src.customer_master)
    nulls = F.col("region").isNull() | F.col("month").isNull()
    assert fact.where(nulls).count() == expected.where(nulls).count() > 0

    # A selection of one region and one month reads one folder, by month number or by name.
    region = expected.where("region is not null and month = 1").first().region
    for part in (read_sales_fact(spark, small, [region], [1], scratch), slice_fact(fact, [region], ["Januari"], [])):
        assert part.count() == expected.where((F.col("region") == region) & (F.col("month") == 1)).count()
        assert len(part.select(F.regexp_replace(F.input_file_name(), "/[^/]*$", "")).distinct().collect()) == 1
        scan = part._jdf.queryExecution().executedPlan().toString()
        filters = next(line for line in scan.splitlines() if "PartitionFilters" in line)
        assert "region" in filters.split("PartitionFilters")[1].split("PushedFilters")[0] and "month" in filters.split("PartitionFilters")[1].split("PushedFilters")[0]

    before = latest_build(spark, scratch)
    build_warehouse(spark, src, scratch)
    assert latest_build(spark, scratch) > before and read_table(spark, scratch, "sales_fact").count() == expected.count()


@pytest.mark.data
def test_a_source_that_changed_gets_another_warehouse(spark, small, scratch):
    for name in ("order_lines", "customer_master", "product_master", "freight_tariffs"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(50).write.parquet(f"{scratch}/{name}.parquet")
    first = built_warehouse(spark, scratch)
    assert warehouse_root(spark, scratch) == first
    spark.read.parquet(f"{small}/order_lines.parquet").limit(5).write.mode("append").parquet(f"{scratch}/order_lines.parquet")
    assert warehouse_root(spark, scratch) != first


@pytest.mark.data
def test_reconciliation_reads_every_object_by_name(spark, small, scratch):
    with pytest.raises(LookupError):
        reconcile(spark, scratch)
    src = read_sources(spark, small)
    build_warehouse(spark, src, scratch, view_prefix="checked_")
    rows = {r.object: r for r in reconcile(spark, scratch, "checked_").collect()}
    assert len(rows) == 7 and rows["tariff_dimension"].row_count == src.freight_tariffs.count()
    for name in ("regional_profitability_view", "product_region_fit_view", "customer_loyalty_view"):
        for figure in ("volume", "revenue", "gross_profit"):
            assert rows[name][figure] == pytest.approx(rows["sales_fact"][figure])
    spark.catalog.dropTempView("checked_customer_loyalty")
    with pytest.raises(Exception, match="checked_customer_loyalty"):
        reconcile(spark, scratch, "checked_")


@pytest.mark.data
def test_incremental_refresh_survives_a_stop(spark, small, scratch):
    first = refresh_fact(spark, small, scratch, unit="year", max_batches=2)
    assert len(first) == 2 and refreshed_fact(spark, scratch).count() > 0
    rest = refresh_fact(spark, small, scratch, unit="year")
    assert rest and not set(rest) & set(first)
    assert same_fact(refreshed_fact(spark, scratch), costed_from_sources(read_sources(spark, small)))
    assert refresh_fact(spark, small, scratch, unit="year") == []


def _split_uploads(spark, small, folder):
    """Write the order lines as uploads by landing half-year, oldest first."""
    lines = spark.read.parquet(f"{small}/order_lines.parquet")
    key = F.expr("date_format(loaded_at, 'yyyy') || '-' || cast(ceil(month(loaded_at) / 6) as string)")
    halves = [r.h for r in lines.select(key.alias("h")).distinct().orderBy("h").collect()]
    for i, h in enumerate(halves):
        lines.where(key == h).coalesce(1).write.parquet(f"{folder}/upload-{i:03d}")
    return len(halves)


@pytest.mark.data
def test_streaming_ingest_counts_each_row_once(spark, small, scratch):
    uploads = f"{scratch}/uploads"
    assert _split_uploads(spark, small, uploads) > 2
    clean_path, quarantine = run_ingest(spark, uploads, f"{scratch}/state", pattern="*.parquet", files_per_batch=1)
    run_ingest(spark, uploads, f"{scratch}/state", pattern="*.parquet", files_per_batch=1)
    src = read_sources(spark, small)
    assert same(spark.read.schema(CLEAN_LINE_SCHEMA).parquet(clean_path), clean_order_lines(src.order_lines))
    total = spark.read.parquet(clean_path).count() + spark.read.parquet(quarantine).count()
    assert total == src.order_lines.count()


def test_small_uploads_share_a_micro_batch(spark, scratch):
    for number in range(3):
        spark.createDataFrame([(f"O{number}", "C1", "P1", "2")], "order_id string, customer_id string, product_id string, qty string").write.parquet(f"{scratch}/uploads/{number}")
    clean_path, _ = run_ingest(spark, f"{scratch}/uploads", f"{scratch}/state", pattern="*.parquet")
    assert spark.read.schema(CLEAN_LINE_SCHEMA).parquet(clean_path).count() == 3
    assert [name for name in os.listdir(f"{scratch}/state/_checkpoints/clean_lines/commits") if name.isdigit()] == ["0"]


@pytest.mark.data
def test_streaming_kpis_follow_late_lines(spark, small, scratch):
    uploads = f"{scratch}/uploads"
    _split_uploads(spark, small, uploads)
    got = {r.region: r for r in run_regional_kpis(spark, small, f"{scratch}/kpis", uploads=uploads, pattern="*.parquet", files_per_batch=1).collect()}
    want = regional_totals(costed_from_sources(read_sources(spark, small))).where("region is not null").collect()
    assert len(got) == len(want)
    for row in want:
        assert got[row.region].lines == row.lines
        for figure in ("volume", "revenue", "landed_cost", "gross_profit"):
            assert got[row.region][figure] == pytest.approx(row[figure])
