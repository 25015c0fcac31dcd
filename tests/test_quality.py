"""Double counting and source profiles on made-up rows, worked out by hand."""

import pytest

from landed_margin.operators.costing import costed_from_sources
from landed_margin.operators.quality import double_counted_revenue, repeated_order_lines, source_profile
from landed_margin.plans import jobs
from landed_margin.sources.readers import SourceTables, conform
from pyspark.sql import functions as F
from tests import worked_example as ex


def test_reported_is_net_and_repeats_and_fanout(spark):
    lines = ex.order_lines(spark)
    # Line 1 lands three times, and its product and the city Beta are listed twice.
    again = lines.where("remarks = 'line 1'").withColumn("source_file", F.lit("upload/again.xlsx"))
    raw = lines.unionByName(again).unionByName(again)
    products = ex.products(spark).unionByName(ex.products(spark).where("product_id = 'P1'"))
    tariffs = ex.tariffs(spark).unionByName(ex.tariffs(spark).where("city = 'Beta'"))
    found = {r.region: r for r in double_counted_revenue(raw, products, tariffs).collect()}
    jawa = found["Jawa"]
    assert (jawa.net_lines, jawa.repeat_lines, jawa.fanout_lines, jawa.reported_lines) == (6, 2, 3, 11)
    assert (jawa.net_revenue, jawa.repeat_revenue, jawa.fanout_revenue) == (2566000, 4000000, 6000000)
    assert jawa.inflation_pct == pytest.approx(10_000_000 / 2_566_000 * 100)
    read = conform(raw, "order_lines", missing_to_null=True)
    fact = costed_from_sources(SourceTables(read, products, tariffs, None)).where("region is not null")
    costed = {r.region: (r["lines"], r.revenue) for r in fact.groupBy("region").agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue")).collect()}
    assert {region: (r.reported_lines, r.reported_revenue) for region, r in found.items()} == costed


def test_only_lines_that_repeat_are_compared_whole(spark):
    lines = ex.order_lines(spark)
    found = repeated_order_lines(lines.unionByName(lines.where("remarks = 'line 1'")))
    assert [(r.remarks, r.copies, r.uploads) for r in found.collect()] == [("line 1", 2, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan


def test_profile_counts_missing_and_unreadable_values(spark):
    rows = [("1", " 2024-01-01", 1.0, None), ("x", "2024-02-30", float("nan"), " "), (" #N/A ", None, None, "a"), ("-5", "", 0.0, "NaN")]
    df = spark.createDataFrame(rows, "qty string, order_date string, weight double, `odd.name` string")
    found = {r.column_name: (r.row_count, r.missing, r.unreadable) for r in source_profile("made up", df).collect()}
    assert found == {"qty": (4, 1, 1), "order_date": (4, 2, 1), "weight": (4, 2, 0), "odd.name": (4, 3, 0)}
    assert {tuple(r)[2:] for r in source_profile("empty", df.limit(0)).collect()} == {(0, 0, 0)}


@pytest.mark.data
def test_an_absent_column_stops_the_check(spark, data_dir, scratch):
    for name in ("order_lines", "customer_master", "product_master", "freight_tariffs"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(3).drop("carrier").write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(ValueError, match="freight_tariffs .*carrier"):
        jobs.source_quality(spark, scratch)
