import math

import pytest
from pyspark.sql import functions as F
from landed_margin.operators import slicing, views
from landed_margin.operators.cleaning import clean_order_lines, impute_sack_capacity
from landed_margin.operators.costing import allocate_freight, cost_gathered_lines, cost_lines, enrich_lines
from landed_margin.sources.readers import conform
from tests import worked_example as ex


@pytest.fixture(scope="module")
def fact(spark):
    lines = conform(ex.order_lines(spark), "order_lines", missing_to_null=True)
    f = cost_lines(clean_order_lines(lines), impute_sack_capacity(ex.products(spark)), ex.tariffs(spark))
    return f.cache()


def test_capacity_imputation(spark):
    caps = {r.product_id: r.units_per_sack for r in impute_sack_capacity(ex.products(spark)).collect()}
    assert caps["P1"] == 200 and caps["P2"] == 500 and caps["P3"] is None
    assert math.isinf(caps["P4"]) and caps["P5"] is None


def test_fact_rows(fact):
    rows = {r.remarks: r for r in fact.collect()}
    assert sorted(rows) == sorted(f"line {i}" for i in range(1, 13))
    for i, (uf, ulc, lc, gp, m) in enumerate(ex.EXPECTED, start=1):
        r = rows[f"line {i}"]
        assert r.unit_freight == pytest.approx(uf), i
        assert r.unit_landed_cost == pytest.approx(ulc), i
        assert r.landed_cost == pytest.approx(lc), i
        assert r.gross_profit == pytest.approx(gp), i
        assert r.margin_pct == pytest.approx(m), i
    assert rows["line 8"].order_date is None and rows["line 8"].month_name is None
    assert rows["line 10"].category == "nan" and rows["line 10"].units_per_sack == 1.0
    assert rows["line 7"].year == 2024 and rows["line 7"].month_name == "Januari"


def test_gathered_lines_cost_the_same_and_shuffle_without_master_columns(spark):
    lines = clean_order_lines(conform(ex.order_lines(spark), "order_lines", missing_to_null=True))
    lines = lines.unionByName(lines.limit(3).withColumn("city", F.lit(None).cast("string")))
    # Made-up masters that list a product and two cities twice, once with another basis, and a tariff without city.
    products = impute_sack_capacity(ex.products(spark).union(ex.products(spark).limit(1)))
    more = spark.createDataFrame([("Beta", "9000", "per karung", "x", "y"), ("Beta", "70000", "pengiriman", "x", "z"), (None, "800", "pengiriman", None, "n")], ex.tariffs(spark).schema)
    tariffs = ex.tariffs(spark).union(more)
    expected, gathered = cost_lines(lines, products, tariffs), cost_gathered_lines(lines, products, tariffs)
    assert sorted(map(repr, gathered.collect())) == sorted(map(repr, expected.collect())) and gathered.count() > lines.count()
    plan = gathered._jdf.queryExecution().optimizedPlan().toString().splitlines()
    at = next(i for i, line in enumerate(plan) if "RebalancePartitions" in line)
    assert not any("carrier" in line or "freight_payer" in line for line in plan[at + 1:] if "Project" in line and "customer_name" in line)


def test_views_ignore_selections(fact):
    assert views.regional_profitability_view(fact).count() == 7
    assert views.product_region_fit_view(fact).count() == 10
    cv = views.customer_loyalty_view(fact)
    assert cv.count() == 7
    assert cv.where("customer_id = 'C5'").first().favourite_models is None


def test_focus_defaults_to_least_region(fact):
    s = slicing.slice_fact(fact)
    assert {r.region for r in slicing.focus_region(s).collect()} == {"Jawa"}
    assert slicing.focus_region(s, "Sumatera", ["Oval"]).select(F.sum("qty")).first()[0] == 200


def test_only_lines_on_shipment_tariffs_are_joined_to_their_orders(spark):
    enriched = enrich_lines(clean_order_lines(conform(ex.order_lines(spark), "order_lines", missing_to_null=True)), impute_sack_capacity(ex.products(spark)), ex.tariffs(spark))
    plan = allocate_freight(enriched)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union")
