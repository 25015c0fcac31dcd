"""Restated months, profit changes and returning customers on made-up lines, worked out by hand or by rebuilding."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from landed_margin.operators import history
from landed_margin.operators.cleaning import clean_order_lines, impute_sack_capacity
from landed_margin.operators.costing import cost_lines
from landed_margin.sources.readers import conform
from tests import worked_example as ex
from tests.facts import facts


def test_restated_months_equal_a_rebuild_at_each_close(spark):
    # Lines of the worked example land in turn from January 2024 on, every fourth one a year late.
    landing = F.expr("make_timestamp_ntz(2024, 1, 15, 0, 0, 0) + make_interval(0, n * 2 + if(n % 4 = 0, 12, 0))")
    lines = ex.order_lines(spark).withColumn("n", F.regexp_extract("remarks", r"\d+", 0).cast("int")).withColumn("loaded_at", landing).drop("n")
    twice = lines.unionByName(lines.withColumn("loaded_at", F.expr("loaded_at + interval 8 months")))
    clean = clean_order_lines(conform(twice, "order_lines", missing_to_null=True)).cache()
    cost = lambda part: cost_lines(part, impute_sack_capacity(ex.products(spark)), ex.tariffs(spark))
    found = history.monthly_restatement(cost(clean)).collect()
    assert len(found) == 7 and any(0 < r.closing_lines < r.lines for r in found)
    for row in found:
        close = datetime(row.year + row.month // 12, row.month % 12 + 1, 1)
        month = (F.col("region") == row.region) & (F.col("year") == row.year) & (F.col("month") == row.month)
        for part, lines_, revenue, profit in ((clean.where(F.col("loaded_at") < F.lit(close)), row.closing_lines, row.closing_revenue, row.closing_profit),
                                              (clean, row.lines, row.revenue, row.gross_profit)):
            want = cost(part).where(month).agg(F.count("*"), F.coalesce(F.sum("revenue"), F.lit(0.0)), F.coalesce(F.sum("gross_profit"), F.lit(0.0))).first()
            assert (lines_, revenue, profit) == pytest.approx(tuple(want))


def test_a_late_line_lowers_the_freight_of_earlier_ones(spark):
    shipment = {"basis_class": "shipment", "freight_rate": 100.0, "unit_freight": 5.0, "qty": 10.0, "unit_price": 50.0}
    fact = facts(spark, ("2024-03-05", shipment | {"loaded_at": datetime(2024, 3, 31, 23)}), ("2024-03-05", shipment | {"loaded_at": datetime(2024, 4, 1)}))
    row = history.monthly_restatement(fact).first()
    # At the close one line bore all of the 100; now two share it.
    assert (row.closing_lines, row.closing_revenue, row.closing_profit) == (1, 500, 340)
    assert (row.lines, row.revenue, row.gross_profit) == (2, 1000, 780)


def test_effects_add_up_to_the_change(spark):
    fact = facts(
        spark,
        ("2023-01-01", {"product_id": "kept", "qty": 10.0}), ("2023-05-01", {"product_id": "dropped", "qty": 3.0}),
        ("2024-01-01", {"product_id": "kept", "qty": 12.0, "unit_price": 11.0, "unit_cost": 5.0, "unit_freight": 1.0}),
        ("2024-02-01", {"product_id": "kept", "qty": 4.0, "unit_price": 7.0, "unit_cost": 5.0, "unit_freight": 1.0}),
        ("2024-02-01", {"product_id": "new", "qty": 2.0}), ("2022-01-01", {"region": "Bali"}), ("2024-01-01", {"region": "Bali"}), (None, {}),
    )
    rows = history.profit_change_bridge(fact).collect()
    assert len(rows) == 1
    found = rows[0].asDict()
    effects = {"volume_effect": 24, "price_effect": 0, "cost_effect": 16, "freight_effect": -16, "new_effect": 8, "dropped_effect": -12}
    assert found == pytest.approx({"region": "Jawa", "year": 2024, "previous_profit": 52, "gross_profit": 72} | effects)


def test_retention_follows_ids_not_names(spark):
    fact = facts(
        spark,
        ("2023-02-01", {}), ("2023-02-01", {}), ("2023-08-01", {"customer_name": "TOKO "}), ("2024-01-09", {"qty": 2.0}),
        ("2023-03-31", {"customer_id": "C2"}), ("2024-03-01", {"customer_id": "C2"}), ("2023-04-01", {"customer_id": "C3"}),
        (None, {"customer_id": "C4"}), ("2023-01-01", {"region": None}),
    )
    found = {(r.first_quarter, r.quarters_later): tuple(r)[3:] for r in history.customer_retention(fact).collect()}
    assert found == {
        ("2023-Q1", 0): (2, 2, 100.0, 30.0, 12.0), ("2023-Q1", 2): (2, 1, 50.0, 10.0, 4.0),
        ("2023-Q1", 4): (2, 2, 100.0, 30.0, 12.0), ("2023-Q2", 0): (1, 1, 100.0, 10.0, 4.0),
    }
