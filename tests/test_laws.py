"""Approximate queries within their error bounds, and laws of the costing."""

import pytest
from landed_margin.operators import quality
from landed_margin.operators.costing import allocate_freight, costed_from_sources, enriched_from_sources
from landed_margin.operators.cleaning import clean_order_lines, rejected_order_lines
from landed_margin.sources.readers import read_sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def src(request, spark, data_dir):
    return read_sources(spark, f"{data_dir}/{request.param}")


@pytest.fixture(scope="module")
def fact(src):
    return costed_from_sources(src).cache()


@pytest.mark.data
def test_shipment_allocation_reconciles(src):
    alloc = allocate_freight(enriched_from_sources(src))
    rows = quality.shipment_freight_by_order(alloc).collect()
    assert rows
    for r in rows:
        assert r.allocated == pytest.approx(r.freight_rate * r.city_qty / r.order_qty, rel=1e-6, abs=1e-3)


@pytest.mark.data
def test_clean_and_rejected_partition_the_input(src):
    lines = src.order_lines
    assert clean_order_lines(lines).count() + rejected_order_lines(lines).count() == lines.count()
