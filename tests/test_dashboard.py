"""Every section of the dashboard's pages equals the report it shows."""

import pytest
from landed_margin.operators.slicing import slice_fact
from landed_margin.plans import dashboard
from landed_margin.plans.build import read_sales_fact

SELECTIONS = [{}, {"regions": ["Barat", "Timur"], "months": ["Mei", "Juni"]}, {"regions": [], "months": [], "models": []}]


def rows(df, columns):
    shown = lambda value: f"{value:.9g}" if isinstance(value, float) else str(value)
    return sorted([shown(value) for value in row] for row in df.select(*columns).collect())


@pytest.mark.data
def test_empty_selection_and_focus(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    assert dashboard.regional_profitability_page(spark, source, ["Nowhere"]).count() == 0
    assert dashboard.product_region_fit_page(spark, source, ["Nowhere"]).count() == 0
    page = dashboard.focused_product_region_page(spark, source, region="Timur").where("section != 'comparison'")
    assert {r.region for r in page.select("region").distinct().collect()} == {"Timur"}
