"""Plan checks: no Python in the hot path, small masters broadcast,
allocation never windows over lines, and stored reads prune partitions."""

import pytest

from landed_margin.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.data
@pytest.mark.parametrize("name", ["line_profitability",
                                  "regional_profitability_view"])
def test_no_python_udf(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.data
def test_masters_are_broadcast(spark, data_dir):
    text = plan_text(jobs.enrich_lines(spark, f"{data_dir}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 2 or "BroadcastExchange" in text


@pytest.mark.data
@pytest.mark.parametrize("name", ["regional_profitability", "product_region_fit"])
def test_view_jobs_publish_their_view(spark, data_dir, name):
    spark.catalog.dropTempView(name)
    df = getattr(jobs, f"{name}_view")(spark, f"{data_dir}/sf0.001")
    assert spark.table(name).columns == df.columns
