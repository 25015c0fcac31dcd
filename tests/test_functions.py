import math

import pytest
from pyspark.sql import functions as F

from landed_margin.functions import (
    date_text, distinct_list, margin_band, number_or_zero, parse_number,
    parse_order_date, percent_text, round_half_even, rupiah_text,
)
from landed_margin.sources.readers import normalize_missing


def one(spark, value, fn, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(fn(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize("text,expected", [
    (" 40 ", 40.0), ("1.5e2", 150.0), ("-3", -3.0), ("+2.50", 2.5),
    ("x", None), ("NaN", None), ("12d", None), ("Rp 2.500", None), ("", None), (None, None),
    ("Infinity", None), ("1e400", None),
])
def test_parse_number(spark, text, expected):
    assert one(spark, text, parse_number) == expected


def test_number_or_zero(spark):
    assert one(spark, "#VALUE!", number_or_zero) == 0.0


@pytest.mark.parametrize("text,ok", [
    ("2025-01-10", True), ("2023-01-25 17:00:00.000000", True), (" 2025-12-31 ", True),
    ("2025-02-30", False), ("31/12/2024", False), ("tgl menyusul", False), ("", False),
])
def test_parse_order_date(spark, text, ok):
    assert (one(spark, text, parse_order_date) is not None) == ok


@pytest.mark.parametrize("value,expected", [(0.125, 0.12), (1.015, 1.01), (-0.001, 0.0), (2.675, 2.68)])
def test_round_half_even(spark, value, expected):
    got = one(spark, value, round_half_even, "v double")
    assert got == expected and math.copysign(1, got) == math.copysign(1, expected)


@pytest.mark.parametrize("value,expected", [
    (999.0, "Rp 999"), (1250.0, "Rp 1.2rb"), (999999.0, "Rp 1000.0rb"), (1500000.0, "Rp 1.5jt"),
    (2e9, "Rp 2.00M"), (-2500000.0, "Rp -2,500,000"),
])
def test_rupiah_text(spark, value, expected):
    assert one(spark, value, rupiah_text, "v double") == expected


def test_percent_and_band(spark):
    assert one(spark, 18.3, percent_text, "v double") == "18.3%"
    assert one(spark, 30.0, margin_band, "v double") == "high"
    assert one(spark, 10.0, margin_band, "v double") == "medium"
    assert one(spark, 9.99, margin_band, "v double") == "low"


@pytest.mark.parametrize("text,missing", [
    (" ", True), ("#N/A", True), (" n/a ", True), ("<NA>", True), ("None", True),
    ("nan ", True), ("PO/24/1", False), (" Barat", False), ("0", False),
])
def test_missing_markers(spark, text, missing):
    got = one(spark, text, normalize_missing)
    assert (got is None) == missing and (missing or got == text)


def test_date_text(spark):
    assert one(spark, "2025-05-03", lambda c: date_text(parse_order_date(c))) == "03 May 2025"


def test_distinct_list_sorted_and_null_when_empty(spark):
    df = spark.createDataFrame([("a", "Oval"), ("a", "Bulat"), ("a", "Oval"), ("b", None)], "k string, m string")
    got = {r.k: r.models for r in df.groupBy("k").agg(distinct_list(F.col("m"), ", ").alias("models")).collect()}
    assert got == {"a": "Bulat, Oval", "b": None}
