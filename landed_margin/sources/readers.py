"""Readers for the four source sheets, as CSV or Parquet datasets.

Each reader trims white space from headers (never from values), maps the
original workbook headers to canonical names, fails early when a required
column is missing, casts to the declared type and keeps extra columns after
the declared ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landed_margin.config import MISSING_MARKERS
from landed_margin.functions.numbers import parse_number, strip_ws
from landed_margin.schema import REQUIRED, SOURCE_FIELDS, SOURCE_HEADERS

SOURCE_NAMES = ("order_lines", "product_master", "freight_tariffs", "customer_master")


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space around every column name; values are left alone."""
    return df.toDF(*[c.strip() for c in df.columns])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename the headers present in ``mapping``; absent ones are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns and v not in df.columns}
    return df.withColumnsRenamed(present) if present else df


def normalize_missing(c: Column, markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """Null for a value that is null, blank or a missing marker; else the value byte for byte."""
    return F.when(strip_ws(c).isin(["", *markers]), F.lit(None).cast("string")).otherwise(c)


def _typed(c: Column, source_type: T.DataType, target: T.DataType) -> Column:
    if source_type == target:
        return c
    if isinstance(source_type, T.StringType) and isinstance(target, T.NumericType):
        return parse_number(c).cast(target)
    if isinstance(source_type, T.StringType) and isinstance(target, (T.TimestampNTZType, T.TimestampType)):
        return strip_ws(c).try_cast(target)
    return c.try_cast(target)


def checked(df: DataFrame, name: str) -> DataFrame:
    """A raw source under its canonical column names; fails if a required one is absent."""
    df = rename_columns(trim_headers(df), SOURCE_HEADERS[name])
    absent = [c for c in REQUIRED[name] if c not in df.columns]
    if absent:
        raise ValueError(f"{name} is missing required column(s): {', '.join(absent)}")
    return df


def conform(df: DataFrame, name: str, missing_to_null: bool = False) -> DataFrame:
    """Give a raw source its declared schema: canonical names, required
    columns present, declared types, declared columns first."""
    df = checked(df, name)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    declared = SOURCE_FIELDS[name]
    cols = []
    for col_name, target in declared:
        if col_name in types:
            c = _typed(F.col(f"`{col_name}`"), types[col_name], target)
        else:
            c = F.lit(None).cast(target)
        if missing_to_null and isinstance(target, T.StringType):
            c = normalize_missing(c)
        cols.append(c.alias(col_name))
    names = {n for n, _ in declared}
    extras = [F.col(f"`{c}`") for c in df.columns if c not in names]
    return df.select(*cols, *extras)


def _load(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "csv":
        # Text as typed: no inference, every column a string.
        return spark.read.option("header", True).option("inferSchema", False).csv(path)
    return spark.read.format(fmt).load(path)


def read_source(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source sheet stored as ``fmt`` (parquet or csv) at ``path``."""
    raw = _load(spark, path, fmt)
    return conform(raw, name, missing_to_null=(name == "order_lines"))


def read_unconverted(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The four sources of a folder with all columns as they are, once their required columns are found."""
    return {name: checked(_load(spark, f"{folder.rstrip('/')}/{name}.{fmt}", fmt), name) for name in SOURCE_NAMES}


def read_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Uploaded order lines with missing markers turned into nulls; nothing parsed yet."""
    return read_source(spark, path, "order_lines", fmt)


def read_raw_order_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Uploaded order lines exactly as stored (declared schema, canonical names)."""
    return conform(_load(spark, path, fmt), "order_lines", missing_to_null=False)


def read_products(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The product sheet, values unchanged."""
    return read_source(spark, path, "product_master", fmt)


def read_freight_tariffs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The city freight tariffs, values unchanged (rates stay text)."""
    return read_source(spark, path, "freight_tariffs", fmt)


def read_customers(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The customer sheet, values unchanged."""
    return read_source(spark, path, "customer_master", fmt)


@dataclass(frozen=True)
class SourceTables:
    """The four sources of one warehouse build."""

    order_lines: DataFrame
    product_master: DataFrame
    freight_tariffs: DataFrame
    customer_master: DataFrame


def read_sources(spark: SparkSession, folder: str, fmt: str = "parquet") -> SourceTables:
    """Read ``folder``/<name>.<fmt> for each of the four sources."""
    folder = folder.rstrip("/")
    tables = {n: read_source(spark, f"{folder}/{n}.{fmt}", n, fmt) for n in SOURCE_NAMES}
    return SourceTables(**tables)
