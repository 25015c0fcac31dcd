import os
import tempfile

import duckdb
import numpy as np
import pytest
from pyspark.sql import SparkSession


def pytest_configure(config):
    config.addinivalue_line("markers", "data: needs the scale tables under TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.warehouse.dir", f"{scratch}/spark-warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(source_dir: str):
    con = duckdb.connect()
    for t in ("order_lines", "product_master", "freight_tariffs", "customer_master"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def sortable(pdf):
    """The rows in an order that small differences between numbers don't change: by text first, then by rounded numbers."""
    numbers = [c for c in pdf.columns if pdf[c].dtype.kind in "fiu" or str(pdf[c].dtype).startswith(("Int", "Float"))]
    others = [c for c in pdf.columns if c not in numbers]
    pdf = pdf.astype({c: "float64" for c in numbers} | {c: str for c in others})
    keys = pdf[others].join(pdf[numbers].map(lambda x: float(f"{x:.6g}")))
    return pdf.loc[keys.sort_values([*others, *numbers]).index].reset_index(drop=True), numbers, others


def assert_same_rows(spark_df, sql: str, con):
    """Equal rows; sums of floating-point numbers may differ by 1 in 10^9, as their last digits depend on the rows' order."""
    got, want = spark_df.toPandas(), con.execute(sql).df()
    assert list(want.columns) == list(got.columns)
    assert len(got) == len(want)
    (a, numbers, others), (b, _, _) = sortable(got), sortable(want)
    same = np.isclose(a[numbers], b[numbers], rtol=1e-9, atol=1e-6, equal_nan=True).all(axis=1) & (a[others] == b[others]).all(axis=1)
    assert same.all(), f"{a[~same].head(10).to_string()}\n{b[~same].head(10).to_string()}"
