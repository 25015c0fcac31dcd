"""The stored warehouse: ordinary Parquet tables, each build in a folder of its own.

A build stores its tables under ``<root>/<table>/<build>`` and its load profile
last, so the latest profile names the latest complete build. The fact is
partitioned by region and month, so Spark reads only the partitions a selection
needs. Jobs that store batches append them the same way: a batch that runs again
after a stop is stored again, and its latest attempt counts. Nothing is deleted.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landed_margin.schema import FACT_COLUMNS, FACT_SCHEMA

SALES_FACT, LOAD_PROFILE = "sales_fact", "load_profile"
DIMENSIONS = ("product_dimension", "tariff_dimension", "customer_dimension")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for durable job state: ``spark.checkpoint.dir``.

    On a local session without one, a private temporary folder is created and
    set as the checkpoint folder; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="landed-margin-")
        spark.sparkContext.setCheckpointDir(path)
        return path
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def state_root(spark: SparkSession, kind: str, source: str) -> str:
    """Folder for one kind of stored state built from one source folder."""
    digest = hashlib.sha256(os.path.abspath(source).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/landed_margin/{kind}-{digest}"


def new_write_id() -> str:
    """A name for a write that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def set_aside(df: DataFrame) -> DataFrame:
    """df, stored under the shared folder and read again, so that Spark knows its size when it plans joins."""
    path = f"{shared_dir(df.sparkSession)}/landed_margin/aside/{new_write_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_missing(error: AnalysisException) -> bool:
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def latest_build(spark: SparkSession, root: str) -> str | None:
    """The latest complete build under ``root``, or None."""
    try:
        return spark.read.parquet(f"{root}/{LOAD_PROFILE}").agg(F.max("build")).first()[0]
    except AnalysisException as error:
        if is_missing(error):
            return None
        raise


def write_table(df: DataFrame, root: str, name: str, build: str) -> None:
    """Store one table of a build."""
    df.write.parquet(f"{root}/{name}/{build}")


def write_fact(fact: DataFrame, root: str, build: str) -> None:
    """Store the sales fact of a build, partitioned by region and month; its rows come gathered by partition."""
    fact.select(*FACT_COLUMNS).sortWithinPartitions("region", "month", "product_id", "customer_id").write.partitionBy("region", "month").option("compression", "zstd").parquet(f"{root}/{SALES_FACT}/{build}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the latest complete build, by name; fails if there is none."""
    build = latest_build(spark, root)
    if build is None:
        raise LookupError(f"no warehouse has been built under {root}")
    if name == LOAD_PROFILE:
        return spark.read.parquet(f"{root}/{name}").where(F.col("build") == build).drop("build")
    reader = spark.read.schema(FACT_SCHEMA) if name == SALES_FACT else spark.read
    try:
        table = reader.parquet(f"{root}/{name}/{build}")
    except AnalysisException as error:
        if is_missing(error):
            raise LookupError(f"{name} is missing in build {build} under {root}") from error
        raise
    return table.select(*FACT_COLUMNS) if name == SALES_FACT else table


def append_batch(df: DataFrame, path: str, batch: int) -> None:
    """Store one attempt at a batch."""
    df.write.parquet(f"{path}/batch={batch}/attempt={new_write_id()}")


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All batches stored under ``path``, each by its latest attempt, with their number as ``batch``."""
    stored = T.StructType([*schema.fields, T.StructField("batch", T.LongType()), T.StructField("attempt", T.StringType())])
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException as error:
        if is_missing(error):
            return spark.createDataFrame([], stored).drop("attempt")
        raise
    latest = rows.groupBy("batch").agg(F.max("attempt").alias("attempt"))  # one row per batch
    return rows.join(F.broadcast(latest), ["batch", "attempt"], "left_semi").select(*schema.names, "batch")
