"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: A filter of keys has 16 to 32 bits a key, and at most 8 MB. Beyond that it lets more other keys pass.
FILTER_BITS, MOST_WORDS = 16, 2**20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table of that name in a source folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, which `spark.checkpoint.dir` names.

    A local session without one gets a temporary folder; on a cluster the setting is required.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = context.getConf().get("spark.checkpoint.dir")
        if not folder and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """df, computed once and stored in the shared checkpoint folder, where it survives lost executors."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """df, written as Parquet in the shared checkpoint folder and read again.

    Unlike a checkpoint it is compressed, and Spark knows its size when it plans joins.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_folder(spark), f"table-{uuid.uuid4()}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame) -> DataFrame:
    """A small filter that all values of the only column pass, and few others: one row with 64-bit words."""
    words = min(MOST_WORDS, 1 << (FILTER_BITS * keys.count() // 64).bit_length())
    hashed = keys.select(F.xxhash64(keys.columns[0]).alias("hash"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("hash", F.lit(64)).cast("int"))
    masks = hashed.groupBy(F.pmod(F.shiftright("hash", 6), F.lit(words)).alias("id")).agg(F.bit_or(bit).alias("mask"))
    every = keys.sparkSession.range(words).join(masks, "id", "left").select(F.struct("id", F.coalesce("mask", F.lit(0)).alias("mask")).alias("word"))
    return stored(every.agg(F.sort_array(F.collect_list("word")).getField("mask").alias("words")))


def among(rows: DataFrame, column: str, keys: DataFrame, wanted: bool = True) -> DataFrame:
    """The rows whose column passes a filter of keys, without moving them; or, if not `wanted`, all others."""
    hashed = F.xxhash64(rows[column])
    word = F.element_at("words", (F.pmod(F.shiftright(hashed, 6), F.size("words")) + 1).cast("int"))
    passes = rows[column].isNotNull() & (F.getbit(word, F.pmod(hashed, F.lit(64)).cast("int")) == 1)
    return rows.join(F.broadcast(keys), passes, "left_semi" if wanted else "left_anti")


def arrow_rows(rows: Sequence[tuple], schema: StructType) -> pa.RecordBatch:
    """The rows as one Arrow batch of that schema."""
    columns = zip(*rows) if rows else [()] * len(schema)
    target = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, target)], schema=target)
