"""A training corpus from raw documents: filtered, deduplicated, decontaminated and packed.

Each stage takes (spark, docs, folder), where folder holds the source tables, and
returns the documents it keeps; the last returns packed token sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landed_margin.llm import decontamination, line_dedup, near_duplicates, packing, quality
from landed_margin.llm.shared import checkpoint_folder, table


def _only(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """The rows of docs whose doc_id is (left_semi) or isn't (left_anti) in ids, with docs' own columns."""
    keys = ids.select(F.col("doc_id").alias("_key"))
    return docs.join(keys, docs["doc_id"].eqNullSafe(keys["_key"]), how)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scores = quality.score_documents(docs, table(spark, folder, "labels"))
    return _only(docs, scores.where(~F.col("keep")), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier one, and count the characters left."""
    return line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each near-duplicate class; rows without doc_id stay."""
    classes = near_duplicates.near_duplicate_classes(docs)
    return _only(docs, classes.where("doc_id != class_id"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return _only(docs, decontamination.benchmark_matches(docs, table(spark, folder, "benchmark")), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into token sequences."""
    return packing.pack_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's documents; each stage's result is stored and read again."""
    docs = table(spark, folder, "documents")
    place = os.path.join(checkpoint_folder(spark), f"corpus-{uuid.uuid4()}")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{place}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
