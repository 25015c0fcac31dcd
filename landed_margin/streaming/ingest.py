"""Continuous cleaning of order-line uploads as they land.

Uploads are read as a file stream (oldest first). Cleaning needs no other
row, so each micro-batch is cleaned on its own; clean lines and quarantined
lines go to two Parquet file sinks, whose commit logs make every landed row
appear exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.operators.cleaning import clean_order_lines, rejected_order_lines
from landed_margin.schema import CLEAN_LINE_SCHEMA, ORDER_LINE_SCHEMA
from landed_margin.sources.readers import conform
from landed_margin.sources.warehouse import state_root

#: Upload bytes that one micro-batch takes, however many files they are in.
BATCH_BYTES = 2**30


def order_line_stream(spark: SparkSession, folder: str, pattern: str = "*",
                      files_per_batch: int | None = None) -> DataFrame:
    """Streaming read of the upload files in ``folder`` whose names match
    ``pattern``, oldest first, with the declared schema.

    A micro-batch takes ``files_per_batch`` files, by default as many as make
    up ``BATCH_BYTES``, so that many small uploads don't need a batch each.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    raw = (spark.readStream.schema(ORDER_LINE_SCHEMA)
           .option(*limit)
           .option("pathGlobFilter", pattern)
           .option("recursiveFileLookup", "true")
           .parquet(folder))
    return conform(raw, "order_lines", missing_to_null=True)


def order_line_files(source_dir: str) -> str:
    """A pattern for the order lines of a source folder, stored as one file or as a folder of part files."""
    return f"{source_dir.rstrip('/')}/order_lines.parque[t]"


def run_ingest(spark: SparkSession, folder: str, root: str, pattern: str = "*",
               cfg: CostingConfig = DEFAULT_CONFIG, files_per_batch: int | None = None) -> tuple[str, str]:
    """Process every upload landed in ``folder`` so far and stop; returns the
    clean and quarantine folders. Safe to run again: it resumes from its
    checkpoints and only reads uploads it has not seen."""
    lines = order_line_stream(spark, folder, pattern, files_per_batch)
    clean_path, quarantine_path = f"{root}/clean_lines", f"{root}/quarantine"
    queries = [
        clean_order_lines(lines, cfg).writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/clean_lines")
        .trigger(availableNow=True).start(clean_path),
        rejected_order_lines(lines).writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/quarantine")
        .trigger(availableNow=True).start(quarantine_path),
    ]
    for q in queries:
        q.awaitTermination()
    return clean_path, quarantine_path


def streaming_order_line_ingest(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Stream the source folder's order lines through cleaning; returns the clean lines."""
    root = state or state_root(spark, "ingest", source_dir)
    clean_path, _ = run_ingest(spark, order_line_files(source_dir), root)
    return spark.read.schema(CLEAN_LINE_SCHEMA).parquet(clean_path)
