"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

Fingerprints are cut into five blocks. Two that differ in two bits or fewer share at
least three whole blocks, so only fingerprints that share three blocks with another one
can have links. Those are verified without comparing them in pairs: two fingerprints
differ in at most two bits exactly when some value lies within one bit of both. Each
fingerprint is sent to the 65 values within one bit of it, and those that meet are
linked, so the work is in proportion to the fingerprints however many resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landed_margin.llm.components import connected_components
from landed_margin.llm.shared import stored, table

BITS = 64
BLOCKS, SHARED = 5, 3
SEED = 42


def simhash(text: bytes, words: int = 3, at_once: int = 100_000) -> int:
    """The text's fingerprint: a bit is set if over half of its shingles' hashes have it set."""
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(words, len(found))
    starts, ends = starts[: len(found) - size + 1], ends[size - 1 :]
    ones, hashed = np.zeros(BITS, dtype=np.int64), xxhash.xxh64_intdigest
    for first in range(0, len(starts), at_once):
        places = zip(starts[first : first + at_once].tolist(), ends[first : first + at_once].tolist())
        hashes = np.array([hashed(line[a:b], SEED) for a, b in places], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(majority.view("<i8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [simhash(text.as_py() or b"") for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "bits"])


def block_keys(bits: Column) -> Column:
    """The fingerprint's bits in every choice of three blocks of the five, each with the choice's number."""
    bounds = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(bounds, bounds[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, SHARED)]
    signed = [mask - (1 << BITS) if mask >= 1 << (BITS - 1) else mask for mask in masks]
    return F.array(*(F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(mask)).alias("shared")) for i, mask in enumerate(signed)))


def within_one_bit(bits: Column) -> Column:
    """The fingerprint and the 64 values that differ from it in one bit."""
    flips = [0, *(1 << i for i in range(BITS - 1)), -(1 << (BITS - 1))]
    return F.transform(F.array(*map(F.lit, flips)), lambda flip: bits.bitwiseXOR(flip))


def fingerprint_links(firsts: DataFrame) -> DataFrame:
    """Links (a, b) that join all rows of firsts (doc_id, bits) with fingerprints at most two bits apart."""
    keyed = firsts.select("doc_id", "bits", F.explode(block_keys(F.col("bits"))).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    candidates = keyed.join(shared, "key", "left_semi").select("doc_id", "bits").distinct()
    near = candidates.select("doc_id", F.explode(within_one_bit(F.col("bits"))).alias("value"))
    met = near.withColumn("first", F.min("doc_id").over(Window.partitionBy("value")))
    return met.where("first < doc_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()


def linked_documents(documents: DataFrame) -> DataFrame:
    """The fingerprint and component of every document: doc_id, fingerprint (16 hex digits), component_id.

    Words are separated by white space of ASCII and compared without regard to the case
    of A-Z; shingles are three words, repeats included. A text of fewer words has one
    shingle. Null, empty and blank texts have the fingerprint zero and are linked like
    any other. Documents are linked when their fingerprints differ in two bits or fewer;
    component_id is the smallest doc_id that links lead to. Repeated rows give repeated
    results. Rows without doc_id are left out, other columns are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    marked = stored(texts.mapInArrow(_fingerprints, "doc_id long, bits long"))
    firsts = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "bits"))
    components = connected_components(fingerprint_links(firsts)).withColumnRenamed("node", "doc_id")
    placed = firsts.join(components, "doc_id", "left").select("bits", F.coalesce("component", "doc_id").alias("component_id"))
    return marked.join(placed, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and component of every document."""
    return linked_documents(table(spark, folder, "documents"))
