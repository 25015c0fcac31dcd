"""Finding benchmark passages in documents.

A document is looked at in windows of as many words as a benchmark item has, placed
where the two share a run of words. Windows and items get SimHash fingerprints. Cut
into one block more than the radius, two fingerprints within the radius agree in a
block at least, so a join on blocks finds them all. The pairs found are verified by
the exact similarity of their shingles, each weighted by how often it occurs.
Everything runs as column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landed_margin.llm.shared import checkpointed, table

SHINGLE_WORDS = 5
BITS = 64


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: word != "")


def shingles(words: Column) -> Column:
    """The hash of every run of five words; none for fewer words."""
    places = F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1)
    hashed = F.transform(places, lambda place: F.xxhash64(F.slice(words, place, SHINGLE_WORDS)))
    return F.when(F.size(words) >= SHINGLE_WORDS, hashed).otherwise(F.array().cast("array<bigint>"))


def numbered(hashes: Column) -> Column:
    """The hashes with repeats told apart by their number, so that sets of them compare by weight."""
    earlier = lambda value, place: F.size(F.filter(F.slice(hashes, 1, place + 1), lambda other: other == value))
    return F.transform(hashes, lambda value, place: F.xxhash64(value, earlier(value, place)))


def simhash(hashes: Column) -> Column:
    """A fingerprint whose every bit is the majority of that bit over the hashes."""

    def bit(number: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda total, value: total + F.getbit(value, number).cast("int"))
        return F.when(ones * 2 > F.size(hashes), F.call_function("shiftleft", F.lit(1).cast("bigint"), number)).otherwise(F.lit(0).cast("bigint"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), F.lit(0).cast("bigint"), lambda total, number: total.bitwiseOR(bit(number)))


def blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's bits in `radius` + 1 blocks, each with its number."""
    bounds = [BITS * i // (radius + 1) for i in range(radius + 2)]
    cut = [F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1) for a, b in zip(bounds, bounds[1:])]
    return F.array(*(F.struct(F.lit(i).alias("number"), value.alias("bits")) for i, value in enumerate(cut)))


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = 21) -> DataFrame:
    """The benchmark items that documents hold: doc_id, item_id, similarity, start (in words).

    One row per document and item, for the window most similar to the item, if that
    similarity reaches `threshold`. Words are compared in lower case. At the threshold,
    fingerprints differ in 10 of 64 bits on average, so the default radius leaves none out in practice.
    Null and empty texts hold nothing; items of fewer than five words are too short to
    tell and match nothing. Repeated rows count once. Other columns are ignored.
    """
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).distinct()
    items = checkpointed(items.select("item_id", F.size("words").alias("size"), shingles(F.col("words")).alias("hashes")).where("size(hashes) > 0"))

    there = items.select("size", F.posexplode("hashes").alias("at", "hash")).distinct()
    shared = words.select("doc_id", F.posexplode(shingles(F.col("words"))).alias("place", "hash")).join(there, "hash")
    starts = shared.select("doc_id", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"), "size").distinct()
    per_document = checkpointed(starts.groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("windows")))

    window = documents.select("doc_id", "text").join(per_document, "doc_id").select("doc_id", words_of(F.col("text")).alias("words"), F.explode("windows").alias("w"))
    window = window.select("doc_id", "w.*", shingles(F.slice("words", F.col("w.start") + 1, F.col("w.size"))).alias("hashes"))

    def indexed(rows: DataFrame) -> DataFrame:
        marked = checkpointed(rows).where("size(hashes) > 0").withColumn("fingerprint", simhash(F.col("hashes"))).withColumn("hashes", numbered(F.col("hashes")))
        return checkpointed(marked).withColumn("block", F.explode(blocks(F.col("fingerprint"), radius)))

    found = indexed(window).alias("d").join(indexed(items).alias("i"), ["size", "block"])
    close = F.bit_count(F.col("d.fingerprint").bitwiseXOR(F.col("i.fingerprint"))) <= radius
    similarity = F.size(F.array_intersect("d.hashes", "i.hashes")) / F.size(F.array_union("d.hashes", "i.hashes"))
    scored = found.where(close).select("doc_id", "item_id", "start", similarity.alias("similarity")).where(F.col("similarity") >= threshold)
    best = scored.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best"))
    return best.select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
