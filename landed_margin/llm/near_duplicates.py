"""Near-duplicate documents by ProbMinHash sketches, banding and exact verification.

Each distinct text gets a sketch: every shingle sends arrivals of a Poisson process,
at the rate of its weight, to random registers, and a register keeps the shingle that
arrived first. Two texts agree in a register with the probability Jaccard similarity
of their shingles. Texts that agree in a whole band are candidates, and candidates
are compared by their exact shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from landed_margin.llm.components import connected_components
from landed_margin.llm.shared import arrow_rows, checkpointed, stored, table
from landed_margin.llm.shingles import GOLDEN, chunks, mixed, shingle_hashes

REGISTERS, BANDS, ROWS = 128, 25, 5
SHINGLE_WORDS = 5
#: Characters of texts that a task holds as Python strings and hashes at once; hashing takes some 50 bytes for each.
CHUNK = 200_000
COMPARED = StructType([
    StructField("hub", LongType()), StructField("doc_id", LongType()), StructField("similarity", DoubleType()),
    StructField("size", LongType()), StructField("inside", LongType()), StructField("outside", ArrayType(LongType())),
])


def prob_minhash(elements: np.ndarray, weights: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """The first element to arrive at each register; all zero if there are no elements.

    An element stops sending once its latest arrival is later than the slowest
    register's first one: none of its later arrivals can count.
    """
    first, winner = np.full(registers, np.inf), np.zeros(registers, dtype=np.uint64)
    clock, sent = np.zeros(len(elements)), 0
    while len(elements):
        burst = max(1, 4 * registers // len(elements))
        numbers = np.arange(sent + 1, sent + burst + 1, dtype=np.uint64) * GOLDEN
        random = mixed(elements[:, None] ^ mixed(numbers)[None, :])
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights[:, None]
        times = clock[:, None] + np.cumsum(gaps, axis=1)
        target = (random & np.uint64(0x7FF)).astype(np.int64) % registers
        np.minimum.at(first, target.ravel(), times.ravel())
        row, column = np.nonzero(times == first[target])
        winner[target[row, column]] = elements[row]
        clock, sent = times[:, -1], sent + burst
        going = clock < first.max()
        elements, weights, clock = elements[going], weights[going], clock[going]
    return winner


def band_keys(winner: np.ndarray) -> list[int]:
    """One key per band of a sketch."""
    bands = winner[: BANDS * ROWS].reshape(BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in range(ROWS):
        key = mixed(key * GOLDEN + bands[:, column])
    return key.view(np.int64).tolist()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for chunk in chunks((text.as_py() for text in batch["text"]), CHUNK):
            for hashes in shingle_hashes(chunk, SHINGLE_WORDS):
                elements, counts = np.unique(hashes, return_counts=True)
                found.append(band_keys(prob_minhash(elements, 1 + np.log(counts))) if len(elements) else [])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["copy"], pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "copy", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [np.unique(hashes.view(np.int64)).tobytes() for chunk in chunks((text.as_py() for text in batch["text"]), CHUNK) for hashes in shingle_hashes(chunk, SHINGLE_WORDS)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _against_hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each text's shingles (right) have in common with its hub's (left), and which the hub lacks."""
    for batch in batches:
        rows = []
        for hub, doc_id, left, right in zip(*(batch[name].to_pylist() for name in ("hub", "doc_id", "left", "right"))):
            x, y = np.frombuffer(left, np.int64), np.frombuffer(right, np.int64)
            outside = np.setdiff1d(y, x, assume_unique=True)
            inside = len(y) - len(outside)
            rows.append((hub, doc_id, inside / max(1, len(x) + len(outside)), len(y), inside, outside))
        yield arrow_rows(rows, COMPARED)


def pairs_to_compare(groups: DataFrame, threshold: float) -> DataFrame:
    """Pairs (hub, doc_id) of texts that can be similar, from groups (hub, doc_id, component, size, inside, outside).

    Texts of x and y shingles are only similar if they share t / (1 + t) * (x + y) of them.
    The hub's shingles give at most as many as the text with fewer of them has; the
    others must be shared outside the hub. So texts are matched by their rarest shingles
    outside it, as many as it takes to meet every partner. Texts so much smaller than
    the hub that they need none outside are matched by size. No similar pair of one
    hub's texts from different components is lost.
    """
    part, slack = threshold / (1 + threshold), 1e-6
    spread = groups.groupBy("hub").agg(F.min("size").alias("least"), F.min("component").alias("low"), F.max("component").alias("high"))
    groups = groups.join(spread.where("low < high").select("hub", "least"), "hub")
    smallest = F.greatest(threshold * F.col("size"), F.col("least"))
    needed = F.greatest(F.lit(1), F.ceil(part * (F.col("size") + smallest) - F.col("inside") - slack)).cast("int")
    texts = stored(groups.select("hub", "doc_id", "component", "size", "inside", smallest.alias("smallest"), needed.alias("needed"), "outside"))

    outside = texts.select("hub", "doc_id", "component", F.explode("outside").alias("shingle"))
    common = outside.groupBy("hub", "shingle").agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = outside.join(common.select("hub", "shingle", "n"), ["hub", "shingle"]).groupBy("hub", "doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("rare"))
    texts = texts.drop("outside")
    first = F.slice("rare", F.lit(1), F.greatest(F.lit(0), F.size("rare") - F.col("needed") + 1))
    keyed = stored(rare.join(texts, ["hub", "doc_id"]).select("hub", "doc_id", "component", "size", F.explode(first).alias("key")).withColumn("key", F.col("key.shingle")))
    other = keyed.select("hub", "key", F.col("doc_id").alias("b"), F.col("component").alias("of_b"), F.col("size").alias("b_size"))
    alike = F.least("size", "b_size") >= threshold * F.greatest("size", "b_size") - slack
    sharing = keyed.join(other, ["hub", "key"]).where((F.col("component") < F.col("of_b")) & alike)

    most = F.col("inside") / part - F.col("size") + slack
    small = texts.where(most >= F.col("smallest") - slack).select("hub", "doc_id", "component", "size", most.alias("most"))
    sizes = small.select("hub", F.col("size").alias("b_size")).distinct()
    other = small.select("hub", F.col("doc_id").alias("b"), F.col("component").alias("of_b"), F.col("size").alias("b_size"), F.col("most").alias("b_most"))
    within = small.join(sizes, "hub").where((F.col("b_size") <= F.col("most")) & alike).join(other, ["hub", "b_size"])
    within = within.where((F.col("component") < F.col("of_b")) & (F.col("size") <= F.col("b_most")))
    return sharing.select(F.col("doc_id").alias("hub"), F.col("b").alias("doc_id")).unionByName(within.select(F.col("doc_id").alias("hub"), F.col("b").alias("doc_id"))).distinct()


def near_duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document: doc_id, class_id (the smallest doc_id in its class).

    Documents are linked when their texts are equal, or their sets of five-word
    shingles have a Jaccard similarity of `threshold` or more; linked documents share
    a class. Equal texts are compared as one. In every band, texts are first compared
    with a hub, the one that shares most bands with others, and those unlike it with a
    second hub. Texts that this leaves in different classes are compared with each other
    if they share enough shingles that the first hub lacks: see `pairs_to_compare`. So no
    similar pair that shares a band is passed over, and large groups aren't compared in pairs.

    Null and empty texts are equal texts. Repeated rows give repeated results. Rows
    without doc_id are left out. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), text.alias("text"))
    keyed = texts.withColumn("copy", F.unhex(F.md5(F.col("text").cast("binary"))))
    shape = StructType([StructField("doc_id", LongType()), StructField("copy", BinaryType()), StructField("bands", ArrayType(LongType()))])
    sketches = checkpointed(keyed.mapInArrow(_sketches, shape))
    copies = sketches.groupBy("copy").agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("copy", "first.*")
    copies = checkpointed(copies)

    banded = copies.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(banded.join(shared, "band"))
    central = members.groupBy("doc_id").agg(F.sum("size").alias("links"))
    members = _with_hubs(members.select("doc_id", "band").join(central, "doc_id"))

    sets = checkpointed(texts.join(central.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).mapInArrow(_shingle_sets, "doc_id long, shingles binary"))

    def compared(pairs: DataFrame) -> DataFrame:
        left, right = (sets.select(F.col("doc_id").alias(key), F.col("shingles").alias(side)) for key, side in (("hub", "left"), ("doc_id", "right")))
        joined = pairs.where("hub != doc_id").select("hub", "doc_id").distinct().join(right, "doc_id").join(left, "hub")
        return joined.select("hub", "doc_id", "left", "right").mapInArrow(_against_hubs, COMPARED)

    def links(found: DataFrame) -> DataFrame:
        return found.where(F.col("similarity") >= threshold - 1e-9).select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))

    stars = stored(compared(members))
    unlike = stars.where(F.col("similarity") < threshold - 1e-9).select("hub", "doc_id")
    second = _with_hubs(members.join(unlike, ["hub", "doc_id"], "left_semi").drop("hub"))
    linked = stored(links(stars).unionByName(links(compared(second))))
    classes = connected_components(linked).withColumnRenamed("node", "doc_id")
    groups = stars.join(classes, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    linked = linked.unionByName(links(compared(pairs_to_compare(groups, threshold))))
    classes = connected_components(linked).select(F.col("node").alias("doc_id"), "component")

    by_copy = copies.select("copy", "doc_id").join(classes, "doc_id", "left").select("copy", F.coalesce("component", "doc_id").alias("class_id"))
    return sketches.select("doc_id", "copy").join(by_copy, "copy").select("doc_id", "class_id")


def _with_hubs(members: DataFrame) -> DataFrame:
    """members (doc_id, band, links) with the hub of each band: the text with most links, or the first of those."""
    hubs = members.groupBy("band").agg((-F.max(F.struct("links", -F.col("doc_id"))).getField("col2")).alias("hub"))
    return checkpointed(members.join(hubs, "band"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))
