"""Removing byte passages that earlier documents hold too.

Any two equal strings of 50 bytes have the same smallest hash among their 24-byte
pieces, so a document's 50-byte strings can only recur where such an anchor recurs.
Anchors are few, and are compared first. Neighbouring strings with one anchor form a
run, and runs with an anchor that another text has are compared whole. Only where the
texts around an anchor differ are single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landed_margin.llm.shared import stored, table
from landed_margin.llm.shingles import GOLDEN, mixed

ANCHOR = 24
ANCHOR_BITS = np.uint64(2**64 - 2**24)  # 40 bits take less room; anchors that clash are only compared in vain
BATCH_ROWS = 2**17
BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * GOLDEN)


def piece_hashes(data: bytes, size: int) -> np.ndarray:
    """A hash of every piece of `size` bytes."""
    count = len(data) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    run, width, factor = BYTES[np.frombuffer(data, dtype=np.uint8)], 1, int(GOLDEN)
    result, done = np.zeros(count, dtype=np.uint64), 0
    while True:
        if size & width:
            result = result * np.uint64(factor) + run[done : done + count]
            done += width
        if width * 2 > size:
            return mixed(result)
        run = run[:-width] * np.uint64(factor) + run[width:]
        width, factor = width * 2, factor * factor % 2**64


def slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every `width` values in a row."""
    reach = 1
    while reach * 2 <= width:
        values, reach = best(values[:-reach], values[reach:]), reach * 2
    return best(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def anchors_of(data: bytes, length: int) -> np.ndarray:
    """For every string of `length` bytes, the smallest hash of its pieces."""
    hashes = piece_hashes(data, min(ANCHOR, length))
    width = length - min(ANCHOR, length) + 1
    return slide(hashes, width, np.minimum) if len(hashes) >= width else np.empty(0, dtype=np.uint64)


def _raw(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def _batched(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """The columns found in each text, put together to batches of some size."""
    held, rows = [], 0
    for part in parts:
        held.append(part)
        rows += len(next(iter(part.values())))
        if rows >= BATCH_ROWS:
            yield pa.RecordBatch.from_pydict({name: np.concatenate([part[name] for part in held]) for name in part})
            held, rows = [], 0
    if held:
        yield pa.RecordBatch.from_pydict({name: np.concatenate([part[name] for part in held]) for name in held[0]})


def _values(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))


def shared_anchors(texts: DataFrame, length: int) -> DataFrame:
    """The anchors that a text has in common with a different one: doc_id (the smallest with that text), anchors."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for copy, text in _values(batches, "copy", "text"):
                own = np.unique(anchors_of(_raw(text), length) & ANCHOR_BITS).view(np.int64)
                yield {"anchor": own, "copy": np.full(len(own), copy, dtype=np.int64)}

        return _batched(found())

    same = Window.partitionBy("anchor")
    found = texts.select(F.xxhash64("text").alias("copy"), "text").mapInArrow(anchors, "anchor long, copy long")
    shared = found.select("*", F.min("copy").over(same).alias("least"), F.max("copy").over(same).alias("most")).where("least < most")
    firsts = texts.groupBy(F.xxhash64("text").alias("copy")).agg(F.min("doc_id").alias("doc_id"))
    return shared.groupBy("copy").agg(F.collect_set("anchor").alias("anchors")).join(firsts, "copy").select("doc_id", "anchors")


def repeated_runs(texts: DataFrame, anchors: DataFrame, length: int) -> DataFrame:
    """Where strings start that a text of smaller doc_id has too: doc_id, start, count (of neighbouring starts).

    ``anchors`` holds the documents to compare, with the anchors to look at.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for doc_id, text, shared in _values(batches, "doc_id", "text", "anchors"):
                data = _raw(text)
                own = anchors_of(data, length) & ANCHOR_BITS
                starts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                counts, content = np.diff(np.append(starts, len(own))), np.add.reduceat(piece_hashes(data, length), starts)
                kept = np.isin(own[starts], np.array(shared, dtype=np.int64).view(np.uint64))
                yield {"anchor": own[starts][kept].view(np.int64), "content": content[kept].view(np.int64), "start": starts[kept],
                       "count": counts[kept], "doc_id": np.full(np.count_nonzero(kept), doc_id, dtype=np.int64)}

        return _batched(found())

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[dict[str, np.ndarray]]:
            for doc_id, text, places in _values(batches, "doc_id", "text", "places"):
                starts = np.concatenate([np.arange(place["start"], place["start"] + place["count"]) for place in places])
                yield {"string": piece_hashes(_raw(text), length)[starts].view(np.int64), "start": starts,
                       "doc_id": np.full(len(starts), doc_id, dtype=np.int64)}

        return _batched(found())

    anchored = texts.join(anchors, "doc_id").select("doc_id", "text", "anchors").mapInArrow(
        runs, "anchor long, content long, start long, count long, doc_id long")
    around, same = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    judged = anchored.repartition("anchor").select(
        "doc_id", "start", "count", F.min("doc_id").over(same).alias("least"),
        (F.min("content").over(around) < F.max("content").over(around)).alias("differs"))
    # Of equal runs the first stands for all: the others repeat it whole.
    unsure = judged.where("doc_id = least and differs").groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("places"))
    single = texts.join(unsure, "doc_id").select("doc_id", "text", "places").mapInArrow(strings, "string long, start long, doc_id long")
    first = F.min("doc_id").over(Window.partitionBy("string"))
    repeated = single.select("doc_id", "start", F.lit(1).cast("long").alias("count"), first.alias("least"))
    return judged.drop("differs").unionByName(repeated).where("least < doc_id").drop("least")


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Each document without the bytes that lie in a string of `length` bytes which also starts in a document of smaller doc_id.

    Returns doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans (runs
    removed). Texts are taken as UTF-8, and strings are judged on the whole input. A
    text equal to an earlier document's is removed whole, if it is long enough to
    repeat at all. Null texts count as empty. Rows without doc_id are left out. Other columns are ignored.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    copies = texts.groupBy(F.md5(F.col("text").cast("binary")).alias("copy")).agg(F.min("doc_id").alias("doc_id"))
    runs = repeated_runs(texts, stored(shared_anchors(texts, length)), length)
    firsts = copies.select("doc_id", F.lit(None).cast("long").alias("start"), F.lit(None).cast("long").alias("count"))
    places = runs.unionByName(firsts).groupBy("doc_id").agg(F.collect_list(F.when(F.col("start").isNotNull(), F.struct("start", "count"))).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {name: [] for name in ("doc_id", "kept", "n_bytes", "n_removed", "n_spans")}
            for doc_id, text, places in _values([batch], "doc_id", "text", "places"):
                data = np.frombuffer(_raw(text), dtype=np.uint8)
                edges = np.zeros(len(data) + length + 1, dtype=np.int64)
                if places is None:
                    places = [{"start": 0, "count": len(data) - length + 1}] if len(data) >= length else []
                starts, counts = (np.array([place[name] for place in places], dtype=np.int64) for name in ("start", "count"))
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + counts + length - 1, -1)
                gone = np.cumsum(edges)[: len(data)] > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                for name, value in zip(rows, (doc_id, data[~gone].tobytes(), len(data), int(gone.sum()), int(spans))):
                    rows[name].append(value)
            yield pa.RecordBatch.from_pydict(rows)

    joined = texts.join(places, "doc_id", "left").select("doc_id", "text", "places")
    return joined.mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages of 50 bytes: sizes and a digest."""
    cut = remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
