"""Clustering vectors around centroids, rescanning only those that may have moved.

A vector's gap is how much farther its second-nearest centroid is than its own. It
shrinks by no more than the two centroids move. Vectors are held in blocks, and each
block keeps a heap per cluster, ordered by gap plus the drift that had accumulated when
the gap was measured. A round pops the vectors whose value the drift has overtaken,
compares only them with all centroids, and leaves the rest of the heap untouched.
All distances are between integers and exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from landed_margin.llm.shared import stored, table

#: A block: vec_ids, vectors, the clusters they are in (-1 at first), the heaps one after another with
#: their sizes, and for every cluster the sum and number of its vectors.
BLOCK = pa.schema(
    {
        "ids": pa.binary(),
        "points": pa.binary(),
        "cluster": pa.binary(),
        "gaps": pa.binary(),
        "rows": pa.binary(),
        "sizes": pa.list_(pa.int32()),
        "sums": pa.list_(pa.int64()),
    }
)
#: Components beyond this give distances beyond 64 bits.
LARGEST = 2**26
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every point to every centroid, all integers."""
    most = max(abs(int(x)) for x in (points.min(), points.max(), centroids.min(), centroids.max()))
    kind = np.float64 if 4 * points.shape[1] * most**2 < 2**53 else np.int64
    x, c = points.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def _to_blocks(dimensions: int, scale: int, clusters: int) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = np.floor(scale * batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            most = int(np.abs(points).max())
            if most > LARGEST:
                raise ValueError(f"a component exceeds {LARGEST} after scaling, so distances don't fit 64 bits")
            row = {
                "ids": batch["vec_id"].to_numpy().tobytes(),
                "points": points.astype(np.min_scalar_type(-most - 1)).tobytes(),
                "cluster": np.full(len(batch), -1, np.int32).tobytes(),
                "gaps": b"",
                "rows": b"",
                "sizes": [0] * clusters,
                "sums": [0] * (clusters * (dimensions + 1)),
            }
            yield pa.RecordBatch.from_pylist([row], BLOCK)

    return blocks


def _points(row: dict, dimensions: int) -> np.ndarray:
    count = len(row["ids"]) // 8 * dimensions
    return np.frombuffer(row["points"], f"i{len(row['points']) // count}").reshape(-1, dimensions)


def rescanned(row: dict, centroids: np.ndarray, drift: np.ndarray) -> dict:
    """The block after a round: expired vectors are popped, compared with all centroids, and pushed anew."""
    clusters, dimensions = centroids.shape
    points, cluster = _points(row, dimensions), np.frombuffer(row["cluster"], np.int32).copy()
    ends = np.cumsum(row["sizes"])
    entries = list(zip(np.frombuffer(row["gaps"]).tolist(), np.frombuffer(row["rows"], np.int32).tolist()))
    heaps = [entries[end - size : end] for size, end in zip(row["sizes"], ends.tolist())]
    expired = np.flatnonzero(cluster < 0).tolist()
    for heap, moved in zip(heaps, drift.tolist()):
        limit = moved * (1 + 1e-9) + 1e-6  # room for rounding, so that ties are always compared exactly
        while heap and heap[0][0] <= limit:
            expired.append(heapq.heappop(heap)[1])
    sums = np.array(row["sums"], np.int64).reshape(clusters, dimensions + 1)
    if expired:
        expired = np.array(expired)
        distances = squared_distances(points[expired], centroids)
        nearest = distances.argmin(axis=1)
        own = np.sqrt(distances[np.arange(len(expired)), nearest])
        distances[np.arange(len(expired)), nearest] = np.iinfo(np.int64).max
        gaps = np.sqrt(distances.min(axis=1)) - own + drift[nearest]
        for gap, place, number in zip(gaps.tolist(), expired.tolist(), nearest.tolist()):
            heapq.heappush(heaps[number], (gap, place))
        before = cluster[expired]
        changed = before != nearest
        counted = np.hstack([points[expired], np.ones((len(expired), 1), np.int64)]).astype(np.int64)[changed]
        np.add.at(sums, nearest[changed], counted)
        left = before[changed] >= 0
        np.subtract.at(sums, before[changed][left], counted[left])
        cluster[expired] = nearest
    entries = [entry for heap in heaps for entry in heap]
    gaps, places = np.array([gap for gap, _ in entries]), np.array([place for _, place in entries], np.int32)
    heaped = {"gaps": gaps.tobytes(), "rows": places.tobytes(), "sizes": [len(heap) for heap in heaps]}
    return row | heaped | {"cluster": cluster.tobytes(), "sums": sums.ravel().tolist()}


def _round(centroids: np.ndarray, drift: np.ndarray) -> Callable:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(len(batch)):
                row = batch.slice(number, 1).to_pylist()[0]
                yield pa.RecordBatch.from_pylist([rescanned(row, centroids, drift)], BLOCK)

    return blocks


def _assignments(centroids: np.ndarray, drift: np.ndarray) -> Callable:
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(len(batch)):
                row = batch.slice(number, 1).to_pylist()[0]
                cluster = np.frombuffer(rescanned(row, centroids, drift)["cluster"], np.int32)
                apart = _points(row, centroids.shape[1]).astype(np.int64) - centroids[cluster]
                columns = [np.frombuffer(row["ids"], np.int64), cluster, (apart * apart).sum(axis=1)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["vec_id", "cluster", "distance"])

    return vectors


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """The cluster of every vector: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    A component x counts as the integer floor(scale * x). The first centroids are the
    vectors with the smallest SHA-256 of `seed:vec_id`. Each round puts every vector into
    the cluster of its nearest centroid, the smaller number on ties, and moves centroids to
    the floor of their vectors' mean; then vectors are placed once more. `distance` is
    squared; the inertias are its sums over the cluster and over all vectors.

    Vectors that are null, have another number of dimensions, or hold null, NaN or
    infinite components are left out, as are rows without vec_id. Fewer vectors than
    `clusters` give as many clusters as vectors, and an empty table an empty result.
    Repeated rows give repeated results. Components above 2**26 after scaling are an
    error, as distances would not fit 64 bits. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding").where(F.col("vec_id").isNotNull() & (F.size("embedding") == dimensions) & finite)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "embedding").limit(clusters).select("embedding").collect()
    if not first:
        return spark.createDataFrame([], RESULT)
    centroids = np.floor(scale * np.array([row[0] for row in first], np.float64)).astype(np.int64)

    shape = from_arrow_schema(BLOCK)
    blocks = kept.mapInArrow(_to_blocks(dimensions, scale, len(centroids)), shape)
    drift = np.zeros(len(centroids))
    for _ in range(rounds):
        blocks = stored(blocks.mapInArrow(_round(centroids, drift), shape))
        totals = blocks.select(F.posexplode("sums").alias("place", "part")).groupBy("place").agg(F.sum("part")).orderBy("place").collect()
        sums = np.array([row[1] for row in totals], np.int64).reshape(len(centroids), dimensions + 1)
        moved = np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)
        steps = np.sqrt(((moved - centroids) ** 2).sum(axis=1))
        others = np.array([np.delete(steps, number).max(initial=0) for number in range(len(steps))])
        drift, centroids = drift + steps + others, moved
    placed = stored(blocks.mapInArrow(_assignments(centroids, drift), "vec_id long, cluster int, distance long"))

    inertias = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [(number, inertia, sum(inertias.values()), ",".join(map(str, centroids[number].tolist()))) for number, inertia in inertias.items()]
    known = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, components string")
    known = known.withColumn("centroid_sha256", F.sha2("components", 256)).drop("components")
    return placed.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(table(spark, folder, "embeddings"))
