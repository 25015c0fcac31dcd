"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are dealt to the lists of their nearest centroids, and a query probes the
lists nearest to it. In a list, vectors are rotated at random and read in blocks of
columns. After every block a hypothesis test asks whether a candidate's distance, as
estimated from the columns read so far, can still be among the best; if not, it is
given up. The best of a bounded sample, which can only be worse than the best of all
vectors, say what to beat. Survivors are scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landed_margin.llm.shared import table

#: Vectors, and queries, that one task compares at a time at most, about.
VECTORS, QUERIES = 4000, 2000
#: Queries compared in one matrix product.
CHUNK = 200


def usable(vector: Column) -> Column:
    """Whether a vector has only finite numbers, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids_of(sample: np.ndarray, lists: int, steps: int = 8) -> np.ndarray:
    """k-means centroids, starting from evenly spaced rows."""
    centroids = sample[np.linspace(0, len(sample) - 1, lists).astype(int)].copy()
    for _ in range(steps):
        nearest = np.argmin((centroids**2).sum(1) - 2 * sample @ centroids.T, axis=1)
        for k in np.unique(nearest):
            centroids[k] = sample[nearest == k].mean(0)
    return centroids


def scan(vectors: np.ndarray, queries: np.ndarray, reach: np.ndarray, block: int = 16, doubt: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of vectors, row of queries), both rotated, whose squared distance may lie within the query's `reach`.

    `doubt` is the number of deviations that an estimate must lie beyond the reach
    before its pair is given up. While many pairs are left, a block is one matrix
    product; after that, only the pairs left are read.
    """
    size = vectors.shape[1]
    partial = np.zeros((len(vectors), len(queries)))
    left: tuple[np.ndarray, np.ndarray] | None = None
    for start in range(0, size, block):
        end = min(size, start + block)
        v, q = vectors[:, start:end], queries[:, start:end]
        slack = ((1 + doubt / np.sqrt(end)) ** 2 if end < size else 1 + 1e-6) * end / size
        if left is None:
            partial += (v**2).sum(1)[:, None] + (q**2).sum(1) - 2 * v @ q.T
            alive = partial <= reach * slack
            if end == size or np.count_nonzero(alive) * 16 < alive.size:
                left = np.nonzero(alive)
                partial = partial[left]
        else:
            partial += ((v[left[0]] - q[left[1]]) ** 2).sum(1)
            alive = partial <= reach[left[1]] * slack
            left, partial = (left[0][alive], left[1][alive]), partial[alive]
    return left


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = 20, probed: float = 0.75, sample: int = 20_000) -> DataFrame:
    """Each query's nearest vectors by inner product: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; a query doesn't find the row of its own id.
    Ties go to the smaller vec_id. Vectors that are null, zero or not finite, or have
    another length than most, take no part; repeated queries count once. Centroids are
    fitted on `sample` vectors; all are indexed. A query probes the share `probed` of
    lists nearest to it: high by default, for vectors that hardly cluster. Fewer
    candidates give fewer rows.
    """
    clean = lambda rows: rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    vectors, queries = clean(vectors), clean(queries)
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("norm")).orderBy(F.desc("n"), "size").limit(1).collect()
    shape = "query_id long, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, count, longest = sizes[0]["size"], sizes[0]["n"], sizes[0]["norm"]
    vectors, queries = (rows.where(F.size("embedding") == size) for rows in (vectors, queries.distinct()))

    def lifted(rows: np.ndarray) -> np.ndarray:
        """With one more column that makes all vectors equally long, so that the largest inner product is the smallest distance."""
        return np.hstack([rows, np.sqrt(np.maximum(longest**2 - (rows**2).sum(1), 0))[:, None]])

    chosen = vectors.orderBy(F.xxhash64("vec_id")).limit(sample).toPandas()
    drawn, drawn_ids = np.stack(chosen["embedding"].to_numpy()), chosen["vec_id"].to_numpy()
    centroids = centroids_of(lifted(drawn), int(np.clip(count // 1000, 1, 256)))
    rotation = np.linalg.qr(np.random.default_rng(7).normal(size=(size + 1, size + 1)))[0]
    query_parts = -(-queries.count() // QUERIES)

    def lists_of(take: int, lift: bool):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    rows = np.stack(batch["embedding"].to_numpy(zero_copy_only=False))
                    placed = lifted(rows) if lift else np.hstack([rows, np.zeros((len(rows), 1))])
                    order = np.argsort((centroids**2).sum(1) - 2 * placed @ centroids.T, axis=1, kind="stable")[:, :take]
                    yield batch.add_column(2, "lists", pa.array(order.tolist(), pa.list_(pa.int64())))

        return assign

    drawn_lists = np.argmin((centroids**2).sum(1) - 2 * lifted(drawn) @ centroids.T, axis=1)

    def with_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the squared distance within which the probed lists hold twice `nearest` vectors of the sample; endless if they hold fewer."""
        for whole in batches:
            for start in range(0, whole.num_rows, CHUNK):
                batch = whole.slice(start, CHUNK)
                asked, ids, lists = (np.stack(batch["embedding"].to_numpy(zero_copy_only=False)), batch["vec_id"].to_numpy(), np.stack(batch["lists"].to_numpy(zero_copy_only=False)))
                searched = np.zeros((len(asked), len(centroids)), dtype=bool)
                np.put_along_axis(searched, lists, True, axis=1)
                scores = np.where(searched[:, drawn_lists] & (ids[:, None] != drawn_ids), asked @ drawn.T, -np.inf)
                least = np.partition(scores, -2 * nearest, axis=1)[:, -2 * nearest] if len(drawn) >= 2 * nearest else np.full(len(asked), -np.inf)
                yield batch.append_column("reach", pa.array(longest**2 + (asked**2).sum(1) - 2 * least))

    assigned = "vec_id long, embedding array<double>, lists array<long>"
    listed = vectors.mapInArrow(lists_of(1, True), assigned).select("vec_id", "embedding", F.col("lists")[0].alias("list"))
    sizes = {row["list"]: row["n"] for row in listed.groupBy("list").agg(F.count("*").alias("n")).collect()}
    parts = F.array(*(F.lit(-(-sizes.get(k, 0) // VECTORS)) for k in range(len(centroids))))[F.col("list")]
    deal = lambda name, parts: F.pmod(F.xxhash64(name), parts).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), parts - 1))
    left = listed.withColumn("part", deal("vec_id", parts)).withColumn("query_part", every(F.lit(max(1, query_parts))))
    take = int(np.ceil(probed * len(centroids)))
    right = queries.mapInArrow(lists_of(take, False), assigned).mapInArrow(with_reach, f"{assigned}, reach double")
    right = right.select("vec_id", "embedding", "reach", F.explode("lists").alias("list"))
    right = right.where(parts > 0).withColumn("query_part", deal("vec_id", F.lit(max(1, query_parts)))).withColumn("part", every(parts))

    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(stored) and len(asked):
            ids, rows = stored["vec_id"].to_numpy(), np.stack(stored["embedding"].to_numpy())
            turned = lifted(rows) @ rotation
            for start in range(0, len(asked), CHUNK):
                part = asked.iloc[start : start + CHUNK]
                query = np.stack(part["embedding"])
                row, column = scan(turned, np.hstack([query, np.zeros((len(query), 1))]) @ rotation, part["reach"].to_numpy())
                pairs = pd.DataFrame({"query_id": part["vec_id"].to_numpy()[column], "vec_id": ids[row], "score": (rows[row] * query[column]).sum(1)})
                pairs = pairs[pairs["query_id"] != pairs["vec_id"]].sort_values(["score", "vec_id"], ascending=[False, True])
                found.append(pairs.groupby("query_id").head(nearest))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": int, "vec_id": int})

    keys = ["list", "part", "query_part"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, shape)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose vec_id is divisible by 20."""
    embeddings = table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where(F.col("vec_id") % 20 == 0))
