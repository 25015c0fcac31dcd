"""Clusters with heaps of bounds against plain rounds that compare every vector, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from landed_margin.llm import centroid_clusters
from landed_margin.llm.centroid_clusters import cluster_vectors


def plain_clusters(vectors, clusters, rounds, scale):
    points = {key: [math.floor(scale * x) for x in vector] for key, vector in vectors.items()}
    order = sorted(points, key=lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest())
    centroids = [points[key] for key in order[:clusters]]
    apart = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c))
    for number in range(rounds + 1):
        placed = {key: min(range(len(centroids)), key=lambda c: (apart(p, centroids[c]), c)) for key, p in points.items()}
        if number < rounds:
            for c in range(len(centroids)):
                own = [points[key] for key in points if placed[key] == c]
                centroids[c] = [sum(column) // len(own) for column in zip(*own)] if own else centroids[c]
    return {key: (placed[key], apart(p, centroids[placed[key]]), hashlib.sha256(",".join(map(str, centroids[placed[key]])).encode()).hexdigest()) for key, p in points.items()}


def table(spark, vectors, kind="float"):
    return spark.createDataFrame(vectors, f"vec_id long, embedding array<{kind}>, cluster string, rows int")


@pytest.mark.parametrize("spread, rounds", [(0.02, 3), (0.3, 6), (4000.0, 4)])
def test_matches_plain_rounds(spark, spread, rounds):
    random = np.random.default_rng(3)
    middles = random.normal(size=(7, 8))
    vectors = {i: np.float32(middles[i % 7] + spread * random.normal(size=8)).tolist() for i in range(600)}
    vectors |= {600 + i: vectors[i] for i in range(50)} | {700: [0.0] * 8, 701: [-0.0] * 8}
    found = cluster_vectors(table(spark, [(k, v, None, 1) for k, v in vectors.items()]).repartition(3), 9, rounds, 8).toPandas()
    expected = plain_clusters(vectors, 9, rounds, 64)
    assert {row.vec_id: (row.cluster, row.distance, row.centroid_sha256) for row in found.itertuples()} == expected
    assert set(found["inertia"]) == {sum(distance for _, distance, _ in expected.values())}
    assert (found.groupby("cluster")["distance"].sum() == found.groupby("cluster")["cluster_inertia"].first()).all()


def test_most_vectors_are_not_compared_again(monkeypatch):
    random, compared = np.random.default_rng(4), []
    middles = random.integers(-900, 900, (6, 5))
    points = (middles[np.arange(3000) % 6] + random.integers(-20, 20, (3000, 5))).astype(np.int16)
    block = {"ids": np.arange(3000).tobytes(), "points": points.tobytes(), "cluster": np.full(3000, -1, np.int32).tobytes(), "gaps": b"", "rows": b"", "sizes": [0] * 6, "sums": [0] * 36}
    exact = centroid_clusters.squared_distances
    monkeypatch.setattr(centroid_clusters, "squared_distances", lambda p, c: compared.append(len(p)) or exact(p, c))
    block = centroid_clusters.rescanned(block, middles, np.zeros(6))
    centroid_clusters.rescanned(block, middles + 3, np.full(6, 2 * math.sqrt(45)))
    assert compared[0] == 3000 and sum(compared[1:]) < 30


def test_odd_vectors_are_left_out(spark):
    good = [(i, [float(i), 1.0], "x", 1) for i in range(3)]
    odd = [(10, None, None, 1), (11, [1.0], None, 1), (12, [1.0, None], None, 1), (13, [math.nan, 1.0], None, 1), (14, [math.inf, 1.0], None, 1), (None, [1.0, 1.0], None, 1), good[2]]
    found = cluster_vectors(table(spark, good + odd, "double"), dimensions=2).toPandas()
    assert sorted(found["vec_id"]) == [0, 1, 2, 2]
    assert cluster_vectors(table(spark, odd[:3]), dimensions=2).count() == 0
    assert cluster_vectors(table(spark, []), dimensions=2).columns == found.columns.tolist()
