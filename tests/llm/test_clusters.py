"""Clusters of vectors, against plain k-means with Python's integers."""

from __future__ import annotations

import random

import numpy as np
import pytest
import strata.llm.centroid_clusters as centroid_clusters
from pyspark.sql import functions as F
from strata.llm.centroid_clusters import Centroids, cluster_vectors, integer_vectors


def plain(vectors: list[list[int]], k: int, rounds: int) -> tuple[list[int], list[int], list[list[int]]]:
    """`vectors` in the order in which they may become centroids."""
    at = [list(v) for v in vectors[:k]]
    for again in range(rounds + 1):
        every = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in at] for v in vectors]
        own = [d.index(min(d)) for d in every]
        for c in range(len(at) if again < rounds else 0):
            mine = [v for v, o in zip(vectors, own) if o == c]
            if mine:
                at[c] = [sum(x) // len(mine) for x in zip(*mine)]
    return own, [min(d) for d in every], at


@pytest.mark.parametrize("size", [5, 300, 1 << 24])
def test_clusters_equal_plain_rounds(spark, size):
    rng = random.Random(size)
    vectors = [[rng.randint(-size, size) + 3 * size * (k % 4) // 4 for _ in range(3)] for k in range(400)]
    vectors[30:60] = [vectors[2]] * 30  # ties and repeated rows
    rows = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], "vec_id long, vector array<int>, cluster string").repartition(3)
    own, distances, at = plain(vectors, 6, 7)
    got = cluster_vectors(rows, F.col("vec_id"), clusters=6, rounds=7).orderBy("vec_id").collect()
    assert [(r["cluster"], r["distance"], r["centroid"]) for r in got] == [(c, d, at[c]) for c, d in zip(own, distances)]
    assert {r["inertia"] for r in got} == {sum(distances)}
    assert all(r["cluster_inertia"] == sum(d for c, d in zip(own, distances) if c == r["cluster"]) for r in got)


def test_bounds_hold_and_save_work():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-500, 500, (3000, 16)) + 4000 * np.eye(16, dtype=int)[rng.integers(0, 10, 3000)]
    centroids, cluster, bound, scanned, full = Centroids(vectors[:10], np.zeros(10)), None, None, [], []
    for _ in range(12):
        cluster, own, bound, n = centroid_clusters.assign(vectors, centroids, cluster, bound)
        every = centroid_clusters.squared_distances(vectors, centroids.at)
        assert (every.argmin(axis=1) == cluster).all() and (every.min(axis=1) == own).all()
        every[np.arange(len(vectors)), cluster] = np.iinfo(np.int64).max
        assert (bound <= np.sqrt(every.min(axis=1)) * (1 + 1e-9)).all()
        means = np.array([vectors[cluster == c].mean(axis=0) // 1 if (cluster == c).any() else centroids.at[c] for c in range(10)], np.int64)
        radius = np.array([np.sqrt(own[cluster == c].max(initial=0)) for c in range(10)])
        drift = np.linalg.norm(means - centroids.at, axis=1).max()
        centroids = centroids.moved(means, radius)
        scanned.append(n)
        full.append(centroids.loosened.max() <= drift * (1 + 1e-6) + 1e-4)
    assert all(full) and scanned[0] == 3000 and sum(scanned[1:]) < 0.5 * 3000 * 11


def test_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(1, [0.5, -0.5001]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [inf, 0.0]),
            (8, [-inf, 0.0]), (None, [0.5, 0.5]), (1, [0.5, -0.5001]), (9, [3e38, 0.0])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    whole = integer_vectors(table, width=2, scale=10)
    assert {r["vec_id"]: r["vector"] for r in whole.where("vec_id is null or vec_id < 9").collect()} == {1: [5, -6], None: [5, 5]}
    got = cluster_vectors(whole, F.col("vec_id"), clusters=8, rounds=2).collect()
    assert sorted((r["vec_id"] or 0, r["distance"]) for r in got) == [(0, 0), (1, 0), (1, 0), (9, 0)]
    assert cluster_vectors(whole.limit(0), F.col("vec_id")).count() == 0
