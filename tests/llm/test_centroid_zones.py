"""Clusters against a plain computation, and the curve and bounds by themselves."""

from __future__ import annotations

import hashlib
import itertools
import math

import numpy as np
import pytest

from quayside.llm import centroid_zones
from quayside.llm.centroid_zones import cluster_vectors, embedding_clusters, hilbert_keys, possible_centroids


def plain_clusters(rows, clusters=16, rounds=3):
    """(vec_id, cluster, distance, cluster's inertia, inertia, digest) by comparing every pair."""
    order = sorted(rows, key=lambda row: (hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))
    centroids = [list(vector) for _, vector in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(vector, c)), number) for number, c in enumerate(centroids))
                for _, vector in rows]

    for _ in range(rounds):
        found = assign()
        for number in range(len(centroids)):
            mine = [vector for (_, vector), (_, cluster) in zip(rows, found) if cluster == number]
            if mine:
                centroids[number] = [sum(values) // len(mine) for values in zip(*mine)]
    found = assign()
    inertia = [sum(d for d, cluster in found if cluster == number) for number in range(len(centroids))]
    return sorted((vec_id, cluster, distance, inertia[cluster], sum(inertia),
                   hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest())
                  for (vec_id, _), (distance, cluster) in zip(rows, found))


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    path = cells[sorted(range(len(cells)), key=lambda i, keys=hilbert_keys(cells, bits): keys[i].tobytes())]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_centroids_out_but_never_the_nearest():
    rng = np.random.default_rng(3)
    left = 0
    for _ in range(200):
        centroids = rng.integers(-50, 50, (16, 4))
        block = rng.integers(-50, 50, 4) + rng.integers(-8, 8, (40, 4))
        possible = possible_centroids(block.min(axis=0), block.max(axis=0), centroids)
        distances = ((block[:, None] - centroids) ** 2).sum(axis=2)
        assert set(np.nonzero(distances == distances.min(axis=1)[:, None])[1]) <= set(possible)
        left += len(possible)
    assert left < 200 * 8


def test_equals_plain_computation(spark, monkeypatch):
    monkeypatch.setattr(centroid_zones, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(0, 5, 6) * 9 + rng.integers(-3, 3, 6)).tolist()) for i in range(400)]
    rows += [(1000 + i, [3] * 6) for i in range(200)] + rows[:20]  # a very common vector and repeated rows
    for part in (rows, rows[:5], rows[:1]):
        frame = spark.createDataFrame([(*row, "x", 1) for row in part], "vec_id long, vector array<long>, key string, cluster int")
        assert sorted(map(tuple, cluster_vectors(spark, frame).collect())) == plain_clusters(part)
    assert cluster_vectors(spark, frame.where("false")).collect() == []


def test_embeddings(spark, sf001):
    table = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    rows = [(row.vec_id, [math.floor(64 * x) for x in row.embedding]) for row in table]
    assert sorted(map(tuple, embedding_clusters(spark, sf001).collect())) == plain_clusters(rows)
