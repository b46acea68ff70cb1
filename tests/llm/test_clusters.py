"""Vector clusters against a plain loop over all centroids."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from freshet.llm import clusters


def by_hand(rows, k, rounds, width):
    """Clusters of ``(id, vector)`` rows in Python's whole numbers."""
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    def rank(row):
        return hashlib.sha256(f"2:{row[0]}".encode()).hexdigest()

    centroids = [v for _, v in sorted(kept, key=rank)[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, members in groups.items():
            centroids[n] = [sum(column) // len(members) for column in zip(*members)]
    labels = {i: nearest(v) for i, v in kept}
    own = {}
    for distance, n in labels.values():
        own[n] = own.get(n, 0) + distance
    return {i: (n, d, own[n], sum(own.values()), hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
            for i, (d, n) in labels.items()}


def test_clusters_equal_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 4)).round(1))]
    rows += [(1000 + i, rows[5][1]) for i in range(150)]  # one vector makes up a third
    rows += [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0, 0.0]), (2003, [float("nan")] * 4), (2004, [float("inf")] * 4), (2005, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("name of its own"))
    found = clusters.cluster_vectors(vectors.repartition(5), clusters=17, rounds=3, width=4).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == by_hand(rows, 17, 3, 4)
    assert len(found) == 450


def test_tree_search_finds_the_smallest_number_among_ties():
    rng = np.random.default_rng(5)
    points = rng.integers(-3, 4, (60, 3))  # many equal centroids and equal distances
    rows = rng.integers(-4, 5, (2000, 3))
    every = clusters.squared_distances(rows, points)
    number, distance = clusters.nearest(rows, points, clusters.build_tree(points))
    assert (number == every.argmin(1)).all()
    assert (distance == every.min(1)).all()


def test_few_or_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(none).collect() == []
    rows = [(None, [0.5, 0.0]), (3, [0.0, 1.0]), (3, [0.0, 1.0])]
    found = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), width=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (3, 0), (3, 0)]


def test_whole_table(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding").collect()]
    found = {r[0]: tuple(r[1:]) for r in clusters.embedding_clusters(spark, odd).collect()}
    assert found == by_hand(rows, 40, 5, 64)
