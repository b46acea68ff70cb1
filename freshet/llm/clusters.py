"""Clusters of vectors: nearest centroids by a vantage-point tree, in whole numbers.

Each round builds a vantage-point tree over the centroids and broadcasts it.
Every vector then visits the tree's nodes best first and leaves out those whose
distance bound is beyond the nearest centroid found so far.  Distances are sums
of squared whole numbers, so equal ones are true ties.  A round sends one row of
sums per cluster and batch; vectors stay where they are.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.shared import stored
from freshet.sources.tables import read_table

CLUSTERS = 40
ROUNDS = 5
WIDTH = 64
#: Steps per unit to which components are rounded down.
SCALE = 256
#: Components beyond this many steps could overflow a squared distance; their vectors take no part.
MOST_STEPS = 1 << 26
#: Centroids in a leaf of the tree.
LEAF = 5
#: Vectors that visit the tree together.
ROWS = 4096


@dataclass
class Node:
    """A vantage point with a near and a far side, or a leaf with the numbers of its centroids."""

    members: np.ndarray
    vantage: int = -1
    sides: list[int] = field(default_factory=list)
    #: Smallest and largest distance from the vantage point to the centroids of each side.
    reach: list[tuple[float, float]] = field(default_factory=list)


def build_tree(centroids: np.ndarray, leaf: int = LEAF) -> list[Node]:
    """Nodes of a vantage-point tree over whole-number centroids; the first one is the root."""
    nodes = [Node(np.arange(len(centroids)))]
    for node in nodes:  # grows while it is read
        if len(node.members) <= leaf:
            continue
        spread = squared_distances(centroids[node.members], centroids[node.members])
        pick = int(spread.max(1).argmax())  # a point at the edge parts the others best
        node.vantage = int(node.members[pick])
        others, away = np.delete(node.members, pick), np.sqrt(np.delete(spread[pick], pick))
        order = np.argsort(away, kind="stable")
        for side in np.array_split(order, 2):
            node.sides.append(len(nodes))
            node.reach.append((float(away[side].min()), float(away[side].max())))
            nodes.append(Node(np.sort(others[side])))
    return nodes


def squared_distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number rows and points."""
    gaps = rows[:, None, :] - points[None, :, :]
    return np.einsum("rpd,rpd->rp", gaps, gaps)


def nearest(rows: np.ndarray, centroids: np.ndarray, nodes: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each row's nearest centroid; among equal ones the smallest number.

    Each row follows its own best-first order; rows that are at one node are
    worked out together.  A node whose bound equals the best distance is still
    visited, because it may hold a tie with a smaller number.
    """
    bounds = np.full((len(rows), len(nodes)), np.inf)
    bounds[:, 0] = 0
    number = np.full(len(rows), len(centroids))
    distance = np.full(len(rows), np.iinfo(np.int64).max)
    radius = np.full(len(rows), np.inf)
    active = np.arange(len(rows))

    def offer(at: np.ndarray, members: np.ndarray) -> np.ndarray:
        found = squared_distances(rows[at], centroids[members])
        first = found.argmin(1)  # members ascend, so this is the smallest number among ties
        least, which = found[np.arange(len(at)), first], members[first]
        better = (least < distance[at]) | ((least == distance[at]) & (which < number[at]))
        distance[at[better]], number[at[better]] = least[better], which[better]
        # Bounds come from rounded roots, so the radius gets room for their error.
        radius[at] = np.sqrt(distance[at]) * (1 + 1e-9) + 1e-6
        return found

    while len(active):
        turn = bounds[active].argmin(1)
        open_ = bounds[active, turn] <= radius[active]
        open_ &= np.isfinite(bounds[active, turn])
        active, turn = active[open_], turn[open_]
        for k in np.unique(turn):
            at, node = active[turn == k], nodes[k]
            before = bounds[at, k]
            bounds[at, k] = np.inf
            if node.vantage < 0:
                offer(at, node.members)
                continue
            away = np.sqrt(offer(at, np.array([node.vantage]))[:, 0])
            for side, (low, high) in zip(node.sides, node.reach, strict=True):
                bounds[at, side] = np.maximum(before, np.maximum(low - away, away - high))
    return number, distance


def _steps(width: int, scale: int):
    """Each fit vector as whole numbers."""

    def run(batches):
        for batch in batches:
            vectors = batch["embedding"]
            batch = batch.filter(pa.array((vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)) == width))
            rows = batch["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
            with np.errstate(over="ignore", invalid="ignore"):
                steps = np.floor(rows * scale)
                fit = (np.abs(steps) <= MOST_STEPS).all(1)  # nulls read as NaN, which is never within a bound
            kept = steps[fit].astype(np.int32)
            offsets = pa.array(np.arange(0, kept.size + 1, width, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"].filter(pa.array(fit)), pa.ListArray.from_arrays(offsets, pa.array(kept.ravel()))], ["vec_id", "steps"]
            )

    return run


def _assigned(tree, width: int):
    """``(vec_id, rows, number, distance)`` of each slice of the batches."""

    def run(batches):
        centroids, nodes = tree.value
        for batch in batches:
            rows = batch["steps"].flatten().to_numpy().reshape(-1, width).astype(np.int64)
            for at in range(0, len(rows), ROWS):
                part = rows[at : at + ROWS]
                yield batch["vec_id"].slice(at, ROWS), part, *nearest(part, centroids, nodes)

    return run


def _sums(tree, width: int):
    """Per slice and cluster: how many vectors it gets and the sum of each component."""

    def run(batches):
        for _, rows, number, _ in _assigned(tree, width)(batches):
            order = np.argsort(number, kind="stable")
            found, first = np.unique(number[order], return_index=True)
            sums = np.add.reduceat(rows[order], first)
            columns = [found, np.diff(first, append=len(rows)), *sums.T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "members", *(f"s{i}" for i in range(width))])

    return run


def _labels(tree, width: int):
    def run(batches):
        for ids, _, number, distance in _assigned(tree, width)(batches):
            yield pa.RecordBatch.from_arrays([ids, pa.array(number.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return run


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; ties and missing ids are ordered by the vectors themselves."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(rank.asc_nulls_last(), "steps").limit(clusters).select("steps").collect()
    return np.array([row[0] for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH,
                    scale: int = SCALE, seed: int = 2) -> DataFrame:
    """Each vector's cluster after ``rounds`` rounds of moving ``clusters`` centroids.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, of
    another width, or hold a null or non-finite component take no part, nor do
    components beyond 262,144 units.  Others are read in steps of ``1 / scale``,
    rounded down.  A centroid moves to the mean of its vectors, rounded down; one
    without vectors stays.  Repeated rows count each time.  With fewer vectors
    than ``clusters``, each starts a cluster; without any, the result is empty.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, in steps),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid_sha256`` of the centroid's components joined by commas.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = stored(rows.mapInArrow(_steps(width, scale), "vec_id long, steps array<int>"), "vector-steps")
    centroids = first_centroids(rows, clusters, seed)
    result = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid_sha256 string")

    def tree():
        return spark.sparkContext.broadcast((centroids, build_tree(centroids)))

    sums = "cluster long, members long, " + ", ".join(f"s{i} long" for i in range(width))
    for _ in range(rounds):
        totals = rows.mapInArrow(_sums(tree(), width), sums).groupBy("cluster")
        moved = totals.agg(F.sum("members"), *(F.sum(f"s{i}") for i in range(width))).collect()  # one row per cluster
        centroids = centroids.copy()
        for cluster, members, *total in moved:
            centroids[cluster] = [value // members for value in total]
    labels = stored(rows.mapInArrow(_labels(tree(), width), result), "cluster-labels")
    inertia = dict(labels.groupBy("cluster").agg(F.sum("distance")).collect())
    whole = sum(inertia.values())
    clusters_ = spark.createDataFrame(
        [(c, s, whole, hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, s in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return labels.join(F.broadcast(clusters_), "cluster").select(*labels.columns, *clusters_.columns[1:])


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters over the whole ``embeddings`` table."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
