"""Near-duplicate embeddings: cross-polytope hashing, multiprobe buckets, verified pairs.

Each table of the index rotates a vector with random signs and fast Hadamard
transforms and hashes it to its nearest signed axis, twice.  A vector also
enters the buckets of its next-best axes.  Vectors that share a bucket and a
label are compared exactly; a pair counts in the first bucket it shares, so
nothing has to be made distinct and no list of pairs is ever written.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.shared import components, in_blocks, sorted_runs, stored
from freshet.sources.tables import read_table

MIN_COSINE = 0.93
TABLES = 6
#: The hash of a table joins two axes; besides it, the second-best choice of either axis is probed.
PROBES = 3


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(rows), width)
        half *= 2
    return rows


def bucket_codes(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """The ``tables * PROBES`` buckets of each unit vector, ascending."""
    width = max(2, 1 << (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, : vectors.shape[1]] = vectors
    rng = np.random.default_rng(7)
    codes = []
    for table in range(tables):
        best, second = [], []
        for _ in range(2):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * rng.choice([-1.0, 1.0], width))
            first, next_best = np.argsort(-np.abs(turned), 1, kind="stable")[:, :2].T
            at = np.arange(len(turned))
            best.append(first * 2 + (turned[at, first] < 0))
            second.append(next_best * 2 + (turned[at, next_best] < 0))
        for a, b in ((best[0], best[1]), (second[0], best[1]), (best[0], second[1])):
            codes.append((table * 2 * width + a) * 2 * width + b)
    return np.sort(np.stack(codes, 1), 1).astype(np.int64)


def _with_buckets(tables: int):
    def run(batches):
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy()
            for width in np.unique(lengths):
                part = batch.filter(pa.array(lengths == width))
                rows = part["embedding"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
                unit = rows / np.abs(rows).max(1, keepdims=True)
                codes = bucket_codes(unit / np.linalg.norm(unit, axis=1, keepdims=True), tables)
                offsets = pa.array(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel()))], [*part.schema.names, "codes"]
                )

    return run


def _linked(min_cosine: float):
    """Per bucket: each member's links that count here, and the smallest member its links reach."""

    def members(batches):
        for group in sorted_runs(batches, ["label", "width", "code", "left", "right"]):
            n = group.num_rows
            ids, copies, own = (group[c].to_numpy() for c in ("id", "copies", "own"))
            vectors = np.stack([np.asarray(v, np.float64) for v in group["embedding"].to_numpy()])
            vectors /= np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            near = vectors @ vectors.T >= min_cosine
            np.fill_diagonal(near, False)
            if group["left"][0].as_py() != group["right"][0].as_py():
                near &= own[:, None] != own[None, :]
            if not near.any():
                continue
            codes, here = np.stack(group["codes"].to_numpy()), group["code"][0].as_py()
            links = np.zeros(n, np.int64)
            a, b = np.nonzero(near)
            for at in range(0, len(a), 100_000):
                i, j = a[at : at + 100_000], b[at : at + 100_000]
                shared = (codes[i][:, :, None] == codes[j][:, None, :]).any(2)
                counts = codes[i, shared.argmax(1)] == here
                np.add.at(links, i[counts], copies[j[counts]])
            root, before = ids.copy(), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(1))
            yield from zip(ids.tolist(), links.tolist(), root.tolist(), strict=True)

    def run(batches):
        for rows in batched(members(batches), 50_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["id", "links", "root"])

    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, tables: int = TABLES) -> DataFrame:
    """Links between vectors with one label whose cosine is ``min_cosine`` or more.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns one row
    per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest vec_id reachable, itself included) and
    ``kept``, true for the row that stands for its component.  Vectors that
    are null, empty, zero or not finite, and those without a label or id,
    link with nothing.  Equal vectors are compared once and counted as often
    as they occur.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    fit = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    classes = stored(
        rows.where(fit).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("id", "copies", F.col("label").cast("long").alias("label"), F.size("embedding").alias("width"), "embedding"),
        "vectors",
    )
    schema = "id long, copies long, label long, width int, embedding array<double>, codes array<long>"
    buckets = classes.mapInArrow(_with_buckets(tables), schema).withColumn("code", F.explode(F.array_distinct("codes")))
    found = stored(
        in_blocks(buckets, ["label", "width", "code"], "id").mapInArrow(_linked(min_cosine), "id long, links long, root long"),
        "vector-links",
    )
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = (
        classes.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, "id", "left")
        .select(
            F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"),
        )
    )
    same = fit & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return (
        rows.join(linked, same, "left")
        .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("root", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def labelled_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over the whole ``embeddings`` table."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
