"""Exact top-k inner-product search over a vector-approximation file.

The file keeps one byte per component: the cell that holds its integer value.
A scan of the cells bounds every score from above and below.  Exact vectors
are then read in the order of those bounds: first each query's k best, whose
k-th exact score decides which others can still enter the result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freshet.llm.shared import stored
from freshet.sources.tables import read_table

K = 10
SCALE = 1024
CELLS = 256
#: Queries that one scan holds in memory; more are answered in several scans.
QUERY_BLOCK = 4096
#: Vectors scored in one matrix product.
SCAN_ROWS = 1024


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``(vec_id, values)`` with each component x as floor(1024 x); rows with null or non-finite parts are left out."""
    parts = F.col("embedding").cast("array<double>")
    fit = F.col("vec_id").isNotNull() & F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(fit).select("vec_id", F.transform(parts, lambda x: F.floor(x * SCALE).cast("long")).alias("values"))


def approximation_file(exact: DataFrame) -> tuple[DataFrame, float, float]:
    """The stored cells ``(vec_id, width, cells)`` of integer vectors, with the lowest value and the cell size."""
    low, high = exact.agg(F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    low, step = float(low or 0), float(max(1, -(-((high or 0) - (low or 0) + 1) // CELLS)))

    def run(batches):
        for batch in batches:
            cells = [((np.asarray(v, np.float64) - low) // step).astype(np.uint8).tobytes() for v in batch["values"].to_numpy(False)]
            widths = batch["values"].value_lengths()
            yield pa.RecordBatch.from_arrays([batch["vec_id"], widths, pa.array(cells, pa.binary())], ["vec_id", "width", "cells"])

    return stored(exact.mapInArrow(run, "vec_id long, width int, cells binary"), "vector-cells"), low, step


def _scan(queries: list, k: int, low: float, step: float):
    """Candidates of a block of queries: every vector whose upper bound reaches the k-th best lower bound seen so far."""
    by_width: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for width in {len(q.values) for q in queries}:
        own = [q for q in queries if len(q.values) == width]
        by_width[width] = np.array([q.vec_id for q in own], np.int64), np.array([q["values"] for q in own], np.float64).reshape(-1, width)

    def run(batches):
        best = {width: np.full((len(ids), k), -np.inf) for width, (ids, _) in by_width.items()}
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in by_width.keys() & set(widths.tolist()):
                part = batch.filter(pa.array(widths == width))
                ids, cells = part["vec_id"].to_numpy(), np.frombuffer(b"".join(part["cells"].to_pylist()), np.uint8).reshape(-1, width)
                query_ids, matrix = by_width[width]
                slack = np.abs(matrix).sum(1) * (step - 1) / 2
                for at in range(0, len(ids), SCAN_ROWS):
                    middles = low + cells[at : at + SCAN_ROWS] * step + (step - 1) / 2
                    score = matrix @ middles.T
                    score[query_ids[:, None] == ids[None, at : at + SCAN_ROWS]] = -np.inf
                    lower = np.concatenate([best[width], score - slack[:, None]], 1)
                    best[width] = -np.partition(-lower, k - 1, 1)[:, :k]
                    upper = score + slack[:, None]
                    q, v = np.nonzero((upper >= best[width].min(1)[:, None]) & (score > -np.inf))
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[q]), pa.array(ids[at + v]), pa.array(upper[q, v])], ["query_id", "vec_id", "bound"])

    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The ``k`` highest integer inner products of each query with every other vector.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` chooses the
    queries among its rows.  Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller vec_id, and a query with fewer than
    ``k`` candidates gets them all.  Vectors that are null or hold null or
    non-finite components take no part, and only vectors of equal length are
    compared.  Rows that repeat a vec_id are candidates each.
    """
    exact = stored(integer_vectors(vectors), "integer-vectors")
    cells, low, step = approximation_file(exact)
    queries = exact.where(is_query).dropDuplicates(["vec_id"])
    blocks = max(1, -(-queries.count() // (QUERY_BLOCK // 2)))
    scans = []
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        scans.append(cells.mapInArrow(_scan(own, k, low, step), "query_id long, vec_id long, bound double"))
    candidates = stored(reduce(DataFrame.union, scans), "search-candidates")

    def scored(pairs: DataFrame) -> DataFrame:
        left = queries.select(F.col("vec_id").alias("query_id"), F.col("values").alias("query"))
        products = F.zip_with("query", "values", lambda x, y: x * y)
        return pairs.join(exact, "vec_id").join(left, "query_id").where(F.size("query") == F.size("values")).select(
            "query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x).alias("score")
        )

    def ranked(df: DataFrame, by: str) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc(by), "vec_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    pairs = candidates.groupBy("query_id", "vec_id").agg(F.max("bound").alias("bound"))
    first = scored(ranked(pairs, "bound").select("query_id", "vec_id"))
    certain = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    rest = pairs.join(certain, "query_id").where("kth is null or bound >= kth")
    return ranked(scored(rest.select("query_id", "vec_id")), "score").select("query_id", "rank", "vec_id", "score")


def hundredth_vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector id over the whole ``embeddings`` table."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
