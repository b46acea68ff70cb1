"""Helpers shared by the corpus operators: stored steps, sorted runs, blocks of hot buckets, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.session import fresh_dir

#: Rows of one bucket that a task compares with each other; larger buckets are cut into blocks.
BLOCK_ROWS = 2048


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the session's shared folder and read back, so later steps survive lost executors."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_blocks(df: DataFrame, keys: list[str], spread_by: str, size: int = BLOCK_ROWS) -> DataFrame:
    """Group rows by ``keys`` so that no task compares more than about ``2 * size`` rows at once.

    A bucket of up to ``size`` rows stays whole.  A larger one is cut into
    blocks by a hash of ``spread_by``, and each row goes to every pair of
    blocks that holds its own, so each pair of rows still meets exactly
    where ``left``, ``right`` are the blocks of its two rows.  Rows come
    partitioned and sorted by ``keys``, ``left`` and ``right``; ``own`` is
    the row's block.
    """
    large = df.groupBy(*keys).count().where(F.col("count") > size)
    large = large.select(*(F.col(k).alias(f"_{k}") for k in keys), F.ceil(F.col("count") / size).cast("int").alias("_blocks"))
    matches = [F.col(k) == F.col(f"_{k}") for k in keys]
    placed = (
        df.join(large, matches, "left")
        .drop(*(f"_{k}" for k in keys))
        .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64(spread_by), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("left", F.least("own", "_other"))
        .withColumn("right", F.greatest("own", "_other"))
        .drop("_blocks", "_other")
    )
    by = [*keys, "left", "right"]
    return placed.repartition(*by).sortWithinPartitions(*by)


def sorted_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The runs of at least two rows with equal ``keys`` in batches sorted by them."""
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if held is None else pa.concat_tables([held, table])
        starts = _run_starts(table, keys)
        last = int(starts[-1])
        yield from _cut(table, starts)
        held = table.slice(last)
    if held is not None and held.num_rows > 1:
        yield held.combine_chunks()


def _run_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        column = table[key].to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _cut(table: pa.Table, starts: np.ndarray) -> Iterator[pa.Table]:
    table = table.combine_chunks()
    for i in np.flatnonzero(np.diff(starts) > 1):
        yield table.slice(int(starts[i]), int(starts[i + 1] - starts[i]))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the graph with edges ``(a, b)`` of longs: rows ``(id, root)``.

    ``root`` is the smallest id that links reach from ``id``.  Ids without a
    link to another one have no row.  Alternates two steps until nothing
    changes: every node hands its larger neighbours, then its smaller ones,
    to the smallest node it knows.  Each round halves the depth of the trees
    and is stored.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(),
        "links",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("low", "high"))
        least = both.groupBy("high").agg(F.min("low").alias("root")).select("high", F.least("high", "root").alias("root"))
        larger = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "high").where("low > root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = stored(smaller.union(least).distinct(), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("root")).union(
        edges.select("low", "low").distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)
