"""Dense row numbering in a global order without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned on the order keys and sorted within
each range; ``monotonically_increasing_id`` then carries (range, position)
in one number.  The numbered rows are stored once, so the ids are fixed,
and each row is shifted by the sizes of all earlier ranges, taken from a
table with one row per range (its size is bounded by the partition count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def _sort_cols(keys: list[Column | str]) -> list[Column]:
    out = []
    for k in keys:
        out.append(F.col(k).asc_nulls_first() if isinstance(k, str) else k)
    return out


def dense_number(df: DataFrame, keys: list[Column | str], out: str, start: int | Column = 1,
                 partitions: int | None = None, spread_ties: bool = False) -> DataFrame:
    """Add ``out`` = start, start+1, ... in the order of ``keys`` (ties in any order).

    With ``spread_ties`` a random last sort key lets range partitioning split
    a key (or a run of identical rows) that holds a large share of the data
    over several tasks; the numbers are stored right after they are given,
    so a retried task cannot change them.
    """
    from freshet.session import stored

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    order = _sort_cols(keys)
    if spread_ties:
        df = df.withColumn("_tie", F.rand(17))
        order = order + [F.col("_tie")]
    ranged = stored(
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_mid"), _LOW_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOW_BITS)
    counts = ranged.groupBy(part.alias("_range")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_range",
        F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.withColumn("_range", part).withColumn("_local", local)
        .join(F.broadcast(offsets), "_range")
        .withColumn(out, (F.col("_offset") + F.col("_local") + start_col).cast("long"))
        .drop("_range", "_local", "_offset", "_mid", "_tie")
    )


def pick_latest(df: DataFrame, keys: list[str], order: list[Column], cols: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is greatest.

    A hash aggregate with ``max_by``: each map task keeps only its best row per
    key before the shuffle, so a key with many rows costs one row per task.
    """
    cols = cols or df.columns
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select("_best.*")


def pick_first(df: DataFrame, keys: list[str], order: list[Column], cols: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` struct is smallest."""
    cols = cols or df.columns
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_best")).select("_best.*")


def newest_first(ts: str) -> Column:
    """Sort key that puts later timestamps first in an ascending order."""
    return -F.unix_micros(F.col(ts))
