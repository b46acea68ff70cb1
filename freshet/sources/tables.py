"""Reading the evidence tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One evidence table, read lazily so that filters and projections reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_in_order(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table with ``_file`` and ``_row`` columns that give its stored row order."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
