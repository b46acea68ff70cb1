"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and is stored
before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import language_id, packing, repeated_passages, simhash
from freshet.llm.shared import stored
from freshet.sources.tables import read_table


#: Bytes of a passage that may stand in one place only: less than 50 words take in almost any text.
PASSAGE_BYTES = 200


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text has a letter, with ``lang`` filled in where it was missing and a language is known."""
    model = language_id.learn_from_documents(docs)
    if not model[0]:
        return language_id.with_letters(docs)
    found = language_id.predict(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id; rows without an id come last.

    Rows are told apart by a number of their own, because ids can repeat or be
    missing.  The numbered rows are stored, so a row computed again keeps its number.
    """
    numbered = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(numbered.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without passages that also stand elsewhere; those with nothing left go."""
    kept = repeated_passages.without_repeats(docs, PASSAGE_BYTES).where(F.length(F.trim("text")) > 0)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of at most 1,024 tokens."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; the result of the last one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
