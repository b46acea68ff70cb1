"""Knowledge-graph source: dataset entities and their raw source URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_PREDICATE = "sourceDataUrl"
FALLBACK_PREDICATE = "url"


def graph_sources(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each dataset's source-URL value with every sibling ``url`` value.

    An inner join of ``sourceDataUrl`` edges to their nodes, then a left join to
    the same subject's ``url`` edges and their nodes.  The ``url`` predicate is
    applied before the left join, so datasets without one keep a row with a
    null ``provenance_url``.  Fan-out is kept: two source edges and two url
    edges give four rows.  Values are raw, uncleaned.
    """
    node_vals = nodes.select(F.col("subject_id").alias("_node"), F.col("value"))
    src = (
        edges.filter(F.col("predicate") == SOURCE_PREDICATE)
        .select(F.col("subject_id").alias("provenance"), F.col("object_id").alias("_node"))
        .join(node_vals, "_node", "inner")
        .select("provenance", F.col("value").alias("sourcedataurl"))
    )
    fallback = (
        edges.filter(F.col("predicate") == FALLBACK_PREDICATE)
        .select(F.col("subject_id").alias("_subject"), F.col("object_id").alias("_node"))
        .join(node_vals, "_node", "left")
        .select("_subject", F.col("value").alias("provenance_url"))
    )
    return (
        src.join(fallback, src["provenance"] == fallback["_subject"], "left")
        .select("provenance", "sourcedataurl", "provenance_url")
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

GRAPH_SOURCES_SQL = """
SELECT e1.subject_id AS provenance, n1.value AS sourcedataurl, n2.value AS provenance_url
FROM graph_edges e1
JOIN graph_nodes n1 ON e1.object_id = n1.subject_id
LEFT JOIN graph_edges e2 ON e2.subject_id = e1.subject_id AND e2.predicate = 'url'
LEFT JOIN graph_nodes n2 ON e2.object_id = n2.subject_id
WHERE e1.predicate = 'sourceDataUrl'
"""

FALLBACK_POOL_SQL = """
SELECT * FROM (""" + GRAPH_SOURCES_SQL + """) s
WHERE provenance_url IS NOT NULL AND provenance_url IS DISTINCT FROM sourcedataurl
"""
