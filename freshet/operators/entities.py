"""Entity selection: cleaning, filtering, limiting, sampling and numbering.

An entity row is one kept ``graph_sources`` row; the same dataset id can
appear several times and every appearance stays a separate row, keyed by
``input_order``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.functions.urls import is_catalog_url, is_site_home, url_candidates, DEFAULT_KG_SITE_HOST
from freshet.operators.ordering import dense_number

ENTITY_COLUMNS = ["input_order", "provenance", "source_candidates", "fallback_candidates", "primary_url", "fallback_url"]


def usable_entities(sources: DataFrame) -> DataFrame:
    """Entities with cleaned candidate lists and the primary and fallback URLs.

    Rows with no id, or with no candidate in either role, are dropped.  The
    primary URL is the first source candidate and the fallback the first
    fallback candidate, each '' when absent.  ``input_order`` numbers the kept
    rows from 1 by (provenance, sourcedataurl, provenance_url), nulls first.
    """
    df = usable_rows(sources)
    numbered = dense_number(df, ["provenance", "sourcedataurl", "provenance_url"], "input_order", spread_ties=True)
    return numbered.select(*ENTITY_COLUMNS)


def usable_rows(sources: DataFrame) -> DataFrame:
    """Kept graph source rows with their candidate lists and first URLs, not yet numbered."""
    return (
        sources.withColumn("source_candidates", url_candidates(F.col("sourcedataurl")))
        .withColumn("fallback_candidates", url_candidates(F.col("provenance_url")))
        .filter(F.col("provenance").isNotNull() & (F.col("provenance") != ""))
        .filter((F.size("source_candidates") + F.size("fallback_candidates")) > 0)
        .withColumn("primary_url", F.coalesce(F.get("source_candidates", 0), F.lit("")))
        .withColumn("fallback_url", F.coalesce(F.get("fallback_candidates", 0), F.lit("")))
    )


def usable_urls(sources: DataFrame) -> DataFrame:
    """The non-empty primary and fallback URLs of the kept source rows, repeats included."""
    rows = usable_rows(sources)
    both = rows.select(F.explode(F.array("primary_url", "fallback_url")).alias("url"))
    return both.filter(F.col("url") != "")


def entity_url_set(sources: DataFrame) -> DataFrame:
    """The distinct non-empty primary and fallback URLs of the kept source rows.

    The same set as the URLs of ``usable_entities``, without numbering the rows.
    """
    return usable_urls(sources).distinct()


def select_entities(entities: DataFrame, ids) -> DataFrame:
    """Entities whose provenance equals a listed id exactly; an empty list keeps all.

    ``ids`` is a Python list or a one-column DataFrame of ids; either may be empty.  A DataFrame
    stays distributed (a semi-join, which Spark may broadcast when small);
    a short literal list becomes an ``IN`` filter.
    """
    if isinstance(ids, DataFrame):
        wanted = ids.select(ids.columns[0]).toDF("provenance").filter(F.col("provenance").isNotNull()).distinct()
        return entities if wanted.isEmpty() else entities.join(wanted, "provenance", "left_semi")
    if not ids:
        return entities
    return entities.filter(F.col("provenance").isin(*list(ids)))


def limit_entities(entities: DataFrame, n: int) -> DataFrame:
    """The ``n`` entity rows with the smallest input order; 0 keeps every row."""
    if not n:
        return entities
    return entities.orderBy("input_order").limit(int(n))


def sample_entities(entities: DataFrame, n: int, seed: int = 0) -> DataFrame:
    """Exactly min(n, count) rows chosen by a seeded hash of the row key.

    The choice depends only on ``input_order`` and ``seed``, never on
    partitioning, and every row can be chosen.  Sort plus limit runs as a
    top-k per partition followed by a merge of the partial top-k lists.
    """
    key = F.xxhash64(F.col("input_order"), F.lit(int(seed)))
    return entities.withColumn("_h", key).orderBy("_h", "input_order").limit(int(n)).drop("_h")


def assign_serials(entities: DataFrame, start: int = 1) -> DataFrame:
    """Dense ``serial_no`` from ``start`` in input order, without gaps."""
    return dense_number(entities, ["input_order"], "serial_no", start=start)


def fallback_pool(sources: DataFrame) -> DataFrame:
    """Rows whose raw fallback value exists and differs from the raw source value."""
    return sources.filter(
        F.col("provenance_url").isNotNull()
        & ~F.col("provenance_url").eqNullSafe(F.col("sourcedataurl"))
    )


def url_universe(entities: DataFrame) -> DataFrame:
    """Distinct candidate URLs of both roles with the rows and entities using each."""
    per_row = entities.select(
        "input_order",
        "provenance",
        F.explode(F.array_distinct(F.concat("source_candidates", "fallback_candidates"))).alias("url"),
    )
    return per_row.groupBy("url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("provenance").alias("n_entities"),
    )


def node_urls(nodes: DataFrame) -> DataFrame:
    """Distinct clean URLs found in graph node values."""
    return nodes.select(F.explode(url_candidates(F.col("value"))).alias("url")).distinct()


def flag_catalog_urls(urls: DataFrame) -> DataFrame:
    """``is_catalog`` per distinct URL: catalog, browse and search listings."""
    return urls.select("url", is_catalog_url(F.col("url")).alias("is_catalog"))


def flag_untrackable_urls(urls: DataFrame, host: str = DEFAULT_KG_SITE_HOST) -> DataFrame:
    """``untrackable`` per distinct URL: the bare home page of the catalog's own site.

    Catalog URLs are never marked untrackable; they are skipped for that reason.
    """
    return urls.select(
        "url", (~is_catalog_url(F.col("url")) & is_site_home(F.col("url"), host)).alias("untrackable")
    )


def ids_by_url(scanned: DataFrame) -> DataFrame:
    """Per catalog URL, the dataset ids using it in (row_order, pos) order, repeats kept."""
    grouped = scanned.groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("row_order", "pos", "dataset_id"))).alias("_ids"),
        F.min("row_order").alias("first_order"),
    )
    return grouped.select("url", F.transform("_ids", lambda s: s["dataset_id"]).alias("dataset_ids"), "first_order")


def catalog_report(by_url: DataFrame) -> DataFrame:
    """The catalog, browse and search URLs that every tier skips, with their ids."""
    return by_url.filter(is_catalog_url(F.col("url"))).select("url", "dataset_ids")


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

def _entities_sql() -> str:
    from freshet.functions.urls import url_candidates_sql
    from freshet.sources.graph import GRAPH_SOURCES_SQL

    return (
        "WITH src AS (" + GRAPH_SOURCES_SQL + "), c AS (SELECT *, " + url_candidates_sql("sourcedataurl")
        + " AS source_candidates, " + url_candidates_sql("provenance_url") + " AS fallback_candidates FROM src) "
        "SELECT CAST(row_number() OVER (ORDER BY provenance NULLS FIRST, sourcedataurl NULLS FIRST, "
        "provenance_url NULLS FIRST) AS BIGINT) AS input_order, provenance, source_candidates, fallback_candidates, "
        "coalesce(source_candidates[1], '') AS primary_url, coalesce(fallback_candidates[1], '') AS fallback_url "
        "FROM c WHERE provenance IS NOT NULL AND provenance <> '' "
        "AND len(source_candidates) + len(fallback_candidates) > 0"
    )


USABLE_ENTITIES_SQL = _entities_sql()

URL_UNIVERSE_SQL = (
    "SELECT url, count(*) AS n_rows, count(DISTINCT provenance) AS n_entities FROM ("
    "SELECT provenance, unnest(list_distinct(source_candidates || fallback_candidates)) AS url FROM ("
    + USABLE_ENTITIES_SQL + ") e) x GROUP BY url"
)

LIMIT_ENTITIES_SQL = (
    "SELECT input_order, provenance, primary_url, fallback_url FROM (" + USABLE_ENTITIES_SQL
    + ") e WHERE input_order <= 25"
)

_LATEST_RUN = "(SELECT max(run_timestamp) FROM run_history)"

SELECT_ENTITIES_SQL = (
    "SELECT input_order, provenance, primary_url, fallback_url FROM (" + USABLE_ENTITIES_SQL + ") e "
    "WHERE provenance IN (SELECT provenance FROM run_history WHERE run_timestamp = " + _LATEST_RUN
    + " AND NOT date_found AND provenance IS NOT NULL)"
)

RESUME_ENTITIES_SQL = (
    "SELECT input_order, provenance, primary_url, fallback_url FROM (" + USABLE_ENTITIES_SQL + ") e "
    "WHERE provenance NOT IN (SELECT provenance FROM run_history WHERE run_timestamp = " + _LATEST_RUN
    + " AND provenance IS NOT NULL)"
)

ASSIGN_SERIALS_SQL = (
    "SELECT input_order, provenance, CAST(row_number() OVER (ORDER BY input_order) + "
    "(SELECT coalesce(max(serial_no), 0) FROM run_history WHERE run_timestamp = " + _LATEST_RUN
    + ") AS BIGINT) AS serial_no FROM (" + RESUME_ENTITIES_SQL + ") r"
)
