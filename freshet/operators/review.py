"""Reviews that tell people and the next run where to look.

Which datasets changed in the graph, which sources are gone, which URLs still
wait for the browser agent, which kinds of evidence agree, and which hosts put
one template date on all their pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.urls import url_authority


def _url_list(pairs: Column) -> Column:
    """The distinct non-empty URLs of a list of URL pairs, in code-point order."""
    return F.array_sort(F.array_distinct(F.filter(F.flatten(pairs), lambda url: url != "")))


def source_changes(entities: DataFrame, history: DataFrame) -> DataFrame:
    """Datasets that are new, gone or have other URLs than in their own latest recorded run.

    ``entities`` has ``provenance``, ``primary_url`` and ``fallback_url``.
    Pairs of URLs are compared as sets, so repeated rows change nothing.
    """
    blank = F.lit("")
    last = history.groupBy("provenance").agg(F.max("run_timestamp").alias("run_timestamp"))
    old = history.join(last, ["provenance", "run_timestamp"]).select(
        "provenance", F.array(F.coalesce("sourcedataurl", blank), F.coalesce("provenance_url", blank)).alias("pair"),
        F.lit(True).alias("old"), F.lit(False).alias("new"), F.col("run_timestamp").alias("last_run"))
    new = entities.select(
        "provenance", F.array("primary_url", "fallback_url").alias("pair"), F.lit(False).alias("old"), F.lit(True).alias("new"),
        F.lit(None).cast("timestamp").alias("last_run"))
    pairs = old.unionByName(new).groupBy("provenance", "pair").agg(
        F.bool_or("old").alias("old"), F.bool_or("new").alias("new"), F.max("last_run").alias("last_run"))
    both = pairs.groupBy("provenance").agg(
        F.when(~F.bool_or("old"), "new").when(~F.bool_or("new"), "gone").when(F.bool_or(F.col("old") != F.col("new")), "moved").alias("change"),
        F.max("last_run").alias("last_run"),
        _url_list(F.collect_list(F.when(F.col("old"), F.col("pair")))).alias("old_urls"),
        _url_list(F.collect_list(F.when(F.col("new"), F.col("pair")))).alias("new_urls"))
    return both.where("change is not null").select("provenance", "change", "last_run", "old_urls", "new_urls")


def dead_sources(entities: DataFrame, responses: DataFrame) -> DataFrame:
    """Datasets whose URLs were all tried and all failed at their last try.

    ``entities`` has ``provenance`` and the two candidate lists.  A status from
    200 to 399 reaches the source.  A URL without any stored exchange keeps its
    dataset out, as nothing is known about it.
    """
    urls = entities.select("provenance", F.explode(F.concat("source_candidates", "fallback_candidates")).alias("url")).distinct()
    reached = F.coalesce(F.col("status").between(200, 399), F.lit(False))
    tries = responses.groupBy("url").agg(
        F.max_by(F.struct("status", reached.alias("reached")), F.struct("fetched_at", "response_id")).alias("last"),
        F.max("fetched_at").alias("last_try"), F.max(F.when(reached, F.col("fetched_at"))).alias("last_reached"))
    failed = F.coalesce(~F.col("last.reached"), F.lit(False))
    return (
        urls.join(tries, "url", "left").groupBy("provenance")
        .agg(
            F.count("*").alias("n_urls"),
            F.array_sort(F.collect_set(F.coalesce(F.col("last.status").cast("string"), F.lit("error")))).alias("outcomes"),
            F.max("last_try").alias("last_try"), F.max("last_reached").alias("last_reached"), F.bool_and(failed).alias("_dead"))
        .where("_dead").drop("_dead")
    )


def agent_worklist(entities: DataFrame, results: DataFrame, agent_answers: DataFrame) -> DataFrame:
    """URLs to send to the browser agent next, with the number of datasets that wait for each.

    ``results`` has the live cascade's row of every entity URL.  A URL is
    pending if it has no date, was not skipped and was never browsed.  A
    dataset waits for its fallback only when its primary URL is empty, skipped
    or browsed in vain.
    """
    browsed = agent_answers.select("url").distinct().withColumn("browsed", F.lit(True))
    state = results.join(browsed, "url", "left").select(
        "url", F.col("date").isNotNull().alias("dated"),
        (F.col("date").isNull() & (F.coalesce("tiers_attempted", F.lit("")) != "") & F.col("browsed").isNull()).alias("pending"))
    rows = entities.select("provenance", "primary_url", "fallback_url").distinct()
    primary = rows.where("primary_url != ''").join(state.withColumnRenamed("url", "primary_url"), "primary_url")
    first = primary.where("pending").select(F.col("primary_url").alias("url"), "provenance")
    rest = primary.where("not pending and not dated").select("provenance", "primary_url", "fallback_url").unionByName(rows.where("primary_url = ''"))
    second = (
        rest.where("fallback_url != '' and fallback_url != primary_url").select(F.col("fallback_url").alias("url"), "provenance")
        .join(state.where("pending"), "url", "left_semi")
    )
    return first.unionByName(second).groupBy("url").agg(F.countDistinct("provenance").alias("n_datasets"))


def evidence_agreement(candidates: DataFrame) -> DataFrame:
    """For each two kinds of evidence, the URLs that have both and the share on which they agree.

    ``candidates`` has ``url``, ``kind`` and ``date`` as text.  A bare year
    agrees with every full date in it.  A URL holds one short list of dates per
    kind, so its few kinds are paired within its own row.
    """
    text = F.col("date")
    kinds = candidates.where("url is not null and date is not null").groupBy("url", "kind").agg(
        F.collect_set(text).alias("dates"),
        F.collect_set(F.when(F.length(text) == 4, text)).alias("years"),
        F.collect_set(F.when(F.length(text) == 10, F.left(text, F.lit(4)))).alias("years_of_dates"))
    per_url = kinds.groupBy("url").agg(F.collect_list(F.struct("kind", "dates", "years", "years_of_dates")).alias("kinds"))
    pairs = per_url.select("kinds", F.explode("kinds").alias("a")).select("a", F.explode(F.filter("kinds", lambda k: k.kind > F.col("a.kind"))).alias("b"))
    agree = (
        F.arrays_overlap("a.dates", "b.dates") | F.arrays_overlap("a.years", "b.years_of_dates") | F.arrays_overlap("a.years_of_dates", "b.years")
    )
    counts = pairs.groupBy(F.col("a.kind").alias("kind_a"), F.col("b.kind").alias("kind_b")).agg(
        F.count("*").alias("n_urls"), F.count_if(agree).alias("n_agree"))
    return counts.withColumn("agree_share", F.col("n_agree") / F.col("n_urls"))


def host_page_date_spread(entities: DataFrame, page_dates: DataFrame) -> DataFrame:
    """Per host, how its pages' dates spread: a host whose pages share one date stamps them from a template.

    ``page_dates`` has one row per URL with ``date``; it is read twice, so it
    should be stored.  Only pages that some dataset uses as its primary or
    fallback URL count.
    """
    uses = entities.select("provenance", F.explode(F.array("primary_url", "fallback_url")).alias("url")).where("url != ''").distinct()
    dated = page_dates.where("date is not null").select("url", "date", url_authority(F.col("url")).alias("host"))
    per_date = dated.join(uses, "url", "left_semi").groupBy("host", "date").agg(F.count("*").alias("n"))
    top = F.max(F.struct("n", "date"))
    hosts = per_date.groupBy("host").agg(
        F.sum("n").alias("n_pages"), F.count("*").alias("n_dates"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), top.alias("top"))
    datasets = uses.join(dated, "url").groupBy("host").agg(F.countDistinct("provenance").alias("n_datasets"))
    return hosts.join(datasets, "host").select(
        "host", "n_datasets", "n_pages", "n_dates", "first_date", "last_date", F.datediff("last_date", "first_date").alias("spread_days"),
        F.col("top.date").alias("common_date"), (F.col("top.n") / F.col("n_pages")).alias("common_share"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

def _over_entities(query: str) -> str:
    from freshet.operators.entities import USABLE_ENTITIES_SQL

    return "WITH e AS (" + USABLE_ENTITIES_SQL + ")" + query


SOURCE_CHANGES_SQL = _over_entities("""
, last AS (SELECT provenance, max(run_timestamp) AS last_run FROM run_history GROUP BY 1)
, o AS (SELECT DISTINCT h.provenance, coalesce(sourcedataurl, '') AS a, coalesce(provenance_url, '') AS b
        FROM run_history h JOIN last l ON h.provenance = l.provenance AND h.run_timestamp = l.last_run)
, n AS (SELECT DISTINCT provenance, primary_url AS a, fallback_url AS b FROM e)
, diff AS ((SELECT * FROM o EXCEPT SELECT * FROM n) UNION (SELECT * FROM n EXCEPT SELECT * FROM o))
SELECT d.provenance,
       CASE WHEN l.last_run IS NULL THEN 'new' WHEN d.provenance NOT IN (SELECT provenance FROM n) THEN 'gone' ELSE 'moved' END AS change,
       l.last_run,
       coalesce((SELECT list(DISTINCT u ORDER BY u) FROM (SELECT provenance, a AS u FROM o UNION SELECT provenance, b FROM o) x
                 WHERE x.provenance = d.provenance AND u <> ''), []) AS old_urls,
       coalesce((SELECT list(DISTINCT u ORDER BY u) FROM (SELECT provenance, a AS u FROM n UNION SELECT provenance, b FROM n) x
                 WHERE x.provenance = d.provenance AND u <> ''), []) AS new_urls
FROM (SELECT DISTINCT provenance FROM diff) d LEFT JOIN last l ON l.provenance = d.provenance
""")

DEAD_SOURCES_SQL = _over_entities("""
, u AS (SELECT DISTINCT provenance, unnest(source_candidates || fallback_candidates) AS url FROM e)
, t AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS age FROM responses)
, good AS (SELECT url, max(fetched_at) AS reached FROM responses WHERE status BETWEEN 200 AND 399 GROUP BY 1)
SELECT u.provenance, count(*) AS n_urls,
       list(DISTINCT coalesce(CAST(t.status AS VARCHAR), 'error') ORDER BY coalesce(CAST(t.status AS VARCHAR), 'error')) AS outcomes,
       max(t.fetched_at) AS last_try, max(good.reached) AS last_reached
FROM u LEFT JOIN t ON t.url = u.url AND t.age = 1 LEFT JOIN good ON good.url = u.url
GROUP BY u.provenance
HAVING bool_and(t.url IS NOT NULL AND (t.status IS NULL OR t.status NOT BETWEEN 200 AND 399))
""")
