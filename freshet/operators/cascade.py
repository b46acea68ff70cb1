"""Tier cascades: from a table of URLs to one result row per URL.

A cascade hands the distinct URLs from tier to tier, cheapest first, and each
tier reads the evidence of those that are still undated.  Every join is on
``url`` (or on the routed request URL), and no URL is evaluated twice, however
many entities share it.

``live_cascade``   skip rules, then the commit handler (tier 0), then the
                   browser agent's latest session: a downloaded file (tier 2)
                   or the agent's own answer (tier 1).

The cascade over stored pages is in ``page_cascade``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.dates import as_date, validate_period
from freshet.functions.urls import DEFAULT_KG_SITE_HOST, is_catalog_url, is_site_home
from freshet.operators import answers as A
from freshet.operators import periods as PE
from freshet.operators import responses as R
from freshet.operators import routing as RT
from freshet.session import stored

CATALOG_REASON = "catalog/browse URL — no single dataset date exists"
UNTRACKABLE_REASON = "no external source — not programmatically trackable"
RESULT_COLUMNS = ["url", "date", "source", "tier", "tiers_attempted", "reason"]
FILE_SOURCE = "downloaded file, column '%s'"


def _iso(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")


def _miss_reason(tiers: Column) -> Column:
    return F.concat(F.lit("no date after tiers "), tiers)


def skip_flags(urls: DataFrame, kg_host: str = DEFAULT_KG_SITE_HOST) -> DataFrame:
    """``skip`` per URL: 'catalog', 'untrackable' or null; catalog is checked first."""
    u = F.col("url")
    skip = F.when(is_catalog_url(u), F.lit("catalog")).when(is_site_home(u, kg_host), F.lit("untrackable"))
    return urls.select("url", skip.alias("skip"))


# ---------------------------------------------------------------- evidence for the live tiers


def file_results(cells: DataFrame, as_of=None) -> DataFrame:
    """Per file with cells: its latest period, column and validated date (null when invalid)."""
    stats, layouts = PE.stored_layouts(cells)
    latest = PE.file_latest(cells, stats, layouts)
    return latest.select(
        "file_id", "latest", "column_used",
        validate_period(F.col("latest"), as_of).alias("validated"),
    )


def commit_tier(urls: DataFrame, commits: DataFrame, hosts: RT.Hosts = RT.DEFAULT_HOSTS, profile: str = RT.LIVE) -> DataFrame:
    """``(url, handler, t0_date, t0_source)`` for URLs a handler of the live profile routes; ``commits`` is ``commit_dates`` output."""
    routed = RT.route_urls(urls, profile, hosts)
    dates = RT.requested_dates(routed, commits).withColumnsRenamed({"date": "t0_date", "source": "t0_source"})
    return routed.select("url", "handler").join(dates, "url", "left")


def session_outcomes(agent_answers: DataFrame, cells: DataFrame, as_of=None) -> DataFrame:
    """Per URL, its latest agent session with the period of its download, and the latest reply's answer.

    Columns: url, downloaded_file, steps_used, error, action_trace,
    t1_date, t1_source (from the latest session that has a reply), t2_date, t2_column
    (from the file that the latest session downloaded).  Only downloaded files are dated.
    """
    sessions = stored(A.latest_sessions(agent_answers))
    wanted = sessions.select(F.col("downloaded_file").alias("file_id")).where("file_id is not null").distinct()
    files = file_results(cells.join(wanted, "file_id", "left_semi"), as_of).where("validated is not null").select(
        F.col("file_id").alias("downloaded_file"), F.col("validated").alias("t2_date"), F.col("column_used").alias("t2_column"))
    replies = A.agent_answer_dates(agent_answers, as_of).select("url", F.col("date").alias("t1_date"), F.col("source").alias("t1_source"))
    return sessions.join(files, "downloaded_file", "left").join(replies, "url", "left").select(
        "url", "downloaded_file", "steps_used", "error", "action_trace", "t1_date", "t1_source", "t2_date", "t2_column")


def live_cascade_detail(urls: DataFrame, responses: DataFrame, agent_answers: DataFrame, cells: DataFrame,
                        as_of=None, hosts: RT.Hosts = RT.DEFAULT_HOSTS,
                        kg_host: str = DEFAULT_KG_SITE_HOST) -> DataFrame:
    """The live cascade with the evidence each result came from.

    ``urls`` holds distinct non-empty URLs.  Besides the result columns the
    rows carry ``skip``, ``handler``, the session's ``downloaded_file``,
    ``action_trace``, ``steps_used`` and ``error``, and the file's
    ``column_used``, which the explanation jobs read.  Sessions and files are read
    only for URLs that no commit has dated.
    """
    hi = as_date(as_of)

    def outcomes(left: DataFrame) -> DataFrame:
        return session_outcomes(agent_answers.join(left, "url", "left_semi"), cells, hi)

    return tiered_results(urls, R.commit_dates(responses, hi), outcomes, hosts, kg_host)


def tiered_results(urls: DataFrame, commits: DataFrame, outcomes: Callable[[DataFrame], DataFrame],
                   hosts: RT.Hosts = RT.DEFAULT_HOSTS, kg_host: str = DEFAULT_KG_SITE_HOST) -> DataFrame:
    """``live_cascade_detail`` over evidence that is already dated.

    ``commits`` is ``commit_dates`` output; ``outcomes`` returns the
    ``session_outcomes`` of the URLs that it is given.
    """
    flags = stored(skip_flags(urls, kg_host))
    t0 = commit_tier(flags.where("skip is null"), commits, hosts)
    first = stored(flags.join(t0, "url", "left"))
    j = first.join(outcomes(first.where("skip is null and t0_date is null").select("url")), "url", "left")

    skipped = F.col("skip").isNotNull()
    t0_tried = F.col("handler").isNotNull()
    t0_hit = t0_tried & F.col("t0_date").isNotNull()
    t2_hit = F.col("t2_date").isNotNull()
    t1_hit = F.col("t1_date").isNotNull()
    tiers = (
        F.when(skipped, F.lit(""))
        .when(t0_hit, F.lit("0"))
        .otherwise(F.concat(F.when(t0_tried, F.lit("0,")).otherwise(F.lit("")), F.lit("1"),
                            F.when(t2_hit, F.lit(",2")).otherwise(F.lit(""))))
    )
    tier = (
        F.when(skipped, F.lit(None)).when(t0_hit, F.lit(0)).when(t2_hit, F.lit(2)).when(t1_hit, F.lit(1))
    ).cast("long")
    date = (
        F.when(skipped, F.lit(None)).when(t0_hit, _iso(F.col("t0_date")))
        .when(t2_hit, F.col("t2_date")).when(t1_hit, F.col("t1_date"))
    ).cast("string")
    source = (
        F.when(skipped, F.lit(None)).when(t0_hit, F.col("t0_source"))
        .when(t2_hit, F.format_string(FILE_SOURCE, F.col("t2_column")))
        .when(t1_hit, F.col("t1_source"))
    ).cast("string")
    reason = (
        F.when(F.col("skip") == "catalog", F.lit(CATALOG_REASON))
        .when(F.col("skip") == "untrackable", F.lit(UNTRACKABLE_REASON))
        .when(tier.isNull(), _miss_reason(tiers))
    )
    return j.select(
        "url", date.alias("date"), source.alias("source"), tier.alias("tier"), tiers.alias("tiers_attempted"),
        reason.alias("reason"), "skip", "handler", "downloaded_file", "action_trace", "steps_used", "error",
        F.when(tier == 2, F.col("t2_column")).alias("column_used"),
    )


def live_cascade(urls: DataFrame, responses: DataFrame, agent_answers: DataFrame, cells: DataFrame,
                 as_of=None, hosts: RT.Hosts = RT.DEFAULT_HOSTS, kg_host: str = DEFAULT_KG_SITE_HOST) -> DataFrame:
    """One live result per distinct URL: ``url, date, source, tier, tiers_attempted, reason``."""
    return live_cascade_detail(urls, responses, agent_answers, cells, as_of, hosts, kg_host).select(*RESULT_COLUMNS)


# ---------------------------------------------------------------- entities and URL results


def entity_urls(entities: DataFrame) -> DataFrame:
    """The distinct non-empty primary and fallback URLs of an entity table."""
    both = entities.select(F.explode(F.array("primary_url", "fallback_url")).alias("url"))
    return both.filter(F.col("url").isNotNull() & (F.col("url") != "")).distinct()


def resolve_distinct_urls(entities: DataFrame, results: DataFrame) -> DataFrame:
    """Each entity row and role with a non-empty URL, carrying that URL's one result.

    ``results`` has one row per URL, so the join never multiplies rows.
    """
    roles = entities.select(
        "input_order",
        F.explode(F.array(
            F.struct(F.lit("primary").alias("role"), F.col("primary_url").alias("url")),
            F.struct(F.lit("fallback").alias("role"), F.col("fallback_url").alias("url")),
        )).alias("r"),
    ).select("input_order", "r.role", "r.url").filter(F.col("url") != "")
    return roles.join(results, "url", "left").select("input_order", "role", "url", "date", "tier", "tiers_attempted")


_FALLBACK_STATE = "fallback_state"


def entity_fallback(entities: DataFrame, results: DataFrame) -> DataFrame:
    """Per entity row: the primary URL's result, or the fallback's after a primary miss.

    ``results`` holds one row per URL (``url, date, source, tier,
    tiers_attempted, reason`` and optional extra columns, which come through
    prefixed ``p_`` and ``f_``).  The fallback is used only when the primary
    missed (skips count as misses) and the fallback is non-empty and
    different; when both miss, the fallback's diagnostics are reported with
    the primary URL.  ``fallback_state`` records which case applied:
    ``primary_hit``, ``no_fallback``, ``same_fallback``, ``fallback_hit``,
    ``both_missed`` or ``no_primary``.
    """
    cols = [c for c in results.columns if c != "url"]

    def looked_up(url: str) -> Column:
        # A row without a URL looks up its own number, which matches nothing, so such rows don't share one task.
        return F.when(F.col(url) == "", F.col("input_order").cast("string")).otherwise(F.col(url))

    p = results.select(F.col("url").alias("_primary"), *[F.col(c).alias("p_" + c) for c in cols])
    f = results.select(F.col("url").alias("_fallback"), *[F.col(c).alias("f_" + c) for c in cols])
    keyed = entities.withColumn("_primary", looked_up("primary_url")).withColumn("_fallback", looked_up("fallback_url"))
    j = keyed.join(p, "_primary", "left").join(f, "_fallback", "left")
    p_hit = F.col("p_date").isNotNull()
    f_hit = F.col("f_date").isNotNull()
    prim = F.col("primary_url")
    fb = F.col("fallback_url")
    state = (
        F.when(prim == "", F.lit("no_primary"))
        .when(p_hit, F.lit("primary_hit"))
        .when(fb == "", F.lit("no_fallback"))
        .when(fb == prim, F.lit("same_fallback"))
        .when(f_hit, F.lit("fallback_hit"))
        .otherwise(F.lit("both_missed"))
    )
    j = j.withColumn(_FALLBACK_STATE, state)
    use_f = F.col(_FALLBACK_STATE).isin("no_primary", "fallback_hit", "both_missed")
    url_used = F.when(F.col(_FALLBACK_STATE).isin("no_primary", "fallback_hit"), fb).otherwise(prim)

    def pick(c: str) -> Column:
        return F.when(use_f, F.col("f_" + c)).otherwise(F.col("p_" + c))

    return j.select(
        *entities.columns,
        url_used.alias("url_used"),
        pick("date").alias("last_refresh_date"),
        (pick("date").isNotNull() & (pick("date") != "")).alias("date_found"),
        pick("source").alias("date_source"),
        pick("tier").alias("tier_used"),
        pick("tiers_attempted").alias("tiers_attempted"),
        pick("reason").alias("tier_failed_reason"),
        _FALLBACK_STATE,
        *[F.col("p_" + c) for c in cols],
        *[F.col("f_" + c) for c in cols],
    )
