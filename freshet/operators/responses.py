"""Date evidence read from stored HTTP exchanges.

``responses`` holds one row per stored request.  A URL can have several rows
(other method, variant or fetch time), so each extractor first picks one row
per URL -- the latest ``fetched_at``, ties to the larger ``response_id`` --
with a partial hash aggregate, then reads that row with built-in JSON, map
and regex expressions.  Nothing here runs Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.dates import as_date, normalize_date, strict_iso_date
from freshet.functions.replies import field, json_object, parse_json, variant_type
from freshet.functions.urls import lower_path_ends_with, url_path
from freshet.operators.ordering import pick_latest

# Paths whose Last-Modified header describes a file copy, not the data.
HEADER_SKIP_SUFFIXES = (".pdf", ".xlsx", ".xls")
# Minimum age of a Last-Modified date, in days.
HEADER_MIN_AGE_DAYS = 14

# Key spellings of an update stamp in portal snippet payloads, in priority order.
NESTED_DATE_KEYS = ("last_updated", "lastUpdated", "updated_at", "updatedAt")

SOURCE_COMMITS = "github-commits-api:{kind}"
SOURCE_CMR = "nasa-cmr:revision-date"
SOURCE_CKAN = "humdata-ckan:metadata_modified"
SOURCE_NESTED = "ndap-api:{key}"
SOURCE_LISTING = "epa-ftp:directory-listing"
SOURCE_HEADER = "Last-Modified header"


def _order() -> list[Column]:
    return [F.col("fetched_at"), F.col("response_id")]


def latest_responses(responses: DataFrame, method: str | None = None, variant: str | None = None,
                     with_body: bool = False, where: Column | None = None,
                     cols: tuple[str, ...] = ("url", "response_id", "fetched_at", "status", "content_type",
                                              "headers", "body")) -> DataFrame:
    """The latest stored exchange per URL among the rows that pass the filters.

    Only ``cols`` travel through the aggregation, so a header lookup does
    not move bodies and a body lookup does not move header maps.
    """
    df = responses
    if method:
        df = df.filter(F.col("method") == method)
    if variant:
        df = df.filter(F.col("variant") == variant)
    if with_body:
        df = df.filter(F.col("body").isNotNull())
    if where is not None:
        df = df.filter(where)
    return pick_latest(df.select(*cols), ["url"], _order())


def text_pages(responses: DataFrame) -> DataFrame:
    """Every raw GET response with a text or HTML body.

    The content type must be null, empty, or contain ``html`` or ``text``;
    the status is not checked, so error pages are read like any page.
    """
    ct = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    texty = (ct == "") | ct.contains("html") | ct.contains("text")
    return responses.filter((F.col("method") == "GET") & (F.col("variant") == "raw") & F.col("body").isNotNull() & texty)


def text_responses(responses: DataFrame) -> DataFrame:
    """The latest of each URL's ``text_pages``."""
    return latest_responses(text_pages(responses), cols=("url", "response_id", "fetched_at", "status", "body")).drop("fetched_at")


def header_values(responses: DataFrame, as_of=None) -> DataFrame:
    """Validated Last-Modified dates of each URL's latest HEAD exchange, before the age check."""
    skip = lower_path_ends_with(F.col("url"), HEADER_SKIP_SUFFIXES)
    head = latest_responses(responses.filter(~skip), "HEAD", cols=("url", "response_id", "fetched_at", "headers"))
    lm = F.try_element_at(F.col("headers"), F.lit("last-modified"))
    value = F.when(lm.isNotNull() & (lm != ""), lm).otherwise(
        F.try_element_at(F.col("headers"), F.lit("x-last-modified"))
    )
    return head.select("url", normalize_date(value, as_of).alias("date")).filter(F.col("date").isNotNull())


def header_dates(responses: DataFrame, as_of=None, min_age_days: int = HEADER_MIN_AGE_DAYS) -> DataFrame:
    """Last-Modified date of each URL, kept only when at least ``min_age_days`` old."""
    hi = as_date(as_of)
    vals = header_values(responses, hi)
    return vals.filter(F.datediff(F.lit(hi), F.col("date")) >= min_age_days).select(
        "url", "date", F.lit(SOURCE_HEADER).alias("source")
    )


def _ok_json(status: Column) -> Column:
    return status == 200


def _json_object_get() -> Column:
    """A cheap check: a 200 response whose body starts like a JSON object."""
    return (F.col("status") == 200) & F.coalesce(F.ltrim(F.col("body")).startswith("{"), F.lit(False))


def latest_passing(responses: DataFrame, method: str | None, check: Column,
                   cols: tuple[str, ...] = ("url", "response_id", "status", "body")) -> DataFrame:
    """Each URL's latest exchange, kept only when it passes ``check``.

    The latest exchange is chosen on small rows (id, time and the check's
    outcome), so bodies never travel through that aggregation; bodies are
    then read only for the chosen exchanges that pass, by a semi-join on the
    response id.
    """
    base = responses if method is None else responses.filter(F.col("method") == method)
    flagged = base.select("url", "response_id", "fetched_at", F.coalesce(check, F.lit(False)).alias("_ok"))
    chosen = pick_latest(flagged, ["url"], _order()).filter(F.col("_ok")).select("response_id")
    return base.filter(check).join(chosen, "response_id", "left_semi").select(*cols)


def commit_dates(responses: DataFrame, as_of=None) -> DataFrame:
    """Newest commit date from stored commit-history API responses.

    Reads the URL's latest exchange; status must be 200 and the body a
    non-empty JSON array.  The committer date wins over the author date; its
    first ten characters must be a valid date.
    """
    # The plain search comes first, as it rules out most URLs at little cost.
    is_commits = (
        F.col("url").contains("/commits") & url_path(F.col("url")).rlike(r"/repos/[^/]+/[^/]+/commits$") & F.col("url").rlike(r"[?&]path=")
    )
    latest = latest_passing(responses.filter(is_commits), None, F.col("status") == 200)
    v = parse_json(F.col("body"))
    first = F.when(variant_type(v) == "ARRAY", F.try_variant_get(v, "$[0]", "variant"))
    committer = F.try_variant_get(first, "$.commit.committer.date", "variant")
    committer = F.when(variant_type(committer) == "STRING", F.try_variant_get(committer, "$", "string"))
    author = field(first, "$.commit.author.date")
    use_committer = committer.isNotNull() & (committer != "")
    raw = F.when(use_committer, committer).otherwise(author)
    kind = F.when(use_committer, F.lit("committer")).otherwise(F.lit("author"))
    d = strict_iso_date(F.substring(raw, 1, 10), as_of)
    return (
        latest.filter(_ok_json(F.col("status")))
        .select("url", d.alias("date"), F.format_string(SOURCE_COMMITS.replace("{kind}", "%s"), kind).alias("source"))
        .filter(F.col("date").isNotNull())
    )


def cmr_revision_dates(responses: DataFrame, as_of=None) -> DataFrame:
    """``items[0].meta.revision-date`` of a collection-search record."""
    latest = latest_passing(responses, "GET", _json_object_get())
    v = json_object(F.col("body"))
    value = field(v, "$.items[0].meta['revision-date']")
    return (
        latest.filter(_ok_json(F.col("status")))
        .select("url", normalize_date(value, as_of).alias("date"), F.lit(SOURCE_CMR).alias("source"))
        .filter(F.col("date").isNotNull())
    )


def ckan_modified_dates(responses: DataFrame, as_of=None) -> DataFrame:
    """``result.metadata_modified`` of a package record whose ``success`` is exactly true."""
    latest = latest_passing(responses, "GET", _json_object_get())
    v = json_object(F.col("body"))
    success = F.try_variant_get(v, "$.success", "variant")
    ok = (variant_type(success) == "BOOLEAN") & F.coalesce(F.try_variant_get(v, "$.success", "boolean"), F.lit(False))
    value = field(v, "$.result.metadata_modified")
    return (
        latest.filter(_ok_json(F.col("status")) & ok)
        .select("url", normalize_date(value, as_of).alias("date"), F.lit(SOURCE_CKAN).alias("source"))
        .filter(F.col("date").isNotNull())
    )


_STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNumericLeadingZeros": "false"}


def nested_key_dates(responses: DataFrame, as_of=None, keys: tuple[str, ...] = NESTED_DATE_KEYS) -> DataFrame:
    """First valid update stamp under any key spelling, top level first, then nested objects.

    The payload is read as an ordered map of typed values, so nested objects are
    tried in document order and a text that looks like an object is none.  Only strict JSON objects count.
    """
    latest = latest_passing(responses, "GET", _json_object_get())
    body = F.col("body")
    strict_obj = F.when(variant_type(parse_json(body)) == "OBJECT", body)
    top = F.from_json(strict_obj, "map<string,variant>", _STRICT)

    def firsts(m: Column) -> Column:
        tries = [F.struct(F.lit(k).alias("key"), normalize_date(F.try_variant_get(F.try_element_at(m, F.lit(k)), "$", "string"), as_of).alias("date"))
                 for k in keys]
        return F.filter(F.array(*tries), lambda t: t["date"].isNotNull())

    nested_maps = F.transform(
        F.filter(F.map_values(top), lambda value: variant_type(value) == "OBJECT"),
        lambda value: value.cast("map<string,variant>"),
    )
    nested = F.flatten(F.transform(nested_maps, firsts))
    hit = F.get(F.concat(firsts(top), nested), 0)
    return (
        latest.filter(_ok_json(F.col("status")) & top.isNotNull())
        .select("url", hit.alias("hit"))
        .filter(F.col("hit").isNotNull())
        .select("url", F.col("hit.date").alias("date"),
                F.format_string(SOURCE_NESTED.replace("{key}", "%s"), F.col("hit.key")).alias("source"))
    )


# A listing stamp: ISO date then white space and HH:MM.
LISTING_ISO_STAMP = r"(\d{4}-\d{2}-\d{2})\s+\d{2}:\d{2}"
# The US listing style: M/D/YYYY then a time.
LISTING_MDY_STAMP = r"(\d{1,2}/\d{1,2}/\d{4})\s+\d{1,2}:\d{2}"


def listing_dates(responses: DataFrame, as_of=None, mdy: bool = False) -> DataFrame:
    """Latest valid stamp of a directory listing page (path ends with '/', body has 'Index of')."""
    listing = (F.col("status") == 200) & F.col("body").contains("Index of")
    latest = latest_passing(responses.filter(url_path(F.col("url")).endswith("/")), "GET", listing)
    stamps = F.regexp_extract_all(F.col("body"), F.lit(LISTING_ISO_STAMP), 1)
    if mdy:
        stamps = F.concat(stamps, F.regexp_extract_all(F.col("body"), F.lit(LISTING_MDY_STAMP), 1))
    dates = F.filter(F.transform(stamps, lambda s: normalize_date(s, as_of)), lambda d: d.isNotNull())
    return (
        latest.filter(_ok_json(F.col("status")) & F.col("body").contains("Index of"))
        .select("url", F.array_max(dates).alias("date"), F.lit(SOURCE_LISTING).alias("source"))
        .filter(F.col("date").isNotNull())
    )


def api_dates(responses: DataFrame, as_of=None) -> DataFrame:
    """All payload extractors together: commit, collection, package, snippet and listing dates."""
    return (
        commit_dates(responses, as_of)
        .unionByName(cmr_revision_dates(responses, as_of))
        .unionByName(ckan_modified_dates(responses, as_of))
        .unionByName(nested_key_dates(responses, as_of))
        .unionByName(listing_dates(responses, as_of))
    )


# ---------------------------------------------------------------- failed requests


def passing_failure(status: int | None) -> bool:
    """Whether a request that ended so may work later: no status, too many requests, or a server's fault."""
    return status is None or status == 429 or 500 <= status <= 599


def open_failures(exchanges: DataFrame) -> DataFrame:
    """Requests (``url``, ``method``, ``variant``) whose last attempt failed for a passing reason.

    Attempts are ordered by time, then id, then ``source`` where two tables
    are read together.  ``n_failures``, ``first_failure`` and ``last_failure``
    cover the attempts since the last answer, ``last_answer``; any other status is an answer, 403 and 404 included.
    """
    request = ["url", "method", "variant"]
    source = F.col("source") if "source" in exchanges.columns else F.lit(0)
    status = F.col("status")
    failed = status.isNull() | (status == 429) | status.between(500, 599)
    tried = exchanges.select(
        *request, F.struct("fetched_at", "response_id", source.alias("source")).alias("at"), failed.alias("failed"),
        F.coalesce(status.cast("string"), "error", F.lit("")).alias("outcome"),
    )
    answered = tried.groupBy(*request).agg(F.max(F.when(~F.col("failed"), F.col("at"))).alias("answer"))
    since = tried.join(answered, request).where(F.col("answer").isNull() | (F.col("at") > F.col("answer")))
    return since.groupBy(*request).agg(
        F.count("*").alias("n_failures"), F.min("at.fetched_at").alias("first_failure"), F.max("at.fetched_at").alias("last_failure"),
        F.max_by("outcome", "at").alias("outcome"), F.first("answer.fetched_at").alias("last_answer"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

TEXT_RESPONSES_SQL = """
SELECT url, response_id, status, body FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM responses
  WHERE method = 'GET' AND variant = 'raw' AND body IS NOT NULL
    AND (content_type IS NULL OR content_type = '' OR lower(content_type) LIKE '%html%'
         OR lower(content_type) LIKE '%text%')) x
WHERE rn = 1
"""

OPEN_FAILURES_SQL = """
WITH tried AS (SELECT *, 0 AS source FROM responses UNION ALL SELECT *, 1 AS source FROM followup_responses),
ordered AS (SELECT *, row_number() OVER (PARTITION BY url, method, variant ORDER BY fetched_at, response_id, source) AS n,
  status IS NULL OR status = 429 OR status BETWEEN 500 AND 599 AS failed FROM tried),
answered AS (SELECT url, method, variant, coalesce(max(n) FILTER (WHERE NOT failed), 0) AS last,
  arg_max(fetched_at, n) FILTER (WHERE NOT failed) AS last_answer FROM ordered GROUP BY url, method, variant)
SELECT o.url, o.method, o.variant, count(*) AS n_failures, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
  arg_max(coalesce(CAST(status AS VARCHAR), error, ''), n) AS outcome, any_value(last_answer) AS last_answer
FROM ordered o JOIN answered a ON a.url = o.url AND a.method = o.method AND a.variant = o.variant AND o.n > a.last
GROUP BY o.url, o.method, o.variant
"""
