"""Source-specific handlers: which URLs have a dedicated API, and what to request.

A handler is a rule (name, URL pattern, request builder).  ``route_urls``
applies the enabled rules in order as one ``CASE WHEN`` chain, so routing a
URL table is a narrow projection.  Hosts are parameters: a deployment points
them at the real services, tests at stand-in hosts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field as dc_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.dates import as_date
from freshet.functions.urls import percent_decode_keep_plus, strip_ws, url_authority, url_path

LIVE = "live"
LEGACY = "legacy"
RECRAWL = "recrawl"


@dataclass(frozen=True)
class Hosts:
    """Host names of the services the handlers call."""

    kb_site: str = "kb.example"
    kb_query: str = "https://query.kb.example/"
    climate_site: str = "nccs.nasa.gov"
    climate_api: str = "https://cmr.earthdata.nasa.gov/search/collections.json"
    hdx_site: str = "data.humdata.org"
    hdx_api: str = "https://data.humdata.org/api/3/action/package_show"
    portal_site: str = "ndap.niti.gov.in"
    portal_api: str = "https://api.portal.example/v1/openapi"
    code_host: str = "code.forgehub.example"
    code_api: str = "api.forgehub.example"
    ftp_site: str = "gaftp.epa.gov"
    # Climate short names the collection search understands.
    climate_products: tuple = dc_field(default=("nex-gddp", "nex-dcp30"))


DEFAULT_HOSTS = Hosts()

# Handler names in dispatch order.
HANDLER_ORDER = ("kb_home", "climate_collection", "hdx_package", "portal_snippet", "code_tree", "ftp_listing")
LIVE_HANDLERS = ("code_tree",)
RECRAWL_HANDLERS = ("kb_home", "code_tree")


def is_kb_home(url: Column, hosts: Hosts = DEFAULT_HOSTS) -> Column:
    """True for the knowledge base's bare home page and for its main wiki page."""
    site = url_authority(url).isin(hosts.kb_site, "www." + hosts.kb_site)
    page = F.lower(F.trim(F.regexp_replace(url, "^[^:]*://[^/]*", ""), F.lit("/")))
    main = page.startswith("wiki/") & page.endswith(":main_page") & (F.size(F.split(page, "/")) == 2)
    return site & F.lower(url).startswith("http") & ((page == "") | main)


def code_tree_parts(url: Column, hosts: Hosts = DEFAULT_HOSTS) -> Column:
    """``[owner, repo, 'tree', ref, path...]`` of ``https://<host>/<owner>/<repo>/tree/<ref>/<path>``, else null.

    A query, a fragment and closing slashes are not part of the path.
    """
    parts = F.split(F.trim(url_path(url), F.lit("/")), "/")
    fits = F.lower(url).startswith("https://") & (url_authority(url) == hosts.code_host) & (F.size(parts) >= 5)
    return F.when(fits & (F.get(parts, 2) == "tree") & ~F.array_contains(F.slice(parts, 1, 4), ""), parts)


def _rules(hosts: Hosts) -> dict[str, tuple[Column, Column]]:
    u = F.col("url")
    su = strip_ws(u)
    tree = code_tree_parts(su, hosts)
    hdx = re.escape(hosts.hdx_site) + r"/dataset/([\w-]+)"
    portal = re.escape(hosts.portal_site) + r"/dataset/(\d+)"
    lower = F.lower(u)
    product = F.lit(None).cast("string")
    for p in hosts.climate_products:
        product = F.when(product.isNull() & lower.contains(p), F.lit(p)).otherwise(product)
    decoded_path = percent_decode_keep_plus(F.array_join(F.slice(tree, 5, F.size(tree)), "/"))
    return {
        "kb_home": (is_kb_home(su, hosts), F.lit(hosts.kb_query)),
        "climate_collection": (
            u.contains(hosts.climate_site) & product.isNotNull(),
            F.concat(F.lit(hosts.climate_api + "?short_name="), F.upper(product)),
        ),
        "hdx_package": (
            u.rlike("(?U)" + hdx),
            F.concat(F.lit(hosts.hdx_api + "?id="), F.regexp_extract(u, "(?U)" + hdx, 1)),
        ),
        "portal_snippet": (
            u.rlike(portal),
            F.concat(F.lit(hosts.portal_api + "?dataset_id="), F.regexp_extract(u, portal, 1)),
        ),
        "code_tree": (
            tree.isNotNull(),
            F.concat(
                F.lit(f"https://{hosts.code_api}/repos/"),
                F.get(tree, 0), F.lit("/"), F.get(tree, 1),
                F.lit("/commits?path="), decoded_path, F.lit("&per_page=1"),
            ),
        ),
        "ftp_listing": (u.contains(hosts.ftp_site), u),
    }


def enabled_handlers(profile: str) -> tuple[str, ...]:
    return {LIVE: LIVE_HANDLERS, RECRAWL: RECRAWL_HANDLERS}.get(profile, HANDLER_ORDER)


def route_urls(urls: DataFrame, profile: str = LIVE, hosts: Hosts = DEFAULT_HOSTS) -> DataFrame:
    """The first enabled handler matching each URL, with the request URL it builds.

    ``urls`` has a ``url`` column; URLs no handler matches give no row.
    """
    rules = _rules(hosts)
    handler = F.lit(None).cast("string")
    request = F.lit(None).cast("string")
    for name in reversed(enabled_handlers(profile)):
        cond, req = rules[name]
        handler = F.when(cond, F.lit(name)).otherwise(handler)
        request = F.when(cond, req).otherwise(request)
    return (
        urls.select("url", handler.alias("handler"), request.alias("request_url"))
        .filter(F.col("handler").isNotNull())
    )


def request_key(url: Column) -> Column:
    """Comparable form of a request URL: percent-decoded with '+' kept."""
    return percent_decode_keep_plus(url)


def requested_dates(routed: DataFrame, dates: DataFrame) -> DataFrame:
    """``(url, date, source)`` for routed URLs whose request was answered with a date.

    ``dates`` has ``url, date, source`` of stored requests, and ``handler`` where
    handlers differ.  Requests match however their paths are encoded; of several
    stored forms the one written like the request counts, then the newest date.
    """
    on = ["_request", "handler"] if "handler" in dates.columns else ["_request"]
    stored = dates.withColumn("_request", request_key(F.col("url"))).withColumnRenamed("url", "_stored")
    both = routed.select("url", "handler", "request_url").withColumn("_request", request_key(F.col("request_url"))).join(stored, on)
    best = F.max_by(F.struct("date", "source"), F.struct(F.col("_stored") == F.col("request_url"), "date", "_stored"))
    return both.groupBy("url").agg(best.alias("best")).select("url", "best.*")


# A survey table id with a five-year vintage, such as ACSST5Y2022.
VINTAGE_PATTERN = r"[A-Z]{2,6}5Y(\d{4})"
SOURCE_VINTAGE = "url:tid-vintage-year"


def vintage_years(urls: DataFrame, as_of=None) -> DataFrame:
    """The vintage year written in a URL's table id, when in 2000 .. year(as_of) + 1."""
    hi = as_date(as_of)
    year = F.regexp_extract(F.col("url"), VINTAGE_PATTERN, 1)
    return (
        urls.select("url", year.alias("year"))
        .filter((F.col("year") != "") & F.col("year").cast("int").between(2000, hi.year + 1))
        .select("url", "year", F.lit(SOURCE_VINTAGE).alias("source"))
    )


#: Tells a home page by its URL, and names the URL whose header stands in for it.
RedirectRule = tuple[Callable[[Column], Column], str]


def default_redirect_rules(hosts: Hosts = DEFAULT_HOSTS) -> list[RedirectRule]:
    """The stand-in URLs of dateless home pages."""
    return [(lambda url: is_kb_home(url, hosts), hosts.kb_query)]


def redirect_header_dates(urls: DataFrame, header: DataFrame, rules: list[RedirectRule] | None = None) -> DataFrame:
    """Dates for home pages taken from the Last-Modified header of a stand-in URL.

    ``urls`` has ``url``; ``header`` is ``header_dates`` output.  The rule table
    is tiny and fixed, so it is applied as an ordered expression; the join to
    the header dates is an equi-join on the stand-in URL.
    """
    rules = rules if rules is not None else default_redirect_rules()
    stand_in = F.lit(None).cast("string")
    for is_home, target in reversed(rules):
        stand_in = F.when(is_home(strip_ws(F.col("url"))), F.lit(target)).otherwise(stand_in)
    routed = urls.select("url", stand_in.alias("stand_in")).filter(F.col("stand_in").isNotNull())
    h = header.select(F.col("url").alias("stand_in"), "date")
    return routed.join(h, "stand_in").select(
        "url",
        "date",
        F.concat(F.lit("Last-Modified header (via "), F.col("stand_in"), F.lit(")")).alias("source"),
        F.lit(1).cast("long").alias("tier"),
        F.lit("0").alias("tiers_attempted"),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

def _vintage_sql() -> str:
    from freshet.operators.entities import USABLE_ENTITIES_SQL

    urls = ("SELECT DISTINCT u AS url FROM (SELECT unnest([primary_url, fallback_url]) AS u FROM ("
            + USABLE_ENTITIES_SQL + ") e) x WHERE u <> ''")
    return (
        "SELECT url, year, 'url:tid-vintage-year' AS source FROM (SELECT url, regexp_extract(url, '"
        + VINTAGE_PATTERN + "', 1) AS year FROM (" + urls + ") u) v "
        "WHERE year <> '' AND CAST(year AS INTEGER) BETWEEN 2000 AND 2027"
    )


VINTAGE_YEARS_SQL = _vintage_sql()
