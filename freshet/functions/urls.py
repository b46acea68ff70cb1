"""Column expressions over URLs: cleaning, parts and classification.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and need no Python worker.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")

# Path substrings (of lower-cased '<path>?<query>') that mark catalog, browse
# and search listings, which hold many datasets and so no single date.
CATALOG_MARKERS = ("category=", "/browse", "/search")

# Hosts whose plain-http links are rewritten to https when cleaning.
HTTPS_REWRITE_PREFIXES = ("http://www.fbi.gov", "http://fbi.gov")

#: Host of the catalog's own knowledge-graph site; its bare home page carries
#: no refresh signal.  A deployment passes its real host.
DEFAULT_KG_SITE_HOST = "kgsite.example"


def let(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once per row.

    Binding through a one-element ``transform`` keeps a long chain of
    expressions from being copied into every place that reads it, which would
    multiply both the generated code and the work per row.
    """
    return F.get(F.transform(F.array(value), fn), 0)


def strip_ws(c: Column) -> Column:
    """Trim Unicode white space (tabs and line breaks included) at both ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def url_candidates(raw: Column) -> Column:
    """The ordered list of clean candidate URLs in one raw URL field.

    Trim, strip surrounding double quotes, trim again.  A value with a comma is
    split on every comma, parts trimmed and empty parts dropped; otherwise a
    plain-http link to a rewritten host becomes https.  Only parts starting
    with lower-case ``http`` are kept; nothing else is changed.
    """
    def candidates(s: Column) -> Column:
        parts = F.filter(F.transform(F.split(s, ",", -1), strip_ws), lambda p: p != F.lit(""))
        rewrite = F.lit(False)
        for prefix in HTTPS_REWRITE_PREFIXES:
            rewrite = rewrite | s.startswith(prefix)
        single = F.when(rewrite, F.concat(F.lit("https://"), F.substring(s, 8, 1 << 30))).otherwise(s)
        return F.filter(F.when(s.contains(","), parts).otherwise(F.array(single)), lambda p: p.startswith("http"))

    unquoted = strip_ws(F.btrim(strip_ws(raw), F.lit('"')))
    return F.when(raw.isNull(), F.array().cast("array<string>")).otherwise(let(unquoted, candidates))


def url_path(url: Column) -> Column:
    """The path: after the authority, up to '?' or '#'."""
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def url_query(url: Column) -> Column:
    """The query: after the first '?', up to '#'; '' when absent."""
    return F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)


def url_authority(url: Column) -> Column:
    """Lower-cased authority (host and port) between '://' and '/', '?' or '#'."""
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def is_catalog_url(url: Column) -> Column:
    """True for catalog, browse and search listing URLs."""
    hay = F.lower(F.concat(url_path(url), F.lit("?"), url_query(url)))
    out = F.lit(False)
    for marker in CATALOG_MARKERS:
        out = out | hay.contains(marker)
    return out


def is_site_home(url: Column, host: str = DEFAULT_KG_SITE_HOST) -> Column:
    """True when the URL is the bare home page of ``host`` (optional www. and '/')."""
    pattern = r"(?i)^https?://(www\.)?" + re.escape(host) + r"/?$"
    return strip_ws(url).rlike(pattern)


def lower_path_ends_with(url: Column, suffixes: tuple[str, ...]) -> Column:
    """True when the lower-cased path ends with one of ``suffixes``."""
    p = F.lower(url_path(url))
    out = F.lit(False)
    for s in suffixes:
        out = out | p.endswith(s)
    return out


def percent_decode_keep_plus(c: Column) -> Column:
    """Percent-decode a string, keeping '+' as a literal plus sign."""
    return F.coalesce(F.try_url_decode(F.regexp_replace(c, r"\+", "%2B")), c)


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

# Unicode white space as RE2 spells it (Java's (?U)\s).
_SQL_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"
def _sql_strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _SQL_WS + "+|" + _SQL_WS + "+$', '', 'g')"


def url_candidates_sql(value: str) -> str:
    """DuckDB expression equal to ``url_candidates`` of the column named ``value``."""
    s = _sql_strip("regexp_replace(" + _sql_strip(value) + ", '^\"+|\"+$', '', 'g')")
    parts = ("list_filter(list_transform(string_split(" + s + ", ','), lambda x: " + _sql_strip("x")
             + "), lambda x: x <> '')")
    single = ("[CASE WHEN starts_with(" + s + ", 'http://www.fbi.gov') OR starts_with(" + s
              + ", 'http://fbi.gov') THEN 'https://' || substr(" + s + ", 8) ELSE " + s + " END]")
    chosen = "CASE WHEN contains(" + s + ", ',') THEN " + parts + " ELSE " + single + " END"
    return ("CASE WHEN " + value + " IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter(" + chosen
            + ", lambda x: starts_with(x, 'http')) END")


URL_CANDIDATES_SQL = "SELECT subject_id, " + url_candidates_sql("value") + " AS candidates FROM graph_nodes"

NODE_URLS_SQL = "SELECT DISTINCT unnest(" + url_candidates_sql("value") + ") AS url FROM graph_nodes"

IS_CATALOG_SQL = (
    "(contains(lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1) || '?' || "
    "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)), 'category=') OR "
    "contains(lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1) || '?' || "
    "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)), '/browse') OR "
    "contains(lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://[^/?#]*)?([^?#]*)', 1) || '?' || "
    "regexp_extract(url, '^[^?#]*\\?([^#]*)', 1)), '/search'))"
)

FLAG_CATALOG_URLS_SQL = "SELECT url, " + IS_CATALOG_SQL + " AS is_catalog FROM (" + NODE_URLS_SQL + ") u"

FLAG_UNTRACKABLE_URLS_SQL = (
    "SELECT url, (NOT " + IS_CATALOG_SQL + " AND regexp_matches(" + _sql_strip("url")
    + ", '(?i)^https?://(www\\.)?kgsite\\.example/?$')) AS untrackable FROM (" + NODE_URLS_SQL + ") u"
)
