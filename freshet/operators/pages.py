"""Dates read from stored web pages.

``parse_pages`` is the one Python step: a stdlib HTML splitter run through
``mapInArrow`` that turns each page into visible text, JSON-LD blocks, meta
tags and links.  Every extractor after it is a column expression over that
parsed row (array higher-order functions, VARIANT lookups and regexes), so
choosing a page's date -- JSON-LD, then meta tags, then the daily title, then
body text -- is one narrow projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
)

from freshet.functions.dates import as_date, let, normalize_date
from freshet.functions.html import page_slices, split_page
from freshet.functions.replies import parse_json, variant_type
from freshet.functions.urls import strip_ws, url_path
from freshet.operators.responses import latest_responses

META_TYPE = ArrayType(StructType([StructField("name", StringType()), StructField("content", StringType())]))
LINK_TYPE = ArrayType(
    StructType([StructField("href", StringType()), StructField("text", StringType()), StructField("resolved", StringType())])
)
PARSED_FIELDS = [
    StructField("text", StringType()),
    StructField("jsonld", ArrayType(StringType())),
    StructField("metas", META_TYPE),
    StructField("links", LINK_TYPE),
]

# ---------------------------------------------------------------- parsing


def parse_pages(pages: DataFrame, keep: tuple[str, ...] = ("url",)) -> DataFrame:
    """Split each page (``url``, ``body``) into text, JSON-LD blocks, meta tags and links.

    ``keep`` names the input columns carried through unchanged.  A worker
    parses and hands on a slice of pages at a time, so its memory depends
    neither on the rows of an Arrow batch nor on the table.
    """
    keep = tuple(dict.fromkeys(("url",) + tuple(keep)))
    out_schema = StructType([pages.schema[c] for c in keep] + PARSED_FIELDS)
    text = pa.string()
    kinds = {
        "text": text, "jsonld": pa.list_(text), "metas": pa.list_(pa.struct([("name", text), ("content", text)])),
        "links": pa.list_(pa.struct([("href", text), ("text", text), ("resolved", text)])),
    }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in page_slices(batch):
                rows = [split_page(h.as_py(), u.as_py()) for h, u in zip(part["body"], part["url"], strict=True)]
                parsed = [pa.array([row[name] for row in rows], kind) for name, kind in kinds.items()]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), *parsed], [*keep, *kinds])

    inputs = list(keep) + ([] if "body" in keep else ["body"])
    return pages.select(*inputs).mapInArrow(run, out_schema)


# ---------------------------------------------------------------- JSON-LD

JSONLD_KEYS = ("dateModified", "datePublished", "dateCreated")
_NUMERIC = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _truthy(x: Column) -> Column:
    """A present JSON value that is not null, '', [], {}, false or zero."""
    t = variant_type(x)
    zero = t.isin(*_NUMERIC) & (F.try_variant_get(x, "$", "double") == 0)
    return (
        x.isNotNull()
        & ~F.coalesce(F.is_variant_null(x), F.lit(True))
        & ~F.to_json(x).isin('""', "[]", "{}", "false")
        & ~F.coalesce(zero, F.lit(False))
    )


def _jsonld_block_candidates(v: Column) -> Column:
    """``array<struct(raw, source)>`` of one JSON-LD block, in key order.

    Keys are tried in order; the top-level value is used when present and
    non-empty, else that key of the first object in a ``@graph`` list.  A value
    that is not a string abandons the block, so later keys get a null ``raw``.  A block that is not a JSON object gives nulls.
    ``v`` is the block already parsed as a VARIANT (null when malformed).
    """
    obj = variant_type(v) == "OBJECT"
    g = F.try_variant_get(v, "$['@graph']", "variant")
    g0 = F.try_variant_get(v, "$['@graph'][0]", "variant")
    graph_ok = (variant_type(g) == "ARRAY") & (variant_type(g0) == "OBJECT")
    out = []
    stopped = ~obj
    for key in JSONLD_KEYS:
        top = F.try_variant_get(v, f"$['{key}']", "variant")
        from_graph = F.try_variant_get(g0, f"$['{key}']", "variant")
        use_top = _truthy(top)
        val = F.when(use_top, top).when(graph_ok, from_graph)
        is_str = variant_type(val) == "STRING"
        raw = F.when(~stopped & is_str, F.try_variant_get(val, "$", "string"))
        out.append(F.struct(raw.alias("raw"), F.lit(f"json-ld:{key}").alias("source")))
        stopped = stopped | (_truthy(val) & ~is_str)
    return F.array(*out)


def _first_valid(cands: Column, as_of) -> Column:
    """First candidate (array order) whose ``raw`` text is a valid date: ``struct(date, source)``."""
    judged = F.transform(cands, lambda c: F.struct(normalize_date(c["raw"], as_of).alias("date"), c["source"].alias("source")))
    return F.get(F.filter(judged, lambda t: t["date"].isNotNull()), 0)


def jsonld_hit(jsonld: Column, as_of=None) -> Column:
    """First block (document order), then first key, that yields a valid date."""
    blocks = F.transform(F.coalesce(jsonld, F.array().cast("array<string>")), parse_json)
    cands = F.flatten(F.transform(blocks, _jsonld_block_candidates))
    return _first_valid(cands, as_of)


# ---------------------------------------------------------------- meta tags

META_NAMES = ("cdc:last_updated", "cdc:last_reviewed", "dcterms.modified", "dc.date", "dcterms.date")


def meta_hit(metas: Column, as_of=None, names: tuple[str, ...] = META_NAMES) -> Column:
    """First name (priority order) whose first matching tag holds a valid date."""
    def named(n: str):
        return lambda m: m["name"].rlike("(?i)" + n)

    cands = F.array(*[
        F.struct(F.get(F.filter(metas, named(n)), 0)["content"].alias("raw"), F.lit(f"meta:{n}").alias("source"))
        for n in names
    ])
    return _first_valid(cands, as_of)


# ---------------------------------------------------------------- daily feeds

def _any_of(phrases) -> str:
    """A pattern for any of the phrases, longest first, with any white space between words."""
    ordered = sorted(phrases, key=len, reverse=True)
    return "(?:" + "|".join(r"\s+".join(p.split()) for p in ordered) + ")"


# URL fragments of continuously updated rate-release feeds (the US central
# bank's H.15 pages, plus a stand-in used by tests).
DAILY_ALLOW_LIST = (
    "federalreserve.gov/releases/h15",
    "federalreserve.gov/datadownload/choose.aspx?rel=h15",
    "reservebank.example/releases/h15",
)
#: How a page near its top announces a new release each day.
DAILY_PHRASE = "(?iU)" + _any_of((r"\(daily\)", "updated daily", "updated every business day", "updated each business day"))
_LONG_DATE = r"\p{L}+\s+\d{1,2},?\s*\d{4}"
# The release date that a daily page writes behind its cadence mark.
DAILY_TITLE = rf"(?iU)\(daily\)\s*-\s*({_LONG_DATE})"
HEAD_CHARS = 1000


def allow_listed(url: Column, allow: tuple[str, ...] = DAILY_ALLOW_LIST) -> Column:
    low = F.lower(url)
    out = F.lit(False)
    for frag in allow:
        out = out | low.contains(frag)
    return out


def is_daily(url: Column, text: Column, allow: tuple[str, ...] = DAILY_ALLOW_LIST) -> Column:
    return allow_listed(url, allow) & F.coalesce(F.substring(text, 1, HEAD_CHARS).rlike(DAILY_PHRASE), F.lit(False))


def daily_title_hit(text: Column, daily: Column, as_of=None) -> Column:
    d = normalize_date(F.regexp_extract(F.substring(text, 1, HEAD_CHARS), DAILY_TITLE, 1), as_of)
    return let(d, lambda x: F.when(daily & x.isNotNull(), F.struct(
        x.alias("date"), F.lit("body-text:title-date (daily-cadence)").alias("source"), F.lit("daily").alias("cadence")
    )))


# ---------------------------------------------------------------- body text

BODY_CHARS = 20_000
BODY_MIN_AGE_DAYS = 7
WINDOW_CHARS = 25
# Phrases that announce a refresh of the data: an opening and the words that may follow it.
UPDATE_PHRASES = {
    "last": ("updated", "update", "modified", "refreshed", "refresh", "revised", "revise"),
    "data": ("as of", "updated", "update", "through", "released", "release", "published", "publish"),
    "dataset": ("released", "release", "published", "publish"),
    "": ("updated", "update", "as of"),
}
# What may stand between "data released" and its date.
RELEASE_LINK = "on"
# Wording about the page's own revision time rather than the data's.
PAGE_WORDS = ("page", "html", "web", "website", "last")
REVISION_WORDS = ("revised", "updated", "modified")


def _update_phrases() -> list[str]:
    plain = [f"{opening} {word}".strip() for opening, words in UPDATE_PHRASES.items() for word in words]
    return plain + [f"{p} {RELEASE_LINK}" for p in plain if p.split()[-1].startswith(("release", "publish"))]


# An update phrase, a separator and a short capture that may be a date.
BODY_TRIGGER = r"(?iU)\b" + _any_of(_update_phrases()) + r"[:\s]+([A-Za-z0-9,\s/-]{4,30})"
PAGE_REVISION = "(?iU)" + _any_of(f"{page} {middle}{word}" for page in PAGE_WORDS for middle in ("", "last ") for word in REVISION_WORDS)


def body_text_hit(text: Column, daily: Column, as_of=None) -> Column:
    """Latest date after an update phrase, skipping page-revision decoys and too-recent dates.

    Matches are found left to right without overlap.  The text before each
    match is rebuilt from ``split`` pieces and earlier matches (three earlier
    matches always cover the 25-character window).
    """
    hi = as_date(as_of)
    body = F.substring(text, 1, BODY_CHARS)
    whole = F.regexp_extract_all(body, F.lit(BODY_TRIGGER), 0)
    caps = F.regexp_extract_all(body, F.lit(BODY_TRIGGER), 1)
    pieces = F.split(body, BODY_TRIGGER, -1)

    def at(arr: Column, i: Column) -> Column:
        return F.when(i >= 0, F.coalesce(F.get(arr, i), F.lit(""))).otherwise(F.lit(""))

    def window(i: Column) -> Column:
        before = F.concat(
            at(pieces, i - 3), at(whole, i - 3), at(pieces, i - 2), at(whole, i - 2),
            at(pieces, i - 1), at(whole, i - 1), at(pieces, i),
        )
        return F.right(before, F.lit(WINDOW_CHARS))

    cutoff = F.date_sub(F.lit(hi), BODY_MIN_AGE_DAYS)

    def judge(c: Column, i: Column) -> Column:
        def keep(d: Column) -> Column:
            return F.when(d.isNotNull() & (daily | (d <= cutoff)) & ~window(i).rlike(PAGE_REVISION), d)
        return let(normalize_date(c, hi), keep)

    best = F.array_max(F.transform(caps, judge))
    return let(best, lambda b: F.when(b.isNotNull(), F.struct(
        b.alias("date"), F.lit("body-text").alias("source"),
        F.when(daily, F.lit("daily")).alias("cadence"),
    )))


# ---------------------------------------------------------------- page date


def page_date_columns(parsed: DataFrame, as_of=None, allow: tuple[str, ...] = DAILY_ALLOW_LIST) -> DataFrame:
    """Adds ``daily`` and one hit column per extractor to a parsed-page frame."""
    hi = as_date(as_of)
    with_daily = parsed.withColumn("daily", is_daily(F.col("url"), F.col("text"), allow))
    return with_daily.select(
        "*",
        jsonld_hit(F.col("jsonld"), hi).alias("h_jsonld"),
        meta_hit(F.col("metas"), hi).alias("h_meta"),
        daily_title_hit(F.col("text"), F.col("daily"), hi).alias("h_daily"),
        body_text_hit(F.col("text"), F.col("daily"), hi).alias("h_body"),
    )


def page_dates_of(parsed: DataFrame, as_of=None, allow: tuple[str, ...] = DAILY_ALLOW_LIST,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """One date per parsed page: JSON-LD, then meta tags, then daily title, then body text."""
    h = page_date_columns(parsed, as_of, allow)
    first = F.when(F.col("h_jsonld").isNotNull(), F.struct(
        F.col("h_jsonld.date").alias("date"), F.col("h_jsonld.source").alias("source"), F.lit(None).cast("string").alias("cadence"))
    ).when(F.col("h_meta").isNotNull(), F.struct(
        F.col("h_meta.date").alias("date"), F.col("h_meta.source").alias("source"), F.lit(None).cast("string").alias("cadence"))
    ).when(F.col("h_daily").isNotNull(), F.col("h_daily")).otherwise(F.col("h_body"))
    return h.select(
        "url", *keep,
        first["date"].alias("date"),
        F.coalesce(first["source"], F.lit("")).alias("source"),
        first["cadence"].alias("cadence"),
    )


def hits_of(parsed: DataFrame, column: str, as_of=None, allow: tuple[str, ...] = DAILY_ALLOW_LIST,
            cadence: bool = False) -> DataFrame:
    """Rows of one extractor (``h_jsonld``, ``h_meta``, ``h_daily`` or ``h_body``).

    Pages without a hit are dropped by exploding a zero- or one-element
    array rather than by a filter, so the extractor's expression is
    evaluated once per page instead of being copied into a filter too.
    """
    h = page_date_columns(parsed, as_of, allow)
    one = h.select("url", F.explode(F.filter(F.array(F.col(column)), lambda x: x.isNotNull())).alias("_h"))
    cols = ["url", F.col("_h.date").alias("date"), F.col("_h.source").alias("source")]
    if cadence:
        cols.append(F.col("_h.cadence").alias("cadence"))
    return one.select(*cols)


def daily_flags(parsed: DataFrame, allow: tuple[str, ...] = DAILY_ALLOW_LIST) -> DataFrame:
    return parsed.select(
        "url",
        allow_listed(F.col("url"), allow).alias("allow_listed"),
        is_daily(F.col("url"), F.col("text"), allow).alias("is_daily"),
    )


# ---------------------------------------------------------------- sub-pages

SUBLINK_LIMIT = 6
# Whole words that make a link promising, and those that rule it out.
SUBLINK_KEYWORDS = (
    "data", "dataset", "download", "release", "latest", "current", "estimate", "statistic", "table", "report",
    "publication", "update", "revise", "revised", "refresh", "access", "result", "file",
)
SUBLINK_SKIP = (
    "contact", "about", "faq", "help", "glossary", "methodology", "privacy", "terms", "login", "sign.?in", "subscribe",
    "newsletter", "feedback", "sitemap", "careers", "news",
)
SUBLINK_SKIP_SUFFIXES = (".pdf", ".zip", ".xlsx", ".csv", ".json", ".xml")
YEAR_PATH = r"(?U)/20\d\d/"


def _whole_word(words: tuple[str, ...]) -> str:
    return r"(?iU)\b" + _any_of(words) + r"\b"


def _netloc(u: Column) -> Column:
    return F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)


def _defrag(u: Column) -> Column:
    return F.when(u.contains("#"), F.regexp_replace(F.regexp_replace(u, "#.*$", ""), r"\?$", "")).otherwise(u)


def ranked_links(url: Column, links: Column, limit: int = SUBLINK_LIMIT) -> Column:
    """The best same-host links of one page as ``array<struct(neg, pos, link, score)>``, best first."""
    indexed = F.transform(links, lambda l, i: F.struct(
        i.alias("pos"), strip_ws(l["href"]).alias("hs"), l["text"].alias("text"), _defrag(l["resolved"]).alias("full")
    ))
    usable = F.filter(indexed, lambda x: (x["hs"] != "") & ~x["hs"].startswith("#") & ~x["hs"].startswith("mailto:")
                      & ~x["hs"].startswith("javascript:") & x["full"].isNotNull())

    def same_site(x: Column) -> Column:
        p = F.lower(url_path(x["full"]))
        ext = F.lit(False)
        for s in SUBLINK_SKIP_SUFFIXES:
            ext = ext | p.endswith(s)
        return (_netloc(x["full"]) == _netloc(url)) & ~ext & (x["full"] != url)

    local = F.filter(usable, same_site)
    fulls = F.transform(local, lambda x: x["full"])
    firsts = F.transform(F.array_distinct(fulls), lambda d: F.element_at(local, F.array_position(fulls, d).cast("int")))
    worded = F.transform(firsts, lambda x: F.struct(
        x["pos"].alias("pos"), x["full"].alias("full"), F.lower(F.concat_ws(" ", F.coalesce(x["text"], F.lit("")), x["hs"])).alias("words")
    ))
    clean = F.filter(worded, lambda x: ~x["words"].rlike(_whole_word(SUBLINK_SKIP)))
    scored = F.transform(clean, lambda x: F.struct(
        (F.when(x["words"].rlike(_whole_word(SUBLINK_KEYWORDS)), 2).otherwise(0)
         + F.when(url_path(x["full"]).rlike(YEAR_PATH), 1).otherwise(0)).alias("score"),
        x["pos"].alias("pos"), x["full"].alias("link"),
    ))
    keep = F.filter(scored, lambda x: x["score"] > 0)
    ordered = F.array_sort(F.transform(keep, lambda x: F.struct(
        (-x["score"]).alias("neg"), x["pos"].alias("pos"), x["link"].alias("link"), x["score"].alias("score"))))
    return F.slice(ordered, 1, limit)


def rank_sublinks(parsed: DataFrame, limit: int = SUBLINK_LIMIT) -> DataFrame:
    """Up to ``limit`` promising same-host links per page, ranked from 1."""
    return parsed.select("url", F.posexplode(ranked_links(F.col("url"), F.col("links"), limit)).alias("i", "l")).select(
        "url", (F.col("i") + 1).cast("int").alias("rank"), F.col("l.link").alias("link"), F.col("l.score").cast("int").alias("score")
    )


def subpage_dates(page_dates: DataFrame, sublinks: DataFrame) -> DataFrame:
    """For dateless pages, the latest date among their ranked links (best rank on ties)."""
    dateless = page_dates.filter(F.col("date").isNull()).select("url")
    dated = page_dates.filter(F.col("date").isNotNull()).select(
        F.col("url").alias("link"), F.col("date").alias("ldate"), F.col("source").alias("lsource"), F.col("cadence").alias("lcadence")
    )
    cand = sublinks.join(dateless, "url", "left_semi").join(dated, "link")
    best = cand.groupBy("url").agg(
        F.max_by(F.struct("ldate", "lsource", "link", "lcadence"), F.struct(F.col("ldate"), -F.col("rank"))).alias("b")
    )
    return best.select(
        "url",
        F.col("b.ldate").alias("date"),
        F.concat(F.col("b.lsource"), F.lit(" (sub:"), F.col("b.link"), F.lit(")")).alias("source"),
        F.col("b.link").alias("link"),
        F.col("b.lcadence").alias("cadence"),
    )


def rendered_pages(responses: DataFrame) -> DataFrame:
    """Per URL, the latest browser-rendered GET snapshot with a body."""
    return latest_responses(responses, "GET", "rendered", with_body=True).select("url", "response_id", "body")


def rendered_page_dates(rendered_dates: DataFrame, page_answers: DataFrame) -> DataFrame:
    """Rendered-snapshot dates, else the text model's answer about the page; tier 4.

    ``rendered_dates`` is ``page_dates_of`` over parsed rendered snapshots;
    ``page_answers`` the ``page_date`` rows of ``text_answer_dates``.
    """
    direct = rendered_dates.filter(F.col("date").isNotNull()).select(
        "url", "date", F.concat(F.col("source"), F.lit(" (rendered)")).alias("source")
    )
    rest = rendered_dates.select("url").join(direct.select("url"), "url", "left_anti")
    model = page_answers.join(rest, "url", "left_semi").select(
        "url", "date", F.concat(F.col("source"), F.lit(" (rendered, model)")).alias("source")
    )
    return direct.unionByName(model).withColumn("tier", F.lit(4).cast("long"))

