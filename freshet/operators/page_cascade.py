"""Dates of URLs from stored crawls, tier by tier.

Source handlers come first, then pages and their ranked links, headers, model
answers, rendered pages and at last the vintage in the URL itself.  A tier gets
the URLs that the earlier ones left undated, and reads only their evidence.  The
exchanges are read four times at most: for handlers and headers, pages, linked pages and rendered pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.dates import as_date
from freshet.functions.urls import DEFAULT_KG_SITE_HOST
from freshet.operators import answers as A
from freshet.operators import pages as P
from freshet.operators import responses as R
from freshet.operators import routing as RT
from freshet.operators.cascade import CATALOG_REASON, UNTRACKABLE_REASON, skip_flags
from freshet.session import stored

#: Steps in the order in which they are tried.
HANDLER, PAGE, MODEL, RENDERED, BROWSED, VINTAGE = range(6)
HITS = "url string, date string, source string, tier bigint, step int"


def _hits(found: DataFrame, step: int, tier: Column | int) -> DataFrame:
    date = F.col("date").cast("string")
    return found.select("url", date.alias("date"), "source", (tier if isinstance(tier, Column) else F.lit(tier)).cast("long").alias("tier"), F.lit(step).alias("step"))


@dataclass
class StoredCrawl:
    """The evidence that the tiers read, and the rules by which they read it."""

    responses: DataFrame
    model_answers: DataFrame
    as_of: object = None
    hosts: RT.Hosts = RT.DEFAULT_HOSTS
    allow: tuple[str, ...] = P.DAILY_ALLOW_LIST

    def handler_hits(self, routed: DataFrame, asked: DataFrame) -> DataFrame:
        """Dates from the request that each URL's handler makes, or from a home page's stand-in."""
        hi = self.as_of
        extractors = {
            "climate_collection": R.cmr_revision_dates, "hdx_package": R.ckan_modified_dates, "portal_snippet": R.nested_key_dates,
            "code_tree": R.commit_dates, "ftp_listing": R.listing_dates,
        }
        parts = [extract(asked, hi).select("url", F.lit(name).alias("handler"), "date", "source") for name, extract in extractors.items()]
        dates = parts[0]
        for part in parts[1:]:
            dates = dates.unionByName(part)
        homes = routed.where(F.col("handler") == "kb_home").select("url")
        redirects = RT.redirect_header_dates(homes, R.header_dates(asked, hi), RT.default_redirect_rules(self.hosts))
        return _hits(RT.requested_dates(routed, dates), HANDLER, 0).unionByName(_hits(redirects, HANDLER, 1))

    def asked_exchanges(self, routed: DataFrame, urls: DataFrame) -> DataFrame:
        """Exchanges that handlers ask for, and header exchanges of the URLs and their stand-ins."""
        headers = urls.select("url").unionByName(routed.where(F.col("handler") == "kb_home").select(F.col("request_url").alias("url"))).distinct()
        keyed = self.responses.withColumn("request", RT.request_key(F.col("url")))
        requests = routed.select("request", F.lit(True).alias("_asked")).distinct()
        heads = headers.withColumn("_head", F.lit(True))
        rows = keyed.join(requests, "request", "left").join(heads, "url", "left")
        return stored(rows.where(F.col("_asked") | (F.col("_head") & (F.col("method") == "HEAD"))).select(*self.responses.columns))

    def pages(self, urls: DataFrame, rendered: bool = False) -> DataFrame:
        """The parsed text page, or rendered page, of each URL that has one, with the length of its HTML."""
        own = self.responses.join(urls, "url", "left_semi")
        chosen = P.rendered_pages(own) if rendered else R.text_responses(own)
        return stored(P.parse_pages(chosen.withColumn("n_html", F.length("body")), keep=("url", "n_html")))

    def dated(self, pages: DataFrame) -> DataFrame:
        """Page dates, stored: Spark compiles the long expression once for all pages of this form."""
        return stored(P.page_dates_of(pages, self.as_of, self.allow))

    def page_hits(self, pages: DataFrame) -> DataFrame:
        """Page dates, else those of the pages' ranked links."""
        dates = self.dated(pages)
        dateless = dates.where("date is null")
        links = stored(P.rank_sublinks(pages.join(dateless, "url", "left_semi")))
        linked = self.dated(self.pages(links.select(F.col("link").alias("url")).distinct()))
        sub = P.subpage_dates(dateless.unionByName(linked.where("date is not null")), links)
        return _hits(dates.where("date is not null"), PAGE, 2).unionByName(_hits(sub, PAGE, 2))

    def rendered_hits(self, urls: DataFrame, page_answers: DataFrame) -> DataFrame:
        return _hits(P.rendered_page_dates(self.dated(self.pages(urls, rendered=True)), page_answers), RENDERED, 4)


def first_dates(urls: DataFrame, crawl: StoredCrawl, profile: str = RT.LEGACY, tier_max: int = 5, blank_pages: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each URL's date from the first step that has one, as ``HITS``; and the URLs' handlers and pages.

    A model's answer about a page counts where the page isn't empty, with ``blank_pages`` for every page.
    """
    left = stored(urls.select("url").distinct())
    routed = stored(RT.route_urls(left, profile, crawl.hosts).withColumn("request", RT.request_key(F.col("request_url"))))
    found = []

    def take(hits: DataFrame) -> None:
        nonlocal left
        found.append(stored(hits))
        left = stored(left.join(found[-1], "url", "left_anti"))

    asked = crawl.asked_exchanges(routed, left)
    take(crawl.handler_hits(routed, asked))
    pages = left.limit(0).withColumn("n_html", F.lit(0))
    if tier_max >= 1:
        parsed = crawl.pages(left)
        pages = parsed.select("url", "n_html")
        headers = R.header_dates(asked, crawl.as_of).join(left, "url", "left_semi").join(pages, "url", "left_anti")
        take(crawl.page_hits(parsed).unionByName(_hits(headers, PAGE, 1)))
    if tier_max >= 3:
        answers = stored(A.text_answer_dates(crawl.model_answers.join(left.withColumnRenamed("url", "key"), "key", "left_semi"), crawl.as_of, crawl.allow))
        about_pages, browsed = (answers.where(F.col("task") == task) for task in (A.PAGE_TASK, A.BROWSE_TASK))
        take(_hits(about_pages.join(pages.where(F.lit(blank_pages) | (F.col("n_html") > 0)), "url", "left_semi"), MODEL, 3))
    if tier_max >= 4:
        take(crawl.rendered_hits(left, about_pages))
    if tier_max >= 5:
        take(_hits(browsed.join(left, "url", "left_semi"), BROWSED, 5))
        take(_hits(RT.vintage_years(left, crawl.as_of).withColumnRenamed("year", "date"), VINTAGE, 0))
    hits = found[0]
    for more in found[1:]:
        hits = hits.unionByName(more)
    return hits, routed, pages


def legacy_cascade(urls: DataFrame, responses: DataFrame, model_answers: DataFrame, as_of=None,
                   tier_max: int = 5, hosts: RT.Hosts = RT.DEFAULT_HOSTS,
                   kg_host: str = DEFAULT_KG_SITE_HOST, allow: tuple[str, ...] = P.DAILY_ALLOW_LIST) -> DataFrame:
    """One result per distinct URL: ``url, date, source, tier, tiers_attempted, reason``.

    Order: skip rules; the first matching handler (a hit is tier 0, or tier 1
    for a home page answered by a stand-in URL's header); then tiers 1 and 2
    together: a page or sub-page date (tier 2) beats the Last-Modified
    header, which counts (tier 1) only when no HTML page was obtained; tier 3
    a text-model answer about a non-empty page; tier 4 a rendered page; tier
    5 a browsing-model answer; last, with ``tier_max >= 5``, the vintage year
    in the URL, which appends 0 to the attempted tiers.  Tiers above
    ``tier_max`` are not attempted.
    """
    flags = stored(skip_flags(urls, kg_host))
    hits, routed, pages = first_dates(flags.where("skip is null"), StoredCrawl(responses, model_answers, as_date(as_of), hosts, allow), tier_max=tier_max)
    rows = flags.join(hits, "url", "left").join(routed.select("url", "handler"), "url", "left").join(pages, "url", "left")
    step = F.coalesce("step", F.lit(VINTAGE))
    tried = [
        (F.col("handler").isNotNull(), "0"), ((step >= PAGE) & F.lit(tier_max >= 1), "1,2"), ((step >= MODEL) & (F.col("n_html") > 0) & F.lit(tier_max >= 3), "3"),
        ((step >= RENDERED) & F.lit(tier_max >= 4), "4"), ((step >= BROWSED) & F.lit(tier_max >= 5), "5"), (F.col("step") == VINTAGE, "0"),
    ]
    tiers = F.when(F.col("skip").isNotNull(), "").otherwise(F.concat_ws(",", *(F.when(reached, label) for reached, label in tried)))
    reason = (
        F.when(F.col("skip") == "catalog", CATALOG_REASON).when(F.col("skip") == "untrackable", UNTRACKABLE_REASON)
        .when(F.col("date").isNull(), F.concat(F.lit("no date after tiers "), tiers))
    )
    return rows.select("url", "date", "source", "tier", tiers.alias("tiers_attempted"), reason.alias("reason"))


def recrawl(scanned: DataFrame, responses: DataFrame, followup: DataFrame, model_answers: DataFrame, as_of=None,
            hosts: RT.Hosts = RT.DEFAULT_HOSTS, kg_host: str = DEFAULT_KG_SITE_HOST, allow: tuple[str, ...] = P.DAILY_ALLOW_LIST) -> DataFrame:
    """Every catalog URL dated anew after a follow-up crawl, next to the date that it had before.

    ``scanned`` has ``dataset_id`` and ``url``, one row per use of a URL; catalog
    and untrackable URLs are left out.  Commit histories are the only source handler
    here, besides stand-ins of home pages.  ``n_datasets`` counts the different ids that use the URL.
    """
    used = scanned.groupBy("url").agg(F.countDistinct(F.when(F.col("dataset_id") != "", F.col("dataset_id"))).alias("n_datasets"))
    urls = stored(skip_flags(used, kg_host).where("skip is null").join(used, "url").select("url", "n_datasets"))
    dates = [first_dates(urls, StoredCrawl(crawl, model_answers, as_date(as_of), hosts, allow), RT.RECRAWL, blank_pages=True)[0] for crawl in (responses.unionByName(followup), responses)]
    new, old = dates[0].select("url", "date", "source"), dates[1].select("url", F.col("date").alias("old_date"))
    return urls.join(new, "url", "left").join(old, "url", "left").select("url", "date", "source", "old_date", "n_datasets")
