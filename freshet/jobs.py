"""Runnable jobs: each reads the evidence tables in a folder and returns a DataFrame.

Every function here takes ``(spark, folder)``, where ``folder`` holds one
Parquet file per evidence table (``graph_edges.parquet``, ``responses.parquet``
and so on), and applies the library's operators with their default
parameters.  They are the entry points a scheduler calls.  Jobs that write
(history appends, logs, snapshots) write under a fresh folder inside the
session's shared checkpoint folder and return what they read back.

Defaults: ``as_of`` is 2026-07-10; a job about "one run" uses the latest
run present in ``run_history``; a new run is stamped 2026-07-10 12:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet import DEFAULT_AS_OF
from freshet.functions.dates import validate_period
from freshet.functions.urls import url_candidates
from freshet.operators import answers as A
from freshet.operators import cascade as C
from freshet.operators import day_order as DO
from freshet.operators import downloads as D
from freshet.operators import enrich as N
from freshet.operators import entities as E
from freshet.operators import explain as X
from freshet.operators import history as H
from freshet.operators import page_cascade as PC
from freshet.operators import pages as P
from freshet.operators import periods as PE
from freshet.operators import planning as PL
from freshet.operators import responses as R
from freshet.operators import review as V
from freshet.operators import routing as RT
from freshet.plans import runs as RN
from freshet.session import fresh_dir
from freshet.sinks import history as S
from freshet.sources import catalog as cat
from freshet.sources.graph import graph_sources as _graph_sources
from freshet.sources.tables import read_in_order, read_table

#: Run timestamp used by jobs that stamp a new run when none is given.
DEFAULT_RUN_TIMESTAMP = dt.datetime(2026, 7, 10, 12, 0, 0)
DEFAULT_LIMIT = 25
DEFAULT_SAMPLE_SEED = 7


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def latest_run(spark: SparkSession, folder: str) -> dt.datetime | None:
    """The newest run time in the history (one aggregated value)."""
    row = _t(spark, folder, "run_history").agg(F.max("run_timestamp").alias("m")).first()
    return row["m"] if row else None


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "run_history")


def _run(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_rows(_history(spark, folder), latest_run(spark, folder))


# ---------------------------------------------------------------- graph and catalog


def _sources(spark: SparkSession, folder: str) -> DataFrame:
    return _graph_sources(_t(spark, folder, "graph_edges"), _t(spark, folder, "graph_nodes"))


def _entities(spark: SparkSession, folder: str) -> DataFrame:
    return E.usable_entities(_sources(spark, folder))


_ENTITY_OUT = ["input_order", "provenance", "primary_url", "fallback_url"]


def graph_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each dataset's raw source-URL value with any sibling url value."""
    return _sources(spark, folder)


def url_candidates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clean candidate URL list of every graph node value."""
    nodes = _t(spark, folder, "graph_nodes")
    return nodes.select("subject_id", url_candidates(F.col("value")).alias("candidates"))


def usable_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Graph source rows as entities with primary and fallback URLs."""
    return _entities(spark, folder)


def missed_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that found no date in the latest run: the usual list for a targeted re-run."""
    return _run(spark, folder).filter(~F.col("date_found")).select("provenance").distinct()


def select_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities whose ids missed in the latest run (a targeted re-run)."""
    return E.select_entities(_entities(spark, folder), missed_ids(spark, folder)).select(*_ENTITY_OUT)


def limit_entities(spark: SparkSession, folder: str, n: int = DEFAULT_LIMIT) -> DataFrame:
    """The first ``n`` entity rows in input order (a smoke run)."""
    return E.limit_entities(_entities(spark, folder), n).select(*_ENTITY_OUT)


def sample_entities(spark: SparkSession, folder: str, n: int = DEFAULT_LIMIT, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """A seeded sample of exactly min(n, count) entity rows (a spot check)."""
    return E.sample_entities(_entities(spark, folder), n, seed).select(*_ENTITY_OUT)


def resume_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Entities the latest run has not written yet, misses included."""
    return H.resume_entities(_entities(spark, folder), _history(spark, folder), latest_run(spark, folder)).select(*_ENTITY_OUT)


def assign_serials(spark: SparkSession, folder: str) -> DataFrame:
    """Serials for the entities a resumed latest run still has to write, after its maximum."""
    run = latest_run(spark, folder)
    rest = H.resume_entities(_entities(spark, folder), _history(spark, folder), run)
    start = H.max_serial(_history(spark, folder), run) + 1
    return E.assign_serials(rest, start).select("input_order", "provenance", "serial_no")


def fallback_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows whose fallback value exists and differs from the source value."""
    return E.fallback_pool(_sources(spark, folder))


def url_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct candidate URLs of all entities with row and entity counts."""
    return E.url_universe(_entities(spark, folder))


def _node_urls(spark: SparkSession, folder: str) -> DataFrame:
    return E.node_urls(_t(spark, folder, "graph_nodes"))


def flag_catalog_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog, browse and search flag for every distinct node URL."""
    return E.flag_catalog_urls(_node_urls(spark, folder))


def flag_untrackable_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Untrackable-home-page flag for every distinct node URL."""
    return E.flag_untrackable_urls(_node_urls(spark, folder))


def _entity_url_table(spark: SparkSession, folder: str) -> DataFrame:
    return E.entity_url_set(_sources(spark, folder))


def route_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The live handler and request URL of every entity URL it matches."""
    return RT.route_urls(_entity_url_table(spark, folder), RT.LIVE)


def route_urls_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """The first legacy handler and request URL of every entity URL."""
    return RT.route_urls(_entity_url_table(spark, folder), RT.LEGACY)


def vintage_years(spark: SparkSession, folder: str) -> DataFrame:
    """Survey vintage years written in entity URLs."""
    return RT.vintage_years(_entity_url_table(spark, folder), DEFAULT_AS_OF)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return cat.scan_catalog(read_in_order(spark, folder, "catalog_entries"))


def scan_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL candidate of the flat catalog with its dataset id."""
    return _catalog(spark, folder)


def ids_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Dataset ids per catalog URL, in input order."""
    return E.ids_by_url(_catalog(spark, folder))


def catalog_report(spark: SparkSession, folder: str) -> DataFrame:
    """Skipped catalog URLs with the ids using them, written as JSON and read back."""
    rep = E.catalog_report(E.ids_by_url(_catalog(spark, folder)))
    path = fresh_dir(spark, "catalog-report")
    rep.write.mode("errorifexists").json(path)
    return spark.read.schema("url string, dataset_ids array<string>").json(path)


def resume_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog URLs a legacy resume still evaluates: not catalog, no prior hit in the latest run."""
    return H.resume_urls(_catalog(spark, folder), _history(spark, folder), latest_run(spark, folder))


# ---------------------------------------------------------------- pages


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "responses")


def _all_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The stored exchanges of the first crawl and of the follow-up crawl."""
    return _responses(spark, folder).unionByName(_t(spark, folder, "followup_responses"))


def text_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Per URL, the stored page to read."""
    return R.text_responses(_responses(spark, folder))


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_pages(R.text_responses(_responses(spark, folder)))


def parse_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text, JSON-LD blocks, meta tags and links of each chosen page."""
    return _parsed(spark, folder)


def jsonld_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First valid date in each page's JSON-LD blocks (block order, then dateModified, datePublished, dateCreated)."""
    return P.hits_of(_parsed(spark, folder), "h_jsonld", DEFAULT_AS_OF)


def meta_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First valid date among each page's meta tags, by a fixed name priority."""
    return P.hits_of(_parsed(spark, folder), "h_meta", DEFAULT_AS_OF)


def flag_daily_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page belongs to an allow-listed daily feed that announces a daily cadence near the top."""
    return P.daily_flags(_parsed(spark, folder))


def daily_title_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Release date written after the '(Daily) -' title marker of daily-cadence pages."""
    return P.hits_of(_parsed(spark, folder), "h_daily", DEFAULT_AS_OF, cadence=True)


def body_text_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest old-enough date that follows an update phrase in each page's visible text, decoys dropped."""
    return P.hits_of(_parsed(spark, folder), "h_body", DEFAULT_AS_OF, cadence=True)


def _page_dates(spark: SparkSession, folder: str) -> DataFrame:
    return P.page_dates_of(_parsed(spark, folder), DEFAULT_AS_OF)


def page_dates(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh date per page (JSON-LD, meta, daily title, body text)."""
    return _page_dates(spark, folder)


def rank_sublinks(spark: SparkSession, folder: str) -> DataFrame:
    """The six most promising same-host links of each page, scored by keywords and year paths."""
    return P.rank_sublinks(_parsed(spark, folder))


def subpage_dates(spark: SparkSession, folder: str) -> DataFrame:
    """For pages without a date, the latest date among their ranked sub-pages (one hop)."""
    parsed = RN.stored(P.parse_pages(R.text_responses(_all_responses(spark, folder))))
    dated = RN.stored(P.page_dates_of(parsed, DEFAULT_AS_OF))
    return P.subpage_dates(dated, P.rank_sublinks(parsed))


def rendered_page_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates read from browser-rendered snapshots, else from a text-model answer about them (tier 4)."""
    resp = _responses(spark, folder)
    rendered = P.page_dates_of(P.parse_pages(P.rendered_pages(resp)), DEFAULT_AS_OF)
    answers = A.text_answer_dates(_t(spark, folder, "model_answers"), DEFAULT_AS_OF)
    return P.rendered_page_dates(rendered, answers.filter(F.col("task") == A.PAGE_TASK))


def slash_dates_by_host(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric page dates such as 03/04/2024, read in the day order that their host uses elsewhere."""
    return DO.slash_dates_by_host(RN.stored(_parsed(spark, folder).select("url", "text")), DEFAULT_AS_OF)


# ---------------------------------------------------------------- responses and answers


def header_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Last-Modified header date of each URL's latest HEAD exchange, when at least 14 days old."""
    return R.header_dates(_responses(spark, folder), DEFAULT_AS_OF)


def commit_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Newest commit date of a repository path from stored commit-history API responses."""
    return R.commit_dates(_responses(spark, folder), DEFAULT_AS_OF)


def cmr_revision_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Revision date of a climate-data collection record from stored collection-search responses."""
    return R.cmr_revision_dates(_responses(spark, folder), DEFAULT_AS_OF)


def ckan_modified_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Metadata-modified date of a data-package record from stored package-show responses."""
    return R.ckan_modified_dates(_responses(spark, folder), DEFAULT_AS_OF)


def nested_key_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First valid update stamp under four key spellings in a JSON payload, top level then nested."""
    return R.nested_key_dates(_responses(spark, folder), DEFAULT_AS_OF)


def listing_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid timestamp in a stored directory-listing page."""
    return R.listing_dates(_responses(spark, folder), DEFAULT_AS_OF)


def redirect_header_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Dates for knowledge-base home pages from their stand-in query service's Last-Modified header."""
    resp = _responses(spark, folder)
    urls = resp.select("url").distinct()
    return RT.redirect_header_dates(urls, R.header_dates(resp, DEFAULT_AS_OF))


def text_answer_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, old-enough dates from recorded text-model and browsing-model answers about pages."""
    return A.text_answer_dates(_t(spark, folder, "model_answers"), DEFAULT_AS_OF)


def agent_answer_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Validated browser-agent answers: a strict ISO date or a bare year, per URL."""
    return A.agent_answer_dates(_t(spark, folder, "agent_answers"), DEFAULT_AS_OF)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct date string found in recorded replies, read as a validated ISO date."""
    raw = A.reply_dates(_t(spark, folder, "model_answers"), _t(spark, folder, "agent_answers"))
    return A.normalize_dates(raw, DEFAULT_AS_OF)


def recency_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Header and model date candidates that are old enough to trust, by evidence kind."""
    resp = _responses(spark, folder)
    hdr = R.header_values(resp, DEFAULT_AS_OF).select("url", F.lit("header").alias("kind"), "date")
    mdl = A.model_date_candidates(_t(spark, folder, "model_answers"), DEFAULT_AS_OF).select(
        "url", F.lit("model").alias("kind"), "date").dropDuplicates(["url", "kind", "date"])
    return A.recency_guard(hdr.unionByName(mdl), DEFAULT_AS_OF)


# ---------------------------------------------------------------- data files


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "file_cells")


def _layouts(spark: SparkSession, folder: str):
    cells = _cells(spark, folder)
    stats, layouts = PE.stored_layouts(cells)
    return cells, stats, layouts


def detect_period_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Each data file's observation-period layout and column(s), chosen from its headers."""
    return _layouts(spark, folder)[2]


def latest_wide_period(spark: SparkSession, folder: str) -> DataFrame:
    """For years-as-headers files, the latest year header that holds any value."""
    cells, stats, lay = _layouts(spark, folder)
    return PE.latest_wide_period(stats, lay)


def distinct_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank values of each single-period-column file's period column."""
    cells, stats, lay = _layouts(spark, folder)
    return PE.distinct_periods(cells, lay)


def distinct_year_months(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct year-month values of each file with a year and a month column."""
    cells, stats, lay = _layouts(spark, folder)
    return PE.distinct_year_months(cells, lay)


def latest_period(spark: SparkSession, folder: str) -> DataFrame:
    """The chronologically latest period value of each single or split layout file, as written."""
    cells, stats, lay = _layouts(spark, folder)
    return PE.latest_period(PE.period_values(cells, lay))


def _file_results(spark: SparkSession, folder: str) -> DataFrame:
    cells, stats, lay = _layouts(spark, folder)
    return PE.file_latest(cells, stats, lay)


def latest_across_files(spark: SparkSession, folder: str) -> DataFrame:
    """Latest observation period over all files downloaded from each URL."""
    return PE.latest_across_files(_t(spark, folder, "downloads"), _file_results(spark, folder))


def file_period_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per downloaded file: layout, latest period, its column and the validated period."""
    cells, stats, lay = _layouts(spark, folder)
    return PE.file_period_results(_t(spark, folder, "downloads"), lay, PE.file_latest(cells, stats, lay), DEFAULT_AS_OF)


def match_ground_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled files' detected latest periods checked against the hand-entered values."""
    cells = _cells(spark, folder)
    return PE.match_ground_truth(cells, PE.header_stats(cells), _t(spark, folder, "period_labels"))


def cap_distinct_values(spark: SparkSession, folder: str, cap: int = PE.DEFAULT_CAP) -> DataFrame:
    """At most the 15,000 largest distinct period values per file, ranked (a model's input)."""
    cells, stats, lay = _layouts(spark, folder)
    return PE.cap_distinct_values(PE.period_values(cells, lay), cap)


def preview_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's columns, inferred types and a head/tail sample of its first 200 rows."""
    cells = _cells(spark, folder)
    return PE.preview_files(cells, PE.header_stats(cells))


def inspect_download_cells(spark: SparkSession, folder: str, cells: DataFrame) -> DataFrame:
    """How far every download is dated, from the cells read from its file and the recorded model replies.

    The questions that still need a reply, a preview per file without a layout
    and all values per file without a latest one, are written as prompts under the shared folder.
    """
    cells, answers = RN.stored(cells), _t(spark, folder, "model_answers")
    inspected = RN.stored(D.inspect_downloads(_t(spark, folder, "downloads"), cells, answers, DEFAULT_AS_OF))
    N.file_prompts(inspected, cells, answers).write.parquet(fresh_dir(spark, "file-questions"))
    return inspected.select("file_id", "url", "status", "latest", "date")


def validate_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Validated period text of each distinct value in a period-named column."""
    names = ("year", "date", "period", "observationdate", "refdate", "referenceperiod", "timeperiod")
    vals = _cells(spark, folder).filter(PE.fold(F.col("col_name")).isin(*names) & F.col("value").isNotNull())
    raw = vals.select(F.col("value").alias("raw")).distinct()
    return raw.select("raw", validate_period(F.col("raw"), DEFAULT_AS_OF).alias("result"))


def verify_chosen_values(spark: SparkSession, folder: str) -> DataFrame:
    """Model-chosen maxima checked against the file column's actual values."""
    ma = _t(spark, folder, "model_answers").filter((F.col("task") == "max_value") & F.col("raw_reply").isNotNull())
    from freshet.functions.replies import reply_object, variant_type
    v = F.try_variant_get(reply_object(F.col("raw_reply")), "$.max_value", "variant")
    parsed = ma.select("key", "answered_at", "raw_reply",
                       F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string")).alias("max_value"))
    parsed = parsed.filter(F.col("max_value").isNotNull())
    latest = parsed.groupBy("key").agg(F.max_by("max_value", F.struct("answered_at", F.col("raw_reply"))).alias("max_value"))
    asked = latest.select(
        F.substring_index("key", "|", 1).alias("file_id"),
        F.expr("substr(key, instr(key, '|') + 1)").alias("col_name"), "max_value",
    )
    return PE.verify_chosen_values(asked, _cells(spark, folder))


# ---------------------------------------------------------------- cascades


def _evidence(spark: SparkSession, folder: str) -> RN.Evidence:
    return RN.Evidence(_responses(spark, folder), _t(spark, folder, "agent_answers"), _cells(spark, folder))


def _live_detail(spark: SparkSession, folder: str) -> DataFrame:
    ev = _evidence(spark, folder)
    return C.live_cascade_detail(_entity_url_table(spark, folder), ev.responses, ev.agent_answers, ev.cells, DEFAULT_AS_OF)


def live_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Live result of every distinct entity URL."""
    return _live_detail(spark, folder).select(*C.RESULT_COLUMNS)


def legacy_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy result of every distinct catalog URL (tier cap 5)."""
    urls = _catalog(spark, folder).select("url").distinct()
    return PC.legacy_cascade(urls, _responses(spark, folder), _t(spark, folder, "model_answers"), DEFAULT_AS_OF)


def recrawl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every URL of the catalog and its later delivery, dated anew after the follow-up crawl."""
    both = [cat.scan_catalog(read_in_order(spark, folder, name)) for name in ("catalog_entries", "catalog_additions")]
    return PC.recrawl(both[0].unionByName(both[1]), _responses(spark, folder), _t(spark, folder, "followup_responses"), _t(spark, folder, "model_answers"), DEFAULT_AS_OF)


def _url_results(spark: SparkSession, folder: str, ents: DataFrame) -> DataFrame:
    return RN.live_url_results(C.entity_urls(ents), _evidence(spark, folder), DEFAULT_AS_OF)


def resolve_distinct_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity row and role with its URL's single live result."""
    ents = _entities(spark, folder)
    return C.resolve_distinct_urls(ents, _url_results(spark, folder, ents))


def _evaluated(spark: SparkSession, folder: str) -> DataFrame:
    ents = _entities(spark, folder)
    return RN.evaluate_entities(ents, _url_results(spark, folder, ents))


def entity_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity row, the primary URL's result or the fallback's after a primary miss."""
    return _evaluated(spark, folder).select(
        "input_order", "provenance", "primary_url", "fallback_url", "url_used", "last_refresh_date", "date_found",
        "date_source", "tier_used", "tiers_attempted", "tier_failed_reason",
    )


def explain_direct(spark: SparkSession, folder: str) -> DataFrame:
    """Verification text of handler hits, skipped URLs and misses."""
    return X.explain_direct(_live_detail(spark, folder))


def explain_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered verification text of browser-agent and downloaded-file hits."""
    return X.explain_trace(_live_detail(spark, folder))


def explain_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Verification text of entity rows whose primary URL missed."""
    return _evaluated(spark, folder).filter(F.col("fallback_state") != "primary_hit").select(
        "input_order", "verification_steps")


def result_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Entity results in the fixed history layout, with serials, labels and explanations."""
    ents = E.assign_serials(_entities(spark, folder), 1)
    evaluated = RN.evaluate_entities(ents, _url_results(spark, folder, ents))
    return RN.result_rows(evaluated, DEFAULT_RUN_TIMESTAMP)


def date_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of dated evidence per URL from all extractors, in one table."""
    resp = _responses(spark, folder)
    parsed = RN.stored(_parsed(spark, folder))
    hi = DEFAULT_AS_OF
    hits = P.page_date_columns(parsed, hi)
    no_cadence = F.lit(None).cast("string")

    def page_hit(col: str, kind: str, cadence: bool) -> F.Column:
        h = F.col(col)
        return F.struct(F.lit(kind).alias("kind"), F.date_format(h["date"], "yyyy-MM-dd").alias("date"),
                        h["source"].alias("source"), (h["cadence"] if cadence else no_cadence).alias("cadence"))

    page_rows = hits.select("url", F.explode(F.filter(F.array(
        page_hit("h_jsonld", "jsonld", False), page_hit("h_meta", "meta", False),
        page_hit("h_daily", "daily_title", True), page_hit("h_body", "body_text", True),
    ), lambda x: x["date"].isNotNull())).alias("c")).select("url", "c.kind", "c.date", "c.source", "c.cadence")

    def part(df: DataFrame, kind: str, cadence: bool = False) -> DataFrame:
        d = F.col("date")
        text = d if dict(df.dtypes).get("date") == "string" else F.date_format(d, "yyyy-MM-dd")
        return df.select("url", F.lit(kind).alias("kind"), text.alias("date"), "source",
                         (F.col("cadence") if cadence else F.lit(None).cast("string")).alias("cadence"))

    across = PE.latest_across_files(_t(spark, folder, "downloads"), _file_results(spark, folder))
    file_rows = across.select(
        "url", F.lit("file").alias("kind"), validate_period(F.col("latest"), hi).alias("date"),
        F.format_string(C.FILE_SOURCE, F.col("column_used")).alias("source"), F.lit(None).cast("string").alias("cadence"),
    ).filter(F.col("date").isNotNull())
    vint = RT.vintage_years(_entity_url_table(spark, folder), hi).select(
        "url", F.lit("vintage").alias("kind"), F.col("year").alias("date"), "source", F.lit(None).cast("string").alias("cadence"))
    parts = [
        page_rows,
        part(R.header_dates(resp, hi), "header"),
        part(R.api_dates(resp, hi), "api"),
        vint,
        part(A.text_answer_dates(_t(spark, folder, "model_answers"), hi).groupBy("url", "source")
             .agg(F.min_by("date", "tier").alias("date")), "model"),
        part(A.agent_answer_dates(_t(spark, folder, "agent_answers"), hi), "agent"),
        file_rows,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- reviews


def source_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets added, re-pointed or dropped in the graph since their last recorded run."""
    return V.source_changes(E.usable_rows(_sources(spark, folder)), _history(spark, folder))


def dead_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets none of whose URLs could be reached at the last try, so that someone can find a new source."""
    return V.dead_sources(E.usable_rows(_sources(spark, folder)), _responses(spark, folder))


def agent_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """URLs that the next live run must still send to the browser agent."""
    # Stored, as the URLs and each step of the list read the datasets again.
    rows = RN.stored(E.usable_rows(_sources(spark, folder)).select("provenance", "primary_url", "fallback_url").distinct())
    ev = _evidence(spark, folder)
    results = RN.stored(C.live_cascade(C.entity_urls(rows), ev.responses, ev.agent_answers, ev.cells, DEFAULT_AS_OF))
    return V.agent_worklist(rows, results, ev.agent_answers)


def evidence_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often two kinds of evidence give the same date for one URL."""
    return V.evidence_agreement(date_candidates(spark, folder))


def host_page_date_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of page dates per source host; only pages that datasets use are parsed."""
    used = _responses(spark, folder).join(_entity_url_table(spark, folder), "url", "left_semi")
    dates = P.page_dates_of(P.parse_pages(R.text_responses(used)), DEFAULT_AS_OF)
    return V.host_page_date_spread(E.usable_rows(_sources(spark, folder)), RN.stored(dates.select("url", "date")))


# ---------------------------------------------------------------- history reports


def label_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Method label and one-sentence source summary of every history row."""
    return X.label_methods(_history(spark, folder))


def log_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Audit-log location of every history row."""
    return X.log_paths(_history(spark, folder))


def assemble_audit_logs(spark: SparkSession, folder: str) -> DataFrame:
    """One audit-log text per history row from the run's attempt log lines."""
    return X.assemble_audit_logs(_history(spark, folder), _t(spark, folder, "attempt_logs"))


def coverage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows with a date, all rows and the floored percentage."""
    return H.coverage_summary(_history(spark, folder))


def tier_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows per winning tier (null meaning no date)."""
    return H.tier_histogram(_history(spark, folder))


def shared_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts of the latest run where many datasets share one date (a platform-wide stamp)."""
    return H.shared_date_audit(_history(spark, folder), latest_run(spark, folder))


def recent_results(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 newest history rows."""
    return H.recent_results(_history(spark, folder))


def latest_refresh_per_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Per dataset: latest run result and newest refresh date ever found."""
    return H.latest_refresh_per_dataset(_history(spark, folder))


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets whose reported date changed between consecutive runs."""
    return H.refresh_changes(_history(spark, folder))


def host_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per source host: rows, hits, hit rate and skipped rows."""
    return H.host_hit_rates(_history(spark, folder))


def execution_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th-percentile seconds per evaluation, per tier."""
    return H.execution_time_quantiles(_history(spark, folder))


def dedupe_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history without retried copies, written to a new location and read back."""
    path = fresh_dir(spark, "history-deduped")
    H.dedupe_history(_history(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("provenance", "run_timestamp", "serial_no", "last_refresh_date",
                                           "date_found", "tier_used")


def scan_prior_results(spark: SparkSession, folder: str) -> DataFrame:
    """Ids the latest run already wrote, with its highest serial (for resuming)."""
    return H.scan_prior_results(_history(spark, folder), latest_run(spark, folder))


def misses_by_url(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the latest run that found no date, grouped by URL (for a retry)."""
    return H.misses_by_url(_history(spark, folder), latest_run(spark, folder))


def backfill_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-run rows with missed URLs retried against recorded agent sessions and files."""
    prior = H.one_per_serial(_run(spark, folder))
    missed_urls = prior.filter(~F.col("date_found") & (F.coalesce(F.col("url_used"), F.lit("")) != "")) \
        .select(F.col("url_used").alias("url")).distinct()
    retries = RN.retry_outcomes(missed_urls, _t(spark, folder, "agent_answers"), _cells(spark, folder), DEFAULT_AS_OF)
    return H.backfill_misses(prior, retries).select(
        "serial_no", "provenance", "url_used", "last_refresh_date", "date_source", "tier_used", "date_found",
        "tiers_attempted", "tier_failed_reason", "tier1_steps_used", "tier1_error",
    )


# ---------------------------------------------------------------- sinks


def _work_table(spark: SparkSession, label: str) -> tuple[str, str]:
    path = fresh_dir(spark, label)
    name = "history_" + path.rsplit("-", 1)[-1]
    return name, path


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's rows appended to a new history table and read back."""
    table, path = _work_table(spark, "history")
    run = latest_run(spark, folder)
    S.append_history(spark, _run(spark, folder), table, path)
    back = H.run_rows(S.read_history(spark, table), run)
    return back.select("provenance", "run_timestamp", "serial_no", "last_refresh_date", "date_found", "tier_used", "log_uri")


def write_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's rows written as a headed CSV and read back as text."""
    path = fresh_dir(spark, "results-csv")
    S.write_results_csv(_run(spark, folder), path)
    back = S.read_results_csv(spark, path)
    return back.select("provenance", "run_timestamp", "url_used", "serial_no", "last_refresh_date", "date_found",
                       "verification_steps", "tiers_attempted", "extraction_time_sec")


def history_snapshot(history_run: DataFrame) -> DataFrame:
    """A keyed snapshot of one run: per provenance, its row with the largest serial."""
    best = history_run.groupBy("provenance").agg(F.max_by(F.struct(
        F.col("url_used").alias("url"), "last_refresh_date", "date_source", "tier_used", "date_found",
        "tiers_attempted", "tier_failed_reason", F.col("time_to_execute_sec").alias("extraction_time_sec"),
    ), F.col("serial_no")).alias("r"))
    return best.select(F.col("provenance").alias("dataset_id"), "r.*")


def write_snapshot_json(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run as a keyed snapshot in JSON lines, read back."""
    path = fresh_dir(spark, "snapshot")
    S.write_snapshot_json(history_snapshot(_run(spark, folder)), path)
    back = S.read_snapshot_json(spark, path)
    return back.select("dataset_id", "url", "last_refresh_date", "tier_used", "date_found", "tiers_attempted")


def write_audit_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Audit logs of the history stored by run folder, with each row's log location."""
    hist = _history(spark, folder)
    logs = X.assemble_audit_logs(hist, _t(spark, folder, "attempt_logs"))
    paths = X.log_paths(hist)
    root = fresh_dir(spark, "audit-logs")
    uris = S.write_audit_logs(logs.join(paths, ["run_timestamp", "serial_no"]), root)
    keys = hist.select("run_timestamp", "serial_no").distinct()
    return keys.join(uris, ["run_timestamp", "serial_no"], "left").select(
        "run_timestamp", "serial_no", F.coalesce(F.col("log_uri"), F.lit("")).alias("log_uri"))


# ---------------------------------------------------------------- runs


def _live_config(spark: SparkSession, label: str, **kw) -> RN.LiveRunConfig:
    table, path = _work_table(spark, label)
    root = fresh_dir(spark, label + "-logs")
    return RN.LiveRunConfig(history_table=table, history_location=path, log_root=root,
                            csv_path=fresh_dir(spark, label + "-csv"), run_timestamp=DEFAULT_RUN_TIMESTAMP,
                            as_of=DEFAULT_AS_OF, **kw)


def live_freshness_run(spark: SparkSession, folder: str) -> DataFrame:
    """A full live run over the graph: history rows of the new run, read back."""
    cfg = _live_config(spark, "live-run")
    return RN.live_freshness_run(spark, _sources(spark, folder), _evidence(spark, folder), cfg)


def legacy_freshness_run(spark: SparkSession, folder: str) -> DataFrame:
    """A full legacy run over the flat catalog: the keyed snapshot, read back."""
    cfg = RN.LegacyRunConfig(snapshot_path=fresh_dir(spark, "legacy-snapshot"),
                             report_path=fresh_dir(spark, "legacy-report"),
                             summary_path=fresh_dir(spark, "legacy-summary"), as_of=DEFAULT_AS_OF)
    out = RN.legacy_run(spark, _catalog(spark, folder), _responses(spark, folder), _t(spark, folder, "model_answers"), cfg)
    return out["snapshot"]


def backfill_run(spark: SparkSession, folder: str) -> DataFrame:
    """Retry the misses of a fresh legacy snapshot with agent sessions and files."""
    snap = legacy_freshness_run(spark, folder)
    out = RN.backfill_run(spark, snap, _t(spark, folder, "agent_answers"), _cells(spark, folder),
                          fresh_dir(spark, "backfill-snapshot"), 0, DEFAULT_AS_OF)
    return out["snapshot"]


def stale_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets that should have been refreshed by now, from the history and the publishers' release cadences."""
    return H.stale_datasets(_t(spark, folder, "run_history"), _t(spark, folder, "release_cadences"), DEFAULT_AS_OF)


def plan_next_run(spark: SparkSession, folder: str) -> DataFrame:
    """Datasets that the next live run should check, and why; their ids are also written as that run's id list."""
    entities = E.usable_rows(_sources(spark, folder))
    plan = RN.stored(PL.plan_next_run(entities, _history(spark, folder), _t(spark, folder, "release_cadences"), DEFAULT_AS_OF))
    plan.select("provenance").write.parquet(fresh_dir(spark, "next-run-ids"))
    return plan


def freshness_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Month by month, how many datasets had a known refresh date and how many were overdue."""
    return PL.freshness_trend(_history(spark, folder), _t(spark, folder, "release_cadences"))


def _saved(df: DataFrame, label: str) -> DataFrame:
    """Answers from outside, written before anything reads them, so that none is asked for twice."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fetch_responses(spark: SparkSession, folder: str, transport: N.Transport = N.offline_transport) -> DataFrame:
    """Stored and newly fetched exchanges for every entity URL (HEAD and GET).

    Requests already stored are not repeated; the rest go through the given
    transport.  Without one they come back as failures.
    """
    urls = _entity_url_table(spark, folder)
    reqs = urls.select("url", F.explode(F.array(F.lit("HEAD"), F.lit("GET"))).alias("method"))
    stored = _responses(spark, folder)
    have = stored.join(reqs, ["url", "method"], "left_semi")
    return have.unionByName(_saved(N.fetch_responses(reqs, stored, transport), "fetched-responses"))


def retry_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose last attempt failed for a passing reason, so that the next crawl makes them again."""
    first, later = (_t(spark, folder, name).withColumn("source", F.lit(i)) for i, name in enumerate(("responses", "followup_responses")))
    return R.open_failures(first.unionByName(later))


def infer_answers(spark: SparkSession, folder: str, model: N.Model = N.offline_model) -> DataFrame:
    """Stored and new model answers for pages without a date and downloads without a layout or latest value."""
    parsed = _parsed(spark, folder)
    dated = P.page_dates_of(parsed, DEFAULT_AS_OF)
    unresolved = parsed.join(dated.filter(F.col("date").isNull()).select("url"), "url", "left_semi")
    stored, cells = _t(spark, folder, "model_answers"), _cells(spark, folder)
    inspected = RN.stored(D.inspect_downloads(_t(spark, folder, "downloads"), cells, stored, DEFAULT_AS_OF))
    prompts = RN.stored(N.page_prompts(unresolved).unionByName(N.file_prompts(inspected, cells, stored)))
    have = stored.join(prompts.select("key", "task"), ["key", "task"], "left_semi")
    return have.unionByName(_saved(N.infer_answers(prompts, stored, model), "model-answers"))


def upsert_catalog_results(spark: SparkSession, folder: str, prior: DataFrame) -> DataFrame:
    """Merge live results of the catalog's URLs into a prior keyed snapshot.

    ``prior`` has ``dataset_id, url, last_refresh_date, tier_used``.  Every
    distinct catalog URL is evaluated once by the live cascade; each id
    takes the result of its URL first seen latest in catalog order.
    """
    scanned = _catalog(spark, folder)
    ev = _evidence(spark, folder)
    urls = scanned.select("url").distinct()
    results = C.live_cascade(urls, ev.responses, ev.agent_answers, ev.cells, DEFAULT_AS_OF)
    firsts = H.first_appearances(scanned)
    new = firsts.join(results, "url").select(
        "dataset_id", "first_order", "url", F.col("date").alias("last_refresh_date"), F.col("tier").alias("tier_used"))
    return H.upsert_snapshot(prior.select("dataset_id", "url", "last_refresh_date", "tier_used"), new)


def live_run_from_triples_csv(spark: SparkSession, csv_path: str, folder: str) -> DataFrame:
    """A live run fed by a triples export CSV; evidence tables come from ``folder``."""
    scanned = cat.scan_triples(cat.read_csv_in_order(spark, csv_path, cat.TRIPLES_SCHEMA))
    ents = RN.triple_entities(scanned)
    cfg = _live_config(spark, "triples-run")
    out = RN.live_run(spark, ents, _evidence(spark, folder), cfg)
    return out.select("provenance", "sourcedataurl", "url_used", "serial_no", "last_refresh_date", "date_found",
                      "date_method", "date_source", "source_summary", "tier_used", "verification_steps",
                      "tiers_attempted", "tier_failed_reason", "time_to_execute_sec")


def scan_triples_csv_file(spark: SparkSession, csv_path: str) -> DataFrame:
    """Source-URL rows of a triples export CSV with an id and usable candidates."""
    return cat.scan_triples(cat.read_csv_in_order(spark, csv_path, cat.TRIPLES_SCHEMA))


def resume_live_run_into(spark: SparkSession, folder: str, cfg: RN.LiveRunConfig) -> DataFrame:
    """Resume a stopped live run whose rows are in ``cfg.history_table``; returns all its rows."""
    cfg.resume = True
    out = RN.live_freshness_run(spark, _sources(spark, folder), _evidence(spark, folder), cfg)
    return out.select("provenance", "serial_no", "url_used", "last_refresh_date", "date_found", "tier_used",
                      "tiers_attempted")


def live_run_config(spark: SparkSession, label: str) -> RN.LiveRunConfig:
    """A live-run configuration writing under fresh folders of the shared work folder."""
    return _live_config(spark, label)


def evidence(spark: SparkSession, folder: str) -> RN.Evidence:
    """The stored evidence tables of ``folder`` for a live cascade."""
    return _evidence(spark, folder)


def live_freshness_run_with(spark: SparkSession, folder: str, cfg: RN.LiveRunConfig) -> DataFrame:
    """A live run over the graph of ``folder`` with an explicit configuration."""
    return RN.live_freshness_run(spark, _sources(spark, folder), _evidence(spark, folder), cfg)
