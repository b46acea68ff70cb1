"""End-to-end runs: from a catalog to written, explained results.

``live_run``    graph (or triples export) -> entities -> one live cascade per
                distinct URL -> fallback -> explanations -> history table,
                audit logs and results CSV.
``legacy_run``  flat catalog -> one legacy cascade per distinct URL -> keyed
                snapshot (JSON lines) plus catalog report and summaries.
``backfill_run`` retry the misses of a snapshot with recorded agent sessions
                and downloaded files, then merge the hits back.

Each distinct URL is evaluated once and its result is written to the shared
checkpoint folder before entities read it, so a lost executor recomputes
from stored results rather than re-running the cascade, and the plan below
the write stays small.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.dates import as_date
from freshet.functions.urls import DEFAULT_KG_SITE_HOST, is_catalog_url
from freshet.operators import cascade as C
from freshet.operators import entities as E
from freshet.operators import explain as X
from freshet.operators import history as H
from freshet.operators import page_cascade as PC
from freshet.operators import responses as R
from freshet.operators import routing as RT
from freshet.session import stored
from freshet.sinks import history as S

RESULT_ROW_COLUMNS = [
    "provenance", "sourcedataurl", "provenance_url", "run_timestamp", "url_used", "serial_no",
    "last_refresh_date", "date_found", "date_method", "date_source", "source_summary", "tier_used",
    "verification_steps", "tiers_attempted", "tier_failed_reason", "time_to_execute_sec",
]


@dataclass
class Evidence:
    """The stored evidence a live cascade reads."""

    responses: DataFrame
    agent_answers: DataFrame
    cells: DataFrame


@dataclass
class DatedEvidence:
    """What the stored evidence tells of each of its URLs, for runs that bring their URLs in several increments."""

    commits: DataFrame
    sessions: DataFrame
    seconds: DataFrame


def date_evidence(ev: Evidence, as_of=None) -> DatedEvidence:
    """All of the evidence dated and stored, so that each increment only looks its URLs up."""
    hi = as_date(as_of)
    return DatedEvidence(stored(R.commit_dates(ev.responses, hi)), stored(C.session_outcomes(ev.agent_answers, ev.cells, hi)),
                         stored(url_seconds(ev.responses)))


def url_seconds(responses: DataFrame) -> DataFrame:
    """Recorded request time per URL: the sum of its stored exchanges' seconds."""
    return responses.groupBy("url").agg(F.sum("elapsed_sec").alias("time_to_execute_sec"))


def live_url_results(urls: DataFrame, ev: Evidence | DatedEvidence, as_of=None, hosts: RT.Hosts = RT.DEFAULT_HOSTS,
                     kg_host: str = DEFAULT_KG_SITE_HOST) -> DataFrame:
    """Live results with explanation text (``steps``) and seconds, one row per URL, stored."""
    if isinstance(ev, DatedEvidence):
        detail = C.tiered_results(urls, ev.commits, lambda left: ev.sessions.join(left, "url", "left_semi"), hosts, kg_host)
        seconds = ev.seconds
    else:
        detail = C.live_cascade_detail(urls, ev.responses, ev.agent_answers, ev.cells, as_of, hosts, kg_host)
        seconds = url_seconds(ev.responses)
    with_steps = X.url_steps(detail).join(seconds, "url", "left")
    return stored(with_steps.select(
        *C.RESULT_COLUMNS, "steps", F.col("time_to_execute_sec").alias("seconds"),
    ))


def evaluate_entities(entities: DataFrame, results: DataFrame) -> DataFrame:
    """Entity rows with the chosen result, fallback state and verification text."""
    fallen = C.entity_fallback(entities, results)
    fallen = X.with_verification(fallen)
    seconds = (
        F.when(F.col("fallback_state").isin("fallback_hit", "both_missed"),
               F.coalesce(F.col("p_seconds"), F.lit(0.0)) + F.coalesce(F.col("f_seconds"), F.lit(0.0)))
        .when(F.col("fallback_state") == "no_primary", F.col("f_seconds"))
        .otherwise(F.col("p_seconds"))
    )
    return fallen.withColumn("time_to_execute_sec", seconds)


def result_rows(evaluated: DataFrame, run_ts) -> DataFrame:
    """The fixed result layout, one run timestamp for every row."""
    c = F.col
    return evaluated.select(
        "provenance",
        c("primary_url").alias("sourcedataurl"),
        c("fallback_url").alias("provenance_url"),
        F.lit(run_ts).cast("timestamp").alias("run_timestamp"),
        "url_used", "serial_no", "last_refresh_date", "date_found",
        X.method_label(c("tier_used")).alias("date_method"),
        "date_source",
        X.source_summary(c("tier_used"), c("date_source")).alias("source_summary"),
        "tier_used", "verification_steps", "tiers_attempted", "tier_failed_reason", "time_to_execute_sec",
    )


def run_log_text(evaluated: DataFrame) -> DataFrame:
    """One audit-log text per entity row: header, one line per URL tried, result footer."""
    c = F.col

    def line(url, tiers, date, reason):
        return F.concat(
            F.lit("Evaluated "), url, F.lit(": tiers ["), F.coalesce(tiers, F.lit("")), F.lit("] -> "),
            F.coalesce(date, reason, F.lit("no date")),
        )

    primary = F.when(c("primary_url") != "", line(c("primary_url"), c("p_tiers_attempted"), c("p_date"), c("p_reason")))
    tried_fb = c("fallback_state").isin("fallback_hit", "both_missed", "no_primary")
    fallback = F.when(tried_fb, line(c("fallback_url"), c("f_tiers_attempted"), c("f_date"), c("f_reason")))
    marker = F.when(tried_fb & (c("primary_url") != ""), F.lit("--- fallback to provenance_url ---"))
    lines = F.filter(F.array(primary, marker, fallback), lambda x: x.isNotNull())
    urls = F.array_join(F.filter(F.array(F.when(c("primary_url") != "", c("primary_url")), F.when(tried_fb, c("fallback_url"))),
                                 lambda x: x.isNotNull()), ", ")

    def none(x):
        return F.coalesce(x.cast("string"), F.lit("None"))

    text = F.concat(
        F.lit("Serial: "), c("serial_no").cast("string"), F.lit("\nentity_id: "), none(c("provenance")),
        F.lit("\nurls_tried: ["), urls, F.lit("]\n\n"), F.array_join(lines, "\n\n"),
        F.lit("\n\n=== RESULT ===\ntier_used: "), none(c("tier_used")),
        F.lit("\ndate: "), none(c("last_refresh_date")), F.lit("\nsource: "), none(c("date_source")),
        F.lit("\nurl_used: "), none(c("url_used")), F.lit("\ntiers_attempted: "), none(c("tiers_attempted")),
        F.lit("\nverification_steps: "), none(c("verification_steps")),
    )
    return evaluated.withColumn("log_text", text)


@dataclass
class LiveRunConfig:
    """Where a live run writes and how it selects entities."""

    history_table: str
    history_location: str
    log_root: str
    csv_path: str | None = None
    run_timestamp: dt.datetime = dt.datetime(2026, 7, 10, 12, 0, 0)
    as_of: dt.date | None = None
    ids: list[str] | None = None
    limit: int = 0
    resume: bool = False
    execution_id: str | None = None
    hosts: RT.Hosts = RT.DEFAULT_HOSTS
    kg_host: str = DEFAULT_KG_SITE_HOST


def select_for_run(spark: SparkSession, entities: DataFrame, cfg: LiveRunConfig) -> tuple[DataFrame, int]:
    """Id filter, limit and resume, in that order; returns the rows and the first serial."""
    chosen = E.select_entities(entities, cfg.ids or [])
    chosen = E.limit_entities(chosen, cfg.limit)
    start = 1
    if cfg.resume and spark.catalog.tableExists(cfg.history_table):
        hist = S.read_history(spark, cfg.history_table)
        chosen = H.resume_entities(chosen, hist, cfg.run_timestamp)
        start = H.max_serial(hist, cfg.run_timestamp) + 1
    return chosen, start


def live_run(spark: SparkSession, entities: DataFrame, ev: Evidence, cfg: LiveRunConfig) -> DataFrame:
    """Evaluate entities and append one explained row per entity to the history.

    ``entities`` has ``input_order, provenance, primary_url, fallback_url``.
    Returns the run's rows read back from the history table.
    """
    S.evolve_history_schema(spark, cfg.history_table, cfg.history_location)
    chosen, start = select_for_run(spark, entities, cfg)
    chosen = E.assign_serials(chosen, start)
    results = live_url_results(C.entity_urls(chosen), ev, cfg.as_of, cfg.hosts, cfg.kg_host)
    run_ts = F.lit(cfg.run_timestamp).cast("timestamp")
    log_path = X.log_path(run_ts, F.col("serial_no"), F.col("provenance"), cfg.execution_id)
    evaluated = stored(run_log_text(evaluate_entities(chosen, results)).withColumn("log_path", log_path))
    rows = result_rows(evaluated, cfg.run_timestamp)
    logs = evaluated.select(run_ts.alias("run_timestamp"), "serial_no", "log_path", "log_text")
    uris = S.write_audit_logs(logs, cfg.log_root).select("serial_no", "log_uri")
    final = rows.join(uris, "serial_no", "left").withColumn("log_uri", F.coalesce(F.col("log_uri"), F.lit("")))
    S.append_history(spark, final, cfg.history_table, cfg.history_location)
    if cfg.csv_path:
        S.write_results_csv(final, cfg.csv_path, append=cfg.resume)
    return H.run_rows(S.read_history(spark, cfg.history_table), cfg.run_timestamp)


def live_freshness_run(spark: SparkSession, sources: DataFrame, ev: Evidence, cfg: LiveRunConfig) -> DataFrame:
    """A live run over graph source rows (``provenance, sourcedataurl, provenance_url``).

    The history rows report the cleaned URLs, next to the one used.
    """
    return live_run(spark, E.usable_entities(sources), ev, cfg)


def triple_entities(scanned: DataFrame) -> DataFrame:
    """Entities of a triples export: the first candidate is the only URL; no fallback."""
    return scanned.select(
        "input_order", F.col("entity_id").alias("provenance"),
        F.get(F.col("candidates"), 0).alias("primary_url"), F.lit("").alias("fallback_url"),
    )


# ---------------------------------------------------------------- legacy run


@dataclass
class LegacyRunConfig:
    snapshot_path: str
    report_path: str | None = None
    summary_path: str | None = None
    as_of: dt.date | None = None
    tier_max: int = 5
    prior_snapshot: DataFrame | None = None
    prior_history: DataFrame | None = None
    prior_run: dt.datetime | None = None
    hosts: RT.Hosts = RT.DEFAULT_HOSTS
    kg_host: str = DEFAULT_KG_SITE_HOST


def legacy_run(spark: SparkSession, scanned: DataFrame, responses: DataFrame, model_answers: DataFrame,
               cfg: LegacyRunConfig) -> dict[str, DataFrame]:
    """Catalog rows (``row_order, pos, dataset_id, url``) to a keyed snapshot.

    Returns the snapshot read back from its JSON lines, the catalog report,
    the coverage summary and the tier histogram.
    """
    by_url = E.ids_by_url(scanned)
    report = E.catalog_report(by_url)
    if cfg.report_path:
        report.write.mode("errorifexists").json(cfg.report_path)
    urls = scanned.select("url").distinct().filter(~is_catalog_url(F.col("url")))
    if cfg.prior_history is not None and cfg.prior_run is not None:
        urls = H.resume_urls(urls, cfg.prior_history, cfg.prior_run)
    results = stored(
        PC.legacy_cascade(urls, responses, model_answers, cfg.as_of, cfg.tier_max, cfg.hosts, cfg.kg_host)
        .join(url_seconds(responses), "url", "left")
    )
    firsts = H.first_appearances(scanned)
    new = firsts.join(results, "url").select(
        "dataset_id", "first_order", "url",
        F.col("date").alias("last_refresh_date"), F.col("source").alias("date_source"),
        F.col("tier").alias("tier_used"), F.col("date").isNotNull().alias("date_found"),
        "tiers_attempted", F.col("reason").alias("tier_failed_reason"),
        F.col("time_to_execute_sec").alias("extraction_time_sec"),
    )
    prior = cfg.prior_snapshot
    if prior is None:
        prior = spark.createDataFrame([], "dataset_id string, " + ", ".join(f"{n} {t}" for n, t in S.SNAPSHOT_FIELDS))
    merged = H.upsert_snapshot(prior.select("dataset_id", *[n for n, _ in S.SNAPSHOT_FIELDS]), new)
    merged = merged.filter(F.coalesce(F.col("dataset_id"), F.lit("")) != "")
    S.write_snapshot_json(merged, cfg.snapshot_path)
    snap = S.read_snapshot_json(spark, cfg.snapshot_path, "lines")
    coverage = snapshot_coverage(snap)
    tiers = snap.groupBy("tier_used").agg(F.count(F.lit(1)).alias("n"))
    if cfg.summary_path:
        coverage.write.mode("errorifexists").json(cfg.summary_path + "/coverage")
        tiers.write.mode("errorifexists").json(cfg.summary_path + "/tiers")
    return {"snapshot": snap, "report": report, "coverage": coverage, "tiers": tiers}


def snapshot_coverage(snap: DataFrame) -> DataFrame:
    """Found, total and floored percentage of a snapshot (0 when empty)."""
    g = snap.agg(F.count_if(F.col("date_found")).alias("found"), F.count(F.lit(1)).alias("total"))
    return g.select(F.col("found").cast("long"), F.col("total").cast("long"),
                    F.floor(F.col("found") * 100 / F.greatest(F.col("total"), F.lit(1))).cast("long").alias("pct"))


# ---------------------------------------------------------------- backfill


def retry_outcomes(urls: DataFrame, agent_answers: DataFrame, cells: DataFrame, as_of=None) -> DataFrame:
    """Per URL with a recorded session: its latest session judged as live tiers 1 and 2.

    Columns ``url, date, source, tier, steps_used, error``; ``date`` is null
    when the session found nothing usable.
    """
    hi = as_date(as_of)
    sess = C.session_outcomes(agent_answers.join(urls.select("url"), "url", "left_semi"), cells, hi)
    t2 = F.col("t2_date").isNotNull()
    t1 = F.col("t1_date").isNotNull()
    return sess.select(
        "url",
        F.when(t2, F.col("t2_date")).when(t1, F.col("t1_date")).alias("date"),
        F.when(t2, F.format_string(C.FILE_SOURCE, F.col("t2_column"))).when(t1, F.col("t1_source")).alias("source"),
        F.when(t2, F.lit(2)).when(t1, F.lit(1)).cast("long").alias("tier"),
        "steps_used", "error",
    )


def backfill_run(spark: SparkSession, snapshot: DataFrame, agent_answers: DataFrame, cells: DataFrame,
                 out_path: str, limit: int = 0, as_of=None) -> dict[str, DataFrame]:
    """Retry the misses of a keyed snapshot and merge hits back; write the merged snapshot.

    Missed ids are grouped by URL; with ``limit`` only the first N URLs (by
    first appearance in the snapshot's id order) are retried.
    """
    snap = snapshot.withColumn("_order", F.monotonically_increasing_id())
    missed = snap.filter(~F.col("date_found") & (F.coalesce(F.col("url"), F.lit("")) != ""))
    urls = missed.groupBy("url").agg(F.min("_order").alias("first_order"))
    if limit:
        urls = urls.orderBy("first_order").limit(int(limit))
    retries = retry_outcomes(urls, agent_answers, cells, as_of)
    prior = snap.select(F.col("url").alias("url_used"), "dataset_id", "last_refresh_date", "date_source", "tier_used",
                        "date_found", "tiers_attempted", "tier_failed_reason")
    merged = H.backfill_misses(prior, retries).select(
        "dataset_id", F.col("url_used").alias("url"), "last_refresh_date", "date_source", "tier_used", "date_found",
        "tiers_attempted", "tier_failed_reason", "tier1_steps_used", "tier1_error",
    )
    merged.write.mode("errorifexists").json(out_path)
    schema = ("dataset_id string, url string, last_refresh_date string, date_source string, tier_used bigint, "
              "date_found boolean, tiers_attempted string, tier_failed_reason string, tier1_steps_used bigint, "
              "tier1_error string")
    back = spark.read.schema(schema).json(out_path)
    coverage = snapshot_coverage(back)
    coverage.write.mode("errorifexists").json(out_path.rstrip("/") + "-coverage")
    return {"snapshot": back, "coverage": coverage}
