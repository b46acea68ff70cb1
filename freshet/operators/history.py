"""Jobs over the result history: reports, resume, retries and snapshot merges.

The history is append-only and a retried insert can leave exact copies of a
row, so every report first keeps one row per run and serial number, with only
the columns it reads.  Reports group by run, host
or dataset; none gathers a whole group into one task except the bounded
per-URL id lists that retries need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.dates import year_first_key
from freshet.functions.urls import url_authority

HISTORY_COLUMNS = [
    ("provenance", "string"), ("sourcedataurl", "string"), ("provenance_url", "string"),
    ("run_timestamp", "timestamp"), ("url_used", "string"), ("serial_no", "bigint"),
    ("last_refresh_date", "string"), ("date_found", "boolean"), ("date_method", "string"),
    ("date_source", "string"), ("source_summary", "string"), ("tier_used", "bigint"),
    ("verification_steps", "string"), ("tiers_attempted", "string"), ("tier_failed_reason", "string"),
    ("time_to_execute_sec", "double"), ("log_uri", "string"),
]
HISTORY_NAMES = [n for n, _ in HISTORY_COLUMNS]


def distinct_rows(history: DataFrame) -> DataFrame:
    """The history with exact copies of a row kept once."""
    return history.distinct()


def one_per_serial(history: DataFrame, *columns: str) -> DataFrame:
    """One row per (run_timestamp, serial_no), as rows sharing that key are copies.

    With ``columns``, only the key and those are read and shuffled.
    """
    key = ["run_timestamp", "serial_no"]
    return (history.select(*key, *columns) if columns else history).dropDuplicates(key)


def run_rows(history: DataFrame, run_ts) -> DataFrame:
    """The rows of one run; the filter reaches the scan (and its partitions) when stored."""
    return history.filter(F.col("run_timestamp") == F.lit(run_ts).cast("timestamp"))


# ---------------------------------------------------------------- reports


def coverage_summary(history: DataFrame) -> DataFrame:
    """Per run: found, total and floored percentage (0 on an empty run)."""
    g = one_per_serial(history, "date_found").groupBy("run_timestamp").agg(
        F.count_if(F.col("date_found")).alias("found"), F.count(F.lit(1)).alias("total")
    )
    return g.select(
        "run_timestamp", F.col("found").cast("long"), F.col("total").cast("long"),
        F.floor(F.col("found") * 100 / F.greatest(F.col("total"), F.lit(1))).cast("long").alias("pct"),
    )


def tier_histogram(history: DataFrame) -> DataFrame:
    """Rows per (run, winning tier); a null tier means no date."""
    return one_per_serial(history, "tier_used").groupBy("run_timestamp", "tier_used").agg(F.count(F.lit(1)).cast("long").alias("n"))


def host_of(url: Column) -> Column:
    return url_authority(url)


def shared_date_audit(history: DataFrame, run_ts, min_datasets: int = 3, min_share: float = 0.5) -> DataFrame:
    """Hosts where many distinct datasets of one run report the same date.

    A platform-wide timestamp (a CMS footer, a portal's own update time)
    shows up as one date shared by most datasets of a host.
    """
    dated = run_rows(history, run_ts).filter(F.col("date_found")).select(
        host_of(F.col("url_used")).alias("host"), "last_refresh_date", "provenance"
    ).distinct()
    per_date = dated.groupBy("host", "last_refresh_date").agg(F.countDistinct("provenance").alias("n_datasets"))
    per_host = dated.groupBy("host").agg(F.countDistinct("provenance").alias("host_datasets"))
    return (
        per_date.join(per_host, "host")
        .withColumn("share", F.col("n_datasets") / F.col("host_datasets"))
        .filter((F.col("n_datasets") >= min_datasets) & (F.col("share") >= min_share))
        .select("host", "last_refresh_date", F.col("n_datasets").cast("long"),
                F.col("host_datasets").cast("long"), "share")
    )


def recent_results(history: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest rows (copies counted separately), ranked from 1.

    Sort plus limit runs as a per-partition top-n and a merge of those lists.
    """
    top = history.orderBy(F.col("run_timestamp").desc(), F.col("serial_no").asc()).limit(n)
    w = Window.orderBy(F.col("run_timestamp").desc(), F.col("serial_no").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "provenance", "run_timestamp", "serial_no", "last_refresh_date", "date_found",
    )


def latest_refresh_per_dataset(history: DataFrame) -> DataFrame:
    """Per dataset: its latest run's result and the newest refresh date ever found."""
    h = one_per_serial(history, "provenance", "last_refresh_date", "date_found")
    g = h.groupBy("provenance").agg(
        F.max("run_timestamp").alias("last_run"),
        F.max_by(F.struct("last_refresh_date", "date_found"), F.struct("run_timestamp", "serial_no")).alias("_last"),
        F.max_by(F.col("last_refresh_date"), F.when(F.col("date_found"), F.struct(
            year_first_key(F.col("last_refresh_date")).alias("k"), F.col("last_refresh_date").alias("t")))).alias("best_date"),
        F.countDistinct("run_timestamp").alias("runs"),
    )
    return g.select(
        "provenance", "last_run",
        F.col("_last.last_refresh_date").alias("last_result_date"),
        F.col("_last.date_found").alias("last_found"),
        "best_date", F.col("runs").cast("long"),
    )


def refresh_changes(history: DataFrame) -> DataFrame:
    """Datasets whose reported date changed between consecutive runs they appear in."""
    per_run = one_per_serial(history, "provenance", "last_refresh_date").groupBy("provenance", "run_timestamp").agg(
        F.max_by("last_refresh_date", "serial_no").alias("d")
    )
    w = Window.partitionBy("provenance").orderBy("run_timestamp")
    seq = per_run.select(
        "provenance", F.lag("run_timestamp").over(w).alias("prev_run"), F.col("run_timestamp").alias("run"),
        F.lag("d").over(w).alias("prev_date"), F.col("d").alias("new_date"),
    )
    return seq.filter(F.col("prev_run").isNotNull() & ~F.col("prev_date").eqNullSafe(F.col("new_date")))


def host_hit_rates(history: DataFrame) -> DataFrame:
    """Per source host: rows, found, hit rate and skipped rows."""
    d = one_per_serial(history, "url_used", "date_found", "tiers_attempted").filter(F.coalesce(F.col("url_used"), F.lit("")) != "")
    g = d.groupBy(host_of(F.col("url_used")).alias("host")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date_found")).alias("found"),
        F.count_if(F.col("tiers_attempted") == "").alias("skipped"),
    )
    return g.select("host", F.col("rows").cast("long"), F.col("found").cast("long"),
                    (F.col("found") / F.col("rows")).alias("hit_rate"), F.col("skipped").cast("long"))


def execution_time_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of seconds per URL evaluation, per tier.

    ``percentile_approx`` keeps a bounded sketch per group and merges
    partial sketches, so a huge tier costs no more than a small one.
    """
    d = one_per_serial(history, "tier_used", "time_to_execute_sec").filter(F.col("time_to_execute_sec").isNotNull())
    g = d.groupBy("tier_used").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("time_to_execute_sec", [0.5, 0.95], accuracy).alias("q"),
    )
    return g.select("tier_used", "n", F.get(F.col("q"), 0).alias("p50"), F.get(F.col("q"), 1).alias("p95"))


def dedupe_history(history: DataFrame) -> DataFrame:
    """The history with exact copies of a row kept once."""
    return distinct_rows(history)


# ---------------------------------------------------------------- resume and retry


def max_serial(history: DataFrame, run_ts) -> int:
    """The highest serial a run used (0 when none): one aggregated number."""
    row = run_rows(history, run_ts).agg(F.max("serial_no").alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def scan_prior_results(history: DataFrame, run_ts) -> DataFrame:
    """Ids already written by a stopped run, with the highest serial it used.

    The maximum is one number, aggregated in partial phases and read on the
    driver, then attached as a literal; the id list stays distributed.
    """
    rows = run_rows(history, run_ts).select(F.coalesce(F.col("provenance"), F.lit("")).alias("provenance"))
    top = max_serial(history, run_ts)
    return rows.distinct().select("provenance", F.lit(top).cast("long").alias("max_serial"))


def resume_entities(entities: DataFrame, history: DataFrame, run_ts) -> DataFrame:
    """Entities whose provenance the stopped run has not written, misses included."""
    done = run_rows(history, run_ts).select("provenance").filter(F.col("provenance").isNotNull()).distinct()
    return entities.join(done, "provenance", "left_anti")


def resume_urls(catalog_urls: DataFrame, history: DataFrame, run_ts) -> DataFrame:
    """Distinct non-catalog catalog URLs that no prior row of the run found a date for."""
    from freshet.functions.urls import is_catalog_url

    done = run_rows(history, run_ts).filter(F.col("date_found")).select(F.col("url_used").alias("url")).distinct()
    urls = catalog_urls.select("url").distinct().filter(~is_catalog_url(F.col("url")))
    return urls.join(done, "url", "left_anti")


def misses_by_url(history: DataFrame, run_ts) -> DataFrame:
    """Ids of a run that found no date, grouped by their non-empty URL, in serial order."""
    miss = run_rows(history, run_ts).filter(~F.col("date_found") & (F.coalesce(F.col("url_used"), F.lit("")) != ""))
    g = miss.groupBy(F.col("url_used").alias("url")).agg(
        F.array_sort(F.collect_list(F.struct("serial_no", "provenance"))).alias("_ids"),
        F.min("serial_no").alias("first_serial"),
    )
    return g.select("url", F.transform("_ids", lambda s: s["provenance"]).alias("ids"), "first_serial")


def backfill_misses(prior: DataFrame, retries: DataFrame, key: str = "serial_no") -> DataFrame:
    """Merge retry results into the missed rows of a prior result table.

    ``prior`` has ``url_used``, ``last_refresh_date``, ``date_source``,
    ``tier_used``, ``date_found``, ``tiers_attempted``, ``tier_failed_reason``;
    ``retries`` has ``url, date, source, tier, steps_used, error`` per URL
    (a session exists; ``date`` null when it found nothing).  A new date and
    source win when present; the tier changes only on a hit; the retry's
    step count and error are added.  Hits and rows without a retry keep their
    values and get null retry columns.
    """
    r = retries.select(
        F.col("url").alias("url_used"), F.col("date").alias("_rd"), F.col("source").alias("_rs"),
        F.col("tier").alias("_rt"), F.col("steps_used").alias("_steps"), F.col("error").alias("_err"),
        F.lit(True).alias("_has"),
    )
    missed = ~F.col("date_found") & (F.coalesce(F.col("url_used"), F.lit("")) != "")
    j = prior.withColumn("_missed", missed).join(r, "url_used", "left")
    use = F.col("_missed") & F.coalesce(F.col("_has"), F.lit(False))
    hit = use & F.col("_rd").isNotNull()
    new_date = F.when(hit, F.col("_rd")).otherwise(F.col("last_refresh_date"))
    out = j.select(
        *[c for c in prior.columns if c not in ("last_refresh_date", "date_source", "tier_used", "date_found")],
        new_date.alias("last_refresh_date"),
        F.when(hit, F.col("_rs")).otherwise(F.col("date_source")).alias("date_source"),
        F.when(hit, F.col("_rt")).otherwise(F.col("tier_used")).cast("long").alias("tier_used"),
        (F.coalesce(new_date, F.lit("")) != "").alias("date_found"),
        F.when(use, F.col("_steps")).cast("long").alias("tier1_steps_used"),
        F.when(use, F.col("_err")).alias("tier1_error"),
    )
    return out


def refresh_day(column: str) -> Column:
    """A refresh date's text as a day: a bare year is its first one, and what is no date is null."""
    text = F.col(column)
    whole = F.when(text.rlike(r"\A[0-9]{4}\z"), F.concat(text, F.lit("-01-01"))).when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text)
    return whole.try_cast("date")


def _known_by(moment: str, as_of) -> Column:
    return F.col(moment) < F.date_add(F.lit(as_of).cast("date"), 1).cast("timestamp")


def newest_refresh_dates(history: DataFrame, as_of) -> DataFrame:
    """``(provenance, refresh_date)``: each dataset's newest refresh date known and reached by the day ``as_of``."""
    known = history.where(F.col("date_found") & _known_by("run_timestamp", as_of)).select("provenance", refresh_day("last_refresh_date").alias("refresh_date"))
    return known.where(F.col("refresh_date") <= F.lit(as_of).cast("date")).groupBy("provenance").agg(F.max("refresh_date").alias("refresh_date"))


def stale_datasets(history: DataFrame, cadences: DataFrame, as_of, default_days: int = 365) -> DataFrame:
    """Datasets whose newest refresh date is older than their release cadence allows on the day ``as_of``.

    Only runs and cadence statements up to the end of that day count.  A bare
    year stands for its first day; later dates and texts that are no date are
    ignored.  Without a cadence a dataset may be ``default_days`` old.
    """
    latest = F.min(F.struct((-F.unix_micros("stated_at")).alias("age"), F.col("cadence_days").isNull().alias("irregular"), "cadence_days"))
    stated = cadences.where(_known_by("stated_at", as_of)).groupBy("provenance").agg(latest["cadence_days"].alias("cadence_days"))
    aged = newest_refresh_dates(history, as_of).join(stated, "provenance", "left").select(
        "provenance", "refresh_date", F.datediff(F.lit(as_of).cast("date"), "refresh_date").alias("age_days"), "cadence_days",
        F.coalesce("cadence_days", F.lit(default_days)).alias("max_age_days"))
    return aged.where("age_days > max_age_days")


def first_appearances(scanned: DataFrame) -> DataFrame:
    """Each id's distinct URLs with the place where the URL first stands in the whole catalog, under any id."""
    places = scanned.groupBy("url").agg(F.min(F.struct("row_order", "pos")).alias("first_order"))
    return scanned.select("dataset_id", "url").distinct().join(places, "url")


def upsert_snapshot(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new per-URL results into a snapshot keyed by dataset id.

    ``new`` has one row per (dataset_id, url) with ``first_order`` (the URL's
    first position in the whole catalog) and the result columns.  An id with
    any new result takes the one whose URL was first seen latest, even if it
    missed; other ids keep their prior record.
    """
    cols = [c for c in prior.columns if c != "dataset_id"]
    newest = new.groupBy("dataset_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("first_order")).alias("_n")
    ).select("dataset_id", "_n.*")
    kept = prior.join(newest.select("dataset_id"), "dataset_id", "left_anti")
    return kept.unionByName(newest.select("dataset_id", *cols))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

LATEST_RUN_ROWS_SQL = "SELECT * FROM run_history WHERE run_timestamp = (SELECT max(run_timestamp) FROM run_history)"

COVERAGE_SUMMARY_SQL = """
SELECT run_timestamp,
       count(*) FILTER (WHERE date_found) AS found,
       count(*) AS total,
       CAST(floor(100.0 * count(*) FILTER (WHERE date_found) / greatest(count(*), 1)) AS BIGINT) AS pct
FROM (SELECT DISTINCT * FROM run_history) d
GROUP BY run_timestamp
"""

TIER_HISTOGRAM_SQL = """
SELECT run_timestamp, tier_used, count(*) AS n
FROM (SELECT DISTINCT * FROM run_history) d
GROUP BY run_timestamp, tier_used
"""

HOST_HIT_RATES_SQL = """
SELECT lower(regexp_extract(url_used, '://([^/?#]*)', 1)) AS host,
       count(*) AS rows,
       count(*) FILTER (WHERE date_found) AS found,
       CAST(count(*) FILTER (WHERE date_found) AS DOUBLE) / count(*) AS hit_rate,
       count(*) FILTER (WHERE tiers_attempted = '') AS skipped
FROM (SELECT DISTINCT * FROM run_history) d
WHERE coalesce(url_used, '') <> ''
GROUP BY 1
"""

DEDUPE_HISTORY_SQL = """
SELECT provenance, run_timestamp, serial_no, last_refresh_date, date_found, tier_used
FROM (SELECT DISTINCT * FROM run_history) d
"""

RECENT_RESULTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY run_timestamp DESC, serial_no ASC) AS INTEGER) AS rank,
       provenance, run_timestamp, serial_no, last_refresh_date, date_found
FROM run_history
ORDER BY run_timestamp DESC, serial_no ASC
LIMIT 50
"""

LATEST_REFRESH_PER_DATASET_SQL = """
WITH h AS (SELECT DISTINCT * FROM run_history),
last AS (
  SELECT provenance, run_timestamp AS last_run, last_refresh_date AS last_result_date, date_found AS last_found
  FROM (SELECT *, row_number() OVER (PARTITION BY provenance ORDER BY run_timestamp DESC, serial_no DESC) AS rn FROM h) x
  WHERE rn = 1),
best AS (
  SELECT provenance, last_refresh_date AS best_date
  FROM (SELECT *, row_number() OVER (PARTITION BY provenance ORDER BY
          CASE WHEN regexp_full_match(last_refresh_date, '[0-9]{4}') THEN last_refresh_date || '-01-01'
               ELSE last_refresh_date END DESC, last_refresh_date DESC) AS rn
        FROM h WHERE date_found AND last_refresh_date IS NOT NULL) x
  WHERE rn = 1),
runs AS (SELECT provenance, count(DISTINCT run_timestamp) AS runs FROM h GROUP BY provenance)
SELECT l.provenance, l.last_run, l.last_result_date, l.last_found, b.best_date, r.runs
FROM last l
LEFT JOIN best b ON l.provenance IS NOT DISTINCT FROM b.provenance
JOIN runs r ON l.provenance IS NOT DISTINCT FROM r.provenance
"""

REFRESH_CHANGES_SQL = """
WITH h AS (SELECT DISTINCT * FROM run_history),
per_run AS (
  SELECT provenance, run_timestamp, last_refresh_date AS d
  FROM (SELECT *, row_number() OVER (PARTITION BY provenance, run_timestamp ORDER BY serial_no DESC) AS rn FROM h) x
  WHERE rn = 1),
seq AS (
  SELECT provenance,
         lag(run_timestamp) OVER (PARTITION BY provenance ORDER BY run_timestamp) AS prev_run,
         run_timestamp AS run,
         lag(d) OVER (PARTITION BY provenance ORDER BY run_timestamp) AS prev_date,
         d AS new_date
  FROM per_run)
SELECT * FROM seq WHERE prev_run IS NOT NULL AND prev_date IS DISTINCT FROM new_date
"""

SCAN_PRIOR_RESULTS_SQL = """
WITH r AS (""" + LATEST_RUN_ROWS_SQL + """)
SELECT DISTINCT coalesce(provenance, '') AS provenance,
       (SELECT CAST(coalesce(max(serial_no), 0) AS BIGINT) FROM r) AS max_serial
FROM r
"""

MISSES_BY_URL_SQL = """
WITH r AS (""" + LATEST_RUN_ROWS_SQL + """)
SELECT url_used AS url, list(provenance ORDER BY serial_no) AS ids, min(serial_no) AS first_serial
FROM r
WHERE NOT date_found AND coalesce(url_used, '') <> ''
GROUP BY url_used
"""

SHARED_DATE_AUDIT_SQL = """
WITH r AS (""" + LATEST_RUN_ROWS_SQL + """),
d AS (SELECT DISTINCT lower(regexp_extract(url_used, '://([^/?#]*)', 1)) AS host, last_refresh_date, provenance
      FROM r WHERE date_found),
pd AS (SELECT host, last_refresh_date, count(DISTINCT provenance) AS n_datasets FROM d GROUP BY 1, 2),
ph AS (SELECT host, count(DISTINCT provenance) AS host_datasets FROM d GROUP BY 1)
SELECT pd.host, pd.last_refresh_date, pd.n_datasets, ph.host_datasets,
       CAST(pd.n_datasets AS DOUBLE) / ph.host_datasets AS share
FROM pd JOIN ph ON pd.host = ph.host
WHERE pd.n_datasets >= 3 AND CAST(pd.n_datasets AS DOUBLE) / ph.host_datasets >= 0.5
"""
