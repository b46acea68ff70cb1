"""What the next run should check, and how fresh the catalog was month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.urls import DEFAULT_KG_SITE_HOST, is_catalog_url, is_site_home
from freshet.operators.history import newest_refresh_dates, refresh_day, stale_datasets
from freshet.operators.review import source_changes


def plan_next_run(entities: DataFrame, history: DataFrame, cadences: DataFrame, as_of, default_days: int = 365,
                  kg_host: str = DEFAULT_KG_SITE_HOST) -> DataFrame:
    """Datasets to check next, with the first reason that applies and the URLs to try.

    ``changed``: new in the graph or pointed elsewhere since its last run;
    ``undated``: no refresh date known; ``overdue``: older than its release
    cadence allows.  ``entities`` has ``provenance``, ``primary_url`` and
    ``fallback_url``; datasets with nothing but catalog and untrackable URLs are left out.
    """
    url = F.col("url")
    pairs = entities.select("provenance", F.explode(F.array("primary_url", "fallback_url")).alias("url")).where(
        (url != "") & ~is_catalog_url(url) & ~is_site_home(url, kg_host)).distinct()
    urls = pairs.groupBy("provenance").agg(F.array_sort(F.collect_list("url")).alias("urls"))
    changed = source_changes(entities, history).where(F.col("change") != "gone").select("provenance", F.lit(True).alias("changed"))
    stale = stale_datasets(history, cadences, as_of, default_days).select("provenance", F.lit(True).alias("overdue"))
    runs = history.groupBy("provenance").agg(F.max("run_timestamp").alias("last_run"))
    rows = urls.join(changed, "provenance", "left").join(newest_refresh_dates(history, as_of), "provenance", "left")
    rows = rows.join(stale, "provenance", "left").join(runs, "provenance", "left")
    reason = F.when(F.col("changed"), "changed").when(F.col("refresh_date").isNull(), "undated").when(F.col("overdue"), "overdue")
    return rows.select("provenance", reason.alias("reason"), "urls", "refresh_date", "last_run").where("reason is not null")


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def freshness_trend(history: DataFrame, cadences: DataFrame, default_days: int = 365) -> DataFrame:
    """Per month, how many datasets had a run, a known refresh date, and one older than their cadence allowed.

    Each month is judged by what was known at its end.  A dataset's state only
    changes in months with news of it, and between two of them it can only
    become overdue.  So each such stretch adds to its first month and takes away
    after its last, and sums over the months give the counts.
    """
    day = refresh_day("last_refresh_date")
    ran = _month(F.to_date("run_timestamp"))
    # A date in the future of its run counts from its own month on.
    dated = history.where("date_found").select("provenance", day.alias("day"), F.greatest(ran, _month(day)).alias("month"), ran.alias("ran")).where("day is not null")
    stated = F.struct((-F.unix_micros("stated_at")).alias("age"), F.col("cadence_days").isNull().alias("irregular"), "cadence_days")
    none = F.lit(None)
    news = dated.select("provenance", "month", "day", none.cast("struct<age:bigint,irregular:boolean,cadence_days:int>").alias("stated")).unionByName(
        cadences.select("provenance", _month(F.to_date("stated_at")).alias("month"), none.cast("date").alias("day"), stated.alias("stated")))
    news = news.groupBy("provenance", "month").agg(F.max("day").alias("day"), F.min("stated").alias("stated"))
    ordered = Window.partitionBy("provenance").orderBy("month")
    so_far = ordered.rowsBetween(Window.unboundedPreceding, 0)
    known = news.select("provenance", "month", F.max("day").over(so_far).alias("day"), F.min("stated").over(so_far)["cadence_days"].alias("cadence_days"), F.lead("month").over(ordered).alias("until"))
    known = known.where("day is not null").withColumn("late", F.greatest("month", _month(F.date_add("day", F.coalesce("cadence_days", F.lit(default_days)) + 1))))
    late = F.col("until").isNull() | (F.col("late") < F.col("until"))

    def change(month: str, dataset: int, date: Column, overdue: Column) -> Column:
        return F.struct(F.col(month).alias("month"), F.lit(dataset).alias("n_datasets"), date.alias("n_dated"), overdue.alias("n_overdue"))

    one, zero = F.lit(1), F.lit(0)
    steps = known.select(F.inline(F.array(
        change("month", 0, one, zero), change("until", 0, -one, F.when(late, -1).otherwise(0)), change("late", 0, zero, F.when(late, 1).otherwise(0)))))
    first = history.groupBy("provenance").agg(F.min(ran).alias("month")).select(F.inline(F.array(change("month", 1, zero, zero))))
    span = history.agg(F.min(ran).alias("first"), F.max(ran).alias("last"))
    months = span.where("first is not null").select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    counts = ["n_datasets", "n_dated", "n_overdue"]
    changes = steps.unionByName(first).groupBy("month").agg(*(F.sum(c).alias(c) for c in counts))
    running = Window.orderBy("month")  # one row per month
    sums = months.join(changes, "month", "left").select("month", *(F.coalesce(F.sum(c).over(running), zero).cast("long").alias(c) for c in counts))
    return sums.withColumn("overdue_share", F.when(F.col("n_dated") > 0, F.col("n_overdue") / F.col("n_dated")))


_KNOWN_SQL = """
day_of AS (SELECT provenance, run_timestamp, date_found, CASE WHEN regexp_full_match(last_refresh_date, '[0-9]{4}') THEN TRY_CAST(last_refresh_date || '-01-01' AS DATE)
  WHEN regexp_full_match(last_refresh_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(last_refresh_date AS DATE) END AS day FROM run_history)
"""

FRESHNESS_TREND_SQL = "WITH " + _KNOWN_SQL + """,
months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(run_timestamp)), max(run_timestamp), INTERVAL 1 MONTH)) AS DATE) AS month FROM run_history),
ends AS (SELECT month, last_day(month) AS stop FROM months),
sets AS (SELECT month, stop, provenance, max(day) FILTER (WHERE date_found AND day <= stop) AS day FROM ends JOIN day_of ON CAST(run_timestamp AS DATE) <= stop GROUP BY ALL),
said AS (SELECT month, provenance, cadence_days, row_number() OVER (PARTITION BY month, provenance ORDER BY stated_at DESC, cadence_days NULLS LAST) AS n
  FROM ends JOIN release_cadences ON CAST(stated_at AS DATE) <= stop)
SELECT s.month, count(*) AS n_datasets, count(day) AS n_dated, count(*) FILTER (WHERE stop - day > coalesce(cadence_days, 365)) AS n_overdue,
  CASE WHEN count(day) > 0 THEN count(*) FILTER (WHERE stop - day > coalesce(cadence_days, 365)) / count(day) END AS overdue_share
FROM sets s LEFT JOIN said c ON c.month = s.month AND c.provenance = s.provenance AND c.n = 1 GROUP BY s.month
"""
