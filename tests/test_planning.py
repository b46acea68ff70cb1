"""The plan of the next run and slash dates, on hand-written rows."""

from __future__ import annotations

import datetime as dt

from freshet.operators import history, planning

D = dt.date
HISTORY = "provenance string, sourcedataurl string, provenance_url string, run_timestamp timestamp, date_found boolean, last_refresh_date string"


def test_plan_of_the_next_run(spark):
    old, run = dt.datetime(2025, 1, 1), dt.datetime(2026, 8, 1)
    entities = [("same", "http://a/1", ""), ("moved", "http://a/2", "http://b/2"), ("moved", "http://b/2", "http://a/2"), ("new", "http://a/3", ""), ("undated", "http://a/4", ""),
                ("overdue", "http://a/5", "http://a/5"), ("listing", "http://a/search?q=1", ""), ("nothing", "", ""), ("future", "http://a/6", "")]
    rows = [("same", "http://a/1", None, old, True, "2026-01-01"), ("moved", "http://a/2", None, old, True, "2026"), ("undated", "http://a/4", "", old, False, "2026-01-01"),
            ("undated", "http://a/4", "", old, True, "2026-01-01\n"), ("overdue", "http://a/5", "http://a/5", old, True, "2025-12-01"), ("listing", "x", "", old, False, None),
            ("future", "http://a/6", "", run, True, "2026-01-01"), ("gone", "http://a/7", "", old, False, None)]
    cadences = [("overdue", 30, old), ("same", 400, old)]
    plan = planning.plan_next_run(
        spark.createDataFrame(entities, "provenance string, primary_url string, fallback_url string"), spark.createDataFrame(rows, HISTORY),
        spark.createDataFrame(cadences, "provenance string, cadence_days int, stated_at timestamp"), D(2026, 7, 10))
    assert {tuple(map(str, r)) for r in plan.collect()} == {tuple(map(str, r)) for r in [
        ("moved", "changed", ["http://a/2", "http://b/2"], D(2026, 1, 1), old), ("new", "changed", ["http://a/3"], None, None),
        ("undated", "undated", ["http://a/4"], None, old), ("overdue", "overdue", ["http://a/5"], D(2025, 12, 1), old), ("future", "undated", ["http://a/6"], None, run)]}


def test_no_history_gives_no_months(spark):
    cadences = spark.createDataFrame([("a", 1, dt.datetime(2026, 1, 1))], "provenance string, cadence_days int, stated_at timestamp")
    assert planning.freshness_trend(spark.createDataFrame([], HISTORY), cadences).collect() == []


def test_a_line_end_is_no_part_of_a_date(spark):
    texts = ["2020", "2020-02-29", "2020-02-29\n", "2020\n", "2021-02-29", " 2020", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(history.refresh_day("text")).collect()] == [D(2020, 1, 1), D(2020, 2, 29)] + [None] * 6
