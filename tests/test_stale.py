"""Stale datasets on hand-written history rows."""

from __future__ import annotations

import datetime as dt

from freshet.operators.history import stale_datasets


def test_stale_datasets(spark):
    day = dt.datetime(2026, 7, 1)
    found = [
        ("old", "2025-01-01", True, day), ("old", "2024", True, day), ("year", "2026", True, day), ("fresh", "2026-07-01", True, day),
        ("bad", "2024-02-31", True, day), ("missed", "2020-01-01", False, day), ("later", "2020-01-01", True, dt.datetime(2026, 7, 11)),
        ("edge", "2026-07-01", True, dt.datetime(2026, 7, 10, 23)), ("old", "2027-01-01", True, day),
    ]
    stated = [("year", 30, day), ("year", 900, dt.datetime(2026, 1, 1)), ("edge", 8, day), ("edge", None, day), ("old", None, day), ("old", 5, dt.datetime(2020, 1, 1))]
    history = spark.createDataFrame(found, "provenance string, last_refresh_date string, date_found boolean, run_timestamp timestamp")
    cadences = spark.createDataFrame(stated, "provenance string, cadence_days int, stated_at timestamp")
    got = {tuple(r) for r in stale_datasets(history, cadences, dt.date(2026, 7, 10)).collect()}
    assert got == {
        ("old", dt.date(2025, 1, 1), 555, None, 365),
        ("year", dt.date(2026, 1, 1), 190, 30, 30),
        ("edge", dt.date(2026, 7, 1), 9, 8, 8),
    }
