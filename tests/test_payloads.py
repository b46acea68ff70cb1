"""Dates from stored payloads, linked pages and rendered pages.  All exchanges are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from freshet.operators import answers, pages, responses

AS_OF = dt.date(2026, 7, 10)
TS = dt.datetime(2025, 1, 1)


def dates(df):
    return {r.url: (str(r.date), r.source) for r in df.collect()}


def test_dateless_page_takes_the_latest_date_of_its_links(spark):
    page_dates = spark.createDataFrame(
        [("a", None, "", None), ("b", None, "", None), ("c", dt.date(2020, 1, 1), "own", None), ("l1", dt.date(2024, 1, 1), "one", None),
         ("l2", dt.date(2024, 1, 1), "two", "daily"), ("l3", dt.date(2023, 1, 1), "three", None), ("l4", None, "", None)],
        "url string, date date, source string, cadence string")
    links = spark.createDataFrame(
        [("a", 1, "l3", 2), ("a", 2, "l2", 2), ("a", 3, "l1", 2), ("a", 4, "gone", 2), ("b", 1, "l4", 2), ("c", 1, "l1", 2)],
        "url string, rank int, link string, score int")
    assert [tuple(r) for r in pages.subpage_dates(page_dates, links).collect()] == [("a", dt.date(2024, 1, 1), "two (sub:l2)", "l2", "daily")]


def test_dates_too_recent_to_trust(spark):
    daily = "https://www.federalreserve.gov/releases/h15/"
    rows = [("u", "model", "2026-07-03"), ("v", "model", "2026-07-04"), ("u", "header", "2026-06-26"), ("v", "header", "2026-06-27"), ("v", "page", "2026-07-10")]
    df = spark.createDataFrame([(u, k, dt.date.fromisoformat(d)) for u, k, d in [*rows, (daily, "model", "2026-07-09"), (daily, "header", "2026-07-09")]],
                               "url string, kind string, date date")
    kept = {(r.url, r.kind) for r in answers.recency_guard(df, AS_OF, allow=("federalreserve.gov/releases/h15",)).collect()}
    assert kept == {("u", "model"), ("u", "header"), ("v", "page"), (daily, "model")}
