"""Reviews on hand-written rows."""

from __future__ import annotations

import datetime as dt

from freshet.operators import review as V

ENTITY = "provenance string, primary_url string, fallback_url string"


def test_agent_worklist_asks_for_a_fallback_only_after_its_primary_failed(spark):
    entities = spark.createDataFrame([
        ("waits", "p", "q"), ("again", "p", ""), ("again", "p", ""), ("found", "dated", "q"), ("browsed", "tried", "q"),
        ("skipped", "skip", "r"), ("none", "", "r"), ("same", "tried", "tried"), ("lost", "tried", "skip"),
    ], ENTITY)
    results = spark.createDataFrame(
        [("p", None, "0,1"), ("q", None, "0"), ("r", None, "0"), ("dated", "2024-01-01", "0"), ("tried", None, "0,1"), ("skip", None, "")],
        "url string, date string, tiers_attempted string")
    answers = spark.createDataFrame([("tried",), ("tried",)], "url string")
    got = {tuple(r) for r in V.agent_worklist(entities, results, answers).collect()}
    assert got == {("p", 2), ("q", 1), ("r", 2)}


def test_evidence_agreement_takes_a_year_for_any_day_in_it(spark):
    rows = [
        ("u", "page", "2024-05-01"), ("u", "page", "2023-01-01"), ("u", "agent", "2023"), ("u", "agent", "2023"), ("u", "file", "2022-07-01"),
        ("v", "page", "2024-05-01"), ("v", "agent", "2024-06-01"), ("w", "page", "2024"), ("w", "agent", "2024"), ("x", "file", "2020"),
    ]
    got = {tuple(r) for r in V.evidence_agreement(spark.createDataFrame(rows, "url string, kind string, date string")).collect()}
    assert got == {("agent", "page", 3, 2, 2 / 3), ("agent", "file", 1, 0, 0.0), ("file", "page", 1, 0, 0.0)}


def test_host_page_date_spread_counts_a_shared_page_once(spark):
    day = dt.date
    entities = spark.createDataFrame([
        ("a", "https://One.org/x", "https://one.org/y"), ("b", "https://one.org/x?q", "https://one.org/y"), ("c", "http://two.org:80", ""),
    ], ENTITY)
    pages = spark.createDataFrame([
        ("https://One.org/x", day(2024, 1, 1)), ("https://one.org/y", day(2024, 1, 11)), ("https://one.org/x?q", None),
        ("http://two.org:80", day(2023, 1, 1)), ("https://unused.org/", day(2023, 1, 1)),
    ], "url string, date date")
    got = {tuple(r) for r in V.host_page_date_spread(entities, pages).collect()}
    assert got == {
        ("one.org", 2, 2, 2, day(2024, 1, 1), day(2024, 1, 11), 10, day(2024, 1, 11), 0.5),
        ("two.org:80", 1, 1, 1, day(2023, 1, 1), day(2023, 1, 1), 0, day(2023, 1, 1), 1.0),
    }


def test_source_changes_compares_sets_of_url_pairs(spark):
    first, last = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    entities = spark.createDataFrame([("new", "n", ""), ("same", "s", "t"), ("same", "s", "t"), ("moved", "m2", "")], ENTITY)
    history = spark.createDataFrame([
        ("same", "old", None, first), ("same", "s", "t", last), ("moved", "m", None, last), ("gone", None, "g", first),
    ], "provenance string, sourcedataurl string, provenance_url string, run_timestamp timestamp")
    got = {(r[0], r[1], r[2], tuple(r[3]), tuple(r[4])) for r in V.source_changes(entities, history).collect()}
    assert got == {("new", "new", None, (), ("n",)), ("moved", "moved", last, ("m",), ("m2",)), ("gone", "gone", first, ("g",), ())}
