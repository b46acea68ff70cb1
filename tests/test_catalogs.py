"""Flat catalogs, triples exports and the lists made from them.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from freshet.operators import cascade, entities

TS = dt.datetime(2026, 1, 1)


def test_sample_ignores_partitioning(spark):
    rows = spark.range(1, 101).withColumnRenamed("id", "input_order")
    picks = [sorted(r.input_order for r in entities.sample_entities(df, 10, seed).collect()) for df, seed in [(rows.coalesce(1), 3), (rows.repartition(7), 3), (rows, 4)]]
    assert picks[0] == picks[1] != picks[2] and len(set(picks[0])) == 10
    assert entities.sample_entities(rows, 500).count() == 100
    chosen = {r.input_order for seed in range(60) for r in entities.sample_entities(rows.limit(5), 2, seed).collect()}
    assert len(chosen) == 5


def test_rows_that_share_a_url_share_its_result(spark):
    ents = spark.createDataFrame([(1, "p", "u", "v"), (2, "q", "u", ""), (3, "r", "", "u")], "input_order long, provenance string, primary_url string, fallback_url string")
    results = spark.createDataFrame([("u", "2024-01-01", 1, "1"), ("v", None, None, "0,1")], "url string, date string, tier long, tiers_attempted string")
    assert sorted(tuple(r) for r in cascade.resolve_distinct_urls(ents, results).collect()) == [
        (1, "fallback", "v", None, None, "0,1"), (1, "primary", "u", "2024-01-01", 1, "1"), (2, "primary", "u", "2024-01-01", 1, "1"), (3, "fallback", "u", "2024-01-01", 1, "1")]
