"""Rules of single extractors on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from freshet.functions.html import split_page
from freshet.operators import entities, history, pages, responses, routing

AS_OF = dt.date(2026, 7, 10)


def test_text_node_with_a_lone_angle_bracket_stays_whole():
    assert split_page("<p>x<5 units</p><p>a<!-- c -->b &amp; c</p>", "")["text"] == "x<5 units a b & c"


@pytest.mark.parametrize(("text", "date"), [
    ("Last refresh: March 3, 2024", dt.date(2024, 3, 3)),
    ("dataset publish on 2024-05-06. And more", dt.date(2024, 5, 6)),
    ("Data as of 2024-01-02. Updated 2023-01-01", dt.date(2024, 1, 2)),
    ("Page revised: last updated 2024-02-02", None),
    ("nothing 2024-02-02", None),
])
def test_body_text_phrases(spark, text, date):
    hit = pages.body_text_hit(F.lit(text), F.lit(False), AS_OF)
    assert spark.range(1).select(hit["date"]).first()[0] == date


@pytest.mark.parametrize(("block", "date"), [
    ({"@graph": {"dateModified": "2024-01-01"}, "datePublished": "2023-02-03"}, dt.date(2023, 2, 3)),
    ({"@graph": [{"dateModified": "2024-01-01"}]}, dt.date(2024, 1, 1)),
    ({"dateModified": 5, "datePublished": "2023-02-03"}, None),
])
def test_jsonld_graph(spark, block, date):
    hit = pages.jsonld_hit(F.array(F.lit(json.dumps(block))), AS_OF)
    assert spark.range(1).select(hit["date"]).first()[0] == date


def exchange(url, body):
    return (1, url, "GET", "raw", 200, "application/json", None, json.dumps(body), None, 0.1, dt.datetime(2025, 1, 1))


def test_routes(spark):
    urls = [
        "https://code.forgehub.example/o/r/tree/main/data%20set/x?ref=abc", "https://other.example/?u=code.forgehub.example/o/r/tree/main/x",
        "https://code.forgehub.example/o/r/tree/main", "http://www.kb.example/wiki/Project:Main_Page", "https://kb.example/?q=1",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r.url: (r.handler, r.request_url) for r in routing.route_urls(df, routing.LEGACY).collect()}
    assert got == {
        urls[0]: ("code_tree", "https://api.forgehub.example/repos/o/r/commits?path=data set/x&per_page=1"),
        urls[3]: ("kb_home", "https://query.kb.example/"),
    }


def test_empty_id_frame_is_no_filter(spark):
    rows = spark.createDataFrame([("a",), ("b",)], "provenance string")
    assert entities.select_entities(rows, rows.limit(0)).count() == 2
    assert entities.select_entities(rows, rows.where("provenance = 'b'")).count() == 1


def test_url_that_another_id_listed_first_counts_from_there(spark):
    scanned = spark.createDataFrame([(1, 0, "x", "late"), (2, 0, "y", "early"), (3, 0, "y", "late")], "row_order long, pos int, dataset_id string, url string")
    new = history.first_appearances(scanned).withColumn("last_refresh_date", F.col("url")).withColumn("tier_used", F.lit(1).cast("long"))
    prior = spark.createDataFrame([], "dataset_id string, url string, last_refresh_date string, tier_used long")
    assert {r.dataset_id: r.url for r in history.upsert_snapshot(prior, new).collect()} == {"x": "late", "y": "early"}
