"""Live cascade tiers and the primary/fallback rules."""

from __future__ import annotations

import datetime as dt

from freshet import jobs
from freshet.operators import cascade as C

AS_OF = dt.date(2026, 7, 10)
TS = dt.datetime(2026, 1, 1, 0, 0, 0)
RESP = ("response_id long, url string, method string, variant string, status int, content_type string, "
        "headers map<string,string>, body string, error string, elapsed_sec double, fetched_at timestamp")
AGENT = ("url string, raw_reply string, steps_used int, error string, downloaded_file string, "
         "action_trace array<struct<step:int,action:string,args:string,intent:string,error:string>>, "
         "answered_at timestamp")
CELLS = "file_id string, row_id long, col_pos int, col_name string, value string"

REPO = "https://code.forgehub.example/org1/repo-1/tree/main/data/pop%20v2"
COMMITS = "https://api.forgehub.example/repos/org1/repo-1/commits?path=data/pop%20v2&per_page=1"


def _inputs(spark):
    # Stored exchanges, agent sessions and file cells below are made up for the test.
    responses = spark.createDataFrame([
        (1, COMMITS, "GET", "raw", 200, "application/json", None,
         '[{"commit": {"author": {"date": "2024-01-02T00:00:00Z"}, "committer": {"date": "2024-02-03T00:00:00Z"}}}]',
         None, 0.5, TS),
    ], RESP)
    trace = [(1, "click_at", "{}", "open the table", None), (2, "scroll", "{}", None, "element not found")]
    agents = spark.createDataFrame([
        ("https://b.example/agent", '```json\n{"date": "2025-05-27", "source": "footer"}\n```', 3, None, None, trace, TS),
        ("https://b.example/agent", '{"date": "2020-01-01"}', 2, None, None, None, TS - dt.timedelta(days=1)),
        ("https://b.example/file", None, 2, None, "file/1", trace[:1], TS),
        ("https://b.example/miss", '{"date": "2024-02-31"}', 5, None, None, None, TS),
        (REPO, '{"date": "2023"}', 1, None, None, None, TS),
    ], AGENT)
    cells = spark.createDataFrame([
        ("file/1", 0, 0, "Year", "2019"), ("file/1", 1, 0, "Year", "2022"), ("file/1", 2, 0, "Year", " 2021 "),
        ("file/1", 0, 1, "Value", "1"),
    ], CELLS)
    return responses, agents, cells


def test_live_cascade_tiers(spark):
    responses, agents, cells = _inputs(spark)
    urls = spark.createDataFrame([(u,) for u in [
        "https://b.example/browse/all", "https://www.kgsite.example/", REPO, "https://b.example/agent",
        "https://b.example/file", "https://b.example/miss", "https://b.example/nothing"]], "url string")
    got = {r["url"]: tuple(r)[1:] for r in C.live_cascade(urls, responses, agents, cells, AS_OF).collect()}
    assert got["https://b.example/browse/all"] == (None, None, None, "", C.CATALOG_REASON)
    assert got["https://www.kgsite.example/"] == (None, None, None, "", C.UNTRACKABLE_REASON)
    assert got[REPO] == ("2024-02-03", "github-commits-api:committer", 0, "0", None)
    assert got["https://b.example/agent"] == ("2025-05-27", "footer", 1, "1", None)
    assert got["https://b.example/file"] == ("2022", "downloaded file, column 'Year'", 2, "1,2", None)
    assert got["https://b.example/miss"] == (None, None, None, "1", "no date after tiers 1")
    assert got["https://b.example/nothing"] == (None, None, None, "1", "no date after tiers 1")


RESULTS = "url string, date string, source string, tier long, tiers_attempted string, reason string"


def test_entity_fallback_rules(spark):
    results = spark.createDataFrame([
        ("https://hit.example/", "2024-01-01", "s1", 1, "1", None),
        ("https://miss.example/", None, None, None, "1", "no date after tiers 1"),
        ("https://miss2.example/", None, None, None, "0,1", "no date after tiers 0,1"),
        ("https://fb-hit.example/", "2023-03-03", "s2", 2, "1,2", None),
        ("https://browse.example/browse", None, None, None, "", C.CATALOG_REASON),
    ], RESULTS)
    ents = spark.createDataFrame([
        (1, "p1", "https://hit.example/", "https://fb-hit.example/"),
        (2, "p2", "https://miss.example/", ""),
        (3, "p3", "https://miss.example/", "https://miss.example/"),
        (4, "p4", "https://miss.example/", "https://fb-hit.example/"),
        (5, "p5", "https://miss.example/", "https://miss2.example/"),
        (6, "p6", "", "https://fb-hit.example/"),
        (7, "p7", "https://browse.example/browse", "https://fb-hit.example/"),
    ], "input_order long, provenance string, primary_url string, fallback_url string")
    got = {r["input_order"]: (r["url_used"], r["last_refresh_date"], r["tier_used"], r["tiers_attempted"],
                              r["tier_failed_reason"], r["fallback_state"])
           for r in C.entity_fallback(ents, results).collect()}
    assert got[1] == ("https://hit.example/", "2024-01-01", 1, "1", None, "primary_hit")
    assert got[2] == ("https://miss.example/", None, None, "1", "no date after tiers 1", "no_fallback")
    assert got[3] == ("https://miss.example/", None, None, "1", "no date after tiers 1", "same_fallback")
    assert got[4] == ("https://fb-hit.example/", "2023-03-03", 2, "1,2", None, "fallback_hit")
    assert got[5] == ("https://miss.example/", None, None, "0,1", "no date after tiers 0,1", "both_missed")
    assert got[6] == ("https://fb-hit.example/", "2023-03-03", 2, "1,2", None, "no_primary")
    assert got[7] == ("https://fb-hit.example/", "2023-03-03", 2, "1,2", None, "fallback_hit")
    assert ents.count() == C.entity_fallback(ents, results).count()


def test_the_worklist_reads_the_graph_once(spark, tmp_path, monkeypatch):
    responses, agents, cells = _inputs(spark)
    urls = {"a": "https://b.example/miss", "b": "https://b.example/nothing", "c": "https://b.example/nothing", "d": REPO}
    tables = {
        "graph_edges": spark.createDataFrame([(p, "sourceDataUrl", "n/" + p) for p in urls], "subject_id string, predicate string, object_id string"),
        "graph_nodes": spark.createDataFrame([("n/" + p, url) for p, url in urls.items()], "subject_id string, value string"),
        "responses": responses, "agent_answers": agents, "file_cells": cells,
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    reads, graph_sources = [], jobs._graph_sources

    def counted(*args):
        reads.append(args)
        return graph_sources(*args)

    monkeypatch.setattr(jobs, "_graph_sources", counted)
    assert [tuple(r) for r in jobs.agent_worklist(spark, str(tmp_path)).collect()] == [("https://b.example/nothing", 2)]
    assert len(reads) == 1
