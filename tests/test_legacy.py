"""Legacy cascade order: handlers, page over header, model tiers, vintage year, tier cap."""

from __future__ import annotations

import datetime as dt

from freshet.operators import cascade as C
from freshet.operators import page_cascade as PC

AS_OF = dt.date(2026, 7, 10)
TS = dt.datetime(2026, 1, 1)
RESP = ("response_id long, url string, method string, variant string, status int, content_type string, "
        "headers map<string,string>, body string, error string, elapsed_sec double, fetched_at timestamp")
ANS = "key string, task string, raw_reply string, error string, answered_at timestamp"

REPO = "https://code.forgehub.example/o/r/tree/main/data/x"
COMMITS = "https://api.forgehub.example/repos/o/r/commits?path=data/x&per_page=1"
PAGE = "https://p.example/datasets/page"
HDR = "https://p.example/datasets/header-only"
BOTH = "https://p.example/datasets/page-and-header"
MODEL = "https://p.example/datasets/model"
VINT = "https://census.example/table/ACSST5Y2022/x"
NONE = "https://p.example/datasets/nothing"


def _frames(spark):
    # Stored exchanges and model replies below are made up for the test.
    lm = {"last-modified": "Tue, 05 Mar 2024 10:15:00 GMT"}
    responses = spark.createDataFrame([
        (1, COMMITS, "GET", "raw", 200, "application/json", None,
         '[{"commit": {"committer": {"date": "2023-03-03T00:00:00Z"}}}]', None, 0.1, TS),
        (2, PAGE, "GET", "raw", 200, "text/html", None,
         '<script type="application/ld+json">{"dateModified": "2022-02-02"}</script>', None, 0.1, TS),
        (3, HDR, "HEAD", "raw", 200, "text/html", lm, None, None, 0.1, TS),
        (4, BOTH, "HEAD", "raw", 200, "text/html", lm, None, None, 0.1, TS),
        (5, BOTH, "GET", "raw", 200, "text/html", None, "<p>nothing dated here</p>", None, 0.1, TS),
        (6, MODEL, "GET", "raw", 200, "text/html", None, "<p>plain page</p>", None, 0.1, TS),
    ], RESP)
    answers = spark.createDataFrame([
        (MODEL, "page_date", '{"date": "2021-06-01", "source": "table footer"}', None, TS),
        (BOTH, "browse_date", '{"date": "2020-05-05"}', None, TS),
    ], ANS)
    return responses, answers


def _run(spark, tier_max):
    responses, answers = _frames(spark)
    urls = spark.createDataFrame([(u,) for u in (REPO, PAGE, HDR, BOTH, MODEL, VINT, NONE)], "url string")
    return {r["url"]: tuple(r)[1:] for r in PC.legacy_cascade(urls, responses, answers, AS_OF, tier_max).collect()}


def test_legacy_order(spark):
    got = _run(spark, 5)
    assert got[REPO] == ("2023-03-03", "github-commits-api:committer", 0, "0", None)
    assert got[PAGE] == ("2022-02-02", "json-ld:dateModified", 2, "1,2", None)
    assert got[HDR] == ("2024-03-05", "Last-Modified header", 1, "1,2", None)
    # A page was obtained, so its header does not count; the browsing model answers at tier 5.
    assert got[BOTH] == ("2020-05-05", "browsing-model", 5, "1,2,3,4,5", None)
    assert got[MODEL] == ("2021-06-01", "table footer", 3, "1,2,3", None)
    assert got[VINT] == ("2022", "url:tid-vintage-year", 0, "1,2,4,5,0", None)
    assert got[NONE] == (None, None, None, "1,2,4,5", "no date after tiers 1,2,4,5")


def test_legacy_tier_cap(spark):
    got = _run(spark, 2)
    assert got[MODEL] == (None, None, None, "1,2", "no date after tiers 1,2")
    assert got[VINT] == (None, None, None, "1,2", "no date after tiers 1,2")
    assert got[HDR] == ("2024-03-05", "Last-Modified header", 1, "1,2", None)
