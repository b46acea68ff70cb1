"""Page extraction rules: JSON-LD, meta tags, daily titles, body text and sub-links."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from freshet.functions import html
from freshet.operators import pages as P

AS_OF = dt.date(2026, 7, 10)
D = dt.date

# Page bodies below are made up for the tests.
PAGES = {
    "https://a.example/jsonld-order": (
        '<script type="application/ld+json">not json</script>'
        '<script type="application/ld+json">[{"dateModified": "2020-01-01"}]</script>'
        '<script type="application/ld+json">{"datePublished": "2021-02-03", "dateModified": "2021-05-06"}</script>'
    ),
    "https://a.example/jsonld-graph": (
        '<script type="application/ld+json">{"dateModified": "", "@graph": [{"dateModified": "2022-03-04"}]}</script>'
    ),
    "https://a.example/jsonld-nonstring": (
        '<script type="application/ld+json">{"dateModified": 20200101, "datePublished": "2021-01-01"}</script>'
        '<script type="application/ld+json">{"dateCreated": "2019-09-09"}</script>'
    ),
    "https://a.example/meta": (
        '<meta name="DC.date" content="2023-04-05"><meta name="dcterms.modified" content="bad">'
        '<meta name="dcterms.modified" content="2023-01-01"><meta property="og:updated_time" content="2024-01-01">'
        '<meta name="cdc:last_reviewed" content="June 7, 2023">'
    ),
    "https://a.example/body": (
        "<p>Page last updated: January 5, 2024.</p><p>Data updated March 3, 2024.</p>"
        "<p>Website last revised: May 1, 2025</p><p>as of 2026-07-08</p>"
    ),
    "https://www.reservebank.example/releases/h15/": (
        "<h1>Selected Interest Rates (Daily) - July 8, 2026</h1><p>Updated daily</p>"
    ),
    "https://a.example/none": "<p>No dates here at all.</p><script>var d='2020-01-01';</script>",
}


def _parsed(spark):
    df = spark.createDataFrame(list(PAGES.items()), "url string, body string")
    return P.parse_pages(df)


def test_page_dates(spark):
    got = {r["url"]: (r["date"], r["source"], r["cadence"]) for r in P.page_dates_of(_parsed(spark), AS_OF).collect()}
    assert got["https://a.example/jsonld-order"] == (D(2021, 5, 6), "json-ld:dateModified", None)
    assert got["https://a.example/jsonld-graph"] == (D(2022, 3, 4), "json-ld:dateModified", None)
    assert got["https://a.example/jsonld-nonstring"] == (D(2019, 9, 9), "json-ld:dateCreated", None)
    assert got["https://a.example/meta"] == (D(2023, 6, 7), "meta:cdc:last_reviewed", None)
    # The decoy window ends where a match starts, so "Page last updated:" still counts;
    # "Website last revised" is dropped and the as-of date is too recent.
    assert got["https://a.example/body"] == (D(2024, 3, 3), "body-text", None)
    assert got["https://www.reservebank.example/releases/h15/"] == (
        D(2026, 7, 8), "body-text:title-date (daily-cadence)", "daily")
    assert got["https://a.example/none"] == (None, "", None)


def test_meta_priority_without_cdc(spark):
    df = spark.createDataFrame([("https://m.example/", '<meta name="dc.date" content="2020-02-02">'
                                 '<meta name="DCTERMS.modified" content="2021-03-03">')], "url string, body string")
    r = P.page_dates_of(P.parse_pages(df), AS_OF).collect()[0]
    assert (r["date"], r["source"]) == (D(2021, 3, 3), "meta:dcterms.modified")


def test_parse_pages_parts(spark):
    df = spark.createDataFrame([("https://p.example/a/b", '<html><head><style>x{}</style><meta name="k" content="v">'
                                 '</head><body><a href="../c#f">Data <b>file</b></a><noscript>hidden</noscript>'
                                 ' A &amp; B </body></html>')], "url string, body string")
    r = P.parse_pages(df).collect()[0]
    assert r["text"] == "Data file A & B"
    assert [tuple(m) for m in r["metas"]] == [("k", "v")]
    assert [tuple(link) for link in r["links"]] == [("../c#f", "Data file", "https://p.example/c#f")]


def test_rank_sublinks(spark):
    body = (
        '<a href="/data/2023/table.html">Latest data</a>'
        '<a href="/about">About the data</a>'
        '<a href="/data/2023/table.html#x">dup</a>'
        '<a href="https://other.example/data">Data</a>'
        '<a href="/files/x.csv">Download</a>'
        '<a href="/2021/notes">notes</a>'
        '<a href="mailto:a@b">data</a>'
        '<a href="/reports">Reports</a>'
    )
    df = spark.createDataFrame([("https://s.example/home", body)], "url string, body string")
    got = [(r["rank"], r["link"], r["score"]) for r in P.rank_sublinks(P.parse_pages(df)).orderBy("rank").collect()]
    assert got == [
        (1, "https://s.example/data/2023/table.html", 3),
        (2, "https://s.example/2021/notes", 1),
    ]


def test_large_pages_are_parsed_in_small_slices():
    bodies = ["x" * 400_000, None, *["<p>y"] * 3, *["z" * 400_000] * 8]  # made up for the test
    batch = pa.RecordBatch.from_arrays([pa.array(bodies)], ["body"])
    slices = [part["body"].to_pylist() for part in html.page_slices(batch)]
    assert [body for part in slices for body in part] == bodies
    assert all(sum(len(b or "") for b in part[:-1]) <= html.SLICE_BYTES for part in slices) and len(slices) == 4
    assert [part.num_rows for part in html.page_slices(batch.slice(0, 0))] == [0]
