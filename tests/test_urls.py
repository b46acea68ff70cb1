"""URL cleaning and classification rules."""

from __future__ import annotations

from pyspark.sql import functions as F

from freshet.functions.urls import is_catalog_url, is_site_home, url_candidates


def _cands(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select("i", url_candidates(F.col("v")).alias("c")).orderBy("i").collect()
    return [r["c"] for r in out]


def test_url_candidates_cleaning(spark):
    got = _cands(spark, [
        None,
        "",
        "N/A",
        "HTTP://x.example/a",
        "ftp://x.example/a",
        '  "https://a.example/x"  ',
        "\t https://a.example/x?q=1#frag \n",
        " https://a.example/1 , https://b.example/2,",
        "https://a.example/1,,ftp://b,https://c.example/3",
        "http://www.fbi.gov/stats",
        "http://fbi.gov/stats",
        "http://fbi.gov/a,http://fbi.gov/b",
        '""https://q.example/""',
        "https://a.example/dup,https://a.example/dup",
    ])
    assert got == [
        [], [], [], [], [],
        ["https://a.example/x"],
        ["https://a.example/x?q=1#frag"],
        ["https://a.example/1", "https://b.example/2"],
        ["https://a.example/1", "https://c.example/3"],
        ["https://www.fbi.gov/stats"],
        ["https://fbi.gov/stats"],
        ["http://fbi.gov/a", "http://fbi.gov/b"],
        ["https://q.example/"],
        ["https://a.example/dup", "https://a.example/dup"],
    ]


def test_catalog_and_home_flags(spark):
    urls = [
        "https://search.example.org/x",
        "https://a.example.org/#/browse",
        "https://a.example.org/Search?q=1",
        "https://a.example.org/data?category=x",
        "https://a.example.org/browse/all",
        "https://a.example.org/datasets/1",
        "https://www.kgsite.example/",
        "http://kgsite.example",
        "https://kgsite.example/browse",
        "https://kgsite.example/tools",
        " https://KGSITE.example/ ",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r["url"]: (r["c"], r["h"]) for r in df.select(
        "url", is_catalog_url(F.col("url")).alias("c"), is_site_home(F.col("url"), "kgsite.example").alias("h")).collect()}
    assert [got[u][0] for u in urls] == [False, False, True, True, True, False, False, False, True, False, False]
    assert [got[u][1] for u in urls] == [False, False, False, False, False, False, True, True, False, False, True]
