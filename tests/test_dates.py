"""Date and period validation rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freshet.functions.dates import normalize_date, period_key, strict_answer_date, validate_period

AS_OF = dt.date(2026, 7, 10)


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_normalize_date_shapes_and_range(spark):
    vals = [
        "2024-03-05", "2024-03-05T23:30:00-05:00", "2024-03-05 10:00:00Z", "  2024-03-05  ",
        "March 5, 2024", "Mar 5 2024", "5 March 2024", "Tue, 05 Mar 2024 10:15:00 GMT", "March 2024",
        "3/5/2024", "13/5/2024", "2024-02-31", "2024", "N/A", "NONE", "", None, "1999-12-31",
        "2026-07-10", "2026-07-11", "April 22, 2019", "Sept 3, 2021", "next tuesday",
    ]
    got = _apply(spark, vals, lambda c: normalize_date(c, AS_OF))
    d = dt.date
    assert got == [
        d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5),
        d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 1),
        d(2024, 3, 5), d(2024, 5, 13), None, None, None, None, None, None, None,
        d(2026, 7, 10), None, d(2019, 4, 22), d(2021, 9, 3), None,
    ]


def test_day_first(spark):
    got = _apply(spark, ["3/5/2024", "13/5/2024"], lambda c: normalize_date(c, AS_OF, day_first=True))
    assert got == [dt.date(2024, 5, 3), dt.date(2024, 5, 13)]


def test_validate_period(spark):
    vals = ["2021", " 2027 ", "2028", "1999", "2100", "2021-7", "2021-07", "2021Q3", "FY2021", "2021-07-15",
            "July 2021", "2027-01-01", "junk"]
    got = _apply(spark, vals, lambda c: validate_period(c, AS_OF))
    assert got == ["2021", "2027", None, None, None, "2021-07-01", "2021-07-01", "2021-07-01", None, "2021-07-15",
                   "2021-07-01", None, None]


def test_strict_answer_date(spark):
    vals = ["2024-02-29", "2024-02-31", "2023", "2028", "1999", "2024-3-5", "March 5, 2024", "2026-07-11"]
    got = _apply(spark, vals, lambda c: strict_answer_date(c, AS_OF))
    assert got == ["2024-02-29", None, "2023", None, None, None, None, None]


def test_period_key_order(spark):
    vals = ["2020", "2020Q4", "2020-12", "2020-12-01", "FY2021", "2021-1", "December 2020", "garbage"]
    df = spark.createDataFrame([(v,) for v in vals], "v string").select("v", period_key(F.col("v")).alias("k"))
    ranked = [r["v"] for r in df.filter(F.col("k").isNotNull()).orderBy(F.col("k").desc()).collect()]
    assert ranked[0] == "2021-1"
    assert ranked[1] == "FY2021"
    assert ranked.index("2020-12-01") < ranked.index("2020-12") < ranked.index("2020Q4")
    assert ranked.index("December 2020") < ranked.index("2020-12")
    assert ranked[-1] == "2020"
    assert "garbage" not in ranked
