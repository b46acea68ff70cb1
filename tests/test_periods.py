"""Observation-period layouts and the latest period of data files."""

from __future__ import annotations

from freshet.operators import periods as PE

CELLS = "file_id string, row_id long, col_pos int, col_name string, value string"


def _cells(spark):
    # File contents below are made up for the test.
    rows = []
    wide = [("Region", ["A", "B"]), ("2019", ["1", "2"]), ("2020Q1", ["3", None]), ("2020Q4", [None, "4"]),
            ("2021", [None, " "])]
    for pos, (name, vals) in enumerate(wide):
        rows += [("wide", r, pos, name, v) for r, v in enumerate(vals)]
    single = [("Source_Year", ["2025", "2025", "2025"]), ("Reference Period", ["2021-07", "2021Q3", "FY2021"]),
              ("Value", ["1", "2", "3"])]
    for pos, (name, vals) in enumerate(single):
        rows += [("single", r, pos, name, v) for r, v in enumerate(vals)]
    split = [("Year", ["2023", "2023", "nan", "2022"]), ("Month", ["9", "10", "1", None])]
    for pos, (name, vals) in enumerate(split):
        rows += [("split", r, pos, name, v) for r, v in enumerate(vals)]
    rows += [("none", 0, 0, "Name", "x"), ("none", 0, 1, "Publication_Year", "2020")]
    rows += [("proj", 0, 0, "Year", "2021"), ("proj", 1, 0, "Year", "2100")]
    return spark.createDataFrame(rows, CELLS)


def test_layouts_and_latest(spark):
    cells = _cells(spark)
    stats = PE.header_stats(cells)
    lay = {r["file_id"]: (r["strategy"], list(r["columns"])) for r in PE.detect_period_layout(stats).collect()}
    assert lay["wide"] == ("wide", ["2019", "2020Q1", "2020Q4", "2021"])
    assert lay["single"] == ("single", ["Reference Period"])
    assert lay["split"] == ("split", ["Year", "Month"])
    assert lay["none"] == ("not_possible", [])
    layouts = PE.detect_period_layout(stats)
    latest = {r["file_id"]: (r["latest"], r["column_used"]) for r in PE.file_latest(cells, stats, layouts).collect()}
    # 2021's only values are null or blank, so 2020Q4 is the latest populated header.
    assert latest["wide"] == ("2020Q4", "2020Q4")
    # 2021-07 and 2021Q3 both start on 2021-07-01; the month is finer.
    assert latest["single"] == ("2021-07", "Reference Period")
    assert latest["split"] == ("2023-10", "Year+Month")
    assert latest["proj"] == ("2100", "Year")
    assert "none" not in latest


def test_year_months(spark):
    cells = _cells(spark)
    layouts = PE.detect_period_layout(PE.header_stats(cells))
    got = sorted(r["value"] for r in PE.distinct_year_months(cells, layouts).collect())
    assert got == ["2022", "2023-10", "2023-9"]


def test_cap_distinct_values(spark):
    vals = spark.createDataFrame([("f", str(v)) for v in range(10)] + [("g", "a")], "file_id string, value string")
    got = sorted((r["file_id"], r["value"], r["rank"]) for r in PE.cap_distinct_values(vals, 3).collect())
    assert got == [("f", "7", 3), ("f", "8", 2), ("f", "9", 1), ("g", "a", 1)]


def test_only_distinct_values_are_read_as_periods(spark):
    cells = _cells(spark)
    layouts = PE.detect_period_layout(PE.header_stats(cells))
    latest = PE.latest_period(PE.period_values(cells, layouts))
    assert {r["file_id"]: r["latest"] for r in latest.collect()} == {"single": "2021-07", "split": "2023-10", "proj": "2100"}
    # A filter that reads periods would run on every cell, below the step that drops repeated values.
    filters = [line for line in latest._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert filters and not any("fy(" in line for line in filters)
