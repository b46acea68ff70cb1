"""File previews and checks, audit logs, retried misses and explained rows.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from freshet.operators import history, periods

TS = dt.datetime(2026, 1, 1)
CELLS = "file_id string, row_id long, col_pos int, col_name string, value string"


def cells_of(spark, files):
    """Cells of ``{file: {header: values}}``; row numbers have gaps, as in files with blank lines."""
    return spark.createDataFrame(
        [(f, 2 * n, pos, name, v) for f, columns in files.items() for pos, (name, values) in enumerate(columns.items()) for n, v in enumerate(values)], CELLS)


def test_previews(spark):
    cells = cells_of(spark, {
        "long": {"n": [str(i) for i in range(250)], "late": ["1"] * 200 + ["x"] * 50},
        "short": {"int": [" -3 ", "+4", None], "num": ["1", "2.5", ".5e3"], "text": ["1", "n/a", "2"], "none": [None, None, None]},
    })
    got = {(r.file_id, r.col_name): r for r in periods.preview_files(cells, periods.header_stats(cells)).collect()}
    assert got["long", "n"].n_preview_rows == 200
    assert got["long", "n"]["sample"] == [str(i) for i in [0, 1, 2, 3, 4, 195, 196, 197, 198, 199]]
    assert {name: got[key].inferred_type for key in got for name in [key[1]]} == {
        "n": "integer", "late": "integer", "int": "integer", "num": "number", "text": "string", "none": "empty"}
    assert got["short", "int"]["sample"] == [" -3 ", "+4", None] and got["short", "text"].col_pos == 2


def test_latest_period_over_all_files_of_a_url(spark):
    downloads = spark.createDataFrame(
        [("f1", "u"), ("f2", "u"), ("f3", "u"), ("f4", "u"), ("f5", "v"), ("f6", "w"), ("f7", "w")], "file_id string, url string")
    results = spark.createDataFrame(
        [("f1", "2021-9", "Month"), ("f2", "2021-10", "B"), ("f3", "2021-10", "A"), ("f6", "FY", "Year"), ("f7", "2019", "Year")],
        "file_id string, latest string, column_used string")
    assert sorted(tuple(r) for r in periods.latest_across_files(downloads, results).collect()) == [
        ("u", "2021-10", "B", 4), ("v", "not_possible", "none", 0), ("w", "2019", "Year", 2)]


def test_labelled_files_are_tried_column_by_column(spark):
    cells = cells_of(spark, {
        "first": {"Year": ["2020", "2021"]},
        "second": {"Date": ["2020-01-01", "2022-02-02"], "Year": ["2019", "2018"]},
        "never": {"Year": ["2020"]},
        "bare": {"Name": ["x"]},
        "unlabelled": {"Year": ["2020"]},
    })
    stats = periods.header_stats(cells)
    order = {r.file_id: r["columns"][0] for r in periods.detect_period_layout(stats).collect() if r["columns"]}
    other = {"Date": "2019", "Year": "2022-02-02"}[order["second"]]
    labels = spark.createDataFrame([("first", " 2021 "), ("second", other), ("never", "1999"), ("bare", "2020"), ("no cells", "2020")], "file_id string, expected string")
    got = {r.file_id: (r.latest, r.matched, r.tries) for r in periods.match_ground_truth(cells, stats, labels).collect()}
    assert got == {"first": ("2021", True, 1), "second": (other, True, 2), "never": ("not_possible", False, 2), "bare": ("not_possible", False, 1)}


def test_a_chosen_maximum_must_stand_in_its_column(spark):
    cells = cells_of(spark, {"f": {"Year": [" 2021 ", "2020", None], "year": ["2022", "2022", "2022"]}, "g": {"Year": ["2023"]}})
    asked = [("f", "Year", "2021\n", True), ("f", "year", "2021", False), ("f", "Gone", "2021", False), ("g", "Year", "202", False), ("g", "Year", "2023", True)]
    answers = spark.createDataFrame([row[:3] for row in asked], "file_id string, col_name string, max_value string")
    assert sorted(tuple(r) for r in periods.verify_chosen_values(answers, cells).collect()) == sorted(asked)


def test_retried_misses(spark):
    prior = spark.createDataFrame(
        [(1, "hit", "2020", "old", 0, True, "0", None), (2, "found", None, None, None, False, "1", "no date"), (3, "again", None, None, None, False, "1", "no date"),
         (4, "unasked", None, None, None, False, "1", "no date"), (5, "", None, None, None, False, "", "no url")],
        "serial_no long, url_used string, last_refresh_date string, date_source string, tier_used long, date_found boolean, tiers_attempted string, tier_failed_reason string")
    retries = spark.createDataFrame(
        [("hit", "2025", "new", 1, 3, None), ("found", "2024", "column", 2, 4, None), ("again", None, None, None, 9, "timed out"), ("", "2024", "x", 1, 1, None)],
        "url string, date string, source string, tier long, steps_used int, error string")
    got = history.backfill_misses(prior, retries).select(
        "serial_no", "last_refresh_date", "date_source", "tier_used", "date_found", "tiers_attempted", "tier_failed_reason", "tier1_steps_used", "tier1_error")
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, "2020", "old", 0, True, "0", None, None, None), (2, "2024", "column", 2, True, "1", "no date", 4, None),
        (3, None, None, None, False, "1", "no date", 9, "timed out"), (4, None, None, None, False, "1", "no date", None, None),
        (5, None, None, None, False, "", "no url", None, None)]
