"""Observation periods of downloaded data files.

A downloaded file is stored as cells ``(file_id, row_id, col_pos, col_name,
value)``, so one job handles every file at once, whatever its format or
width.  Work on cells is always pre-aggregated before it is shuffled:

* header statistics (which columns exist, which hold any value) are a hash
  aggregate per ``(file_id, col_pos, col_name)``, so a file that holds a tenth
  of all cells costs one partial row per header per map task;
* period values are reduced to distinct trimmed values per column before they
  meet the layout table;
* year/month pairing groups by ``(file_id, row_id)``, which spreads even the
  largest file over many keys.

The layout choice itself (years as headers, one period column, year plus
month) is a rule over a file's header list, evaluated row-locally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.functions.dates import period_key, validate_period
from freshet.functions.urls import strip_ws
from freshet.session import stored

# Column names (folded: lower case, no spaces or underscores) that hold the
# observation period, in preference order.
PREFERRED = ("year", "date", "period", "observationdate", "refdate", "referenceperiod", "timeperiod")
# Folded names that describe publication or access, never the period observed.
NEVER = ("sourceyear", "publicationyear", "reportedyear", "datayear", "accessdate")
YEAR_HEADER = r"^(19|20)\d{2}(?:[Qq]\d|-\d{1,2})?$"
WIDE, SINGLE, SPLIT, NONE = "wide", "single", "split", "not_possible"
UNREADABLE = "unreadable"
DEFAULT_CAP = 15_000
PREVIEW_ROWS = 200
SAMPLE_EDGE = 5


def fold(name: Column) -> Column:
    return F.replace(F.replace(F.lower(name), F.lit(" "), F.lit("")), F.lit("_"), F.lit(""))


def _blank(v: Column) -> Column:
    return v.isNull() | (strip_ws(v) == "")


# ---------------------------------------------------------------- headers


def header_stats(cells: DataFrame) -> DataFrame:
    """One row per file header with ``populated``: any non-blank cell in the whole file."""
    return cells.groupBy("file_id", "col_pos", "col_name").agg(
        F.max(~_blank(F.col("value"))).alias("populated")
    )


def header_lists(headers: DataFrame) -> DataFrame:
    """Per file, its headers as ``array<struct(col_pos, col_name)>`` in column order."""
    return headers.groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("col_pos", "col_name"))).alias("headers")
    )


def _names(arr: Column) -> Column:
    return F.transform(arr, lambda h: h["col_name"])


def choose_layout(headers: Column, excluded: Column | None = None) -> Column:
    """``struct(strategy, columns)`` for one file's header list.

    Two or more year-like headers: ``wide``; else a year and a month column:
    ``split``; else the first preferred name: ``single``; else one year-like
    header: ``wide``; else ``not_possible``.  ``excluded`` names are ignored.
    """
    avail = headers if excluded is None else F.filter(headers, lambda h: ~F.array_contains(excluded, h["col_name"]))
    avail = F.filter(avail, lambda h: ~fold(h["col_name"]).isin(*NEVER))
    years = F.filter(avail, lambda h: strip_ws(h["col_name"]).rlike(YEAR_HEADER))
    year_col = F.get(F.filter(avail, lambda h: fold(h["col_name"]) == "year"), 0)
    month_col = F.get(F.filter(avail, lambda h: fold(h["col_name"]) == "month"), 0)
    def folds_to(p: str):
        return lambda h: fold(h["col_name"]) == p

    preferred = F.coalesce(*[F.get(F.filter(avail, folds_to(p)), 0) for p in PREFERRED])
    empty = F.array().cast("array<string>")
    strategy = (
        F.when(F.size(years) >= 2, F.lit(WIDE))
        .when(year_col.isNotNull() & month_col.isNotNull(), F.lit(SPLIT))
        .when(preferred.isNotNull(), F.lit(SINGLE))
        .when(F.size(years) == 1, F.lit(WIDE))
        .otherwise(F.lit(NONE))
    )
    columns = (
        F.when(strategy == WIDE, _names(years))
        .when(strategy == SPLIT, F.array(year_col["col_name"], month_col["col_name"]))
        .when(strategy == SINGLE, F.array(preferred["col_name"]))
        .otherwise(empty)
    )
    return F.struct(strategy.alias("strategy"), columns.alias("columns"))


def stored_layouts(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Header statistics and layouts of every file, each stored once.

    Both tables have one row per file header or per file, however many cells
    the files hold, and every later step reads them several times, so they
    are written to the checkpoint folder instead of re-aggregating the cells.
    """
    stats = stored(header_stats(cells))
    layouts = stored(detect_period_layout(stats))
    return stats, layouts


def detect_period_layout(headers: DataFrame) -> DataFrame:
    """``(file_id, strategy, columns)`` for every file with cells."""
    lay = header_lists(headers).select("file_id", choose_layout(F.col("headers")).alias("l"))
    return lay.select("file_id", "l.strategy", "l.columns")


# ---------------------------------------------------------------- values


def period_cells(cells: DataFrame) -> DataFrame:
    """Cells of columns that some layout could pick as a period or month column."""
    return cells.filter(fold(F.col("col_name")).isin(*(PREFERRED + ("month",))))


def _distinct_column_values(cells: DataFrame) -> DataFrame:
    v = strip_ws(F.col("value"))
    return (
        cells
        .select("file_id", "col_name", v.alias("value"))
        .filter(F.col("value").isNotNull() & (F.col("value") != ""))
        .distinct()
    )


def distinct_periods(cells: DataFrame, layouts: DataFrame, keys: tuple[str, ...] = (), any_column: bool = False) -> DataFrame:
    """Distinct trimmed non-blank values of each ``single`` layout's column.

    With ``any_column`` a layout may name a column that the library's own rule never picks.
    """
    chosen = layouts.filter(F.col("strategy") == SINGLE).select(
        *keys, "file_id", F.get(F.col("columns"), 0).alias("col_name")
    )
    named = cells.join(chosen.select("file_id", "col_name").distinct(), ["file_id", "col_name"], "left_semi")
    vals = _distinct_column_values(named if any_column else period_cells(cells))
    return chosen.join(vals, ["file_id", "col_name"]).select(
        *keys, "file_id", F.col("col_name").alias("column_name"), "value"
    )


_NAN = ("nan", "none")


def distinct_year_months(cells: DataFrame, layouts: DataFrame, keys: tuple[str, ...] = (), any_column: bool = False) -> DataFrame:
    """Distinct ``<year>-<month>`` (or ``<year>``) strings of each ``split`` layout, unpadded."""
    chosen = layouts.filter(F.col("strategy") == SPLIT).select(
        *keys, "file_id", F.get(F.col("columns"), 0).alias("ycol"), F.get(F.col("columns"), 1).alias("mcol")
    )
    pc = (cells if any_column else period_cells(cells)).select("file_id", "row_id", "col_name", strip_ws(F.col("value")).alias("v"))
    joined = pc.join(chosen, "file_id").filter((F.col("col_name") == F.col("ycol")) | (F.col("col_name") == F.col("mcol")))
    rows = joined.groupBy(*keys, "file_id", "ycol", "mcol", "row_id").agg(
        F.max(F.when(F.col("col_name") == F.col("ycol"), F.col("v"))).alias("y"),
        F.max(F.when(F.col("col_name") == F.col("mcol"), F.col("v"))).alias("m"),
    )
    good_y = F.col("y").isNotNull() & (F.col("y") != "") & ~F.lower(F.col("y")).isin(*_NAN)
    good_m = F.col("m").isNotNull() & (F.col("m") != "") & ~F.lower(F.col("m")).isin(*_NAN)
    combo = F.when(good_m, F.concat(F.col("y"), F.lit("-"), F.col("m"))).otherwise(F.col("y"))
    return (
        rows.filter(good_y)
        .select(*keys, "file_id", F.concat(F.col("ycol"), F.lit("+"), F.col("mcol")).alias("column_used"), combo.alias("value"))
        .distinct()
    )


def period_values(cells: DataFrame, layouts: DataFrame, keys: tuple[str, ...] = (), any_column: bool = False) -> DataFrame:
    """``(file_id, column_used, value)`` of single and split layouts together."""
    single = distinct_periods(cells, layouts, keys, any_column).withColumnRenamed("column_name", "column_used")
    return single.unionByName(distinct_year_months(cells, layouts, keys, any_column))


def latest_period(values: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The value with the greatest period key per file, as written (no validation).

    ``max_by`` passes over values without a key.  A filter on the key would be
    moved down to the cells and read each cell's value as a period.
    """
    best = values.groupBy(*keys, "file_id").agg(F.max_by(F.struct("value", "column_used"), period_key(F.col("value"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(*keys, "file_id", F.col("b.value").alias("latest"), F.col("b.column_used").alias("column_used"))


def latest_wide_period(stats: DataFrame, layouts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """The latest populated year header of each ``wide`` layout."""
    chosen = layouts.filter(F.col("strategy") == WIDE).select(*keys, "file_id", F.explode("columns").alias("col_name"))
    pop = stats.filter(F.col("populated")).select("file_id", "col_name").distinct()
    cand = chosen.join(pop, ["file_id", "col_name"])
    best = cand.groupBy(*keys, "file_id").agg(F.max_by(F.col("col_name"), period_key(F.col("col_name"))).alias("h"))
    return best.filter(F.col("h").isNotNull()).select(*keys, "file_id", F.col("h").alias("latest"), F.col("h").alias("column_used"))


def file_latest(cells: DataFrame, stats: DataFrame, layouts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per file, its latest period and column: the wide rule or the period-value rule.

    The cells of period columns are stored, so that all cells are searched for them once.
    """
    wide = latest_wide_period(stats, layouts, keys)
    named = stored(period_cells(cells).select("file_id", "row_id", "col_name", "value"))
    other = latest_period(period_values(named, layouts, keys), keys)
    return wide.unionByName(other)


def latest_across_files(downloads: DataFrame, results: DataFrame) -> DataFrame:
    """Latest period over all files of each downloaded URL.

    The greatest period key wins (ties: smaller file id); ``files_checked``
    counts every download of the URL.  A URL with no result reports
    ``not_possible``, ``none`` and 0.
    """
    d = downloads.select("url", "file_id")
    r = results.withColumn("_k", period_key(F.col("latest"))).filter(F.col("_k").isNotNull())
    per_url = d.join(r, "file_id")
    top = per_url.groupBy("url").agg(F.max("_k").alias("_top"))
    winners = per_url.join(top, "url").filter(F.col("_k") == F.col("_top")).groupBy("url").agg(
        F.min_by(F.struct("latest", "column_used"), F.col("file_id")).alias("b")
    )
    counts = d.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    out = counts.join(winners, "url", "left")
    hit = F.col("b").isNotNull()
    return out.select(
        "url",
        F.when(hit, F.col("b.latest")).otherwise(F.lit(NONE)).alias("latest"),
        F.when(hit, F.col("b.column_used")).otherwise(F.lit("none")).alias("column_used"),
        F.when(hit, F.col("n")).otherwise(F.lit(0)).cast("long").alias("files_checked"),
    )


def file_period_results(downloads: DataFrame, layouts: DataFrame, results: DataFrame, as_of=None) -> DataFrame:
    """Per download: layout, latest period, its column and the validated period."""
    return (
        downloads.select("file_id", "url")
        .join(layouts.select("file_id", "strategy"), "file_id", "left")
        .join(results, "file_id", "left")
        .select(
            "file_id", "url",
            F.coalesce(F.col("strategy"), F.lit(UNREADABLE)).alias("strategy"),
            "latest", "column_used",
            validate_period(F.col("latest"), as_of).alias("validated"),
        )
    )


def cap_distinct_values(values: DataFrame, cap: int = DEFAULT_CAP) -> DataFrame:
    """The ``cap`` largest distinct values per file (code-point order), ranked from 1.

    ``row_number`` under a rank filter is planned as a per-partition group
    limit before the shuffle, so a file with many values sends at most ``cap``
    rows from each map task.
    """
    v = values.select("file_id", "value").distinct()
    w = Window.partitionBy("file_id").orderBy(F.col("value").desc())
    return v.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= cap).select(
        "file_id", "value", F.col("rank").cast("int")
    )


# ---------------------------------------------------------------- ground truth

MAX_TRIES = 3


def match_ground_truth(cells: DataFrame, stats: DataFrame, labels: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Up to ``max_tries`` column choices per labelled file, excluding earlier choices.

    The first try whose latest value equals the expected text (both trimmed)
    is kept with ``matched`` true, else the last try made; a try with no
    possible layout ends the search.
    """
    lab = labels.select("file_id", "expected")
    hl = header_lists(stats.join(lab.select("file_id"), "file_id", "left_semi").select("file_id", "col_pos", "col_name"))
    # Each try excludes the columns of the earlier ones; every try is its own
    # column, so the plan grows linearly with the number of tries.
    step = hl.withColumn("_excl", F.array().cast("array<string>"))
    for t in range(1, max_tries + 1):
        lay = choose_layout(F.col("headers"), F.col("_excl"))
        step = step.withColumn(f"_t{t}", F.struct(F.lit(t).alias("try"), lay["strategy"].alias("strategy"),
                                                  lay["columns"].alias("columns")))
        step = step.withColumn("_excl", F.array_union(F.col("_excl"), F.col(f"_t{t}.columns")))
    layouts = step.select("file_id", F.explode(F.array(*[F.col(f"_t{t}") for t in range(1, max_tries + 1)])).alias("t")) \
        .select("file_id", F.col("t.try").alias("try"), "t.strategy", "t.columns")
    # Every later branch reads the tries; store them once (one row per labelled file and try).
    layouts = stored(layouts)
    sub_cells = cells.join(lab.select("file_id"), "file_id", "left_semi")
    values = file_latest(sub_cells, stats, layouts, keys=("try",))
    per_try = layouts.join(values, ["file_id", "try"], "left").join(lab, "file_id")
    matched = (strip_ws(F.col("latest")) == strip_ws(F.col("expected"))) & (F.col("strategy") != NONE)
    per_try = per_try.withColumn("matched", F.coalesce(matched, F.lit(False)))
    # The search stops at the first match or the first try without a layout.
    stop = F.col("matched") | (F.col("strategy") == NONE)
    ended = per_try.groupBy("file_id").agg(
        F.min(F.when(stop, F.col("try"))).alias("_stop"), F.max("try").alias("_last")
    )
    final = per_try.join(ended, "file_id").filter(F.col("try") == F.coalesce(F.col("_stop"), F.col("_last")))
    return final.select(
        "file_id", "expected",
        F.coalesce(F.col("latest"), F.lit(NONE)).alias("latest"),
        F.coalesce(F.col("column_used"), F.lit("none")).alias("column_used"),
        "matched",
        F.col("try").cast("int").alias("tries"),
    )


# ---------------------------------------------------------------- previews


def preview_files(cells: DataFrame, stats: DataFrame, rows: int = PREVIEW_ROWS, edge: int = SAMPLE_EDGE) -> DataFrame:
    """Columns, inferred types and a head/tail sample of each file's first ``rows`` rows."""
    w = Window.partitionBy("file_id").orderBy("row_id")
    preview = (
        cells.select("file_id", "row_id").distinct()
        .withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= rows)
    )
    n = preview.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_preview_rows"))
    pcells = cells.join(preview.select("file_id", "row_id"), ["file_id", "row_id"], "left_semi")
    tv = strip_ws(F.col("value"))
    types = pcells.groupBy("file_id", "col_pos").agg(
        F.count("value").alias("_nn"),
        F.count_if(F.col("value").isNotNull() & ~tv.rlike(r"^[+-]?\d+$")).alias("_nonint"),
        F.count_if(F.col("value").isNotNull() & ~tv.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")).alias("_nonnum"),
    )
    sample_rows = preview.join(n, "file_id").filter(
        (F.col("rn") <= edge) | (F.col("rn") > F.col("n_preview_rows") - edge)
    ).select("file_id", "row_id")
    heads = stats.select("file_id", "col_pos", "col_name").dropDuplicates(["file_id", "col_pos"])
    grid = sample_rows.join(heads, "file_id").join(
        cells.select("file_id", "row_id", "col_pos", "value").dropDuplicates(["file_id", "row_id", "col_pos"]),
        ["file_id", "row_id", "col_pos"], "left",
    )
    samples = grid.groupBy("file_id", "col_pos").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("row_id", "value"))), lambda s: s["value"]).alias("sample")
    )
    inferred = (
        F.when(F.coalesce(F.col("_nn"), F.lit(0)) == 0, F.lit("empty"))
        .when(F.col("_nonint") == 0, F.lit("integer"))
        .when(F.col("_nonnum") == 0, F.lit("number"))
        .otherwise(F.lit("string"))
    )
    return (
        heads.join(n, "file_id")
        .join(types, ["file_id", "col_pos"], "left")
        .join(samples, ["file_id", "col_pos"], "left")
        .select("file_id", F.col("col_pos").cast("int"), "col_name", F.col("n_preview_rows").cast("int"),
                inferred.alias("inferred_type"), "sample")
    )


def verify_chosen_values(max_answers: DataFrame, cells: DataFrame) -> DataFrame:
    """Whether each model-chosen maximum is literally one of its column's values.

    ``max_answers`` has ``file_id``, ``col_name`` and ``max_value``.  Only the
    cells of the asked columns whose trimmed value equals the answer are
    looked up (a semi-join on all three keys).
    """
    asked = max_answers.select("file_id", "col_name", strip_ws(F.col("max_value")).alias("v"))
    found = (
        cells.select("file_id", "col_name", strip_ws(F.col("value")).alias("v"))
        .filter(F.col("v").isNotNull())
        .join(asked, ["file_id", "col_name", "v"], "left_semi")
        .distinct()
        .withColumn("verified", F.lit(True))
    )
    return (
        max_answers.withColumn("v", strip_ws(F.col("max_value")))
        .join(found, ["file_id", "col_name", "v"], "left")
        .select("file_id", "col_name", "max_value", F.coalesce(F.col("verified"), F.lit(False)).alias("verified"))
    )


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

_SQL_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"


def _sql_trim(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _SQL_WS + "+|" + _SQL_WS + "+$', '', 'g')"


_PREF_RANK = "CASE folded " + " ".join(f"WHEN '{p}' THEN {i}" for i, p in enumerate(PREFERRED)) + " END"

LAYOUTS_SQL = (
    "WITH h AS (SELECT DISTINCT file_id, col_pos, col_name FROM file_cells), "
    "f AS (SELECT *, regexp_replace(lower(col_name), '[ _]', '', 'g') AS folded, "
    "regexp_matches(" + _sql_trim("col_name") + ", '^(19|20)[0-9]{2}([Qq][0-9]|-[0-9]{1,2})?$') AS yearlike FROM h), "
    "a AS (SELECT *, " + _PREF_RANK + " AS pref FROM f WHERE folded NOT IN ("
    + ", ".join(f"'{n}'" for n in NEVER) + ")), "
    "per AS (SELECT file_id, "
    "list(col_name ORDER BY col_pos, col_name) FILTER (WHERE yearlike) AS years, "
    "arg_min(col_name, col_pos) FILTER (WHERE folded = 'year') AS ycol, "
    "arg_min(col_name, col_pos) FILTER (WHERE folded = 'month') AS mcol, "
    "arg_min(col_name, pref * 100000 + col_pos) FILTER (WHERE pref IS NOT NULL) AS preferred "
    "FROM a GROUP BY file_id), "
    "files AS (SELECT DISTINCT file_id FROM file_cells) "
    "SELECT files.file_id, "
    "CASE WHEN len(coalesce(years, [])) >= 2 THEN 'wide' WHEN ycol IS NOT NULL AND mcol IS NOT NULL THEN 'split' "
    "WHEN preferred IS NOT NULL THEN 'single' WHEN len(coalesce(years, [])) = 1 THEN 'wide' "
    "ELSE 'not_possible' END AS strategy, "
    "CASE WHEN len(coalesce(years, [])) >= 2 THEN years WHEN ycol IS NOT NULL AND mcol IS NOT NULL THEN [ycol, mcol] "
    "WHEN preferred IS NOT NULL THEN [preferred] WHEN len(coalesce(years, [])) = 1 THEN years "
    "ELSE CAST([] AS VARCHAR[]) END AS columns "
    "FROM files LEFT JOIN per ON files.file_id = per.file_id"
)

DETECT_PERIOD_LAYOUT_SQL = LAYOUTS_SQL

DISTINCT_PERIODS_SQL = (
    "WITH l AS (" + LAYOUTS_SQL + "), s AS (SELECT file_id, columns[1] AS column_name FROM l WHERE strategy = 'single') "
    "SELECT DISTINCT s.file_id, s.column_name, " + _sql_trim("c.value") + " AS value "
    "FROM s JOIN file_cells c ON c.file_id = s.file_id AND c.col_name = s.column_name "
    "WHERE c.value IS NOT NULL AND " + _sql_trim("c.value") + " <> ''"
)

DISTINCT_YEAR_MONTHS_SQL = (
    "WITH l AS (" + LAYOUTS_SQL + "), s AS (SELECT file_id, columns[1] AS ycol, columns[2] AS mcol FROM l "
    "WHERE strategy = 'split'), "
    "r AS (SELECT s.file_id, s.ycol, s.mcol, c.row_id, "
    "max(" + _sql_trim("c.value") + ") FILTER (WHERE c.col_name = s.ycol) AS y, "
    "max(" + _sql_trim("c.value") + ") FILTER (WHERE c.col_name = s.mcol) AS m "
    "FROM s JOIN file_cells c ON c.file_id = s.file_id AND (c.col_name = s.ycol OR c.col_name = s.mcol) "
    "GROUP BY s.file_id, s.ycol, s.mcol, c.row_id) "
    "SELECT DISTINCT file_id, ycol || '+' || mcol AS column_used, "
    "CASE WHEN m IS NOT NULL AND m <> '' AND lower(m) NOT IN ('nan', 'none') THEN y || '-' || m ELSE y END AS value "
    "FROM r WHERE y IS NOT NULL AND y <> '' AND lower(y) NOT IN ('nan', 'none')"
)
