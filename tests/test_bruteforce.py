"""Date normalization and period validation checked against plain-Python versions.

The Python versions below read each accepted shape with ``datetime.strptime``
(an independent route from the Spark regex chain) and are run over every
distinct value the tables hold.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from freshet import jobs

AS_OF = dt.date(2026, 7, 10)
FLOOR = dt.date(2000, 1, 1)

_TIME = r"\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?"
_ZONE = r"(?:z|utc|gmt|[+-]\d{2}:?\d{2})"
_ISO = re.compile(r"(\d{4}-\d{2}-\d{2})(?:(?:t|\s+)" + _TIME + r"\s*" + _ZONE + r"?)?", re.I)
_WEEKDAY = re.compile(r"^(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?,?\s+", re.I)
_HTTP_TAIL = re.compile(r"\s+" + _TIME + r"(?:\s*" + _ZONE + r")?$", re.I)
_FORMATS = ("%B %d, %Y", "%b %d, %Y", "%B %d %Y", "%b %d %Y", "%B %d,%Y", "%b %d,%Y",
            "%d %B %Y", "%d %b %Y", "%d %B, %Y", "%d %b, %Y")
_MONTH_ONLY = ("%B %Y", "%b %Y", "%B, %Y", "%b, %Y")


def py_normalize(raw: str | None, as_of: dt.date = AS_OF) -> dt.date | None:
    if raw is None:
        return None
    s = raw.strip()
    if s == "" or s.upper() in ("NONE", "N/A", "NA") or re.fullmatch(r"\d{4}", s):
        return None
    d = None
    m = _ISO.fullmatch(s)
    if m:
        try:
            d = dt.date.fromisoformat(m.group(1))
        except ValueError:
            return None
    else:
        t = re.sub(r"\s+", " ", s).replace(".", "")
        t = re.sub(r"(?i)\bsept\b", "Sep", t)
        t = _WEEKDAY.sub("", t)
        t = _HTTP_TAIL.sub("", t) if re.match(r"^\d", t) else t
        for fmt in _FORMATS:
            try:
                d = dt.datetime.strptime(t, fmt).date()
                break
            except ValueError:
                pass
        if d is None:
            for fmt in _MONTH_ONLY:
                try:
                    d = dt.datetime.strptime(t, fmt).date()
                    break
                except ValueError:
                    pass
        if d is None:
            m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
            if m:
                a, b, y = int(m.group(1)), int(m.group(2)), int(m.group(3))
                month, day = (b, a) if a > 12 else (a, b)
                try:
                    d = dt.date(y, month, day)
                except ValueError:
                    return None
    if d is None or not (FLOOR <= d <= as_of):
        return None
    return d


def py_validate_period(raw: str | None, as_of: dt.date = AS_OF) -> str | None:
    if raw is None:
        return None
    s = raw.strip()
    if re.fullmatch(r"\d{4}", s):
        return s if 2000 <= int(s) <= as_of.year + 1 else None
    m = re.fullmatch(r"(\d{4})-(\d{1,2})", s)
    q = re.fullmatch(r"(\d{4})[qQ]([1-4])", s)
    if re.fullmatch(r"(?i)fy\d{4}", s):
        return None
    d = None
    if m:
        try:
            d = dt.date(int(m.group(1)), int(m.group(2)), 1)
        except ValueError:
            d = None
    elif q:
        d = dt.date(int(q.group(1)), (int(q.group(2)) - 1) * 3 + 1, 1)
    else:
        d = py_normalize(s, as_of)
    if d is None or not (FLOOR <= d <= as_of):
        return None
    return d.isoformat()


def _folders(data_root):
    return [os.path.join(data_root, f) for f in ("sf0.01", "odd")]


def test_normalize_dates_brute_force(spark, data_root):
    for folder in _folders(data_root):
        got = {r["raw"]: r["date"] for r in jobs.normalize_dates(spark, folder).collect()}
        assert got
        bad = {raw: (d, py_normalize(raw)) for raw, d in got.items() if d != py_normalize(raw)}
        assert not bad, list(bad.items())[:10]


def test_validate_periods_brute_force(spark, data_root):
    for folder in _folders(data_root):
        got = {r["raw"]: r["result"] for r in jobs.validate_periods(spark, folder).collect()}
        assert got
        bad = {raw: (v, py_validate_period(raw)) for raw, v in got.items() if v != py_validate_period(raw)}
        assert not bad, list(bad.items())[:10]


def test_header_values_brute_force(spark, sf):
    from pyspark.sql import functions as F

    from freshet.operators import responses as R

    heads = R.latest_responses(jobs._responses(spark, sf), "HEAD", cols=("url", "response_id", "fetched_at", "headers"))
    raw = heads.select("url", F.coalesce(F.when(F.col("headers")["last-modified"] != "", F.col("headers")["last-modified"]),
                                         F.col("headers")["x-last-modified"]).alias("v")).collect()
    got = {r["url"]: r["date"] for r in R.header_values(jobs._responses(spark, sf), AS_OF).collect()}
    want = {r["url"]: py_normalize(r["v"]) for r in raw if py_normalize(r["v"]) is not None}
    skipped = {u for u in want if re.search(r"(?i)\.(pdf|xlsx|xls)$", re.split(r"[?#]", u.split("://", 1)[-1], maxsplit=1)[0])}
    assert got == {u: d for u, d in want.items() if u not in skipped}


_MONTHS = {m: i + 1 for i, m in enumerate(
    ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
     "november", "december"])}
_MONTHS.update({m[:3]: i for m, i in list(_MONTHS.items())})
_MONTHS["sept"] = 9


def py_period_key(raw: str):
    s = raw.strip()
    try:
        if re.fullmatch(r"\d{4}", s):
            return (dt.date(int(s), 1, 1), 0, raw)
        m = re.fullmatch(r"(?i)fy(\d{4})", s)
        if m:
            return (dt.date(int(m.group(1)), 1, 1), 0, raw)
        m = re.fullmatch(r"(?i)(\d{4})q([1-4])", s)
        if m:
            return (dt.date(int(m.group(1)), (int(m.group(2)) - 1) * 3 + 1, 1), 1, raw)
        m = re.fullmatch(r"(\d{4})-(\d{1,2})", s)
        if m:
            return (dt.date(int(m.group(1)), int(m.group(2)), 1), 2, raw)
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", s)
        if m:
            return (dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))), 3, raw)
        m = re.fullmatch(r"([A-Za-z]+)\s+(\d{4})", s)
        if m and m.group(1).lower() in _MONTHS:
            return (dt.date(int(m.group(2)), _MONTHS[m.group(1).lower()], 1), 2, raw)
    except ValueError:
        return None
    return None


def test_latest_period_brute_force(spark, data_root):
    for folder in _folders(data_root):
        values = [(r["file_id"], r["value"]) for r in jobs.distinct_periods(spark, folder).collect()]
        values += [(r["file_id"], r["value"]) for r in jobs.distinct_year_months(spark, folder).collect()]
        best = {}
        for fid, v in values:
            k = py_period_key(v)
            if k is not None and (fid not in best or k > best[fid]):
                best[fid] = k
        got = {r["file_id"]: r["latest"] for r in jobs.latest_period(spark, folder).collect()}
        assert got == {fid: k[2] for fid, k in best.items()}


def test_latest_wide_period_brute_force(spark, data_root):
    for folder in _folders(data_root):
        layouts = {r["file_id"]: list(r["columns"]) for r in jobs.detect_period_layout(spark, folder).collect()
                   if r["strategy"] == "wide"}
        cells = spark.read.parquet(os.path.join(folder, "file_cells.parquet"))
        populated = {(r["file_id"], r["col_name"]) for r in cells.collect()
                     if r["value"] is not None and r["value"].strip() != "" and r["file_id"] in layouts}
        want = {}
        for fid, cols in layouts.items():
            keys = [py_period_key(c) for c in cols if (fid, c) in populated]
            keys = [k for k in keys if k is not None]
            if keys:
                want[fid] = max(keys)[2]
        got = {r["file_id"]: r["latest"] for r in jobs.latest_wide_period(spark, folder).collect()}
        assert got == want


def _strip_fences(raw: str) -> str:
    s = raw.strip()
    s = re.sub(r"(?m)^```(?:json)?|```$", "", s)
    return s.strip()


def py_agent_date(raw: str, as_of: dt.date = AS_OF):
    import json

    try:
        obj = json.loads(_strip_fences(raw))
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("date"), str):
        return None
    v = obj["date"].strip()
    if v.upper() in ("", "NULL", "NONE", "N/A"):
        return None
    if re.fullmatch(r"\d{4}", v):
        return (v, obj.get("source", "computer-use")) if 2000 <= int(v) <= as_of.year + 1 else None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return None
    try:
        d = dt.date.fromisoformat(v)
    except ValueError:
        return None
    return (v, obj.get("source", "computer-use")) if FLOOR <= d <= as_of else None


def test_agent_answer_dates_brute_force(spark, data_root):
    for folder in _folders(data_root):
        rows = spark.read.parquet(os.path.join(folder, "agent_answers.parquet")).select(
            "url", "raw_reply", "answered_at").collect()
        latest = {}
        for r in rows:
            if r["raw_reply"] is None:
                continue
            key = (r["answered_at"], _neg(r["raw_reply"]))
            if r["url"] not in latest or key > latest[r["url"]][0]:
                latest[r["url"]] = (key, r["raw_reply"])
        want = {}
        for url, (_, raw) in latest.items():
            got = py_agent_date(raw)
            if got is not None:
                want[url] = got
        got = {r["url"]: (r["date"], r["source"]) for r in jobs.agent_answer_dates(spark, folder).collect()}
        assert got == want


class _neg:
    """Reverse ordering for a string, so the smallest reply wins ties on time."""

    def __init__(self, s: str):
        self.s = s

    def __lt__(self, other):
        return self.s > other.s

    def __gt__(self, other):
        return self.s < other.s

    def __eq__(self, other):
        return self.s == other.s


_ALLOW = ("federalreserve.gov/releases/h15", "federalreserve.gov/datadownload/choose.aspx?rel=h15",
          "reservebank.example/releases/h15")


def test_text_answer_dates_brute_force(spark, data_root):
    import json

    defaults = {"page_date": ("text-model", 3), "browse_date": ("browsing-model", 5)}
    for folder in _folders(data_root):
        rows = spark.read.parquet(os.path.join(folder, "model_answers.parquet")).collect()
        latest = {}
        for r in rows:
            if r["task"] not in defaults or r["raw_reply"] is None:
                continue
            k = (r["key"], r["task"])
            order = (r["answered_at"], _neg(r["raw_reply"]))
            if k not in latest or order > latest[k][0]:
                latest[k] = (order, r["raw_reply"])
        want = {}
        for (url, task), (_, raw) in latest.items():
            try:
                obj = json.loads(_strip_fences(raw))
            except ValueError:
                continue
            if not isinstance(obj, dict):
                continue
            value = obj.get("date")
            d = py_normalize(value) if isinstance(value, str) else None
            if d is None:
                continue
            if (AS_OF - d).days < 7 and not any(a in url.lower() for a in _ALLOW):
                continue
            source = obj["source"] if "source" in obj else defaults[task][0]
            want[(url, task)] = (d, source, defaults[task][1])
        got = {(r["url"], r["task"]): (r["date"], r["source"], r["tier"])
               for r in jobs.text_answer_dates(spark, folder).collect()}
        assert got == want
