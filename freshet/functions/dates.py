"""Column expressions that read and validate dates and observation periods.

The accepted shapes are anchored regular expressions; each shape becomes a
``(year, month, day)`` triple that is checked as a real calendar date with
``try_to_date``.  Nothing here calls Python, so the parsing runs inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet import DEFAULT_AS_OF
from freshet.functions.urls import let, strip_ws

# English month names and their abbreviations, lower case.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
_MONTH_ALT = "|".join(MONTH_NAMES + ("jan", "feb", "mar", "apr", "jun", "jul", "aug", "sept", "sep", "oct", "nov", "dec"))
MON = "(" + _MONTH_ALT + ")"
_WEEKDAY = r"(?:mon|tue|wed|thu|fri|sat|sun)[a-z]*\.?"
_TIME = r"\d{1,2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?"
_ZONE = r"(?:z|utc|gmt|[+-]\d{2}:?\d{2})"

# ISO date, optionally followed by a time and a zone.
ISO_RE = r"(?i)^(\d{4})-(\d{2})-(\d{2})(?:(?:t|\s+)" + _TIME + r"\s*" + _ZONE + r"?)?$"
# 'Month D, YYYY' and 'Mon D YYYY'.
MDY_WORD_RE = r"(?i)^" + MON + r"\.?\s+(\d{1,2})(?:,\s*|\s+)(\d{4})$"
# 'D Month YYYY', also in the HTTP-date form 'Tue, 05 Mar 2024 10:15:00 GMT'.
DMY_WORD_RE = r"(?i)^(?:" + _WEEKDAY + r",?\s+)?(\d{1,2})\s+" + MON + r"\.?,?\s+(\d{4})(?:\s+" + _TIME + r"(?:\s*" + _ZONE + r")?)?$"
# 'Month YYYY' (day 1).
MY_WORD_RE = r"(?i)^" + MON + r"\.?,?\s+(\d{4})$"
# 'A/B/YYYY'.
SLASH_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

_FLOOR = dt.date(2000, 1, 1)


def as_date(value) -> dt.date:
    """Coerce a ``date``, ``datetime`` or ISO string to a ``date``."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


_MONTH_PREFIXES = "janfebmaraprmayjunjulaugsepoctnovdec"


def month_number(name: Column) -> Column:
    """Month number 1..12 of an English month name or abbreviation."""
    pos = F.instr(F.lit(_MONTH_PREFIXES), F.substring(F.lower(name), 1, 3))
    return F.when(pos % 3 == 1, F.floor(pos / 3) + 1)


def make_date(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date from year, month and day, else null."""
    yi, mi, di = y.try_cast("int"), m.try_cast("int"), d.try_cast("int")
    text = F.format_string("%04d-%02d-%02d", yi, mi, di)
    ok = yi.isNotNull() & mi.isNotNull() & di.isNotNull()
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def _g(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i)


def _padded(pattern: str) -> str:
    """Anchor a shape so that surrounding Unicode white space is ignored."""
    flags, body = pattern.split("^", 1)
    return "(?U)" + flags + r"^\s*" + body[:-1] + r"\s*$"


_ISO_P = _padded(ISO_RE)
_MDY_P = _padded(MDY_WORD_RE)
_DMY_P = _padded(DMY_WORD_RE)
_MY_P = _padded(MY_WORD_RE)
_SLASH_P = _padded(SLASH_RE)


# Marks a value that one of the recognised shapes rewrote to year-month-day.
_MARK = "\u0001"


def _month_text(month: Column) -> Column:
    return F.when(month.rlike(r"^\d+$"), month).otherwise(month_number(month).cast("string"))
# 'A/B/YYYY' where A cannot be a month, so it is the day.
_SLASH_DAY_FIRST_P = r"(?U)^\s*(1[3-9]|[2-9]\d)/(\d{1,2})/(\d{4})\s*$"


def parse_date_shapes(raw: Column, day_first: bool = False) -> Column:
    """Read a free-text date in one of the recognised shapes, without range checks.

    Shapes: ISO date (time and zone ignored, the written date kept);
    'Month D, YYYY'; 'D Month YYYY' (HTTP dates included); 'Month YYYY' as day
    1; 'A/B/YYYY' as month/day, or day/month when ``day_first`` or A > 12.

    Each shape is an anchored ``regexp_replace`` that rewrites a matching
    value to a marked ``YYYY-<month>-D``; values no shape matched keep no
    mark.  A month word becomes its number, and one ``try_to_date`` checks
    the calendar.  The rewritten text is bound once (``let``), so the chain
    runs once per value however often the result is read.
    """
    s = F.regexp_replace(raw, _ISO_P, _MARK + "$1-$2-$3")
    s = F.regexp_replace(s, _MDY_P, _MARK + "$3-$1-$2")
    s = F.regexp_replace(s, _DMY_P, _MARK + "$3-$2-$1")
    s = F.regexp_replace(s, _MY_P, _MARK + "$2-$1-1")
    if day_first:
        s = F.regexp_replace(s, _SLASH_P, _MARK + "$3-$2-$1")
    else:
        s = F.regexp_replace(s, _SLASH_DAY_FIRST_P, _MARK + "$3-$2-$1")
        s = F.regexp_replace(s, _SLASH_P, _MARK + "$3-$1-$2")

    def read(t: Column) -> Column:
        parts = F.split(F.substring(t, 2, 64), "-")
        text = F.concat_ws("-", F.get(parts, 0), _month_text(F.get(parts, 1)), F.get(parts, 2))
        return F.when(t.startswith(_MARK), F.try_to_date(text, "yyyy-M-d"))

    return let(s, read)


def in_range(d: Column, as_of=None) -> Column:
    """``d`` when it lies in 2000-01-01 .. ``as_of``, else null."""
    hi = as_date(as_of)
    return let(d, lambda x: F.when(x.between(F.lit(_FLOOR), F.lit(hi)), x))


def normalize_date(raw: Column, as_of=None, day_first: bool | Column = False) -> Column:
    """Validated refresh date of a free-text value, or null.

    Blank, NONE, N/A, NA and bare four-digit years are rejected (they match no
    shape); the date must lie between 2000-01-01 and ``as_of``.
    """
    return in_range(parse_date_shapes(raw, day_first), as_of)


def _period_start(s: Column) -> Column:
    """``struct(start, precision)`` of a trimmed period value, or null.

    Shapes: YYYY and FYYYYY (year), YYYYQn (quarter), YYYY-M, YYYY-MM and
    'Month YYYY' (month), YYYY-MM-DD (day).  Each shape is an anchored
    ``regexp_replace`` to a marked ``YYYY-<month>-D|<precision>`` text, so the
    expression stays small.
    """
    t = F.regexp_replace(s, r"^(\d{4})$", _MARK + "$1-1-1|0")
    t = F.regexp_replace(t, r"(?i)^fy(\d{4})$", _MARK + "$1-1-1|0")
    for q, month in ((1, 1), (2, 4), (3, 7), (4, 10)):
        t = F.regexp_replace(t, rf"(?i)^(\d{{4}})q{q}$", _MARK + f"$1-{month}-1|1")
    t = F.regexp_replace(t, r"^(\d{4})-(\d{1,2})$", _MARK + "$1-$2-1|2")
    t = F.regexp_replace(t, r"^(\d{4})-(\d{2})-(\d{2})$", _MARK + "$1-$2-$3|3")
    t = F.regexp_replace(t, r"(?i)^" + MON + r"\s+(\d{4})$", _MARK + "$2-$1-1|2")

    def read(m: Column) -> Column:
        body = F.split(F.substring(m, 2, 64), r"\|")
        parts = F.split(F.get(body, 0), "-")
        text = F.concat_ws("-", F.get(parts, 0), _month_text(F.get(parts, 1)), F.get(parts, 2))
        start = F.try_to_date(text, "yyyy-M-d")
        return F.when(m.startswith(_MARK), F.struct(start.alias("start"), F.get(body, 1).cast("int").alias("precision")))

    return let(t, read)


def validate_period(raw: Column, as_of=None) -> Column:
    """Validated period text from a data file: a kept year, an ISO date or null.

    A bare year is kept as written when 2000 <= year <= year(as_of) + 1.
    'YYYY-M' is the first of that month, 'YYYYQn' the first day of the
    quarter, 'FYYYYY' is rejected, anything else follows ``normalize_date``.
    """
    hi = as_date(as_of)

    def judge(s: Column) -> Column:
        def with_period(p: Column) -> Column:
            by_period = F.when(p["precision"].isin(1, 2) & ~s.rlike(r"(?i)^[a-z]"), p["start"])
            full = F.when(s.rlike(r"(?i)^fy\d{4}$"), F.lit(None).cast("date")).otherwise(
                F.coalesce(by_period, parse_date_shapes(s)))
            return (
                F.when(s.rlike(r"^\d{4}$"), F.when(s.cast("int").between(2000, hi.year + 1), s))
                .otherwise(F.date_format(in_range(full, hi), "yyyy-MM-dd"))
            )
        return let(_period_start(s), with_period)

    return let(strip_ws(raw), judge)


def strict_answer_date(raw: Column, as_of=None) -> Column:
    """Validated browser-agent date text: a bare year in range or a strict ISO date.

    A four-digit year is kept when 2000 <= year <= year(as_of) + 1; otherwise
    the value must be exactly ``YYYY-MM-DD``, a real calendar date from 2000
    and not after ``as_of``.
    """
    hi = as_date(as_of)
    v = strip_ws(raw)
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    d = make_date(_g(v, iso, 1), _g(v, iso, 2), _g(v, iso, 3))
    return (
        F.when(v.rlike(r"^\d{4}$"), F.when(v.try_cast("int").between(2000, hi.year + 1), v))
        .when(v.rlike(iso), F.when(d.between(F.lit(_FLOOR), F.lit(hi)), v))
    )


def strict_iso_date(raw: Column, as_of=None) -> Column:
    """A date written exactly as ``YYYY-MM-DD`` (a real calendar date) in 2000-01-01 .. ``as_of``."""
    iso = r"^(\d{4})-(\d{2})-(\d{2})$"
    return in_range(make_date(_g(raw, iso, 1), _g(raw, iso, 2), _g(raw, iso, 3)), as_of)


def period_key(raw: Column) -> Column:
    """Chronological sort key of a period value, or null when it has none.

    ``struct(start date, precision, text)``: a later start wins, then the finer
    precision (day > month > quarter > year), then the larger text.  Shapes:
    YYYY, FYYYYY, YYYYQn, YYYY-M, YYYY-MM, YYYY-MM-DD and 'Month YYYY'.
    """
    def key(p: Column) -> Column:
        return F.when(p["start"].isNotNull(), F.struct(p["start"].alias("start"), p["precision"].alias("precision"),
                                                       raw.alias("text")))

    return let(_period_start(strip_ws(raw)), key)


def year_first_key(raw: Column) -> Column:
    """Compare key for stored refresh dates: a bare 'YYYY' sorts as 'YYYY-01-01'."""
    return F.when(raw.rlike(r"^\d{4}$"), F.concat(raw, F.lit("-01-01"))).otherwise(raw)
