"""Dates from recorded model and browser-agent answers.

Replies are stored text; a reply is read as a JSON object once a surrounding
code fence is removed, with the strict VARIANT parser, so single-quoted or
truncated replies are misses rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshet.functions.dates import as_date, normalize_date, strict_iso_date
from freshet.functions.replies import field, has_field, reply_object, variant_type
from freshet.functions.urls import strip_ws
from freshet.operators.ordering import newest_first, pick_first
from freshet.operators.pages import DAILY_ALLOW_LIST, allow_listed

MODEL_MIN_AGE_DAYS = 7
PAGE_TASK = "page_date"
BROWSE_TASK = "browse_date"
# Source label and tier of each page-answer task when the reply names no source.
TASK_DEFAULTS = {PAGE_TASK: ("text-model", 3), BROWSE_TASK: ("browsing-model", 5)}
AGENT_DEFAULT_SOURCE = "computer-use"


def latest_model_answers(model_answers: DataFrame, tasks: tuple[str, ...]) -> DataFrame:
    """Per (key, task), the latest non-null reply (ties: smallest reply text)."""
    df = model_answers.filter(F.col("task").isin(*tasks) & F.col("raw_reply").isNotNull())
    return pick_first(df, ["key", "task"], [newest_first("answered_at"), F.col("raw_reply")])


def model_date_candidates(model_answers: DataFrame, as_of=None) -> DataFrame:
    """Valid dates of page and browse answers, before the recency guard."""
    latest = latest_model_answers(model_answers, (PAGE_TASK, BROWSE_TASK))
    v = reply_object(F.col("raw_reply"))
    src_default = F.when(F.col("task") == PAGE_TASK, F.lit(TASK_DEFAULTS[PAGE_TASK][0])).otherwise(
        F.lit(TASK_DEFAULTS[BROWSE_TASK][0])
    )
    tier = F.when(F.col("task") == PAGE_TASK, F.lit(TASK_DEFAULTS[PAGE_TASK][1])).otherwise(
        F.lit(TASK_DEFAULTS[BROWSE_TASK][1])
    )
    return (
        latest.select(
            F.col("key").alias("url"),
            "task",
            normalize_date(field(v, "$.date"), as_of).alias("date"),
            F.when(has_field(v, "$.source"), field(v, "$.source")).otherwise(src_default).alias("source"),
            tier.cast("long").alias("tier"),
        )
        .filter(F.col("date").isNotNull())
    )


def recency_guard(candidates: DataFrame, as_of=None, allow: tuple[str, ...] = DAILY_ALLOW_LIST,
                  model_days: int = MODEL_MIN_AGE_DAYS, header_days: int = 14) -> DataFrame:
    """Drop dates too recent to trust: model dates under 7 days old (unless the URL is
    allow-listed) and header dates under 14 days old; other kinds pass."""
    hi = as_date(as_of)
    age = F.datediff(F.lit(hi), F.col("date"))
    kind = F.col("kind")
    keep = (
        F.when(kind == "model", (age >= model_days) | allow_listed(F.col("url"), allow))
        .when(kind == "header", age >= header_days)
        .otherwise(F.lit(True))
    )
    return candidates.filter(keep)


def text_answer_dates(model_answers: DataFrame, as_of=None, allow: tuple[str, ...] = DAILY_ALLOW_LIST) -> DataFrame:
    """Dates from text-model (tier 3) and browsing-model (tier 5) answers, after the recency guard."""
    cands = model_date_candidates(model_answers, as_of).withColumn("kind", F.lit("model"))
    return recency_guard(cands, as_of, allow).select("url", "task", "date", "source", "tier")


# ---------------------------------------------------------------- browser agent

_BLANK_ANSWERS = ("", "NULL", "NONE", "N/A")


def agent_reply_date(raw_reply: Column, as_of=None) -> Column:
    """Validated date text of an agent reply: a bare year in range or a strict ISO date."""
    hi = as_date(as_of)
    v = reply_object(raw_reply)
    s = strip_ws(field(v, "$.date"))
    year_ok = s.rlike(r"^\d{4}$") & s.cast("int").between(2000, hi.year + 1)
    iso = strict_iso_date(s, hi)
    return (
        F.when(s.isNull() | F.upper(s).isin(*_BLANK_ANSWERS), F.lit(None).cast("string"))
        .when(s.rlike(r"^\d{4}$"), F.when(year_ok, s))
        .otherwise(F.when(iso.isNotNull(), s))
    )


def agent_reply_source(raw_reply: Column) -> Column:
    v = reply_object(raw_reply)
    return F.when(has_field(v, "$.source"), F.coalesce(field(v, "$.source"), F.lit(""))).otherwise(
        F.lit(AGENT_DEFAULT_SOURCE)
    )


def session_order() -> list[Column]:
    """Latest session first; ties by smallest reply, null replies last."""
    return [newest_first("answered_at"), F.col("raw_reply").isNull(), F.col("raw_reply")]


def latest_sessions(agent_answers: DataFrame, with_reply: bool = False) -> DataFrame:
    """Per URL, its latest recorded browser-agent session."""
    df = agent_answers.filter(F.col("raw_reply").isNotNull()) if with_reply else agent_answers
    return pick_first(df, ["url"], session_order())


def agent_answer_dates(agent_answers: DataFrame, as_of=None) -> DataFrame:
    """Validated agent answers: one row per URL whose latest replied session gives a date."""
    s = latest_sessions(agent_answers, with_reply=True)
    return (
        s.select("url", agent_reply_date(F.col("raw_reply"), as_of).alias("date"),
                 agent_reply_source(F.col("raw_reply")).alias("source"))
        .filter(F.col("date").isNotNull())
    )


def reply_dates(model_answers: DataFrame, agent_answers: DataFrame) -> DataFrame:
    """The distinct non-null ``date`` strings found in model and agent replies."""
    def date_text(raw: Column) -> Column:
        v = F.try_variant_get(reply_object(raw), "$.date", "variant")
        return F.when(variant_type(v) == "STRING", F.try_variant_get(v, "$", "string"))

    a = model_answers.select(date_text(F.col("raw_reply")).alias("raw"))
    b = agent_answers.select(date_text(F.col("raw_reply")).alias("raw"))
    return a.unionByName(b).filter(F.col("raw").isNotNull()).distinct()


def normalize_dates(raw: DataFrame, as_of=None, day_first: bool = False) -> DataFrame:
    """``(raw, date)`` for each distinct raw date string."""
    return raw.select("raw", normalize_date(F.col("raw"), as_of, day_first).alias("date"))
