"""Requests made again after passing failures, and answers about texts sent in parts."""

from __future__ import annotations

import datetime as dt
import io
import re
import urllib.error

import pytest
from pyspark.sql import functions as F

from freshet import jobs

REQUESTS = "url string, method string"


def reader():
    """A stand-in model: the greatest date or value in the prompt's text, or the last layout that it shows."""

    def reply(prompt):
        text = prompt.split("\n", 1)[1]
        if "Which columns" in prompt:
            names = re.findall(r'"(?:name|columns)":\s*\[?"(Year[^"]*)"', text)
            return (f'{{"strategy": "single", "columns": ["{names[-1]}"]}}' if names else '{"strategy": "not_possible", "columns": []}'), None
        field = "max_value" if "max_value" in prompt else "date"
        found = re.findall(r"\d{4}-\d\d-\d\d", text)
        return (f'{{"{field}": "{max(found)}"}}' if found else f'{{"{field}": null}}'), None

    return reply


def test_all_three_kinds_of_question_are_asked(spark, odd):
    got = jobs.infer_answers(spark, odd, lambda prompt: ("{}", "asked")).where(F.col("error") == "asked")
    assert {r.task for r in got.select("task").distinct().collect()} == {"page_date", "layout", "max_value"}
