"""Column expressions over JSON payloads and recorded model replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from freshet.functions.urls import strip_ws


def strip_fences(raw: Column) -> Column:
    """Remove a code fence: a leading ```` ``` ```` or ```` ```json ```` and a trailing ```` ``` ````
    at line starts and ends, then trim."""
    return strip_ws(F.regexp_replace(strip_ws(raw), r"(?m)^```(?:json)?|```$", ""))


def parse_json(text: Column) -> Column:
    """Strict JSON (double quotes only) as a VARIANT, or null when malformed."""
    return F.try_parse_json(text)


def variant_type(v: Column) -> Column:
    """Upper-case type name of a VARIANT value: OBJECT, ARRAY, STRING, BIGINT, ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z]+)", 1)


def is_object(v: Column) -> Column:
    return v.isNotNull() & (variant_type(v) == "OBJECT")


def json_object(text: Column) -> Column:
    """The payload as a VARIANT when it is a JSON object, else null."""
    v = parse_json(text)
    return F.when(is_object(v), v)


def reply_object(raw: Column) -> Column:
    """A recorded reply as a JSON-object VARIANT once its code fence is removed."""
    return json_object(strip_fences(raw))


def field(v: Column, path: str, type_: str = "string") -> Column:
    """A field of a VARIANT as ``type_``, null when absent or not convertible."""
    return F.try_variant_get(v, path, type_)


def has_field(v: Column, path: str) -> Column:
    """True when the JSON path is present in the document (JSON null included)."""
    return F.try_variant_get(v, path, "variant").isNotNull()
