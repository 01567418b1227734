"""JSON expressions: object tests, key tests and JSON text of scalar values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space around the braces of an object.
OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"
OBJECT_END_PATTERN = r"\}[ \t\r\n]*$"


def looks_like_object(text: Column) -> Column:
    """True when the text opens and closes like one JSON object (white space allowed)."""
    return text.rlike(OBJECT_START_PATTERN) & text.rlike(OBJECT_END_PATTERN)


def is_strict_object(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON object.

    A byte-order mark, a trailing comma, truncation, an array or other text around the
    object make it false, and so does an object with a repeated key: parsing into a
    variant is strict JSON.  As an element of an array, the text can't hold more than
    one value without showing it.
    """
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(looks_like_object(text) & alone.isNotNull()
                      & F.try_variant_get(alone, "$[1]", "variant").isNull(), F.lit(False))


def has_key(text: Column, key: str) -> Column:
    """True when the JSON object text has ``key`` at the top level, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(key)), F.lit(False))


def json_string_literal(value: Column) -> Column:
    """JSON text of a string value (quoted and escaped), or the text ``null``."""
    return F.regexp_extract(F.to_json(F.array(value)), r"^\[(.*)\]$", 1)
