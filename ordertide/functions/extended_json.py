"""Extended JSON normalisation, done on the JSON text with built-in expressions.

Object ids ``{"$oid": "x"}`` become the string ``"x"``; dates ``{"$date": text}`` and
``{"$date": {"$numberLong": ms}}`` become the UTC instant as
``"YYYY-MM-DD HH:MM:SS[.ffffff]"``.  The text is cut into tokens where every string
literal is one token, so look-alike text inside a string value is never touched,
and key order, numbers and white space elsewhere stay exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordertide.functions.timestamps import plain_datetime_text, utc_instant

# A JSON string literal; possessive loops keep long strings off the regex stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_WS = r"\s*+"
_OID = r"\{" + _WS + r'"\$oid"' + _WS + ":" + _WS + _STRING + _WS + r"\}"
_DATE_TEXT = r"\{" + _WS + r'"\$date"' + _WS + ":" + _WS + _STRING + _WS + r"\}"
_DATE_LONG = (r"\{" + _WS + r'"\$date"' + _WS + ":" + _WS + r"\{" + _WS + r'"\$numberLong"' + _WS + ":"
              + _WS + r'"?-?\d++"?' + _WS + r"\}" + _WS + r"\}")
_DATE_NUMBER = r"\{" + _WS + r'"\$date"' + _WS + ":" + _WS + r"-?\d++" + _WS + r"\}"

# Every character of the text falls in exactly one token, so joining them restores it.
TOKEN_PATTERN = "(?s)(" + "|".join(
    [_STRING, _OID, _DATE_TEXT, _DATE_LONG, _DATE_NUMBER, r'[^"{]++', r"\{", '"']) + ")"


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))


def _normalise_token(token: Column) -> Column:
    inner_string = F.regexp_extract(
        token, r'^\{\s*"\$(?:oid|date)"\s*:\s*(' + _STRING + r")\s*\}$", 1)
    digits = F.regexp_extract(token, r"(-?\d+)", 1)
    # Date text is plain ASCII; the characters between the quotes are the value.
    date_text = F.regexp_extract(token, r'"\$date"\s*:\s*"([^"\\]*)"', 1)
    from_text = plain_datetime_text(utc_instant(date_text))
    from_millis = plain_datetime_text(F.timestamp_millis(digits.cast("bigint")))
    return (F.when(~token.startswith("{") | (F.length(token) == 1), token)
            .when(~token.contains("$"), token)
            .when(token.rlike("^" + _OID + "$"), inner_string)
            .when(token.rlike("^" + _DATE_TEXT + "$"), F.coalesce(_quoted(from_text), token))
            .otherwise(F.coalesce(_quoted(from_millis), token)))


def normalize_extended_json(text: Column) -> Column:
    """Replace object ids and dates at any depth of a JSON text; null stays null."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 1)
    return F.when(text.isNotNull(), F.array_join(F.transform(tokens, _normalise_token), ""))
