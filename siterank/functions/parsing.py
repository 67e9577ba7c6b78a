"""Parse raw export strings into typed values. Invalid input returns null and never raises.

Strings are validated against a regex before casting, because Spark's casts also accept
values such as ``5d`` and ``NaN`` that are not valid measurements. The patterns use possessive
quantifiers to keep matching time linear in the input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _number_pattern(separator: str) -> str:
    return rf"[+-]?+(?:\d++{separator}?+\d*+|{separator}\d++)(?:[eE][+-]?+\d++)?+"


_DECIMAL_POINT_PATTERN = _number_pattern(r"\.")
_DECIMAL_COMMA_PATTERN = _number_pattern("[.,]")

_DAY_FIRST_DATE_PATTERN = r"(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})"
_HOUR_MINUTE_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_SECOND_PATTERN = r":[0-5]\d"

_QUOTED_STRING_PATTERN = r"""(?:'[^']*+'|"[^"]*+")"""
_MAP_ENTRY_PATTERN = rf"({_QUOTED_STRING_PATTERN})\s*+:\s*+({_QUOTED_STRING_PATTERN}|{_DECIMAL_POINT_PATTERN}|None|nan)"
_MAP_PATTERN = rf"\A\s*+\{{\s*+(?:{_MAP_ENTRY_PATTERN}(?:\s*+,\s*+{_MAP_ENTRY_PATTERN})*+)?+\s*+\}}\s*+\z"


def parse_decimal_point(text: Column) -> Column:
    """Parse a number with a decimal point, allowing a sign, an exponent and surrounding spaces."""
    return F.when(
        text.rlike(rf"\A *+{_DECIMAL_POINT_PATTERN} *+\z"), text.try_cast("double")
    )


def parse_decimal_comma(text: Column) -> Column:
    """Parse a number with a decimal comma or point.

    Numbers with thousands separators, such as ``1.234,5``, return null.
    """
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    return F.when(text.rlike(rf"\A *+{_DECIMAL_COMMA_PATTERN} *+\z"), number)


def parse_dayfirst_date(text: Column) -> Column:
    """Parse a day/month/year date with optional zero padding, ignoring a valid trailing time."""
    pattern = rf"\A{_DAY_FIRST_DATE_PATTERN}(?: {_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?)?\z"
    return _reformat_if_matches(text, pattern, "$3-$2-$1").try_cast("date")


def parse_timestamp(text: Column) -> Column:
    """Parse day/month/year hour:minute:second as a timestamp without a time zone."""
    pattern = (
        rf"\A{_DAY_FIRST_DATE_PATTERN} ({_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN})\z"
    )
    return _reformat_if_matches(text, pattern, "$3-$2-$1 $4").try_cast("timestamp_ntz")


def _reformat_if_matches(text: Column, pattern: str, replacement: str) -> Column:
    return F.when(text.rlike(pattern), F.regexp_replace(text, pattern, replacement))


def is_number_map(text: Column) -> Column:
    """Check whether :func:`parse_number_map` can parse the text. Never returns null."""
    return text.isNull() | text.rlike(_MAP_PATTERN)


def parse_number_map(text: Column) -> Column:
    """A ``map<string,double>`` from text such as ``{'PH': 7.4, "Plomo": None}``.

    Quoted numerals count as numbers. ``None``, ``nan`` and remarks keep their key with a null
    value, and a key given twice keeps its last value. Null text is an empty map, while malformed
    text gives null.
    """
    map_text = F.coalesce(text, F.lit("{}"))
    tokens = F.arrays_zip(
        F.regexp_extract_all(map_text, F.lit(_MAP_ENTRY_PATTERN), 1).alias("key"),
        F.regexp_extract_all(map_text, F.lit(_MAP_ENTRY_PATTERN), 2).alias("value"),
    )
    by_key = F.sort_array(F.transform(tokens, _parse_map_entry))
    # Wrap the entries in a single-element array so they are evaluated once, not per reference.
    return F.when(
        is_number_map(text), F.transform(F.array(by_key), _to_map_keep_last)[0]
    )


def _parse_map_entry(tokens: Column, place: Column) -> Column:
    value = parse_decimal_point(_strip_quotes(tokens["value"]))
    return F.struct(
        _strip_quotes(tokens["key"]).alias("key"), place, value.alias("value")
    )


def _strip_quotes(token: Column) -> Column:
    unquoted = F.substring(token, 2, F.length(token) - 2)
    return F.when(token.startswith("'") | token.startswith('"'), unquoted).otherwise(
        token
    )


def _to_map_keep_last(by_key: Column) -> Column:
    def is_last_for_key(entry: Column, index: Column) -> Column:
        return ~entry["key"].eqNullSafe(F.get(by_key, index + 1)["key"])

    def to_key_value(entry: Column) -> Column:
        return F.struct(entry["key"], entry["value"])

    return F.map_from_entries(
        F.transform(F.filter(by_key, is_last_for_key), to_key_value)
    )
