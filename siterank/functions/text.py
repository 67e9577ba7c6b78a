"""Normalization and matching of place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters, including tabs and non-breaking spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, since delimited files cannot distinguish the two."""
    return F.nullif(text, F.lit(""))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def town_name(text: Column | str) -> Column:
    """Normalize a town name for matching: trim and uppercase it, preserving accents."""
    return F.upper(strip(text))


def region_name(text: Column | str) -> Column:
    """Remove the numeric code from a region label, e.g. ``03 Asturias`` becomes ``Asturias``."""
    return strip(F.regexp_replace(text, r"\d+", ""))


def has_token(label: Column | str, name: Column | str) -> Column:
    """Check whether ``name`` equals one token of ``label``, ignoring case. Never returns null."""
    search_token = F.lower(empty_to_null(name))
    tokens = F.split(F.lower(label), f"[{WHITE_SPACE}]+")
    return F.coalesce(F.array_contains(tokens, search_token), F.lit(False))
