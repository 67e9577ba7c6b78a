"""Reconcile town indicators rebuilt from the raw exports with a published release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import nan_to_null
from siterank.plans.ranking import merge_town_tables
from siterank.sources.schemas import LINE_NO, TOWN_CODE

STATUSES = ("same", "higher", "lower", "added", "lost", "missing")
# Absolute tolerance for treating two values as equal.
TOLERANCE = 1e-9
_MAX_LINE_NO = 2**63 - 1


def compare_with_release(
    release: DataFrame, rebuilt: DataFrame, indicator: str, **extra_releases: DataFrame
) -> DataFrame:
    """Return an indicator's published and rebuilt values and ``status`` per town code in either input.

    The published value comes from the code's first line, as in the ranking. Release lines with an
    incomplete code are dropped. ``extra_releases`` maps additional indicator names to their releases.
    Each indicator gets its own rows, while ``rebuilt`` is read and joined only once.
    """
    releases = {indicator: release, **extra_releases}
    published = merge_town_tables(
        *[_lines(table, name) for name, table in releases.items()]
    )
    rebuilt_indicators = rebuilt.select(
        *TOWN_CODE, *releases, F.lit(True).alias("_registered")
    )
    old_value = F.col("published")
    new_value = F.col("rebuilt")
    status = (
        F.when(
            old_value.isNull(), F.when(new_value.isNull(), "missing").otherwise("added")
        )
        .when(new_value.isNull(), "lost")
        .when(
            (new_value == old_value) | (F.abs(new_value - old_value) <= TOLERANCE),
            "same",
        )
        .otherwise(F.when(new_value > old_value, "higher").otherwise("lower"))
    )
    return (
        published.join(rebuilt_indicators, list(TOWN_CODE), "full")
        .select(
            *TOWN_CODE,
            "_registered",
            F.inline(F.array(*map(_comparison_struct, releases))),
        )
        .filter(F.col("_registered") | F.isnotnull("_listed"))
        .select("indicator", *TOWN_CODE, old_value, new_value, status.alias("status"))
    )


def _lines(release: DataFrame, indicator: str) -> DataFrame:
    """Select release rows with a complete town code. Rows without a line number get a null value."""
    return release.dropna(subset=list(TOWN_CODE)).select(
        F.coalesce(LINE_NO, F.lit(_MAX_LINE_NO)).alias(LINE_NO),
        *TOWN_CODE,
        F.when(F.isnotnull(LINE_NO), F.col(indicator)).alias(f"_published_{indicator}"),
        F.lit(1.0).alias(f"_listed_{indicator}"),
    )


def _comparison_struct(indicator: str) -> Column:
    return F.struct(
        F.lit(indicator).alias("indicator"),
        F.col(f"_published_{indicator}").alias("published"),
        nan_to_null(indicator).alias("rebuilt"),
        F.col(f"_listed_{indicator}").alias("_listed"),
    )


def summarize_comparison(comparison: DataFrame) -> DataFrame:
    """Return town counts by status and the largest absolute difference for each indicator."""
    abs_diff = nan_to_null(F.abs(F.col("rebuilt") - F.col("published")))
    return comparison.groupBy("indicator").agg(
        *[F.count_if(F.col("status") == status).alias(status) for status in STATUSES],
        F.max(abs_diff).alias("largest_difference"),
    )
