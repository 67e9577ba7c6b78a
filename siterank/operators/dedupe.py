"""Deduplicate rows by key using an explicit order, with partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "line_no"
) -> DataFrame:
    """Return the first row per key, preserving nulls. ``order_by`` must be unique within a key."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str = "line_no"
) -> DataFrame:
    """Return the last row per key, preserving nulls. ``order_by`` must be unique within a key."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs).select(*df.columns)
