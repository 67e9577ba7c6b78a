"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prevent_filter_pushdown(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the same rows, blocking pushdown of downstream filters on ``columns``.

    Spark pushes a filter towards the scan by inlining the expressions of the columns it uses. For a
    column parsed from text, this does not help the scan and parses every row twice. A filter cannot
    be pushed below the generator that produces its column, so the columns are passed through one.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )
