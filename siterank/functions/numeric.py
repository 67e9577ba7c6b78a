"""Numeric expressions that represent missing values as null and propagate them."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any number."""
    return F.nanvl(value, F.lit(None))


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip ``value`` to the range ``[low, high]``."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def rescale(value: Column, low: Column, high: Column) -> Column:
    """Min-max scale ``value``, mapping ``low`` to 0 and ``high`` to 1.

    If ``high <= low`` or either bound is null, the result is 0, even for null values.
    """
    return F.when(high > low, (value - low) / (high - low)).otherwise(0.0)


def round_to_hundredths(value: Column) -> Column:
    """Round a non-negative value half up to two decimal places without decimal arithmetic."""
    return F.floor(value * 100.0 + 0.5) / 100.0


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum the columns from left to right, returning 0 if there are none."""
    return reduce(operator.add, terms, F.lit(0))


def weighted_sum(weights: Mapping[str, Column | float]) -> Column:
    """Return the weighted sum of the named columns, added in mapping order."""
    return sum_columns(F.col(name) * weight for name, weight in weights.items())


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
