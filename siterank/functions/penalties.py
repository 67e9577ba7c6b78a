"""Compliance checks for water readings and the penalty terms of the quality score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siterank.settings import QualityModel


def within_limits(value: Column, low: Column, high: Column) -> Column:
    """Check whether a value is within its inclusive limits.

    Returns null if the value is null or no limits are defined. A null ``low`` means no lower bound.
    """
    return (value <= high) & (low.isNull() | (value >= low))


def excess(value: Column, low: Column, high: Column) -> Column:
    """Return the signed distance outside the limits: positive above, negative below, 0 within."""
    return (
        F.when(value > high, value - high)
        .when(value < low, value - low)
        .when(value <= high, 0.0)
    )


def distance_outside(value: Column, bounds: tuple[float, float]) -> Column:
    """Return the absolute distance outside ``bounds``, or 0 if the value is in range or null."""
    low, high = bounds
    return F.greatest(low - value, value - high, F.lit(0.0))


def hardness_penalty(hardness: Column, model: QualityModel) -> Column:
    """Return the water hardness penalty, or 0 if hardness is null.

    The penalty saturates towards 1 for hard water and grows linearly for soft water.
    """
    soft_limit, hard_limit = model.hardness_band
    return (
        F.when(
            hardness > hard_limit,
            1 - F.exp((hard_limit - hardness) / model.hard_water_scale),
        )
        .when(hardness < soft_limit, (soft_limit - hardness) / model.soft_water_scale)
        .otherwise(0.0)
    )


def failure_penalty(n_passed: Column, n_failed: Column) -> Column:
    """Return the failure rate times ``log1p(n_checks)``, so many failures outweigh a single one."""
    n_checks = n_passed + n_failed
    return F.when(n_checks > 0, n_failed / n_checks * F.log1p(n_checks)).otherwise(0.0)
