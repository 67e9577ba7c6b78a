"""Geospatial functions for a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math
from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from siterank.functions.numeric import constant_array, nan_to_null
from siterank.settings import ZoneMap

EARTH_RADIUS_KM = 6371.0

_CURVE_BITS = 30
_CURVE_STEP_BITS = 5
_CURVE_STEP = 1 << _CURVE_STEP_BITS


def has_coordinates(lat: Column | str = "lat", lon: Column | str = "lon") -> Column:
    """Check that neither coordinate is null or NaN."""
    return nan_to_null(lat).isNotNull() & nan_to_null(lon).isNotNull()


def haversine_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance in km.

    The result is exactly 0 for identical points and null if any coordinate is missing.
    """
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) * 0.5), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) * 0.5), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # For antipodal points, rounding error can push the sum above 1, where asin is undefined.
    half_angle = F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))
    return F.when(
        has_coordinates(lat_a + lat_b, lon_a + lon_b),
        half_angle * (2 * EARTH_RADIUS_KM),
    )


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a point to (x, y, z) on the unit sphere to avoid antimeridian and pole edge cases."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def assign_zone(lat: Column, lon: Column, zones: ZoneMap) -> Column:
    """Return the name of the first bounding box containing the point, or the default zone."""
    zone_matches = [
        F.when(lat.between(*bbox.lat) & lon.between(*bbox.lon), bbox.name)
        for bbox in zones.boxes
    ]
    return F.coalesce(*zone_matches, F.lit(zones.default))


def hilbert_index(lat: Column, lon: Column) -> Column:
    """Return a point's index on a global Hilbert curve, at a resolution of a few centimetres.

    The curve preserves locality: points with nearby indexes are geographically close.
    """
    max_coord = (1 << _CURVE_BITS) - 1
    row = F.floor((lat + 90) / 180 * max_coord)
    column = F.floor((lon + 180) / 360 * max_coord)
    cells = [
        F.shiftright(row, shift) % _CURVE_STEP * _CURVE_STEP
        + F.shiftright(column, shift) % _CURVE_STEP
        for shift in reversed(range(0, _CURVE_BITS, _CURVE_STEP_BITS))
    ]
    transitions = constant_array(_build_curve_transitions(), "bigint")

    def apply_transition(state: Column, cell: Column) -> Column:
        orientation = state % 4
        transition = transitions[(orientation * _CURVE_STEP**2 + cell).cast("int")]
        return (state - orientation) * _CURVE_STEP**2 + transition

    return F.shiftright(
        F.aggregate(F.array(*cells), F.lit(0).cast("bigint"), apply_transition), 2
    )


@cache
def _build_curve_transitions() -> list[int]:
    """Build the lookup table from (orientation, cell) to ``4 * curve_index + next_orientation``."""
    transitions = []
    for swap, flip, row, column in product(
        (0, 1), (0, 1), range(_CURVE_STEP), range(_CURVE_STEP)
    ):
        curve_index = 0
        for bit in reversed(range(_CURVE_STEP_BITS)):
            x_bit = (column >> bit & 1) ^ flip
            y_bit = (row >> bit & 1) ^ flip
            if swap:
                x_bit, y_bit = y_bit, x_bit
            curve_index = curve_index * 4 + (3 * x_bit ^ y_bit)
            if not y_bit:
                swap, flip = swap ^ 1, flip ^ x_bit
        transitions.append(curve_index * 4 + swap * 2 + flip)
    return transitions
