"""Shared column conventions and helpers for spatial joins.

Both sides of a spatial join provide ``lat`` and ``lon`` columns. In the result, the point keeps
those names, the facility's are renamed to ``facility_lat`` and ``facility_lon``, and
``distancia_km`` is the great-circle distance. Searches use Cartesian coordinates on the unit
sphere, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.geo import haversine_km, has_coordinates, unit_vector

DISTANCE_COLUMN = "distancia_km"
AXES = "xyz"
POINT_VECTOR_COLUMNS = [f"_point_{axis}" for axis in AXES]
FACILITY_VECTOR_COLUMNS = [f"_facility_{axis}" for axis in AXES]

# Added to every search bound, so that floating-point error can never prune a true match.
CHORD_TOLERANCE = 1e-12


def as_points(df: DataFrame) -> DataFrame:
    """Filter to rows with both coordinates and add the point unit vector columns."""
    return _with_vector(df, POINT_VECTOR_COLUMNS)


def as_facilities(df: DataFrame) -> DataFrame:
    """Filter to rows with both coordinates, add unit vectors and apply facility column names."""
    column_mapping = {"lat": "facility_lat", "lon": "facility_lon"}
    return _with_vector(df, FACILITY_VECTOR_COLUMNS).withColumnsRenamed(column_mapping)


def _with_vector(df: DataFrame, vector_columns: list[str]) -> DataFrame:
    vector = unit_vector(F.col("lat"), F.col("lon"))
    return df.filter(has_coordinates()).withColumns(dict(zip(vector_columns, vector)))


def length(components: Iterable[str]) -> str:
    """Build a SQL expression for the Euclidean norm of a vector of SQL expressions."""
    sum_of_squares = " + ".join(f"pow({component}, 2)" for component in components)
    return f"sqrt({sum_of_squares})"


def pair_chord() -> Column:
    """Return the point-to-facility chord length, a cheap proxy for great-circle distance."""
    return F.expr(
        length(
            f"{a} - {b}" for a, b in zip(POINT_VECTOR_COLUMNS, FACILITY_VECTOR_COLUMNS)
        )
    )


def pair_km() -> Column:
    """Return the great-circle distance in km between a point and a facility."""
    return haversine_km(*map(F.col, ("lat", "lon", "facility_lat", "facility_lon")))


def with_distance(pairs_df: DataFrame) -> DataFrame:
    """Add the great-circle distance to joined pairs and drop their unit vector columns."""
    return pairs_df.withColumn(DISTANCE_COLUMN, pair_km()).drop(
        *POINT_VECTOR_COLUMNS, *FACILITY_VECTOR_COLUMNS
    )
