"""Distance joins implemented as equi-joins on grid cells.

Space is divided into cubic cells as wide as the search diameter. Each facility is replicated to the
eight cells its radius can overlap and each point belongs to one cell, so every pair in range
matches exactly once. See :mod:`siterank.operators.sphere` for the columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.geo import km_to_chord
from siterank.operators import sphere
from siterank.operators.joins import (
    FIELD_BYTES,
    SizedTable,
    skew_aware_join,
    checkpoint_with_size,
)
from siterank.operators.sphere import DISTANCE_COLUMN, CHORD_TOLERANCE
from siterank.runtime.workspace import checkpoint

RADIUS_COLUMN = "radio_km"
_CELL_COLUMNS = [f"_cell_{axis}" for axis in sphere.AXES]
_CELLS_PER_FACILITY = 2 ** len(_CELL_COLUMNS)


def radius_join(
    points: DataFrame,
    facilities: DataFrame,
    km: float,
    *,
    point_id: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each point to all facilities at most ``km`` away that match on ``within``."""
    points, sized_facilities = _prepare_join_inputs(points, facilities, point_id)
    return sphere.with_distance(
        _GridIndex(sized_facilities, km, point_id, within).join(points, "inner")
    )


def radius_anti_join(
    points: DataFrame, facilities: DataFrame, km: float, *, point_id: str
) -> DataFrame:
    """Return the points that have coordinates and are more than ``km`` from every facility."""
    grid = _GridIndex(
        checkpoint_with_size(sphere.as_facilities(facilities)), km, point_id, within=()
    )
    return grid.join(sphere.as_points(points), "left_anti").select(*points.columns)


def expanding_radius_join(
    points: DataFrame,
    facilities: DataFrame,
    radii_km: Sequence[float],
    *,
    point_id: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Join each point to all facilities within the smallest radius that yields a match.

    The radii must be ascending, and ``radio_km`` records which one was used. Only points unmatched
    at the smallest radius are searched again, in a single pass at the largest.
    """
    points, sized_facilities = _prepare_join_inputs(points, facilities, point_id)
    min_radius, *larger_radii = map(float, radii_km)
    fine_grid = _GridIndex(sized_facilities, min_radius, point_id, within)
    near_matches = sphere.with_distance(fine_grid.join(points, "inner")).withColumn(
        RADIUS_COLUMN, F.lit(min_radius)
    )
    if not larger_radii:
        return near_matches

    if fine_grid.cells.fits_broadcast:
        unmatched = fine_grid.join(points, "left_anti")
    else:
        # An anti join cannot split a hot cell across tasks, so join on ids, which are never skewed.
        unmatched = checkpoint(
            points.join(near_matches.select(point_id).distinct(), point_id, "left_anti")
        )
    matching_radius = F.coalesce(
        *[F.when(F.col(DISTANCE_COLUMN) <= km, km) for km in larger_radii]
    )
    far_matches = (
        sphere.with_distance(
            _GridIndex(sized_facilities, larger_radii[-1], point_id, within).join(
                unmatched, "inner"
            )
        )
        .withColumn(
            RADIUS_COLUMN, F.min(matching_radius).over(Window.partitionBy(point_id))
        )
        .filter(F.col(DISTANCE_COLUMN) <= F.col(RADIUS_COLUMN))
    )
    return near_matches.unionByName(far_matches)


def _prepare_join_inputs(
    points: DataFrame, facilities: DataFrame, point_id: str
) -> tuple[DataFrame, SizedTable]:
    points = sphere.as_points(points)
    sized_facilities = checkpoint_with_size(sphere.as_facilities(facilities))
    if sized_facilities.fits_broadcast:
        # Avoid skew: files tend to be spatially clustered, so one dense file would yield most pairs.
        points = points.repartition(point_id)
    return points, sized_facilities


class _GridIndex:
    """Facilities indexed by every grid cell that can contain a point within ``km`` of them."""

    def __init__(
        self, facilities: SizedTable, km: float, point_id: str, within: Sequence[str]
    ):
        max_chord = km_to_chord(km)
        self.side = 2 * (max_chord + 2 * CHORD_TOLERANCE)
        self.point_id = point_id
        self.keys = [*within, *_CELL_COLUMNS]

        replicated = facilities.rows
        for cell_col, axis in zip(_CELL_COLUMNS, sphere.FACILITY_VECTOR_COLUMNS):
            lower_cell = F.floor(F.col(axis) / self.side - 0.5)
            replicated = replicated.withColumn(
                cell_col, F.explode(F.array(lower_cell, lower_cell + 1))
            )
        count = facilities.count * _CELLS_PER_FACILITY
        size = (
            facilities.size * _CELLS_PER_FACILITY
            + count * len(_CELL_COLUMNS) * FIELD_BYTES
        )
        self.cells = SizedTable(replicated, count, size)

        # Chord distance decides most pairs. Only those at the boundary need great-circle distance.
        chord = sphere.pair_chord()
        arc_km = sphere.pair_km()
        self.inside = (chord <= max_chord + CHORD_TOLERANCE) & (
            (chord < max_chord - CHORD_TOLERANCE) | (arc_km <= km)
        )

    def join(self, points: DataFrame, how: str) -> DataFrame:
        cell_coords = [
            F.floor(F.col(axis) / self.side) for axis in sphere.POINT_VECTOR_COLUMNS
        ]
        with_cells = points.withColumns(dict(zip(_CELL_COLUMNS, cell_coords)))
        return skew_aware_join(
            with_cells,
            self.cells,
            self.keys,
            row_id=self.point_id,
            how=how,
            where=self.inside,
        ).drop(*_CELL_COLUMNS)
