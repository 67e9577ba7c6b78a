"""Exact k-nearest-neighbour join of points to facilities, at any distance.

No single grid resolution suits both dense and sparse areas, so facilities are sorted along a
Hilbert curve and split into equal-count tiles, which are grouped into a tree of larger tiles. Each
point starts at the top level and descends one level per join, pruning tiles that cannot contain one
of its k nearest facilities. The work per point is therefore logarithmic in the number of
facilities, regardless of their distribution. See :mod:`siterank.operators.sphere` for the columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.geo import km_to_chord, hilbert_index
from siterank.functions.numeric import constant_array
from siterank.operators import sphere
from siterank.operators.joins import (
    FIELD_BYTES,
    SizedTable,
    skew_aware_join,
    checkpoint_with_size,
    estimate_row_bytes,
)
from siterank.operators.ordering import number_rows
from siterank.operators.sphere import AXES, DISTANCE_COLUMN, CHORD_TOLERANCE
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates

RANK_COLUMN = "puesto"
_PARTS_PER_TILE = 16
_CORES_PER_TILE = 4


def nearest_join(
    points: DataFrame,
    facilities: DataFrame,
    k: int,
    *,
    point_id: str,
    facility_id: str,
    within: Sequence[str] = (),
    max_km: float = math.inf,
) -> DataFrame:
    """Join each point to its ``k`` nearest facilities, ranked from 1 in ``puesto``.

    Ties are broken by the lower ``facility_id``. Only facilities that match the point on the
    ``within`` columns and are at most ``max_km`` away are considered. A point is identified by
    ``point_id`` together with the ``within`` columns.
    """
    if k < 1:
        raise ValueError(f"The number of neighbours must be at least 1, but it is {k}")
    fanout = max(_PARTS_PER_TILE, 2 * k)
    cores_per_tile = min(_CORES_PER_TILE, fanout // k)
    indexed_facilities = _index_along_curve(facilities, k, facility_id, within, fanout)
    spans = [fanout]
    while spans[-1] * fanout < indexed_facilities.count:
        spans.append(spans[-1] * fanout)

    points = sphere.as_points(points)
    point_window = Window.partitionBy(point_id, *within)
    root_tiles = constant_array(
        range(max(math.ceil(indexed_facilities.count / spans[-1]), 1)), "bigint"
    )
    # Broadcast joins preserve this partitioning, so the windows below need no further shuffle.
    candidate_tiles = (
        points.repartition(point_id)
        .withColumn("_bound", F.lit(km_to_chord(max_km) + CHORD_TOLERANCE))
        .withColumn("_tile", F.explode(root_tiles))
    )

    def expand_tiles(
        tiles: DataFrame, children: SizedTable, min_distance: Column
    ) -> DataFrame:
        tiles = tiles if children.fits_broadcast else checkpoint(tiles)
        return skew_aware_join(
            tiles,
            children,
            [*within, "_tile"],
            row_id=point_id,
            how="inner",
            where=min_distance <= F.col("_bound"),
        )

    lower_bound, upper_bound = _tile_distance_bounds(cores_per_tile)
    search_bound = F.least("_bound", F.min(upper_bound).over(point_window))
    for level in reversed(
        _build_tile_levels(indexed_facilities.rows, spans, k, cores_per_tile, within)
    ):
        candidate_tiles = (
            expand_tiles(candidate_tiles, level, lower_bound)
            .select(
                *points.columns,
                F.col("_part").alias("_tile"),
                lower_bound.alias("_gap"),
                search_bound.alias("_bound"),
            )
            .filter(F.col("_gap") <= F.col("_bound"))
        )

    rank = F.row_number().over(point_window.orderBy(DISTANCE_COLUMN, facility_id))
    return (
        sphere.with_distance(
            expand_tiles(candidate_tiles, indexed_facilities, sphere.pair_chord())
        )
        .drop("_tile", "_gap", "_bound", "_index")
        .withColumn(RANK_COLUMN, rank)
        .filter((F.col(RANK_COLUMN) <= k) & (F.col(DISTANCE_COLUMN) <= max_km))
    )


def _index_along_curve(
    facilities: DataFrame, k: int, facility_id: str, within: Sequence[str], fanout: int
) -> SizedTable:
    """Index the facilities from 0 along the Hilbert curve and assign each to a leaf tile.

    Among facilities with identical coordinates, only the ``k`` lowest ids can be selected. Spark
    applies that limit before the shuffle, so even a heavily skewed location stays cheap.
    """
    coords = [F.col("facility_lat"), F.col("facility_lon")]
    rank_at_location = F.row_number().over(
        Window.partitionBy(*within, *coords).orderBy(facility_id)
    )
    eligible = checkpoint_with_size(
        sphere.as_facilities(facilities)
        .withColumn("_index", rank_at_location)
        .filter(F.col("_index") <= k)
        .withColumn("_index", hilbert_index(*coords))
    )
    numbered = number_rows(
        eligible.rows, [*within, "_index", *coords, facility_id], "_index"
    )
    index = F.col("_index") - 1
    tiled = numbered.withColumns({"_index": index, "_tile": F.floor(index / fanout)})
    return SizedTable(
        tiled, eligible.count, eligible.size + eligible.count * FIELD_BYTES
    )


def _build_tile_levels(
    facilities: DataFrame,
    spans: list[int],
    k: int,
    cores_per_tile: int,
    within: Sequence[str],
) -> list[SizedTable]:
    """Build one level of tiles per span, leaves first, with id ``_part`` and parent id ``_tile``.

    A tile stores the bounding box of its facilities and a few evenly spaced cores: bounding spheres
    of ``k`` consecutive facilities each. Top-level tiles are their own parents.
    """
    geometry_exprs = [
        f"{agg_name}(_facility_{axis}) AS _{agg_name}_{axis}"
        for axis in AXES
        for agg_name in ("min", "max")
    ]
    for core in range(cores_per_tile):
        core_coords = {
            axis: f"if(_core = {core}, _facility_{axis}, NULL)" for axis in AXES
        }
        diagonal = sphere.length(
            f"max({coord}) - min({coord})" for coord in core_coords.values()
        )
        geometry_exprs += [
            f"(min({coord}) + max({coord})) / 2 AS _{axis}{core}"
            for axis, coord in core_coords.items()
        ]
        geometry_exprs += [
            f"if(count_if(_core = {core}) = {k}, {diagonal} / 2, NULL) AS _radius{core}"
        ]

    index = F.col("_index")
    span = F.col("_span")
    tile_id = F.col("_part")
    stride = F.floor(span / cores_per_tile)
    in_core = (index % span % stride - F.floor((stride - k) / 2)).between(0, k - 1)
    tiles = (
        facilities.withColumn("_span", F.explode(constant_array(spans, "bigint")))
        .withColumn("_core", F.when(in_core, F.floor(index % span / stride)))
        .groupBy(*within, "_span", F.floor(index / span).alias("_part"))
        .agg(*map(F.expr, geometry_exprs))
        .withColumn(
            "_tile",
            F.when(span == spans[-1], tile_id).otherwise(F.floor(tile_id / spans[0])),
        )
    )
    row_bytes = estimate_row_bytes(tiles)
    agg_exprs = {}
    for level in spans:
        agg_exprs[f"count_{level}"] = F.count_if(span == level)
        agg_exprs[f"size_{level}"] = F.sum(F.when(span == level, row_bytes))
    tiles, stats = checkpoint_with_aggregates(tiles, **agg_exprs)
    return [
        SizedTable(
            tiles.filter(span == level),
            stats[f"count_{level}"],
            stats[f"size_{level}"] or 0,
        )
        for level in spans
    ]


def _tile_distance_bounds(cores_per_tile: int) -> tuple[Column, Column]:
    """Return chord distance bounds: lower for a tile's nearest facility, upper for its k-th."""
    axis_distance_template = (
        "greatest(_min_{0} - _point_{0}, _point_{0} - _max_{0}, 0D)"
    )
    core_upper_bounds = [
        sphere.length(f"_point_{axis} - _{axis}{core}" for axis in AXES)
        + f" + _radius{core}"
        for core in range(cores_per_tile)
    ]
    lower_bound = F.expr(sphere.length(map(axis_distance_template.format, AXES)))
    return lower_bound, F.least(*map(F.expr, core_upper_bounds)) + CHORD_TOLERANCE
