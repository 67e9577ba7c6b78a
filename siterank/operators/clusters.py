"""Cluster places by proximity using connected components."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.geo import km_to_chord, has_coordinates, unit_vector
from siterank.operators.dedupe import get_first_per_key
from siterank.operators.joins import skew_aware_join, checkpoint_with_size
from siterank.operators.nearest import nearest_join
from siterank.operators.radius import radius_join
from siterank.operators.sphere import AXES, CHORD_TOLERANCE
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates

_GRID_CELL_COLUMNS = [f"_cube_{axis}" for axis in AXES]


def downsample_by_grid(places: DataFrame, km: float, *, place_id: str) -> DataFrame:
    """Keep the lowest id per grid cell. Every dropped place is within ``km`` of a retained one."""
    with_cells = places.filter(has_coordinates()).withColumns(_grid_cell(km))
    return get_first_per_key(with_cells, _GRID_CELL_COLUMNS, place_id).drop(
        *_GRID_CELL_COLUMNS
    )


def proximity_clusters(
    places: DataFrame, km: float, output_col: str, *, place_id: str
) -> DataFrame:
    """Label each place that has coordinates with the lowest id in its connected component.

    Places at most ``km`` apart are connected. These edges are never materialized, since their
    number is quadratic in dense areas. Instead, each grid cell of diagonal ``km`` is fully
    connected and collapses to one node. Two cells are connected if a place in one has its nearest
    neighbour in the other within ``km``. Ids must be integers.
    """
    with_cells = checkpoint(
        places.filter(has_coordinates()).withColumns(_grid_cell(km))
    )
    representatives = with_cells.groupBy(*_GRID_CELL_COLUMNS).agg(
        F.min(place_id).alias("node")
    )
    members = checkpoint(
        skew_aware_join(
            with_cells, representatives, _GRID_CELL_COLUMNS, row_id=place_id
        ).drop(*_GRID_CELL_COLUMNS)
    )

    points = members.select(place_id, "lat", "lon", "node")
    other_points = points.withColumnsRenamed(
        {place_id: "_other_place", "node": "other"}
    )
    other_representatives = other_points.filter(F.col("_other_place") == F.col("other"))
    # If any place in a cell is within km, the cell's representative is within 2 * km.
    candidates = (
        radius_join(points, other_representatives, 2 * km, point_id=place_id)
        .filter(F.col("other") < F.col("node"))
        .select(*points.columns, "other")
    )
    edges = nearest_join(
        candidates,
        other_points,
        1,
        point_id=place_id,
        facility_id="_other_place",
        within=["other"],
        max_km=km,
    )
    components = connected_components(edges.select("node", "other"))
    labelled = skew_aware_join(members, components, ["node"], row_id=place_id)
    return labelled.select(
        *places.columns, F.coalesce("component", "node").alias(output_col)
    )


def _grid_cell(km: float) -> dict[str, Column]:
    """Return grid cell columns, sized so that places in the same cell are at most ``km`` apart."""
    cell_size = (km_to_chord(km) - CHORD_TOLERANCE) / math.sqrt(3)
    if cell_size <= 0:
        raise ValueError(f"The distance must be positive, but it is {km} km")
    vector = unit_vector(F.col("lat"), F.col("lon"))
    return {
        name: F.floor(axis / cell_size)
        for name, axis in zip(_GRID_CELL_COLUMNS, vector)
    }


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph given as two integer columns.

    The result maps each ``node`` to the lowest node in its ``component``; those root nodes have no
    row themselves. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which shorten paths geometrically and
    never increase the edge count.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    high, low = F.col("high"), F.col("low")
    previous_stats = None
    while True:
        # Each step can only drop edges or lower their endpoints, so equal totals mean convergence.
        edges, stats = checkpoint_with_aggregates(
            edges.filter(high != low).distinct(),
            edges=F.count("*"),
            ends=F.sum(high.cast("decimal(38,0)") + low),
        )
        if stats == previous_stats or stats["edges"] == 0:
            return edges.toDF("node", "component")
        previous_stats = stats
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's lowest neighbour, if it has a lower one."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("lowest")
    )
    joined = skew_aware_join(edges, min_neighbours, ["low"], row_id="high")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its lowest neighbour."""
    min_neighbours = checkpoint_with_size(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    neighbour_edges = skew_aware_join(
        edges, min_neighbours, ["high"], row_id="low"
    ).select("low", "lowest")
    return min_neighbours.rows.union(neighbour_edges).toDF("high", "low")
