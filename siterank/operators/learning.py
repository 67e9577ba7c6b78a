"""Repeatable input for MLlib, and k-means clusters of positions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import constant_array
from siterank.runtime.workspace import checkpoint_with_aggregates

# MLlib may stop once no centre moves by more than this share of a typical cluster's radius.
_CENTRE_SHIFT_TOLERANCE = 0.04
# Centres have settled once moving them would save at most this share of the squared distance.
_CONVERGENCE_TOLERANCE = 0.005
# A saving of this many squared degrees per row is floating-point noise.
_EPSILON = 1e-20

Centres = list[tuple[float, float]]


def assemble_features(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the columns as the vector ``features``."""
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        rows
    )


def repartition_deterministically(
    rows: DataFrame, partitions: int, row_id: str
) -> DataFrame:
    """Arrange the rows in so many partitions by their ids alone.

    MLlib draws its random numbers per partition and in row order, so a seed repeats a model only
    if the arrangement does not depend on the input files or on the size of the cluster.
    """
    return rows.repartition(partitions, row_id).sortWithinPartitions(row_id)


def with_cluster(
    places: DataFrame, k: int, seed: int, partitions: int, *, row_id: str
) -> DataFrame:
    """Add each place's k-means ``cluster`` and its centre, taking degrees as plane coordinates."""
    positions, seen = checkpoint_with_aggregates(
        repartition_deterministically(
            places.select(row_id, "lat", "lon"), partitions, row_id
        ),
        variance=F.var_pop("lat") + F.var_pop("lon"),
        first=F.min(F.struct("lat", "lon")),
        last=F.max(F.struct("lat", "lon")),
    )
    if seen["first"] == seen["last"]:
        # MLlib needs at least two distinct positions.
        centres = [seen["first"]]
    else:
        tolerance = _CENTRE_SHIFT_TOLERANCE * math.sqrt(seen["variance"] / k)
        k_means = KMeans(k=k, seed=seed, initSteps=3, maxIter=100, tol=tolerance)
        fitted = k_means.fit(assemble_features(positions, ["lat", "lon"]))
        centres = _refine_centres(
            positions, sorted(map(tuple, fitted.clusterCenters()))
        )
    return _with_nearest_centre(places, centres).drop("_squared")


def _with_nearest_centre(places: DataFrame, centres: Centres) -> DataFrame:
    lat, lon = F.col("lat"), F.col("lon")
    options = F.transform(
        constant_array(centres, "array<double>"),
        lambda centre, index: F.struct(
            (F.pow(lat - centre[0], 2) + F.pow(lon - centre[1], 2)).alias("_squared"),
            index.alias("cluster"),
            centre[0].alias("centre_lat"),
            centre[1].alias("centre_lon"),
        ),
    )
    return places.select("*", F.inline(F.array(F.array_min(options))))


def _refine_centres(positions: DataFrame, centres: Centres) -> Centres:
    """Check that moving the centres to their members' means hardly helps, and else move them.

    MLlib stops below a movement in degrees, which is too coarse for very tight clusters.
    """
    while True:
        clusters = (
            _with_nearest_centre(positions, centres)
            .groupBy("cluster")
            .agg(F.count("*"), F.sum("_squared"), F.avg("lat"), F.avg("lon"))
            .collect()
        )
        means, saving, allowed = list(centres), 0.0, 0.0
        for cluster, members, squared, *mean in clusters:
            means[cluster] = tuple(mean)
            saving += members * math.dist(mean, centres[cluster]) ** 2
            allowed += squared * _CONVERGENCE_TOLERANCE + members * _EPSILON
        if saving <= allowed:
            return centres
        centres = means
