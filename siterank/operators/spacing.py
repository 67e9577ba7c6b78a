"""Select the top-ranked places subject to a minimum distance between them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from siterank.functions.geo import EARTH_RADIUS_KM, has_coordinates, unit_vector
from siterank.functions.numeric import constant_array
from siterank.operators.radius import radius_anti_join


def select_spaced_top_n(
    places: DataFrame,
    order_by: Sequence[Column | str],
    n: int,
    km: float,
    *,
    place_id: str,
    shortlist: int = 2000,
) -> DataFrame:
    """Greedily select up to ``n`` places by ``order_by``, all more than ``km`` apart.

    Adds ``pick``, the 1-based selection order, and ``nearest_pick_km``, the distance to the nearest
    previously selected place.

    Each selection depends on the previous ones. To avoid a scan per selection, one anti join
    removes everything near the selected places and fetches the top ``shortlist`` remaining
    candidates, from which several can be selected. This repeats until ``n`` are selected or no
    place in the table qualifies, so ``shortlist`` affects only performance.
    """
    selected: list[dict] = []

    def build_selected_df(fields: str) -> DataFrame:
        return places.sparkSession.tvf.inline(
            constant_array(selected, f"struct<{fields}>")
        )

    vector = F.array(*unit_vector(F.col("lat"), F.col("lon"))).alias("vector")
    remaining = places.filter(has_coordinates())
    while True:
        candidates = (
            remaining.orderBy(*order_by)
            .select(place_id, "lat", "lon", vector)
            .take(shortlist)
        )
        _extend_selection(candidates, selected, n, km)
        if len(selected) == n or len(candidates) < shortlist:
            break
        remaining = radius_anti_join(
            places, build_selected_df("lat:double,lon:double"), km, point_id=place_id
        )

    id_field = places.schema[place_id].simpleString()
    return places.join(
        F.broadcast(build_selected_df(f"{id_field},pick:int,nearest_pick_km:double")),
        place_id,
    )


def _extend_selection(
    candidates: list[Row], selected: list[dict], n: int, km: float
) -> None:
    """Extend ``selected`` in place from candidates already more than ``km`` from its entries."""
    initial_count = len(selected)
    for candidate in candidates:
        if len(selected) == n:
            return
        distances = [
            _arc_km(candidate["vector"], place["vector"]) for place in selected
        ]
        if all(distance > km for distance in distances[initial_count:]):
            nearest_km = min(distances, default=None)
            selected.append(
                {
                    **candidate.asDict(),
                    "pick": len(selected) + 1,
                    "nearest_pick_km": nearest_km,
                }
            )


def _arc_km(a: Sequence[float], b: Sequence[float]) -> float:
    return 2 * EARTH_RADIUS_KM * math.asin(min(math.dist(a, b) / 2, 1))
