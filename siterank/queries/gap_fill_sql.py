"""DuckDB reference SQL for nearest-neighbour imputation, which needs no fitted model."""

from __future__ import annotations

from siterank.queries.fragments_sql import km, known, has_coordinates, deduplicate_towns

NEIGHBOUR_QUALITY_FILL_SQL = f"""
WITH placed AS (
    SELECT town_id, lat, lon, {known("no_potabilidad")} AS measured
    FROM towns LEFT JOIN ({deduplicate_towns("town_indicators")}) USING (cpro, cmun)
    WHERE {has_coordinates("towns")}
), neighbours AS (
    SELECT town.town_id, donor.measured AS donated, {km("town", "donor")} AS km
    FROM placed town JOIN placed donor ON donor.town_id <> town.town_id
    WHERE donor.measured IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY town.town_id ORDER BY km, donor.town_id) <= 5
)
SELECT town_id, measured, avg(donated) AS estimate, max(km) AS farthest_km,
       coalesce(measured, avg(donated)) AS filled
FROM placed LEFT JOIN neighbours USING (town_id) GROUP BY town_id, measured
"""
