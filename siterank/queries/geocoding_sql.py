"""DuckDB reference SQL for the geocoding queries."""

from __future__ import annotations

from siterank.queries.fragments_sql import km, has_coordinates

_PREFIXES = """
VALUES (1, 'embalse'), (2, 'encoro'), (3, 'presa'),
       (4, 'embassament'), (5, 'urtegia'), (6, 'pantano')
"""
_RESERVOIR_NAMES = (
    "SELECT DISTINCT embalse_nombre AS nombre FROM reservoir_levels WHERE nombre <> ''"
)


def _resolve_names(names: str) -> str:
    return f"""
    SELECT nombre, CASE WHEN consulta IS NOT NULL THEN word END AS word,
           CASE WHEN consulta IS NOT NULL THEN place ELSE 6 END AS attempts, lat, lon
    FROM (SELECT nombre FROM ({names})) CROSS JOIN ({_PREFIXES}) words(place, word)
         LEFT JOIN gazetteer ON consulta = word || ' ' || nombre || ', España'
    QUALIFY row_number() OVER (PARTITION BY nombre ORDER BY consulta IS NULL, place, hit_rank) = 1
    """


RESOLVE_WITH_PREFIXES_SQL = _resolve_names(_RESERVOIR_NAMES)

UNCACHED_NAMES_SQL = f"{_RESERVOIR_NAMES} EXCEPT SELECT nombre FROM reservoir_points"

NEWLY_RESOLVED = _resolve_names(UNCACHED_NAMES_SQL)

GEOCODE_RESERVOIRS_SQL = f"""
SELECT nombre, lat, lon, false AS is_new FROM reservoir_points
UNION ALL SELECT nombre, lat, lon, true FROM ({NEWLY_RESOLVED})
"""

LOOKUP_COVERAGE_SQL = f"""
SELECT (SELECT count(*) FROM ({_RESERVOIR_NAMES})) AS wanted, count(*) FILTER (NOT is_new) AS cached,
       count(*) FILTER (is_new) AS new_names, count(*) AS total,
       count(*) - count(lat) AS unresolved,
       (SELECT coalesce(sum(attempts), 0)::BIGINT FROM ({NEWLY_RESOLVED})) AS requests
FROM ({GEOCODE_RESERVOIRS_SQL})
"""

GEOCODE_STATIONS_SQL = """
SELECT estaciones AS nombre, arg_min(hit.lat, hit_rank) AS lat, arg_min(hit.lon, hit_rank) AS lon
FROM rain_stations LEFT JOIN gazetteer hit ON consulta = estaciones || ', España'
WHERE estaciones <> '' GROUP BY estaciones
"""

RETRY_FAILED_LOOKUPS_SQL = f"""
SELECT nombre, lat, lon, 'kept' AS action FROM reservoir_points saved WHERE {has_coordinates("saved")}
UNION ALL
SELECT nombre, lat, lon, CASE WHEN lat IS NULL THEN 'unresolved' ELSE 'repaired' END
FROM ({_resolve_names(f"SELECT * FROM reservoir_points saved WHERE NOT {has_coordinates('saved')}")})
"""

RESOLVE_TOWN_NAMES_SQL = f"""
WITH best AS (
    SELECT consulta, count(DISTINCT hit_rank) AS hits,
           arg_min(lat, hit_rank) AS lat, arg_min(lon, hit_rank) AS lon
    FROM gazetteer GROUP BY consulta
)
SELECT town_id, coalesce(hits, 0) AS hits, best.lat AS found_lat, best.lon AS found_lon,
       CASE WHEN {has_coordinates("best")} AND {has_coordinates("towns")}
            THEN {km("best", "towns")} END AS offset_km
FROM towns LEFT JOIN best ON consulta = municipio || ', España'
"""
