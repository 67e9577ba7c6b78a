"""DuckDB reference SQL for the drought queries, using brute-force cross joins."""

from __future__ import annotations

from siterank.queries.fragments_sql import (
    WHITESPACE_PATTERN,
    comma_number,
    km,
    has_coordinates,
    number,
)
from siterank.queries.geocoding_sql import GEOCODE_RESERVOIRS_SQL, GEOCODE_STATIONS_SQL

_TIMESTAMP_PATTERN = r"\d{1,2}/\d{1,2}/\d{4} ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d"
_ZONE = """
CASE WHEN lat BETWEEN 27 AND 29.5 AND lon BETWEEN -18.5 AND -13 THEN 'islas_canarias'
     WHEN lat BETWEEN 38.5 AND 40.5 AND lon BETWEEN 1 AND 5 THEN 'islas_baleares'
     WHEN lat BETWEEN 35 AND 36 AND lon BETWEEN -5.5 AND -2.5 THEN 'ceuta_melilla'
     ELSE 'peninsula' END
"""
TOWN_PLACES = f"SELECT town_id AS id, *, {_ZONE} AS zona FROM towns"
_SECTION_PLACES = f"""
SELECT seccion_censal AS id, municipio, latitud AS lat, longitud AS lon, {_ZONE} AS zona
FROM census_sections
"""

LOAD_RESERVOIR_LEVELS_SQL = f"""
WITH typed AS (
    SELECT line_no, nullif(ambito_nombre, '') AS ambito_nombre,
           nullif(embalse_nombre, '') AS embalse_nombre,
           CASE WHEN regexp_full_match(fecha, '{_TIMESTAMP_PATTERN}')
                THEN try_strptime(fecha, '%d/%m/%Y %H:%M:%S') END AS fecha,
           {comma_number("agua_total")} AS agua_total, {comma_number("agua_actual")} AS agua_actual
    FROM reservoir_levels
)
SELECT * FROM typed WHERE fecha >= TIMESTAMP '2015-01-01'
"""

RESERVOIR_RISKS = f"""
WITH yearly AS (
    SELECT embalse_nombre, year(fecha), count(*) AS lines,
           avg(agua_actual) AS level, avg(agua_total) AS capacity
    FROM ({LOAD_RESERVOIR_LEVELS_SQL}) WHERE embalse_nombre IS NOT NULL GROUP BY ALL
)
SELECT embalse_nombre, sum(lines)::BIGINT AS readings, count(*) AS years,
       avg(level) AS agua_actual, avg(capacity) AS agua_total,
       agua_actual / nullif(agua_total, 0) AS proporcion_volumen,
       1 - proporcion_volumen AS riesgo_sequia
FROM yearly GROUP BY embalse_nombre
"""

STORAGE_RISK_SQL = f"SELECT * EXCLUDE (readings, years) FROM ({RESERVOIR_RISKS})"

BASIN_YEARLY_STORAGE_SQL = f"""
WITH yearly AS (
    SELECT ambito_nombre, embalse_nombre, year(fecha)::INT AS anio,
           avg(agua_actual) AS level, avg(agua_total) AS capacity
    FROM ({LOAD_RESERVOIR_LEVELS_SQL})
    WHERE ambito_nombre IS NOT NULL AND embalse_nombre IS NOT NULL GROUP BY ALL
), basins AS (
    SELECT ambito_nombre, anio, count(*) AS reservoirs, sum(level) AS agua_actual,
           sum(capacity) AS agua_total, 1 - sum(level) / sum(capacity) AS riesgo_sequia
    FROM yearly WHERE level IS NOT NULL AND capacity > 0 GROUP BY ALL
)
SELECT basins.*, earlier.riesgo_sequia AS previous_risk
FROM basins LEFT JOIN basins earlier
     ON earlier.ambito_nombre = basins.ambito_nombre AND earlier.anio = basins.anio - 1
"""

STATION_TIMESCALES_SQL = f"""
SELECT station_id, timescale[5:]::INT AS months, {number("written")} AS spi,
       CASE months WHEN 24 THEN 10 WHEN 12 THEN 5 WHEN 6 THEN 2 ELSE 1 END AS weight,
       coalesce(spi <= -1, false) AS in_drought
FROM rain_stations UNPIVOT INCLUDE NULLS (written FOR timescale IN (COLUMNS('^spi_[0-9]+$')))
"""


def _station_risks(multiplier: str) -> str:
    return f"""
    WITH measures AS (
        SELECT station_id, coalesce(sum(weight * abs(spi)) FILTER (in_drought), 0) AS deficit,
               coalesce(max(abs(spi)) FILTER (in_drought), 0) AS intensity,
               count(*) FILTER (in_drought)::INT AS duration
        FROM ({STATION_TIMESCALES_SQL}) GROUP BY station_id
    ), totals AS (
        SELECT *, {multiplier} AS multiplier,
               deficit + 12 * multiplier * intensity + 3 * duration AS riesgo_total
        FROM measures
    )
    SELECT *, quantile_cont(riesgo_total, 95e-2) OVER () AS p,
           CASE WHEN p > 0 THEN least(100, 100 * riesgo_total / p) ELSE 0 END AS riesgo_psi_norm
    FROM totals JOIN rain_stations USING (station_id)
    """


_BASELINE_RISKS = _station_risks("1")
_ESCALATED_RISKS = _station_risks("if(intensity >= 2, 3, if(intensity >= 1.5, 2, 1))")

STATION_RISK_SQL = f"""
SELECT station_id, estaciones, deficit, intensity, duration, riesgo_total, riesgo_psi_norm
FROM ({_BASELINE_RISKS})
"""

STATION_RISK_ESCALATED_SQL = f"""
SELECT station_id, raised.multiplier, raised.riesgo_total, raised.riesgo_psi_norm,
       plain.riesgo_psi_norm AS plain_norm,
       abs(raised.riesgo_psi_norm - plain.riesgo_psi_norm) > 1e-9 AS moved
FROM ({_ESCALATED_RISKS}) raised JOIN ({_BASELINE_RISKS}) plain USING (station_id)
"""

ASSIGN_ZONES_SQL = f"""
WITH angles AS (
    SELECT *, CASE WHEN {has_coordinates("place")} THEN radians(lat) END AS north, radians(lon) AS east
    FROM ({_SECTION_PLACES}) place
)
SELECT id AS seccion_censal, zona,
       cos(north) * cos(east) AS x, cos(north) * sin(east) AS y, sin(north) AS z
FROM angles
"""


def _all_pairs(places: str, reservoir_points: str = "reservoir_points") -> str:
    return f"""
    SELECT id, place.zona, nombre, place.zona = site.zona AS same_zone, {km("place", "site")} AS km
    FROM ({places}) place, (SELECT *, {_ZONE} AS zona FROM {reservoir_points}) site
    WHERE {has_coordinates("place")} AND {has_coordinates("site")}
    """


def _links(places: str, reservoir_points: str = "reservoir_points") -> str:
    return f"""
    SELECT id, nombre, round(km, 2) AS distancia_km,
           min(CASE WHEN km <= 50 THEN 50e0 WHEN km <= 75 THEN 75e0 WHEN km <= 100 THEN 100e0
                    ELSE 160e0 END) OVER (PARTITION BY id) AS radio_km
    FROM ({_all_pairs(places, reservoir_points)}) WHERE same_zone AND km <= 160 QUALIFY km <= radio_km
    """


def _pressure(places: str, reservoir_points: str = "reservoir_points") -> str:
    return f"""
    SELECT id, max(radio_km) AS radio_km, count(nombre) AS linked,
           count(riesgo_sequia / nullif(distancia_km, 0)) AS usable,
           avg(riesgo_sequia / nullif(distancia_km, 0)) AS sequia_embalses
    FROM ({places}) LEFT JOIN ({_links(places, reservoir_points)}) USING (id)
         LEFT JOIN ({STORAGE_RISK_SQL}) ON nombre = embalse_nombre
    GROUP BY id
    """


def _nearest(places: str, rated: str) -> str:
    return f"""
    WITH chosen AS (
        SELECT id, municipio, unnest(min({{'km': {km("place", "station")},
                                           'station_id': station_id}}, 2), recursive := true)
        FROM ({places}) place, ({rated}) station
        WHERE {has_coordinates("place")} AND {has_coordinates("station")} GROUP BY id, municipio
    )
    SELECT id, municipio, station_id, estaciones, km AS distancia_km, riesgo_psi_norm,
           row_number() OVER (PARTITION BY id ORDER BY km, station_id)::INT AS puesto
    FROM chosen JOIN ({rated}) USING (station_id)
    """


def _blend(places: str, rated: str) -> str:
    return f"""
    WITH near AS (
        SELECT id, riesgo_psi_norm AS risk,
               coalesce(list_contains(regexp_split_to_array(lower(estaciones), '{WHITESPACE_PATTERN}+'),
                                      lower(nullif(municipio, ''))), false) AS own
        FROM ({_nearest(places, rated)})
    )
    SELECT id, count(risk)::INT AS stations, count(*) FILTER (own)::INT AS own_stations,
           CASE WHEN stations = 2 AND own_stations = 1
                THEN 65e-2 * max(risk) FILTER (own) + 35e-2 * max(risk) FILTER (NOT own)
                ELSE avg(risk) END AS riesgo_estaciones
    FROM ({places}) LEFT JOIN near USING (id) GROUP BY id
    """


def scored_places(
    places: str,
    reservoir_points: str = "reservoir_points",
    rated: str = _BASELINE_RISKS,
) -> str:
    """Build the query for each place ``id``'s drought score, given a table of reservoir coordinates."""
    return f"""
    SELECT id, riesgo_estaciones, sequia_embalses, radio_km, linked AS total_embalses,
           coalesce(riesgo_estaciones * sequia_embalses, riesgo_estaciones) AS puntuacion_sequia
    FROM ({_blend(places, rated)}) JOIN ({_pressure(places, reservoir_points)}) USING (id)
    """


RADIUS_JOIN_SQL = f"""
SELECT id AS town_id, nombre AS embalse, zona, km AS distancia_km
FROM ({_all_pairs(TOWN_PLACES)}) WHERE same_zone AND km <= 50
"""

EXPANDING_RADIUS_JOIN_SQL = f"""
SELECT town_id, zona, max(radio_km) AS radio_km, count(nombre) AS total_embalses,
       coalesce(list({{'embalse': nombre, 'distancia_km': distancia_km}}
                     ORDER BY distancia_km, nombre) FILTER (nombre IS NOT NULL), []) AS embalses
FROM ({TOWN_PLACES}) LEFT JOIN ({_links(TOWN_PLACES)}) USING (id) GROUP BY town_id, zona
"""

DROUGHT_LINK_COVERAGE_SQL = f"""
WITH nearest AS (
    SELECT id AS town_id, min(km) FILTER (same_zone) AS own, min(km) FILTER (NOT same_zone) AS other
    FROM ({_all_pairs(TOWN_PLACES)}) GROUP BY id
)
SELECT zona, CASE WHEN NOT {has_coordinates("towns")} THEN 'no_position'
                  ELSE coalesce(radio_km::INT::VARCHAR, 'unmatched') END AS tier,
       count(*) AS towns, sum(total_embalses)::BIGINT AS links,
       count(*) FILTER (other <= 160 AND (own IS NULL OR other < own)) AS blocked_towns
FROM ({EXPANDING_RADIUS_JOIN_SQL}) JOIN towns USING (town_id) LEFT JOIN nearest USING (town_id)
GROUP BY 1, 2
"""

RESERVOIR_DEPENDENCE_SQL = f"""
WITH sized AS (
    SELECT town_id AS id, count(seccion_censal) AS held
    FROM towns LEFT JOIN census_sections USING (cpro, cmun) GROUP BY town_id
), links AS (
    SELECT *, count(*) OVER (PARTITION BY id) = 1 AS sole
    FROM ({_links(TOWN_PLACES)}) JOIN sized USING (id)
)
SELECT nombre AS embalse, count(id) AS towns, count(*) FILTER (sole) AS sole_towns,
       coalesce(sum(held), 0)::BIGINT AS sections, riesgo_sequia
FROM reservoir_points site LEFT JOIN links USING (nombre)
     LEFT JOIN ({STORAGE_RISK_SQL}) ON nombre = embalse_nombre
WHERE {has_coordinates("site")} GROUP BY nombre, riesgo_sequia
"""

RESERVOIR_PRESSURE_SQL = f"""
SELECT id AS town_id, linked, usable, sequia_embalses FROM ({_pressure(TOWN_PLACES)})
"""

NEAREST_STATIONS_SQL = f"""
SELECT id AS town_id, puesto, station_id, estaciones, distancia_km, riesgo_psi_norm
FROM ({_nearest(TOWN_PLACES, _BASELINE_RISKS)})
"""

BLEND_STATION_RISK_SQL = f"""
SELECT id AS town_id, * EXCLUDE (id) FROM ({_blend(TOWN_PLACES, _BASELINE_RISKS)})
"""

DROUGHT_SCORES_SQL = f"""
SELECT town_id, cpro, cmun, scores.* EXCLUDE (id)
FROM towns JOIN ({scored_places(TOWN_PLACES)}) scores ON id = town_id
"""

_GEOCODED_STATIONS = f"""
SELECT station_id, estaciones, riesgo_psi_norm, found.lat, found.lon
FROM ({_BASELINE_RISKS}) JOIN ({GEOCODE_STATIONS_SQL}) found ON nombre = estaciones
"""

GEOCODE_AND_SCORE_DROUGHT_SQL = f"""
WITH labels AS (
    SELECT id, list(estaciones ORDER BY puesto) AS nearest_first
    FROM ({_nearest(TOWN_PLACES, _GEOCODED_STATIONS)}) GROUP BY id
)
SELECT town_id, cpro, cmun, coalesce(nearest_first, []) AS estaciones,
       riesgo_estaciones, sequia_embalses, puntuacion_sequia
FROM ({scored_places(TOWN_PLACES, f"({GEOCODE_RESERVOIRS_SQL})", _GEOCODED_STATIONS)})
     LEFT JOIN labels USING (id) JOIN towns ON id = town_id
"""

SECTION_DROUGHT_SCORES_SQL = f"""
SELECT id AS seccion_censal, * EXCLUDE (id) FROM ({scored_places(_SECTION_PLACES)})
"""

DROUGHT_ESCALATION_IMPACT_SQL = f"""
WITH variants AS (
    SELECT id AS town_id, off.puntuacion_sequia AS plain, raised.puntuacion_sequia AS escalated
    FROM ({scored_places(TOWN_PLACES)}) off
         JOIN ({scored_places(TOWN_PLACES, rated=_ESCALATED_RISKS)}) raised USING (id)
)
SELECT codauto, count(plain) AS scored_towns, count(*) FILTER (escalated - plain > 1e-9) AS raised,
       count(*) FILTER (plain - escalated > 1e-9) AS lowered,
       avg(plain) AS mean_plain, avg(escalated) AS mean_escalated
FROM towns JOIN variants USING (town_id) GROUP BY codauto
"""
