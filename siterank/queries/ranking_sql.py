"""Reference implementations of the ranking queries in DuckDB SQL."""

from __future__ import annotations

from siterank.queries.drought_sql import TOWN_PLACES, scored_places
from siterank.queries.fragments_sql import (
    km,
    known,
    has_coordinates,
    scaled,
    scale_and_impute,
    strip_whitespace,
    deduplicate_towns,
)
from siterank.queries.geocoding_sql import GEOCODE_RESERVOIRS_SQL
from siterank.queries.quality_sql import SCORED_TOWNS

LOCAL_TERMS = """
10e-2 * generacion_norm + 1325e-4 * sequia_norm + 2125e-4 * no_potabilidad_norm
+ 16e-2 * poblacion_ideal_norm + 17e-2 * renta_hogar_norm
"""
_REGIONAL_COMPOSITE = """
poblacion_norm * (55e-2 * consumo_embotellada_norm + 225e-3 * agua_no_potable_norm)
+ 225e-3 * estres_hidrico
"""


def _town_join_condition(alias: str) -> str:
    return f"s.cpro IS NOT DISTINCT FROM {alias}.cpro AND s.cmun IS NOT DISTINCT FROM {alias}.cmun"


def features(
    indicators: str = deduplicate_towns("town_indicators"),
    drought: str = deduplicate_towns("town_drought"),
) -> str:
    """Build SQL for each section's indicators from two town tables with one row per town code."""
    joined_sql = f"""
    WITH contexts AS (SELECT *, {known(_REGIONAL_COMPOSITE)} AS otros_datos_ccaa FROM region_indicators),
    regions AS (SELECT *, {scaled("otros_datos_ccaa")} AS ccaa_norm FROM contexts)
    SELECT seccion_censal, municipio, ccaa, s.cpro, s.cmun, codauto, otros_datos_ccaa, ccaa_norm,
           {known("longitud")} AS longitud, {known("latitud")} AS latitud,
           {known("i.generacion_norm")} AS generacion_norm,
           {known("d.puntuacion_sequia")} AS puntuacion_sequia,
           {known("i.no_potabilidad")} / 100 AS no_potabilidad_norm,
           {known("poblacion_ideal_norm")} AS poblacion_ideal_norm,
           {known("renta_hogar_norm")} AS renta_hogar_norm
    FROM census_sections s LEFT JOIN regions USING (codauto)
         LEFT JOIN ({indicators}) i ON {_town_join_condition("i")}
         LEFT JOIN ({drought}) d ON {_town_join_condition("d")}
    """
    return f"""
    SELECT *, filled AS sequia_norm, scaled IS NULL AS sequia_imputada
    FROM ({scale_and_impute(joined_sql, "puntuacion_sequia")})
    """


def rank_sections(features_sql: str) -> str:
    """Build SQL that scores and ranks all sections returned by ``features_sql``."""
    return f"""
    SELECT seccion_censal, municipio, ccaa, cpro, cmun, codauto, longitud, latitud, generacion_norm,
           sequia_norm, no_potabilidad_norm, poblacion_ideal_norm, renta_hogar_norm, ccaa_norm,
           sequia_imputada, {LOCAL_TERMS} + 225e-3 * ccaa_norm AS puntuacion_final,
           row_number() OVER (ORDER BY puntuacion_final DESC NULLS LAST, seccion_censal) AS puesto
    FROM ({features_sql})
    """


RANK_SITES_SQL = rank_sections(features())
RANKED_WITH_SCORE = (
    f"SELECT * FROM ({RANK_SITES_SQL}) WHERE puntuacion_final IS NOT NULL"
)

SCORED_SECTIONS_SQL = f"SELECT * EXCLUDE (puesto) FROM ({RANK_SITES_SQL})"

TOP_SECTIONS_SQL = f"SELECT * FROM ({RANK_SITES_SQL}) WHERE puesto <= 50"

FEATURE_TABLE_SQL = f"""
SELECT seccion_censal, generacion_norm, puntuacion_sequia, sequia_norm,
       CASE WHEN scaled IS NOT NULL THEN 'town' WHEN regional IS NOT NULL THEN 'region'
            ELSE 'global' END AS drought_source,
       no_potabilidad_norm, poblacion_ideal_norm, renta_hogar_norm, otros_datos_ccaa, ccaa_norm
FROM ({features()})
"""

FIRST_TOWN_ROWS_SQL = deduplicate_towns("town_indicators")

REBUILD_TOWN_TABLES_SQL = f"""
SELECT cpro, cmun, {known("generacion_norm")} AS generacion_norm, quality.no_potabilidad,
       puntuacion_sequia
FROM towns LEFT JOIN ({FIRST_TOWN_ROWS_SQL}) USING (cpro, cmun)
     LEFT JOIN ({SCORED_TOWNS}) quality ON ciudad = upper({strip_whitespace("towns.municipio")})
     JOIN ({scored_places(TOWN_PLACES, f"({GEOCODE_RESERVOIRS_SQL})")}) ON id = town_id
"""

RANK_SITES_FROM_RAW_SQL = f"""
WITH rebuilt AS MATERIALIZED ({REBUILD_TOWN_TABLES_SQL})
SELECT seccion_censal, sequia_norm, no_potabilidad_norm, sequia_imputada, puntuacion_final
FROM ({rank_sections(features("FROM rebuilt", "FROM rebuilt"))})
"""

_REVISED_FEATURES = features(
    deduplicate_towns("town_indicators", "DESC"),
    deduplicate_towns("town_drought", "DESC"),
)

UPSERT_TOWN_REVISIONS_SQL = f"""
SELECT seccion_censal, was.puntuacion_final AS old_score, now.puntuacion_final AS new_score,
       was.puesto AS old_puesto, now.puesto AS new_puesto,
       CASE WHEN new_puesto <= 50 THEN if(old_puesto <= 50, 'stayed', 'entered')
            ELSE if(old_puesto <= 50, 'left', 'outside') END AS top_change
FROM ({RANK_SITES_SQL}) was JOIN ({rank_sections(_REVISED_FEATURES)}) now USING (seccion_censal)
"""

JOIN_COVERAGE_SQL = f"""
WITH i AS (
    SELECT cpro, cmun, first({known("no_potabilidad")} ORDER BY line_no) AS figure,
           count(DISTINCT [{known("generacion_norm")}, {known("no_potabilidad")}]) AS versions
    FROM town_indicators GROUP BY cpro, cmun
), d AS (
    SELECT cpro, cmun, first({known("puntuacion_sequia")} ORDER BY line_no) AS figure,
           count(DISTINCT [{known("puntuacion_sequia")}]) AS versions
    FROM town_drought GROUP BY cpro, cmun
)
SELECT codauto, count(*) AS sections, count(i.versions) AS with_town_row,
       count(i.figure) AS with_quality, count(d.figure) AS with_drought, count(ccaa) AS with_region,
       count(*) FILTER (i.versions > 1 OR d.versions > 1) AS conflicting,
       count(d.figure) / count(*) AS drought_coverage
FROM census_sections s LEFT JOIN region_indicators USING (codauto)
     LEFT JOIN i ON {_town_join_condition("i")} LEFT JOIN d ON {_town_join_condition("d")}
GROUP BY codauto
"""

SCALE_AND_FILL_INCOME_SQL = f"""
SELECT seccion_censal, scaled, filled AS income_norm, scaled IS NULL AS imputed
FROM ({scale_and_impute("FROM census_sections", known("renta_hogar_2024"))})
"""

TOWN_MARKET_SUMMARY_SQL = f"""
SELECT cpro, cmun, first(municipio ORDER BY puesto) AS municipio, count(*) AS sections,
       count(puntuacion_final) AS scored, count(*) FILTER (puesto <= 50) AS in_top,
       avg(puntuacion_final) AS mean_score, min(puesto) AS best_puesto,
       first(seccion_censal ORDER BY puesto) AS best_section,
       first(puntuacion_final ORDER BY puesto) AS best_score
FROM ({RANK_SITES_SQL}) WHERE cpro IS NOT NULL AND cmun IS NOT NULL GROUP BY cpro, cmun
"""

TOP_SECTIONS_PER_REGION_SQL = f"""
SELECT codauto, row_number() OVER (PARTITION BY codauto ORDER BY puesto) AS regional_puesto,
       ccaa, seccion_censal, municipio, puntuacion_final
FROM ({RANKED_WITH_SCORE}) WHERE codauto IS NOT NULL QUALIFY regional_puesto <= 50
"""

TOP_SECTIONS_ONE_PER_TOWN_SQL = f"""
WITH champions AS (
    SELECT * FROM ({RANKED_WITH_SCORE}) WHERE cpro IS NOT NULL AND cmun IS NOT NULL
    QUALIFY puesto = min(puesto) OVER (PARTITION BY cpro, cmun)
)
SELECT row_number() OVER (ORDER BY puesto) AS pick, seccion_censal, cpro, cmun, municipio,
       puntuacion_final, puesto
FROM champions QUALIFY pick <= 50
"""

SPREAD_TOP_SECTIONS_SQL = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT * FROM (SELECT *, latitud AS lat, longitud AS lon FROM ({RANKED_WITH_SCORE})) place
    WHERE {has_coordinates("place")}
), remaining AS (
    SELECT 1 AS pick, puesto, lat, lon, NULL::DOUBLE AS nearest_pick_km FROM candidates
    UNION ALL
    SELECT rest.pick + 1, rest.puesto, rest.lat, rest.lon,
           least(rest.nearest_pick_km, {km("taken", "rest")})
    FROM remaining rest,
         (SELECT arg_min(lat, puesto) AS lat, arg_min(lon, puesto) AS lon FROM remaining) taken
    WHERE rest.pick < 50 AND {km("taken", "rest")} > 50
)
SELECT pick, seccion_censal, puntuacion_final, puesto, nearest_pick_km
FROM remaining JOIN candidates USING (puesto)
QUALIFY puesto = min(puesto) OVER (PARTITION BY pick)
"""

LAUNCH_CORRIDORS_SQL = f"""
WITH RECURSIVE best AS (
    SELECT * FROM ({RANKED_WITH_SCORE}) QUALIFY puesto <= ceil(count(*) OVER () / 20)
), candidates AS MATERIALIZED (
    SELECT town_id, lat, lon, count(*) AS prospects
    FROM towns JOIN best USING (cpro, cmun) WHERE {has_coordinates("towns")} GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a.town_id AS here, b.town_id AS there
    FROM candidates a, candidates b WHERE {km("a", "b")} <= 25
), reach AS (
    SELECT town_id, town_id AS here FROM candidates
    UNION
    SELECT town_id, there FROM reach JOIN links USING (here)
), corridors AS (SELECT town_id, min(here) AS corridor_id FROM reach GROUP BY town_id)
SELECT town_id, prospects, corridor_id, count(*) OVER corridor AS corridor_towns,
       (sum(prospects) OVER corridor)::BIGINT AS corridor_prospects
FROM candidates JOIN corridors USING (town_id) WINDOW corridor AS (PARTITION BY corridor_id)
"""


def _compare_indicator(table: str, indicator: str) -> str:
    return f"""
    SELECT '{indicator}' AS indicator, cpro, cmun, {known(f"old.{indicator}")} AS published,
           {known(f"anew.{indicator}")} AS rebuilt
    FROM (FROM ({deduplicate_towns(table)}) WHERE cpro IS NOT NULL AND cmun IS NOT NULL) old
         FULL JOIN anew USING (cpro, cmun)
    """


VERIFY_REBUILT_TOWNS_SQL = f"""
WITH anew AS MATERIALIZED ({REBUILD_TOWN_TABLES_SQL})
SELECT *, CASE WHEN abs(rebuilt - published) <= 1e-9 THEN 'same'
               WHEN rebuilt > published THEN 'higher' WHEN rebuilt < published THEN 'lower'
               WHEN rebuilt IS NOT NULL THEN 'added' WHEN published IS NOT NULL THEN 'lost'
               ELSE 'missing' END AS status
FROM ({_compare_indicator("town_indicators", "no_potabilidad")}
      UNION ALL {_compare_indicator("town_drought", "puntuacion_sequia")})
"""

_RESIDENTS = """
WITH standing AS (
    SELECT *, coalesce(edad_hasta, greatest(edad_desde, 99)) AS oldest FROM section_population
    WHERE personas >= 0 AND edad_desde BETWEEN 0 AND oldest
    QUALIFY line_no = max(line_no) OVER (PARTITION BY seccion_censal, sexo, edad_desde, edad_hasta)
)
SELECT seccion_censal, coalesce(sum(personas), 0)::BIGINT AS residents,
       coalesce(sum(personas * greatest(0, least(oldest, 65) - greatest(edad_desde, 25) + 1)
                    / (oldest - edad_desde + 1)), 0) AS target_residents
FROM census_sections LEFT JOIN standing USING (seccion_censal) GROUP BY seccion_censal
"""

DERIVE_DEMOGRAPHIC_FIT_SQL = f"""
SELECT *, {scaled("poblacion_ideal")} AS poblacion_ideal_norm
FROM (SELECT *, target_residents / nullif(residents, 0) AS poblacion_ideal FROM ({_RESIDENTS}))
"""

CAMPAIGN_AUDIENCE_SQL = f"""
SELECT cpro, cmun, first(municipio ORDER BY puesto) AS municipio, count(*) AS sections,
       count(*) FILTER (puesto <= 50) AS top_sections,
       count(*) FILTER (residents > 0) AS populated_sections, sum(residents)::BIGINT AS residents,
       sum(target_residents) AS audience,
       sum(target_residents) FILTER (puesto <= 50) AS top_audience
FROM ({RANK_SITES_SQL}) JOIN ({_RESIDENTS}) USING (seccion_censal)
WHERE cpro IS NOT NULL AND cmun IS NOT NULL GROUP BY cpro, cmun HAVING top_sections > 0
"""

DERIVE_MACHINE_YIELD_SQL = f"""
WITH air AS (
    SELECT town_id, dias, temperatura AS t,
           least(humedad, 100) * exp(1762e-2 * t / (t + 24312e-2)) / (t + 27315e-2) AS actual,
           80 * exp(1762e-2 * 30 / 27312e-2) / 30315e-2 AS rated,
           100 * exp(1762e-2 * 4 / 24712e-2) / 27715e-2 AS coil
    FROM town_climate
    WHERE {known("temperatura")} BETWEEN -90 AND 60 AND {known("humedad")} BETWEEN 0 AND 110
          AND dias > 0 AND mes IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY town_id, mes)
), daily AS (
    SELECT town_id, sum(30 * dias * least(1, greatest(0, (actual - coil) / (rated - coil))))
                    / sum(dias) AS litros_dia
    FROM towns LEFT JOIN air USING (town_id) GROUP BY town_id
)
SELECT *, {scaled("litros_dia")} AS generacion_norm FROM daily
"""
