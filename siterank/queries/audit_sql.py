"""DuckDB SQL reference implementations of the audit and sensitivity analysis queries."""

from __future__ import annotations

from siterank.queries.fragments_sql import (
    average_rank,
    strip_whitespace,
    deduplicate_towns,
)
from siterank.queries.quality_sql import DATED_READINGS
from siterank.queries.ranking_sql import (
    LOCAL_TERMS,
    RANK_SITES_SQL,
    TOP_SECTIONS_SQL,
    RANKED_WITH_SCORE,
    features,
    rank_sections,
)

_WEIGHTS_SQL = """
SELECT * FROM (VALUES ('generacion_norm', 10e-2), ('sequia_norm', 1325e-4),
                      ('no_potabilidad_norm', 2125e-4), ('poblacion_ideal_norm', 16e-2),
                      ('renta_hogar_norm', 17e-2), ('ccaa_norm', 225e-3)) weights(indicator, weight)
"""
_PROFILED_INDICATORS = (
    f"SELECT indicator FROM ({_WEIGHTS_SQL}) UNION ALL SELECT 'puntuacion_final'"
)


def _unpivot_indicators(source_sql: str) -> str:
    """Build SQL that unpivots each section's indicators and score to (``indicator``, ``x``)."""
    return f"""
    SELECT * FROM (SELECT *, puntuacion_final AS score FROM ({source_sql}))
    UNPIVOT INCLUDE NULLS (x FOR indicator IN (COLUMNS('_norm$|^puntuacion_final$')))
    """


AUDIT_RANKING_SQL = f"""
SELECT count(*) AS sections, count(puntuacion_final) AS scored,
       count(*) FILTER (sequia_imputada) AS imputed,
       min(puntuacion_final) AS min_score, max(puntuacion_final) AS max_score,
       count(*) FILTER (sequia_norm < 5e-2) / nullif(count(*), 0) AS drought_share_below,
       max(puntuacion_final) - min(puntuacion_final) FILTER (puesto <= 50) AS top_band,
       count(DISTINCT ccaa) FILTER (puesto <= 50) AS top_regions,
       count(DISTINCT (ccaa, municipio))
           FILTER (puesto <= 50 AND ccaa IS NOT NULL AND municipio IS NOT NULL) AS top_towns
FROM ({RANK_SITES_SQL})
"""

INDICATOR_CONTRIBUTION_SQL = f"""
SELECT indicator, weight, avg(x) AS mean_value, weight * avg(x) AS contribution,
       weight * avg(x) / nullif(sum(weight * avg(x)) OVER (), 0) AS share_of_score
FROM ({_WEIGHTS_SQL}) LEFT JOIN ({_unpivot_indicators(RANK_SITES_SQL)}) USING (indicator)
GROUP BY indicator, weight
"""

DESCRIBE_INDICATORS_SQL = f"""
SELECT indicator, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, quantile_cont(x, 5e-1) AS p50, quantile_cont(x, 9e-1) AS p90,
       quantile_cont(x, 99e-2) AS p99, max(x) AS max_value,
       count(*) FILTER (x < 5e-2) / nullif(count(puesto), 0) AS share_below
FROM ({_PROFILED_INDICATORS}) LEFT JOIN ({_unpivot_indicators(RANK_SITES_SQL)}) USING (indicator) GROUP BY indicator
"""

RANK_TRANSFORM_SQL = f"""
SELECT seccion_censal, sequia_norm, {average_rank("sequia_norm")} / count(*) OVER () AS drought_rank
FROM ({features()})
"""

DROUGHT_HISTOGRAMS_SQL = f"""
WITH sections AS ({features()}), variants AS (
    SELECT 'minmax' AS variant, sequia_norm AS x, 1 AS unit FROM sections
    UNION ALL SELECT 'rank', {average_rank("sequia_norm")}, count(*) OVER () FROM sections
), ranges AS (
    SELECT variant, min(x) AS low, max(x) - min(x) AS width, min(unit) AS unit
    FROM (VALUES ('minmax'), ('rank')) named(variant) LEFT JOIN variants USING (variant)
    GROUP BY variant
), placed AS (
    SELECT variant, x, if(width = 0, 1, least(60, 1 + floor((x - low) * 60 / width))) AS bin
    FROM variants JOIN ranges USING (variant)
)
SELECT variant, bin::INT AS bin, (low + (bin - 1) * width / 60) / unit AS bin_from,
       (low + bin * width / 60) / unit AS bin_to, count(x) AS sections
FROM ranges CROSS JOIN range(1, 61) bins(bin) LEFT JOIN placed USING (variant, bin) GROUP BY ALL
"""

REGION_REPRESENTATION_SQL = f"""
WITH ranking AS ({RANK_SITES_SQL})
SELECT ccaa, ccaa_norm, count(*) AS sections, count(*) FILTER (puesto <= 50) AS in_top,
       225e-3 * (1 - ccaa_norm) AS head_start,
       (SELECT max(puntuacion_final) - min(puntuacion_final)
        FROM ranking WHERE puesto <= 50) AS top_band
FROM ranking WHERE ccaa IS NOT NULL GROUP BY ccaa, ccaa_norm
"""

TOP_CONCENTRATION_SQL = f"""
SELECT ccaa, municipio, count(*) AS sections, max(puntuacion_final) AS best
FROM ({TOP_SECTIONS_SQL}) WHERE ccaa IS NOT NULL AND municipio IS NOT NULL GROUP BY ALL
"""

SCORE_VARIANCE_BY_GRAIN_SQL = f"""
WITH means AS (
    SELECT indicator, x, avg(x) OVER (PARTITION BY indicator) AS overall,
           avg(x) OVER (PARTITION BY indicator, codauto) AS region,
           avg(x) OVER (PARTITION BY indicator, codauto, cpro, cmun) AS town
    FROM ({_unpivot_indicators(RANKED_WITH_SCORE)})
), parts AS (
    SELECT indicator, var_pop(x) AS total_variance,
           avg(pow(region - overall, 2)) AS between_regions,
           avg(pow(town - region, 2)) AS between_towns, avg(pow(x - town, 2)) AS within_towns
    FROM ({_PROFILED_INDICATORS}) LEFT JOIN means USING (indicator) GROUP BY indicator
)
SELECT indicator, if(total_variance < 1e-12, 0, total_variance) AS total_variance,
       if(between_regions < 1e-12, 0, between_regions) AS between_regions,
       if(between_towns < 1e-12, 0, between_towns) AS between_towns,
       if(within_towns < 1e-12, 0, within_towns) AS within_towns
FROM parts
"""

INDICATOR_RANK_CORRELATION_SQL = f"""
WITH ranks AS (
    SELECT indicator, x, score, {average_rank("x", "indicator")} AS x_rank,
           {average_rank("score", "indicator")} AS score_rank
    FROM ({_unpivot_indicators(RANKED_WITH_SCORE)})
)
SELECT indicator, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(score) < max(score) THEN corr(x, score) END AS pearson,
       CASE WHEN pearson IS NOT NULL THEN corr(x_rank, score_rank) END AS spearman
FROM ({_WEIGHTS_SQL}) LEFT JOIN ranks USING (indicator) GROUP BY indicator
"""

SCORE_MAP_GRID_SQL = f"""
SELECT floor(4 * latitud)::INT AS cell_lat, floor(4 * longitud)::INT AS cell_lon,
       count(*) AS sections, count(puntuacion_final) AS scored,
       count(*) FILTER (puesto <= 50) AS in_top,
       avg(puntuacion_final) AS mean_score, max(puntuacion_final) AS best_score
FROM ({RANK_SITES_SQL}) WHERE latitud IS NOT NULL AND longitud IS NOT NULL GROUP BY ALL
"""

QUALITY_EVIDENCE_COVERAGE_SQL = f"""
WITH flagged AS (
    SELECT codauto, puesto <= 50 AS is_top, ciudad IS NOT NULL AS is_sampled,
           is_sampled AND NOT sequia_imputada AS is_measured
    FROM ({RANK_SITES_SQL}) LEFT JOIN (SELECT DISTINCT ciudad FROM ({DATED_READINGS}))
         ON ciudad = upper({strip_whitespace("municipio")})
)
SELECT codauto, count(*) AS sections, count(*) FILTER (is_sampled) AS sampled,
       count(*) FILTER (is_measured) AS fully_measured, count(*) FILTER (is_top) AS in_top,
       count(*) FILTER (is_top AND is_sampled) AS top_sampled,
       count(*) FILTER (is_top AND is_measured) AS top_fully_measured
FROM flagged GROUP BY codauto
"""

_RANK_SCALED_FEATURES = f"""
SELECT * REPLACE ({average_rank("sequia_norm")} / count(*) OVER () AS sequia_norm)
FROM ({features()})
"""
_LOG_SCALED_DROUGHT = f"""
SELECT cpro, cmun,
       CASE WHEN puntuacion_sequia > -1 THEN ln(1 + puntuacion_sequia) END AS puntuacion_sequia
FROM ({deduplicate_towns("town_drought")})
"""

RERANK_DROUGHT_TRANSFORMS_SQL = f"""
WITH variants AS (
    SELECT 'rank' AS variant, * FROM ({rank_sections(_RANK_SCALED_FEATURES)})
    UNION ALL SELECT 'log', * FROM ({rank_sections(features(drought=_LOG_SCALED_DROUGHT))})
)
SELECT variant, seccion_censal, variants.sequia_norm, variants.puntuacion_final, variants.puesto,
       standard.puesto AS standard_puesto
FROM variants JOIN ({RANK_SITES_SQL}) standard USING (seccion_censal)
"""

RERANK_WITHOUT_REGION_SQL = f"""
WITH merit AS (SELECT *, ({LOCAL_TERMS}) / 775e-3 AS local_score FROM ({RANK_SITES_SQL}))
SELECT row_number() OVER (ORDER BY local_score DESC, seccion_censal) AS local_puesto,
       seccion_censal, ccaa, local_score, puesto AS standard_puesto
FROM merit WHERE local_score IS NOT NULL QUALIFY local_puesto <= 50
"""

WEIGHT_SENSITIVITY_SQL = f"""
WITH scenarios AS (
    SELECT indicator, change_pct, weight, weight * change_pct / 100 AS added
    FROM ({_WEIGHTS_SQL}), (VALUES (-50), (-25), (-10), (10), (25), (50)) changes(change_pct)
), tops AS (
    SELECT indicator, change_pct, seccion_censal, ccaa, puesto,
           (score + added * x) / (1 + added) AS changed,
           row_number() OVER (PARTITION BY indicator, change_pct
                              ORDER BY changed DESC, seccion_censal) AS place
    FROM scenarios JOIN ({_unpivot_indicators(RANKED_WITH_SCORE)}) USING (indicator) QUALIFY place <= 50
)
SELECT indicator, change_pct, (weight + added) / (1 + added) AS weight,
       count(*) FILTER (puesto <= 50) AS kept, arg_min(seccion_censal, place) AS best_section,
       min(changed) AS cut_score, count(DISTINCT ccaa) AS regions
FROM scenarios LEFT JOIN tops USING (indicator, change_pct) GROUP BY 1, 2, 3
"""

WEIGHT_BREAK_EVEN_SQL = f"""
WITH terms AS (
    SELECT puesto, score, indicator, weight, x
    FROM ({_WEIGHTS_SQL}) JOIN ({_unpivot_indicators(RANKED_WITH_SCORE)}) USING (indicator)
), lines AS (
    SELECT own.*, sum(other.weight * other.x / (1 - own.weight) ORDER BY other.indicator) AS rest
    FROM terms own JOIN terms other
         ON own.puesto = other.puesto AND own.indicator <> other.indicator
    GROUP BY ALL
), crossings AS (
    SELECT indicator, outsider.x > insider.x AS going_up,
           outsider.rest > insider.rest AS going_down,
           (insider.rest - outsider.rest)
               / ((outsider.x - outsider.rest) - (insider.x - insider.rest)) AS v
    FROM lines insider JOIN lines outsider USING (indicator)
    WHERE insider.puesto <= 50 AND outsider.puesto > 50
), nearest AS (
    SELECT indicator, min(v) FILTER (going_up) AS up, max(v) FILTER (going_down) AS down
    FROM crossings GROUP BY indicator
)
SELECT indicator, direction, weight, break_weight
FROM (FROM ({_WEIGHTS_SQL}) LEFT JOIN nearest USING (indicator))
UNPIVOT INCLUDE NULLS (break_weight FOR direction IN (up, down))
"""
