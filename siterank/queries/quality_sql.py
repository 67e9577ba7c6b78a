"""DuckDB reference SQL for the water-quality queries."""

from __future__ import annotations

from siterank.queries.fragments_sql import comma_number, number, strip_whitespace

_REGION = "regexp_replace(nullif(comunidad_autonoma, ''), '[0-9]', '', 'g')"
_TOWN = "nullif(ciudad, '')"
_DATE_PATTERN = r"\d{1,2}/\d{1,2}/\d{4}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
WITHIN_LIMITS = "(valor <= maximo AND (minimo IS NULL OR valor >= minimo))"


def clean_lines(export_table: str) -> str:
    """Build the query that cleans and casts each export row and left-joins its parameter limits."""
    return f"""
    SELECT line_no, {strip_whitespace(_REGION)} AS comunidad_autonoma, nullif(provincia, '') AS provincia,
           upper({strip_whitespace(_TOWN)}) AS ciudad,
           CASE WHEN regexp_full_match(fecha, '{_DATE_PATTERN}')
                THEN try_strptime(split_part(fecha, ' ', 1), '%d/%m/%Y')::DATE END AS fecha,
           nullif(laboratorio, '') AS laboratorio, nullif(clase_de_boletin, '') AS clase_de_boletin,
           {comma_number("valor_cuantificado")} AS valor, nullif(unidades, '') AS unidades,
           parametro, minimo, maximo
    FROM {export_table} LEFT JOIN parameter_limits ON tipo_de_analisis = parametro
    """


CLEANED_LINES = clean_lines("lab_readings")
DATED_READINGS = f"""
SELECT * FROM ({CLEANED_LINES}) WHERE parametro IS NOT NULL AND ciudad IS NOT NULL AND fecha IS NOT NULL
"""


def _grade_samples(readings: str, town_keys: str, default_passed: str) -> str:
    return f"""
    WITH latest AS (
        SELECT *, coalesce({WITHIN_LIMITS}, {default_passed}) AS passed FROM ({readings})
        QUALIFY line_no = max(line_no) OVER (PARTITION BY {town_keys}, fecha, parametro)
    )
    SELECT {town_keys}, fecha, max(valor) FILTER (parametro = 'PH') AS ph,
           max(valor) FILTER (parametro = 'Dureza Total (CaCO3)') AS dureza,
           count(*) FILTER (passed) AS valores_true, count(*) FILTER (NOT passed) AS valores_false,
           coalesce(bool_and(passed), false) AS potable, max(line_no) AS last_line
    FROM latest GROUP BY ALL
    """


def _score_towns(graded_samples: str, town_keys: str) -> str:
    return f"""
    WITH totals AS (
        SELECT {town_keys}, avg(ph) AS ph_medio, avg(dureza) AS dureza_media,
               sum(valores_true)::BIGINT AS parametros_ok,
               sum(valores_false)::BIGINT AS parametros_fuera_rango,
               count(*) AS n_muestras, count(*) FILTER (potable) AS n_potable
        FROM ({graded_samples}) GROUP BY ALL
    ), measures AS (
        SELECT *, parametros_ok + parametros_fuera_rango AS n,
               CASE WHEN ph_medio < 65e-1 THEN 65e-1 - ph_medio
                    WHEN ph_medio > 95e-1 THEN ph_medio - 95e-1 ELSE 0 END AS d
        FROM totals
    ), points AS (
        SELECT *,
               65 * CASE WHEN dureza_media > 500 THEN 1 - exp(-(dureza_media - 500) / 100)
                         WHEN dureza_media < 150 THEN (150 - dureza_media) / 300
                         ELSE 0 END AS hardness_points,
               CASE WHEN d > 0 THEN 20 * pow(d / max(d) OVER (), 2) ELSE 0 END AS ph_points,
               CASE WHEN n > 0 THEN 15 * parametros_fuera_rango / n * ln(1 + n)
                    ELSE 0 END AS failure_points
        FROM measures
    )
    SELECT *, ciudad AS municipio,
           least(100, hardness_points + ph_points + failure_points) AS no_potabilidad
    FROM points
    """


GRADED_SAMPLES = _grade_samples(DATED_READINGS, "ciudad", "false")
SCORED_TOWNS = _score_towns(GRADED_SAMPLES, "ciudad")

LOAD_LAB_READINGS_SQL = f"""
SELECT line_no, comunidad_autonoma, provincia, ciudad, fecha, laboratorio, clase_de_boletin,
       parametro AS tipo_de_analisis, valor AS valor_cuantificado, unidades
FROM ({CLEANED_LINES}) WHERE parametro IS NOT NULL
"""

CHECK_LIMITS_SQL = f"""
SELECT line_no, valor, {WITHIN_LIMITS} AS passed,
       CASE WHEN passed THEN 0 WHEN valor > maximo THEN valor - maximo
            ELSE valor - minimo END AS excess
FROM ({CLEANED_LINES})
"""

LAB_EXPORT_REJECTS_SQL = f"""
WITH outcomes AS (
    SELECT laboratorio, line_no,
           CASE WHEN parametro IS NULL THEN 'unknown_parameter'
                WHEN ciudad IS NULL THEN 'no_town'
                WHEN fecha IS NULL THEN 'bad_date'
                WHEN line_no < max(line_no) OVER (PARTITION BY ciudad, fecha, parametro)
                    THEN 'superseded'
                WHEN valor IS NULL THEN 'unreadable_value'
                ELSE 'used' END AS outcome
    FROM ({CLEANED_LINES})
)
SELECT laboratorio, outcome, count(*) AS lines, min(line_no) AS first_line
FROM outcomes GROUP BY ALL
"""

_SAMPLE_ENTRIES = f"""
SELECT ciudad, fecha, parametro, valor, minimo, maximo, count(*) OVER sampled AS readings,
       first_value(comunidad_autonoma IGNORE NULLS) OVER sampled AS comunidad_autonoma,
       first_value(provincia IGNORE NULLS) OVER sampled AS provincia
FROM ({DATED_READINGS})
WINDOW sampled AS (PARTITION BY ciudad, fecha ORDER BY line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY line_no = max(line_no) OVER (PARTITION BY ciudad, fecha, parametro)
"""

COLLAPSE_SAMPLES_SQL = f"""
SELECT ciudad, fecha, comunidad_autonoma, provincia,
       map(list(parametro), list(valor)) AS analisis, readings
FROM ({_SAMPLE_ENTRIES}) GROUP BY ALL
"""

SAMPLE_COMPLIANCE_SQL = f"SELECT * EXCLUDE (last_line) FROM ({GRADED_SAMPLES})"

PARAMETER_FAILURE_RATES_SQL = f"""
SELECT comunidad_autonoma, year(fecha)::INT AS anio, parametro, count(*) AS checks,
       count(*) - count(valor) AS unreadable, count(*) FILTER (NOT {WITHIN_LIMITS}) AS failures,
       failures / nullif(count(valor), 0) AS failure_rate,
       count(DISTINCT ciudad) FILTER (NOT {WITHIN_LIMITS}) AS failing_towns
FROM ({_SAMPLE_ENTRIES}) GROUP BY 1, 2, 3
"""

WATER_QUALITY_SCORES_SQL = f"""
WITH labels AS (
    SELECT ciudad,
           any_value(comunidad_autonoma ORDER BY fecha, line_no) AS ccaa,
           any_value(provincia ORDER BY fecha, line_no) AS provincia
    FROM ({DATED_READINGS}) GROUP BY ALL
)
SELECT municipio, ccaa, provincia, ph_medio, dureza_media, parametros_ok, parametros_fuera_rango,
       n_muestras, n_potable, no_potabilidad
FROM ({SCORED_TOWNS}) JOIN labels USING (ciudad)
"""

QUALITY_PENALTIES_SQL = f"""
SELECT municipio, hardness_points, ph_points, failure_points,
       CASE WHEN greatest(hardness_points, ph_points, failure_points) < 1e-9 THEN 'none'
            WHEN hardness_points >= greatest(ph_points, failure_points) THEN 'hardness'
            WHEN ph_points >= failure_points THEN 'ph' ELSE 'failures' END AS main_cause
FROM ({SCORED_TOWNS})
"""

_READINGS_WITH_PROVINCE = f"{DATED_READINGS} AND provincia IS NOT NULL"
_SCORES_BY_PROVINCE = _score_towns(
    _grade_samples(_READINGS_WITH_PROVINCE, "ciudad, provincia", "NULL"),
    "ciudad, provincia",
)

QUALITY_BY_TOWN_AND_PROVINCE_SQL = f"""
SELECT municipio, apart.provincia, apart.n_muestras, apart.n_potable, apart.no_potabilidad,
       merged.no_potabilidad AS standard_score
FROM ({_SCORES_BY_PROVINCE}) apart JOIN ({SCORED_TOWNS}) merged USING (municipio)
"""

RECONCILE_TOWN_NAMES_SQL = f"""
WITH mentions AS (
    SELECT upper({strip_whitespace("municipio")}) AS municipio, town_id, cpro, cmun
    FROM towns WHERE municipio IS NOT NULL
    UNION ALL BY NAME
    SELECT ciudad AS municipio, fecha FROM ({GRADED_SAMPLES})
)
SELECT municipio, count(town_id) AS towns, count(fecha) AS n_muestras,
       CASE WHEN count(fecha) = 0 THEN 'not_sampled' WHEN count(town_id) = 0 THEN 'not_registered'
            WHEN count(town_id) = 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       CASE WHEN count(town_id) = 1 THEN min(cpro) END AS cpro,
       CASE WHEN count(town_id) = 1 THEN min(cmun) END AS cmun
FROM mentions GROUP BY municipio
"""

_QUOTED_PATTERN = r"\x27[^\x27]*\x27|\x22[^\x22]*\x22"
_ENTRY_PATTERN = rf"({_QUOTED_PATTERN})\s*:\s*({_QUOTED_PATTERN}|[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|None|nan)"
_MAP_PATTERN = rf"\s*\{{\s*({_ENTRY_PATTERN}(\s*,\s*{_ENTRY_PATTERN})*)?\s*\}}\s*"
_UNQUOTED_VALUE = rf"regexp_replace(regexp_extract(entry, '{_ENTRY_PATTERN}', 2), '^[\x22\x27](.*).$', '\1')"

_ARCHIVED_LINES = f"""
SELECT *, NOT coalesce(regexp_full_match(analisis_valor, '{_MAP_PATTERN}'), true) AS malformed
FROM sample_archive
"""

_ARCHIVED_ENTRIES = f"""
WITH listed AS (
    SELECT line_no, regexp_extract_all(analisis_valor, '{_ENTRY_PATTERN}') AS entries
    FROM ({_ARCHIVED_LINES}) WHERE NOT malformed
), unnested AS (
    SELECT line_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed
)
SELECT line_no, regexp_extract(entry, '{_ENTRY_PATTERN}', 1)[2:-2] AS parametro,
       {number(_UNQUOTED_VALUE)} AS valor
FROM unnested QUALIFY place = max(place) OVER (PARTITION BY line_no, parametro)
"""


def _as_map(value_expr: str, predicate: str = "parametro IS NOT NULL") -> str:
    return f"map_from_entries(coalesce(list((parametro, {value_expr})) FILTER ({predicate}), []))"


PARSE_ARCHIVED_SAMPLES_SQL = f"""
SELECT line_no, CASE WHEN NOT malformed THEN {_as_map("valor")} END AS analisis,
       CASE WHEN NOT malformed THEN count(parametro) END AS entries, malformed
FROM ({_ARCHIVED_LINES}) LEFT JOIN ({_ARCHIVED_ENTRIES}) USING (line_no)
GROUP BY line_no, malformed
"""

_ARCHIVED_VERDICTS = f"""
SELECT *, {WITHIN_LIMITS} AS passed
FROM ({_ARCHIVED_LINES}) LEFT JOIN ({_ARCHIVED_ENTRIES}) USING (line_no)
     LEFT JOIN parameter_limits USING (parametro)
WHERE NOT malformed
"""

GRADE_ARCHIVED_SAMPLES_SQL = f"""
SELECT line_no, ciudad, fecha, max(valor) FILTER (parametro = 'PH') AS ph,
       max(valor) FILTER (parametro = 'Dureza Total (CaCO3)') AS dureza,
       count(*) FILTER (passed) AS valores_true, count(*) FILTER (NOT passed) AS valores_false,
       coalesce(bool_and(passed), false) AS potable
FROM ({_ARCHIVED_VERDICTS}) GROUP BY ALL
"""

ARCHIVED_SAMPLE_VERDICTS_SQL = f"""
SELECT line_no, {_as_map("passed", "passed IS NOT NULL")} AS veredictos
FROM ({_ARCHIVED_VERDICTS}) GROUP BY line_no
"""

MERGE_SAMPLE_HISTORY_SQL = f"""
WITH history AS (
    SELECT ciudad, fecha, max(line_no) AS line_no FROM ({_ARCHIVED_LINES})
    WHERE NOT malformed AND ciudad IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
), entries AS (
    SELECT ciudad, fecha, parametro, valor, false AS is_change
    FROM history LEFT JOIN ({_ARCHIVED_ENTRIES}) USING (line_no)
    UNION ALL
    SELECT ciudad, fecha, parametro, valor, true FROM ({_SAMPLE_ENTRIES})
), contested AS (
    SELECT *, is_change = max(is_change) OVER (PARTITION BY ciudad, fecha, parametro) AS wins
    FROM entries
)
SELECT ciudad, fecha, {_as_map("valor", "wins AND parametro IS NOT NULL")} AS analisis,
       CASE WHEN min(is_change) THEN 'inserted' WHEN max(is_change) THEN 'updated'
            ELSE 'kept' END AS action
FROM contested GROUP BY ciudad, fecha
"""
