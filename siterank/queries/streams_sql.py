"""Batch reference implementations of the streaming queries in DuckDB SQL."""

from __future__ import annotations

from siterank.queries.drought_sql import LOAD_RESERVOIR_LEVELS_SQL, RESERVOIR_RISKS
from siterank.queries.geocoding_sql import NEWLY_RESOLVED
from siterank.queries.quality_sql import (
    GRADED_SAMPLES,
    CLEANED_LINES,
    WITHIN_LIMITS,
    WATER_QUALITY_SCORES_SQL,
    clean_lines,
)

STREAM_LIMIT_ALERTS_SQL = f"""
SELECT line_no, ciudad, fecha, parametro, valor, if(valor > maximo, 'above', 'below') AS side,
       if(valor > maximo, maximo, minimo) AS bound
FROM ({CLEANED_LINES}) WHERE NOT {WITHIN_LIMITS}
"""

STREAM_SAMPLE_COMPLIANCE_SQL = f"SELECT * EXCLUDE (ph, dureza) FROM ({GRADED_SAMPLES})"

STREAM_WATER_QUALITY_SQL = (
    f"SELECT * EXCLUDE (ccaa, provincia) FROM ({WATER_QUALITY_SCORES_SQL})"
)

_DEDUPLICATED_READINGS = """
(SELECT DISTINCT 0 AS line_no, coalesce(COLUMNS(* EXCLUDE (line_no)), '') FROM lab_readings)
"""

STREAM_MONTHLY_FAILURES_SQL = f"""
SELECT comunidad_autonoma, date_trunc('month', fecha)::DATE AS month_start, count(*) AS readings,
       count(*) - count(valor) AS unreadable, count(*) FILTER (NOT {WITHIN_LIMITS}) AS failures
FROM ({clean_lines(_DEDUPLICATED_READINGS)}) WHERE parametro IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
"""

STREAM_STORAGE_RISK_SQL = (
    f"SELECT * EXCLUDE (proporcion_volumen) FROM ({RESERVOIR_RISKS})"
)

STREAM_LATEST_LEVELS_SQL = f"""
SELECT embalse_nombre, line_no, fecha, agua_actual, agua_total,
       agua_actual / nullif(agua_total, 0) AS proporcion_volumen
FROM ({LOAD_RESERVOIR_LEVELS_SQL}) WHERE embalse_nombre IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY embalse_nombre ORDER BY fecha DESC, line_no DESC) = 1
"""

STREAM_GEOCODE_RESERVOIRS_SQL = f"SELECT nombre, lat, lon FROM ({NEWLY_RESOLVED})"
