"""Schema definitions for all input and published tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from siterank.runtime.files import join_path
from siterank.settings import INDICATORS

LINE_NO = "line_no"
TOWN_CODE = ("cpro", "cmun")


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    Attributes:
        raw_export: Whether files are semicolon-delimited Latin-1 with columns matched by position.
            Other tables are comma-delimited UTF-8 with columns matched by header.
        open_ended: Whether releases may add undeclared columns, which are kept as strings.
        rule_set: Whether this is a small lookup table joined to the largest table. Its size is
            measured on read, so that those joins broadcast it without relying on an estimate.
    """

    name: str
    columns: Mapping[str, str]
    raw_export: bool = False
    open_ended: bool = False
    rule_set: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return to_ddl(self.columns)

    @property
    def fields(self) -> list[str]:
        """The data column names, excluding the line number."""
        return [name for name in self.columns if name != LINE_NO]

    def csv_in(self, base_dir: str) -> str:
        """Return the table's CSV path under ``base_dir``."""
        return join_path(base_dir, f"{self.name}.csv")

    def parquet_in(self, base_dir: str) -> str:
        """Return the table's Parquet path under ``base_dir``."""
        return join_path(base_dir, f"{self.name}.parquet")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {dtype}" for name, dtype in columns.items()
    )


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


_LINE_NO_COLUMN = {LINE_NO: "bigint"}
_COORDINATE_COLUMNS = _columns_of_type("double", "lat", "lon")

LAB_READINGS = Table(
    "lab_readings",
    _LINE_NO_COLUMN
    | _columns_of_type(
        "string",
        "comunidad_autonoma",
        "provincia",
        "ciudad",
        "red_cod",
        "red_distribucion",
        "organismo_gestor",
        "fecha",
        "boletin_cod",
        "laboratorio",
        "clase_de_boletin",
        "tipo_de_analisis",
        "valor_cuantificado",
        "unidades",
    ),
    raw_export=True,
)
PARAMETER_LIMITS = Table(
    "parameter_limits",
    {"parametro": "string"} | _columns_of_type("double", "minimo", "maximo"),
    rule_set=True,
)
SAMPLE_ARCHIVE = Table(
    "sample_archive",
    _LINE_NO_COLUMN
    | {"ciudad": "string", "fecha": "date"}
    | _columns_of_type("string", "comunidad_autonoma", "provincia", "analisis_valor"),
)
RESERVOIR_LEVELS = Table(
    "reservoir_levels",
    _LINE_NO_COLUMN
    | _columns_of_type(
        "string",
        "ambito_nombre",
        "embalse_nombre",
        "fecha",
        "agua_total",
        "agua_actual",
        "electrico",
    ),
    raw_export=True,
)
RAIN_STATIONS = Table(
    "rain_stations",
    {"station_id": "bigint", "estaciones": "string"} | _COORDINATE_COLUMNS,
    open_ended=True,
)
STATION_RELEASE = Table(
    "station_release", _LINE_NO_COLUMN | {"estaciones": "string"}, open_ended=True
)
RESERVOIR_POINTS = Table("reservoir_points", {"nombre": "string"} | _COORDINATE_COLUMNS)
GAZETTEER = Table(
    "gazetteer", {"consulta": "string", "hit_rank": "int"} | _COORDINATE_COLUMNS
)
TOWNS = Table(
    "towns",
    _columns_of_type("bigint", "town_id", *TOWN_CODE, "codauto")
    | _columns_of_type("string", "municipio", "provincia")
    | _COORDINATE_COLUMNS,
)
CENSUS_SECTIONS = Table(
    "census_sections",
    {"seccion_censal": "string"}
    | _columns_of_type("bigint", "codauto", *TOWN_CODE)
    | {"municipio": "string"}
    | _columns_of_type("double", "longitud", "latitud")
    | _columns_of_type(
        "double", "poblacion_ideal_norm", "renta_hogar_2024", "renta_hogar_norm"
    ),
)
TOWN_INDICATORS = Table(
    "town_indicators",
    _LINE_NO_COLUMN
    | _columns_of_type("bigint", *TOWN_CODE)
    | _columns_of_type("double", "generacion_norm", "no_potabilidad"),
)
FILLED_INDICATORS = Table(
    "town_indicators_filled", TOWN_INDICATORS.columns | {"source": "string"}
)
TOWN_DROUGHT = Table(
    "town_drought",
    _LINE_NO_COLUMN
    | _columns_of_type("bigint", *TOWN_CODE)
    | {"puntuacion_sequia": "double"},
)
REGION_INDICATORS = Table(
    "region_indicators",
    {"codauto": "bigint", "ccaa": "string"}
    | _columns_of_type("double", "consumo_embotellada_norm", "poblacion_norm")
    | _columns_of_type("double", "agua_no_potable_norm", "estres_hidrico"),
)
SECTION_POPULATION = Table(
    "section_population",
    _LINE_NO_COLUMN
    | _columns_of_type("string", "seccion_censal", "sexo")
    | _columns_of_type("int", "edad_desde", "edad_hasta")
    | {"personas": "bigint"},
)
TOWN_CLIMATE = Table(
    "town_climate",
    _LINE_NO_COLUMN
    | {"town_id": "bigint", "mes": "date", "dias": "int"}
    | _columns_of_type("double", "temperatura", "humedad"),
)

PUBLISHED_RANKING = Table(
    "ranking",
    _columns_of_type("string", "seccion_censal", "municipio", "ccaa")
    | _columns_of_type("bigint", *TOWN_CODE, "codauto")
    | _columns_of_type("double", "longitud", "latitud", *INDICATORS)
    | {"sequia_imputada": "boolean", "puntuacion_final": "double"},
)
PUBLISHED_TOP = Table("top", PUBLISHED_RANKING.columns)

RANKING_INPUTS = (CENSUS_SECTIONS, TOWN_INDICATORS, TOWN_DROUGHT, REGION_INDICATORS)
QUALITY_INPUTS = (LAB_READINGS, PARAMETER_LIMITS)
DROUGHT_INPUTS = (RAIN_STATIONS, RESERVOIR_POINTS, RESERVOIR_LEVELS)
ALL_INPUTS = (
    *RANKING_INPUTS,
    *QUALITY_INPUTS,
    *DROUGHT_INPUTS,
    SAMPLE_ARCHIVE,
    GAZETTEER,
    TOWNS,
    STATION_RELEASE,
    SECTION_POPULATION,
    TOWN_CLIMATE,
)
