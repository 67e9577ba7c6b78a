"""Default parameter limits for users who do not supply their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterank.functions.numeric import constant_array
from siterank.sources.schemas import PARAMETER_LIMITS

# Spain's drinking-water limits as (parameter, minimum, maximum), both bounds inclusive.
# Parameter names and units match the national lab export.
SPANISH_LIMITS = (
    ("Escherichia coli", None, 0),
    ("Bacterias coliformes", None, 0),
    ("Enterococo", None, 0),
    ("Clostridium perfringens (incluidas las esporas)", None, 0),
    ("Colifagos somáticos", None, 0),
    ("Legionella spp", None, 0),
    ("Recuento de colonias a 22ºC", None, 100),
    ("PH", 6.5, 9.5),
    ("Conductividad", None, 2500),
    ("Turbidez", None, 6),
    ("Color", None, 15),
    ("Olor", None, 3),
    ("Sabor", None, 3),
    ("Dureza Total (CaCO3)", 150, 500),
    ("Indice de Langelier", -0.5, 0.5),
    ("Oxidabilidad", None, 5),
    ("Carbono Orgánico total", None, 2),
    ("Amonio", None, 0.5),
    ("Cloro libre residual", None, 1),
    ("Cloro combinado residual", None, 2),
    ("Aluminio", None, 200),
    ("Hierro", None, 200),
    ("Manganeso", None, 50),
    ("Cloruro", None, 250),
    ("Sulfato", None, 250),
    ("Sodio", None, 200),
    ("Potasio", None, 12),
    ("Calcio", None, 100),
    ("Magnesio", None, 50),
    ("Cobre", None, 2000),
    ("Cromo total", None, 50),
    ("Níquel", None, 20),
    ("Selenio", None, 10),
    ("Boro", None, 1),
    ("Fluoruro", None, 1.5),
    ("Arsénico", None, 10),
    ("Plomo", None, 10),
    ("Cadmio", None, 5),
    ("Mercurio", None, 1),
    ("Antimonio", None, 5),
    ("Cianuro total", None, 50),
    ("Nitrato", None, 50),
    ("Nitritos", None, 0.5),
    ("Bromato", None, 10),
    ("Suma 4 Trihalometanos (THM)", None, 100),
    ("Suma 2 Tricloroeteno + Tetracloroeteno", None, 10),
    ("Suma 4 Hidrocarburos Policíclicos Aromáticos (HPA)", None, 0.1),
    ("Benzo(a)pireno (CAS 50-32-8)", None, 0.01),
    ("Benceno (CAS 71-43-2)", None, 1),
    ("1,2-Dicloroetano (CAS 107-06-2)", None, 3),
    ("Cloruro de Vinilo (CAS 75-01-4)", None, 0.5),
    ("Suma total Plaguicidas", None, 0.5),
    ("Radon", None, 100),
    ("Tritio", None, 100),
    ("Actividad a total", None, 0.1),
    ("Actividad b resto", None, 1),
    ("Dosis Indicativa (Suma radionucleidos) DI", None, 0.1),
)


def spanish_limits(spark: SparkSession) -> DataFrame:
    """Return ``SPANISH_LIMITS`` as a DataFrame with the ``parameter_limits`` schema."""
    rules = [dict(zip(PARAMETER_LIMITS.columns, rule)) for rule in SPANISH_LIMITS]
    return spark.tvf.inline(constant_array(rules, f"struct<{PARAMETER_LIMITS.ddl}>"))
