"""Ranking indicators derived from raw data: income, demographic fit and machine yield."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import clip, nan_to_null
from siterank.operators.dedupe import get_last_per_key
from siterank.operators.scaling import ORIGINS, minmax_scale, scale_and_fill
from siterank.plans.ranking import SECTION
from siterank.runtime.workspace import checkpoint
from siterank.settings import Audience, Machine

MAX_AGE = 99


def compute_income_indicator(
    sections_df: DataFrame, column: str = "renta_hogar_2024"
) -> DataFrame:
    """Scale household income to [0, 1], imputing suppressed values with regional medians."""
    filled_df = scale_and_fill(
        sections_df, column, "income_norm", group="codauto", row_id=SECTION
    )
    is_imputed = F.col("origin") != ORIGINS[0]
    scaled_income = F.when(~is_imputed, F.col("income_norm"))
    return filled_df.select(
        SECTION,
        scaled_income.alias("scaled"),
        "income_norm",
        is_imputed.alias("imputed"),
    )


def get_latest_population(register_df: DataFrame) -> DataFrame:
    """Return the latest valid population register record for each section, sex and age band.

    A record is invalid if its count is suppressed, its lower age bound is missing or its bounds are
    reversed. Invalid records never override earlier ones. Section codes are not normalised.
    Open-ended age bands end at ``MAX_AGE``, or at their lower bound if that is higher.
    """
    age_from = F.col("edad_desde")
    age_to = F.coalesce("edad_hasta", F.greatest(age_from, F.lit(MAX_AGE)))
    valid_df = register_df.filter(
        (F.col("personas") >= 0) & age_from.between(0, age_to)
    )
    latest_df = get_last_per_key(
        valid_df, [SECTION, "sexo", "edad_desde", "edad_hasta"]
    )
    return latest_df.withColumn("edad_hasta", age_to).drop("line_no")


def residents(population_df: DataFrame, audience: Audience = Audience()) -> DataFrame:
    """Count each section's total ``residents`` and those in the audience (``target_residents``).

    ``population_df`` has one ``personas`` count per ``seccion_censal``, ``sexo`` and age band
    (``edad_desde`` to ``edad_hasta`` inclusive). Bands that partially overlap the audience's age
    range are prorated, and people of unknown age are excluded from the audience.
    """
    age_from = F.col("edad_desde").cast("bigint")
    age_to = F.col("edad_hasta").cast("bigint")
    target_from, target_to = audience.ages
    overlap_years = clip(age_to + 1, target_from, target_to + 1) - clip(
        age_from, target_from, target_to + 1
    )
    sex_weight_exprs = [
        F.when(F.col("sexo") == sex, weight)
        for sex, weight in audience.sex_weights.items()
    ]
    weight = F.try_divide(overlap_years, age_to - age_from + 1) * F.coalesce(
        *sex_weight_exprs, F.lit(1.0)
    )
    return population_df.groupBy(SECTION).agg(
        F.zeroifnull(F.sum("personas")).alias("residents"),
        F.zeroifnull(F.sum(F.col("personas") * weight)).alias("target_residents"),
    )


def compute_demographic_fit(
    population_df: DataFrame, audience: Audience = Audience()
) -> DataFrame:
    """Compute the audience's share of each section's residents, both raw and scaled to [0, 1]."""
    audience_share = F.try_divide("target_residents", "residents")
    shares_df = residents(population_df, audience).withColumn(
        "poblacion_ideal", audience_share
    )
    return minmax_scale(
        checkpoint(shares_df), "poblacion_ideal", "poblacion_ideal_norm"
    )


def get_latest_climate(climate_df: DataFrame) -> DataFrame:
    """Return the latest valid climate record for each town and month.

    A valid record covers at least one day and has a plausible temperature and humidity. Humidity
    slightly above 100 percent is accepted because sensors overshoot in fog.
    """
    is_plausible = F.col("temperatura").between(-90, 60) & F.col("humedad").between(
        0, 110
    )
    valid_df = climate_df.filter(
        is_plausible & (F.col("dias") > 0) & F.isnotnull("mes")
    )
    return get_last_per_key(valid_df, ["town_id", "mes"]).drop("line_no")


def compute_machine_yield(
    climate_df: DataFrame, machine: Machine = Machine()
) -> DataFrame:
    """Compute the machine's water yield per town, in litres per day and scaled to [0, 1].

    ``climate_df`` has one row per ``town_id`` and period, with its length in ``dias``, its mean
    ``temperatura`` in Celsius and its relative ``humedad`` in percent. Yield is proportional to the
    vapour density above saturation at the coil temperature, relative to rated conditions, and is
    capped at the rated output.
    """
    coil_density = _vapour_density(F.lit(machine.coil_celsius), F.lit(100.0))
    rated_density = _vapour_density(
        F.lit(machine.rated_celsius), F.lit(machine.rated_humidity_pct)
    )
    ambient_density = _vapour_density(
        nan_to_null("temperatura"), clip(nan_to_null("humedad"), 0.0, 100.0)
    )
    litres = (
        clip(
            (ambient_density - coil_density) / (rated_density - coil_density), 0.0, 1.0
        )
        * machine.rated_litres
    )
    valid_days = F.when(F.col("litres").isNotNull(), F.col("dias"))
    daily_yield_df = (
        climate_df.withColumn("litres", litres)
        .groupBy("town_id")
        .agg(
            F.try_divide(F.sum(F.col("litres") * valid_days), F.sum(valid_days)).alias(
                "litros_dia"
            )
        )
    )
    return minmax_scale(checkpoint(daily_yield_df), "litros_dia", "generacion_norm")


def _vapour_density(celsius: Column, humidity_pct: Column) -> Column:
    """Compute water vapour density in g/m^3 using the Magnus formula and the ideal gas law."""
    saturation_hpa = 6.112 * F.exp(F.try_divide(17.62 * celsius, celsius + 243.12))
    return F.try_divide(2.167 * humidity_pct * saturation_hpa, celsius + 273.15)
