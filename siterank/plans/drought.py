"""Drought scores per place, based on rainfall stations and the reservoirs that supply it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import nan_to_null
from siterank.operators.radius import RADIUS_COLUMN
from siterank.plans import reservoirs, stations
from siterank.runtime.concurrency import run_concurrently
from siterank.settings import DroughtModel

SCORE_COLUMNS = (
    "riesgo_estaciones",
    "sequia_embalses",
    RADIUS_COLUMN,
    "total_embalses",
    "puntuacion_sequia",
)


def combine_risk(rainfall_risk: Column, storage_risk: Column) -> Column:
    """Multiply rainfall risk by storage risk, or use rainfall risk alone if storage is missing."""
    return rainfall_risk * F.coalesce(nan_to_null(storage_risk), F.lit(1.0))


def drought_scores(
    places_df: DataFrame,
    rain_stations_df: DataFrame,
    positions_df: DataFrame,
    level_export_df: DataFrame,
    model: DroughtModel = DroughtModel(),
    *,
    place_id: str,
    storage_risks: DataFrame | None = None,
) -> DataFrame:
    """Add rainfall risk, storage risk and the unscaled ``puntuacion_sequia``, keeping all places.

    ``places_df`` holds towns or census sections with ``municipio``, ``lat`` and ``lon`` columns.
    ``estaciones`` lists the labels of the stations that contributed to each score. Pass
    precomputed ``storage_risks`` to avoid reading ``level_export_df`` again.
    """

    def compute_rainfall_risk() -> DataFrame:
        station_risk_df = stations.station_risk(rain_stations_df, model)
        return stations.blend_station_risk(
            places_df, station_risk_df, model, place_id=place_id
        )

    score = combine_risk(F.col("riesgo_estaciones"), F.col("sequia_embalses"))
    return (
        _with_risks(
            places_df,
            compute_rainfall_risk,
            positions_df,
            level_export_df,
            model,
            place_id,
            storage_risks,
        )
        .withColumns(
            {"total_embalses": F.zeroifnull("linked"), "puntuacion_sequia": score}
        )
        .withColumn("estaciones", F.coalesce("estaciones", F.array()))
        .select(*places_df.columns, "estaciones", *SCORE_COLUMNS)
    )


def escalation_impact(
    towns_df: DataFrame,
    rain_stations_df: DataFrame,
    positions_df: DataFrame,
    level_export_df: DataFrame,
    model: DroughtModel = DroughtModel(),
) -> DataFrame:
    """Compare town scores with and without intensity escalation, aggregated by region.

    Scores can also decrease, because escalation raises the percentile used to scale risks.
    Both variants share one station search and one reservoir search.
    """

    def compute_rainfall_risk() -> DataFrame:
        station_risk_df = stations.escalated_risk(rain_stations_df, model)
        risk_columns = {"plain_norm": "plain", stations.RISK: "escalated"}
        return stations.blend_station_risk(
            towns_df, station_risk_df, model, place_id="town_id", risks=risk_columns
        )

    baseline_score = combine_risk(F.col("plain"), F.col("sequia_embalses"))
    escalated_score = combine_risk(F.col("escalated"), F.col("sequia_embalses"))
    return (
        _with_risks(
            towns_df,
            compute_rainfall_risk,
            positions_df,
            level_export_df,
            model,
            "town_id",
        )
        .groupBy("codauto")
        .agg(
            F.count(baseline_score).alias("scored_towns"),
            F.count_if(escalated_score - baseline_score > stations.TOLERANCE).alias(
                "raised"
            ),
            F.count_if(baseline_score - escalated_score > stations.TOLERANCE).alias(
                "lowered"
            ),
            F.avg(baseline_score).alias("mean_plain"),
            F.avg(escalated_score).alias("mean_escalated"),
        )
    )


def _with_risks(
    places_df: DataFrame,
    compute_rainfall_risk: Callable[[], DataFrame],
    positions_df: DataFrame,
    level_export_df: DataFrame,
    model: DroughtModel,
    place_id: str,
    storage_risks: DataFrame | None = None,
) -> DataFrame:
    if storage_risks is None:
        storage_risks = reservoirs.storage_risk(
            reservoirs.load_levels(level_export_df, model.levels_since)
        )

    def compute_storage_risk() -> DataFrame:
        return reservoirs.reservoir_pressure(
            places_df, positions_df, storage_risks, model, place_id=place_id
        )

    rainfall_df, storage_df = run_concurrently(
        places_df.sparkSession, compute_rainfall_risk, compute_storage_risk
    )
    return places_df.join(rainfall_df, place_id, "left").join(
        storage_df, place_id, "left"
    )
