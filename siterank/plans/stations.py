"""Compute rainfall risk for weather stations and nearby places.

Each station reports the Standardised Precipitation Index (SPI) over several timescales; negative
values indicate dry conditions. A two-year deficit signals structural drought, while a deficit over
a few months is closer to noise, so longer timescales get higher weights.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import sum_columns
from siterank.functions.parsing import parse_decimal_point
from siterank.functions.text import has_token
from siterank.operators.clusters import downsample_by_grid
from siterank.operators.joins import skew_aware_join
from siterank.operators.nearest import RANK_COLUMN, nearest_join
from siterank.operators.scaling import percentile_scale
from siterank.operators.sphere import DISTANCE_COLUMN
from siterank.settings import DroughtModel

STATION_ID = "station_id"
RISK = "riesgo_psi_norm"
# Risk scores within this tolerance are treated as equal.
TOLERANCE = 1e-9


def _timescale_columns(
    stations: DataFrame, model: DroughtModel
) -> list[tuple[int, Column]]:
    """Return a (months, parsed SPI column) pair for each timescale in the release.

    Matches columns named with the model's prefix and the month count, falling back to the month
    count alone. Raises ``ValueError`` if none match, as every place would be rated drought-free.
    """
    for prefix in (model.timescale_prefix, ""):
        pattern = re.compile(re.escape(prefix) + "([0-9]+)", re.IGNORECASE)
        if matches := list(filter(None, map(pattern.fullmatch, stations.columns))):
            return [
                (
                    int(match[1]),
                    parse_decimal_point(F.col(f"`{match[0]}`").cast("string")),
                )
                for match in matches
            ]
    raise ValueError(
        f"No timescale such as {model.timescale_prefix}12 or 12 is among {stations.columns}"
    )


def validate_timescales(
    stations: DataFrame, model: DroughtModel = DroughtModel()
) -> None:
    """Fail fast with ``ValueError`` if the release has no timescale columns."""
    _timescale_columns(stations, model)


def locate_stations(release: DataFrame, positions: DataFrame) -> DataFrame:
    """Join cached coordinates by station name, using each row's line number as the station ID."""
    coordinates = positions.select(F.col("nombre").alias("estaciones"), "lat", "lon")
    stations = release.drop(STATION_ID, "lat", "lon").withColumnRenamed(
        "line_no", STATION_ID
    )
    return skew_aware_join(stations, coordinates, ["estaciones"], row_id=STATION_ID)


def station_timescales(
    stations: DataFrame, model: DroughtModel = DroughtModel()
) -> DataFrame:
    """Unpivot to one row per station and timescale with its SPI and weight, keeping null SPIs."""
    timescales = F.array(
        *[
            F.struct(F.lit(months), spi, F.lit(model.timescale_weights.get(months, 1)))
            for months, spi in _timescale_columns(stations, model)
        ]
    ).cast("array<struct<months:int,spi:double,weight:int>>")
    in_drought = F.coalesce(F.col("spi") <= model.drought_index, F.lit(False))
    return stations.select(STATION_ID, F.inline(timescales)).withColumn(
        "in_drought", in_drought
    )


def with_drought_measures(
    stations: DataFrame, model: DroughtModel = DroughtModel()
) -> DataFrame:
    """Add each station's weighted drought ``deficit``, peak ``intensity`` and ``duration``."""
    severities = [
        (
            F.when(spi <= model.drought_index, F.abs(spi)),
            model.timescale_weights.get(months, 1),
        )
        for months, spi in _timescale_columns(stations, model)
    ]
    zero = F.lit(0.0)
    deficit = sum_columns(
        F.coalesce(severity * weight, zero) for severity, weight in severities
    )
    return stations.withColumns(
        {
            "deficit": deficit.cast("double"),
            "intensity": F.array_max(
                F.array(zero, *[severity for severity, _ in severities])
            ),
            "duration": sum_columns(
                severity.isNotNull().cast("int") for severity, _ in severities
            ),
        }
    )


def station_risk(
    stations: DataFrame, model: DroughtModel = DroughtModel()
) -> DataFrame:
    """Add the drought measures, their weighted sum ``riesgo_total`` and a risk scaled to 0-100."""
    return _with_risk_scores(with_drought_measures(stations, model), model)


def _with_risk_scores(measures: DataFrame, model: DroughtModel) -> DataFrame:
    intensity = F.col("intensity")
    bands = sorted(model.severity_bands, reverse=True) if model.escalate else []
    multiplier = F.coalesce(
        *[F.when(intensity >= threshold, factor) for threshold, factor in bands],
        F.lit(1),
    )
    total_risk = (
        F.col("deficit") * model.deficit_weight
        + multiplier * model.intensity_weight * intensity
        + F.col("duration") * model.duration_weight
    )
    scored = measures.withColumns(
        {"multiplier": multiplier, "riesgo_total": total_risk}
    )
    return percentile_scale(scored, "riesgo_total", RISK, model.scaling_quantile)


def escalated_risk(
    stations: DataFrame, model: DroughtModel = DroughtModel()
) -> DataFrame:
    """Add escalated risk, the unescalated ``plain_norm`` and a ``moved`` flag where they differ."""
    baseline = station_risk(stations, replace(model, escalate=False))
    escalated = _with_risk_scores(
        baseline.withColumnRenamed(RISK, "plain_norm"), replace(model, escalate=True)
    )
    return escalated.withColumn(
        "moved", F.abs(F.col(RISK) - F.col("plain_norm")) > TOLERANCE
    )


def nearest_stations(
    places: DataFrame, stations: DataFrame, k: int, *, place_id: str
) -> DataFrame:
    """Join each geocoded place to its ``k`` nearest stations, regardless of zone or distance."""
    return nearest_join(places, stations, k, point_id=place_id, facility_id=STATION_ID)


def nearly_nearest_station(
    places: DataFrame, stations: DataFrame, tolerance_km: float = 1.0, *, place_id: str
) -> DataFrame:
    """Find the approximate nearest station for each geocoded place.

    The match is at most ``tolerance_km`` farther than the true nearest. Stations are downsampled to
    one per grid cell, so the search table scales with the area covered, not the station count.
    """
    downsampled = downsample_by_grid(
        stations.select(STATION_ID, "lat", "lon"), tolerance_km, place_id=STATION_ID
    )
    pairs = nearest_stations(
        places.select(place_id, "lat", "lon"), downsampled, 1, place_id=place_id
    )
    return pairs.select(place_id, STATION_ID, DISTANCE_COLUMN)


def blend_station_risk(
    places: DataFrame,
    scored_stations: DataFrame,
    model: DroughtModel = DroughtModel(),
    *,
    place_id: str,
    risks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Average the risks of each place's nearest stations, omitting places that have none.

    A station whose name contains the place name is the most representative. If exactly one of two
    stations matches, it gets the higher weight; otherwise all are weighted equally. ``risks`` maps
    station risk columns to output column names. ``estaciones`` lists station names, nearest first.
    """
    risks = risks or {RISK: "riesgo_estaciones"}
    pairs = nearest_stations(
        places.select(place_id, "municipio", "lat", "lon"),
        scored_stations.select(STATION_ID, "estaciones", "lat", "lon", *risks),
        model.stations,
        place_id=place_id,
    ).withColumn("own", has_token("estaciones", "municipio"))

    station_count = F.count("*")
    own_station_count = F.count_if("own")
    weight = F.when(F.col("own"), model.own_station_share).otherwise(
        1 - model.own_station_share
    )

    def average_risk(risk: Column) -> Column:
        return (
            F.when(F.count(risk) < station_count, None)
            .when((station_count == 2) & (own_station_count == 1), F.sum(weight * risk))
            .otherwise(F.avg(risk))
        )

    sorted_stations = F.sort_array(F.collect_list(F.struct(RANK_COLUMN, "estaciones")))
    return pairs.groupBy(place_id).agg(
        station_count.cast("int").alias("stations"),
        own_station_count.cast("int").alias("own_stations"),
        *[average_risk(F.col(risk)).alias(name) for risk, name in risks.items()],
        sorted_stations["estaciones"].alias("estaciones"),
    )
