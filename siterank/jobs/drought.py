"""Publish town drought scores as an input to the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.jobs.geocoding import extend_cache
from siterank.plans import drought, geocoding, stations
from siterank.plans.reservoirs import RESERVOIR
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import checkpoint
from siterank.settings import PLACE_LOOKUP, RESERVOIR_LOOKUP, DroughtModel, LookupStyle
from siterank.sources import schemas
from siterank.sources.delimited import write_csv
from siterank.sources.inputs import Inputs
from siterank.sources.lookup_cache import LookupCache
from siterank.sources.schemas import (
    DROUGHT_INPUTS,
    LINE_NO,
    TOWN_CODE,
    TOWN_DROUGHT,
    TOWNS,
)


def score_drought(
    inputs: Inputs, output: str, model: DroughtModel = DroughtModel()
) -> DataFrame:
    """Score every town from stations and reservoirs, and write ``town_drought.csv``."""
    input_dfs = inputs.read_all(TOWNS, *DROUGHT_INPUTS)
    return publish_drought(
        drought.drought_scores(*input_dfs, model, place_id="town_id"), output
    )


def geocode_and_score(
    inputs: Inputs,
    output: str,
    station_cache_path: str,
    reservoir_cache_path: str,
    model: DroughtModel = DroughtModel(),
) -> DataFrame:
    """Geocode stations and reservoirs by name, then score towns as in :func:`score_drought`.

    Coordinates come from the two lookup caches, which are updated first, so a rerun needs no new
    lookups. The result also lists each town's stations.
    """
    if str(station_cache_path).rstrip("/") == str(reservoir_cache_path).rstrip("/"):
        raise ValueError(
            "Stations and reservoirs can share a name, so each needs its own cache"
        )
    tables = (
        TOWNS,
        schemas.STATION_RELEASE,
        schemas.RESERVOIR_LEVELS,
        schemas.GAZETTEER,
    )
    towns_df, stations_df, levels_df, gazetteer_df = inputs.read_all(*tables)
    stations.validate_timescales(stations_df, model)

    def geocode_names(
        df: DataFrame, name_col: str, cache_path: str, style: LookupStyle
    ) -> DataFrame:
        names_df = geocoding.distinct_names(df, name_col)
        cache = LookupCache(inputs.spark, cache_path)
        return extend_cache(cache, names_df, gazetteer_df, style).rows.drop("is_new")

    station_coords_df, reservoir_coords_df = run_concurrently(
        inputs.spark,
        lambda: geocode_names(
            stations_df, "estaciones", station_cache_path, PLACE_LOOKUP
        ),
        lambda: geocode_names(
            levels_df, RESERVOIR, reservoir_cache_path, RESERVOIR_LOOKUP
        ),
    )
    geocoded_stations_df = checkpoint(
        stations.locate_stations(stations_df, station_coords_df)
    )
    scored_df = drought.drought_scores(
        towns_df,
        geocoded_stations_df,
        reservoir_coords_df,
        levels_df,
        model,
        place_id="town_id",
    )
    return publish_drought(scored_df, output, "estaciones")


def publish_drought(scored_df: DataFrame, output: str, *extra_cols: str) -> DataFrame:
    """Write ``town_drought.csv`` with one line per town; return its rows with ``also`` added."""
    result_df = checkpoint(
        scored_df.select("town_id", *TOWN_CODE, *extra_cols, *drought.SCORE_COLUMNS)
    )
    csv_df = result_df.drop(*extra_cols).withColumn(LINE_NO, F.col("town_id"))
    write_csv(csv_df, TOWN_DROUGHT.csv_in(output))
    return result_df
