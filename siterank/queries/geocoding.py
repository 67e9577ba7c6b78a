"""Geocoding queries for town, station and reservoir names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterank.jobs import geocoding as geocoding_jobs
from siterank.plans import geocoding
from siterank.plans.reservoirs import RESERVOIR
from siterank.queries.delivery import seed_lookup_cache
from siterank.runtime.workspace import scratch_folder
from siterank.settings import RESERVOIR_LOOKUP
from siterank.sources.inputs import Inputs
from siterank.sources.lookup_cache import LookupCache
from siterank.sources.schemas import (
    GAZETTEER,
    RAIN_STATIONS,
    RESERVOIR_LEVELS,
    RESERVOIR_POINTS,
    TOWNS,
)


def resolve_town_names(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode each town by name and measure the top match's offset from its registered position."""
    return geocoding.check_town_positions(
        *Inputs(spark, folder).read_all(TOWNS, GAZETTEER)
    )


def resolve_with_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode all reservoirs without the cache, reporting the matched prefix and attempt count."""
    levels, gazetteer = Inputs(spark, folder).read_all(RESERVOIR_LEVELS, GAZETTEER)
    names = geocoding.distinct_names(levels, RESERVOIR)
    return geocoding.resolve_names(names, gazetteer, RESERVOIR_LOOKUP)


def uncached_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reservoir names missing from the lookup cache."""
    levels, cache = Inputs(spark, folder).read_all(RESERVOIR_LEVELS, RESERVOIR_POINTS)
    return geocoding.uncached_names(geocoding.distinct_names(levels, RESERVOIR), cache)


def lookup_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the coverage and billable lookup count of a reservoir geocoding run."""
    tables = (RESERVOIR_LEVELS, RESERVOIR_POINTS, GAZETTEER)
    levels, cache, gazetteer = Inputs(spark, folder).read_all(*tables)
    names = geocoding.distinct_names(levels, RESERVOIR)
    return geocoding.lookup_coverage(names, cache, gazetteer, RESERVOIR_LOOKUP)


def geocode_reservoirs(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode uncached reservoir names and return the updated lookup cache."""
    inputs = Inputs(spark, folder)
    cache_path = seed_lookup_cache(spark, folder)
    return geocoding_jobs.geocode(
        inputs, RESERVOIR_LEVELS, RESERVOIR, cache_path, reservoirs=True
    ).rows


def geocode_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode weather stations into an empty lookup cache and read it back from storage."""
    cache_path = scratch_folder(spark, "cache")
    geocoding_jobs.geocode(
        Inputs(spark, folder), RAIN_STATIONS, "estaciones", cache_path
    )
    return LookupCache(spark, cache_path).read()


def retry_failed_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Retry failed lookups against the current gazetteer and return the updated cache."""
    return geocoding_jobs.retry_failed(
        Inputs(spark, folder), seed_lookup_cache(spark, folder)
    )
