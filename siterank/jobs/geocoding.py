"""Maintain the geocoding cache so each name is looked up only once, unless explicitly retried."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.functions.geo import has_coordinates
from siterank.operators.joins import checkpoint_with_size
from siterank.plans import geocoding
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates
from siterank.settings import PLACE_LOOKUP, RESERVOIR_LOOKUP, LookupStyle
from siterank.sources.inputs import Inputs
from siterank.sources.lookup_cache import LookupCache
from siterank.sources.schemas import GAZETTEER, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GeocodingResult:
    """The full cache after a run, with added names flagged by ``is_new``, and summary counts."""

    rows: DataFrame
    new: int
    cached: int
    total: int
    unresolved: int


def geocode(
    inputs: Inputs,
    names_table: Table,
    name_col: str,
    cache_path: str,
    reservoirs: bool = False,
) -> GeocodingResult:
    """Geocode the names in ``name_col`` and add them to the cache at ``cache_path``.

    Reservoirs are named in the language of their basin, so when ``reservoirs`` is true, each name
    is looked up with every regional word for "reservoir" as a prefix instead of on its own.
    """
    source_df, gazetteer_df = inputs.read_all(names_table, GAZETTEER)
    return extend_cache(
        LookupCache(inputs.spark, cache_path),
        geocoding.distinct_names(source_df, name_col),
        gazetteer_df,
        RESERVOIR_LOOKUP if reservoirs else PLACE_LOOKUP,
    )


def extend_cache(
    cache: LookupCache, names_df: DataFrame, gazetteer_df: DataFrame, style: LookupStyle
) -> GeocodingResult:
    """Update the cache as in :func:`look_up_missing` and return its full contents and counts."""
    cached_df = cache.read()
    new_df = _resolve_missing(cached_df, names_df, gazetteer_df, style)
    is_new = F.col("is_new")
    result_df, counts = checkpoint_with_aggregates(
        geocoding.extended_cache(
            cached_df, cached_df.limit(0) if new_df is None else new_df
        ),
        new=F.count_if(is_new),
        cached=F.count_if(~is_new),
        total=F.count("*"),
        unresolved=F.count_if(F.col("lat").isNull()),
    )
    if new_df is not None:
        cache.save(new_df)
    log.info(
        "%(total)d names: %(new)d new, %(cached)d cached, %(unresolved)d unresolved",
        counts,
    )
    return GeocodingResult(result_df, **counts)


def look_up_missing(
    cache: LookupCache, names_df: DataFrame, gazetteer_df: DataFrame, style: LookupStyle
) -> None:
    """Geocode the distinct uncached names and cache the results, including failed lookups.

    If there are no new names, the gazetteer is not read and nothing is written.
    """
    new_df = _resolve_missing(cache.read(), names_df, gazetteer_df, style)
    if new_df is not None:
        cache.save(new_df)


def _resolve_missing(
    cached_df: DataFrame,
    names_df: DataFrame,
    gazetteer_df: DataFrame,
    style: LookupStyle,
) -> DataFrame | None:
    cache_misses = checkpoint_with_size(geocoding.uncached_names(names_df, cached_df))
    if not cache_misses.count:
        return None
    return checkpoint(
        geocoding.resolve_names(cache_misses, gazetteer_df, style).select(
            *cached_df.columns
        )
    )


def retry_failed(inputs: Inputs, cache_path: str, reservoirs: bool = True) -> DataFrame:
    """Retry failed lookups against the current gazetteer and save those that now resolve.

    Returns the full cache with ``action`` set to ``kept``, ``repaired`` or ``unresolved``.
    Existing coordinates are never overwritten, even if the gazetteer has changed.
    """
    (gazetteer_df,) = inputs.read_all(GAZETTEER)
    cache = LookupCache(inputs.spark, cache_path)
    cached_df = cache.read()
    failed_df = cached_df.filter(~has_coordinates())
    style = RESERVOIR_LOOKUP if reservoirs else PLACE_LOOKUP
    outcome = (
        F.when(has_coordinates(), "repaired").otherwise("unresolved").alias("action")
    )
    retried_df = geocoding.resolve_names(failed_df, gazetteer_df, style).select(
        *cached_df.columns, outcome
    )
    action = F.col("action")
    result_df, counts = checkpoint_with_aggregates(
        cached_df.filter(has_coordinates())
        .withColumn("action", F.lit("kept"))
        .union(retried_df),
        retried=F.count_if(action != "kept"),
        repaired=F.count_if(action == "repaired"),
    )
    if counts["repaired"]:
        cache.update(result_df.filter(action == "repaired"))
    log.info("Repaired %(repaired)d of %(retried)d failed lookups", counts)
    return result_df
