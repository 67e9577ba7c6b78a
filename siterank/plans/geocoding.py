"""Geocoding of names against a gazetteer table that stores the results of each query.

Matching is exact: it is sensitive to case, accents and whitespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.functions.geo import haversine_km
from siterank.operators.dedupe import get_first_per_key
from siterank.operators.joins import SizedTable, skew_aware_join, checkpoint_with_size
from siterank.settings import PLACE_LOOKUP, LookupStyle

NAME = "nombre"


def distinct_names(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null, non-empty values of a column as ``nombre``."""
    return (
        df.select(F.col(f"`{column}`").alias(NAME)).filter(F.col(NAME) != "").distinct()
    )


def uncached_names(names_df: DataFrame, cache_df: DataFrame) -> DataFrame:
    """Return the names missing from the cache. Previously failed lookups count as cached."""
    return names_df.join(cache_df, NAME, "left_anti")


def _hits(gazetteer_df: DataFrame, style: LookupStyle) -> DataFrame:
    """Parse each hit's query into the name, its prefix ``word`` and that prefix's attempt number.

    Parsing the queries filters out unrelated hits during the scan and avoids building every
    combination of prefix and name.
    """
    query, word = F.col("consulta"), F.col("word")
    prefix_words = F.array(
        *[F.lit(word).cast("string") for word in style.words or [None]]
    )
    prefix = F.coalesce(F.concat(word, F.lit(" ")), F.lit(""))
    name_length = F.length(query) - F.length(prefix) - len(style.suffix)
    return (
        gazetteer_df.filter(query.endswith(style.suffix))
        .select("*", F.posexplode(prefix_words).alias("attempts", "word"))
        .filter(query.startswith(prefix) & (name_length >= 0))
        .select(
            F.substring(query, F.length(prefix) + 1, name_length).alias(NAME),
            word,
            (F.col("attempts") + 1).alias("attempts"),
            "hit_rank",
            "lat",
            "lon",
        )
    )


def resolve_names(
    names: DataFrame | SizedTable, gazetteer_df: DataFrame, style: LookupStyle
) -> DataFrame:
    """Geocode distinct names using the top-ranked hit for the first prefix word that matches.

    Unmatched names get null coordinates. ``attempts`` is the number of billable requests that a
    geocoding service would need for the name.
    """
    names_table = (
        names
        if isinstance(names, SizedTable)
        else checkpoint_with_size(names.select(NAME))
    )
    hits_df = _hits(gazetteer_df, style)
    if names_table.fits_broadcast:
        # Use a broadcast semi-join to drop hits for other names before the shuffle.
        hits_df = hits_df.join(names_table.for_join, NAME, "left_semi")
    best_hits_df = get_first_per_key(hits_df, [NAME], F.struct("attempts", "hit_rank"))
    resolved_df = names_table.rows.join(best_hits_df.drop("hit_rank"), NAME, "left")
    return resolved_df.fillna({"attempts": max(len(style.words), 1)})


def check_town_positions(
    towns_df: DataFrame, gazetteer_df: DataFrame, style: LookupStyle = PLACE_LOOKUP
) -> DataFrame:
    """Geocode each town by name and compute the distance from its coordinates to the best hit."""
    best_hits_df = (
        _hits(gazetteer_df, style)
        .distinct()
        .groupBy(F.col(NAME).alias("municipio"))
        .agg(
            F.count("*").alias("hits"),
            F.min_by("lat", "hit_rank").alias("found_lat"),
            F.min_by("lon", "hit_rank").alias("found_lon"),
        )
    )
    offset_km = haversine_km(*map(F.col, ("found_lat", "found_lon", "lat", "lon")))
    return (
        skew_aware_join(towns_df, best_hits_df, ["municipio"], row_id="town_id")
        .fillna({"hits": 0})
        .select(
            "town_id", "hits", "found_lat", "found_lon", offset_km.alias("offset_km")
        )
    )


def extended_cache(cache_df: DataFrame, resolved_df: DataFrame) -> DataFrame:
    """Union the cache with the newly resolved names, flagging new entries with ``is_new``."""
    new_entries_df = resolved_df.select(*cache_df.columns).withColumn(
        "is_new", F.lit(True)
    )
    return cache_df.withColumn("is_new", F.lit(False)).unionByName(new_entries_df)


def lookup_coverage(
    names_df: DataFrame,
    cache_df: DataFrame,
    gazetteer_df: DataFrame,
    style: LookupStyle,
) -> DataFrame:
    """Return a one-row summary of cache coverage and the requests needed to geocode new names."""
    resolved_df = resolve_names(names_df, gazetteer_df, style)
    cache_status_df = cache_df.select(NAME, F.col("lat").isNull().alias("failed"))
    is_new = F.col("failed").isNull()
    return resolved_df.join(cache_status_df, NAME, "full").agg(
        F.count("attempts").alias("wanted"),
        F.count("failed").alias("cached"),
        F.count_if(is_new).alias("new_names"),
        F.count("*").alias("total"),
        F.count_if(F.coalesce("failed", F.col("lat").isNull())).alias("unresolved"),
        F.zeroifnull(F.sum(F.when(is_new, F.col("attempts")))).alias("requests"),
    )
