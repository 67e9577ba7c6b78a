"""Compute reservoir storage risk and link places to nearby reservoirs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.geo import has_coordinates, assign_zone
from siterank.functions.numeric import nan_to_null, round_to_hundredths
from siterank.functions.parsing import parse_decimal_comma, parse_timestamp
from siterank.functions.text import empty_to_null
from siterank.operators.filters import prevent_filter_pushdown
from siterank.operators.joins import skew_aware_join
from siterank.operators.nearest import nearest_join
from siterank.operators.radius import RADIUS_COLUMN, expanding_radius_join, radius_join
from siterank.operators.sphere import DISTANCE_COLUMN
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import checkpoint
from siterank.settings import DroughtModel, ZoneMap
from siterank.sources.schemas import TOWN_CODE

RESERVOIR = "embalse_nombre"
VOLUMES = ("agua_actual", "agua_total")


def load_levels(
    export: DataFrame,
    since: datetime = DroughtModel.levels_since,
    *,
    all_names: bool = False,
) -> DataFrame:
    """Parse the weekly series and keep rows with a valid timestamp at or after ``since``.

    With ``all_names``, the other rows are kept with a null timestamp and volumes. They do not affect
    the means, but ensure that their reservoir has a row in :func:`storage_risk`.
    """
    parsed = export.select(
        "line_no",
        empty_to_null("ambito_nombre").alias("ambito_nombre"),
        empty_to_null(RESERVOIR).alias(RESERVOIR),
        parse_timestamp(F.col("fecha")).alias("fecha"),
        parse_decimal_comma(F.col("agua_total")).alias("agua_total"),
        parse_decimal_comma(F.col("agua_actual")).alias("agua_actual"),
    )
    cutoff = F.lit(since.isoformat()).cast("timestamp_ntz")
    levels = prevent_filter_pushdown(parsed, ["fecha"])
    in_period = F.col("fecha") >= cutoff
    if not all_names:
        return levels.filter(in_period)
    masked_cols = {name: F.when(in_period, F.col(name)) for name in ("fecha", *VOLUMES)}
    return levels.withColumns(masked_cols)


def fill_ratio() -> Column:
    """Return stored volume divided by capacity, or null if either is missing or the capacity is 0."""
    return F.try_divide(*VOLUMES)


def yearly_means(
    levels: DataFrame, group_cols: Sequence[str] = (RESERVOIR,)
) -> DataFrame:
    """Average stored volume and capacity per calendar year, ignoring missing values per column."""
    return (
        levels.dropna(subset=list(group_cols))
        .groupBy(*group_cols, F.year("fecha").alias("anio"))
        .agg(
            F.count("*").alias("readings"),
            *[F.avg(nan_to_null(volume)).alias(volume) for volume in VOLUMES],
        )
    )


def compute_storage_risk(yearly_levels: DataFrame) -> DataFrame:
    """Compute one minus the fill ratio of each reservoir's mean volumes, weighting years equally."""
    return (
        yearly_levels.groupBy(RESERVOIR)
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").alias("years"),
            *[F.avg(volume).alias(volume) for volume in VOLUMES],
        )
        .withColumns(
            {"proporcion_volumen": fill_ratio(), "riesgo_sequia": 1 - fill_ratio()}
        )
    )


def storage_risk(levels: DataFrame) -> DataFrame:
    """Compute each reservoir's risk as its average unfilled share of capacity, negative if overfull.

    Means are computed per year first, so years are weighted equally regardless of their report count.
    """
    return compute_storage_risk(yearly_means(levels)).drop("readings", "years")


def basin_yearly_storage(levels: DataFrame) -> DataFrame:
    """Compute stored volume, capacity and risk per basin and year, with the previous year's risk."""
    previous_year_window = (
        Window.partitionBy("ambito_nombre").orderBy("anio").rangeBetween(-1, -1)
    )
    return (
        yearly_means(levels, ["ambito_nombre", RESERVOIR])
        .filter(F.col("agua_actual").isNotNull() & (F.col("agua_total") > 0))
        .groupBy("ambito_nombre", "anio")
        .agg(
            F.count("*").alias("reservoirs"),
            *[F.sum(volume).alias(volume) for volume in VOLUMES],
        )
        .withColumn("riesgo_sequia", 1 - fill_ratio())
        .withColumn("previous_risk", F.max("riesgo_sequia").over(previous_year_window))
    )


def with_zone(places: DataFrame, zones: ZoneMap) -> DataFrame:
    """Add ``zona``. Links never cross zones, so islands are not matched to mainland reservoirs."""
    return places.withColumn("zona", assign_zone(F.col("lat"), F.col("lon"), zones))


def nearby_reservoirs(
    places: DataFrame,
    positions: DataFrame,
    radius_km: float,
    zones: ZoneMap = ZoneMap(),
    *,
    place_id: str,
) -> DataFrame:
    """Return all place-reservoir pairs in the same zone that are at most ``radius_km`` apart."""
    pairs = radius_join(
        with_zone(places.select(place_id, "lat", "lon"), zones),
        with_zone(positions, zones),
        radius_km,
        point_id=place_id,
        within=["zona"],
    )
    return pairs.select(
        place_id, F.col("nombre").alias("embalse"), "zona", DISTANCE_COLUMN
    )


def _link_sites(
    places: DataFrame, sites: DataFrame, model: DroughtModel, place_id: str
) -> DataFrame:
    """Join places to sites in the same zone by expanding radius, rounding distances to two decimals."""
    links = expanding_radius_join(
        with_zone(places, model.zones),
        with_zone(sites, model.zones),
        model.radii_km,
        point_id=place_id,
        within=["zona"],
    )
    return links.withColumn(
        DISTANCE_COLUMN, round_to_hundredths(F.col(DISTANCE_COLUMN))
    )


def _aggregate_sites(positions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per site (coordinate pair) with its count of ``reservoirs``.

    A geocoder can map any number of names to the same coordinates. Pre-aggregating them avoids join
    fan-out: a place is paired once per site rather than once per reservoir.
    """
    geocoded = positions.filter(has_coordinates())
    return geocoded.groupBy("lat", "lon").agg(
        F.count("*").alias("reservoirs"), *extra_aggs
    )


def linked_reservoirs(
    places: DataFrame,
    positions: DataFrame,
    model: DroughtModel = DroughtModel(),
    *,
    place_id: str,
) -> DataFrame:
    """Return each place with the list of reservoirs within the first radius that has a match."""
    places = places.select(place_id, "lat", "lon")
    sorted_links = F.array_sort(F.collect_list(F.struct(DISTANCE_COLUMN, "nombre")))
    reservoir_list = F.transform(
        sorted_links,
        lambda link: F.struct(
            link["nombre"].alias("embalse"),
            link[DISTANCE_COLUMN].alias(DISTANCE_COLUMN),
        ),
    )
    links_by_place = (
        _link_sites(places, positions, model, place_id)
        .groupBy(place_id, RADIUS_COLUMN)
        .agg(F.count("*").alias("total_embalses"), reservoir_list.alias("embalses"))
    )
    return (
        with_zone(places, model.zones)
        .join(links_by_place, place_id, "left")
        .fillna({"total_embalses": 0})
        .withColumn("embalses", F.coalesce("embalses", F.array()))
        .drop("lat", "lon")
    )


def reservoir_pressure(
    places: DataFrame,
    positions: DataFrame,
    risks: DataFrame,
    model: DroughtModel = DroughtModel(),
    *,
    place_id: str,
) -> DataFrame:
    """Average risk divided by distance over each place's reservoirs, omitting places with no links.

    A link is ``usable`` if its reservoir has a non-null risk and its distance is greater than 0.
    """
    risk = nan_to_null("riesgo_sequia")
    positions_with_risk = positions.join(
        risks, F.col("nombre") == F.col(RESERVOIR), "left"
    )
    sites = _aggregate_sites(
        positions_with_risk, F.count(risk).alias("rated"), F.sum(risk).alias("risk")
    )
    usable_count = F.sum(
        F.when(F.col(DISTANCE_COLUMN) > 0, F.col("rated")).otherwise(0)
    )
    return (
        _link_sites(places.select(place_id, "lat", "lon"), sites, model, place_id)
        .groupBy(place_id)
        .agg(
            F.max(RADIUS_COLUMN).alias(RADIUS_COLUMN),
            F.sum("reservoirs").alias("linked"),
            usable_count.alias("usable"),
            F.try_divide(
                F.sum(F.try_divide("risk", DISTANCE_COLUMN)), usable_count
            ).alias("sequia_embalses"),
        )
    )


def link_coverage(
    towns: DataFrame, positions: DataFrame, model: DroughtModel = DroughtModel()
) -> DataFrame:
    """Count towns and links by zone and by the search radius needed to find a match.

    A town is blocked if its nearest reservoir within the maximum radius is in a different zone.
    """
    towns = with_zone(towns.select("town_id", "lat", "lon"), model.zones)
    sites = checkpoint(
        with_zone(
            _aggregate_sites(positions, F.min("nombre").alias("site")), model.zones
        )
    )

    def summarize_links() -> DataFrame:
        tier = F.coalesce(
            *[F.when(F.max(RADIUS_COLUMN) == km, f"{km:g}") for km in model.radii_km]
        )
        return (
            expanding_radius_join(
                towns, sites, model.radii_km, point_id="town_id", within=["zona"]
            )
            .groupBy("town_id")
            .agg(tier, F.sum("reservoirs"), F.min(DISTANCE_COLUMN))
            .toDF("town_id", "tier", "links", "own_km")
        )

    def find_cross_zone_matches() -> DataFrame:
        all_sites = sites.withColumnRenamed("zona", "site_zone")
        nearest = nearest_join(
            towns,
            all_sites,
            1,
            point_id="town_id",
            facility_id="site",
            max_km=model.radii_km[-1],
        )
        return nearest.filter(F.col("zona") != F.col("site_zone")).select(
            "town_id", DISTANCE_COLUMN
        )

    link_summary, cross_zone_matches = run_concurrently(
        towns.sparkSession, summarize_links, find_cross_zone_matches
    )
    is_blocked = F.col(DISTANCE_COLUMN) < F.coalesce("own_km", F.lit(math.inf))
    fallback_tier = F.when(has_coordinates(), "unmatched").otherwise("no_position")
    return (
        towns.join(link_summary, "town_id", "left")
        .join(cross_zone_matches, "town_id", "left")
        .groupBy("zona", F.coalesce("tier", fallback_tier).alias("tier"))
        .agg(
            F.count("*").alias("towns"),
            F.zeroifnull(F.sum("links")).alias("links"),
            F.count_if(is_blocked).alias("blocked_towns"),
        )
    )


def reservoir_dependence(
    towns: DataFrame,
    sections: DataFrame,
    positions: DataFrame,
    risks: DataFrame,
    model: DroughtModel = DroughtModel(),
) -> DataFrame:
    """Count the towns and sections linked to each geocoded reservoir, and the towns linked only to it."""
    section_counts = sections.groupBy(*TOWN_CODE).agg(F.count("*").alias("sections"))
    towns = towns.join(section_counts, list(TOWN_CODE), "left")
    towns = towns.select("town_id", "lat", "lon", "sections")
    counts_by_site = (
        _link_sites(towns, _aggregate_sites(positions), model, "town_id")
        .withColumn(
            "sole", F.sum("reservoirs").over(Window.partitionBy("town_id")) == 1
        )
        .groupBy(F.col("facility_lat").alias("lat"), F.col("facility_lon").alias("lon"))
        .agg(
            F.count("*").alias("towns"),
            F.count_if("sole").alias("sole_towns"),
            F.sum("sections").alias("sections"),
        )
    )
    count_cols = ["towns", "sole_towns", "sections"]
    return (
        skew_aware_join(
            positions.filter(has_coordinates()),
            counts_by_site,
            ["lat", "lon"],
            row_id="nombre",
        )
        .join(risks, F.col("nombre") == F.col(RESERVOIR), "left")
        .fillna(0, count_cols)
        .select(F.col("nombre").alias("embalse"), *count_cols, "riesgo_sequia")
    )
