"""Drought queries that score locations from reservoir levels and rainfall indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.functions.geo import has_coordinates, unit_vector
from siterank.jobs import drought as drought_jobs
from siterank.operators.sphere import DISTANCE_COLUMN
from siterank.plans import drought, reservoirs, stations
from siterank.plans.ranking import SECTION, as_places
from siterank.plans.stations import RISK, STATION_ID
from siterank.queries.delivery import stage_csv_inputs, with_station_release
from siterank.runtime.workspace import scratch_folder
from siterank.settings import DroughtModel, ZoneMap
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import (
    CENSUS_SECTIONS,
    DROUGHT_INPUTS,
    RAIN_STATIONS,
    RESERVOIR_LEVELS,
    RESERVOIR_POINTS,
    TOWNS,
)


def _load_levels(inputs: Inputs) -> DataFrame:
    return reservoirs.load_levels(inputs.read(RESERVOIR_LEVELS))


def load_reservoir_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Load weekly reservoir levels from 2015 onward from the Latin-1 CSV into a typed table."""
    return _load_levels(stage_csv_inputs(spark, folder, RESERVOIR_LEVELS))


def storage_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reservoir's mean unfilled fraction since 2015, weighting years equally."""
    return reservoirs.storage_risk(_load_levels(Inputs(spark, folder)))


def basin_yearly_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate storage and drought risk by river basin and year."""
    return reservoirs.basin_yearly_storage(_load_levels(Inputs(spark, folder)))


def station_timescales(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the rainfall indices into one typed, weighted row per station and timescale."""
    return stations.station_timescales(Inputs(spark, folder).read(RAIN_STATIONS))


def station_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each station's rainfall indices into a risk normalised to the 95th percentile."""
    return stations.station_risk(Inputs(spark, folder).read(RAIN_STATIONS)).select(
        STATION_ID,
        "estaciones",
        "deficit",
        "intensity",
        "duration",
        "riesgo_total",
        RISK,
    )


def station_risk_escalated(spark: SparkSession, folder: str) -> DataFrame:
    """Compute station risk with intensity escalated by severity band, flagging changed scores."""
    return stations.escalated_risk(Inputs(spark, folder).read(RAIN_STATIONS)).select(
        STATION_ID, "multiplier", "riesgo_total", RISK, "plain_norm", "moved"
    )


def assign_zones(
    spark: SparkSession, folder: str, zones: ZoneMap = ZoneMap()
) -> DataFrame:
    """Assign each census section an island or mainland zone and unit-sphere coordinates."""
    sections = reservoirs.with_zone(
        as_places(Inputs(spark, folder).read(CENSUS_SECTIONS)), zones
    )
    vector = zip("xyz", unit_vector(F.col("lat"), F.col("lon")))
    return sections.select(
        SECTION,
        "zona",
        *[F.when(has_coordinates(), value).alias(axis) for axis, value in vector],
    )


def radius_join(spark: SparkSession, folder: str, km: float = 50.0) -> DataFrame:
    """Join each town to the reservoirs in the same zone within ``km`` kilometres."""
    towns, reservoir_points = Inputs(spark, folder).read_all(TOWNS, RESERVOIR_POINTS)
    return reservoirs.nearby_reservoirs(towns, reservoir_points, km, place_id="town_id")


def expanding_radius_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join towns to nearby reservoirs, expanding the search radius only for unmatched towns."""
    towns, reservoir_points = Inputs(spark, folder).read_all(TOWNS, RESERVOIR_POINTS)
    return reservoirs.linked_reservoirs(towns, reservoir_points, place_id="town_id")


def drought_link_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report join coverage by zone and radius, counting towns with a nearer out-of-zone reservoir."""
    return reservoirs.link_coverage(
        *Inputs(spark, folder).read_all(TOWNS, RESERVOIR_POINTS)
    )


def reservoir_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Count each reservoir's linked towns and sections, and the towns that depend solely on it."""
    tables = Inputs(spark, folder).read_all(TOWNS, CENSUS_SECTIONS, RESERVOIR_POINTS)
    return reservoirs.reservoir_dependence(*tables, storage_risk(spark, folder))


def reservoir_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance-weighted storage risk of each town's linked reservoirs."""
    towns, reservoir_points = Inputs(spark, folder).read_all(TOWNS, RESERVOIR_POINTS)
    risks = storage_risk(spark, folder)
    pressure = reservoirs.reservoir_pressure(
        towns, reservoir_points, risks, place_id="town_id"
    )
    return (
        towns.join(pressure, "town_id", "left")
        .fillna(0, ["linked", "usable"])
        .select("town_id", "linked", "usable", "sequia_embalses")
    )


def nearest_stations(
    spark: SparkSession, folder: str, k: int = DroughtModel.stations
) -> DataFrame:
    """Return each town's ``k`` nearest stations and their drought risk, with no distance limit."""
    towns, rain_stations = Inputs(spark, folder).read_all(TOWNS, RAIN_STATIONS)
    pairs = stations.nearest_stations(
        towns.select("town_id", "lat", "lon"),
        stations.station_risk(rain_stations).select(
            STATION_ID, "estaciones", "lat", "lon", RISK
        ),
        k,
        place_id="town_id",
    )
    return pairs.select(
        "town_id", "puesto", STATION_ID, "estaciones", DISTANCE_COLUMN, RISK
    )


def approx_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Find each section's approximate nearest station, at most 1 km farther than the true nearest."""
    sections, rain_stations = Inputs(spark, folder).read_all(
        CENSUS_SECTIONS, RAIN_STATIONS
    )
    return stations.nearly_nearest_station(
        as_places(sections), rain_stations, place_id=SECTION
    )


def blend_station_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Average the risk of each town's two nearest stations, upweighting one named after the town."""
    towns, rain_stations = Inputs(spark, folder).read_all(TOWNS, RAIN_STATIONS)
    station_risks = stations.station_risk(rain_stations)
    blended = stations.blend_station_risk(towns, station_risks, place_id="town_id")
    town_risks = towns.select("town_id").join(
        blended.drop("estaciones"), "town_id", "left"
    )
    return town_risks.fillna(0, ["stations", "own_stations"])


def drought_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute town drought scores from the Latin-1 reservoir levels, stations and coordinates."""
    inputs = stage_csv_inputs(spark, folder, RESERVOIR_LEVELS)
    return drought_jobs.score_drought(inputs, scratch_folder(spark, "drought"))


def geocode_and_score_drought(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode stations and reservoirs by name, then compute a drought score for each town."""
    inputs = with_station_release(
        stage_csv_inputs(spark, folder, RESERVOIR_LEVELS, RESERVOIR_POINTS)
    )
    cache_paths = scratch_folder(spark, "cache"), inputs.path(RESERVOIR_POINTS)
    scored = drought_jobs.geocode_and_score(
        inputs, scratch_folder(spark, "drought"), *cache_paths
    )
    return scored.drop("radio_km", "total_embalses")


def section_drought_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute drought scores using each census section's coordinates instead of its town's."""
    sections, *tables = Inputs(spark, folder).read_all(CENSUS_SECTIONS, *DROUGHT_INPUTS)
    scored = drought.drought_scores(as_places(sections), *tables, place_id=SECTION)
    return scored.select(SECTION, *drought.SCORE_COLUMNS)


def drought_escalation_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare town drought scores with and without intensity escalation, by region."""
    return drought.escalation_impact(
        *Inputs(spark, folder).read_all(TOWNS, *DROUGHT_INPUTS)
    )
