"""Queries for the census section ranking, its inputs, and market selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.functions.numeric import weighted_sum
from siterank.jobs import ranking as ranking_jobs
from siterank.jobs import rebuild, revisions
from siterank.operators.dedupe import get_first_per_key
from siterank.operators.scaling import approx_rank
from siterank.plans import indicators, markets, ranking
from siterank.plans.ranking import SCORE, SECTION
from siterank.queries.delivery import stage_csv_inputs
from siterank.runtime.workspace import scratch_folder
from siterank.settings import RankingModel
from siterank.sources import schemas
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import CENSUS_SECTIONS, RANKING_INPUTS, RESERVOIR_POINTS


def scored_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return every census section with its six indicators and final score, unsorted."""
    return ranking_jobs.score(Inputs(spark, folder))


def rank_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sections from the four indicator files and write the ranking and its top 50."""
    inputs = stage_csv_inputs(spark, folder, *RANKING_INPUTS)
    return ranking_jobs.rank_sites(inputs, scratch_folder(spark, "ranking")).ranking


def top_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 sections with all indicators and write them to a single CSV file."""
    return ranking_jobs.top_sections(
        Inputs(spark, folder), scratch_folder(spark, "top")
    )


def rebuild_town_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the town yield, water quality and drought tables from the raw exports."""
    return rebuild.rebuild_town_tables(*_stage_raw_inputs(spark, folder))


def rank_sites_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the raw exports and return each section's score."""
    ranked_df = rebuild.rank_from_raw(*_stage_raw_inputs(spark, folder)).ranking
    return ranked_df.select(
        SECTION, "sequia_norm", "no_potabilidad_norm", "sequia_imputada", SCORE
    )


def rank_sites_from_raw_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Rank from the raw exports, imputing and flagging water quality for towns without lab data."""
    quality_col = "no_potabilidad_norm"
    ranked_df = rebuild.rank_from_raw_filled(*_stage_raw_inputs(spark, folder)).ranking
    other_terms = weighted_sum(RankingModel().weights_without(quality_col)).alias(
        "other_terms"
    )
    measured_score = F.when(F.col("source") == "measured", F.col(SCORE)).alias(
        "measured_score"
    )
    return ranked_df.select(
        SECTION, "source", quality_col, other_terms, measured_score, SCORE, ranking.RANK
    )


def verify_rebuilt_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Compare published town quality and drought scores with those rebuilt from raw exports."""
    return rebuild.verify_rebuilt_towns(*_stage_raw_inputs(spark, folder))


def _stage_raw_inputs(spark: SparkSession, folder: str) -> tuple[Inputs, str, str]:
    """Stage the raw inputs and return them with an output folder and the lookup cache path."""
    exports = (schemas.LAB_READINGS, schemas.RESERVOIR_LEVELS)
    inputs = stage_csv_inputs(spark, folder, *exports, RESERVOIR_POINTS)
    return inputs, scratch_folder(spark, "results"), inputs.path(RESERVOIR_POINTS)


def upsert_town_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert revised town records and return the change in each section's score and rank."""
    return revisions.apply_revisions(
        Inputs(spark, folder), scratch_folder(spark, "revised")
    )


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each section's indicators, raw values and the source of its drought value."""
    return ranking.build_feature_table(
        *Inputs(spark, folder).read_all(*RANKING_INPUTS)
    ).select(
        SECTION,
        "generacion_norm",
        "puntuacion_sequia",
        "sequia_norm",
        "drought_source",
        "no_potabilidad_norm",
        "poblacion_ideal_norm",
        "renta_hogar_norm",
        "otros_datos_ccaa",
        "ccaa_norm",
    )


def first_town_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first indicator row for each town code, which is the one the ranking uses."""
    return get_first_per_key(
        Inputs(spark, folder).read(schemas.TOWN_INDICATORS), schemas.TOWN_CODE
    )


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the sections in each region with matching town, drought and region rows."""
    return ranking.join_coverage(*Inputs(spark, folder).read_all(*RANKING_INPUTS))


def scale_and_fill_income(spark: SparkSession, folder: str) -> DataFrame:
    """Scale household income to [0, 1] and impute suppressed values with regional medians."""
    return indicators.compute_income_indicator(
        Inputs(spark, folder).read(CENSUS_SECTIONS)
    )


def approx_income_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each section's income percentile to within half a point, without sorting."""
    income_df = (
        Inputs(spark, folder).read(CENSUS_SECTIONS).select(SECTION, "renta_hogar_2024")
    )
    return approx_rank(income_df, "renta_hogar_2024", "income_rank")


def town_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the ranking by town to help choose where to advertise and sign dealers."""
    return markets.summarize_towns(scored_sections(spark, folder))


def top_sections_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 sections in each region."""
    return markets.top_per_region(scored_sections(spark, folder))


def top_sections_one_per_town(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 sections, with at most one per town."""
    return markets.top_one_per_town(scored_sections(spark, folder))


def spread_top_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 sections that are all more than 50 km apart."""
    return markets.top_with_min_distance(scored_sections(spark, folder))


def launch_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Group towns with a top 5% section into connected components, linking those within 25 km."""
    towns_df = Inputs(spark, folder).read(schemas.TOWNS)
    return markets.launch_corridors(scored_sections(spark, folder), towns_df)


def derive_demographic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each section's population and the share aged 25 to 65, raw and scaled."""
    sections_df, register_df = Inputs(spark, folder).read_all(
        CENSUS_SECTIONS, schemas.SECTION_POPULATION
    )
    population_df = indicators.get_latest_population(register_df)
    return indicators.compute_demographic_fit(
        sections_df.select(SECTION).join(population_df, SECTION, "left")
    )


def derive_machine_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate machine yield in litres per day from each town's climate, raw and scaled."""
    towns_df, climate_df = Inputs(spark, folder).read_all(
        schemas.TOWNS, schemas.TOWN_CLIMATE
    )
    latest_df = indicators.get_latest_climate(climate_df)
    return indicators.compute_machine_yield(
        towns_df.select("town_id").join(latest_df, "town_id", "left")
    )


def campaign_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the population aged 25 to 65 of each town with a top 50 section."""
    register_df = Inputs(spark, folder).read(schemas.SECTION_POPULATION)
    residents_df = indicators.residents(indicators.get_latest_population(register_df))
    return markets.campaign_audience(scored_sections(spark, folder), residents_df)
