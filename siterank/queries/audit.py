"""Audit and sensitivity analysis queries for the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterank.jobs import ranking as ranking_jobs
from siterank.operators import ordering
from siterank.plans import audit, ranking, scenarios
from siterank.plans.ranking import SECTION
from siterank.plans.readings import load_readings
from siterank.queries.ranking import scored_sections
from siterank.runtime.workspace import checkpoint, scratch_folder
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import (
    CENSUS_SECTIONS,
    QUALITY_INPUTS,
    RANKING_INPUTS,
    TOWN_DROUGHT,
)


def audit_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ranking job, audit its output files and return the summary metrics."""
    ranking_dir = scratch_folder(spark, "ranking")
    ranking_jobs.rank_sites(Inputs(spark, folder), ranking_dir)
    return ranking_jobs.audit_ranking(
        spark, ranking_dir, scratch_folder(spark, "audit")
    )


def indicator_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each indicator's nominal weight with its contribution to the mean score."""
    return audit.indicator_contribution(scored_sections(spark, folder))


def describe_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each indicator and the final score."""
    return audit.describe_indicators(scored_sections(spark, folder))


def rank_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Return each section's drought indicator and its exact percentile rank."""
    sections = _scaled_drought(spark, folder)
    return ordering.rank_transform(
        sections, "sequia_norm", "drought_rank", row_id=SECTION
    )


def drought_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Build 60-bin histograms of the drought indicator before and after the rank transform."""
    return audit.drought_histograms(_scaled_drought(spark, folder))


def _scaled_drought(spark: SparkSession, folder: str) -> DataFrame:
    sections, drought = Inputs(spark, folder).read_all(CENSUS_SECTIONS, TOWN_DROUGHT)
    joined = ranking.join_towns(sections, ranking.merge_town_tables(drought))
    projected = checkpoint(joined.select(SECTION, "codauto", "puntuacion_sequia"))
    return ranking.scale_drought(projected).select(SECTION, "sequia_norm")


def region_representation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's top-50 section count and its regional score gap to the best region."""
    scored = scored_sections(spark, folder)
    return audit.region_representation(scored, ranking.top(scored))


def top_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Count the top 50 sections by town."""
    return audit.top_concentration(ranking.top(scored_sections(spark, folder)))


def score_variance_by_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each indicator's variance: between regions, between towns and within towns."""
    return audit.variance_by_grain(scored_sections(spark, folder))


def indicator_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each indicator's Pearson and Spearman correlation with the final score."""
    return audit.rank_correlation(scored_sections(spark, folder))


def score_map_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate scores and top-50 counts by quarter-degree grid cell."""
    return audit.map_grid(scored_sections(spark, folder))


def quality_evidence_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report measurement coverage by region for the full ranking and the top 50."""
    readings = load_readings(*Inputs(spark, folder).read_all(*QUALITY_INPUTS))
    return audit.measurement_coverage(scored_sections(spark, folder), readings)


def rerank_drought_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank all sections using the rank-transformed and log-scaled drought variants."""
    features = ranking.build_feature_table(
        *Inputs(spark, folder).read_all(*RANKING_INPUTS)
    )
    return scenarios.rank_drought_variants(features)


def rerank_without_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 50 sections with the regional term excluded from the score."""
    return scenarios.top_without_region(scored_sections(spark, folder))


def weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the stability of the top 50 as the weights are varied one at a time."""
    return scenarios.weight_sensitivity(scored_sections(spark, folder))


def weight_break_even(spark: SparkSession, folder: str) -> DataFrame:
    """Find the upper and lower value of each weight at which top-50 membership changes."""
    return scenarios.weight_break_even(scored_sections(spark, folder))
