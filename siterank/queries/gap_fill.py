"""Queries that impute water quality for towns with no published lab results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterank.jobs import gap_fill as gap_fill_jobs
from siterank.plans import gap_fill
from siterank.runtime.workspace import scratch_folder
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import TOWN_CODE, TOWNS


def geo_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each geolocated town's position, distance to the capital and k-means cluster (k=20)."""
    return gap_fill.geo_features(
        Inputs(spark, folder).read(TOWNS).select("town_id", "lat", "lon")
    )


def fill_quality_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return town scores, imputing missing ones with a random forest on geographic features."""
    imputed = gap_fill_jobs.fill_quality(
        Inputs(spark, folder), scratch_folder(spark, "filled")
    )
    return imputed.drop(*TOWN_CODE)


def gap_fill_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report the random forest's error and R-squared on held-out towns, by fold."""
    return gap_fill_jobs.validate_model(
        Inputs(spark, folder), scratch_folder(spark, "validation")
    )


def neighbour_quality_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quality from the five nearest measured towns, as a baseline for the random forest."""
    return gap_fill.impute_from_neighbours(
        gap_fill_jobs.load_measured_towns(Inputs(spark, folder))
    )


def rank_sites_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sections, imputing missing quality scores and flagging the imputed rows."""
    return gap_fill_jobs.rank_with_predictions(Inputs(spark, folder)).ranking
