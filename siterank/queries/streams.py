"""Queries that replay an export through a streaming job in micro-batches and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siterank.plans.geocoding import uncached_names
from siterank.queries.delivery import seed_lookup_cache, stream_export
from siterank.runtime.session import get_shuffle_partitions
from siterank.runtime.workspace import scratch_folder
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import (
    GAZETTEER,
    LAB_READINGS,
    PARAMETER_LIMITS,
    RESERVOIR_LEVELS,
    Table,
)
from siterank.streaming import lab, levels
from siterank.streaming.base import StreamJob


def _replay_export(job: StreamJob, folder: str, table: Table) -> DataFrame:
    # Every state partition is checkpointed after each micro-batch, so use at most one per core.
    num_partitions = min(
        get_shuffle_partitions(job.spark), job.spark.sparkContext.defaultParallelism
    )
    return job.catch_up(stream_export(job.spark, folder, table), num_partitions)


def _replay_lab_export(
    kind: type[lab.LabStream], spark: SparkSession, folder: str
) -> DataFrame:
    limits_df = Inputs(spark, folder).read(PARAMETER_LIMITS)
    return _replay_export(
        kind(limits_df, scratch_folder(spark, "stream")), folder, LAB_READINGS
    )


def _replay_reservoir_levels(
    kind: type[levels.LevelStream], spark: SparkSession, folder: str
) -> DataFrame:
    return _replay_export(
        kind(spark, scratch_folder(spark, "stream")), folder, RESERVOIR_LEVELS
    )


def stream_limit_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for every reading outside its limits."""
    return _replay_lab_export(lab.LimitAlerts, spark, folder)


def stream_sample_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the graded samples after applying all late-arriving data and corrections."""
    return _replay_lab_export(lab.SampleCompliance, spark, folder)


def stream_water_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each town's water quality score incrementally, without rereading old exports."""
    return _replay_lab_export(lab.WaterQuality, spark, folder)


def stream_monthly_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Count deduplicated readings and limit failures by region and month."""
    return _replay_lab_export(lab.MonthlyFailures, spark, folder)


def stream_storage_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reservoir's storage risk incrementally from the weekly bulletins."""
    return _replay_reservoir_levels(levels.StorageRisk, spark, folder)


def stream_latest_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reservoir's latest level by event time, regardless of arrival order."""
    return _replay_reservoir_levels(levels.LatestLevels, spark, folder)


def stream_geocode_reservoirs(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode reservoirs as they first appear and return those added to the lookup cache."""
    gazetteer_df = Inputs(spark, folder).read(GAZETTEER)
    cache_path = seed_lookup_cache(spark, folder)
    job = levels.ReservoirGeocoder(
        gazetteer_df, scratch_folder(spark, "stream"), cache_path
    )
    initial_cache_df = job.result()
    return uncached_names(
        _replay_export(job, folder, RESERVOIR_LEVELS), initial_cache_df
    )
