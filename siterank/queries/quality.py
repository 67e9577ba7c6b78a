"""Tap-water quality queries that aggregate lab readings into town scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.jobs import quality as quality_jobs
from siterank.plans import quality, readings, samples
from siterank.queries.delivery import stage_csv_inputs
from siterank.runtime.workspace import scratch_folder
from siterank.sources import schemas
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import LAB_READINGS, QUALITY_INPUTS


def _load_readings_and_limits(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    raw_readings, limits = Inputs(spark, folder).read_all(*QUALITY_INPUTS)
    return readings.load_readings(raw_readings, limits), limits


def _load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _load_readings_and_limits(spark, folder)[0]


def load_lab_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the Latin-1 lab export as a clean, typed table of readings with a defined limit."""
    return readings.load_readings(
        *stage_csv_inputs(spark, folder, LAB_READINGS).read_all(*QUALITY_INPUTS)
    )


def lab_export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Count export rows by laboratory and validation outcome, quarantining rejected rows."""
    return quality_jobs.screen_export(
        Inputs(spark, folder), scratch_folder(spark, "screened")
    )


def check_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Check each reading against its limits and compute how far it is out of range."""
    return readings.check_limits(*Inputs(spark, folder).read_all(*QUALITY_INPUTS))


def approx_parameter_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate quantiles for each parameter, alongside its limit."""
    return readings.parameter_quantiles(*_load_readings_and_limits(spark, folder))


def approx_monitoring_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of tested towns and samples by parameter and year."""
    return readings.estimate_monitoring_coverage(_load_readings(spark, folder))


def collapse_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate readings into one sample per town and day, with a parameter-to-value map."""
    return samples.collapse_samples(_load_readings(spark, folder))


def sample_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Count each sample's passed and failed checks and flag whether it is potable."""
    lab_readings, limits = _load_readings_and_limits(spark, folder)
    return samples.grade_samples(samples.latest_values(lab_readings), limits)


def parameter_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each parameter's limit violation rate by region and year."""
    return samples.failure_rates(*_load_readings_and_limits(spark, folder))


def water_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each town's tap water from 0 (best) to 100 (worst) using the Latin-1 export."""
    inputs = stage_csv_inputs(spark, folder, LAB_READINGS)
    return quality_jobs.score_quality(inputs, scratch_folder(spark, "quality"))


def quality_penalties(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each town's score into hardness, pH and failure penalties."""
    scored = quality.town_quality(*_load_readings_and_limits(spark, folder), labels={})
    return quality.explain_scores(scored)


def quality_by_town_and_province(spark: SparkSession, folder: str) -> DataFrame:
    """Score by town and province, ignoring unparseable values, and include the standard score."""
    return quality.quality_by_province(*_load_readings_and_limits(spark, folder))


def reconcile_town_names(spark: SparkSession, folder: str) -> DataFrame:
    """Match the export's town names to the register, flagging ambiguous and unmatched names."""
    towns = Inputs(spark, folder).read(schemas.TOWNS)
    return quality.reconcile_names(_load_readings(spark, folder), towns)


def parse_archived_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Parse samples archived as text into typed maps, quarantining malformed rows."""
    parsed = quality_jobs.screen_archive(
        Inputs(spark, folder), scratch_folder(spark, "screened")
    )
    entry_count = F.when(~F.col("malformed"), F.size("analisis")).cast("bigint")
    return parsed.select(
        "line_no", "analisis", entry_count.alias("entries"), "malformed"
    )


def grade_archived_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Grade archived samples against the current limits."""
    return _load_graded_archive(spark, folder).drop("veredictos")


def archived_sample_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each archived sample's per-parameter pass/fail results against the current limits."""
    return _load_graded_archive(spark, folder).select("line_no", "veredictos")


def _load_graded_archive(spark: SparkSession, folder: str) -> DataFrame:
    tables = (schemas.SAMPLE_ARCHIVE, schemas.PARAMETER_LIMITS)
    archive, limits = Inputs(spark, folder).read_all(*tables)
    return samples.grade_archive(samples.parse_archive(archive), limits)


def merge_sample_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the export's samples into the archived history and return the result."""
    output_path = scratch_folder(spark, "history")
    return quality_jobs.merge_sample_history(Inputs(spark, folder), output_path)
