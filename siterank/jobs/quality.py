"""Water quality jobs for the lab export and the historical sample archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.plans import quality, readings, samples
from siterank.runtime.files import join_path
from siterank.runtime.workspace import checkpoint
from siterank.settings import QualityModel
from siterank.sources.delimited import write_csv
from siterank.sources.inputs import Inputs
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.schemas import QUALITY_INPUTS, SAMPLE_ARCHIVE


def score_quality(
    inputs: Inputs, output: str, model: QualityModel = QualityModel()
) -> DataFrame:
    """Score every town in the lab export and write ``water_quality.csv``, poorest water first."""
    export_df, limits_df = inputs.read_all(*QUALITY_INPUTS)
    scored_df = quality.town_quality(
        readings.load_readings(export_df, limits_df), limits_df, model
    )
    towns_df = scored_df.drop(*quality.PENALTY_CAUSES)
    sorted_df = towns_df.orderBy(F.desc("no_potabilidad"), "municipio")
    write_csv(sorted_df, join_path(output, "water_quality.csv"))
    return towns_df


def screen_export(inputs: Inputs, output: str) -> DataFrame:
    """Validate every row of the lab export and return row counts by laboratory and outcome.

    Dropped or invalid rows are written as is to ``lab_quarantine.parquet``, with their outcome.
    """
    export_df, limits_df = inputs.read_all(*QUALITY_INPUTS)
    classified_df = readings.classify_lines(export_df, limits_df)
    rejected_df = classified_df.filter(F.col("outcome") != readings.USED)
    rejected_df.write.mode("overwrite").parquet(
        join_path(output, "lab_quarantine.parquet")
    )
    # The counts need few columns, so a second scan uses less disk than persisting every row.
    return checkpoint(readings.outcomes_by_laboratory(classified_df))


def screen_archive(inputs: Inputs, output: str) -> DataFrame:
    """Parse the archive. Malformed lines go, unchanged, to ``archive_quarantine.parquet``."""
    (archive_df,) = inputs.read_all(SAMPLE_ARCHIVE)
    parsed_df = samples.parse_archive(archive_df)
    malformed_df = parsed_df.filter("malformed").select(*archive_df.columns)
    malformed_df.write.mode("overwrite").parquet(
        join_path(output, "archive_quarantine.parquet")
    )
    return parsed_df


def sample_history(inputs: Inputs, output: str) -> KeyedTable:
    """Return the ``sample_history`` table, initializing it from the archive if it is missing."""
    history_table = KeyedTable(
        inputs.spark, join_path(output, "sample_history"), readings.SAMPLE_KEY
    )
    if not history_table.exists():
        (archive_df,) = inputs.read_all(SAMPLE_ARCHIVE)
        history_table.replace(
            samples.get_latest_archived_samples(samples.parse_archive(archive_df))
        )
    return history_table


def merge_sample_history(inputs: Inputs, output: str) -> DataFrame:
    """Upsert the lab export's samples into the history table, merging values per parameter.

    Returns the full history with ``action`` set to ``kept``, ``inserted`` or ``updated``. Only
    changed samples are written, and merging the same export again leaves the maps unchanged.
    """
    export_df, limits_df = inputs.read_all(*QUALITY_INPUTS)
    history_table = sample_history(inputs, output)
    existing_df = history_table.read()
    changes_df = samples.collapse_samples(readings.load_readings(export_df, limits_df))
    merged_df = checkpoint(samples.merge_changes(existing_df, changes_df))
    history_table.upsert(merged_df.drop("action"))
    unchanged_df = existing_df.join(merged_df, list(readings.SAMPLE_KEY), "left_anti")
    return merged_df.unionByName(unchanged_df.withColumn("action", F.lit("kept")))
