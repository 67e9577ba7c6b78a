"""Stage Parquet tables in the source format a job expects: CSV files or a file stream."""

from __future__ import annotations

import math
import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import scratch_folder
from siterank.settings import DroughtModel
from siterank.sources.delimited import write_csv, write_export
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import (
    RAIN_STATIONS,
    RESERVOIR_POINTS,
    STATION_RELEASE,
    Table,
)

_NUM_BATCHES = 3
_MAX_LINES_PER_FILE = 1_000_000


def stage_csv_inputs(spark: SparkSession, folder: str, *tables: Table) -> Inputs:
    """Copy ``tables`` row for row to CSV and return the folder's inputs with the staged paths.

    Tables already in CSV are not copied, except for the lookup cache, because jobs modify it.
    Raw exports are the largest files in a run, so they are gzip-compressed.
    """
    inputs = Inputs(spark, folder, multiline=True)
    staging_dir = scratch_folder(spark, "sources")
    tables = [
        t for t in tables if t is RESERVOIR_POINTS or inputs.path(t) != t.csv_in(folder)
    ]

    def stage_table(table: Table) -> None:
        df = inputs.read(table)
        path = table.csv_in(staging_dir)
        if table.raw_export:
            write_export(
                df,
                path,
                table,
                compression="gzip",
                maxRecordsPerFile=_lines_per_file(df),
            )
        else:
            write_csv(df, path)

    run_concurrently(spark, *[partial(stage_table, table) for table in tables])
    return inputs.with_paths(
        **{table.name: table.csv_in(staging_dir) for table in tables}
    )


def with_station_release(inputs: Inputs) -> Inputs:
    """Add a station CSV to the inputs in its published format: name and a column per timescale."""
    stations = inputs.read(RAIN_STATIONS)
    prefix = DroughtModel.timescale_prefix
    timescales = [
        name for name in stations.columns if re.fullmatch(f"{prefix}[0-9]+", name)
    ]
    release = stations.orderBy("station_id").select("estaciones", *timescales)
    path = STATION_RELEASE.csv_in(scratch_folder(inputs.spark, "sources"))
    write_csv(
        release.toDF("Estaciones", *[name.removeprefix(prefix) for name in timescales]),
        path,
    )
    return inputs.with_paths(**{STATION_RELEASE.name: path})


def seed_lookup_cache(spark: SparkSession, folder: str) -> str:
    """Create a lookup cache seeded with the stored reservoir coordinates and return its path."""
    return stage_csv_inputs(spark, folder, RESERVOIR_POINTS).path(RESERVOIR_POINTS)


def stream_export(spark: SparkSession, folder: str, export: Table) -> DataFrame:
    """Read a full raw export as a file stream, splitting it first if it has too few files."""
    source = Inputs(spark, folder)
    df = source.read(export)
    if len(df.inputFiles()) < _NUM_BATCHES:
        source = Inputs(spark, scratch_folder(spark, "arrivals"))
        writer = df.write.option("maxRecordsPerFile", _lines_per_file(df, _NUM_BATCHES))
        writer.parquet(export.parquet_in(source.folder), compression="zstd")
        df = source.read(export)
    return source.stream(export, math.ceil(len(df.inputFiles()) / _NUM_BATCHES))


def _lines_per_file(df: DataFrame, num_batches: int = 1) -> int:
    """Return a per-file row limit that gives every core a file to read in each batch."""
    num_files = num_batches * df.sparkSession.sparkContext.defaultParallelism
    return min(math.ceil(df.count() / num_files), _MAX_LINES_PER_FILE)
