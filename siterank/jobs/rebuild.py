"""End-to-end pipeline: rebuild the town tables from raw exports and publish the ranking."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.jobs.drought import publish_drought
from siterank.jobs.geocoding import extend_cache
from siterank.jobs.quality import score_quality
from siterank.jobs.ranking import PublishedRanking, publish_ranking, rank_sites, score
from siterank.plans import (
    drought,
    gap_fill,
    geocoding,
    quality,
    ranking,
    releases,
    reservoirs,
)
from siterank.plans.reservoirs import RESERVOIR
from siterank.runtime import files
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates
from siterank.settings import (
    RESERVOIR_LOOKUP,
    TOP_N,
    DroughtModel,
    GapFillModel,
    QualityModel,
    RankingModel,
)
from siterank.sources import schemas
from siterank.sources.delimited import write_csv
from siterank.sources.inputs import Inputs
from siterank.sources.lookup_cache import LookupCache
from siterank.sources.schemas import (
    FILLED_INDICATORS,
    TOWN_CODE,
    TOWN_DROUGHT,
    TOWN_INDICATORS,
)

log = logging.getLogger(__name__)

_DROUGHT_SOURCES = (schemas.RAIN_STATIONS, schemas.RESERVOIR_LEVELS, schemas.GAZETTEER)
RAW_INPUTS = (
    schemas.TOWNS,
    TOWN_INDICATORS,
    *schemas.QUALITY_INPUTS,
    *_DROUGHT_SOURCES,
)


@dataclass(frozen=True)
class PublishedWithPredictions:
    """A ranking with each section's water quality ``source``, plus prediction counts."""

    ranking: DataFrame
    predicted_towns: int
    predicted_in_top: int


def rebuild_town_tables(
    inputs: Inputs,
    output: str,
    cache: str,
    quality_model: QualityModel = QualityModel(),
    drought_model: DroughtModel = DroughtModel(),
    *,
    checked: bool = False,
) -> DataFrame:
    """Recompute each town's water quality and drought scores, and return them with its yield.

    Writes ``water_quality.csv`` and the ranking's ``town_indicators.csv`` and ``town_drought.csv``.
    Machine yield is copied from the existing ``town_indicators``. New reservoir names are saved
    to ``cache`` before use, so reruns do not repeat lookups. Pass ``checked=True`` if the raw
    inputs have already been validated, to avoid opening them again.
    """
    if not checked:
        inputs.check(*RAW_INPUTS)
    _check_no_input_overwrite(inputs, TOWN_INDICATORS, output)
    towns = inputs.read(schemas.TOWNS)
    indicators, drought_df = run_concurrently(
        inputs.spark,
        lambda: _rebuild_indicators(towns, inputs, output, quality_model),
        lambda: _rebuild_drought(towns, inputs, output, cache, drought_model),
    )
    drought_scores = drought_df.select("town_id", "puntuacion_sequia")
    return indicators.join(drought_scores, "town_id").drop("town_id")


def _rebuild_indicators(
    towns: DataFrame, inputs: Inputs, output: str, model: QualityModel
) -> DataFrame:
    quality_scores = score_quality(inputs, output, model).select(
        "municipio", "no_potabilidad"
    )
    yields = ranking.merge_town_tables(
        inputs.read(TOWN_INDICATORS).drop("no_potabilidad")
    )
    df = checkpoint(
        quality.join_by_name(towns, quality_scores, row_id="town_id")
        .join(yields, list(TOWN_CODE), "left")
        .select("town_id", *TOWN_INDICATORS.fields)
    )
    write_csv(
        df.withColumn(schemas.LINE_NO, F.col("town_id")), TOWN_INDICATORS.csv_in(output)
    )
    return df


def _rebuild_drought(
    towns: DataFrame, inputs: Inputs, output: str, cache: str, model: DroughtModel
) -> DataFrame:
    stations, levels, gazetteer = inputs.read_all(*_DROUGHT_SOURCES)
    # A single scan of the export provides both the names to geocode and their risk scores.
    loaded_levels = reservoirs.load_levels(levels, model.levels_since, all_names=True)
    risks = checkpoint(
        reservoirs.storage_risk(loaded_levels).select(RESERVOIR, "riesgo_sequia")
    )
    names = geocoding.distinct_names(risks, RESERVOIR)
    geocoded = extend_cache(
        LookupCache(inputs.spark, cache), names, gazetteer, RESERVOIR_LOOKUP
    )
    locations = geocoded.rows.drop("is_new")
    scored = drought.drought_scores(
        towns,
        stations,
        locations,
        levels,
        model,
        place_id="town_id",
        storage_risks=risks,
    )
    return publish_drought(scored, output)


def rank_from_raw(
    inputs: Inputs,
    output: str,
    cache: str,
    top_n: int = TOP_N,
    model: RankingModel = RankingModel(),
    quality_model: QualityModel = QualityModel(),
    drought_model: DroughtModel = DroughtModel(),
) -> PublishedRanking:
    """Rebuild the town tables and rank the sections, writing all results to one directory.

    Each stage overwrites its own outputs and the cache is append-only, so the job can safely be
    rerun after a failure at any stage.
    """
    inputs.check(*RAW_INPUTS, schemas.CENSUS_SECTIONS, schemas.REGION_INDICATORS)
    rebuild_town_tables(
        inputs, output, cache, quality_model, drought_model, checked=True
    )
    rebuilt_paths = {
        table.name: table.csv_in(output) for table in (TOWN_INDICATORS, TOWN_DROUGHT)
    }
    return rank_sites(inputs.with_paths(**rebuilt_paths), output, top_n, model)


def rank_from_raw_filled(
    inputs: Inputs,
    output: str,
    cache: str,
    top_n: int = TOP_N,
    model: RankingModel = RankingModel(),
    quality_model: QualityModel = QualityModel(),
    drought_model: DroughtModel = DroughtModel(),
    gap_model: GapFillModel = GapFillModel(),
) -> PublishedWithPredictions:
    """Like :func:`rank_from_raw`, but first impute water quality for towns without analyses.

    The model is trained only on the rebuilt scores, and its output is written to
    ``town_indicators_filled.csv``. In both that file and the ranking, ``source`` marks each value
    as ``measured``, ``predicted`` or ``none`` (missing).
    """
    inputs.check(*RAW_INPUTS, schemas.CENSUS_SECTIONS, schemas.REGION_INDICATORS)
    rebuilt = rebuild_town_tables(inputs, output, cache, quality_model, drought_model)
    indicators = rebuilt.drop("puntuacion_sequia").withColumnRenamed(
        "no_potabilidad", "measured"
    )
    locations = inputs.read(schemas.TOWNS).select("town_id", *TOWN_CODE, "lat", "lon")
    is_predicted = F.col("source") == "predicted"
    line_no = F.col("town_id").alias(schemas.LINE_NO)
    filled = gap_fill.fill_gaps(
        checkpoint(locations.join(indicators, list(TOWN_CODE))), gap_model
    )
    filled, metrics = checkpoint_with_aggregates(
        filled.select(line_no, *TOWN_INDICATORS.fields, "source"),
        towns=F.count_if(is_predicted),
    )
    paths = {
        table.name: table.csv_in(output) for table in (FILLED_INDICATORS, TOWN_DROUGHT)
    }
    write_csv(filled, paths[FILLED_INDICATORS.name])

    scored = score(inputs.with_paths(**paths), model, FILLED_INDICATORS)
    ranked = publish_ranking(scored.fillna({"source": "none"}), output, top_n).ranking
    num_in_top = ranked.filter((F.col(ranking.RANK) <= top_n) & is_predicted).count()
    log.info(
        "Predicted %d towns; %d of the top %d rest on that",
        metrics["towns"],
        num_in_top,
        top_n,
    )
    return PublishedWithPredictions(ranked, metrics["towns"], num_in_top)


def verify_rebuilt_towns(
    inputs: Inputs,
    output: str,
    cache: str,
    quality_model: QualityModel = QualityModel(),
    drought_model: DroughtModel = DroughtModel(),
) -> DataFrame:
    """Rebuild the town tables and compare each town against the published tables.

    Returns the rows of ``verification.csv``, and writes counts by status and the maximum
    difference to ``verification_summary.csv``. The published tables are not modified.
    """
    inputs.check(*RAW_INPUTS, TOWN_DROUGHT)
    _check_no_input_overwrite(inputs, TOWN_DROUGHT, output)
    rebuilt = rebuild_town_tables(
        inputs, output, cache, quality_model, drought_model, checked=True
    )
    indicators, drought_df = inputs.read_all(TOWN_INDICATORS, TOWN_DROUGHT)
    comparison = checkpoint(
        releases.compare_with_release(
            indicators, rebuilt, "no_potabilidad", puntuacion_sequia=drought_df
        )
    )
    summary = checkpoint(releases.summarize_comparison(comparison).coalesce(1))
    write_csv(comparison, files.join_path(output, "verification.csv"))
    write_csv(summary, files.join_path(output, "verification_summary.csv"))
    for row in summary.collect():
        log.info("%s", row.asDict())
    return comparison


def _check_no_input_overwrite(
    inputs: Inputs, table: schemas.Table, output: str
) -> None:
    path = inputs.path(table)
    if files.glob_paths(inputs.spark, path) == files.glob_paths(
        inputs.spark, table.csv_in(output)
    ):
        raise ValueError(
            f"The output would replace the input {path}; choose another folder"
        )
