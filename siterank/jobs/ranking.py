"""Publish the census section ranking and audit the published output."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siterank.plans import audit, ranking
from siterank.plans.ranking import RANK
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.files import join_path
from siterank.runtime.workspace import checkpoint
from siterank.settings import TOP_N, RankingModel
from siterank.sources.delimited import write_csv
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import (
    PUBLISHED_RANKING,
    PUBLISHED_TOP,
    RANKING_INPUTS,
    TOWN_INDICATORS,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedRanking:
    """The full ranking, including ``puesto``, with total and imputed section counts."""

    ranking: DataFrame
    sections: int
    imputed: int


def score(
    inputs: Inputs,
    model: RankingModel = RankingModel(),
    indicators: Table = TOWN_INDICATORS,
) -> DataFrame:
    """Read the four indicator tables and score every section.

    Any extra columns in a custom town ``indicators`` table are propagated to each town's sections.
    """
    tables = [
        indicators if table is TOWN_INDICATORS else table for table in RANKING_INPUTS
    ]
    extra_columns = [
        name for name in indicators.columns if name not in TOWN_INDICATORS.columns
    ]
    return ranking.score_sections(*inputs.read_all(*tables), model, keep=extra_columns)


def rank_sites(
    inputs: Inputs,
    output: str,
    top_n: int = TOP_N,
    model: RankingModel = RankingModel(),
) -> PublishedRanking:
    """Score every section from the four indicator tables and publish the ranking."""
    return publish_ranking(score(inputs, model), output, top_n)


def publish_ranking(
    scored: DataFrame, output: str, top_n: int = TOP_N
) -> PublishedRanking:
    """Sort the scored sections once and write ``ranking.csv`` and ``top.csv`` in rank order."""
    ranked = ranking.rank_all(scored)
    observation = Observation()
    metrics = [
        F.count("*").alias("sections"),
        F.count_if("sequia_imputada").alias("imputed"),
    ]
    output_df = ranked.drop(RANK).observe(observation, *metrics)
    run_concurrently(
        scored.sparkSession,
        lambda: write_csv(output_df, PUBLISHED_RANKING.csv_in(output)),
        lambda: _write_top(ranked.orderBy(RANK).limit(top_n), output),
    )
    total = observation.get["sections"]
    imputed = observation.get["imputed"]
    log.info(
        "Ranked %d sections, %d of them with an imputed drought score", total, imputed
    )
    return PublishedRanking(ranked, total, imputed)


def top_sections(
    inputs: Inputs,
    output: str,
    top_n: int = TOP_N,
    model: RankingModel = RankingModel(),
) -> DataFrame:
    """Write only ``top.csv``, avoiding a global sort, and return its rows."""
    top_df = ranking.top(score(inputs, model), top_n)
    _write_top(top_df, output)
    return top_df


def _write_top(top_df: DataFrame, output: str) -> None:
    single_partition_df = top_df.coalesce(1).sortWithinPartitions(RANK).drop(RANK)
    write_csv(single_partition_df, PUBLISHED_TOP.csv_in(output))


def audit_ranking(
    spark: SparkSession,
    published_dir: str,
    output: str,
    model: RankingModel = RankingModel(),
) -> DataFrame:
    """Audit the output of :func:`rank_sites` in ``published_dir`` without modifying it.

    Writes five small tables to ``output`` and returns a single row of summary metrics.
    """
    inputs = Inputs(spark, published_dir, multiline=True)
    scored, top_df = inputs.read_all(PUBLISHED_RANKING, PUBLISHED_TOP)
    scored = checkpoint(scored)
    report_builders: dict[str, Callable[[], DataFrame]] = {
        "indicator_contribution": lambda: audit.indicator_contribution(
            scored, model.weights
        ),
        "describe_indicators": lambda: audit.describe_indicators(scored).orderBy(
            "indicator"
        ),
        "drought_histograms": lambda: audit.drought_histograms(scored).orderBy(
            "variant", "bin"
        ),
        "region_representation": lambda: audit.region_representation(
            scored, top_df, model.weights
        ).orderBy(F.desc("ccaa_norm"), "ccaa"),
        "top_concentration": lambda: audit.top_concentration(top_df).orderBy(
            F.desc("sections"), "ccaa", "municipio"
        ),
    }

    def write_report(name: str) -> None:
        write_csv(report_builders[name]().coalesce(1), join_path(output, f"{name}.csv"))

    run_concurrently(spark, *[partial(write_report, name) for name in report_builders])
    return audit.summarise_ranking(scored, top_df)
