"""Jobs that impute missing water quality, evaluate the model and rank with imputed scores."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.plans import gap_fill
from siterank.plans.ranking import RANK, score_sections
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.files import join_path
from siterank.runtime.workspace import checkpoint
from siterank.settings import TOP_N, GapFillModel, RankingModel
from siterank.sources.delimited import write_csv
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import RANKING_INPUTS, TOWN_INDICATORS, TOWNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ImputedRanking:
    """A ranking with imputed scores, and the number of top-N sections that use them."""

    ranking: DataFrame
    predicted_in_top: int


def load_measured_towns(inputs: Inputs) -> DataFrame:
    """Read the towns table and join each town's measured score, where available."""
    return gap_fill.join_measured_scores(*inputs.read_all(TOWNS, TOWN_INDICATORS))


def fill_quality(
    inputs: Inputs, output: str, model: GapFillModel = GapFillModel()
) -> DataFrame:
    """Write ``filled_quality.csv``: every town's measured or predicted score, with its source."""
    imputed_df = checkpoint(gap_fill.fill_gaps(load_measured_towns(inputs), model))
    write_csv(imputed_df, join_path(output, "filled_quality.csv"))
    return imputed_df


def validate_model(
    inputs: Inputs, output: str, model: GapFillModel = GapFillModel()
) -> DataFrame:
    """Cross-validate, write ``held_out_predictions.csv`` and return each fold's errors."""
    predictions_df = checkpoint(
        gap_fill.held_out_predictions(load_measured_towns(inputs), model)
    )
    write_csv(predictions_df, join_path(output, "held_out_predictions.csv"))
    return gap_fill.fold_metrics(predictions_df)


def rank_with_predictions(
    inputs: Inputs,
    top_n: int = TOP_N,
    model: RankingModel = RankingModel(),
    gap_model: GapFillModel = GapFillModel(),
) -> ImputedRanking:
    """Rank all sections, imputing water quality where it was not measured."""
    sections_df, indicators_df, drought_df, regions_df, towns_df = inputs.read_all(
        *RANKING_INPUTS, TOWNS
    )
    scored_df, imputed_df = run_concurrently(
        inputs.spark,
        lambda: score_sections(
            sections_df, indicators_df, drought_df, regions_df, model
        ),
        lambda: gap_fill.fill_gaps(
            gap_fill.join_measured_scores(towns_df, indicators_df), gap_model
        ),
    )
    ranked_df = gap_fill.rank_with_estimates(scored_df, imputed_df, model)
    predicted_in_top = ranked_df.filter(
        (F.col(RANK) <= top_n) & F.col("predicted")
    ).count()
    log.info(
        "%d of the top %d sections rest on predicted water quality",
        predicted_in_top,
        top_n,
    )
    return ImputedRanking(ranked_df, predicted_in_top)
