"""Sensitivity analysis of the ranking under alternative weights, scaling methods and inputs.

The weights are chosen by hand rather than fitted, so it matters how sensitive the ranking is to
them. ``scored`` is the output of :func:`siterank.plans.ranking.score_sections`.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.numeric import constant_array, weighted_sum
from siterank.operators.ordering import rank_transform, top_n, top_n_per_group
from siterank.plans import ranking
from siterank.plans.ranking import (
    RANK,
    SCORE,
    SECTION,
    ranking_order,
    rank_all,
    with_score,
)
from siterank.runtime.concurrency import run_concurrently
from siterank.settings import TOP_N, RankingModel

CHANGES_PCT = (-50, -25, -10, 10, 25, 50)
# Score differences within this tolerance are floating-point error and are treated as ties.
_TIE_TOLERANCE = 1e-14


def rank_drought_variants(
    features: DataFrame, model: RankingModel = RankingModel()
) -> DataFrame:
    """Rank all sections with drought as a percentile ``rank`` and on a ``log`` scale.

    Both transforms stop a few outlier towns from compressing the indicator's range for the rest.
    """

    def rank_variant(variant: str, df: DataFrame) -> DataFrame:
        scored = with_score(df, model.weights).select(SECTION, "sequia_norm", SCORE)
        return rank_all(scored).select(F.lit(variant).alias("variant"), "*")

    def build_rank_variant() -> DataFrame:
        rank_scaled = rank_transform(
            features, "sequia_norm", "sequia_norm", row_id=SECTION
        )
        return rank_variant("rank", rank_scaled)

    def build_log_variant() -> DataFrame:
        log_scaled = features.withColumn("log_drought", F.log1p("puntuacion_sequia"))
        return rank_variant("log", ranking.scale_drought(log_scaled, "log_drought"))

    rank_df, log_df, baseline_df = run_concurrently(
        features.sparkSession,
        build_rank_variant,
        build_log_variant,
        lambda: rank_variant("standard", features),
    )
    baseline_ranks = baseline_df.select(SECTION, F.col(RANK).alias("standard_puesto"))
    return (
        rank_df.union(log_df)
        .join(baseline_ranks, SECTION)
        .select(*rank_df.columns, "standard_puesto")
    )


def top_without_region(
    scored: DataFrame, model: RankingModel = RankingModel(), n: int = TOP_N
) -> DataFrame:
    """Return the top ``n`` sections scored without the regional term, with their baseline rank."""
    weights = model.weights_without("ccaa_norm")
    local_score = F.try_divide(weighted_sum(weights), F.lit(sum(weights.values())))
    eligible = scored.select(SECTION, "ccaa", SCORE, local_score.alias("local_score"))
    eligible = eligible.filter(F.col("local_score").isNotNull())
    top_sections = top_n(eligible, ranking_order("local_score"), n, "local_puesto")
    return ranking.with_global_rank(top_sections, scored, "standard_puesto").select(
        "local_puesto", SECTION, "ccaa", "local_score", "standard_puesto"
    )


def weight_sensitivity(
    scored: DataFrame,
    model: RankingModel = RankingModel(),
    n: int = TOP_N,
    changes_pct: Sequence[int] = CHANGES_PCT,
) -> DataFrame:
    """Measure how many sections stay in the top ``n`` as the weights are varied one at a time.

    All scenarios are scored in a single pass over the sections. The lowest score of the baseline
    top ``n`` under a scenario is a lower bound for that scenario's top ``n``, which prunes nearly
    all rows before sorting.
    """
    scenario_key = ["indicator", "change_pct"]
    eligible = scored.filter(F.col(SCORE).isNotNull())
    baseline_top = ranking.top(eligible, n)
    scenarios = _weight_scenarios(model, changes_pct)
    min_scores = dict(
        _score_scenarios(baseline_top, scenarios, model)
        .groupBy("index")
        .min("score")
        .collect()
    )
    threshold = constant_array(
        [min_scores[index] for index in sorted(min_scores)], "double"
    )[F.col("index")]
    (max_top_id,) = baseline_top.agg(F.max(SECTION)).first()
    passes_tiebreak = (F.col("score") == threshold) & (F.col(SECTION) <= max_top_id)
    candidates = (
        _score_scenarios(eligible, scenarios, model)
        .filter((F.col("score") > threshold) | passes_tiebreak)
        .select(*scenario_key, SECTION, "ccaa", "score")
    )
    scenario_stats = (
        top_n_per_group(
            candidates, scenario_key, ranking_order("score"), n, "place", row_id=SECTION
        )
        .join(F.broadcast(baseline_top.select(SECTION, RANK)), SECTION, "left")
        .groupBy(*scenario_key)
        .agg(
            F.count(RANK).alias("kept"),
            F.min_by(SECTION, "place").alias("best_section"),
            F.min("score").alias("cut_score"),
            F.count_distinct("ccaa").alias("regions"),
        )
    )
    all_scenarios = scored.sparkSession.tvf.inline(scenarios).select(
        *scenario_key, "weight"
    )
    return all_scenarios.join(scenario_stats, scenario_key, "left").fillna(
        0, ["kept", "regions"]
    )


def _weight_scenarios(model: RankingModel, changes_pct: Sequence[int]) -> Column:
    """Build one scenario per weight and percentage change, renormalising weights to sum to 1."""
    scenarios = []
    for index, (indicator, change) in enumerate(product(model.weights, changes_pct)):
        adjusted = {
            **model.weights,
            indicator: model.weights[indicator] * (1 + change / 100),
        }
        total = sum(adjusted.values())
        scenarios.append(
            {
                "index": index,
                "indicator": indicator,
                "change_pct": change,
                "weight": adjusted[indicator] / total,
                "weights": [weight / total for weight in adjusted.values()],
            }
        )
    fields = (
        "index:int,indicator:string,change_pct:int,weight:double,weights:array<double>"
    )
    return constant_array(scenarios, f"struct<{fields}>")


def _score_scenarios(
    sections: DataFrame, scenarios: Column, model: RankingModel
) -> DataFrame:
    """Return one row per section and scenario, with the ``score`` under that scenario."""
    weights = {
        name: F.col("weights")[index] for index, name in enumerate(model.weights)
    }
    return sections.select("*", F.inline(scenarios)).withColumn(
        "score", weighted_sum(weights)
    )


def weight_break_even(
    scored: DataFrame, model: RankingModel = RankingModel(), n: int = TOP_N
) -> DataFrame:
    """Find the upper and lower value of each weight at which top ``n`` membership changes.

    As one weight moves to 1 or 0 and the others are rescaled proportionally, each section's score
    changes linearly. A section outside the top ``n`` outranks one inside it at some point if and
    only if its end score is higher, and the crossover is interpolated from the score gaps at both
    endpoints. Comparisons are limited to the lower Pareto frontier of the top ``n``: the members
    for which no other member scores lower at both endpoints.
    """
    scenarios, end_scores = [], []
    for indicator, weight in model.weights.items():
        remaining_score = F.try_divide(
            weighted_sum(model.weights_without(indicator)), F.lit(1.0 - weight)
        )
        for direction, limit, end_score in (
            ("up", 1.0, F.col(indicator)),
            ("down", 0.0, remaining_score),
        ):
            scenarios.append(
                dict(
                    indicator=indicator, direction=direction, weight=weight, limit=limit
                )
            )
            end_scores.append(end_score)

    def explode_score_endpoints(df: DataFrame) -> DataFrame:
        return df.select(SCORE, F.posexplode(F.array(*end_scores))).toDF(
            "start", "pos", "end"
        )

    eligible = scored.filter(F.col(SCORE).isNotNull())
    baseline_top = ranking.top(eligible, n)
    score_window = Window.partitionBy("pos").orderBy("start", "end")
    min_prior_end = F.min("end").over(
        score_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    frontier = (
        explode_score_endpoints(baseline_top)
        .withColumn("covered", F.coalesce(min_prior_end <= F.col("end"), F.lit(False)))
        .filter(~F.col("covered"))
        .withColumnsRenamed({"start": "member_start", "end": "member_end"})
    )
    outside_top = eligible.join(
        F.broadcast(baseline_top.select(SECTION)), SECTION, "left_anti"
    )
    start_gap = F.col("member_start") - F.col("start")
    end_gap = F.col("end") - F.col("member_end")
    crossovers = (
        explode_score_endpoints(outside_top)
        .join(F.broadcast(frontier), "pos")
        .filter(end_gap > _TIE_TOLERANCE)
        .groupBy("pos")
        .agg(F.min(start_gap / (start_gap + end_gap)).alias("way"))
    )

    schema = "struct<indicator:string,direction:string,weight:double,limit:double>"
    all_scenarios = scored.sparkSession.tvf.posexplode(
        constant_array(scenarios, schema)
    )
    weight = F.col("weight")
    break_weight = weight + F.col("way") * (F.col("limit") - weight)
    return (
        all_scenarios.select("pos", "col.*")
        .join(crossovers, "pos", "left")
        .select("indicator", "direction", weight, break_weight.alias("break_weight"))
    )


def compare_rankings(old: DataFrame, new: DataFrame, n: int = TOP_N) -> DataFrame:
    """Compare each section's score, rank and top ``n`` membership between two rankings."""

    def prefix_columns(ranked: DataFrame, prefix: str) -> DataFrame:
        return ranked.select(SECTION, SCORE, RANK).toDF(
            SECTION, f"{prefix}_score", f"{prefix}_puesto"
        )

    in_old_top = F.col("old_puesto") <= n
    in_new_top = F.col("new_puesto") <= n
    change = (
        F.when(in_old_top & in_new_top, "stayed")
        .when(in_old_top, "left")
        .when(in_new_top, "entered")
    )
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), SECTION)
        .select(SECTION, "old_score", "new_score", "old_puesto", "new_puesto")
        .withColumn("top_change", change.otherwise("outside"))
    )
