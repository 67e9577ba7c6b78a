"""Market selection views of the ranking: by town, by region, by minimum distance or by corridor.

The score ignores the geographic distribution of the selected sections. These views make it an
explicit choice. ``scored_df`` is the output of :func:`siterank.plans.ranking.score_sections`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.operators.clusters import proximity_clusters
from siterank.operators.dedupe import get_first_per_key
from siterank.operators.joins import skew_aware_join
from siterank.operators.ordering import top_n, top_n_per_group
from siterank.operators.spacing import select_spaced_top_n
from siterank.plans.ranking import (
    RANK,
    SCORE,
    SECTION,
    as_places,
    ranking_order,
    rank_all,
    top,
    with_global_rank,
)
from siterank.settings import TOP_N
from siterank.sources.schemas import TOWN_CODE


def summarize_towns(scored_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Aggregate the ranking by town: section count, count in the top ``n`` and best section."""
    ranked_df = rank_all(scored_df.select(SECTION, *TOWN_CODE, "municipio", SCORE))
    return (
        ranked_df.dropna(subset=list(TOWN_CODE))
        .groupBy(*TOWN_CODE)
        .agg(
            F.min_by("municipio", RANK).alias("municipio"),
            F.count("*").alias("sections"),
            F.count(SCORE).alias("scored"),
            F.count_if(F.col(RANK) <= n).alias("in_top"),
            F.avg(SCORE).alias("mean_score"),
            F.min(RANK).alias("best_puesto"),
            F.min_by(SECTION, RANK).alias("best_section"),
            F.max(SCORE).alias("best_score"),
        )
    )


def top_per_region(scored_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` scored sections in each region, ranked by their national scores."""
    candidates_df = scored_df.select("codauto", "ccaa", SECTION, "municipio", SCORE)
    candidates_df = candidates_df.dropna(subset=["codauto", SCORE])
    top_df = top_n_per_group(
        candidates_df,
        ["codauto"],
        ranking_order(),
        n,
        "regional_puesto",
        row_id=SECTION,
    )
    return top_df.select(
        "codauto", "regional_puesto", "ccaa", SECTION, "municipio", SCORE
    )


def top_one_per_town(scored_df: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` sections after keeping only the highest-scoring section per town."""
    candidates_df = scored_df.select(SECTION, *TOWN_CODE, "municipio", SCORE)
    candidates_df = candidates_df.dropna(subset=[*TOWN_CODE, SCORE])
    best_per_town_df = get_first_per_key(
        candidates_df, TOWN_CODE, F.struct(-F.col(SCORE), SECTION)
    )
    selected_df = top_n(best_per_town_df, ranking_order(), n, "pick")
    return with_global_rank(selected_df, scored_df).select(
        "pick", *candidates_df.columns, RANK
    )


def top_with_min_distance(
    scored_df: DataFrame, n: int = TOP_N, min_distance_km: float = 50.0
) -> DataFrame:
    """Greedily select the top ``n`` sections that are all more than ``min_distance_km`` apart."""
    candidates_df = as_places(scored_df).filter(F.col(SCORE).isNotNull())
    candidates_df = candidates_df.select(SECTION, SCORE, "lat", "lon")
    selected_df = select_spaced_top_n(
        candidates_df, ranking_order(), n, min_distance_km, place_id=SECTION
    )
    return with_global_rank(selected_df, scored_df).select(
        "pick", SECTION, SCORE, RANK, "nearest_pick_km"
    )


def launch_corridors(
    scored_df: DataFrame,
    towns_df: DataFrame,
    num_quantiles: int = 20,
    max_hop_km: float = 25.0,
) -> DataFrame:
    """Cluster towns with prospects into corridors connected by hops of at most ``max_hop_km``.

    Prospects are the top ``1 / num_quantiles`` of the scored sections. Each corridor is identified
    by its lowest town id.
    """
    ranked_df = rank_all(
        scored_df.filter(F.col(SCORE).isNotNull()).select(SECTION, *TOWN_CODE, SCORE)
    )
    prospects_df = (
        ranked_df.filter((F.col(RANK) - 1) * num_quantiles < ranked_df.count())
        .groupBy(*TOWN_CODE)
        .agg(F.count("*").alias("prospects"))
    )
    candidates_df = towns_df.join(prospects_df, list(TOWN_CODE)).select(
        "town_id", "prospects", "lat", "lon"
    )
    clustered_df = proximity_clusters(
        candidates_df, max_hop_km, "corridor_id", place_id="town_id"
    )
    corridors_df = clustered_df.groupBy("corridor_id").agg(
        F.count("*").alias("corridor_towns"),
        F.sum("prospects").alias("corridor_prospects"),
    )
    return skew_aware_join(
        clustered_df.drop("lat", "lon"), corridors_df, ["corridor_id"], row_id="town_id"
    )


def campaign_audience(
    scored_df: DataFrame, residents_df: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Compute resident and audience totals for each town with a section in the top ``n``.

    ``residents_df`` has each section's ``residents`` and ``target_residents``. Top sections with an
    incomplete town code are dropped and are not replaced by lower-ranked ones.
    """
    top_df = top(scored_df, n).dropna(subset=list(TOWN_CODE))
    towns_df = top_df.groupBy(*TOWN_CODE).agg(
        F.min_by("municipio", RANK).alias("municipio")
    )
    target_residents = F.col("target_residents")
    return (
        scored_df.select(SECTION, *TOWN_CODE)
        .join(F.broadcast(towns_df), list(TOWN_CODE))
        .join(F.broadcast(top_df.select(SECTION, RANK)), SECTION, "left")
        .join(residents_df, SECTION, "left")
        .groupBy(*TOWN_CODE, "municipio")
        .agg(
            F.count("*").alias("sections"),
            F.count(RANK).alias("top_sections"),
            F.count_if(F.col("residents") > 0).alias("populated_sections"),
            F.zeroifnull(F.sum("residents")).alias("residents"),
            F.zeroifnull(F.sum(target_residents)).alias("audience"),
            F.zeroifnull(F.sum(F.when(F.isnotnull(RANK), target_residents))).alias(
                "top_audience"
            ),
        )
    )
