"""Diagnostics that compare the indicators' actual effect on the ranking with their nominal weights.

``scored_df`` is the output of :func:`siterank.plans.ranking.score_sections` or a published ranking
loaded from its files, and ``top_df`` contains its highest-ranked rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.geo import has_coordinates
from siterank.functions.numeric import sum_columns
from siterank.operators import statistics
from siterank.operators.ordering import value_ranks
from siterank.plans.quality import join_by_name, count_samples_by_town
from siterank.plans.ranking import SCORE, SECTION, flag_top_n
from siterank.runtime.workspace import checkpoint_with_aggregates
from siterank.settings import INDICATOR_WEIGHTS, INDICATORS, TOP_N
from siterank.sources.schemas import TOWN_CODE

# Scaled indicator values below this threshold are too close to 0 to distinguish between sections.
NEAR_ZERO = 0.05
BINS = 60


def _score_range() -> Column:
    return F.max(SCORE) - F.min(SCORE)


def summarise_ranking(scored_df: DataFrame, top_df: DataFrame) -> DataFrame:
    """Return one row with the ranking's size, score range and concentration of top sections."""
    top_stats = F.struct(
        _score_range().alias("top_band"),
        F.count_distinct("ccaa").alias("top_regions"),
        F.count_distinct("ccaa", "municipio").alias("top_towns"),
    )
    overall_stats_df = scored_df.agg(
        F.count("*").alias("sections"),
        F.count(SCORE).alias("scored"),
        F.count_if("sequia_imputada").alias("imputed"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        statistics.share_below(F.col("sequia_norm"), NEAR_ZERO).alias(
            "drought_share_below"
        ),
    )
    summary_df = overall_stats_df.withColumn("_top", top_df.agg(top_stats).scalar())
    return summary_df.select(*overall_stats_df.columns, "_top.*")


def indicator_contribution(
    scored_df: DataFrame, weights: Mapping[str, float] = INDICATOR_WEIGHTS
) -> DataFrame:
    """Return each indicator's weight and mean contribution to the score, largest share first."""
    contributions = {name: F.avg(name) * weight for name, weight in weights.items()}
    total = sum_columns(map(F.zeroifnull, contributions.values()))
    indicator_structs = [
        F.struct(
            F.lit(name).alias("indicator"),
            F.lit(float(weights[name])).alias("weight"),
            F.avg(name).alias("mean_value"),
            contribution.alias("contribution"),
            F.try_divide(contribution, total).alias("share_of_score"),
        )
        for name, contribution in contributions.items()
    ]
    contributions_df = scored_df.agg(F.array(*indicator_structs).alias("rows")).select(
        F.inline("rows")
    )
    return contributions_df.orderBy(F.desc("share_of_score"))


def describe_indicators(scored_df: DataFrame) -> DataFrame:
    """Profile every indicator and the score to detect distributions concentrated near 0."""
    return statistics.describe(scored_df, [*INDICATORS, SCORE], NEAR_ZERO)


def drought_histograms(sections_df: DataFrame, bins: int = BINS) -> DataFrame:
    """Compute histograms of the ``sequia_norm`` values and of their percentile ranks.

    Min-max scaling concentrates a long-tailed indicator in the first bin, while ranks spread the
    same information over the whole range. Both are computed from the distinct value counts.
    """
    values_df, row_count = value_ranks(sections_df, ["sequia_norm"], "rank")
    bounds_exprs = {
        name: F.struct(F.min(name), F.max(name)) for name in ("sequia_norm", "rank")
    }
    values_df, bounds = checkpoint_with_aggregates(values_df, **bounds_exprs)
    minmax_hist_df, rank_hist_df = (
        statistics.histogram(values_df, name, bins, F.col("ties"), bounds[name])
        for name in bounds_exprs
    )
    # Whole and half ranks are exact floats, so bin before dividing to avoid rounding at bin edges.
    rank_hist_df = rank_hist_df.withColumns(
        {c: F.try_divide(c, F.lit(row_count)) for c in ("bin_from", "bin_to")}
    )
    return (
        minmax_hist_df.select(F.lit("minmax").alias("variant"), "*")
        .union(rank_hist_df.select(F.lit("rank"), "*"))
        .withColumnRenamed("count", "sections")
    )


def region_representation(
    scored_df: DataFrame,
    top_df: DataFrame,
    weights: Mapping[str, float] = INDICATOR_WEIGHTS,
) -> DataFrame:
    """Compute each region's top section count and weighted ``ccaa_norm`` gap to the leading region.

    A gap (``head_start``) larger than ``top_band`` cannot be offset by section-level indicators.
    """
    regions_df = (
        scored_df.filter(F.col("ccaa").isNotNull())
        .groupBy("ccaa")
        .agg(F.max("ccaa_norm").alias("ccaa_norm"), F.count("*").alias("sections"))
    )
    return (
        regions_df.join(
            top_df.groupBy("ccaa").agg(F.count("*").alias("in_top")), "ccaa", "left"
        )
        .fillna({"in_top": 0})
        .withColumn(
            "head_start", (1 - F.col("ccaa_norm")) * weights.get("ccaa_norm", 0.0)
        )
        .withColumn("top_band", top_df.agg(_score_range()).scalar())
    )


def top_concentration(top_df: DataFrame) -> DataFrame:
    """Aggregate the top sections by town, returning the section count and highest score."""
    return (
        top_df.dropna(subset=["ccaa", "municipio"])
        .groupBy("ccaa", "municipio")
        .agg(F.count("*").alias("sections"), F.max(SCORE).alias("best"))
    )


def variance_by_grain(scored_df: DataFrame) -> DataFrame:
    """Decompose each indicator's variance between regions, between their towns and within towns."""
    variance_df = statistics.nested_variance(
        scored_df.filter(F.col(SCORE).isNotNull()),
        [*INDICATORS, SCORE],
        ["codauto"],
        TOWN_CODE,
    )
    return variance_df.withColumnsRenamed(
        {
            "between_outer": "between_regions",
            "between_inner": "between_towns",
            "within_inner": "within_towns",
        }
    )


def rank_correlation(scored_df: DataFrame) -> DataFrame:
    """Compute each indicator's correlation with the score (Pearson) and the rank (Spearman)."""
    return statistics.correlations(scored_df, INDICATORS, SCORE, row_id=SECTION)


def map_grid(
    scored_df: DataFrame, cells_per_degree: int = 4, n: int = TOP_N
) -> DataFrame:
    """Aggregate scores and top ``n`` section counts by grid cell for plotting on a map."""
    return (
        flag_top_n(scored_df, n)
        .filter(has_coordinates("latitud", "longitud"))
        .groupBy(
            F.floor(F.col("latitud") * cells_per_degree).cast("int").alias("cell_lat"),
            F.floor(F.col("longitud") * cells_per_degree).cast("int").alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("sections"),
            F.count(SCORE).alias("scored"),
            F.count_if("in_top").alias("in_top"),
            F.avg(SCORE).alias("mean_score"),
            F.max(SCORE).alias("best_score"),
        )
    )


def measurement_coverage(
    scored_df: DataFrame, readings_df: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Count sections per region with lab samples, and those that also have measured drought."""
    in_top = F.col("in_top")
    has_samples = F.col("n_muestras").isNotNull()
    is_fully_measured = has_samples & ~F.col("sequia_imputada")
    return (
        join_by_name(
            flag_top_n(scored_df, n), count_samples_by_town(readings_df), row_id=SECTION
        )
        .groupBy("codauto")
        .agg(
            F.count("*").alias("sections"),
            F.count_if(has_samples).alias("sampled"),
            F.count_if(is_fully_measured).alias("fully_measured"),
            F.count_if(in_top).alias("in_top"),
            F.count_if(in_top & has_samples).alias("top_sampled"),
            F.count_if(in_top & is_fully_measured).alias("top_fully_measured"),
        )
    )
