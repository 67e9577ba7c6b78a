"""Score and rank census sections.

Indicators are defined at three levels: section, town and region. They are joined onto the sections,
scaled to [0, 1] and summed with fixed weights. ``scored`` is the output of :func:`score_sections`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import sum_columns, nan_to_null, weighted_sum
from siterank.operators.joins import SizedTable, skew_aware_join, checkpoint_with_size
from siterank.operators.ordering import number_rows, top_n
from siterank.operators.scaling import minmax_scale, scale_and_fill
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates
from siterank.settings import TOP_N, RankingModel
from siterank.sources.schemas import PUBLISHED_RANKING, TOWN_CODE

SECTION = "seccion_censal"
SCORE = "puntuacion_final"
RANK = "puesto"


def ranking_order(score_col: str = SCORE) -> list[Column]:
    """Return the sort order for all rankings: score descending, nulls last, ties by section id."""
    return [F.col(score_col).desc_nulls_last(), F.col(SECTION)]


def as_places(sections: DataFrame) -> DataFrame:
    """Rename the coordinate columns to the names that the spatial operators expect."""
    return sections.withColumnsRenamed({"latitud": "lat", "longitud": "lon"})


def compute_regional_composite(
    regions: DataFrame, model: RankingModel = RankingModel()
) -> DataFrame:
    """Compute each region's composite indicator, raw (``otros_datos_ccaa``) and scaled (``ccaa_norm``).

    Demand is weighted by population. Water stress measures supply, so its contribution is
    independent of population.
    """
    demand = weighted_sum(
        {
            "consumo_embotellada_norm": model.bottled_weight,
            "agua_no_potable_norm": model.non_potable_weight,
        }
    )
    composite = (
        F.col("poblacion_norm") * demand + F.col("estres_hidrico") * model.stress_weight
    )
    unscaled = regions.select(
        "codauto", "ccaa", nan_to_null(composite).alias("otros_datos_ccaa")
    )
    return minmax_scale(unscaled, "otros_datos_ccaa", "ccaa_norm")


def merge_town_tables(*tables: DataFrame) -> DataFrame:
    """Merge town tables into one row per town code, using the code's first line in each table.

    All tables are deduplicated in one aggregation, so the sections need a single join.
    """
    renamed_tables, first_value_aggs = [], []
    for index, table in enumerate(tables):
        line_col = f"_line_{index}"
        renamed_tables.append(table.withColumnRenamed("line_no", line_col))
        for name, dtype in table.select(_value_columns(table)).dtypes:
            first_value = F.min_by(name, line_col)
            first_value_aggs.append(
                (first_value if dtype == "string" else nan_to_null(first_value)).alias(
                    name
                )
            )
    unioned = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), renamed_tables
    )
    return unioned.groupBy(*TOWN_CODE).agg(*first_value_aggs)


def _value_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name not in ("line_no", *TOWN_CODE)]


def join_towns(sections: DataFrame, towns: DataFrame | SizedTable) -> DataFrame:
    """Join town data onto sections with a null-safe join on the town code."""
    return skew_aware_join(sections, towns, TOWN_CODE, row_id=SECTION, null_safe=True)


def scale_drought(
    sections: DataFrame, drought_col: str = "puntuacion_sequia"
) -> DataFrame:
    """Add ``sequia_norm``, the drought score scaled across sections, and its ``drought_source``.

    Dropping sections without a drought score would silently shrink the market, so missing values
    are imputed with the regional median, falling back to the global median.
    """
    return scale_and_fill(
        sections,
        drought_col,
        "sequia_norm",
        group="codauto",
        row_id=SECTION,
        origin="drought_source",
        labels=("town", "region", "global"),
    )


def build_feature_table(
    sections: DataFrame,
    town_indicators: DataFrame,
    town_drought: DataFrame,
    regions: DataFrame,
    model: RankingModel = RankingModel(),
) -> DataFrame:
    """Return every section with its six indicators, their raw inputs and the drought source."""

    def build_local_features() -> DataFrame:
        double_cols = [name for name, dtype in sections.dtypes if dtype == "double"]
        cleaned = sections.withColumns(
            {name: nan_to_null(name) for name in double_cols}
        )
        towns = checkpoint_with_size(merge_town_tables(town_indicators, town_drought))
        joined = join_towns(cleaned, towns)
        # The result is read several times. Recomputing a broadcast join is cheap; a shuffle join is not.
        return scale_drought(joined if towns.fits_broadcast else checkpoint(joined))

    local_features, regional_features = run_concurrently(
        sections.sparkSession,
        build_local_features,
        lambda: checkpoint_with_size(compute_regional_composite(regions, model)),
    )
    return skew_aware_join(
        local_features, regional_features, ["codauto"], row_id=SECTION
    ).withColumns(
        {
            "no_potabilidad_norm": F.col("no_potabilidad") / 100,
            "sequia_imputada": F.col("drought_source") != "town",
        }
    )


def with_score(
    features: DataFrame, weights: Mapping[str, float], name: str = SCORE
) -> DataFrame:
    """Add the weighted sum of the indicators, which is null if any indicator is null."""
    missing_cols = [column for column in weights if column not in features.columns]
    if missing_cols:
        raise ValueError(f"Weights name columns that the table lacks: {missing_cols}")
    return features.withColumn(name, nan_to_null(weighted_sum(weights)))


def score_sections(
    sections: DataFrame,
    town_indicators: DataFrame,
    town_drought: DataFrame,
    regions: DataFrame,
    model: RankingModel = RankingModel(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return every section with its indicators and ``puntuacion_final``, in no particular order.

    ``keep`` lists extra columns to retain from the town tables, which avoids joining them again.
    """
    features = build_feature_table(
        sections, town_indicators, town_drought, regions, model
    )
    return with_score(features, model.weights).select(*PUBLISHED_RANKING.columns, *keep)


def rank_all(scored: DataFrame, score_col: str = SCORE, name: str = RANK) -> DataFrame:
    """Sort all sections by descending score and number them from 1."""
    return number_rows(scored, ranking_order(score_col), name)


def top(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` sections with their rank (``puesto``), avoiding a full sort."""
    return top_n(scored, ranking_order(), n, RANK)


def flag_top_n(scored: DataFrame, n: int = TOP_N) -> DataFrame:
    """Add ``in_top``, which is true for the top ``n`` sections."""
    top_sections = top(scored, n).select(SECTION, F.lit(True).alias("in_top"))
    return scored.join(F.broadcast(top_sections), SECTION, "left").fillna(
        {"in_top": False}
    )


def with_global_rank(
    selected: DataFrame, scored: DataFrame, name: str = RANK
) -> DataFrame:
    """Add the global rank to a small subset of scored sections.

    Only sections at or above the subset's minimum score need to be sorted.
    """
    unscored_count = F.count_if(F.col(SCORE).isNull())
    selected, stats = checkpoint_with_aggregates(
        selected, worst=F.min(SCORE), unscored=unscored_count
    )
    candidates = (
        scored
        if stats["unscored"]
        else scored.filter(F.col(SCORE) >= F.lit(stats["worst"]))
    )
    ranks = rank_all(candidates.select(SECTION, SCORE), name=name).drop(SCORE)
    return ranks.join(selected, SECTION)


def join_coverage(
    sections: DataFrame,
    town_indicators: DataFrame,
    town_drought: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Count, per region, the sections matched in each input and those with conflicting town rows."""
    towns = merge_town_tables(
        _with_conflict_counts(town_indicators, "rival_indicators"),
        _with_conflict_counts(town_drought, "rival_droughts"),
    )
    return (
        join_towns(sections, towns)
        .groupBy("codauto")
        .agg(
            F.count("*").alias("sections"),
            F.count("rival_indicators").alias("with_town_row"),
            F.count("no_potabilidad").alias("with_quality"),
            F.count("puntuacion_sequia").alias("with_drought"),
            F.count_if(F.greatest("rival_indicators", "rival_droughts") > 0).alias(
                "conflicting"
            ),
        )
        .join(regions.select("codauto", F.lit(True).alias("known")), "codauto", "left")
        .select(
            "codauto",
            "sections",
            "with_town_row",
            "with_quality",
            "with_drought",
            F.when(F.col("known"), F.col("sections")).otherwise(0).alias("with_region"),
            "conflicting",
            (F.col("with_drought") / F.col("sections")).alias("drought_coverage"),
        )
    )


def _with_conflict_counts(table: DataFrame, name: str) -> DataFrame:
    """Keep each town's first line and count the columns whose values differ across its lines."""

    def has_conflict(value: Column) -> Column:
        return (F.min(value) < F.max(value)) | F.count(value).between(
            1, F.count("*") - 1
        )

    value_cols = _value_columns(table)
    conflict_count = sum_columns(
        F.zeroifnull(has_conflict(nan_to_null(column)).cast("int"))
        for column in value_cols
    )
    first_value_aggs = [
        F.min_by(column, "line_no").alias(column) for column in ["line_no", *value_cols]
    ]
    return table.groupBy(*TOWN_CODE).agg(*first_value_aggs, conflict_count.alias(name))
