"""Water quality imputation for towns with no published analyses.

The estimates use geographic features only. They are accurate enough to rank candidates but not to
report for an individual town, so every result records the source of its value.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.geo import haversine_km, has_coordinates
from siterank.functions.numeric import clip, weighted_sum
from siterank.operators.joins import skew_aware_join
from siterank.operators.learning import (
    assemble_features,
    repartition_deterministically,
    with_cluster,
)
from siterank.operators.nearest import RANK_COLUMN, nearest_join
from siterank.operators.sphere import DISTANCE_COLUMN
from siterank.plans import ranking
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates
from siterank.settings import GapFillModel, RankingModel
from siterank.sources.schemas import TOWN_CODE

FEATURES = ("lat", "lon", "cluster", "anchor_km")
_QUALITY_COLUMN = "no_potabilidad_norm"


def join_measured_scores(
    towns_df: DataFrame, town_indicators_df: DataFrame
) -> DataFrame:
    """Return every town with its coordinates and ``measured`` score, which is null if missing."""
    return towns_df.join(
        ranking.merge_town_tables(town_indicators_df), list(TOWN_CODE), "left"
    ).select(
        "town_id", *TOWN_CODE, "lat", "lon", F.col("no_potabilidad").alias("measured")
    )


def geo_features(
    towns_df: DataFrame, model: GapFillModel = GapFillModel()
) -> DataFrame:
    """Filter to towns with coordinates and add their anchor city distance and k-means cluster."""
    anchor_km = haversine_km(F.col("lat"), F.col("lon"), *map(F.lit, model.anchor))
    geocoded_df = towns_df.filter(has_coordinates()).withColumn("anchor_km", anchor_km)
    return with_cluster(
        geocoded_df,
        model.clusters,
        model.seed,
        model.training_partitions,
        row_id="town_id",
    )


def _predict(training: DataFrame, targets: DataFrame, model: GapFillModel) -> DataFrame:
    """Add a random forest ``estimate`` and the mean training label as ``baseline``.

    Both columns are null if the training set is empty.
    """
    training, label_stats = checkpoint_with_aggregates(
        training.select("town_id", *FEATURES, "measured"),
        count=F.count("*"),
        low=F.min("measured"),
        high=F.max("measured"),
        mean=F.avg("measured"),
    )
    targets = targets.withColumn("baseline", F.lit(label_stats["mean"]).cast("double"))
    if not label_stats["count"]:
        return targets.withColumn("estimate", F.col("baseline"))
    forest_model = RandomForestRegressor(
        labelCol="measured",
        predictionCol="estimate",
        numTrees=model.trees,
        maxDepth=model.max_depth,
        maxBins=64,
        minInstancesPerNode=model.min_leaf_towns,
        seed=model.seed,
    ).fit(
        assemble_features(
            repartition_deterministically(
                training, model.training_partitions, "town_id"
            ),
            FEATURES,
        )
    )
    clipped_estimate = clip(F.col("estimate"), label_stats["low"], label_stats["high"])
    predictions_df = forest_model.transform(assemble_features(targets, FEATURES))
    return predictions_df.withColumn("estimate", clipped_estimate).drop("features")


def fill_gaps(
    measured_df: DataFrame, model: GapFillModel = GapFillModel()
) -> DataFrame:
    """Add ``no_potabilidad`` (measured if available, otherwise predicted) and its ``source``."""
    features_df = geo_features(measured_df, model)
    is_measured = F.col("measured").isNotNull()
    estimates_df = _predict(
        features_df.filter(is_measured), features_df.filter(~is_measured), model
    )
    source = F.when(is_measured, "measured").when(
        F.col("estimate").isNotNull(), "predicted"
    )
    return (
        measured_df.join(estimates_df.select("town_id", "estimate"), "town_id", "left")
        .withColumn("source", source.otherwise("none"))
        .withColumn("no_potabilidad", F.coalesce("measured", "estimate"))
        .drop("lat", "lon", "estimate")
    )


def held_out_predictions(
    measured_df: DataFrame, model: GapFillModel = GapFillModel(), folds: int = 5
) -> DataFrame:
    """Return out-of-fold random forest predictions for the measured towns."""
    features_df = geo_features(measured_df, model).filter(F.col("measured").isNotNull())
    fold = F.col("fold")
    features_df = checkpoint(
        features_df.withColumn("fold", F.pmod("town_id", F.lit(folds)).cast("int"))
    )
    fold_tasks = [
        partial(
            _predict,
            features_df.filter(fold != test_fold),
            features_df.filter(fold == test_fold),
            model,
        )
        for test_fold in range(folds)
    ]
    predictions_df = reduce(
        DataFrame.union, run_concurrently(measured_df.sparkSession, *fold_tasks)
    )
    return predictions_df.select("town_id", "fold", "measured", "estimate", "baseline")


def fold_metrics(predictions_df: DataFrame) -> DataFrame:
    """Compute RMSE and R-squared per fold, along with the RMSE of the training-mean baseline."""
    prediction_columns = {"baseline_rmse": "baseline", "rmse": "estimate"}
    return (
        predictions_df.groupBy("fold")
        .agg(
            F.count("*").alias("towns"),
            F.stddev_pop("measured").alias("label_std"),
            *[
                F.sqrt(F.avg(F.pow(F.col(column) - F.col("measured"), 2))).alias(metric)
                for metric, column in prediction_columns.items()
            ],
        )
        .withColumn("r2", 1 - F.pow(F.try_divide("rmse", "label_std"), 2))
    )


def impute_from_neighbours(measured_df: DataFrame, k: int = 5) -> DataFrame:
    """Estimate each town with coordinates as the mean of its ``k`` nearest measured neighbours."""
    towns_df = measured_df.filter(has_coordinates()).select(
        "town_id", "measured", "lat", "lon"
    )
    donors_df = towns_df.filter(F.col("measured").isNotNull()).toDF(
        "donor_id", "value", "lat", "lon"
    )
    # Fetch one extra neighbour because a measured town may match itself.
    pairs_df = nearest_join(
        towns_df.drop("measured"),
        donors_df,
        k + 1,
        point_id="town_id",
        facility_id="donor_id",
    )
    neighbour_rank = F.row_number().over(
        Window.partitionBy("town_id").orderBy(RANK_COLUMN)
    )
    estimates_df = (
        pairs_df.filter(F.col("donor_id") != F.col("town_id"))
        .withColumn(RANK_COLUMN, neighbour_rank)
        .filter(F.col(RANK_COLUMN) <= k)
        .groupBy("town_id")
        .agg(
            F.avg("value").alias("estimate"),
            F.max(DISTANCE_COLUMN).alias("farthest_km"),
        )
    )
    filled_value = F.coalesce("measured", "estimate")
    return (
        towns_df.drop("lat", "lon")
        .join(estimates_df, "town_id", "left")
        .withColumn("filled", filled_value)
    )


def rank_with_estimates(
    scored_df: DataFrame, filled_df: DataFrame, model: RankingModel = RankingModel()
) -> DataFrame:
    """Rank sections after imputing missing quality, flagging imputed rows as ``predicted``."""
    estimates_df = filled_df.filter(F.col("source") == "predicted").select(
        *TOWN_CODE, (F.col("no_potabilidad") / 100).alias("estimate")
    )
    imputed_df = skew_aware_join(
        scored_df, estimates_df, TOWN_CODE, row_id=ranking.SECTION
    ).withColumns(
        {
            "predicted": F.col(_QUALITY_COLUMN).isNull()
            & F.col("estimate").isNotNull(),
            "other_terms": weighted_sum(model.weights_without(_QUALITY_COLUMN)),
            _QUALITY_COLUMN: F.coalesce(_QUALITY_COLUMN, "estimate"),
        }
    )
    rescored_df = ranking.with_score(imputed_df, model.weights)
    return ranking.rank_all(
        rescored_df.select(
            ranking.SECTION, "predicted", "other_terms", _QUALITY_COLUMN, ranking.SCORE
        )
    )
