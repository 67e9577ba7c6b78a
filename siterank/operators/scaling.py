"""Normalize indicators to a common scale and impute missing values."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import clip, constant_array, nan_to_null, rescale
from siterank.operators.joins import skew_aware_join, checkpoint_with_size
from siterank.operators.quantiles import Distribution

# The source of a value: its own row, its group's median or the global median.
ORIGINS = ("own", "group", "global")


def minmax_scale(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``input_col`` scaled to [0, 1]. Nulls are kept, but a column with no range is all 0."""
    value = nan_to_null(input_col)
    low, high = df.agg(F.min(value), F.max(value)).first()
    return df.withColumn(output_col, rescale(value, F.lit(low), F.lit(high)))


def percentile_scale(
    df: DataFrame, input_col: str, output_col: str, probability: float
) -> DataFrame:
    """Add ``input_col`` as a percentage of its exact quantile, clipped to [0, 100].

    Unlike scaling by the maximum, this prevents one outlier from compressing all other values
    towards 0. The result is 0 for every row unless the quantile is positive.
    """
    quantile = Distribution.of(df, input_col).quantile(probability)
    if quantile is None or quantile <= 0:
        return df.withColumn(output_col, F.lit(0.0))
    return df.withColumn(
        output_col, clip(nan_to_null(input_col) / quantile * 100, 0.0, 100.0)
    )


def impute_median(
    df: DataFrame,
    input_col: str,
    output_col: str,
    *,
    group: str,
    row_id: str,
    origin: str = "origin",
    labels: tuple[str, str, str] = ORIGINS,
    distribution: Distribution | None = None,
) -> DataFrame:
    """Add ``input_col`` with missing values imputed, and record each value's source in ``origin``.

    Missing values are filled with the exact group median. If the group is null or has no values,
    they fall back to the global median, computed after group imputation. Pass the column's
    per-group ``distribution`` if it has already been computed.
    """
    group_distribution = distribution or Distribution.of(df, input_col, by=[group])
    medians = checkpoint_with_size(
        group_distribution.quantiles(_median=0.5)
        .filter(F.col(group).isNotNull() & (F.col("gaps") > 0))
        .withColumnRenamed("gaps", "_gaps")
    )
    imputed_counts = group_distribution.counts.select("value", "weight").union(
        medians.rows.select("_median", "_gaps")
    )
    global_distribution = Distribution(
        imputed_counts,
        (),
        group_distribution.size + medians.count,
        group_distribution.low,
        group_distribution.high,
    )

    value = nan_to_null(input_col)
    group_median = F.col("_median")
    source = F.when(value.isNotNull(), labels[0]).when(
        group_median.isNotNull(), labels[1]
    )
    return (
        skew_aware_join(df, medians, [group], row_id=row_id)
        .withColumns(
            {
                output_col: F.coalesce(
                    value, group_median, F.lit(global_distribution.quantile(0.5))
                ),
                origin: source.otherwise(labels[2]),
            }
        )
        .drop("_median", "_gaps")
    )


def scale_and_fill(
    df: DataFrame,
    input_col: str,
    output_col: str,
    *,
    group: str,
    row_id: str,
    origin: str = "origin",
    labels: tuple[str, str, str] = ORIGINS,
) -> DataFrame:
    """Combine :func:`minmax_scale` then :func:`impute_median`, computing statistics in one pass.

    A column with no range scales to 0 in every row, which leaves nothing to impute.
    """
    distribution = Distribution.of(df, input_col, by=[group])
    if distribution.low == distribution.high:
        return df.withColumns({output_col: F.lit(0.0), origin: F.lit(labels[0])})
    # Medians lie within the range and scaling is linear, so imputing first gives the same result.
    imputed = impute_median(
        df,
        input_col,
        output_col,
        group=group,
        row_id=row_id,
        origin=origin,
        labels=labels,
        distribution=distribution,
    )
    return imputed.withColumn(
        output_col,
        rescale(F.col(output_col), F.lit(distribution.low), F.lit(distribution.high)),
    )


def approx_rank(
    df: DataFrame, input_col: str, output_col: str, error: float = 0.005
) -> DataFrame:
    """Add each value's percentile rank to within ``error`` + 1/n, without sorting the table.

    One sketch of the column yields evenly spaced quantiles, and a value's rank is its mean rank
    among those. Equal values get equal ranks, and ranks are non-decreasing in the value.
    """
    num_quantiles = math.ceil(2 / error)
    probabilities = constant_array(
        [(i + 0.5) / num_quantiles for i in range(num_quantiles)], "double"
    )
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct.
    cleaned = df.withColumn("_value", nan_to_null(input_col) + 0.0)
    quantiles = cleaned.agg(
        F.percentile_approx("_value", probabilities, 10 * num_quantiles)
    ).first()[0]
    if not quantiles:
        return df.withColumn(output_col, F.lit(None).cast("double"))

    # Each quantile value gets its own bucket, so a heavily tied value receives its mean rank.
    next_floats = [math.nextafter(quantile, math.inf) for quantile in quantiles]
    splits = sorted({-math.inf, 0.0, *quantiles, *next_floats, math.inf})
    ranks = [
        (bisect_left(quantiles, split) + bisect_right(quantiles, split))
        / (2 * num_quantiles)
        for split in splits
    ]
    bucketed = Bucketizer(
        splits=splits, inputCol="_value", outputCol="_bucket"
    ).transform(cleaned)
    rank = constant_array(ranks, "double")[F.col("_bucket").cast("int")]
    return bucketed.withColumn(output_col, rank).drop("_value", "_bucket")
