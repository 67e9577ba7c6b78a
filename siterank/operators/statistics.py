"""Summary statistics, histograms, correlations and variance decomposition for numeric columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import clip, nan_to_null
from siterank.operators.ordering import average_rank
from siterank.operators.quantiles import Distribution
from siterank.runtime.workspace import checkpoint

# Variances below this threshold are floating-point noise and are reported as 0.
_VARIANCE_EPSILON = 1e-12


def summarise_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply the same aggregates to each column in one pass, one row per group and indicator."""
    summaries = [
        F.struct(
            F.lit(column).alias("indicator"),
            *[
                expr.alias(name)
                for name, expr in build_aggregates(nan_to_null(column)).items()
            ],
        )
        for column in columns
    ]
    wide_df = df.groupBy(*by).agg(F.array(*summaries).alias("_summaries"))
    return wide_df.select(*by, F.inline("_summaries"))


def describe(df: DataFrame, columns: Sequence[str], threshold: float) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min, max and exact percentiles.

    ``share_below`` is the fraction of rows strictly below ``threshold``. Rows with missing values
    count towards the denominator.
    """
    stats_df = summarise_columns(
        df,
        columns,
        lambda value: {
            "n": F.count(value),
            "mean_value": F.avg(value),
            "std_value": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "share_below": share_below(value, threshold),
        },
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    long_df = df.unpivot([], list(columns), "indicator", "value")
    quantiles_df = Distribution.of(long_df, "value", ["indicator"]).quantiles(
        **percentiles
    )
    quantile_columns = ["min_value", *percentiles, "max_value"]
    return stats_df.join(quantiles_df, "indicator", "left").select(
        "indicator", "n", "mean_value", "std_value", *quantile_columns, "share_below"
    )


def share_below(value: Column, threshold: float) -> Column:
    """Return an aggregate for the fraction of rows below ``threshold``.

    Rows with missing values count towards the denominator.
    """
    return F.try_divide(F.count_if(value < threshold), F.count("*"))


def histogram(
    df: DataFrame,
    column: str,
    bins: int,
    weight: Column | int = 1,
    bounds: Sequence[float | None] | None = None,
) -> DataFrame:
    """Count values in equal-width bins numbered from 1, including empty bins.

    Bins are left-closed and right-open, except that the last bin includes the maximum.
    If all values are equal they fall in the first bin. Each row adds ``weight`` to its bin's
    count. Pass ``(min, max)`` as ``bounds`` if they are already known.
    """
    value = nan_to_null(column)
    min_value, max_value = bounds or df.agg(F.min(value), F.max(value)).first()
    value_range = 0.0 if min_value is None else max_value - min_value

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bins, F.lit(max_value)).otherwise(
            F.lit(min_value) + index * value_range / bins
        )

    bin_index = F.lit(0)
    if value_range > 0:
        nearest_edge = F.floor((value - min_value) / value_range * bins + 0.5)
        bin_index = F.least(
            nearest_edge - (value < get_bin_edge(nearest_edge)).cast("int"),
            F.lit(bins - 1),
        )
    binned_df = df.filter(value.isNotNull()).select(
        bin_index.alias("id"), F.lit(weight).alias("count")
    )
    all_bins_df = df.sparkSession.range(0, bins, 1, 1).withColumn("count", F.lit(0))
    index = F.col("id")
    return (
        binned_df.union(all_bins_df)
        .groupBy("id")
        .agg(F.sum("count").alias("count"))
        .select(
            (index + 1).cast("int").alias("bin"),
            get_bin_edge(index).alias("bin_from"),
            get_bin_edge(index + 1).alias("bin_to"),
            "count",
        )
    )


def correlations(
    df: DataFrame, columns: Sequence[str], target: str, *, row_id: str
) -> DataFrame:
    """Compute each column's Pearson and Spearman correlation with ``target`` over complete rows.

    Ranks are exact. A correlation is null if either column is constant.
    """
    complete_df = checkpoint(df.select(row_id, target, *columns).dropna())
    ranked_df, _ = average_rank(complete_df, [target], "_target_rank", row_id=row_id)
    long_df = ranked_df.unpivot(
        [row_id, target, "_target_rank"], list(columns), "indicator", "value"
    )
    # A single global ranking offsets each column's ranks by a constant; correlation is unaffected.
    long_df, _ = average_rank(long_df, ["indicator", "value"], "_rank", row_id=row_id)
    correlations_df = long_df.groupBy("indicator").agg(
        F.count("*").alias("n"),
        _correlation("value", target).alias("pearson"),
        _correlation("_rank", "_target_rank").alias("spearman"),
    )
    return _add_missing_indicator_rows(columns, correlations_df).fillna({"n": 0})


def _correlation(a: str, b: str) -> Column:
    both_non_constant = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when(both_non_constant, clip(coefficient, -1.0, 1.0))


def nested_variance(
    df: DataFrame,
    columns: Sequence[str],
    outer_keys: Sequence[str],
    inner_keys: Sequence[str],
) -> DataFrame:
    """Decompose each column's population variance over two nested grouping levels.

    ``between_outer``, ``between_inner`` and ``within_inner`` add up to ``total_variance``.
    The input is scanned once; higher levels only aggregate sums of squares.
    """
    inner_stats_df = summarise_columns(
        df,
        columns,
        lambda value: {
            "n": F.count(value),
            "total": F.sum(value),
            "spread": F.var_pop(value),
        },
        by=[*outer_keys, *inner_keys],
    )
    n, total = F.col("n"), F.col("total")
    weighted_squared_mean = F.try_divide(total * total, n)

    def build_sum_exprs(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    outer_stats_df = inner_stats_df.groupBy("indicator", *outer_keys).agg(
        *build_sum_exprs("n", "total"),
        F.sum(n * F.col("spread")).alias("within"),
        F.sum(weighted_squared_mean).alias("inner"),
    )
    overall_stats_df = outer_stats_df.groupBy("indicator").agg(
        *build_sum_exprs("n", "total", "within", "inner"),
        F.sum(weighted_squared_mean).alias("outer"),
    )
    sums_of_squares = {
        "total_variance": F.col("within") + F.col("inner") - weighted_squared_mean,
        "between_outer": F.col("outer") - weighted_squared_mean,
        "between_inner": F.col("inner") - F.col("outer"),
        "within_inner": F.col("within"),
    }
    variances = [
        _zero_if_negligible(F.try_divide(expr, n)).alias(name)
        for name, expr in sums_of_squares.items()
    ]
    return _add_missing_indicator_rows(
        columns, overall_stats_df.select("indicator", *variances)
    )


def _zero_if_negligible(variance: Column) -> Column:
    return F.when(variance < _VARIANCE_EPSILON, 0.0).otherwise(variance)


def _add_missing_indicator_rows(
    columns: Sequence[str], stats_df: DataFrame
) -> DataFrame:
    """Add a row of nulls for each indicator in ``columns`` that is missing from ``stats_df``."""
    indicators_df = stats_df.sparkSession.tvf.explode(F.lit(list(columns))).toDF(
        "indicator"
    )
    return indicators_df.join(stats_df, "indicator", "left")
