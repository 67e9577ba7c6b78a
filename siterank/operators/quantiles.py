"""Exact quantiles for arbitrarily large inputs.

Spark's exact ``percentile`` holds all distinct values of a group in one task. However, clipping
values to a bracket that contains a quantile does not change that quantile. Large inputs therefore
go through histogram passes that narrow the bracket, and ``percentile`` runs on the clipped values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.numeric import clip, nan_to_null
from siterank.operators.joins import skew_aware_join
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates

# Maximum number of distinct values that one task holds per group.
VALUES_PER_TASK = 100_000
_BUCKETS = 4096


@dataclass(frozen=True)
class Distribution:
    """The frequency of each value in each group.

    Attributes:
        counts: The group columns, ``value`` and its ``weight``. Missing values are null.
        by: The group columns.
        size: An upper bound on the row count of ``counts``.
        low: The minimum across all groups, or None if there are no values.
        high: The maximum across all groups, or None if there are no values.
    """

    counts: DataFrame
    by: tuple[str, ...]
    size: int
    low: float | None
    high: float | None

    @classmethod
    def of(
        cls, rows: DataFrame, value: Column | str, by: Sequence[str] = ()
    ) -> Distribution:
        """Compute value counts in one pass over ``rows``. NaN is treated as missing."""
        counts, stats = checkpoint_with_aggregates(
            rows.groupBy(*by, nan_to_null(value).alias("value")).agg(
                F.count("*").alias("weight")
            ),
            size=F.count("*"),
            low=F.min("value"),
            high=F.max("value"),
        )
        return cls(counts, tuple(by), **stats)

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Return each group's named quantiles, linearly interpolated, and null count (``gaps``)."""
        value = F.col("value")
        counts = self.counts.withColumns(dict.fromkeys(probabilities, value))
        initial_histogram = self._overview()
        if initial_histogram is not None:
            for name, probability in probabilities.items():
                counts = self._beside(
                    counts, self._brackets(initial_histogram, probability)
                )
                counts = counts.withColumn(name, _clip_to_bracket()).drop(
                    "_low", "_high"
                )
        return counts.groupBy(*self.by).agg(
            *[
                F.percentile(name, q, F.col("weight")).alias(name)
                for name, q in probabilities.items()
            ],
            F.sum(F.when(value.isNull(), F.col("weight")).otherwise(0)).alias("gaps"),
        )

    def quantile(self, probability: float) -> float | None:
        """Return a single quantile across all groups, or None if there are no values."""
        return replace(self, by=()).quantiles(quantile=probability).first()["quantile"]

    def _overview(self) -> DataFrame | None:
        """Return a histogram of each group's full range, or None if every group fits in a task."""
        if self.size <= VALUES_PER_TASK:
            return None
        ranges = self.counts.groupBy(*self.by).agg(
            F.min("value").alias("_low"),
            F.max("value").alias("_high"),
            F.count("value").alias("_inside"),
        )
        ranges, exceeds_limit = _materialize_brackets(ranges)
        return checkpoint(self._histogram(ranges)) if exceeds_limit else None

    def _brackets(self, histogram: DataFrame, probability: float) -> DataFrame:
        """Narrow each group's quantile bracket until its distinct values fit in one task."""
        while True:
            brackets, exceeds_limit = _materialize_brackets(
                self._bucket_of(histogram, probability)
            )
            if not exceeds_limit:
                return brackets
            histogram = self._histogram(brackets)

    def _histogram(self, brackets: DataFrame) -> DataFrame:
        """Split each bracket into buckets, with their ``first`` and ``last`` sorted positions."""
        value = _clip_to_bracket()
        non_null_counts = self.counts.filter(F.col("value").isNotNull())
        buckets = (
            self._beside(non_null_counts, brackets)
            .groupBy(*self.by, _bucket().alias("_bucket"))
            .agg(
                F.sum("weight").alias("weight"),
                F.count("*").alias("values"),
                F.min(value).alias("least"),
                F.max(value).alias("most"),
            )
        )
        group_window = Window.partitionBy(*self.by)
        cumulative_weight = F.sum("weight").over(group_window.orderBy("_bucket"))
        return buckets.withColumns(
            {
                "first": cumulative_weight - F.col("weight"),
                "last": cumulative_weight - 1,
                "last_of_group": F.sum("weight").over(group_window) - 1,
            }
        )

    def _bucket_of(self, histogram: DataFrame, probability: float) -> DataFrame:
        """Return the value range of the bucket containing each group's quantile."""
        first, last, min_value, max_value = map(
            F.col, ("first", "last", "least", "most")
        )
        target = F.col("last_of_group") * probability
        is_unresolved = target.between(first, last) & (min_value < max_value)
        # A target between two buckets needs only the maximum of one and the minimum of the next.
        return (
            histogram.filter((last >= F.floor(target)) & (first <= F.ceil(target)))
            .groupBy(*self.by)
            .agg(
                F.min(F.when(target > last, max_value).otherwise(min_value)).alias(
                    "_low"
                ),
                F.max(F.when(target < first, min_value).otherwise(max_value)).alias(
                    "_high"
                ),
                F.sum(F.when(is_unresolved, F.col("values"))).alias("_inside"),
            )
        )

    def _beside(self, counts: DataFrame, brackets: DataFrame) -> DataFrame:
        bounds = brackets.select(*self.by, "_low", "_high")
        if self.by:
            return skew_aware_join(
                counts, bounds, self.by, row_id="value", null_safe=True
            )
        global_bounds = bounds.first().asDict()
        return counts.withColumns(
            {name: F.lit(bound).cast("double") for name, bound in global_bounds.items()}
        )


def _materialize_brackets(brackets: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint the brackets and report whether any still exceeds ``VALUES_PER_TASK``."""
    brackets, stats = checkpoint_with_aggregates(brackets, inside=F.max("_inside"))
    return brackets, (stats["inside"] or 0) > VALUES_PER_TASK


def _clip_to_bracket() -> Column:
    return clip(F.col("value"), F.col("_low"), F.col("_high"))


def _bucket() -> Column:
    """Return a value's equal-width bucket. Each bound gets its own, so infinite brackets shrink."""
    value = F.col("value")
    low = F.col("_low")
    high = F.col("_high")
    normalized = F.nanvl(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2), F.lit(0.0)
    )
    inner_bucket = F.coalesce(F.floor(normalized * _BUCKETS), F.lit(0))
    return (
        F.when(value <= low, -1)
        .when(value >= high, _BUCKETS + 1)
        .otherwise(inner_bucket)
    )
