"""Global row numbers, running totals and ranks without a single-partition window.

The table is range-partitioned and checkpointed. Per-partition totals then give each partition's
starting offset, and the remaining work is local to each partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.functions.numeric import constant_array
from siterank.operators.joins import skew_aware_join
from siterank.runtime.session import get_shuffle_partitions
from siterank.runtime.workspace import checkpoint_with_aggregates

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows by ``order_by``, which must be unique, and number them from 1."""
    local_index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    ordered, offsets, _ = _compute_partition_offsets(
        df.orderBy(*order_by).withColumn(output_col, local_index), F.count("*")
    )
    return ordered.withColumn(
        output_col, _get_partition_offset(offsets) + F.col(output_col) + 1
    ).drop("_part")


def running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add an inclusive running total of an integer column. Also return the grand total."""
    partitioned, offsets, total = _compute_partition_offsets(
        df.repartitionByRange(*order_by), F.sum(value_col)
    )
    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = partitioned.repartitionById(len(offsets), "_part")
    totals = repartitioned.withColumn(
        output_col,
        _get_partition_offset(offsets) + F.sum(value_col).over(running_window),
    )
    return totals.drop("_part"), total


def _compute_partition_offsets(
    df: DataFrame, agg_expr: Column
) -> tuple[DataFrame, list[int], int]:
    """Checkpoint with partition ids in ``_part``; return the rows, offsets and grand total."""
    checkpointed, stats = checkpoint_with_aggregates(
        df.withColumn("_part", F.spark_partition_id()),
        last=F.max("_part"),
        total=agg_expr,
    )
    preceding_partitions = range(stats["last"] or 0)
    partition_totals = (
        dict(checkpointed.groupBy("_part").agg(agg_expr).collect())
        if preceding_partitions
        else {}
    )
    offsets = list(
        accumulate(
            (partition_totals.get(partition, 0) for partition in preceding_partitions),
            initial=0,
        )
    )
    return checkpointed, offsets, stats["total"] or 0


def _get_partition_offset(offsets: list[int]) -> Column:
    return constant_array(offsets, "bigint")[F.col("_part")]


def value_ranks(
    df: DataFrame, columns: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Return distinct values with their ``ties`` count and mean rank, and the ranked row count."""
    counts = (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(F.count("*").alias("ties"))
    )
    totals, ranked_count = running_total(counts, columns, "ties", "_last")
    rank = F.col("_last") - (F.col("ties") - 1) / 2
    return totals.select(*columns, "ties", rank.alias(output_col)), ranked_count


def average_rank(
    df: DataFrame, columns: Sequence[str], output_col: str, *, row_id: str
) -> tuple[DataFrame, int]:
    """Rank rows ascending from 1, giving ties their mean rank. Also return the ranked row count.

    Rows with a null or NaN get no rank. Only distinct values are sorted, so even a very frequent
    value adds just one row to the sort.
    """
    ranks, ranked_count = value_ranks(df, columns, output_col)
    return skew_aware_join(df, ranks.drop("ties"), columns, row_id=row_id), ranked_count


def rank_transform(
    df: DataFrame, input_col: str, output_col: str, *, row_id: str
) -> DataFrame:
    """Add each value's exact percentile rank, e.g. 1, 2, 2, 9 map to 0.25, 0.625, 0.625, 1."""
    ranked, count = average_rank(df, [input_col], "_rank", row_id=row_id)
    return ranked.withColumn(output_col, F.try_divide("_rank", F.lit(count))).drop(
        "_rank"
    )


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, numbered from 1. Each task emits at most ``n``."""
    return number_rows(df.orderBy(*order_by).limit(n), order_by, output_col)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    output_col: str,
    *,
    row_id: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    A partial top-n over salted groups runs first, so the final task for a group of any size
    receives at most ``n`` rows per salt value.
    """
    salt = F.pmod(F.hash(row_id), F.lit(get_shuffle_partitions(df.sparkSession)))
    for partition_cols in ([*group_cols, salt], group_cols):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        df = df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)
    return df.withColumn(output_col, F.col(output_col).cast("bigint"))
