"""Helpers for running vectorized code over Arrow batches on executors and returning the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siterank.llm.arrays import lengths_to_offsets, iter_chunk_slices
from siterank.runtime.session import configured
from siterank.runtime.workspace import checkpoint

# Vectorized code uses tens of bytes of memory per byte of text, so keep its input chunks small.
CHUNK_BYTES = 1 << 19
# Fixed per-row overhead, so that even empty rows count toward the size of a chunk or block.
ROW_BYTES = 64
_FEW_SPLITS_BYTES = 64 << 20


def iter_chunks(array: pa.Array, chunk_size: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_size`` bytes or elements without splitting any value.

    Structs are measured by their first field.
    """
    values = array.field(0) if pa.types.is_struct(array.type) else array
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_fn(values).fill_null(0).to_numpy() + ROW_BYTES
    return (
        array[chunk_slice]
        for chunk_slice in iter_chunk_slices(lengths_to_offsets(lengths), chunk_size)
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    compute: Callable[..., Sequence],
    output_schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``output_schema`` (DDL) columns by applying ``compute`` to chunks of ``input_cols``.

    Existing columns with the same names are replaced. Only the input columns leave the JVM.
    """
    spark_schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_size):
                outputs = list(compute(*chunk.flatten()))
                yield pa.record_batch(outputs, schema=arrow_schema).to_struct_array()

    # Marked nondeterministic only to stop Catalyst from rerunning the UDF for a filter on its result.
    computed = F.arrow_udf(process_batches, spark_schema).asNondeterministic()(
        F.struct(*input_cols)
    )
    temp_col = "_" * (1 + max(map(len, df.columns)))
    fields = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return df.withColumn(temp_col, computed).withColumns(fields).drop(temp_col)


def sum_over_partitions(
    df: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Sum the integer vectors of length ``size`` that ``compute`` returns for each partition.

    The aggregation runs on the executors, and integer arithmetic makes it order-independent.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"cell": indices, "value": vector[indices].astype(np.int64)}
        )

    sums = (
        df.mapInArrow(process_partition, "cell long, value long")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def spread(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small to provide one input split per core."""
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        > _FEW_SPLITS_BYTES
    ):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and let Spark delete its upstream shuffle files on completion."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    with configured(df.sparkSession, cleanup_conf):
        cleanup_enabled_df = df.select("*")
    return checkpoint(cleanup_enabled_df)
