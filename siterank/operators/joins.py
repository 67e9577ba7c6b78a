"""An equi-join that handles skewed join keys by broadcasting or salting."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from siterank.functions.numeric import sum_columns, constant_array
from siterank.runtime.session import get_broadcast_threshold, get_shuffle_partitions
from siterank.runtime.workspace import checkpoint_with_aggregates

FIELD_BYTES = 8
# Tables up to this measured size are broadcast even if automatic broadcasting is disabled.
TINY_BYTES = 8 * 1024

# Keys are counted per hash slot. More slots mean fewer cold keys are replicated with a hot key.
_SLOTS_PER_TASK = 16
_MAX_SLOTS = 65_536
# Salting fewer rows than this would replicate the other side for no benefit.
_MIN_ROWS_PER_SALT = 100


@dataclass(frozen=True)
class SizedTable:
    """A DataFrame with measured, not estimated, upper bounds on its row count and size in bytes."""

    rows: DataFrame
    count: int
    size: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's broadcast join threshold."""
        threshold = get_broadcast_threshold(self.rows.sparkSession)
        return self.size <= (threshold if threshold >= 0 else TINY_BYTES)

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.rows) if self.fits_broadcast else self.rows


def checkpoint_with_size(df: DataFrame) -> SizedTable:
    """Checkpoint a DataFrame and measure its row count and size in the same pass."""
    checkpointed, stats = checkpoint_with_aggregates(
        df, count=F.count("*"), size=F.sum(estimate_row_bytes(df))
    )
    return SizedTable(checkpointed, stats["count"], stats["size"] or 0)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's uncompressed size, using a loose upper bound for nested columns."""
    sizes = [F.lit(FIELD_BYTES * (len(df.columns) + 1))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.zeroifnull(F.octet_length(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(
                F.zeroifnull(F.octet_length(F.to_json(field.name))) * FIELD_BYTES
            )
    return sum_columns(sizes)


def skew_aware_join(
    facts: DataFrame,
    table: DataFrame | SizedTable,
    join_keys: Sequence[str],
    *,
    row_id: str,
    how: str = "left",
    null_safe: bool = False,
    where: Column | None = None,
    hot_keys: bool = True,
) -> DataFrame:
    """Join ``table`` onto ``facts`` so that no task receives all the rows of a hot key.

    The table is broadcast if its measured size allows, which avoids shuffling the facts. Otherwise
    hot keys in the facts are salted by ``row_id``, and only the table rows for those keys are
    replicated. An inner join also salts the table's own hot keys.

    Args:
        facts: The left side, whose keys may be skewed. Detecting hot keys costs one extra scan.
        table: The right side. Its non-key column names must differ from those of ``facts``.
        join_keys: Columns to join on, present on both sides.
        row_id: A column of ``facts`` that varies within a key. Hashing it instead of using a random
            salt sends a row to the same task when its stage is retried.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: Whether null keys match each other.
        where: An additional join condition on the columns of both sides.
        hot_keys: Whether the keys may be skewed. If false, skew detection and salting are skipped,
            and a downstream aggregation on the join keys can reuse the join's shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A balanced join cannot be of type {how}")
    if not isinstance(table, SizedTable):
        table = checkpoint_with_size(table)
    right, salt_cols = table.for_join, []
    if hot_keys and not table.fits_broadcast:
        salt_cols.append("_fact_salt")
        facts, right = _add_salt(
            facts, right, salt_cols[-1], [row_id], _tasks_per_key(facts, join_keys)
        )
        if how == "inner":
            salt_cols.append("_table_salt")
            num_salts = _tasks_per_key(table.rows, join_keys)
            right, facts = _add_salt(
                right, facts, salt_cols[-1], table.rows.columns, num_salts
            )

    right_aliases = {key: f"_twin_{key}" for key in [*join_keys, *salt_cols]}
    equal = F.equal_null if null_safe else operator.eq
    conditions = [
        equal(F.col(key), F.col(alias)) for key, alias in right_aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    joined = facts.join(
        right.withColumnsRenamed(right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*salt_cols, *right_aliases.values())


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    salt_col: str,
    hash_cols: Sequence[str],
    num_salts: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side by hash and replicate the other side's rows once per salt value."""
    return (
        skewed_df.withColumn(salt_col, F.pmod(F.hash(*hash_cols), num_salts)),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _tasks_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column:
    """Return the number of salts a key needs so that none exceeds half an average task's rows."""
    num_tasks = get_shuffle_partitions(df.sparkSession)
    num_slots = min(num_tasks * _SLOTS_PER_TASK, _MAX_SLOTS)
    # Equal numbers of different types hash differently, so cast both sides to this side's types.
    typed_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in join_keys]
    slot = F.pmod(F.xxhash64(*typed_keys), F.lit(num_slots)).cast("int")
    slot_counts = dict(df.groupBy(slot).count().collect())
    rows_per_salt = max(sum(slot_counts.values()) / (2 * num_tasks), _MIN_ROWS_PER_SALT)
    return constant_array(
        [math.ceil(slot_counts.get(s, 1) / rows_per_salt) for s in range(num_slots)],
        "int",
    )[slot]
