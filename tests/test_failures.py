"""Test that results stay exact after mid-task failures and loss of shuffle output."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from siterank.operators.joins import skew_aware_join, checkpoint_with_size
from siterank.operators.ordering import number_rows, rank_transform
from tests.support import collect_as_dict

NUM_ROWS = 3000


@pytest.fixture
def flaky(spark):
    """Return IDs with a hot key; each task's first attempt fails after emitting all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    ids_df = spark.range(0, NUM_ROWS, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    return ids_df.withColumn("key", F.greatest(F.col("id"), F.lit(NUM_ROWS // 3 - 1)))


def unregister_all_shuffle_output(spark):
    """Unregister all shuffle map output, as the scheduler does on executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_row_count_excludes_failed_task_attempts(flaky):
    assert checkpoint_with_size(flaky).count == NUM_ROWS


def test_salted_join_does_not_drop_or_duplicate_rows(spark, flaky, at_scale):
    lookup_df = spark.range(NUM_ROWS).select(
        F.col("id").alias("key"), F.col("id").alias("found")
    )
    joined_df = skew_aware_join(flaky, lookup_df, ["key"], row_id="id", how="inner")
    assert collect_as_dict(joined_df, "id", "found") == {
        id: max(id, NUM_ROWS // 3 - 1) for id in range(NUM_ROWS)
    }


def test_row_numbers_and_ranks_are_stable_after_shuffle_output_loss(
    spark, flaky, at_scale
):
    numbered_df = number_rows(flaky, [F.desc("id")], "place")
    ranked_df = rank_transform(numbered_df, "key", "rank", row_id="id").select(
        "id", "place", "rank"
    )
    expected = {
        (id, NUM_ROWS - id, (500.5 if id < 1000 else id + 1) / NUM_ROWS)
        for id in range(NUM_ROWS)
    }
    assert set(ranked_df.collect()) == expected
    unregister_all_shuffle_output(spark)
    assert set(ranked_df.collect()) == expected
