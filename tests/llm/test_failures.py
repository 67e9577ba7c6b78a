"""Test that results are unaffected by task failures and lost shuffle output."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext

from siterank.llm.substring_dedup import remove_duplicate_substrings
from siterank.llm.tasks import checkpoint_and_release_shuffles, sum_over_partitions
from tests.test_failures import unregister_all_shuffle_output


@pytest.fixture
def flaky(spark):
    """Return synthetic documents sharing a passage; each task fails once after yielding its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    docs = spark.range(0, 100, 1, 2).selectExpr(
        "id AS doc_id", "concat(id, ' a b c d') AS text"
    )
    return docs.mapInArrow(fail_first_attempt, docs.schema)


def test_sum_excludes_failed_task_attempts(flaky):
    def count_rows(batches):
        return np.array([sum(map(len, batches))])

    assert sum_over_partitions(flaky, count_rows, 1).tolist() == [100]


def test_blocks_and_checkpoints_survive_shuffle_output_loss(spark, flaky):
    deduped_df = remove_duplicate_substrings(flaky, 4, 2).select("doc_id", "n_removed")
    checkpointed_df = checkpoint_and_release_shuffles(deduped_df)
    expected = [(doc_id, 4 * (doc_id > 0)) for doc_id in range(100)]
    assert sorted(deduped_df.collect()) == expected
    unregister_all_shuffle_output(spark)
    assert sorted(deduped_df.collect()) == sorted(checkpointed_df.collect()) == expected
