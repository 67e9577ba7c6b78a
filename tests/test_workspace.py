"""Test that intermediate results are written to the cluster's shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import (
    checkpoint_with_aggregates,
    scratch_folder,
    ensure_checkpoint_folder,
)


def make_mock_session(master, checkpoint_dir=None):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_scratch_folder_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df, aggregates = checkpoint_with_aggregates(spark.range(10), total=F.sum("id"))
    assert (df.count(), aggregates) == (10, {"total": 45})
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert Path(scratch_folder(spark, "trial")).parent == Path(checkpoint_dir)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_session("yarn", "hdfs:///shared")
    assert ensure_checkpoint_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_folder(make_mock_session("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(ensure_checkpoint_folder(make_mock_session("local[2]"))).is_dir()


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
