"""Checkpoints and scratch folders, kept on shared storage to survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SETUP_LOCK = threading.Lock()


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, ready for checkpoints.

    A single-machine session that names none gets a temporary folder for the life of the process.
    On a cluster the setting is required, because executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        current_folder = sc.getCheckpointDir()
        folder = spark.conf.get("spark.checkpoint.dir", None) or current_folder
        if not folder:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = _create_temp_folder()
        if (
            not current_folder
            or urlparse(folder).path.rstrip("/") not in current_folder
        ):
            sc.setCheckpointDir(folder)
    return folder


def _create_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="siterank-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{ensure_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregates in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(rows.observe(observation, *agg_exprs)), observation.get
