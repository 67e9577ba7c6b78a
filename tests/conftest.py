"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest

from siterank.runtime.session import configured
from tests import awkward
from tests.support import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force large-table code paths: no broadcast, many partitions, quantile range narrowing."""
    monkeypatch.setattr("siterank.operators.quantiles.VALUES_PER_TASK", 20)
    monkeypatch.setattr("siterank.operators.joins.TINY_BYTES", -1)
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, conf):
        yield


@pytest.fixture(params=["small", "at_scale"])
def at_any_scale(request):
    """Parametrize a test over the small-table and large-table code paths."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
