"""Tests for name resolution and lookup cache maintenance."""

from __future__ import annotations

import pytest

from siterank.jobs import geocoding as jobs
from siterank.plans import geocoding
from siterank.runtime import files
from siterank.settings import RESERVOIR_LOOKUP
from siterank.sources.inputs import Inputs
from siterank.sources.lookup_cache import LookupCache
from siterank.sources.schemas import GAZETTEER, RESERVOIR_POINTS, Table
from tests.awkward import write_table
from tests.support import (
    collect_as_dict,
    read_csv_rows,
    read_file_contents,
    make_df,
    write_uncommitted_task_output,
    plan_of,
    stopping,
)

NAMES = Table("names", {"label": "string"})
EDGE_CASE_NAME = ' "Dos",\nlíneas\xa0'
HITS = [
    ("encoro Bao, España", 3, 42.0, -7.0),
    ("encoro Bao, España", 3, 42.0, -7.0),
    ("encoro Bao, España", 5, 1.0, 1.0),
    ("presa Bao, España", 1, 2.0, 2.0),
    ("Lago, España", 1, 3.0, 3.0),
    ("Embalse Lago, España", 1, 4.0, 4.0),
    (f"pantano {EDGE_CASE_NAME}, España", 1, 5.0, 5.0),
    ("embalse Failed, España", 1, 6.0, 6.0),
    ("embalse Known, España", 1, 7.0, 7.0),
]


@pytest.fixture
def inputs(spark, tmp_path):
    names = ["Bao", "Bao", "Lago", EDGE_CASE_NAME, "Failed", "", None]
    write_table(tmp_path, NAMES, [(name,) for name in names])
    write_table(tmp_path, GAZETTEER, HITS)
    return Inputs(spark, str(tmp_path))


@pytest.fixture
def cache(spark, tmp_path):
    lookup_cache = LookupCache(spark, str(tmp_path / "cache"))
    rows = [("Failed", None, None), ("Known", 9.0, 9.0), ("Lost", 1.0, None)]
    lookup_cache.save(make_df(spark, RESERVOIR_POINTS.ddl, rows))
    return lookup_cache


def test_resolve_names_uses_first_matching_prefix_and_skips_bare_name(inputs):
    names_df = geocoding.distinct_names(inputs.read(NAMES), "label")
    resolved_df = geocoding.resolve_names(
        names_df, inputs.read(GAZETTEER), RESERVOIR_LOOKUP
    )
    assert collect_as_dict(resolved_df, "nombre", "word", "attempts", "lat") == {
        "Bao": ("encoro", 2, 42.0),
        "Lago": (None, 6, None),
        EDGE_CASE_NAME: ("pantano", 6, 5.0),
        "Failed": ("embalse", 1, 6.0),
    }


def test_geocode_is_incremental_and_idempotent(inputs, cache):
    first_run = jobs.geocode(inputs, NAMES, "label", cache.path, reservoirs=True)
    assert (first_run.new, first_run.cached, first_run.total, first_run.unresolved) == (
        3,
        3,
        6,
        2,
    )
    assert collect_as_dict(cache.read(), "nombre", "lat") == collect_as_dict(
        first_run.rows, "nombre", "lat"
    )
    assert collect_as_dict(cache.read(), "nombre", "lat")["Failed"] is None

    contents_before = read_file_contents(cache.path)
    second_run = jobs.geocode(inputs, NAMES, "label", cache.path, reservoirs=True)
    assert (second_run.new, second_run.cached) == (0, 6)
    assert read_file_contents(cache.path) == contents_before


def test_gazetteer_is_not_read_when_all_names_are_cached(spark, inputs, cache):
    unreadable_df = inputs.read(GAZETTEER).filter("raise_error('looked up') IS NULL")
    names_df = make_df(spark, "nombre string", [("Failed",), ("Known",)])
    assert jobs.extend_cache(cache, names_df, unreadable_df, RESERVOIR_LOOKUP).new == 0


def test_geocode_creates_missing_cache(spark, inputs, tmp_path):
    cache_dir = tmp_path / "not" / "there"
    jobs.geocode(inputs, NAMES, "label", str(cache_dir))
    lat_by_name = {row["nombre"]: row["lat"] for row in read_csv_rows(cache_dir)}
    assert lat_by_name == {"Bao": "", "Lago": "3.0", EDGE_CASE_NAME: "", "Failed": ""}


@pytest.mark.parametrize("after_a_file", [False, True])
def test_interrupted_run_recovers_without_data_loss_or_duplicates(
    inputs, cache, monkeypatch, after_a_file
):
    monkeypatch.setattr("siterank.sources.lookup_cache._NAMES_PER_FILE", 1)
    write_uncommitted_task_output(cache.path, "Bao")
    with stopping(files, "rename", after_a_file):
        jobs.geocode(inputs, NAMES, "label", cache.path, reservoirs=True)
    jobs.geocode(inputs, NAMES, "label", cache.path, reservoirs=True)
    cached_names = sorted(row["nombre"] for row in read_csv_rows(cache.path))
    assert cached_names == [EDGE_CASE_NAME, "Bao", "Failed", "Known", "Lago", "Lost"]


def test_retry_updates_only_failed_lookups_and_is_idempotent(inputs, cache):
    assert collect_as_dict(
        jobs.retry_failed(inputs, cache.path), "nombre", "lat", "action"
    ) == {
        "Failed": (6.0, "repaired"),
        "Known": (9.0, "kept"),
        "Lost": (None, "unresolved"),
    }
    cached_rows = sorted(
        (row["nombre"], row["lon"]) for row in read_csv_rows(cache.path)
    )
    assert cached_rows == [("Failed", "6.0"), ("Known", "9.0"), ("Lost", "")]
    contents_before = read_file_contents(cache.path)
    jobs.retry_failed(inputs, cache.path)
    assert read_file_contents(cache.path) == contents_before


def test_interrupted_retry_preserves_data_and_unaffected_files(inputs, tmp_path):
    cache_dir = tmp_path / "two files"
    cache_dir.mkdir()
    (cache_dir / "a.csv").write_text("nombre,lat,lon\nFailed,,\nLost,,\n")
    (cache_dir / "b.csv").write_text("nombre,lat,lon\nKnown,9,9\n")
    contents_before = read_file_contents(cache_dir)
    with stopping(files, "rename"):
        jobs.retry_failed(inputs, str(cache_dir))
    assert read_file_contents(cache_dir) == contents_before
    jobs.retry_failed(inputs, str(cache_dir))
    cached_rows = sorted(
        (row["nombre"], row["lat"]) for row in read_csv_rows(cache_dir)
    )
    assert cached_rows == [("Failed", "6.0"), ("Known", "9"), ("Lost", "")]


def test_single_file_cache_remains_a_single_file(inputs, tmp_path):
    cache_file = tmp_path / "cache.csv"
    cache_file.write_text("nombre,lat,lon\nFailed,,\n")
    assert (
        jobs.geocode(
            inputs, NAMES, "label", str(cache_file), reservoirs=True
        ).rows.count()
        == 4
    )
    jobs.retry_failed(inputs, str(cache_file))
    cached_rows = sorted((row["nombre"], row["lat"]) for row in read_csv_rows(tmp_path))
    assert cached_rows == [
        (EDGE_CASE_NAME, "5.0"),
        ("Bao", "42.0"),
        ("Failed", "6.0"),
        ("Lago", ""),
    ]


def test_gazetteer_is_filtered_by_semi_join_before_shuffle(spark, inputs):
    names_df = make_df(spark, "nombre string", [("Bao",)])
    plan = plan_of(
        geocoding.resolve_names(names_df, inputs.read(GAZETTEER), RESERVOIR_LOOKUP)
    )
    assert "LeftSemi" in plan.rpartition("Exchange hashpartitioning")[2]
