"""Verify that every deterministic query returns the same rows as its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from unittest.mock import patch

import pytest

from siterank.queries.catalog import discover_queries
from tests import awkward
from tests.support import (
    assert_same_rows,
    get_data_folder,
    plan_of,
    run_sql,
    capture_plans,
)

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), f"{name.upper()}_SQL", None
        )
    )
}
# Together, these queries exercise nearly all of the library.
BROAD_COVERAGE_QUERIES = (
    "rank_sites_from_raw",
    "describe_indicators",
    "launch_corridors",
    "drought_link_coverage",
    "campaign_audience",
    "parameter_failure_rates",
    "retry_failed_lookups",
)
# Physical operators that compare all pairs of rows or execute outside the JVM.
DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def concurrent_comparisons(spark, request, data_dir):
    """Compare the selected queries with their SQL concurrently, since each spends most of its time waiting."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]

    def compare_with_sql(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_same_rows(result_df.toArrow(), run_sql(SQL_STATEMENTS[name], data_dir))
        return plan_of(result_df)

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(compare_with_sql, name) for name in query_names}


def assert_scalable_plan(plan):
    assert not [operator for operator in DISALLOWED_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def on_shared(spark, request):
    return concurrent_comparisons(spark, request, get_data_folder("sf0.01"))


@pytest.fixture(scope="module")
def on_empty(spark, request, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in awkward.TABLES:
        awkward.write_table(data_dir, table, [])
    return concurrent_comparisons(spark, request, str(data_dir))


@pytest.fixture(scope="module")
def on_awkward(spark, request, awkward_folder):
    """Compare queries on edge-case data, also failing if a checkpointed plan uses a disallowed operator."""
    dataframe_cls = type(spark.range(0))

    def checkpoint_and_check_plan(df, checkpoint=dataframe_cls.checkpoint):
        checkpointed_df = checkpoint(df)
        assert_scalable_plan(plan_of(df))
        return checkpointed_df

    with patch.object(dataframe_cls, "checkpoint", checkpoint_and_check_plan):
        return concurrent_comparisons(spark, request, awkward_folder)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_shared_tables(on_shared, name):
    on_shared[name].result()


@pytest.mark.parametrize("name", BROAD_COVERAGE_QUERIES)
def test_matches_sql_on_large_table_code_paths(spark, name, awkward_folder, at_scale):
    expected = run_sql(SQL_STATEMENTS[name], awkward_folder)
    assert_same_rows(QUERIES[name](spark, awkward_folder).toArrow(), expected)


@pytest.mark.parametrize("name", BROAD_COVERAGE_QUERIES)
def test_matches_sql_on_empty_tables(on_empty, name):
    on_empty[name].result()


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_scalable_plans(on_awkward, name):
    assert_scalable_plan(on_awkward[name].result())


@pytest.mark.parametrize("name", ["rank_transform", "drought_histograms"])
def test_sections_are_joined_only_once(spark, name, awkward_folder, at_scale):
    _, plans = capture_plans(spark, lambda: QUERIES[name](spark, awkward_folder))
    physical_plans = plans.split("== Physical Plan ==")
    assert (
        sum("FileScan parquet [seccion_censal" in plan for plan in physical_plans) == 1
    )
