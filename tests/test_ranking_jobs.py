"""Tests for the file-based jobs that publish, audit, revise and rebuild the ranking."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from siterank.jobs import ranking as jobs
from siterank.jobs import rebuild, revisions
from siterank.plans import reservoirs
from siterank.plans.ranking import SECTION
from siterank.sources.inputs import Inputs
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.schemas import (
    PUBLISHED_RANKING,
    RESERVOIR_LEVELS,
    TOWN_CODE,
    TOWN_DROUGHT,
)
from tests.awkward import write_table
from tests.support import (
    collect_as_dict,
    read_csv_rows,
    read_file_contents,
    make_df,
    stopping,
    capture_plans,
)


@pytest.fixture
def inputs(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


def read_section_ids(path):
    return [row[SECTION] for row in read_csv_rows(path)]


def collect_sections_by_rank(ranked_df, rank_col="puesto"):
    return [
        section
        for _, section in sorted(collect_as_dict(ranked_df, rank_col, SECTION).items())
    ]


def test_ranking_is_published_in_order_and_overwritten_on_rerun(
    inputs, tmp_path, at_scale
):
    jobs.rank_sites(inputs, str(tmp_path))
    published = jobs.rank_sites(inputs, str(tmp_path), top_n=7)
    rows = read_csv_rows(tmp_path / "ranking.csv")
    assert list(rows[0]) == list(PUBLISHED_RANKING.columns)
    assert read_section_ids(tmp_path / "ranking.csv") == collect_sections_by_rank(
        published.ranking
    )
    assert read_csv_rows(tmp_path / "top.csv") == rows[:7]
    assert len(list(tmp_path.glob("ranking.csv/*.csv"))) > 1
    assert published.sections == len(rows) == 900
    assert (
        published.imputed == sum(row["sequia_imputada"] == "true" for row in rows) > 0
    )


def test_top_sections_writes_single_file(inputs, tmp_path):
    top_df = jobs.top_sections(inputs, str(tmp_path), top_n=120)
    assert read_section_ids(tmp_path / "top.csv") == collect_sections_by_rank(top_df)
    assert top_df.count() == 120 and len(list(tmp_path.glob("top.csv/*.csv"))) == 1


def test_audit_writes_tables_without_modifying_ranking(spark, inputs, tmp_path):
    published_dir = tmp_path / "published"
    audit_dir = tmp_path / "audit"
    jobs.rank_sites(inputs, str(published_dir))
    files_before = read_file_contents(published_dir)
    summary = jobs.audit_ranking(spark, str(published_dir), str(audit_dir)).first()
    assert read_file_contents(published_dir) == files_before
    assert {table.stem: len(read_csv_rows(table)) for table in audit_dir.iterdir()} == {
        "indicator_contribution": 6,
        "describe_indicators": 7,
        "drought_histograms": 120,
        "region_representation": 5,
        "top_concentration": summary["top_towns"],
    }


def test_revisions_are_published(inputs, tmp_path):
    changes_df = revisions.apply_revisions(inputs, str(tmp_path))
    assert read_section_ids(tmp_path / "ranking.csv") == collect_sections_by_rank(
        changes_df, "new_puesto"
    )
    assert (
        read_section_ids(tmp_path / "top.csv")
        != collect_sections_by_rank(changes_df, "old_puesto")[:50]
    )


def test_upsert_ignores_replayed_and_stale_revisions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TOWN_CODE)
    rows = [
        (1, 1, 1, 5.0),
        (4, 1, 1, None),
        (2, None, 1, 1.0),
        (3, None, 1, 2.0),
        (5, 1, 2, 3.0),
    ]
    stored_df = revisions.upsert_lines(table, make_df(spark, TOWN_DROUGHT.ddl, rows))
    assert collect_as_dict(stored_df, "line_no", "puntuacion_sequia") == {
        4: None,
        3: 2.0,
        5: 3.0,
    }
    files_before = read_file_contents(tmp_path)
    for replayed_rows in (rows, rows[:1]):
        revisions.upsert_lines(table, make_df(spark, TOWN_DROUGHT.ddl, replayed_rows))
    assert read_file_contents(tmp_path) == files_before


def test_pipeline_validates_all_inputs_before_any_stage(inputs, tmp_path):
    invalid_inputs = inputs.with_paths(
        gazetteer="/no/gazetteer.csv", census_sections="/no/sections.csv"
    )
    with pytest.raises(FileNotFoundError, match="/no/gazetteer.csv, /no/sections.csv"):
        rebuild.rank_from_raw(
            invalid_inputs, str(tmp_path / "out"), str(tmp_path / "cache")
        )
    assert not list(tmp_path.iterdir())


def test_pipeline_validates_last_input_schema_before_any_stage(inputs, tmp_path):
    regions_path = tmp_path / "regions.csv"
    regions_path.write_text("codauto,ccaa\n")
    invalid_inputs = inputs.with_paths(region_indicators=str(regions_path))
    with pytest.raises(ValueError, match="estres_hidrico"):
        rebuild.rank_from_raw(
            invalid_inputs, str(tmp_path / "out"), str(tmp_path / "cache")
        )
    assert list(tmp_path.iterdir()) == [regions_path]


def test_rebuild_rejects_overwriting_its_input(inputs, tmp_path):
    input_path = tmp_path / "town_indicators.csv"
    input_path.write_text("cpro,cmun,generacion_norm,no_potabilidad\n")
    with pytest.raises(ValueError, match="replace the input"):
        rebuild.rebuild_town_tables(
            inputs.with_paths(town_indicators=str(input_path)),
            str(tmp_path),
            str(tmp_path / "cache"),
        )


def test_restarted_pipeline_gives_same_outputs_and_reuses_cached_lookups(
    inputs, tmp_path
):
    def run_pipeline(name):
        rebuild.rank_from_raw(
            inputs, str(tmp_path / name), str(tmp_path / f"{name}-cache")
        )
        return read_section_ids(tmp_path / name / "ranking.csv")

    with stopping(rebuild, "publish_drought"):
        run_pipeline("stopped")
    cache_before = read_file_contents(tmp_path / "stopped-cache")
    assert run_pipeline("stopped") == run_pipeline("unbroken")
    assert (
        cache_before and read_file_contents(tmp_path / "stopped-cache") == cache_before
    )
    output_tables = {table.stem for table in (tmp_path / "stopped").iterdir()}
    assert output_tables == {
        "water_quality",
        "town_indicators",
        "town_drought",
        "ranking",
        "top",
    }


def test_pipeline_validates_inputs_once_and_scans_reservoir_levels_once(
    spark, inputs, tmp_path
):
    output_dir = str(tmp_path / "out")
    cache_dir = str(tmp_path / "cache")
    with patch.object(
        Inputs, "check", autospec=True, side_effect=Inputs.check
    ) as check_spy:
        _, plans = capture_plans(
            spark, lambda: rebuild.rank_from_raw(inputs, output_dir, cache_dir).ranking
        )
    physical_plans = plans.split("== Physical Plan ==")
    plan_lines = [
        line
        for plan in physical_plans
        for line in plan.rpartition("Initial Plan")[2].splitlines()
    ]
    assert (
        sum("FileScan" in line and "embalse_nombre" in line for line in plan_lines) == 1
    )
    assert check_spy.call_count == 1


def test_verification_validates_inputs_once_and_joins_rebuilt_towns_once(
    spark, inputs, tmp_path
):
    output_dir = str(tmp_path / "out")
    cache_dir = str(tmp_path / "cache")
    with patch.object(
        Inputs, "check", autospec=True, side_effect=Inputs.check
    ) as check_spy:
        _, plans = capture_plans(
            spark, lambda: rebuild.verify_rebuilt_towns(inputs, output_dir, cache_dir)
        )
    (comparison_plan,) = [
        plan for plan in plans.split("== Physical Plan ==") if "FullOuter" in plan
    ]
    initial_plan = comparison_plan.rpartition("Initial Plan")[2]
    assert (
        initial_plan.count("FullOuter"),
        initial_plan.count("Scan ExistingRDD"),
        check_spy.call_count,
    ) == (1, 2, 1)


def test_out_of_period_rows_are_geocoded_but_excluded_from_risk(inputs, tmp_path):
    # Synthetic readings, some with deliberately unparseable values.
    readings = [
        ("Kept", "1/2/2020 0:00:00", "25"),
        ("Kept", "1/2/2020 0:00:00", "25"),
        ("Kept", "1/2/1999 0:00:00", "100"),
        ("Kept", "soon", "100"),
        ("Old", "1/2/1999 0:00:00", "50"),
        ("Undated", None, "50"),
        ("Unreadable", "1/2/2020 0:00:00", "half"),
        ("", "1/2/2020 0:00:00", "50"),
        (None, "1/2/2020 0:00:00", "50"),
    ]
    rows = [
        (n, None, name, day, "100", level, None)
        for n, (name, day, level) in enumerate(readings)
    ]
    write_table(tmp_path, RESERVOIR_LEVELS, rows)
    inputs = inputs.with_paths(reservoir_levels=RESERVOIR_LEVELS.parquet_in(tmp_path))
    levels_df = reservoirs.load_levels(inputs.read(RESERVOIR_LEVELS), all_names=True)
    risks = collect_as_dict(
        reservoirs.storage_risk(levels_df), "embalse_nombre", "riesgo_sequia"
    )
    assert risks == {"Kept": 0.75, "Old": None, "Undated": None, "Unreadable": None}
    rebuild.rebuild_town_tables(inputs, str(tmp_path / "out"), str(tmp_path / "cache"))
    assert sorted(row["nombre"] for row in read_csv_rows(tmp_path / "cache")) == sorted(
        risks
    )


def test_empty_ranking_is_published_with_zero_counts(spark, tmp_path):
    published = jobs.publish_ranking(
        make_df(spark, PUBLISHED_RANKING.ddl, []), str(tmp_path)
    )
    assert (published.sections, published.imputed) == (0, 0)
    assert (
        read_csv_rows(tmp_path / "ranking.csv")
        == read_csv_rows(tmp_path / "top.csv")
        == []
    )


def test_imputation_pipeline_flags_predictions_and_preserves_measured_scores(
    inputs, tmp_path
):
    output_dir = tmp_path / "filled"
    cache_dir = str(tmp_path / "cache")
    baseline_df = rebuild.rank_from_raw(
        inputs, str(tmp_path / "plain"), cache_dir
    ).ranking
    baseline_scores = collect_as_dict(baseline_df, SECTION, "puntuacion_final")
    cache_before = read_file_contents(cache_dir)
    result = rebuild.rank_from_raw_filled(inputs, str(output_dir), cache_dir, top_n=200)
    assert read_file_contents(cache_dir) == cache_before

    towns = read_csv_rows(output_dir / "town_indicators_filled.csv")
    measured, predicted = (
        [float(town["no_potabilidad"]) for town in towns if town["source"] == source]
        for source in ("measured", "predicted")
    )
    assert len(predicted) == result.predicted_towns
    assert min(measured) <= min(predicted) <= max(predicted) <= max(measured)

    sections = result.ranking.orderBy("puesto").collect()
    assert {row["source"] for row in sections} == {"measured", "predicted", "none"}
    for row in sections:
        assert (row["no_potabilidad_norm"] is None) == (row["source"] == "none")
        expected_baseline = (
            row["puntuacion_final"] if row["source"] == "measured" else None
        )
        assert baseline_scores[row[SECTION]] == pytest.approx(expected_baseline)
    top_sources = [row["source"] for row in read_csv_rows(output_dir / "top.csv")]
    assert top_sources == [row["source"] for row in sections[:200]]
    assert top_sources.count("predicted") == result.predicted_in_top > 0
    assert read_section_ids(output_dir / "ranking.csv") == [
        row[SECTION] for row in sections
    ]


def test_sections_get_source_and_town_indicators_in_single_join(
    spark, inputs, tmp_path
):
    output_dir = tmp_path / "filled"
    cache_dir = str(tmp_path / "cache")
    ranked_df, plans = capture_plans(
        spark,
        lambda: rebuild.rank_from_raw_filled(
            inputs, str(output_dir), cache_dir
        ).ranking,
    )
    physical_plans = plans.split("== Physical Plan ==")
    scoring_plan = [
        plan for plan in physical_plans if "FileScan parquet [seccion_censal" in plan
    ][-1]
    plan_lines = scoring_plan.rpartition("Initial Plan")[2].splitlines()
    assert sum("Join" in line and "cpro" in line for line in plan_lines) == 1

    towns = read_csv_rows(output_dir / "town_indicators_filled.csv")
    source_by_town = {
        (int(town["cpro"]), int(town["cmun"])): town["source"] for town in towns
    }
    for cpro, cmun, source in collect_as_dict(
        ranked_df, SECTION, *TOWN_CODE, "source"
    ).values():
        assert source == source_by_town.get((cpro, cmun), "none")
