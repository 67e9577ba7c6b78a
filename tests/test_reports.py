"""Tests for reports against hand-computed results, using small inputs with nulls or ties."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from siterank.plans import (
    audit,
    drought,
    gap_fill,
    geocoding,
    indicators,
    markets,
    quality,
    ranking,
    releases,
    reservoirs,
    samples,
    scenarios,
)
from siterank.settings import RankingModel
from siterank.sources import schemas
from tests.support import make_df

KM = 1 / 111.19492664455873
SCORED_SCHEMA = (
    "seccion_censal string, municipio string, ccaa string, codauto long, cpro long, cmun long, "
    "latitud double, longitud double, ccaa_norm double, renta_hogar_norm double, "
    "sequia_imputada boolean, puntuacion_final double"
)
READINGS_SCHEMA = (
    "line_no long, comunidad_autonoma string, ciudad string, fecha date, "
    "tipo_de_analisis string, valor_cuantificado double"
)
PLACES_SCHEMA = "town_id long, lat double, lon double, cpro long, cmun long, codauto long, municipio string"


def assert_rows(df, *expected):
    """Assert that df has the expected rows, ignoring order; leading values must determine the sort."""
    actual = sorted(map(tuple, df.collect()), key=repr)
    assert actual == [pytest.approx(row) for row in sorted(expected, key=repr)]


@pytest.fixture
def scored(spark):
    """Return scored sections where b, c and d tie, so the top three are a, b and c."""
    rows = [
        ("a", "Añón", "Norte", 1, 1, 1, 40.1, -0.1, 1.0, 0.8, False, 0.9),
        ("b", " añón", "Sur", 2, 2, 1, 40.2, -0.25, 0.2, 0.8, True, 0.5),
        ("c", None, "Norte", 1, None, 7, 40.25, 0.0, 1.0, 0.0, False, 0.5),
        ("d", "Zuera", None, None, 3, 3, None, 1.0, None, 0.4, False, 0.5),
        ("e", "Otro", "Este", 3, 1, 1, 40.0, -0.2, 0.2, None, False, None),
    ]
    return make_df(spark, SCORED_SCHEMA, rows)


@pytest.fixture
def readings(spark):
    day1, day2 = date(2023, 2, 1), date(2023, 2, 2)
    rows = [
        (1, None, "AÑÓN", day1, "Plomo", 5.0),
        (2, "Norte", "AÑÓN", day1, "PH", None),
        (3, "Sur", "AÑÓN", day1, "Plomo", 11.0),
        (4, "Norte", "AÑÓN", day2, "Plomo", 10.0),
        (5, None, "ANON", day1, "Plomo", 12.0),
        (6, "Norte", "ZUERA", None, "Plomo", 99.0),
    ]
    return make_df(spark, READINGS_SCHEMA, rows)


def test_indicator_contribution_ignores_nulls_per_indicator(scored):
    assert_rows(
        audit.indicator_contribution(
            scored, {"ccaa_norm": 0.25, "renta_hogar_norm": 0.75}
        ),
        ("ccaa_norm", 0.25, 0.6, 0.15, 2 / 7),
        ("renta_hogar_norm", 0.75, 0.5, 0.375, 5 / 7),
    )


def test_region_representation_reports_top_counts_and_score_advantage(scored):
    assert_rows(
        audit.region_representation(scored, ranking.top(scored, 3)),
        ("Norte", 1.0, 2, 2, 0.0, 0.4),
        ("Sur", 0.2, 1, 1, 0.18, 0.4),
        ("Este", 0.2, 1, 0, 0.18, 0.4),
    )


def test_top_concentration_drops_null_town_names_without_replacing_them(scored):
    concentration_df = audit.top_concentration(ranking.top(scored, 3))
    assert_rows(concentration_df, ("Norte", "Añón", 1, 0.9), ("Sur", " añón", 1, 0.5))


def test_summarize_towns_aggregates_by_town_code(scored):
    assert_rows(
        markets.summarize_towns(scored, 3),
        (1, 1, "Añón", 2, 1, 1, 0.9, 1, "a", 0.9),
        (2, 1, " añón", 1, 1, 1, 0.5, 2, "b", 0.5),
        (3, 3, "Zuera", 1, 1, 0, 0.5, 4, "d", 0.5),
    )


def test_map_grid_floors_cell_indices(scored):
    cells_df = audit.map_grid(scored, n=2)
    assert_rows(cells_df, (160, -1, 3, 2, 2, 0.7, 0.9), (161, 0, 1, 1, 0, 0.5, 0.5))


def test_measurement_coverage_joins_on_normalized_name(scored, readings):
    assert_rows(
        audit.measurement_coverage(scored, readings, 3),
        (1, 2, 1, 1, 2, 1, 1),
        (2, 1, 1, 0, 1, 1, 0),
        (3, 1, 0, 0, 0, 0, 0),
        (None, 1, 0, 0, 0, 0, 0),
    )


def test_reconcile_names_includes_names_from_both_sources(scored, readings):
    assert_rows(
        quality.reconcile_names(readings, scored),
        ("AÑÓN", 2, 2, "ambiguous", None, None),
        ("ANON", 0, 1, "not_registered", None, None),
        ("ZUERA", 1, 0, "not_sampled", 3, 3),
        ("OTRO", 1, 0, "not_sampled", 1, 1),
    )


def test_failures_count_once_per_sample_under_its_first_region(spark, readings):
    limits_df = make_df(
        spark, schemas.PARAMETER_LIMITS.ddl, [("Plomo", None, 10.0), ("PH", 6.5, 9.5)]
    )
    assert_rows(
        samples.failure_rates(readings, limits_df),
        ("Norte", 2023, "Plomo", 2, 0, 1, 0.5, 1),
        ("Norte", 2023, "PH", 1, 1, 0, None, 0),
        (None, 2023, "Plomo", 1, 0, 1, 1.0, 1),
    )


def test_join_coverage_is_null_safe_and_uses_first_row_per_key(spark, scored):
    indicator_rows = [
        (2, 1, 1, 0.5, 20.0),
        (1, 1, 1, 0.5, None),
        (3, None, 7, 0.5, 30.0),
    ]
    drought_rows = [
        (1, 2, 1, 4.0),
        (2, 2, 1, 4.0),
        (3, None, 7, 1.0),
        (4, 3, 3, math.nan),
    ]
    coverage_df = ranking.join_coverage(
        scored.drop("ccaa"),
        make_df(spark, schemas.TOWN_INDICATORS.ddl, indicator_rows),
        make_df(spark, schemas.TOWN_DROUGHT.ddl, drought_rows),
        make_df(spark, schemas.REGION_INDICATORS.ddl, [(1, "Norte")]),
    )
    assert_rows(
        coverage_df,
        (1, 2, 2, 1, 1, 2, 1, 0.5),
        (2, 1, 0, 0, 1, 0, 0, 1.0),
        (3, 1, 1, 0, 0, 0, 1, 0.0),
        (None, 1, 0, 0, 0, 0, 0, 0.0),
    )


def test_drought_variants_rank_ties_equally_and_ignore_invalid_log_inputs(spark):
    ddl = "seccion_censal string, codauto long, puntuacion_sequia double"
    features_df = ranking.scale_drought(
        make_df(spark, ddl, zip("abcde", [1] * 5, [0, 3, 3, 15, -1]))
    )
    variants_df = scenarios.rank_drought_variants(
        features_df, RankingModel({"sequia_norm": 1})
    )
    expected_rank = [(0.4, 4, 4), (0.7, 2, 2), (0.7, 3, 3), (1, 1, 1), (0.2, 5, 5)]
    expected_log = [(0, 5, 4), (0.5, 2, 2), (0.5, 3, 3), (1, 1, 1), (0.5, 4, 5)]
    assert_rows(
        variants_df.drop("puntuacion_final"),
        *[
            ("rank", section, *values)
            for section, values in zip("abcde", expected_rank)
        ],
        *[("log", section, *values) for section, values in zip("abcde", expected_log)],
    )


def test_basin_storage_compares_only_consecutive_years(spark):
    ddl = (
        "ambito_nombre string, embalse_nombre string, fecha timestamp_ntz, "
        "agua_total double, agua_actual double"
    )
    rows = [
        ("A", 2020, 10, 2),
        ("A", 2020, 10, 4),
        ("B", 2020, 30, 7),
        ("C", 2020, 0, 5),
    ]
    rows += [("A", 2021, 10, 5), ("B", 2021, 30, None), ("A", 2023, 10, 10)]
    levels_df = make_df(
        spark,
        ddl,
        [
            ("Ebro", name, datetime(year, 6, 1), *volumes)
            for name, year, *volumes in rows
        ],
    )
    assert_rows(
        reservoirs.basin_yearly_storage(levels_df),
        ("Ebro", 2020, 2, 10, 40, 0.75, None),
        ("Ebro", 2021, 1, 5, 10, 0.5, 0.75),
        ("Ebro", 2023, 1, 10, 10, 0.0, None),
    )


@pytest.fixture
def coast(spark):
    """Return towns and reservoirs; the island zone boundary at 1 degree east separates towns 2 and 3."""
    town_rows = [
        (1, 39.0, 0.0, 1, 1),
        (2, 39.0, 0.8, 2, 1),
        (3, 39.0, 1.2),
        (4, 50.0, 0.0),
        (5,),
    ]
    reservoir_rows = [
        ("Uno", 39.0, 0.0),
        ("Dos", 39.0, 0.0),
        ("Isla", 39.0, 1.1),
        ("Perdido", None, None),
    ]
    return make_df(spark, PLACES_SCHEMA, town_rows), make_df(
        spark, schemas.RESERVOIR_POINTS.ddl, reservoir_rows
    )


def test_link_coverage_excludes_nearer_reservoir_in_another_zone(coast):
    assert_rows(
        reservoirs.link_coverage(*coast),
        ("peninsula", "50", 1, 2, 0),
        ("peninsula", "75", 1, 2, 1),
        ("peninsula", "unmatched", 1, 0, 0),
        ("peninsula", "no_position", 1, 0, 0),
        ("islas_baleares", "50", 1, 1, 0),
    )


def test_colocated_reservoirs_are_not_counted_as_sole_sources(spark, coast, scored):
    risks_df = make_df(
        spark, "embalse_nombre string, riesgo_sequia double", [("Uno", 0.5)]
    )
    assert_rows(
        reservoirs.reservoir_dependence(coast[0], scored, coast[1], risks_df),
        ("Uno", 2, 0, 3, 0.5),
        ("Dos", 2, 0, 3, None),
        ("Isla", 1, 1, 0, None),
    )


def test_escalation_lowers_mild_drought_scores_by_raising_percentile(spark):
    ddl = f"{schemas.RAIN_STATIONS.ddl}, spi_1 string"
    station_rows = [
        (n, None, 40.0 + n // 2, 0.0, "-2" if n // 2 else "-1") for n in range(4)
    ]
    town_rows = [
        (1, 40.0, 0.0, 1, 1, 1),
        (2, 41.0, 0.0, 1, 2, 2),
        (3, None, None, 1, 3, 3),
    ]
    empty_dfs = [make_df(spark, table.ddl, []) for table in schemas.DROUGHT_INPUTS[1:]]
    # A mild station totals 1 + 12 + 3, a severe one 2 + 24 + 3, or 2 + 72 + 3 with escalation.
    assert_rows(
        drought.escalation_impact(
            make_df(spark, PLACES_SCHEMA, town_rows),
            make_df(spark, ddl, station_rows),
            *empty_dfs,
        ),
        (1, 1, 0, 1, 1600 / 29, 1600 / 77),
        (2, 1, 0, 0, 100, 100),
        (3, 0, 0, 0, None, None),
    )


def test_position_check_deduplicates_matches_and_measures_distance_to_best(spark):
    town_rows = [
        (1, "Añón", 40.0, -3.0),
        (2, "Añón", None, None),
        (3, "añón", 1.0, 1.0),
        (4,),
    ]
    gazetteer_rows = [("Añón, España", 2, 40 + 10 * KM, -3.0)] * 2 + [
        ("Añón, España", 7, 0.0, 0.0)
    ]
    towns_df = make_df(
        spark, "town_id long, municipio string, lat double, lon double", town_rows
    )
    assert_rows(
        geocoding.check_town_positions(
            towns_df, make_df(spark, schemas.GAZETTEER.ddl, gazetteer_rows)
        ),
        (1, 2, 40 + 10 * KM, -3, 10),
        (2, 2, 40 + 10 * KM, -3, None),
        (3, 0, None, None, None),
        (4, 0, None, None, None),
    )


def test_neighbour_imputation_excludes_self_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, 0.0, 10.0),
        (2, 0.0, 20.0),
        (3, 0.0, 60.0),
        (4, 5 * KM, None),
        (5, None, 99.0),
    ]
    towns_df = make_df(spark, "town_id long, lat double, measured double", rows)
    assert_rows(
        gap_fill.impute_from_neighbours(towns_df.withColumn("lon", F.lit(0.0)), k=2),
        (1, 10, 40, 0, 10),
        (2, 20, 35, 0, 20),
        (3, 60, 15, 0, 60),
        (4, None, 15, 5, 15),
    )


def test_campaign_audience_uses_latest_valid_row_per_age_band(spark, scored):
    rows = [("a", "Mujeres", 20, 29, count) for count in (10, 40, 40, -1)]
    rows += [
        ("a", None, 65, None, 35),
        ("a", "Hombres", 40, 30, 9),
        ("a", "Hombres", None, 30, 9),
    ]
    rows += [
        ("e", "Hombres", 30, 34, 8),
        ("b", "Hombres", 30, 34, 0),
        ("c", "Hombres", 30, 34, 5),
    ]
    population_df = make_df(
        spark, schemas.SECTION_POPULATION.ddl, [(n, *row) for n, row in enumerate(rows)]
    )
    residents_df = indicators.residents(indicators.get_latest_population(population_df))
    assert_rows(
        markets.campaign_audience(scored, residents_df, 3),
        (1, 1, "Añón", 2, 1, 2, 83, 29, 21),
        (2, 1, " añón", 1, 1, 0, 0, 0, 0),
    )


def test_release_comparison_covers_every_status(spark):
    value_pairs = [
        (1.0, 1 + 1e-12),
        (1.0, 3.0),
        (1.0, 0.5),
        (math.nan, 1.0),
        (1.0, None),
        (None, None),
    ]
    release_rows = [(n, 1, n, old) for n, (old, _) in enumerate(value_pairs)]
    release_rows += [(8, 1, 5, 2.0), (9, None, 1, 2.0)]
    rebuilt_rows = [(n, 1, n, new) for n, (_, new) in enumerate(value_pairs) if n != 4]
    input_dfs = (
        make_df(spark, schemas.TOWN_DROUGHT.ddl, rows)
        for rows in (release_rows, rebuilt_rows)
    )
    comparison_df = releases.compare_with_release(*input_dfs, "puntuacion_sequia")
    assert_rows(comparison_df.select("cmun", "status"), *enumerate(releases.STATUSES))
    assert_rows(
        releases.summarize_comparison(comparison_df),
        ("puntuacion_sequia", 1, 1, 1, 1, 1, 1, 2),
    )


def test_multi_indicator_comparison_keeps_separate_town_sets(spark, at_any_scale):
    # Synthetic releases with duplicates, null line numbers, null codes and unmatched towns.
    quality_release = [
        (2, 1, 1, 9.0),
        (1, 1, 1, None),
        (3, 1, 2, 2.0),
        (3, 1, 2, 2.0),
        (None, 1, 3, 3.0),
    ]
    drought_release = [
        (1, 1, 1, 1.0),
        (None, 1, 1, 7.0),
        (2, 1, 4, math.nan),
        (3, None, 5, 1.0),
    ]
    rebuilt_rows = [
        (1, 1, 5.0, 1.0),
        (1, 1, 5.0, 2.0),
        (1, 6, math.nan, 6.0),
        (None, 5, 1.0, None),
    ]
    make_ddl = "line_no bigint, cpro bigint, cmun bigint, {} double".format
    quality_release = make_df(spark, make_ddl("q"), quality_release)
    drought_release = make_df(spark, make_ddl("d"), drought_release)
    rebuilt_df = make_df(
        spark, "cpro bigint, cmun bigint, q double, d double", rebuilt_rows
    )
    comparison_df = releases.compare_with_release(
        quality_release, rebuilt_df, "q", d=drought_release
    )
    assert Counter(map(tuple, comparison_df.collect())) == {
        ("q", 1, 1, None, 5.0, "added"): 2,
        ("q", 1, 2, 2.0, None, "lost"): 1,
        ("q", 1, 3, None, None, "missing"): 1,
        ("q", 1, 6, None, None, "missing"): 1,
        ("q", None, 5, None, 1.0, "added"): 1,
        ("d", 1, 1, 1.0, 1.0, "same"): 1,
        ("d", 1, 1, 1.0, 2.0, "higher"): 1,
        ("d", 1, 4, None, None, "missing"): 1,
        ("d", 1, 6, None, 6.0, "added"): 1,
        ("d", None, 5, None, None, "missing"): 1,
    }
