"""Example-based tests for the ranking and its what-if analyses."""

from __future__ import annotations

import pytest

from siterank.plans import indicators, ranking, scenarios
from siterank.plans.ranking import SCORE, SECTION
from siterank.settings import INDICATOR_WEIGHTS, INDICATORS, Audience, RankingModel
from siterank.sources import schemas
from tests.support import collect_as_dict, make_df


def make_scored_sections(spark, model=RankingModel(), **sections):
    """Build scored sections from indicator overrides keyed by section ID; indicators default to 0.5."""
    rows = [
        {SECTION: section_id} | dict.fromkeys(INDICATORS, 0.5) | overrides
        for section_id, overrides in sections.items()
    ]
    return ranking.with_score(
        make_df(spark, schemas.PUBLISHED_RANKING.ddl, rows), model.weights
    )


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"weights": INDICATOR_WEIGHTS | {"ccaa_norm": 0.225001}}, "sum to 1"),
        ({"weights": INDICATOR_WEIGHTS | {"ccaa_norm": float("nan")}}, "sum to 1"),
        ({"weights": {"ccaa_norm": 0.5, "altitud": 0.5}}, "altitud"),
        ({"stress_weight": 0.3}, "regional"),
    ],
)
def test_rejects_invalid_weights(arguments, complaint):
    with pytest.raises(ValueError, match=complaint):
        RankingModel(**arguments)


def test_scoring_rejects_missing_weighted_column(spark):
    with pytest.raises(ValueError, match="ccaa_norm"):
        ranking.with_score(
            make_scored_sections(spark).drop("ccaa_norm"), INDICATOR_WEIGHTS
        )


def test_scores_span_0_to_1_with_ties_broken_by_id_and_nulls_last(spark):
    scored_df = make_scored_sections(
        spark,
        a={"renta_hogar_norm": None},
        b=dict.fromkeys(INDICATORS, 0.0),
        d={},
        c={},
        e=dict.fromkeys(INDICATORS, 1.0),
    )
    ranked_rows = ranking.rank_all(scored_df).select("puesto", SECTION, SCORE).collect()
    assert [row[:2] for row in ranked_rows] == list(enumerate("ecdba", start=1))
    assert [row[SCORE] for row in ranked_rows] == pytest.approx(
        [1.0, 0.5, 0.5, 0.0, None]
    )
    assert collect_as_dict(ranking.top(scored_df, 2), SECTION, "puesto") == {
        "e": 1,
        "c": 2,
    }
    subset_df = scored_df.filter(scored_df[SECTION].isin("a", "d"))
    assert collect_as_dict(
        ranking.with_global_rank(subset_df, scored_df), SECTION, "puesto"
    ) == {"d": 3, "a": 5}


def test_water_stress_contributes_regardless_of_population(spark):
    rows = [(1, "A", 1, 0, 1, 1), (2, "B", 1, 0, 1, 0), (3, "C", 1, 1, 1, 1)]
    regions_df = ranking.compute_regional_composite(
        make_df(spark, schemas.REGION_INDICATORS.ddl, rows)
    )
    assert collect_as_dict(regions_df, "ccaa", "otros_datos_ccaa") == pytest.approx(
        dict(A=0.225, B=0, C=1)
    )


def test_drought_is_scaled_and_imputed_over_sections_not_towns(spark):
    town_by_section = {"a": (1, 1), "b": (1, 2), "c": (1, 2), "d": (1, 3), "e": (2, 3)}
    section_rows = [
        {SECTION: section_id, "codauto": region, "cpro": 1, "cmun": town}
        for section_id, (region, town) in town_by_section.items()
    ]
    drought_rows = [(1, 1, 1, 0.0), (2, 1, 2, 100.0), (3, 1, 2, 5.0), (4, 1, 9, 1e6)]
    features_df = ranking.build_feature_table(
        make_df(spark, schemas.CENSUS_SECTIONS.ddl, section_rows),
        make_df(spark, schemas.TOWN_INDICATORS.ddl, [(1, 1, 1, 0.5, 50.0)]),
        make_df(spark, schemas.TOWN_DROUGHT.ddl, drought_rows),
        make_df(spark, schemas.REGION_INDICATORS.ddl, []),
    )
    assert collect_as_dict(
        features_df, SECTION, "sequia_norm", "drought_source", "no_potabilidad_norm"
    ) == {
        "a": (0.0, "town", 0.5),
        "b": (1.0, "town", None),
        "c": (1.0, "town", None),
        "d": (1.0, "region", None),
        "e": (1.0, "global", None),
    }


def test_sensitivity_breaks_ties_by_id_and_considers_sections_outside_top_n(spark):
    model = RankingModel({"renta_hogar_norm": 0.5, "ccaa_norm": 0.5})
    unbalanced_indicators = {"renta_hogar_norm": 0.9, "ccaa_norm": 0.0}
    scored_df = make_scored_sections(
        spark, model, a={}, b={}, c={}, z=unbalanced_indicators
    )
    sensitivity_df = scenarios.weight_sensitivity(
        scored_df, model, n=2, changes_pct=[50]
    )
    assert collect_as_dict(
        sensitivity_df, "indicator", "weight", "kept", "best_section", "cut_score"
    ) == {
        "renta_hogar_norm": (0.6, 1, "z", 0.5),
        "ccaa_norm": (0.6, 2, "a", 0.5),
    }


def test_break_even_requires_strictly_higher_score_to_enter_top_n(spark):
    model = RankingModel(
        {"renta_hogar_norm": 0.5, "sequia_norm": 0.25, "ccaa_norm": 0.25}
    )
    scored_df = make_scored_sections(
        spark,
        model,
        member={"renta_hogar_norm": 0.75},
        twin={"renta_hogar_norm": 0.75},
        rival={"sequia_norm": 0.75},
    )
    actual = {
        row[:2]: row[3]
        for row in scenarios.weight_break_even(scored_df, model, n=1).collect()
    }
    assert {
        scenario: weight for scenario, weight in actual.items() if weight is not None
    } == pytest.approx(
        {("renta_hogar_norm", "down"): 1 / 3, ("sequia_norm", "up"): 0.4}
    )
    assert len(actual) == 6


def test_demographic_fit_prorates_partially_overlapping_age_bands(spark):
    ddl = (
        f"{SECTION} string, sexo string, edad_desde int, edad_hasta int, personas long"
    )
    rows = [
        ("all", "mujer", 25, 65, 10),
        ("some", "mujer", 20, 29, 40),
        ("some", "hombre", 65, 69, 50),
        ("some", None, None, None, 10),
        ("none", "hombre", 0, 4, 7),
        ("empty", "mujer", 30, 34, 0),
    ]
    fit_df = indicators.compute_demographic_fit(
        make_df(spark, ddl, rows), Audience(sex_weights={"hombre": 0.5})
    )
    expected = {"all": 1.0, "some": 0.25, "none": 0.0, "empty": None}
    assert collect_as_dict(fit_df, SECTION, "poblacion_ideal_norm") == pytest.approx(
        expected
    )


def test_machine_yield_depends_on_air_moisture_content(spark):
    ddl = "town_id int, dias int, temperatura double, humedad double"
    rated, freezing = (30.0, 80.0), (-5.0, 90.0)
    rows = [
        (1, 31, *rated),
        (2, 31, *freezing),
        (3, 10, *rated),
        (3, 20, *freezing),
        (3, 5, None, 1.0),
    ]
    rows += [(4, 31, None, None), (5, 31, 20.0, 60.0)]
    litres_per_day = collect_as_dict(
        indicators.compute_machine_yield(make_df(spark, ddl, rows)),
        "town_id",
        "litros_dia",
    )
    assert litres_per_day == pytest.approx(
        {1: 30.0, 2: 0.0, 3: 10.0, 4: None, 5: 6.7}, abs=0.05
    )
