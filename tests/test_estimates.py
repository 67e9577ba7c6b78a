"""Test that approximate and ML queries stay within error bounds and beat their baselines."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from siterank.jobs import gap_fill as jobs
from siterank.plans import gap_fill, readings
from siterank.queries import drought, quality, ranking
from siterank.queries import gap_fill as gap_fill_queries
from siterank.queries.quality_sql import LOAD_LAB_READINGS_SQL
from siterank.queries.ranking_sql import RANK_SITES_SQL
from siterank.sources.inputs import Inputs
from tests.support import (
    collect_as_dict,
    read_csv_rows,
    get_data_folder,
    make_df,
    great_circle_km,
    run_sql,
)

MEASURED_SCHEMA = "town_id bigint, lat double, lon double, measured double"


@pytest.fixture(scope="module", params=["shared", "awkward"])
def folder(request, awkward_folder):
    return get_data_folder("sf0.01") if request.param == "shared" else awkward_folder


@pytest.fixture(scope="module")
def lab(folder):
    return run_sql(LOAD_LAB_READINGS_SQL, folder).to_pandas()


def test_parameter_quantiles(spark, folder, lab):
    actual = (
        quality.approx_parameter_quantiles(spark, folder)
        .toPandas()
        .set_index("parametro")
    )
    values_by_parameter = (
        lab["valor_cuantificado"].dropna().groupby(lab["tipo_de_analisis"])
    )
    assert actual["n"].to_dict() == values_by_parameter.size().to_dict()
    for parameter, values in values_by_parameter:
        for column, quantile in {"p50": 0.5, "p95": 0.95, "p99": 0.99}.items():
            ranks = np.flatnonzero(np.sort(values) == actual.at[parameter, column]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_monitoring_coverage_is_exact_for_small_counts(spark, folder, lab):
    valid_readings = lab.dropna(subset=["ciudad", "fecha"])
    expected = {
        (
            *key,
            len(rows),
            rows["ciudad"].nunique(),
            len(set(zip(rows["ciudad"], rows["fecha"]))),
        )
        for key, rows in valid_readings.groupby(
            ["tipo_de_analisis", pd.to_datetime(valid_readings["fecha"]).dt.year]
        )
    }
    assert set(quality.approx_monitoring_reach(spark, folder).collect()) == expected


def test_monitoring_coverage_approximates_large_counts_and_ignores_duplicates(spark):
    df = spark.range(200_000).select(
        F.lit("PH").alias("tipo_de_analisis"),
        F.floor(F.col("id") / 2).cast("string").alias("ciudad"),
        F.date_add(F.lit("2023-01-01"), (F.col("id") % 2).cast("int")).alias("fecha"),
    )
    baseline = readings.estimate_monitoring_coverage(df).first()
    with_duplicates = readings.estimate_monitoring_coverage(
        df.union(df).repartition(3)
    ).first()
    assert (
        baseline[3:]
        == with_duplicates[3:]
        == pytest.approx((100_000, 200_000), rel=0.05)
    )


def test_income_rank(spark, folder):
    actual = ranking.approx_income_rank(spark, folder).toPandas()
    expected = actual["renta_hogar_2024"].rank(pct=True)
    np.testing.assert_allclose(actual["income_rank"], expected, atol=0.005)


def test_approx_nearest_station(spark, folder):
    def load_coordinates(query):
        pdf = run_sql(query, folder).to_pandas().dropna()
        return {key: coords for key, *coords in pdf.itertuples(index=False)}

    sections = load_coordinates(
        "SELECT seccion_censal, latitud, longitud FROM census_sections"
    )
    stations = load_coordinates("SELECT station_id, lat, lon FROM rain_stations")
    actual = drought.approx_nearest_station(spark, folder)
    actual = collect_as_dict(actual, "seccion_censal", "station_id", "distancia_km")
    assert actual.keys() == sections.keys()
    for section, (station, km) in actual.items():
        distances = {
            key: great_circle_km(sections[section], coords)
            for key, coords in stations.items()
        }
        assert km == pytest.approx(distances[station], abs=1e-9)
        assert km <= min(distances.values()) + 1


def test_clusters_have_converged(spark, folder):
    towns = gap_fill_queries.geo_features(spark, folder).toPandas()
    coords = towns[["lat", "lon"]].to_numpy()
    assigned_centroids = towns[["centre_lat", "centre_lon"]].to_numpy()
    centroids = np.unique(assigned_centroids, axis=0)
    cost = ((coords - assigned_centroids) ** 2).sum(axis=1)
    means = towns.groupby("cluster")[["lat", "lon"]].transform("mean").to_numpy()
    assert 18 <= len(centroids) == towns["cluster"].nunique()
    assert towns["cluster"].between(0, 19).all()
    assert (cost <= ((coords[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)).all()
    assert ((coords - means) ** 2).sum() >= 0.99 * cost.sum()
    km_to_capital = [great_circle_km(town, (40.4168, -3.7038)) for town in coords]
    np.testing.assert_allclose(towns["anchor_km"], km_to_capital)


def test_imputes_missing_scores_and_preserves_measured_scores(
    spark, awkward_folder, tmp_path
):
    inputs = Inputs(spark, awkward_folder)
    filled = jobs.fill_quality(inputs, str(tmp_path)).toPandas().set_index("town_id")
    towns = (
        jobs.load_measured_towns(inputs)
        .toPandas()
        .set_index("town_id")
        .loc[filled.index]
    )
    is_measured = towns["measured"].notna()
    has_coords = towns[["lat", "lon"]].notna().all(axis=1)
    sources = np.select([is_measured, has_coords], ["measured", "predicted"], "none")
    scores = filled["no_potabilidad"]
    train_labels = towns["measured"][is_measured & has_coords]
    assert (filled["source"] == sources).all()
    assert (
        scores[is_measured].equals(towns["measured"][is_measured])
        and scores[sources == "none"].isna().all()
    )
    assert (
        scores[sources == "predicted"]
        .between(train_labels.min(), train_labels.max())
        .all()
    )
    assert (
        scores[~is_measured].groupby([towns["lat"], towns["lon"]]).nunique() == 1
    ).all()
    output_rows = read_csv_rows(tmp_path / "filled_quality.csv")
    assert {int(row["town_id"]): row["source"] for row in output_rows} == filled[
        "source"
    ].to_dict()


def test_estimates_are_independent_of_input_partitioning(spark):
    towns_df = jobs.load_measured_towns(Inputs(spark, get_data_folder("sf0.01")))
    original, repartitioned = (
        collect_as_dict(gap_fill.fill_gaps(df), "town_id", "no_potabilidad")
        for df in (towns_df, towns_df.repartition(5, "lat"))
    )
    assert original == pytest.approx(repartitioned)


@pytest.mark.parametrize(
    ("towns", "expected"),
    [
        (
            [(1, None, None, 5.0), (2, 1.0, 1.0, None)],
            {1: (5.0, "measured"), 2: (None, "none")},
        ),
        (
            [(1, 0.0, 0.0, 5.0), (2, 1.0, 1.0, None)],
            {1: (5.0, "measured"), 2: (5.0, "predicted")},
        ),
        ([(1, None, 1.0, None)], {1: (None, "none")}),
    ],
)
def test_fill_gaps_with_little_or_no_training_data(spark, towns, expected):
    filled_df = gap_fill.fill_gaps(make_df(spark, MEASURED_SCHEMA, towns))
    assert collect_as_dict(filled_df, "town_id", "no_potabilidad", "source") == expected


def test_random_forest_beats_mean_baseline_on_held_out_towns(spark):
    metrics = gap_fill_queries.gap_fill_metrics(
        spark, get_data_folder("sf0.01")
    ).toPandas()
    assert (metrics["towns"] * metrics["rmse"] ** 2).sum() < (
        0.95 * (metrics["towns"] * metrics["baseline_rmse"] ** 2).sum()
    )


def test_cross_validation_does_not_leak_held_out_labels(spark):
    towns = [
        (town_id, 40.0 + town_id, -3.0, 10.0 * (town_id % 2))
        for town_id in range(-3, 9)
    ]
    predictions_df = gap_fill.held_out_predictions(
        make_df(spark, MEASURED_SCHEMA, towns), folds=2
    )
    assert sorted(gap_fill.fold_metrics(predictions_df).collect()) == [
        (fold, 6, 0.0, 10.0, 10.0, None) for fold in (0, 1)
    ]


def test_fold_metrics_match_saved_predictions(spark, awkward_folder, tmp_path):
    metrics = jobs.validate_model(Inputs(spark, awkward_folder), str(tmp_path))
    metrics = metrics.toPandas().set_index("fold")
    predictions = pd.DataFrame(
        read_csv_rows(tmp_path / "held_out_predictions.csv")
    ).astype(float)
    assert (predictions["fold"] == predictions["town_id"] % 5).all() and len(
        metrics
    ) == 5
    for fold, held_out in predictions.groupby("fold"):
        labels = held_out["measured"]
        train_mean = predictions["measured"].drop(held_out.index).mean()
        baseline_rmse = np.mean((labels - train_mean) ** 2) ** 0.5
        rmse = np.mean((labels - held_out["estimate"]) ** 2) ** 0.5
        label_std = labels.std(ddof=0)
        expected = [
            len(held_out),
            label_std,
            baseline_rmse,
            rmse,
            1 - (rmse / label_std) ** 2,
        ]
        assert metrics.loc[fold].tolist() == pytest.approx(expected)


def test_ranking_uses_predictions_only_for_missing_scores(spark, folder):
    result = jobs.rank_with_predictions(Inputs(spark, folder))
    filled = result.ranking.toPandas().set_index("seccion_censal")
    baseline = run_sql(RANK_SITES_SQL, folder).to_pandas().set_index("seccion_censal")
    baseline = baseline.loc[filled.index]
    is_predicted = filled["predicted"]
    assert (
        is_predicted.any()
        and baseline["no_potabilidad_norm"][is_predicted].isna().all()
    )
    assert filled["no_potabilidad_norm"][is_predicted].notna().all()
    scores = filled["puntuacion_final"]
    np.testing.assert_allclose(
        scores[~is_predicted], baseline["puntuacion_final"][~is_predicted]
    )
    np.testing.assert_allclose(
        scores, filled.eval("other_terms + 0.2125 * no_potabilidad_norm")
    )
    ordered = filled.sort_values(
        ["puntuacion_final", "seccion_censal"], ascending=[False, True]
    )
    assert ordered["puesto"].tolist() == list(range(1, len(baseline) + 1))
    assert result.predicted_in_top == ordered["predicted"].head(50).sum()
