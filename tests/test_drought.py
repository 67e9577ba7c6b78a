"""Example-based tests for the drought scoring rules and the drought job."""

from __future__ import annotations

from datetime import datetime

import pytest

from siterank.jobs.drought import geocode_and_score, score_drought
from siterank.plans import drought, reservoirs, stations
from siterank.settings import DroughtModel, ZoneMap
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import (
    GAZETTEER,
    RESERVOIR_LEVELS,
    RESERVOIR_POINTS,
    TOWN_DROUGHT,
    TOWNS,
)
from tests.awkward import write_table
from tests.support import collect_as_dict, read_csv_rows, read_file_contents, make_df

KM = 1 / 111.19492664455873
PLACES_SCHEMA = "id int, municipio string, lat double, lon double"


def make_level_export(spark, *readings):
    """Build a reservoir levels DataFrame from (reservoir, day, capacity, level) tuples."""
    rows = [
        (index, "Ebro", name, f"{day} 0:00:00", capacity, level, "0")
        for index, (name, day, capacity, level) in enumerate(readings)
    ]
    return make_df(spark, RESERVOIR_LEVELS.ddl, rows)


def test_storage_risk_weights_years_equally(spark):
    export_df = make_level_export(
        spark,
        ("uneven", "1/1/2020", "100", "0"),
        ("uneven", "1/6/2020", "100", "100"),
        ("uneven", "1/1/2021", "100", "0"),
        ("uneven", "31/12/2014", "100", "100"),
        ("overfull", "1/1/2020", "100", "125"),
        ("no capacity", "1/1/2020", "0", "5"),
        ("no level", "1/1/2020", "100", "-"),
    )
    risk_df = reservoirs.storage_risk(reservoirs.load_levels(export_df))
    expected = {
        "uneven": 0.75,
        "overfull": -0.25,
        "no capacity": None,
        "no level": None,
    }
    assert collect_as_dict(risk_df, "embalse_nombre", "riesgo_sequia") == expected


def test_cutoff_date_is_configurable_and_inclusive(spark):
    export_df = make_level_export(
        spark, ("a", "31/12/1999", "1", "1"), ("a", "1/1/2000", "1", "1")
    )
    assert collect_as_dict(
        reservoirs.load_levels(export_df, datetime(2000, 1, 1)), "line_no", "fecha"
    ) == {1: datetime(2000, 1, 1)}


@pytest.mark.parametrize("escalate", [False, True])
def test_station_totals(spark, escalate):
    cases = {
        ("-2", "-2", "-2"): (67, 115),
        ("1", "1", "1"): (0, 0),
        ("-0.99", "-0.5", "0"): (0, 0),
        ("-1", "-1,75", None): (17, 17),
        ("-1.5", "0", "0"): (24, 42),
        ("-2", "0", "0"): (31, 79),
        ("0", "0", "-2"): (47, 95),
    }
    ddl = "station_id int, spi_6 string, spi_12 string, spi_24 string, spi_nota string"
    df = make_df(
        spark,
        ddl,
        [(index, *spi_values, "-9") for index, spi_values in enumerate(cases)],
    )
    risk_df = stations.station_risk(df, DroughtModel(escalate=escalate))
    expected = {index: totals[escalate] for index, totals in enumerate(cases.values())}
    assert collect_as_dict(risk_df, "station_id", "riesgo_total") == expected
    assert (
        max(collect_as_dict(risk_df, "station_id", "riesgo_psi_norm").values()) == 100
    )


def test_timescales_are_inferred_from_release_columns(spark):
    ddl = "station_id int, `24` double, `48` double, note string"
    df = make_df(spark, ddl, [(1, -1.0, None, "")])
    timescales_df = stations.station_timescales(df, DroughtModel(timescale_prefix=""))
    assert timescales_df.collect() == [(1, 24, -1.0, 10, True), (1, 48, None, 1, False)]
    assert stations.station_timescales(df).collect() == timescales_df.collect()
    with pytest.raises(ValueError, match="No timescale"):
        stations.station_risk(df.select("station_id", "note"))


@pytest.fixture
def named_only(spark, tmp_path):
    """Return a job runner for a town with two stations and a half-empty reservoir to its north."""
    write_table(
        tmp_path, TOWNS, [(1, 2, 3, 4, "Añón", "Sur", 40.0, -3.0), (2, 2, 4, 4)]
    )
    write_table(
        tmp_path, RESERVOIR_LEVELS, [(1, "Ebro", "Bao", "1/1/2020 0:00:00", "8", "4")]
    )
    offsets_km = [("Seca", 1), ("Verde", 2), ("presa Bao", 10)]
    write_table(
        tmp_path,
        GAZETTEER,
        [(f"{n}, España", 1, 40 + d * KM, -3) for n, d in offsets_km],
    )

    def run_job(*release_lines):
        (tmp_path / "station_release.csv").write_text("\n".join(release_lines))
        paths = [str(tmp_path / name) for name in ("out", "stations", "reservoirs.csv")]
        return geocode_and_score(Inputs(spark, str(tmp_path)), *paths)

    return run_job


def test_release_without_coordinates_is_geocoded_via_caches(named_only, tmp_path):
    (tmp_path / "reservoirs.csv").write_text("nombre,lat,lon\n")
    lines = [
        "Verde,0,0,0",
        "Verde,-2.5,-2.5,-2.5",
        "Seca,-2.5,-2.5,-2.5",
        ",-2.5,-2.5,-2.5",
    ]
    expected = {1: (["Seca", "Verde"], 50.0, 2.5), 2: ([], None, None)}
    snapshots = []
    for header in ("Estaciones,6,12,24", "ESTACIONES,SPI_6,SPI_12,SPI_24"):
        scored_df = named_only(header, *lines)
        columns = "estaciones", "riesgo_estaciones", "puntuacion_sequia"
        assert collect_as_dict(scored_df, "town_id", *columns) == expected
        mtime_ns = (tmp_path / "reservoirs.csv").stat().st_mtime_ns
        snapshots.append((read_file_contents(tmp_path / "stations"), mtime_ns))
    assert (
        snapshots[0] == snapshots[1] and len(read_csv_rows(tmp_path / "stations")) == 2
    )


def test_release_without_timescales_is_rejected_before_geocoding(named_only, tmp_path):
    with pytest.raises(ValueError, match="No timescale"):
        named_only("Estaciones,nota", "Seca,-2.5")
    assert not (tmp_path / "stations").exists()


def test_station_matching_town_name_has_higher_weight(spark):
    ddl = "station_id int, estaciones string, lat double, lon double, riesgo_psi_norm double"
    station_risks = [
        (1, "BURGOS Sur", 40.1, -3.0, 100.0),
        (2, "Soria sur", 40.2, -3.0, 0.0),
    ]
    station_risks = make_df(spark, ddl, [*station_risks, (3, "Lugo", 50.0, -3.0, None)])
    towns = [
        (1, "Burgos", 40.0),
        (2, "Cuenca", 40.0),
        (3, "Sur", 40.0),
        (4, "Burgos", 50.0),
    ]
    towns = make_df(spark, PLACES_SCHEMA, [(*town, -3.0) for town in towns])
    blended_df = stations.blend_station_risk(towns, station_risks, place_id="id")
    assert collect_as_dict(blended_df, "id", "riesgo_estaciones") == {
        1: 65.0,
        2: 50.0,
        3: 50.0,
        4: None,
    }


def test_search_radius_expands_only_as_needed_within_same_zone(spark):
    inland = [(f"at {km}", 40 + km * KM, -3.7) for km in (70, 60, 90)]
    positions_df = make_df(spark, RESERVOIR_POINTS.ddl, [*inland, ("coast", 38.9, 0.1)])
    towns_df = make_df(
        spark,
        PLACES_SCHEMA,
        [(1, "", 40.0, -3.7), (2, "", 38.9, 1.4), (3, "", None, 1.4)],
    )
    assert sorted(
        reservoirs.linked_reservoirs(towns_df, positions_df, place_id="id").collect()
    ) == [
        (1, "peninsula", 75.0, 2, [("at 60", 60.0), ("at 70", 70.0)]),
        (2, "islas_baleares", None, 0, []),
        (3, "peninsula", None, 0, []),
    ]


def test_storage_risk_multiplies_rainfall_risk_when_valid_reservoir_exists(spark):
    distances = {"near": 10, "twin": 10, "far": 40, "on the spot": 0, "unrated": 5}
    positions = [(name, 40 + km * KM, -3.0) for name, km in distances.items()]
    export_df = make_level_export(
        spark, *[(name, "1/1/2020", "8", "0") for name in list(distances)[:4]]
    )
    ddl = "station_id int, estaciones string, lat double, lon double, spi_6 string"
    scored_df = drought.drought_scores(
        make_df(
            spark,
            PLACES_SCHEMA,
            [(1, "", 40.0, -3.0), (2, "", 10.0, -3.0), (3, "", None, None)],
        ),
        make_df(spark, ddl, [(1, "", 0.0, 0.0, "-2")]),
        make_df(spark, RESERVOIR_POINTS.ddl, positions),
        export_df,
        place_id="id",
    )
    assert collect_as_dict(scored_df, "id", *drought.SCORE_COLUMNS) == {
        1: pytest.approx((100.0, 0.075, 50.0, 5, 7.5)),
        2: (100.0, None, None, 0, 100.0),
        3: (None, None, None, 0, None),
    }


@pytest.mark.parametrize("radii", [(), (50, 50), (100, 50), (0, 50)])
def test_radii_must_increase(radii):
    with pytest.raises(ValueError, match="Radii"):
        DroughtModel(radii_km=radii)


def test_job_overwrites_output_with_valid_ranking_input(
    spark, awkward_folder, tmp_path
):
    stale_dir = tmp_path / "town_drought.csv"
    stale_dir.mkdir()
    (stale_dir / "part-0.csv").write_text(
        "line_no,cpro,cmun,puntuacion_sequia\n999,1,1,1\n"
    )
    model = DroughtModel(radii_km=(10, 3000), zones=ZoneMap(()), escalate=True)
    scored_df = score_drought(Inputs(spark, awkward_folder), str(tmp_path), model)
    output_df = Inputs(spark, str(tmp_path)).read(TOWN_DROUGHT)
    fields = TOWN_DROUGHT.fields
    assert collect_as_dict(output_df, "line_no", *fields) == collect_as_dict(
        scored_df, "town_id", *fields
    )
    assert set(collect_as_dict(scored_df, "town_id", "radio_km").values()) == {
        10.0,
        3000.0,
        None,
    }
