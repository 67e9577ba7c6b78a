"""Example-based tests for the water-quality rules and the jobs that apply them."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from siterank.jobs import quality as jobs
from siterank.plans import quality, readings, samples
from siterank.runtime.session import configured
from siterank.settings import QualityModel
from siterank.sources.inputs import Inputs
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.schemas import (
    LAB_READINGS,
    PARAMETER_LIMITS,
    SAMPLE_ARCHIVE,
    to_ddl,
)
from tests import awkward
from tests.support import (
    collect_as_dict,
    read_csv_rows,
    make_df,
    plan_of,
    stopping,
    capture_plans,
)


@pytest.fixture
def limits(spark):
    return make_df(spark, PARAMETER_LIMITS.ddl, awkward.LIMITS)


def load_sample_readings(spark, limits, *measurements):
    """Load one sample's readings from (parameter, value) pairs with optional field overrides."""
    rows = [
        dict(line_no=index, ciudad="Añón", fecha="1/2/2023", tipo_de_analisis=parameter)
        | dict(valor_cuantificado=value)
        | dict(*overrides)
        for index, (parameter, value, *overrides) in enumerate(measurements)
    ]
    return readings.load_readings(make_df(spark, LAB_READINGS.ddl, rows[::-1]), limits)


def test_collapse_samples_keeps_last_value_and_first_labels(spark, limits):
    measurements = [
        ("Plomo", "15", {"provincia": ""}),
        ("Plomo", "5", {"ciudad": " añón\t", "provincia": "Sur"}),
        ("PH", "7", {"comunidad_autonoma": "02 Norte", "provincia": "Este"}),
        ("PH", "ND"),
        ("pH", "7"),
    ]
    assert samples.collapse_samples(
        load_sample_readings(spark, limits, *measurements)
    ).collect() == [
        ("AÑÓN", date(2023, 2, 1), "Norte", "Sur", {"Plomo": 5.0, "PH": None}, 4)
    ]


@pytest.mark.parametrize(
    ("fails", "grade"), [(True, (1, 1, False)), (False, (1, 0, True))]
)
def test_unparseable_value_fails_only_when_configured(spark, limits, fails, grade):
    latest_df = samples.latest_values(
        load_sample_readings(spark, limits, ("Plomo", "<0,5"), ("PH", "7"))
    )
    graded_df = samples.grade_samples(
        latest_df, limits, QualityModel(unreadable_fails=fails)
    )
    assert graded_df.select("valores_true", "valores_false", "potable").collect() == [
        grade
    ]


def test_grades_archived_samples(spark, limits):
    cases = {
        "{'Plomo': 5, 'Nitrato': 80, 'PH': 7.0}": (7.0, None, 2, 1, False),
        "{'PH': '8.1', 'Dureza Total (CaCO3)': 320}": (8.1, 320.0, 2, 0, True),
        "{'Plomo': 'sin dato', 'Inventado': 999}": (None, None, 0, 0, False),
        "{}": (None, None, 0, 0, False),
    }
    rows = [
        dict(line_no=index, analisis_valor=text)
        for index, text in enumerate([*cases, "{'a"])
    ]
    parsed_df = samples.parse_archive(make_df(spark, SAMPLE_ARCHIVE.ddl, rows))
    graded_df = samples.grade_archive(parsed_df, limits)
    columns = ["ph", "dureza", "valores_true", "valores_false", "potable"]
    assert collect_as_dict(graded_df, "line_no", *columns) == dict(
        enumerate(cases.values())
    )
    assert collect_as_dict(graded_df, "line_no", "veredictos")[0] == dict(
        Plomo=True, Nitrato=False, PH=True
    )


@pytest.mark.parametrize(("inlined", "shuffles"), [(256, False), (1, True)])
def test_inlined_and_joined_rules_produce_same_grades(
    spark, limits, monkeypatch, inlined, shuffles
):
    monkeypatch.setattr(samples, "INLINED_RULES", inlined)
    maps = [
        None,
        [],
        [("PH", "NaN"), ("Plomo", "n/d")],
        [("PH", "1"), ("Plomo", "5"), ("x", "1")],
    ]
    columns = {**SAMPLE_ARCHIVE.columns, "analisis_valor": "map<string,string>"}
    rows = [
        dict(line_no=index, analisis_valor=entries)
        for index, entries in enumerate(maps)
    ]
    parsed_df = samples.parse_archive(make_df(spark, to_ddl(columns), rows))
    graded_df = samples.grade_archive(parsed_df, limits)
    assert ("Exchange hashpartitioning" in plan_of(graded_df)) == shuffles
    grade_columns = ["ph", "valores_true", "valores_false", "veredictos", "potable"]
    actual = collect_as_dict(graded_df, "line_no", *grade_columns)
    assert actual == dict.fromkeys(range(3), (None, 0, 0, {}, False)) | {
        3: (1.0, 1, 1, {"PH": False, "Plomo": True}, False)
    }


def test_screen_archive_passes_through_map_column(spark, tmp_path):
    columns = {**SAMPLE_ARCHIVE.columns, "analisis_valor": "map<string,double>"}
    rows = [dict(line_no=1, analisis_valor=[("PH", 7.0)])]
    awkward.write_table(tmp_path, replace(SAMPLE_ARCHIVE, columns=columns), rows)
    parsed_df = jobs.screen_archive(Inputs(spark, str(tmp_path)), str(tmp_path))
    assert collect_as_dict(parsed_df, "line_no", "analisis", "malformed") == {
        1: ({"PH": 7.0}, False)
    }


@pytest.mark.parametrize(
    "cases",
    [
        {
            (300.0, 7.0, 10, 0): 0.0,
            (900.0, 7.0, 10, 0): 63.809483,
            (20.0, 7.0, 10, 0): 28.166667,
            (None, None, 0, 0): 0.0,
            (300.0, 7.0, 9, 1): 3.596843,
            (300.0, 7.0, 1, 9): 32.371586,
        },
        {
            (300.0, 10.5, 10, 0): 5.0,
            (300.0, 4.5, 10, 0): 20.0,
            (5000.0, 11.5, 0, 500): 100.0,
        },
    ],
    ids=["no town off its pH", "pH relative to the worst town"],
)
def test_score_towns(spark, cases):
    ddl = "dureza_media double, ph_medio double, parametros_ok long, parametros_fuera_rango long"
    scored_rows = quality.score_towns(make_df(spark, ddl, cases)).collect()
    assert {row[:4]: row["no_potabilidad"] for row in scored_rows} == pytest.approx(
        cases
    )


def test_deduplicates_by_line_order_across_files_and_rerun_overwrites_output(
    spark, tmp_path
):
    def write_export_file(filename, *records):
        lines = [
            f"1 Norte;Sur;{town};;;;{day};;;;Plomo;{value};µg"
            for town, day, value in records
        ]
        (export_dir / filename).write_bytes(
            "\n".join([";".join("abcdefghijklm"), *lines]).encode("latin-1")
        )

    def run_and_read_output():
        jobs.score_quality(Inputs(spark, str(tmp_path)), str(tmp_path / "out"))
        rows = read_csv_rows(tmp_path / "out" / "water_quality.csv")
        return [(row["municipio"], row["parametros_fuera_rango"]) for row in rows]

    export_dir = tmp_path / "lab_readings.csv"
    export_dir.mkdir()
    awkward.write_table(tmp_path, PARAMETER_LIMITS, awkward.LIMITS)
    write_export_file(
        "9.csv",
        ("Añón", "1/2/2023", "5"),
        ("Zuera", "1/2/2023", "50"),
        ("Sin", "nunca", "?"),
    )
    assert run_and_read_output() == [("ZUERA", "1"), ("AÑÓN", "0")]
    write_export_file("10.csv", ("Añón", "1/2/2023", "50"), ("Zuera", "1/2/2023", "5"))
    assert run_and_read_output() == [("AÑÓN", "1"), ("ZUERA", "0")]


@pytest.mark.parametrize("columns", [3, 12, 15])
def test_job_fails_on_file_with_mismatched_column_count(spark, tmp_path, columns):
    export_dir = tmp_path / "lab_readings.csv"
    export_dir.mkdir()
    awkward.write_table(tmp_path, PARAMETER_LIMITS, awkward.LIMITS)
    (export_dir / "good.csv").write_text(
        "x;" * 13 + "line_no" + ("\n" + "x;" * 13 + "1") * 9
    )
    (export_dir / "wrong.csv").write_text("\n".join([";".join("1" * columns)] * 2))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        jobs.score_quality(Inputs(spark, str(tmp_path)), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_readings_are_never_shuffled_by_parameter(spark, awkward_folder):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        tables = Inputs(spark, awkward_folder).read_all(LAB_READINGS, PARAMETER_LIMITS)
        assert "hashpartitioning" not in plan_of(readings.check_limits(*tables))


def test_unused_lines_are_quarantined_unchanged(spark, awkward_folder, tmp_path):
    inputs = Inputs(spark, awkward_folder)
    counts = jobs.screen_export(inputs, str(tmp_path)).groupBy("outcome").sum("lines")
    counts = collect_as_dict(counts.toDF("outcome", "lines"), "outcome", "lines")
    quarantined_df = spark.read.parquet(str(tmp_path / "lab_quarantine.parquet"))
    input_rows = set(inputs.read(LAB_READINGS).collect())
    assert len(counts) == 6 and sum(counts.values()) == len(input_rows)
    assert quarantined_df.count() == len(input_rows) - counts["used"]
    assert set(quarantined_df.drop("outcome").collect()) <= input_rows


def test_classify_lines_handles_arbitrary_line_numbers(spark, limits, at_any_scale):
    cases = {
        -(2**63): ("Añón", "1/2/2023", "Plomo", "1", "superseded"),
        -65: ("Añón", "1/2/2023", "PH", "?", "superseded"),
        -64: ("Añón", "2/2/2023", "PH", "7", "used"),
        -1: (" añón", "01/02/2023 9:15", "PH", "7", "used"),
        0: ("Sur", "1/2/2023", "PH", "7", "superseded"),
        31: (None, "ayer", "ph", "?", "unknown_parameter"),
        32: ("", "ayer", "PH", "?", "no_town"),
        62: ("Sur", "31/2/2023", "PH", "?", "bad_date"),
        63: ("Sur", "1/2/2023", "Plomo", "1", "used"),
        64: ("Sur", "1/2/2023", "PH", "?", "unreadable_value"),
        96: ("Añón", "1/2/2023", "Plomo", "2", "superseded"),
        2**63 - 1: ("Añón", "1/2/2023", "Plomo", "3", "used"),
    }
    fields = ("ciudad", "fecha", "tipo_de_analisis", "valor_cuantificado")
    rows = [dict(zip(fields, line), line_no=line_no) for line_no, line in cases.items()]
    outcomes_df = readings.classify_lines(
        make_df(spark, LAB_READINGS.ddl, rows), limits
    )
    assert collect_as_dict(outcomes_df, "line_no", "outcome") == {
        line_no: line[-1] for line_no, line in cases.items()
    }


def test_screening_does_not_sort_or_materialize_raw_lines(
    spark, awkward_folder, tmp_path, request
):
    inputs = Inputs(spark, awkward_folder)
    _, plans = capture_plans(spark, lambda: jobs.screen_export(inputs, str(tmp_path)))
    assert "Sort" not in plans and "red_distribucion" not in plans
    # Read the rules before enabling at_scale: they remain small enough to broadcast as the export grows.
    tables = inputs.read_all(LAB_READINGS, PARAMETER_LIMITS)
    request.getfixturevalue("at_scale")
    assert "Sort" not in plan_of(readings.classify_lines(*tables))


def test_malformed_archive_lines_are_quarantined_unchanged(
    spark, awkward_folder, tmp_path
):
    parsed_df = jobs.screen_archive(Inputs(spark, awkward_folder), str(tmp_path))
    quarantined_rows = set(
        spark.read.parquet(str(tmp_path / "archive_quarantine.parquet")).collect()
    )
    assert quarantined_rows == set(
        parsed_df.filter("malformed").select(*SAMPLE_ARCHIVE.columns).collect()
    )
    assert quarantined_rows


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, awkward_folder, tmp_path
):
    inputs = Inputs(spark, awkward_folder)
    output_dir = str(tmp_path)

    def collect_analyses(history_df):
        return {
            (row["ciudad"], row["fecha"]): row["analisis"]
            for row in history_df.collect()
        }

    archived = collect_analyses(jobs.sample_history(inputs, output_dir).read())
    with stopping(KeyedTable, "upsert"):
        jobs.merge_sample_history(inputs, output_dir)
    assert collect_analyses(jobs.sample_history(inputs, output_dir).read()) == archived

    merged = collect_analyses(jobs.merge_sample_history(inputs, output_dir))
    assert archived.keys() < merged.keys()
    assert collect_analyses(jobs.merge_sample_history(inputs, output_dir)) == merged
    assert collect_analyses(jobs.sample_history(inputs, output_dir).read()) == merged


@pytest.mark.parametrize(
    "build",
    [
        quality.town_quality,
        samples.failure_rates,
        lambda df, _: samples.collapse_samples(df),
    ],
    ids=["towns", "failure rates", "samples"],
)
def test_readings_are_scanned_once_and_hash_aggregated(spark, awkward_folder, build):
    export_df, limits_df = Inputs(spark, awkward_folder).read_all(
        LAB_READINGS, PARAMETER_LIMITS
    )
    _, plans = capture_plans(
        spark, lambda: build(readings.load_readings(export_df, limits_df), limits_df)
    )
    max_by_lines = [line for line in plans.splitlines() if "max_by(valor" in line]
    assert max_by_lines and all(" HashAggregate" in line for line in max_by_lines)
    assert plans.rpartition("Initial Plan")[2].count("FileScan") == 1


@pytest.mark.parametrize("reduced", [samples.latest_values, samples.values_and_labels])
def test_grading_shuffles_readings_once(spark, awkward_folder, reduced):
    export_df, limits_df = Inputs(spark, awkward_folder).read_all(
        LAB_READINGS, PARAMETER_LIMITS
    )
    plan = plan_of(
        samples.grade_samples(
            reduced(readings.load_readings(export_df, limits_df)), limits_df
        )
    )
    _, *pre_shuffle_plans = plan.split("Exchange hashpartitioning")
    assert len(pre_shuffle_plans) == 1
    assert "Aggregate" not in pre_shuffle_plans[0]
