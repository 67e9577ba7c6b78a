"""Test that streaming results match batch results despite crashes, restarts and late data."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from siterank.queries import streams, streams_sql
from siterank.queries.geocoding_sql import RESOLVE_WITH_PREFIXES_SQL
from siterank.runtime import files
from siterank.runtime.workspace import ensure_checkpoint_folder
from siterank.sources.inputs import Inputs
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.schemas import (
    GAZETTEER,
    LAB_READINGS,
    PARAMETER_LIMITS,
    RESERVOIR_LEVELS,
)
from siterank.streaming import lab, levels
from tests.awkward import write_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    collect_as_dict,
    read_csv_rows,
    write_uncommitted_task_output,
    run_sql,
    stopping,
    capture_plans,
)


class OutOfOrderSource:
    """Streaming source that delivers a table as two files, highest line numbers first."""

    def __init__(self, spark, export, source, target):
        rows = pq.read_table(export.parquet_in(source)).sort_by(
            [("line_no", "descending")]
        )
        self.waiting = [rows[len(rows) // 2 :], rows[: len(rows) // 2]]
        self.folder = Path(export.parquet_in(target))
        self.folder.mkdir()
        self.stream = Inputs(spark, str(target)).stream(export, files_per_batch=1)

    def deliver(self) -> Path:
        path = self.folder / f"{len(self.waiting)}.parquet"
        pq.write_table(self.waiting.pop(), path)
        return path


@pytest.fixture
def limits(spark, awkward_folder):
    return Inputs(spark, awkward_folder).read(PARAMETER_LIMITS)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (lab.MonthlyFailures, streams_sql.STREAM_MONTHLY_FAILURES_SQL),
        (lab.SampleCompliance, streams_sql.STREAM_SAMPLE_COMPLIANCE_SQL),
        (lab.WaterQuality, streams_sql.STREAM_WATER_QUALITY_SQL),
        (levels.LatestLevels, streams_sql.STREAM_LATEST_LEVELS_SQL),
        (levels.StorageRisk, streams_sql.STREAM_STORAGE_RISK_SQL),
    ],
    ids=["monthly failures", "samples", "towns", "latest levels", "storage risk"],
)
def test_micro_batch_replay_after_crash_is_idempotent(
    spark, awkward_folder, tmp_path, limits, kind, statement
):
    is_lab_stream = issubclass(kind, lab.LabStream)
    export = LAB_READINGS if is_lab_stream else RESERVOIR_LEVELS
    source = OutOfOrderSource(spark, export, awkward_folder, tmp_path)

    def restart_job():
        return kind(limits if is_lab_stream else spark, tmp_path / "job").catch_up(
            source.stream
        )

    while source.waiting:
        source.deliver()
        with stopping(KeyedTable, "_write", after=True):
            restart_job()
        result = restart_job()
    assert_same_rows(result.toArrow(), run_sql(statement, awkward_folder))


def test_alerts_resume_without_rereading_processed_files(
    spark, awkward_folder, tmp_path, limits
):
    source = OutOfOrderSource(spark, LAB_READINGS, awkward_folder, tmp_path)
    while source.waiting:
        delivered_path = source.deliver()
        result = lab.LimitAlerts(limits, tmp_path / "job").catch_up(source.stream)
        # Corrupt the processed file so that reading it again would fail.
        delivered_path.write_text("no longer Parquet")
    assert_same_rows(
        result.toArrow(), run_sql(streams_sql.STREAM_LIMIT_ALERTS_SQL, awkward_folder)
    )


def test_geocoder_cache_deduplicates_names(spark, awkward_folder, tmp_path):
    source = OutOfOrderSource(spark, RESERVOIR_LEVELS, awkward_folder, tmp_path)
    gazetteer = Inputs(spark, awkward_folder).read(GAZETTEER)
    job = levels.ReservoirGeocoder(gazetteer, tmp_path / "job", str(tmp_path / "cache"))
    source.deliver()
    write_uncommitted_task_output(tmp_path / "cache", "Añón")
    with stopping(files, "rename", after=True):
        job.catch_up(source.stream)
    source.deliver()
    expected = run_sql(RESOLVE_WITH_PREFIXES_SQL, awkward_folder).select(
        ["nombre", "lat", "lon"]
    )
    assert_same_rows(job.catch_up(source.stream).toArrow(), expected)
    assert len(read_csv_rows(tmp_path / "cache")) == len(expected)


def test_multi_file_table_is_streamed_without_copying(spark, awkward_folder, tmp_path):
    levels_df = Inputs(spark, awkward_folder).read(RESERVOIR_LEVELS)
    levels_df.repartition(5).write.parquet(RESERVOIR_LEVELS.parquet_in(tmp_path))
    checkpoint_dir = Path(ensure_checkpoint_folder(spark))
    existing_copies = set(checkpoint_dir.glob("arrivals-*"))
    expected = run_sql(streams_sql.STREAM_LATEST_LEVELS_SQL, awkward_folder)
    assert_same_rows(
        streams.stream_latest_levels(spark, str(tmp_path)).toArrow(), expected
    )
    assert set(checkpoint_dir.glob("arrivals-*")) == existing_copies


def test_state_partitions_are_set_without_changing_session_conf(
    spark, awkward_folder, tmp_path
):
    source = OutOfOrderSource(spark, RESERVOIR_LEVELS, awkward_folder, tmp_path)
    source.deliver()
    original_conf = spark.conf.getAll
    levels.LatestLevels(spark, tmp_path / "job").catch_up(source.stream, partitions=3)
    assert len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf


def test_restart_with_different_parameters_raises(
    spark, awkward_folder, tmp_path, limits
):
    source = OutOfOrderSource(spark, LAB_READINGS, awkward_folder, tmp_path)
    lab.SampleCompliance(limits, tmp_path / "job").start(
        source.stream
    ).awaitTermination()
    with pytest.raises(ValueError, match="other parameters"):
        lab.SampleCompliance(limits.limit(2), tmp_path / "job").start(source.stream)


def test_csv_batch_can_change_score_of_town_not_in_batch(spark, tmp_path, limits):
    csv_dir = Path(LAB_READINGS.csv_in(tmp_path))
    csv_dir.mkdir()

    def ingest_and_score(line_no, town, day, ph):
        lines = [";".join("abcdefghijklmn"), f";;{town};;;;{day};;;;PH;{ph};;{line_no}"]
        (csv_dir / f"{line_no}.csv").write_bytes("\n".join(lines).encode("latin-1"))
        stream = Inputs(spark, str(tmp_path)).stream(LAB_READINGS)
        rows = lab.WaterQuality(limits, tmp_path / "job").catch_up(stream).collect()
        return {row["municipio"]: row["no_potabilidad"] for row in rows}

    baseline = ingest_and_score(1, "Añón", "1/2/2023", "10,5")
    assert ingest_and_score(2, "Zuera", "sin fecha", "14") == baseline
    assert ingest_and_score(3, "Zuera", "1/2/2023", "11,5")["AÑÓN"] == pytest.approx(
        baseline["AÑÓN"] - 15
    )


def make_reading(line_no, town, day, parameter, value):
    fields = {"ciudad": town, "fecha": day, "tipo_de_analisis": parameter}
    return {"line_no": line_no, "valor_cuantificado": value, **fields}


def test_sample_compliance_handles_large_rule_set(spark, tmp_path):
    write_table(
        tmp_path, PARAMETER_LIMITS, [(f"P{n}", None, 5.0) for n in range(1_001)]
    )
    rows = [
        make_reading(n, "Añón", "1/2/2023", f"P{n % 1_002}", str(n % 11))
        for n in range(2_500)
    ]
    write_table(tmp_path, LAB_READINGS, rows)
    expected = run_sql(streams_sql.STREAM_SAMPLE_COMPLIANCE_SQL, str(tmp_path))
    assert_same_rows(
        streams.stream_sample_compliance(spark, str(tmp_path)).toArrow(), expected
    )


@pytest.mark.parametrize(
    "export", [LAB_READINGS, RESERVOIR_LEVELS], ids=lambda table: table.name
)
def test_single_row_batch_scans_few_history_files(spark, tmp_path, limits, export):
    def make_row(line_no, place, month, value):
        day = f"1/{month}/2023 0:00:00"
        level_fields = {
            "embalse_nombre": f"P{place}",
            "agua_total": "10",
            "agua_actual": value,
        }
        return make_reading(line_no, f"P{place}", day, "PH", value) | level_fields

    def ingest_batch(filename, rows):
        folder = Path(export.parquet_in(tmp_path))
        folder.mkdir(exist_ok=True)
        pq.write_table(make_arrow_table(export.ddl, rows), folder / filename)
        return job.catch_up(Inputs(spark, str(tmp_path)).stream(export))

    def recording_scan(table, *args, scan=KeyedTable._scan):
        df = scan(table, *args)
        scanned_files.update(Path(path.partition(":")[2]) for path in df.inputFiles())
        return df

    job_dir, scanned_files = tmp_path / "job", set()
    if export is LAB_READINGS:
        job, columns = lab.WaterQuality(limits, job_dir), ("municipio", "ph_medio")
    else:
        job, columns = levels.StorageRisk(spark, job_dir), (
            "embalse_nombre",
            "agua_actual",
        )
    ingest_batch(
        "history.parquet", [make_row(n, n // 4, 1 + n % 4 * 3, "7") for n in range(400)]
    )
    history_files = {
        path for path in job_dir.rglob("_part=*/*.parquet") if path.parts[-4] != "risk"
    }
    with patch.object(KeyedTable, "_scan", recording_scan):
        result = ingest_batch("late.parquet", [make_row(999, 5, 2, "2")])
    assert collect_as_dict(result, *columns) == {
        f"P{place}": 7 - (place == 5) for place in range(100)
    }
    assert 0 < len(scanned_files & history_files) <= len(history_files) / 10


def test_batch_shuffles_readings_once_and_never_shuffles_graded_samples(
    spark, tmp_path, limits, at_scale, monkeypatch
):
    monkeypatch.setattr(lab, "_MOST_LINES_PER_TASK", 50, raising=False)
    # Synthetic data: each sample has two pH readings, and the later rows arrive first.
    rows = [
        make_reading(
            n, f"P{n % 50}", f"1/{1 + n % 200 // 50 * 3}/2023", "PH", str(n % 13)
        )
        for n in range(400)
    ]
    edge_cases = [
        (None, "1/1/2023", "7"),
        ("", "1/1/2023", "7"),
        ("P1", None, "7"),
        ("P1", "?", "7"),
    ]
    edge_cases += [
        ("P2", "1/1/2023", None),
        ("P3", "1/1/2023", "9"),
        ("P3", "1/1/2023", "9"),
    ]
    rows += [
        make_reading(400 + n, town, day, "PH", value)
        for n, (town, day, value) in enumerate(edge_cases)
    ]
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    write_table(source_dir, LAB_READINGS, [*rows, rows[0], rows[-1]])
    source = OutOfOrderSource(spark, LAB_READINGS, source_dir, tmp_path)
    job = lab.WaterQuality(limits, tmp_path / "job")
    source.deliver()
    job.catch_up(source.stream)
    source.deliver()
    df_class = type(limits)
    with patch.object(
        df_class, "hint", autospec=True, side_effect=df_class.hint
    ) as hint_spy:
        towns_df, plan_text = capture_plans(spark, lambda: job.catch_up(source.stream))

    # The stream deduplicates by line number, so omit the two duplicates from the expected result.
    write_table(source_dir, LAB_READINGS, rows)
    write_table(
        source_dir, PARAMETER_LIMITS, [tuple(rule) for rule in limits.collect()]
    )
    expected = run_sql(streams_sql.STREAM_WATER_QUALITY_SQL, str(source_dir))
    assert_same_rows(towns_df.toArrow(), expected)
    plans = [
        plan.rpartition("Initial Plan")[2]
        for plan in plan_text.split("== Physical Plan ==")
    ]
    shuffles_by_plan = [
        re.findall(r"Exchange \w+partitioning.*", plan) for plan in plans
    ]
    assert (
        sum(
            "REPARTITION_BY_NUM" in shuffle
            for shuffles in shuffles_by_plan
            for shuffle in shuffles
        )
        == 1
    )
    assert not any(
        "standing" in call.args[0].columns for call in hint_spy.call_args_list
    )
    # A lookup shuffles both join sides, then merges each key's versions without another shuffle.
    assert [
        len(shuffles)
        for shuffles, plan in zip(shuffles_by_plan, plans)
        if "_twin_" in plan
    ] == [2, 2, 2]


@pytest.mark.parametrize(
    ("lines", "tasks"), [(0, 1), (30_000, 3), (10**6, 16), (10**9, 4_000)]
)
def test_grading_partition_count_scales_with_batch_size(limits, lines, tasks):
    assert lab._num_grading_partitions(limits, lines) == tasks
