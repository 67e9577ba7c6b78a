"""Test that the CLI dispatches commands and their arguments to the right jobs."""

from __future__ import annotations

from datetime import datetime
from unittest.mock import patch

import pytest

from siterank.cli import main
from siterank.settings import DroughtModel, Zone, ZoneMap
from tests.support import read_csv_rows


@pytest.fixture
def run(awkward_folder, tmp_path):
    def run_command(line):
        main([*line.replace("OUT", str(tmp_path)).split(), "--input", awkward_folder])

    return run_command


def test_rank(run, tmp_path, caplog):
    run("rank --output OUT --top 3 --weight ccaa_norm=0 --weight generacion_norm=0.325")
    assert len(read_csv_rows(tmp_path / "top.csv")) == 3
    assert "Ranked 900 sections" in caplog.text


def test_quality_with_spanish_limits(run, tmp_path):
    main(["limits", "--output", str(tmp_path)])
    run("quality --table parameter_limits=OUT/parameter_limits.csv --output OUT")
    assert read_csv_rows(tmp_path / "water_quality.csv")


def test_geocode_names_from_file(run, tmp_path, caplog):
    (tmp_path / "wanted.csv").write_text("id,Embalse\n1,Villa1\n2,Villa1\n3,Otro\n")
    run(
        "geocode --names OUT/wanted.csv --column Embalse --cache OUT/cache --reservoirs"
    )
    assert sorted(row["nombre"] for row in read_csv_rows(tmp_path / "cache")) == [
        "Otro",
        "Villa1",
    ]
    assert "2 names: 2 new, 0 cached" in caplog.text


@pytest.mark.parametrize(
    ("line", "job"),
    [
        ("top --output OUT", "ranking.top_sections"),
        ("audit --output OUT", "ranking.audit_ranking"),
        ("revise --output OUT", "revisions.apply_revisions"),
        ("screen-export --output OUT", "quality.screen_export"),
        ("screen-archive --output OUT", "quality.screen_archive"),
        ("merge-history --output OUT", "quality.merge_sample_history"),
        ("retry-lookups --cache OUT", "geocoding.retry_failed"),
        ("fill-gaps --output OUT", "gap_fill.fill_quality"),
        ("validate-gap-fill --output OUT", "gap_fill.validate_model"),
        ("rebuild --output OUT --cache OUT/cache", "rebuild.rebuild_town_tables"),
        ("rank-from-raw --output OUT --cache OUT/cache", "rebuild.rank_from_raw"),
        (
            "rank-from-raw --output OUT --cache OUT/a --fill-gaps",
            "rebuild.rank_from_raw_filled",
        ),
        ("verify --output OUT --cache OUT/cache", "rebuild.verify_rebuilt_towns"),
        (
            "geocode-drought --output OUT --cache a --station-cache b",
            "drought.geocode_and_score",
        ),
    ],
)
def test_other_commands_dispatch_to_their_jobs(run, tmp_path, line, job):
    with patch(f"siterank.jobs.{job}", autospec=True) as mock_job:
        run(line)
    assert str(tmp_path) in mock_job.call_args.args


def test_drought_options(run):
    with patch("siterank.jobs.drought.score_drought") as mock_job:
        run(
            "drought --output OUT --radii 10 30 --zone sur=1,2,-4,-3 --escalate --since 2020-01-01"
        )
    assert mock_job.call_args.args[2] == DroughtModel(
        escalate=True,
        levels_since=datetime(2020, 1, 1),
        radii_km=(10.0, 30.0),
        zones=ZoneMap((Zone("sur", lat=(1.0, 2.0), lon=(-4.0, -3.0)),)),
    )


def test_stream(run, tmp_path):
    (tmp_path / "in").mkdir()
    bulletin = "a;b;c;d;e;f;line_no\nEbro;Bao;1/1/2020 0:00:00;8;2;0;1"
    (tmp_path / "in" / "week.csv").write_text(bulletin)
    run("stream latest-levels --table reservoir_levels=OUT/in --output OUT/job")
    assert list(tmp_path.glob("job/latest/*/_SUCCESS"))


def test_query(run, capsys):
    run("query lookup_coverage")
    assert "new_names" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("rank --output OUT --weight ccaa_norm=0.9", "must sum to 1"),
        ("rank --output OUT --table town_drought=OUT/none.csv", "none.csv"),
        (
            "rank --output OUT --table town_draught=OUT/none.csv",
            "no table town_draught",
        ),
        ("stream geocode-reservoirs --output OUT", "--cache"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, line, complaint):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code != 0 and complaint in capsys.readouterr().err
