"""Test staging Parquet tables as job inputs in their source file formats."""

from __future__ import annotations

from pathlib import Path

from siterank.queries.delivery import stage_csv_inputs
from siterank.sources.delimited import write_export
from siterank.sources.inputs import Inputs
from siterank.sources.schemas import RESERVOIR_LEVELS
from tests.awkward import write_table


def get_output_size(folder):
    return sum(path.stat().st_size for path in Path(folder).glob("part-*"))


def test_raw_exports_are_compressed_and_preserve_all_rows(spark, tmp_path):
    # These weekly levels are synthetic test data.
    rows = [
        (
            n,
            "Miño",
            f"Añón {n % 997}",
            f"{n // 997 + 1}/1/2020 0:00:00",
            "90,0",
            f"{n % 89},5",
            "0",
        )
        for n in range(30_000)
    ]
    write_table(tmp_path, RESERVOIR_LEVELS, rows)
    staged_inputs = stage_csv_inputs(spark, str(tmp_path), RESERVOIR_LEVELS)
    assert sorted(staged_inputs.read(RESERVOIR_LEVELS).collect()) == rows

    uncompressed_dir = tmp_path / "plain"
    write_export(
        Inputs(spark, str(tmp_path)).read(RESERVOIR_LEVELS),
        uncompressed_dir,
        RESERVOIR_LEVELS,
    )
    assert (
        get_output_size(staged_inputs.path(RESERVOIR_LEVELS))
        < get_output_size(uncompressed_dir) / 5
    )
