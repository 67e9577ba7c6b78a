"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siterank.runtime.session import build_session


def get_data_folder(name: str) -> str:
    """Return the path of a shared test dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local SparkSession with task retries and a time zone that observes DST."""
    spark = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Madrid",
            "spark.checkpoint.dir": str(checkpoint_dir),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -Xmn400m",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def make_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from rows in any format accepted by :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def collect_as_dict(rows: DataFrame, key_col: str, *value_cols: str) -> dict:
    """Collect a dict mapping a unique key column to one value column, or a tuple of several."""
    collected = rows.select(key_col, *value_cols).collect()
    result = {
        row[0]: row[1] if len(value_cols) == 1 else tuple(row[1:]) for row in collected
    }
    assert len(result) == len(collected), f"{key_col} repeats"
    return result


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan as printed by ``explain()``."""
    jvm = rows.sparkSession._jvm
    execution = rows._jdf.queryExecution()
    return jvm.PythonSQLUtils.explainString(execution, "simple")


def capture_plans(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> tuple[DataFrame, str]:
    """Build a DataFrame and return it with the checkpoint and final physical plans."""
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as spy:
        result_df = build_df()
    checkpointed_dfs = [call.args[0] for call in spy.call_args_list]
    return result_df, "".join(map(plan_of, [*checkpointed_dfs, result_df]))


def read_csv_rows(folder: Path) -> list[dict[str, str]]:
    """Read all rows from the UTF-8 CSV files in a folder, in filename order."""
    rows = []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_file_contents(folder: Path) -> dict[Path, bytes]:
    """Read all files under a folder recursively, to check that a run left them unchanged."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def write_uncommitted_task_output(cache_dir: Path, name: str) -> None:
    """Simulate the task output left in a cache folder by a writer killed before job commit."""
    task_dir = (
        Path(cache_dir) / "_temporary" / "0" / "task_202401010000000000_0001_m_000000"
    )
    task_dir.mkdir(parents=True)
    (task_dir / "part-00000-left.csv").write_text(
        f"nombre,lat,lon\n{name},1.0,1.0\n", "utf-8"
    )


@contextmanager
def stopping(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Simulate a crash just before or after the ``with`` block calls the named function."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def great_circle_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Compute the haversine distance in km between two (lat, lon) points without Spark."""
    hav_lat, hav_lon = (math.sin(math.radians(q - p) / 2) ** 2 for p, q in zip(a, b))
    haversine = (
        hav_lat + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * hav_lon
    )
    return 2 * 6371.0 * math.asin(math.sqrt(min(haversine, 1.0)))


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(conn.sql(query))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to 9 digits."""
    assert actual.column_names == expected.column_names, expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = []
    for column in table.columns:
        values = column.to_pylist()
        if pa.types.is_map(column.type):
            values = [entries and sorted(entries) for entries in values]
        columns.append(values)
    dtypes = table.schema.types
    key_mask = [
        not (pa.types.is_floating(dtype) or pa.types.is_nested(dtype))
        for dtype in dtypes
    ]
    return sorted(
        zip(*columns),
        key=lambda row: [repr(value) for value, is_key in zip(row, key_mask) if is_key],
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(a, dict) and isinstance(b, dict):
        return _is_close(list(a.items()), list(b.items()))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    return type(a) is type(b) and a == b
