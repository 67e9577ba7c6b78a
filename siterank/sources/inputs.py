"""Path resolution, validation and loading of a job's input tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from siterank.operators.joins import checkpoint_with_size
from siterank.runtime import files
from siterank.runtime.concurrency import run_concurrently
from siterank.sources import delimited
from siterank.sources.schemas import Table, to_ddl


@dataclass(frozen=True)
class Inputs:
    """A folder of tables named ``<table>.parquet`` or ``<table>.csv``, each a file or a folder.

    Attributes:
        paths: Path overrides keyed by table name, which take precedence over the folder. A path
            that does not end in ``.parquet`` is read as CSV.
        multiline: Whether quoted CSV fields may contain line breaks.
    """

    spark: SparkSession
    folder: str = "."
    paths: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = False

    def with_paths(self, **paths: str) -> Inputs:
        """Return a copy with the given table paths overridden."""
        return replace(self, paths={**self.paths, **paths})

    def path(self, table: Table) -> str:
        """Resolve the table's path: an override, then existing Parquet, then the CSV location."""
        if table.name in self.paths:
            return str(self.paths[table.name]).rstrip("/")
        parquet_path = table.parquet_in(self.folder)
        return (
            parquet_path
            if files.exists(self.spark, parquet_path)
            else table.csv_in(self.folder)
        )

    def check(self, *tables: Table) -> None:
        """Validate that the tables exist and have the required columns, without reading rows."""

        def validate_schema(table: Table, path: str) -> None:
            if _is_parquet(path):
                _read_parquet(self.spark, path, table)
            else:
                delimited.resolve_file_schema(self.spark, path, table, self.multiline)

        self._for_each(validate_schema, tables)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read the tables with their declared schemas."""

        def read_table(table: Table, path: str) -> DataFrame:
            if _is_parquet(path):
                df = _read_parquet(self.spark, path, table)
            else:
                df = delimited.read_csv(self.spark, path, table, self.multiline)
            return checkpoint_with_size(df).for_join if table.rule_set else df

        return self._for_each(read_table, tables)

    def read(self, table: Table) -> DataFrame:
        """Read one table with its declared schema."""
        return self.read_all(table)[0]

    def stream(self, table: Table, files_per_batch: int | None = None) -> DataFrame:
        """Read a raw export's folder as a streaming file source.

        The files must include ``line_no`` because they may arrive out of order.
        """
        (path,), reader = self._existing([table]), self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if _is_parquet(path):
            return reader.schema(table.ddl).parquet(path)
        reader = reader.options(**delimited.reader_options(table, self.multiline))
        return reader.schema(to_ddl(delimited.schema_with_line_no(table))).csv(path)

    def _existing(self, tables: Sequence[Table]) -> list[str]:
        """Return the tables' paths, or raise ``FileNotFoundError`` listing all missing paths."""
        paths = [self.path(table) for table in tables]
        missing_paths = [path for path in paths if not files.exists(self.spark, path)]
        if missing_paths:
            raise FileNotFoundError(
                f"These inputs are missing: {', '.join(missing_paths)}"
            )
        return paths

    def _for_each(
        self, action: Callable[[Table, str], object], tables: Sequence[Table]
    ) -> list:
        table_paths = zip(tables, self._existing(tables))
        return run_concurrently(
            self.spark, *[partial(action, table, path) for table, path in table_paths]
        )


def _is_parquet(path: str) -> bool:
    return path.endswith(".parquet")


def _read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    df = spark.read.parquet(path)
    file_schema = {name.lower(): dtype for name, dtype in df.dtypes}
    missing_cols = [name for name in table.columns if name.lower() not in file_schema]
    if missing_cols:
        raise ValueError(f"{path} lacks these columns of {table.name}: {missing_cols}")
    # Don't cast map columns: CSV stores them as strings, but Parquet supports them natively.
    declared_exprs = [
        (
            f"`{name}`"
            if file_schema[name.lower()].startswith("map")
            else f"`{name}`::{dtype} AS `{name}`"
        )
        for name, dtype in table.columns.items()
    ]
    extra_cols = [
        f"`{name}`"
        for name in file_schema
        if table.open_ended and name not in table.columns
    ]
    return df.selectExpr(*declared_exprs, *extra_cols)
