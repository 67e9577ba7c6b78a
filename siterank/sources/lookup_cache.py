"""A persistent cache of geocoding results."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.runtime import files
from siterank.runtime.concurrency import run_concurrently
from siterank.sources.delimited import read_csv, write_csv
from siterank.sources.schemas import RESERVOIR_POINTS

# Names may contain line breaks and multiline CSV is not splittable, so cap the file size.
_NAMES_PER_FILE = 1_000_000
_MAX_CONCURRENT_REWRITES = 32


@dataclass(frozen=True)
class LookupCache:
    """A UTF-8 CSV cache with one row per ``nombre``. Failed lookups have null ``lat`` and ``lon``.

    ``path`` is a directory or an existing single file. Writes are staged and then renamed into
    place file by file, so an interruption never loses or duplicates a name. In a directory, new
    names are appended as new files; a single file is rewritten by one task, which suits only a
    small cache. Assumes a single writer.
    """

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Return the cached rows, valid until the next file rewrite. A missing cache is empty."""
        has_files = files.exists(self.spark, files.join_path(self.path, "[^_.]*"))
        if has_files or files.is_file(self.spark, self.path):
            return self._rows_in(self.path)
        columns = RESERVOIR_POINTS.columns.items()
        return self.spark.range(0).select(
            *[F.lit(None).cast(dtype).alias(name) for name, dtype in columns]
        )

    def save(self, df: DataFrame) -> None:
        """Append rows whose names are not already cached."""
        df = df.select(*RESERVOIR_POINTS.columns)
        if files.is_file(self.spark, self.path):
            self._rewrite(self.path, self.read().union(df))
            return
        with files.staging(self.spark, self.path) as staging_dir:
            write_csv(df, staging_dir, mode="error", maxRecordsPerFile=_NAMES_PER_FILE)
            for part_file in files.glob_paths(
                self.spark, files.join_path(staging_dir, "part-*")
            ):
                files.rename(
                    self.spark,
                    part_file,
                    files.join_path(self.path, part_file.rsplit("/", 1)[1]),
                )

    def update(self, df: DataFrame) -> None:
        """Update the coordinates of cached names, rewriting only the affected files."""
        df = df.select(*RESERVOIR_POINTS.columns)
        file_index_df = self.read().select("nombre", F.input_file_name().alias("file"))
        affected_files = (
            file_index_df.join(df, "nombre", "left_semi")
            .select("file")
            .distinct()
            .collect()
        )

        def update_file(path: str) -> None:
            existing_df = self._rows_in(path)
            updates_df = df.join(existing_df, "nombre", "left_semi")
            self._rewrite(
                path, existing_df.join(df, "nombre", "left_anti").union(updates_df)
            )

        rewrites = [partial(update_file, unquote(path)) for (path,) in affected_files]
        for start in range(0, len(rewrites), _MAX_CONCURRENT_REWRITES):
            run_concurrently(
                self.spark, *rewrites[start : start + _MAX_CONCURRENT_REWRITES]
            )

    def _rows_in(self, path: str) -> DataFrame:
        return read_csv(self.spark, path, RESERVOIR_POINTS, multiline=True)

    def _rewrite(self, path: str, df: DataFrame) -> None:
        with files.staging(self.spark, files.parent(self.spark, path)) as staging_dir:
            write_csv(df.repartition(1), staging_dir, mode="error", maxRecordsPerFile=0)
            (part_file,) = files.glob_paths(
                self.spark, files.join_path(staging_dir, "part-*")
            )
            files.rename(self.spark, part_file, path)
