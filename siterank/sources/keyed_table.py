"""A Parquet table with one row per key that supports upserts."""

from __future__ import annotations

import dataclasses
import math
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siterank.operators.dedupe import get_last_per_key
from siterank.operators.joins import skew_aware_join, checkpoint_with_size
from siterank.runtime import files

# Write types: a delta of upserted rows, a compaction of some partitions, or a full snapshot.
_CHANGES = "changes"
_FOLDED = "folded"
_WHOLE = "whole"
_PART = "_part"


@dataclasses.dataclass(frozen=True, eq=False)
class KeyedTable:
    """A merge-on-read table: writes add versioned directories, reads keep the latest row per key.

    The cost of an upsert therefore scales with its input, not with the table. A directory is
    visible only once Spark has committed it, and nothing is ever overwritten, so readers always see
    a complete version and an interrupted write is safe to retry. Assumes a single writer.

    Attributes:
        part: An integer partition expression over the keys, with at most a few thousand distinct
            values. Key lookups use it for partition pruning.
        fold_every: The number of upserts after which a partition is compacted, which bounds the
            versions a reader has to merge. Its older directories may then be expired.
        until: Exclusive upper bound on the versions to read.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    part: Column | None = None
    fold_every: int = 16
    until: float = math.inf

    def before(self, version: int) -> KeyedTable:
        """Return a view of the table as it was before ``version`` was written."""
        return dataclasses.replace(self, until=version)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._complete())

    def read(
        self, matching: DataFrame | None = None, *, bounded: bool = False
    ) -> DataFrame:
        """Return a snapshot of the table that later writes do not affect.

        ``matching`` holds the key values to look up and must include every column that ``part``
        uses. Other rows are filtered out before the versions are merged. Set ``bounded`` only if no
        lookup key is null or skewed; the lookup and the merge then share one shuffle.
        """
        if matching is None:
            return self._newest(self._scan())
        lookup, partition_ids = checkpoint_with_size(matching.distinct()), None
        if self.part is not None:
            partition_ids = {
                part for (part,) in lookup.rows.select(self.part).distinct().collect()
            }
        if bounded and not lookup.fits_broadcast:
            # Each task builds a hash table of its lookup keys, which avoids sorting the stored rows.
            lookup = dataclasses.replace(lookup, rows=lookup.rows.hint("shuffle_hash"))
        rows = self._scan(partition_ids).withColumn("_key", F.xxhash64(*self.keys))
        matched_df = skew_aware_join(
            rows,
            lookup,
            matching.columns,
            row_id="_key",
            how="left_semi",
            null_safe=not bounded,
            hot_keys=not bounded,
        )
        return self._newest(matched_df.drop("_key"))

    def upsert(
        self, rows: DataFrame, version: int | None = None, *, arranged: bool = False
    ) -> None:
        """Insert or replace rows by key. ``rows`` must have one row per key.

        Streams pass their batch ID as ``version`` to make replays idempotent.
        Set ``arranged`` to skip the shuffle when each task already holds few table partitions.
        Otherwise rows are rebalanced by partition first, to avoid writing many small files.
        """
        version = self._write(rows, version, _CHANGES, arranged)
        to_compact = {
            part
            for part, versions in self._current().items()
            if len(versions) > self.fold_every
        }
        if to_compact:
            self._write(self._newest(self._scan(to_compact)), version, _FOLDED)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``rows`` as a full snapshot."""
        self._write(rows, version, _WHOLE)

    def _scan(self, partition_ids: Collection[int | None] | None = None) -> DataFrame:
        active_paths = self._current()
        if not active_paths:
            raise FileNotFoundError(f"Nothing has been written to {self.folder} yet")
        selected = (
            active_paths.keys()
            if partition_ids is None
            else active_paths.keys() & partition_ids
        )
        # If no partition is selected, read an arbitrary one to get the schema.
        paths = [
            path
            for part in selected or list(active_paths)[:1]
            for path in active_paths[part].values()
        ]
        rows = self.spark.read.option("recursiveFileLookup", True).parquet(*paths)
        return rows if selected else rows.limit(0)

    def _newest(self, rows: DataFrame) -> DataFrame:
        if len(self._complete()) > 1:
            rows = get_last_per_key(rows, self.keys, "_version")
        return rows.drop("_version")

    def _write(
        self,
        rows: DataFrame,
        version: int | None,
        write_type: str,
        arranged: bool = False,
    ) -> int:
        if version is None:
            version = max((v for v, _ in self._complete().values()), default=-1) + 1
        rows = rows.withColumn("_version", F.lit(version).cast("bigint"))

        def write_parquet(df: DataFrame, *partition_cols: str) -> str:
            path = files.join_path(
                self.folder, f"{version:012d}-{write_type}-{uuid.uuid4().hex}"
            )
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(path, partitionBy=list(partition_cols))
            return path

        if self.part is None:
            write_parquet(rows)
            return version
        output_df = rows.withColumn(_PART, self.part)
        path = write_parquet(
            output_df if arranged else output_df.hint("rebalance", _PART), _PART
        )
        if not files.exists(self.spark, files.join_path(path, f"{_PART}=*")):
            # An empty partitioned write produces no data file, so write one to preserve the schema.
            write_parquet(rows.limit(0))
        return version

    def _complete(self) -> dict[str, tuple[int, str]]:
        """Map committed directories to (version, write type), from the last full snapshot on."""
        commits = {}
        for marker in files.glob_paths(
            self.spark, files.join_path(self.folder, "*-*-*", "_SUCCESS")
        ):
            path = marker.removesuffix("/_SUCCESS")
            version, write_type, _ = path.rsplit("/", 1)[1].split("-")
            if int(version) >= self.until:
                break
            if write_type == _WHOLE:
                commits = {
                    p: commit
                    for p, commit in commits.items()
                    if commit == (int(version), write_type)
                }
            commits[path] = int(version), write_type
        return commits

    def _current(self) -> dict[int | None, dict[int, str]]:
        """Map each partition to one path per version, from its last compaction or snapshot on."""
        active_paths = defaultdict(dict)
        for commit_dir, (version, write_type) in self._complete().items():
            # The glob matches partition directories as well as the files of an unpartitioned write.
            for entry in files.glob_paths(
                self.spark, files.join_path(commit_dir, f"{{{_PART}=,part-}}*")
            ):
                partition_value = entry.removeprefix(commit_dir).partition("=")[2]
                part, path = (
                    (int(partition_value), entry)
                    if partition_value
                    else (None, commit_dir)
                )
                if write_type == _FOLDED:
                    active_paths[part].clear()
                active_paths[part][version] = path
        return active_paths
