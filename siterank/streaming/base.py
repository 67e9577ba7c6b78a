"""The base class for streaming jobs: storage layout, query startup and result access."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siterank.runtime.files import join_path
from siterank.runtime.session import configured
from siterank.sources.keyed_table import KeyedTable

# State never expires here, so keep it off-heap in RocksDB unless the session overrides this.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory on shared storage.

    When restarted on the same directory, it resumes after the last committed batch. An interrupted
    batch is replayed idempotently.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.folder = str(base_dir)

    def start(
        self,
        lines: DataFrame,
        trigger_interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over raw export lines.

        Args:
            lines: The export as a streaming DataFrame.
            trigger_interval: A processing-time interval such as ``10 minutes``. If omitted, the
                query processes the currently available files and stops.
            partitions: The number of state store partitions. Defaults to the session's shuffle
                partitions. Spark fixes this number when the checkpoint is created.
        """
        conf = {
            name: self.spark.conf.get(name, None) or default
            for name, default in _ROCKSDB_STATE_CONF.items()
        }
        if partitions:
            conf["spark.sql.shuffle.partitions"] = partitions
        writer = self._writer(lines).option(
            "checkpointLocation", join_path(self.folder, "progress")
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        # A query captures the session configuration when it starts.
        with _QUERY_START_LOCK, configured(self.spark, conf):
            return writer.trigger(**trigger).start()

    def catch_up(self, lines: DataFrame, partitions: int | None = None) -> DataFrame:
        """Process all currently available files and return the result."""
        self.start(lines, partitions=partitions).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    @abstractmethod
    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the job's transformations and sink."""

    def _table(self, name: str, *keys: str, part: Column | None = None) -> KeyedTable:
        return KeyedTable(self.spark, join_path(self.folder, name), keys, part)


def bucket(key_col: str, num_buckets: int = 32) -> Column:
    """Return the hash bucket of a key column, for use as a table's partition expression."""
    return F.pmod(F.xxhash64(key_col), F.lit(num_buckets))
