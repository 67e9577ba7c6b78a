"""Streaming jobs for the weekly reservoir levels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from siterank.jobs.geocoding import look_up_missing
from siterank.operators.dedupe import get_last_per_key
from siterank.plans import geocoding, reservoirs
from siterank.plans.reservoirs import RESERVOIR, VOLUMES
from siterank.runtime.workspace import checkpoint
from siterank.settings import RESERVOIR_LOOKUP, DroughtModel
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.lookup_cache import LookupCache
from siterank.streaming.base import StreamJob, bucket


class LevelStream(StreamJob):
    """Base class for jobs that process reservoir levels dated ``since`` or later."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        since: datetime = DroughtModel.levels_since,
    ):
        super().__init__(spark, base_dir)
        self.since = since


class LatestLevels(LevelStream):
    """Upsert each reservoir's most recent record into ``latest``, by date and then line number."""

    def result(self) -> DataFrame:
        return self._table("latest", RESERVOIR).read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        levels_df = reservoirs.load_levels(lines, self.since).dropna(subset=[RESERVOIR])
        levels_df = levels_df.select(RESERVOIR, "line_no", "fecha", *VOLUMES)
        latest_df = get_last_per_key(
            levels_df, [RESERVOIR], F.struct("fecha", "line_no")
        )
        writer = latest_df.withColumn(
            "proporcion_volumen", reservoirs.fill_ratio()
        ).writeStream
        return writer.outputMode("update").foreachBatch(
            self._table("latest", RESERVOIR).upsert
        )


class StorageRisk(LevelStream):
    """Incrementally update each reservoir's storage risk in ``risk``.

    The state store holds running means per reservoir and year. Each batch upserts the changed means
    into ``years`` and recomputes the risk for the affected reservoirs only.
    Both tables are hash-partitioned by reservoir, so a batch reads only the affected partitions.
    """

    def result(self) -> DataFrame:
        return self._by_reservoir("risk").read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        yearly_df = reservoirs.yearly_means(reservoirs.load_levels(lines, self.since))
        return yearly_df.writeStream.outputMode("update").foreachBatch(self._rerate)

    def _rerate(self, batch_df: DataFrame, batch_id: int) -> None:
        years_table = self._by_reservoir("years", "anio")
        batch_df = checkpoint(batch_df)
        years_table.upsert(batch_df, batch_id)
        risk_df = reservoirs.compute_storage_risk(
            years_table.read(matching=batch_df.select(RESERVOIR))
        )
        self._by_reservoir("risk").upsert(risk_df.drop("proporcion_volumen"), batch_id)

    def _by_reservoir(self, name: str, *extra_keys: str) -> KeyedTable:
        return self._table(name, RESERVOIR, *extra_keys, part=bucket(RESERVOIR))


class ReservoirGeocoder(StreamJob):
    """Geocode each new reservoir name and add it to the lookup cache.

    Names that are already cached are skipped, so replaying a batch is idempotent.
    """

    def __init__(self, gazetteer: DataFrame, base_dir: str, cache: str):
        super().__init__(gazetteer.sparkSession, base_dir)
        self.gazetteer = gazetteer
        self.cache = LookupCache(self.spark, cache)

    def result(self) -> DataFrame:
        return self.cache.read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        return lines.select(RESERVOIR).writeStream.foreachBatch(self._geocode)

    def _geocode(self, batch_df: DataFrame, _batch_id: int) -> None:
        names_df = geocoding.distinct_names(batch_df, RESERVOIR)
        look_up_missing(self.cache, names_df, self.gazetteer, RESERVOIR_LOOKUP)
