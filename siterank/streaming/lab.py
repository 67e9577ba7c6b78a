"""Streaming jobs for the lab export."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from siterank.operators.dedupe import get_last_per_key
from siterank.plans import quality, readings, samples
from siterank.plans.readings import SAMPLE_KEY
from siterank.runtime.files import join_path
from siterank.runtime.session import get_shuffle_partitions
from siterank.runtime.workspace import checkpoint, checkpoint_with_aggregates
from siterank.settings import QualityModel
from siterank.sources.keyed_table import KeyedTable
from siterank.sources.schemas import LAB_READINGS
from siterank.streaming.base import StreamJob, bucket

_BUCKETS_PER_QUARTER = 4
# Bound the task size: each grading task holds its rows in memory and writes its own files.
_FEWEST_LINES_PER_TASK = 10_000
_MOST_LINES_PER_TASK = 250_000


class LabStream(StreamJob):
    """Base class for jobs that check lab readings against parameter limits."""

    def __init__(
        self, limits: DataFrame, base_dir: str, model: QualityModel = QualityModel()
    ):
        super().__init__(limits.sparkSession, base_dir)
        self.limits = limits
        self.model = model


class LimitAlerts(LabStream):
    """Append an alert to ``alerts`` for every reading outside its limit, exactly once."""

    def result(self) -> DataFrame:
        return self.spark.read.parquet(join_path(self.folder, "alerts"))

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        alerts_df = readings.limit_alerts(lines, self.limits)
        return alerts_df.writeStream.format("parquet").option(
            "path", join_path(self.folder, "alerts")
        )


class MonthlyFailures(LabStream):
    """Maintain deduplicated reading and failure counts by region and month in ``months``.

    The state store holds a 32-byte digest of each line rather than the line itself.
    """

    _GROUP = ("comunidad_autonoma", "month_start")
    _COUNTS = ("readings", "unreadable", "failures")

    def result(self) -> DataFrame:
        return self._table("months", *self._GROUP).read()

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        fields = F.array(*[F.coalesce(name, F.lit("")) for name in LAB_READINGS.fields])
        hashed_df = lines.withColumn("digest", F.unhex(F.sha2(F.to_json(fields), 256)))
        readings_df = readings.load_readings(hashed_df, self.limits, keep=["digest"])
        dated_df = readings.sampled(
            readings.rename_reading_columns(readings_df), ["fecha"]
        ).withColumns(
            {
                "month_start": F.trunc("fecha", "month"),
                "batch_time": F.current_timestamp(),
            }
        )
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
        deduplicated_df = (
            readings.with_verdicts(dated_df, self.limits)
            .groupBy("digest", *self._GROUP, "passed")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        )
        return deduplicated_df.writeStream.outputMode("update").foreachBatch(
            self._count
        )

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        passed = F.col("passed")
        flags = zip(
            self._COUNTS, [F.lit(True), passed.isNull(), passed.eqNullSafe(False)]
        )
        counts_df = batch_df.filter("is_new").select(
            *self._GROUP, *[flag.cast("bigint").alias(name) for name, flag in flags]
        )
        months_table = self._table("months", *self._GROUP)
        if months_table.before(batch_id).exists():
            counts_df = counts_df.unionByName(months_table.before(batch_id).read())
        sum_exprs = [F.sum(name).alias(name) for name in self._COUNTS]
        months_table.replace(counts_df.groupBy(*self._GROUP).agg(*sum_exprs), batch_id)


class SampleCompliance(LabStream):
    """Upsert graded samples into ``samples`` as readings, late bulletins and corrections arrive.

    Each sample stores the reading with the highest line number per parameter, so the table is the
    job's only state. It is partitioned by quarter and town bucket, and a batch reads only the
    affected partitions. Stored grades depend on the limits, so new limits require a new directory.
    """

    def result(self) -> DataFrame:
        graded_df = self._samples().read()
        return graded_df.select(
            *SAMPLE_KEY, "valores_true", "valores_false", "potable", "last_line"
        )

    def _samples(self) -> KeyedTable:
        partition_expr = F.col("quarter") * _BUCKETS_PER_QUARTER + bucket(
            "ciudad", _BUCKETS_PER_QUARTER
        )
        return self._table("samples", *SAMPLE_KEY, "quarter", part=partition_expr)

    def _writer(self, lines: DataFrame) -> DataStreamWriter:
        self._check_limits()
        readings_df = readings.rename_reading_columns(
            readings.load_readings(lines, self.limits)
        )
        projected_df = readings_df.select(*SAMPLE_KEY, "parametro", "valor", "line_no")
        return projected_df.writeStream.foreachBatch(self._regrade)

    def _check_limits(self) -> None:
        rules_table = self._table("rules", "parametro")
        if not rules_table.exists():
            rules_table.replace(self.limits)
            return
        stored_df = rules_table.read()
        if (
            not stored_df.subtract(self.limits)
            .union(self.limits.subtract(stored_df))
            .isEmpty()
        ):
            raise ValueError(
                f"{self.folder} was started with other parameters or limits; use a new folder"
            )

    def _regrade(self, lines: DataFrame, batch_id: int) -> None:
        lines, batch_stats = checkpoint_with_aggregates(
            readings.sampled(lines), lines=F.count("*")
        )
        count = batch_stats["lines"]
        previous_table = self._samples().before(batch_id)
        quarter = (F.year("fecha") * 4 + F.quarter("fecha")).alias("quarter")
        if previous_table.exists():
            existing_df = previous_table.read(
                matching=lines.select(*SAMPLE_KEY, quarter), bounded=True
            )
            stored_readings_df, stored_stats = checkpoint_with_aggregates(
                existing_df.select(*SAMPLE_KEY, F.inline("standing")),
                lines=F.count("*"),
            )
            lines = lines.unionByName(stored_readings_df)
            count = count + stored_stats["lines"]
        # Shuffle once, by date, which also aligns with the table's partitioning.
        latest_df = samples.latest_values(
            lines, periods=_num_grading_partitions(lines, count)
        )
        state_exprs = [
            F.max("line_no").alias("last_line"),
            F.collect_list(F.struct("parametro", "valor", "line_no")).alias("standing"),
        ]
        graded_df = samples.grade_samples(
            latest_df, self.limits, self.model, also=state_exprs
        )
        self._store(checkpoint(graded_df.select("*", quarter)), batch_id)

    def _store(self, graded_df: DataFrame, batch_id: int) -> None:
        self._samples().upsert(graded_df, batch_id, arranged=True)


def _num_grading_partitions(lines: DataFrame, count: int) -> int:
    """Return the number of partitions for grading a batch of ``count`` lines."""
    # Range partitioning samples its bounds and is less even than hashing, so double the partitions.
    parallelism = min(
        2 * get_shuffle_partitions(lines.sparkSession), count // _FEWEST_LINES_PER_TASK
    )
    return max(parallelism, math.ceil(count / _MOST_LINES_PER_TASK), 1)


class WaterQuality(SampleCompliance):
    """Publish scores to ``towns`` after every batch, without reprocessing earlier exports.

    Only the affected subtotals in ``quarters`` are recomputed from their samples, and only the
    affected towns from their subtotals. All towns are then scored and published, because the pH
    penalty is relative to the worst town.
    """

    def result(self) -> DataFrame:
        return self._table("towns", "municipio").read()

    def _store(self, graded_df: DataFrame, batch_id: int) -> None:
        super()._store(graded_df, batch_id)
        quarters_table = self._table(
            "quarters", "ciudad", "quarter", part=bucket("ciudad")
        )
        # Neither lookup is skewed: a town has at most one sample a day and four quarters a year.
        affected_df = self._samples().read(
            matching=graded_df.select(*quarters_table.keys), bounded=True
        )
        # Checkpoint each lookup so that no task holds the join, merge and aggregation in memory at once.
        affected_df = checkpoint(affected_df.drop("fecha", "last_line", "standing"))
        quarters_table.upsert(
            quality.compute_subtotals(affected_df, quarters_table.keys), batch_id
        )
        subtotals_df = checkpoint(
            quarters_table.read(matching=graded_df.select("ciudad"), bounded=True)
        )
        totals_df = quality.merge_subtotals(subtotals_df, "ciudad").withColumnRenamed(
            "ciudad", "municipio"
        )
        towns_table = self._table("towns", "municipio")
        if towns_table.exists():
            previous_df = towns_table.read().select(
                *totals_df.columns, F.lit(False).alias("fresh")
            )
            combined_df = previous_df.unionByName(
                totals_df.withColumn("fresh", F.lit(True))
            )
            totals_df = get_last_per_key(combined_df, ["municipio"], "fresh").drop(
                "fresh"
            )
        towns_table.replace(
            quality.score_towns(totals_df, self.model).drop(*quality.PENALTY_CAUSES),
            batch_id,
        )
