"""Aggregate readings into samples: one per town and day, with one value per parameter.

``values`` is the long format, with one row per sample and ``parametro`` holding its ``valor``.
Readings are deduplicated into this format before being collected into maps, so a sample never has
more entries than there are rules, regardless of how many duplicates the input contains.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from siterank.functions.numeric import nan_to_null
from siterank.functions.parsing import is_number_map, parse_number_map
from siterank.functions.penalties import within_limits
from siterank.operators.dedupe import get_last_per_key
from siterank.plans.readings import (
    SAMPLE_KEY,
    rename_reading_columns,
    repartition_by_sample,
    with_verdicts,
)
from siterank.settings import QualityModel

LABELS = ("comunidad_autonoma", "provincia")
# Map lookups in Spark are linear scans, so larger rule sets are joined instead of inlined.
INLINED_RULES = 256


def latest_values(
    readings: DataFrame,
    sample: Sequence[str] = SAMPLE_KEY,
    *,
    periods: int | None = None,
) -> DataFrame:
    """Return the latest value for each sample and parameter.

    The latest value is kept even if unparseable, so corrections always take precedence. Readings
    with a null ``sample`` key are dropped. See :func:`repartition_by_sample` for ``periods``.
    """
    partitioned = repartition_by_sample(
        rename_reading_columns(readings), sample, periods=periods
    )
    return partitioned.groupBy(*sample, "parametro").agg(*_latest_reading_aggs())


def values_and_labels(
    readings: DataFrame,
    sample: Sequence[str] = SAMPLE_KEY,
    labels: Sequence[str] = LABELS,
) -> DataFrame:
    """Return the :func:`latest_values` rows plus one row per sample and label combination.

    Label rows contain the ``labels``, their ``first_line`` and a null ``parametro``. Separate rows
    let the labels be grouping keys; aggregating them as strings would force a sort of all readings.
    """
    is_label = F.col("_is_label")
    label_keys = {name: F.when(is_label, F.col(name)) for name in labels}
    # Grouping sets would produce the same rows but require an extra shuffle of the readings.
    return (
        repartition_by_sample(rename_reading_columns(readings), sample)
        .withColumn("_is_label", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumns({"parametro": F.when(~is_label, F.col("parametro")), **label_keys})
        .groupBy(*sample, "parametro", *labels, "_is_label")
        .agg(
            *_latest_reading_aggs(),
            F.when(is_label, F.min("line_no")).alias("first_line"),
        )
        .drop("_is_label")
    )


def _latest_reading_aggs() -> list[Column]:
    return [
        F.max_by("valor", "line_no").alias("valor"),
        F.max("line_no").alias("line_no"),
        F.count("*").alias("readings"),
    ]


def first_label(label: str, window: WindowSpec | None = None) -> Column:
    """Aggregate :func:`values_and_labels` rows to the earliest non-null value of ``label``."""
    earliest = F.min(F.when(F.isnotnull(label), F.struct("fecha", "first_line", label)))
    return (earliest.over(window) if window else earliest)[label]


def collapse_samples(readings: DataFrame) -> DataFrame:
    """Return one row per town and day with its earliest labels and a parameter-to-value map."""
    is_value = F.isnull("first_line")
    entries = F.collect_list(F.when(is_value, F.struct("parametro", "valor")))
    return (
        values_and_labels(readings)
        .groupBy(*SAMPLE_KEY)
        .agg(
            *[first_label(name).alias(name) for name in LABELS],
            F.map_from_entries(entries).alias("analisis"),
            F.sum(F.when(is_value, F.col("readings"))).alias("readings"),
        )
    )


def grade_samples(
    values: DataFrame,
    limits: DataFrame,
    model: QualityModel = QualityModel(),
    sample: Sequence[str] = SAMPLE_KEY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count passed and failed checks per sample, and compute any extra aggregates in ``also``.

    A sample is potable if it has at least one verdict and no failures. A sample with no verdicts
    has unknown quality and must not be marked potable.
    """
    passed = F.col("passed")
    failed = ~passed
    if model.unreadable_fails:
        failed = F.coalesce(failed, F.col("maximo").isNotNull())

    def get_parameter_value(parameter: str) -> Column:
        return F.max(F.when(F.col("parametro") == parameter, nan_to_null("valor")))

    return (
        with_verdicts(values, limits)
        .groupBy(*sample)
        .agg(
            get_parameter_value(model.ph_parameter).alias("ph"),
            get_parameter_value(model.hardness_parameter).alias("dureza"),
            F.count_if(passed).alias("valores_true"),
            F.count_if(failed).alias("valores_false"),
            *also,
        )
        .withColumn("potable", _is_potable())
    )


def _is_potable() -> Column:
    return (F.col("valores_true") > 0) & (F.col("valores_false") == 0)


def failure_rates(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute each parameter's failure rate by region and year, counting each sample once."""
    group_cols = ["comunidad_autonoma", "anio", "parametro"]
    count_cols = ["checks", "unreadable", "failures"]
    region = first_label("comunidad_autonoma", Window.partitionBy(*SAMPLE_KEY))
    values = (
        values_and_labels(readings, labels=["comunidad_autonoma"])
        .withColumns({"comunidad_autonoma": region, "anio": F.year("fecha")})
        .filter(F.isnull("first_line"))
    )
    town_counts = (
        with_verdicts(values, limits)
        .groupBy(*group_cols, "ciudad")
        .agg(
            F.count("*").alias("checks"),
            F.count_if(F.col("valor").isNull()).alias("unreadable"),
            F.count_if(~F.col("passed")).alias("failures"),
        )
    )
    readable_count = F.sum("checks") - F.sum("unreadable")
    return town_counts.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        F.try_divide(F.sum("failures"), readable_count).alias("failure_rate"),
        F.count_if(F.col("failures") > 0).alias("failing_towns"),
    )


def parse_archive(archive: DataFrame, column: str = "analisis_valor") -> DataFrame:
    """Parse ``column`` into the typed map ``analisis`` and add a ``malformed`` flag.

    A column that is already a map is passed through unchanged.
    """
    raw_col = F.col(column)
    if isinstance(archive.schema[column].dataType, MapType):
        return archive.withColumns({"analisis": raw_col, "malformed": F.lit(False)})
    return archive.withColumns(
        {"analisis": parse_number_map(raw_col), "malformed": ~is_number_map(raw_col)}
    )


def grade_archive(
    parsed: DataFrame, limits: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Grade each well-formed archive row, keeping per-parameter verdicts in ``veredictos``.

    Some archived values are free-text remarks. These get no verdict and do not count as failures.
    Small rule sets are inlined into the query plan to avoid a shuffle. Larger ones are joined to
    the exploded values, with the same result.
    """
    key_cols = ["line_no", *SAMPLE_KEY]
    lines = parsed.filter(~F.col("malformed"))
    rules = limits.dropna(subset="parametro").take(INLINED_RULES + 1)
    if len(rules) > INLINED_RULES:
        return _grade_by_join(lines, key_cols, limits, model)

    bounds = json.dumps(
        {rule["parametro"]: [rule["minimo"], rule["maximo"]] for rule in rules}
    )
    bounds = F.from_json(F.lit(bounds), "map<string,array<double>>")

    def to_double(value: Column) -> Column:
        return nan_to_null(value.try_cast("double"))

    def check_limits(name: Column, value: Column) -> Column:
        return within_limits(
            to_double(value), nan_to_null(bounds[name][0]), bounds[name][1]
        )

    def count_verdicts(outcome: bool) -> Column:
        return F.size(F.array_remove(F.map_values("veredictos"), not outcome)).cast(
            "bigint"
        )

    verdicts = F.map_filter(
        F.transform_values("analisis", check_limits), lambda _, v: v.isNotNull()
    )
    graded = lines.withColumn(
        "veredictos", F.coalesce(verdicts, F.create_map())
    ).select(
        *key_cols,
        to_double(F.col("analisis")[model.ph_parameter]).alias("ph"),
        to_double(F.col("analisis")[model.hardness_parameter]).alias("dureza"),
        count_verdicts(True).alias("valores_true"),
        count_verdicts(False).alias("valores_false"),
        "veredictos",
    )
    return graded.withColumn("potable", _is_potable())


def _grade_by_join(
    lines: DataFrame, key_cols: Sequence[str], limits: DataFrame, model: QualityModel
) -> DataFrame:
    values = lines.select(
        *key_cols, F.explode_outer("analisis").alias("parametro", "valor")
    )
    values = values.withColumn("valor", F.col("valor").try_cast("double"))
    verdict = F.when(F.col("passed").isNotNull(), F.struct("parametro", "passed"))
    verdicts = F.map_from_entries(F.collect_list(verdict)).alias("veredictos")
    return grade_samples(
        values, limits, replace(model, unreadable_fails=False), key_cols, [verdicts]
    )


def get_latest_archived_samples(parsed: DataFrame) -> DataFrame:
    """Return the parameter map from the latest well-formed archive row for each town and day."""
    valid_rows = parsed.filter(~F.col("malformed")).dropna(subset=list(SAMPLE_KEY))
    return get_last_per_key(
        valid_rows.select(*SAMPLE_KEY, "analisis", "line_no"), SAMPLE_KEY
    ).drop("line_no")


def merge_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Return only the upserted samples, each marked ``inserted`` or ``updated``.

    Parameters found only in ``history`` are preserved. On conflict, ``changes`` takes precedence.
    """
    old, new = F.col("_stored"), F.col("analisis")
    unchanged = F.map_filter(
        old, lambda parameter, _: ~F.map_contains_key(new, parameter)
    )
    return (
        changes.select(*SAMPLE_KEY, "analisis")
        .join(
            history.withColumnRenamed("analisis", "_stored"), list(SAMPLE_KEY), "left"
        )
        .select(
            *SAMPLE_KEY,
            F.coalesce(F.map_concat(unchanged, new), new).alias("analisis"),
            F.when(old.isNull(), "inserted").otherwise("updated").alias("action"),
        )
    )
