"""Clean individual lab readings, validate them against limits and profile them.

``export`` is the raw table of strings, and ``readings`` is the typed output of :func:`load_readings`.
``limits`` is a small rule table, which is broadcast once its size has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import constant_array, nan_to_null
from siterank.functions.parsing import parse_dayfirst_date, parse_decimal_comma
from siterank.functions.penalties import excess, within_limits
from siterank.functions.text import empty_to_null, region_name, town_name
from siterank.operators.filters import prevent_filter_pushdown
from siterank.runtime.session import get_shuffle_partitions
from siterank.runtime.workspace import checkpoint

SAMPLE_KEY = ("ciudad", "fecha")
USED = "used"

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000
# Distinct counts are exact up to 2**_SKETCH_BITS and have a standard error of 0.8% above that.
_SKETCH_BITS = 14
# A block spans 2**_BLOCK_BITS line numbers: one for each bit of a bigint.
_BLOCK_BITS = 6


def clean_readings(export: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse and normalize every row, retaining the ``keep`` columns. Unparseable values become null."""
    return export.select(
        "line_no",
        region_name(empty_to_null("comunidad_autonoma")).alias("comunidad_autonoma"),
        empty_to_null("provincia").alias("provincia"),
        _town().alias("ciudad"),
        _day().alias("fecha"),
        empty_to_null("laboratorio").alias("laboratorio"),
        empty_to_null("clase_de_boletin").alias("clase_de_boletin"),
        empty_to_null("tipo_de_analisis").alias("tipo_de_analisis"),
        _value().alias("valor_cuantificado"),
        empty_to_null("unidades").alias("unidades"),
        *keep,
    )


def _town() -> Column:
    return town_name(empty_to_null("ciudad"))


def _day() -> Column:
    return parse_dayfirst_date(F.col("fecha"))


def _value() -> Column:
    return parse_decimal_comma(F.col("valor_cuantificado"))


def _has_rule() -> Column:
    return F.col("tipo_de_analisis") == F.col("parametro")


def _rules(limits: DataFrame) -> DataFrame:
    return limits.select("parametro", nan_to_null("minimo").alias("minimo"), "maximo")


def load_readings(
    export: DataFrame, limits: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return cleaned rows whose parameter has an exact match in ``limits``. Duplicates are kept."""
    return clean_readings(export.join(limits, _has_rule(), "left_semi"), keep)


def rename_reading_columns(readings: DataFrame) -> DataFrame:
    """Rename the parameter and value columns to ``parametro`` and ``valor`` for downstream steps."""
    return readings.withColumnsRenamed(
        {"tipo_de_analisis": "parametro", "valor_cuantificado": "valor"}
    )


def sampled(readings: DataFrame, sample_key: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Drop readings with a null in any of the ``sample_key`` columns."""
    return prevent_filter_pushdown(readings, sample_key).dropna(subset=list(sample_key))


def repartition_by_sample(
    readings: DataFrame,
    sample_key: Sequence[str] = SAMPLE_KEY,
    *,
    periods: int | None = None,
) -> DataFrame:
    """Repartition the output of :func:`sampled` so that grouping within samples needs no more shuffles.

    Duplicates per sample and parameter are rare, so map-side aggregation saves little and makes a
    task buffer its whole input split. The partition count is explicit because the rows compress
    so well that partitions coalesced by byte size would exceed a task's memory.

    With ``periods``, samples are range-partitioned by date, then town, into that many partitions of
    similar size. Computing the range bounds takes an extra pass, so materialize the readings first.
    """
    if periods:
        return sampled(readings, sample_key).repartitionByRange(
            periods, *reversed(sample_key)
        )
    num_partitions = get_shuffle_partitions(readings.sparkSession)
    return sampled(readings, sample_key).repartition(num_partitions, *sample_key)


def with_verdicts(values: DataFrame, limits: DataFrame) -> DataFrame:
    """Add each value's bounds and a ``passed`` flag, which is null if the rule or value is missing."""
    passed = within_limits(nan_to_null("valor"), F.col("minimo"), F.col("maximo"))
    return values.join(_rules(limits), "parametro", "left").withColumn("passed", passed)


def check_limits(export: DataFrame, limits: DataFrame) -> DataFrame:
    """Check every export row against its limits and report how far outside them its value lies."""
    excess_amount = excess(F.col("valor"), F.col("minimo"), F.col("maximo"))
    checked_readings = with_verdicts(
        rename_reading_columns(clean_readings(export)), limits
    )
    return checked_readings.select(
        "line_no", "valor", "passed", excess_amount.alias("excess")
    )


def limit_alerts(export: DataFrame, limits: DataFrame) -> DataFrame:
    """Return rows whose parsed value violates a limit, with the direction and the violated bound."""
    exceeds_max = F.col("valor") > F.col("maximo")
    return (
        with_verdicts(
            prevent_filter_pushdown(
                rename_reading_columns(clean_readings(export)), ["valor"]
            ),
            limits,
        )
        .filter(~F.col("passed"))
        .select("line_no", "ciudad", "fecha", "parametro", "valor", "minimo", "maximo")
        .withColumns(
            {
                "side": F.when(exceeds_max, "above").otherwise("below"),
                "bound": F.when(exceeds_max, F.col("maximo")).otherwise(
                    F.col("minimo")
                ),
            }
        )
        .drop("minimo", "maximo")
    )


def classify_lines(export: DataFrame, limits: DataFrame) -> DataFrame:
    """Add an ``outcome`` to every raw export line: ``used``, or the reason it was not.

    Superseded lines are found by joining on blocks of line numbers. This join key cannot be skewed,
    and adjacent lines, which share most of their text, stay together and compress well in the shuffle.
    """
    checks = {
        "unknown_parameter": F.col("parametro").isNull(),
        "no_town": _town().isNull(),
        "bad_date": _day().isNull(),
        "unreadable_value": _value().isNull(),
        USED: F.lit(True),
    }
    # Encode the row-level outcome as an integer, so counts can prune the text columns before the shuffle.
    outcome_index = F.coalesce(
        *[F.when(condition, index) for index, condition in enumerate(checks.values())]
    )
    lines = export.join(limits.select("parametro"), _has_rule(), "left").select(
        _block().alias("_block"), outcome_index.alias("_own"), *export.columns
    )
    row_outcome = constant_array(list(checks), "string")[F.col("_own")]
    is_latest = F.bit_get("_standing", _block_offset()).eqNullSafe(1)
    outcome = F.when(
        row_outcome.isin("unreadable_value", USED) & ~is_latest, "superseded"
    ).otherwise(row_outcome)
    # A shuffle hash join streams the lines, whereas a sort-merge join would sort and spill their text.
    latest_bitmaps = checkpoint(_latest_line_bitmaps(export, limits)).hint(
        "shuffle_hash"
    )
    return lines.join(latest_bitmaps, "_block", "left").select(
        *export.columns, outcome.alias("outcome")
    )


def _latest_line_bitmaps(export: DataFrame, limits: DataFrame) -> DataFrame:
    """Build a bitmap per block that marks the last line for each sample and parameter."""
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), _block_offset())
    return (
        repartition_by_sample(load_readings(export, limits))
        .groupBy(*SAMPLE_KEY, "tipo_de_analisis")
        .agg(F.max("line_no").alias("line_no"))
        .groupBy(_block().alias("_block"))
        .agg(F.bit_or(bit_mask).alias("_standing"))
    )


def _block() -> Column:
    return F.shiftright("line_no", _BLOCK_BITS)


def _block_offset() -> Column:
    return F.pmod("line_no", F.lit(2**_BLOCK_BITS)).cast("int")


def outcomes_by_laboratory(outcomes: DataFrame) -> DataFrame:
    """Return the line count and first line number for each laboratory and outcome."""
    return outcomes.groupBy(
        empty_to_null("laboratorio").alias("laboratorio"), "outcome"
    ).agg(F.count("*").alias("lines"), F.min("line_no").alias("first_line"))


def parameter_quantiles(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Return the approximate p50, p95 and p99 of each parameter, alongside its upper limit.

    The estimates come from mergeable sketches and are always observed values.
    """
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    approx_quantiles = F.percentile_approx(
        "valor", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        rename_reading_columns(readings)
        .groupBy("parametro")
        .agg(F.count("valor").alias("n"), approx_quantiles.alias("quantiles"))
        .filter(F.col("n") > 0)
        .join(limits, "parametro")
        .select(
            "parametro",
            "n",
            "maximo",
            *[
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(percentiles)
            ],
        )
    )


def estimate_monitoring_coverage(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct towns and samples tested per parameter and year.

    A theta sketch depends only on the set of distinct inputs, so duplicates and row order do not
    affect the estimates.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        )

    return (
        sampled(rename_reading_columns(readings))
        .groupBy("parametro", F.year("fecha").alias("anio"))
        .agg(
            F.count("*").alias("readings"),
            estimate_distinct_count("ciudad").alias("towns"),
            estimate_distinct_count(*SAMPLE_KEY).alias("samples"),
        )
    )
