"""Score each town's tap water from 0 to 100, where higher means poorer quality.

Hard water, out-of-range pH and frequent test failures drive households to buy bottled water, so a
high ``no_potabilidad`` marks a good prospect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import sum_columns, clip, nan_to_null
from siterank.functions.penalties import (
    distance_outside,
    failure_penalty,
    hardness_penalty,
)
from siterank.functions.text import town_name
from siterank.operators.joins import skew_aware_join
from siterank.plans import samples
from siterank.plans.readings import SAMPLE_KEY, sampled
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import checkpoint_with_aggregates
from siterank.settings import QualityModel

# Maps each penalty's points column to its name in reports.
PENALTY_CAUSES = {
    "hardness_points": "hardness",
    "ph_points": "ph",
    "failure_points": "failures",
}
# Maps label columns in the readings to their names in the town-level output.
TOWN_LABELS = {"comunidad_autonoma": "ccaa", "provincia": "provincia"}


def aggregate_by_town(
    graded_samples: DataFrame, town: Sequence[str], extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate graded samples by town. Means are over samples, not over raw readings."""
    return graded_samples.groupBy(*town).agg(
        *extra_aggs,
        F.avg("ph").alias("ph_medio"),
        F.avg("dureza").alias("dureza_media"),
        F.sum("valores_true").alias("parametros_ok"),
        F.sum("valores_false").alias("parametros_fuera_rango"),
        F.count("potable").alias("n_muestras"),
        F.count_if("potable").alias("n_potable"),
    )


def compute_subtotals(
    graded_samples: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Run :func:`aggregate_by_town`, adding the non-null counts needed to merge the means."""
    return aggregate_by_town(
        graded_samples,
        group_cols,
        [F.count(name).alias(f"n_{name}") for name in ("ph", "dureza")],
    )


def merge_subtotals(subtotals: DataFrame, town: str) -> DataFrame:
    """Merge :func:`compute_subtotals` rows into the equivalent :func:`aggregate_by_town` result."""
    mean_weights = {"ph_medio": F.col("n_ph"), "dureza_media": F.col("n_dureza")}
    count_cols = ("parametros_ok", "parametros_fuera_rango", "n_muestras", "n_potable")
    return subtotals.groupBy(town).agg(
        *[
            F.try_divide(F.sum(F.col(name) * n), F.sum(n)).alias(name)
            for name, n in mean_weights.items()
        ],
        *[F.sum(name).alias(name) for name in count_cols],
    )


def score_towns(totals: DataFrame, model: QualityModel = QualityModel()) -> DataFrame:
    """Add the points for each penalty and their clipped sum, ``no_potabilidad``.

    The pH penalty is normalized by the largest deviation, so each town's score depends on all others.
    """
    ph_deviation = distance_outside(nan_to_null("ph_medio"), model.ph_band)
    totals, maxima = checkpoint_with_aggregates(totals, off_ph=F.max(ph_deviation))
    ph_factor = (
        F.pow(ph_deviation / maxima["off_ph"], 2) if maxima["off_ph"] else F.lit(0.0)
    )
    hardness_factor = hardness_penalty(nan_to_null("dureza_media"), model)
    failure_factor = failure_penalty(
        F.col("parametros_ok"), F.col("parametros_fuera_rango")
    )
    return totals.withColumns(
        {
            "hardness_points": hardness_factor * model.hardness_points,
            "ph_points": ph_factor * model.ph_points,
            "failure_points": failure_factor * model.failure_points,
        }
    ).withColumn(
        "no_potabilidad", clip(sum_columns(map(F.col, PENALTY_CAUSES)), 0.0, 100.0)
    )


def town_quality(
    readings: DataFrame,
    limits: DataFrame,
    model: QualityModel = QualityModel(),
    *,
    town: Sequence[str] = ("ciudad",),
    labels: Mapping[str, str] = TOWN_LABELS,
) -> DataFrame:
    """Compute town quality scores from readings, grouping by the ``town`` columns."""
    sample_key = [*town, "fecha"]
    if labels:
        # Label rows pass through ungraded, so that only the final aggregation handles strings.
        values = samples.values_and_labels(readings, sample_key, list(labels))
        graded_samples = samples.grade_samples(
            values, limits, model, [*sample_key, *labels, "first_line"]
        )
        graded_samples = graded_samples.withColumn(
            "potable", F.when(F.isnull("first_line"), F.col("potable"))
        )
    else:
        values = samples.latest_values(readings, sample_key)
        graded_samples = samples.grade_samples(values, limits, model, sample_key)
    label_aggs = [
        samples.first_label(label).alias(name) for label, name in labels.items()
    ]
    totals = aggregate_by_town(graded_samples, town, label_aggs).withColumnRenamed(
        "ciudad", "municipio"
    )
    return score_towns(totals, model)


def explain_scores(scored: DataFrame) -> DataFrame:
    """Return each town's points by penalty and its ``main_cause``: the largest, or the first on a tie."""
    max_points = F.greatest(*PENALTY_CAUSES)
    candidate_causes = [
        F.when(F.col(points_col) == max_points, cause)
        for points_col, cause in PENALTY_CAUSES.items()
    ]
    main_cause = F.coalesce(F.when(max_points < 1e-9, "none"), *candidate_causes)
    return scored.select("municipio", *PENALTY_CAUSES, main_cause.alias("main_cause"))


def quality_by_province(
    readings: DataFrame, limits: DataFrame, model: QualityModel = QualityModel()
) -> DataFrame:
    """Compute quality scores by town and province, alongside the standard score.

    Towns with the same name in different provinces are scored separately, and unparseable values
    do not count as failures.
    """
    lenient_model = replace(model, unreadable_fails=False)
    scores_by_province, standard_scores = run_concurrently(
        readings.sparkSession,
        lambda: town_quality(
            readings, limits, lenient_model, town=["ciudad", "provincia"], labels={}
        ),
        lambda: town_quality(readings, limits, model, labels={}),
    )
    return skew_aware_join(
        scores_by_province.select(
            "municipio", "provincia", "n_muestras", "n_potable", "no_potabilidad"
        ),
        standard_scores.select(
            "municipio", F.col("no_potabilidad").alias("standard_score")
        ),
        ["municipio"],
        row_id="provincia",
    )


def count_samples_by_town(readings: DataFrame) -> DataFrame:
    """Count the distinct samples for each town name in the export, returned as ``municipio``."""
    distinct_samples = sampled(readings).select(*SAMPLE_KEY).distinct()
    return distinct_samples.groupBy(F.col("ciudad").alias("municipio")).agg(
        F.count("*").alias("n_muestras")
    )


def join_by_name(places: DataFrame, lookup: DataFrame, *, row_id: str) -> DataFrame:
    """Left-join a table keyed by the export's town names onto places that have a ``municipio``.

    The export has no town codes, so towns with the same name match the same row.
    """
    keyed_places = places.withColumn("_name", town_name("municipio"))
    keyed_lookup = lookup.withColumnRenamed("municipio", "_name")
    return skew_aware_join(keyed_places, keyed_lookup, ["_name"], row_id=row_id).drop(
        "_name"
    )


def reconcile_names(readings: DataFrame, towns: DataFrame) -> DataFrame:
    """Compare the export's town names with the register to find unmatched or ambiguous join keys."""
    registered_names = (
        towns.filter(F.col("municipio").isNotNull())
        .groupBy(town_name("municipio").alias("municipio"))
        .agg(
            F.count("*").alias("towns"),
            *[
                F.when(F.count("*") == 1, F.min(code)).alias(code)
                for code in ("cpro", "cmun")
            ],
        )
    )
    status = (
        F.when(F.col("n_muestras") == 0, "not_sampled")
        .when(F.col("towns") == 0, "not_registered")
        .when(F.col("towns") == 1, "matched")
        .otherwise("ambiguous")
    )
    return (
        registered_names.join(count_samples_by_town(readings), "municipio", "full")
        .fillna(0, ["towns", "n_muestras"])
        .select(
            "municipio", "towns", "n_muestras", status.alias("status"), "cpro", "cmun"
        )
    )
