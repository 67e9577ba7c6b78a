"""Tests for the general-purpose operators, using pandas and NumPy as references."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from siterank.operators import ordering, quantiles, scaling, statistics
from siterank.operators.dedupe import get_first_per_key, get_last_per_key
from siterank.operators.filters import prevent_filter_pushdown
from siterank.operators.joins import skew_aware_join, checkpoint_with_size
from siterank.operators.quantiles import Distribution
from siterank.runtime.session import configured
from tests.support import collect_as_dict, make_df, plan_of, capture_plans


def numbered(spark, values):
    return make_df(spark, "id int, value double", enumerate(values))


def collect_ordered_by_id(df, *columns):
    return [value for _, value in sorted(collect_as_dict(df, "id", *columns).items())]


def generate_skewed_values(count, seed=0):
    """Generate long-tailed values, of which about a third are 0 and some are null or NaN."""
    rng = random.Random(seed)
    return [
        rng.choice([0.0, 0.0, 0.0, None, math.nan, *[rng.lognormvariate(0, 4) - 1] * 4])
        for _ in range(count)
    ]


@pytest.fixture
def hot_facts(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 50 != 1, F.col("id") % 400)
    return spark.range(6000).withColumn("key", key)


class TestSkewAwareJoin:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_matches_plain_join(self, spark, at_any_scale, hot_facts, how):
        lookup_df = make_df(
            spark, "key int, label string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
        )
        joined_df = skew_aware_join(hot_facts, lookup_df, ["key"], row_id="id", how=how)
        expected_df = hot_facts.join(lookup_df, "key", how).select(*joined_df.columns)
        assert Counter(joined_df.collect()) == Counter(expected_df.collect())

    def test_null_safe_join_matches_null_keys(self, spark, at_any_scale, hot_facts):
        lookup_df = make_df(spark, "key bigint, label string", [(None, "none")])
        joined_df = skew_aware_join(
            hot_facts, lookup_df, ["key"], row_id="id", how="inner", null_safe=True
        )
        assert joined_df.count() == hot_facts.where("key IS NULL").count() > 0

    def test_distributes_hot_key_across_partitions(self, spark, at_scale, hot_facts):
        lookup_df = spark.range(400).select(
            F.col("id").alias("key"), F.lit("x").alias("label")
        )
        with configured(spark, {"spark.sql.shuffle.partitions": 32}):
            joined_df = skew_aware_join(hot_facts, lookup_df, ["key"], row_id="id")
            partition_sizes = Counter(
                joined_df.select(F.spark_partition_id()).collect()
            )
        assert max(partition_sizes.values()) < 6000 / 10

    def test_inner_join_distributes_right_side_hot_key(
        self, spark, at_scale, hot_facts
    ):
        unique_keys_df = spark.range(400).select(
            F.col("id").alias("key"), F.col("id").alias("own_id")
        )
        with configured(spark, {"spark.sql.shuffle.partitions": 32}):
            joined_df = skew_aware_join(
                unique_keys_df, hot_facts, ["key"], row_id="own_id", how="inner"
            )
            partition_sizes = Counter(
                joined_df.select(F.spark_partition_id()).collect()
            )
        assert partition_sizes.total() == hot_facts.dropna().count()
        assert max(partition_sizes.values()) < 6000 / 10

    def test_broadcasts_only_tables_within_threshold(self, spark):
        small_df = make_df(spark, "key bigint, label string", [(7, "x")])
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
            assert checkpoint_with_size(small_df).fits_broadcast
            assert not checkpoint_with_size(
                small_df.withColumn("label", F.repeat("label", 2000))
            ).fits_broadcast
            assert not checkpoint_with_size(
                small_df.withColumn("list", F.array_repeat("key", 200))
            ).fits_broadcast

    def test_rejects_join_types_that_would_duplicate_right_rows(self, hot_facts):
        with pytest.raises(ValueError, match="full"):
            skew_aware_join(hot_facts, hot_facts, ["key"], row_id="id", how="full")


class TestOrdering:
    def test_number_rows(self, spark, at_any_scale):
        df = spark.range(3000).withColumn("score", F.col("id") % 3)
        row_numbers = collect_ordered_by_id(
            ordering.number_rows(df, [F.desc("score"), "id"], "place"), "place"
        )
        assert row_numbers == [(2 - id % 3) * 1000 + id // 3 + 1 for id in range(3000)]

    def test_running_total(self, spark, at_any_scale):
        totals_df, grand_total = ordering.running_total(
            spark.range(2000), ["id"], "id", "so_far"
        )
        assert (
            collect_ordered_by_id(totals_df, "so_far")
            == np.arange(2000).cumsum().tolist()
        )
        assert grand_total == sum(range(2000))

    def test_rank_transform_assigns_average_rank_to_ties(self, spark):
        df = numbered(spark, [1.0, 2.0, 2.0, 9.0, None])
        ranked_df = ordering.rank_transform(df, "value", "rank", row_id="id")
        assert collect_ordered_by_id(ranked_df, "rank") == [
            0.25,
            0.625,
            0.625,
            1.0,
            None,
        ]

    def test_rank_transform_matches_pandas_on_skewed_column(self, spark, at_scale):
        values = generate_skewed_values(2000)
        ranked_df = ordering.rank_transform(
            numbered(spark, values), "value", "rank", row_id="id"
        )
        pd.testing.assert_series_equal(
            pd.Series(collect_ordered_by_id(ranked_df, "rank")),
            pd.Series(values).rank(pct=True),
        )

    def test_top_n_avoids_global_sort(self, spark, hot_facts):
        top_df, plans = capture_plans(
            spark, lambda: ordering.top_n(hot_facts, [F.desc("id")], 2, "at")
        )
        assert collect_as_dict(top_df, "at", "id") == {1: 5999, 2: 5998}
        assert "TakeOrderedAndProject" in plans and "rangepartitioning" not in plans

    def test_top_n_per_group(self, spark):
        df = spark.range(1000).withColumn("group", F.least(F.col("id"), F.lit(1)))
        top_df = ordering.top_n_per_group(
            df, ["group"], [F.desc("id")], 3, "place", row_id="id"
        )
        assert collect_as_dict(top_df, "id", "place") == {0: 1, 999: 1, 998: 2, 997: 3}


def test_first_and_last_per_key_return_whole_rows(spark):
    rows = [
        (5, 1, 1.0, None),
        (2, 1, None, "x"),
        (9, None, 3.0, "y"),
        (7, None, 4.0, "z"),
    ]
    df = make_df(spark, "line_no bigint, key int, a double, b string", rows)
    assert set(get_first_per_key(df, ["key"]).collect()) == {rows[1], rows[3]}
    assert set(get_last_per_key(df, ["key"]).collect()) == {rows[0], rows[2]}


def test_prevent_filter_pushdown_avoids_recomputing_column(spark):
    df = spark.range(20).withColumn("digest", F.md5(F.col("id").cast("string")))
    filtered_df = prevent_filter_pushdown(df, ["digest"]).where("digest > '8'")
    assert filtered_df.collect() == df.where("digest > '8'").collect()
    assert plan_of(filtered_df).count("md5") == 1


class TestQuantiles:
    GROUPS = {
        "tail": generate_skewed_values(1500),
        "two far clumps": [
            offset + step * 1e-12 for offset in (0.0, 1e3) for step in range(300)
        ],
        "many scales": [2.0**-power for power in range(60)],
        "constant": [4.0] * 100,
        None: [-3.0],
    }

    def test_grouped_quantiles_match_numpy(self, spark, at_any_scale):
        rows = [
            (group, value) for group, values in self.GROUPS.items() for value in values
        ]
        df = make_df(spark, "name string, value double", [*rows, ("gaps only", None)])
        quantiles_df = Distribution.of(df, "value", ["name"]).quantiles(
            low=0.0, mid=0.5, high=0.95
        )
        expected = {
            group: pytest.approx(
                np.nanquantile(np.array(values, float), [0, 0.5, 0.95]), rel=1e-12
            )
            for group, values in self.GROUPS.items()
        }
        assert collect_as_dict(
            quantiles_df, "name", "low", "mid", "high"
        ) == expected | {"gaps only": (None,) * 3}

    def test_range_narrowing_converges_with_infinite_values(self, spark, monkeypatch):
        monkeypatch.setattr(quantiles, "VALUES_PER_TASK", 1)
        df = numbered(spark, [-math.inf, -1.7e308, 1.0, 2.0, 3.0, 1.7e308, math.inf])
        assert Distribution.of(df, "value").quantile(0.5) == 2.0

    def test_empty_input_returns_none(self, spark):
        assert Distribution.of(numbered(spark, []), "value").quantile(0.5) is None


class TestScaling:
    @pytest.mark.parametrize(
        ("values", "scaled"),
        [
            ([10.0, 20.0, 30.0], [0.0, 0.5, 1.0]),
            ([0.0, None, math.nan, 10.0], [0.0, None, None, 1.0]),
            ([7.0, None, 7.0], [0.0, 0.0, 0.0]),
            ([None, math.nan], [0.0, 0.0]),
        ],
    )
    def test_minmax(self, spark, values, scaled):
        df = scaling.minmax_scale(numbered(spark, values), "value", "out")
        assert collect_ordered_by_id(df, "out") == scaled

    @pytest.mark.parametrize(
        ("values", "scaled"),
        [
            ([1.0, 2.0, 4.0, 10.0], [100 / 9.1, 200 / 9.1, 400 / 9.1, 100.0]),
            ([0.0] * 30 + [5.0], [0.0] * 31),
        ],
    )
    def test_percentile(self, spark, values, scaled):
        df = scaling.percentile_scale(numbered(spark, values), "value", "out", 0.95)
        assert collect_ordered_by_id(df, "out") == pytest.approx(scaled)

    def test_global_median_includes_group_imputed_rows(self, spark, at_any_scale):
        names = [*"AAABC", None, None]
        values = [0.0, None, None, 1.0, None, 9.0, None]
        df = make_df(
            spark, "id int, name string, value double", zip(range(7), names, values)
        )
        imputed_df = scaling.impute_median(
            df, "value", "out", group="name", row_id="id"
        )
        assert collect_ordered_by_id(imputed_df, "out") == [
            0.0,
            0.0,
            0.0,
            1.0,
            0.0,
            9.0,
            0.0,
        ]
        assert (
            collect_ordered_by_id(imputed_df, "origin")
            == "own group group own global own global".split()
        )

    def test_constant_column_scales_to_zero_without_imputation(self, spark):
        df = numbered(spark, [7.0, None]).withColumn("name", F.lit("A"))
        scaled_df = scaling.scale_and_fill(
            df, "value", "out", group="name", row_id="id"
        )
        assert collect_ordered_by_id(scaled_df, "out", "origin") == [
            (0.0, "own"),
            (0.0, "own"),
        ]

    @pytest.mark.parametrize(
        "values",
        [
            generate_skewed_values(30_000),
            [3.0, -0.0, 0.0],
            [5.0] * 40,
            [1.0],
            [None, math.nan],
        ],
    )
    def test_approx_rank_is_within_tolerance_and_monotonic(self, spark, values):
        ranked_df = scaling.approx_rank(
            numbered(spark, values).repartition(5), "value", "rank"
        )
        ranked_pdf = pd.DataFrame(
            {"value": values, "rank": collect_ordered_by_id(ranked_df, "rank")},
            dtype=float,
        )
        assert ranked_pdf["rank"].isna().equals(ranked_pdf["value"].isna())
        non_null_pdf = ranked_pdf.dropna().sort_values("value")
        error = (non_null_pdf["rank"] - non_null_pdf["value"].rank(pct=True)).abs()
        assert (error <= 0.005 + 1 / max(len(non_null_pdf), 1)).all()
        assert (
            non_null_pdf["rank"].is_monotonic_increasing
            and non_null_pdf["rank"].between(0, 1).all()
        )
        assert (non_null_pdf.groupby("value")["rank"].nunique() == 1).all()


class TestStatistics:
    def test_histogram_assigns_boundary_value_to_upper_bin(self, spark):
        bins_df = statistics.histogram(
            numbered(spark, [step / 60 for step in range(61)]), "value", 60
        )
        assert collect_as_dict(bins_df, "bin", "count") == dict.fromkeys(
            range(1, 60), 1
        ) | {60: 2}

    def test_histogram_assigns_constant_column_to_first_bin(self, spark):
        bins_df = statistics.histogram(numbered(spark, [2.0, 2.0, None]), "value", 2)
        assert sorted(bins_df.collect()) == [(1, 2.0, 2.0, 2), (2, 2.0, 2.0, 0)]

    def test_share_below_denominator_includes_missing_values(self, spark):
        df = numbered(spark, [0.01, 0.05, None, math.nan])
        profile_df = statistics.describe(df, ["value"], 0.05)
        assert collect_as_dict(profile_df, "indicator", "n", "share_below") == {
            "value": (2, 0.25)
        }

    def test_correlations(self, spark):
        pdf = pd.DataFrame(
            {"id": range(200), "target": generate_skewed_values(200), "flat": 0.1}
        )
        pdf["tied"] = (pdf["target"].clip(upper=3) + pdf["id"] % 4) // 1
        df = spark.createDataFrame(pdf)
        correlations_df = statistics.correlations(
            df, ["tied", "flat"], "target", row_id="id"
        )
        expected = [
            pdf.corr(method).at["tied", "target"] for method in ("pearson", "spearman")
        ]
        assert collect_as_dict(correlations_df, "indicator", "pearson", "spearman") == {
            "tied": pytest.approx(expected),
            "flat": (None, None),
        }

    def test_nested_variance(self, spark):
        rows = [
            (1, 1, 0.0),
            (1, 1, 2.0),
            (1, 2, 3.0),
            (1, 2, 3.0),
            *[(None, 1, 6.0)] * 4,
        ]
        df = make_df(spark, "region int, town int, value double", rows)
        components = statistics.nested_variance(
            df, ["value"], ["region"], ["town"]
        ).first()
        assert components[1:] == pytest.approx((4.75, 4.0, 0.5, 0.25))
