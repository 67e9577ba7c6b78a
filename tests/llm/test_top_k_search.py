"""Test MaxScore top-k search against exhaustive scoring."""

from __future__ import annotations

import math
import random
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from siterank.llm.top_k_search import IndexWindow, Postings, quantize, top_k
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_arrow_table, collect_as_dict, make_df

VECTORS_SCHEMA = "vec_id long, vector map<int, long>"
SPARSE_VECTORS = st.dictionaries(st.integers(0, 9), st.integers(-9, 9))


def dot_product(a, b):
    return sum(weight * b.get(term, 0) for term, weight in a.items())


def make_index_window(vectors) -> IndexWindow:
    rows = [
        (vec_id, list(vector), list(vector.values()))
        for vec_id, vector in enumerate(vectors)
    ]
    return IndexWindow(
        make_arrow_table("vec_id long, terms array<int>, weights array<long>", rows)
    )


@settings(deadline=None)
@given(st.lists(SPARSE_VECTORS, min_size=1), SPARSE_VECTORS, st.integers(-50, 120))
def test_window_search_returns_all_scores_at_or_above_threshold(
    spark, vectors, query, threshold
):
    scores = [
        (vec_id, dot_product(query, vector)) for vec_id, vector in enumerate(vectors)
    ]
    actual = zip(*make_index_window(vectors).search(query, threshold))
    assert list(actual) == [
        (vec_id, score) for vec_id, score in scores if score >= threshold
    ]


def test_non_essential_terms_are_probed_only_for_competitive_rows(spark):
    window = make_index_window([{0: 1, 1: 1}] * 99 + [{0: 1, 2: 50}])
    with (
        patch.object(
            Postings, "traverse", autospec=True, side_effect=Postings.traverse
        ) as traverse_spy,
        patch.object(
            Postings, "probe", autospec=True, side_effect=Postings.probe
        ) as probe_spy,
    ):
        assert list(zip(*window.search({0: 1, 1: 1, 2: 1}, 10))) == [(99, 51)]
    assert traverse_spy.call_count == 1
    assert [call.args[1].tolist() for call in probe_spy.call_args_list] == [[99], [99]]


def test_shards_and_blocks_merge_to_exact_top_k(spark, monkeypatch):
    for name, value in {
        "SHARD_POSTINGS": 700,
        "BLOCK_POSTINGS": 50,
        "FIRST_WINDOW": 8,
    }.items():
        monkeypatch.setattr(f"siterank.llm.top_k_search.{name}", value)
    rng = random.Random(1)
    vectors = {
        vec_id: {
            term: rng.randint(-3, 3) for term in rng.sample(range(12), rng.randrange(9))
        }
        for vec_id in range(-100, 300)
    }
    vectors |= dict.fromkeys(range(300, 500), {1: 3, 2: -2})
    invalid_rows = [(None, {1: 9}), (520, None), (540, {1: None}), (560, {1: 2**40})]
    df = make_df(
        spark, VECTORS_SCHEMA, [*vectors.items(), (20, vectors[20]), *invalid_rows]
    )
    df = with_conflicting_columns(df, ["score", "rank", "terms", "pairing"])
    expected = []
    for query_id in range(-100, 500, 20):
        candidates = [
            (-dot_product(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        expected += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(candidates)[:4], 1)
        ]
    assert sorted(top_k(df.filter("vec_id % 20 = 0"), df, 4).collect()) == expected


def test_handles_fewer_than_k_or_no_candidates(spark):
    df = make_df(spark, VECTORS_SCHEMA, [(1, {0: 2}), (2, {0: -3})])
    with_self_match_df = top_k(df.filter("vec_id = 1"), df, 5, skip_own=False)
    assert sorted(with_self_match_df.collect()) == [(1, 1, 1, 4), (1, 2, 2, -6)]
    assert top_k(df, df.limit(0), 5).collect() == []


def test_quantize_rounds_down_and_rejects_null_or_non_finite_values(spark):
    vectors = [[0.5, -0.001, 0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = make_df(spark, "id int, embedding array<float>", enumerate(vectors))
    actual = collect_as_dict(
        df.withColumn("vector", quantize("embedding")), "id", "vector"
    )
    assert actual == {0: {0: 128, 1: -1}, 1: {}} | dict.fromkeys(range(2, 6))
