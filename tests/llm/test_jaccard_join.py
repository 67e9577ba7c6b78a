"""Test the Jaccard similarity join against brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siterank.llm import jaccard_join
from siterank.llm.arrays import lengths_to_offsets
from siterank.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from siterank.llm.skip_join import (
    OverlapCounter,
    TokenSets,
    SkipIndex,
    find_similar_sets,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_as_dict, make_df


def make_token_sets(sets):
    """Build TokenSets using token values as frequency ranks and each full set as its prefix."""
    tokens = np.array([token for token_set in sets for token in sorted(token_set)])
    offsets = lengths_to_offsets([len(token_set) for token_set in sets])
    return TokenSets(tokens, offsets, tokens, offsets, np.zeros(len(sets), np.int64))


def is_similar(a, b, threshold):
    return bool(a) and len(a & b) >= threshold * len(a | b)


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_similar_pairs_in_tile_match_brute_force(sets, threshold):
    sets.sort(key=len)
    set_ids = np.arange(len(sets))
    results = find_similar_sets(
        make_token_sets(sets), set_ids[::2], set_ids[::-1], threshold
    )
    assert {(match, probe) for probe, matches in results for match in matches} == {
        (a, b)
        for a, b in combinations(set_ids, 2)
        if a % 2 == 0 and is_similar(sets[a], sets[b], threshold)
    }


def test_positional_filter_prunes_candidates():
    sets = [set(range(10)), set(range(8, 18)), set(range(9, 19))]
    assert SkipIndex(make_token_sets(sets), np.arange(3), Fraction(4, 5)).candidates(
        2
    ).tolist() == [1]


def test_near_duplicates_reuse_overlap_counts():
    sets = [
        set(range(40)) - {removed_token} | {40 + removed_token}
        for removed_token in range(30)
    ]
    original_intersect = OverlapCounter._intersect
    with patch.object(
        OverlapCounter, "_intersect", autospec=True, side_effect=original_intersect
    ) as spy:
        results = list(
            find_similar_sets(
                make_token_sets(sets), np.arange(30), range(30), Fraction(4, 5)
            )
        )
    assert sum(len(matches) for _, matches in results) == 30 * 29 // 2
    assert sum(len(call.args[1]) for call in spy.call_args_list) == 29


def brute_force_clusters(texts, shingle_size, threshold):
    sets = []
    for words in (words_of(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets.append({tuple(words[start : start + shingle_size]) for start in starts})
    component_ids, link_counts = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if is_similar(sets[a], sets[b], threshold):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return {
        n: (len(sets[n]), component_ids[n], link_counts[n]) for n in range(len(sets))
    }


def make_edge_case_texts():
    rng = random.Random(3)
    frequent_text = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    long_text = generate_text(rng, 6_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One Two",
        "Éa b c",
        "éa b c",
        long_text,
        apply_random_edits(rng, long_text, 20),
    ]
    texts += [frequent_text] * 40 + [
        apply_random_edits(rng, frequent_text, rng.randint(1, 5)) for _ in range(70)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(25))}" for _ in range(30)
    ]
    texts += [" ".join(map(str, range(n_words))) for n_words in (10, 11, 12, 14)]
    edited_text = generate_text(rng, 100)
    for _ in range(25):
        texts.append(edited_text := apply_random_edits(rng, edited_text, 1))
    rng.shuffle(texts)
    return texts


def classes(docs, *cluster_args):
    clusters_df = cluster_near_duplicates(docs, *cluster_args)
    return collect_as_dict(
        clusters_df, "doc_id", "n_shingles", "component_id", "n_links"
    )


def test_groups_spanning_tiles_and_probe_batches_match_brute_force(
    spark, monkeypatch, at_scale
):
    monkeypatch.setattr("siterank.llm.jaccard_join.TILE_SHINGLES", 1_500)
    monkeypatch.setattr("siterank.llm.jaccard_join.VISITING_SHINGLES", 3_000)
    texts = make_edge_case_texts()
    assert classes(documents(spark, texts), 3, 0.9) == brute_force_clusters(
        texts, 3, Fraction(9, 10)
    )


def test_components_without_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 200)
    monkeypatch.setattr(jaccard_join, "CROWDED_TILES", 3)
    monkeypatch.setattr(jaccard_join, "FIRST_TILES", 1)
    monkeypatch.setattr("siterank.llm.blocks.DIRECT_BLOCKS", 1)
    rng = random.Random(4)
    # A small vocabulary makes every shingle a hot key and spreads similar pairs across tiles.
    texts = [" ".join(rng.sample("abcdefghijklmnopqrs", 9)) for _ in range(250)]
    texts += [
        *EDGE_CASE_TEXTS,
        *[" ".join(map(str, range(size))) for size in (700, 701)],
    ]
    original_connected_components = jaccard_join.connected_components
    with patch.object(
        jaccard_join, "connected_components", side_effect=original_connected_components
    ) as spy:
        clusters_df = cluster_near_duplicates(
            documents(spark, texts), 1, 0.8, count_links=False
        )
    first_pass_nodes, all_nodes = (
        {row[0] for row in call.args[0].collect()} for call in spy.call_args_list
    )
    assert first_pass_nodes < all_nodes
    expected = {
        doc_id: stats[:2]
        for doc_id, stats in brute_force_clusters(texts, 1, Fraction(4, 5)).items()
    }
    assert "n_links" not in clusters_df.columns
    assert (
        collect_as_dict(clusters_df, "doc_id", "n_shingles", "component_id") == expected
    )
    assert (
        200
        < len({component_id for _, component_id in expected.values()})
        < len(texts) - 10
    )


def test_large_near_duplicate_group_probes_few_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 1_000)
    original = generate_text(random.Random(5), 100)
    n_copies = 1_000
    docs = documents(spark, [f"{original} {number}" for number in range(n_copies)])
    with patch.object(jaccard_join, "_seats", side_effect=jaccard_join._seats) as spy:
        assert [row["doc_id"] for row in drop_near_duplicates(docs).collect()] == [0]
    # The group spans about 100 tiles, so counting links would take about 50 tile probes per set.
    assert sum(call.args[1].count() for call in spy.call_args_list) < 7 * n_copies


def test_deduplication_preserves_full_rows_with_duplicate_and_null_ids(spark):
    texts = make_edge_case_texts()
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1]), (None, texts[1])]
    docs = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), ["component_id", "block", "tile"]
    )
    deduped_df = drop_near_duplicates(docs.select(docs.columns[::-1]))
    canonical_ids = {
        component_id
        for _, component_id, _ in brute_force_clusters(
            texts, 5, Fraction(4, 5)
        ).values()
    }
    expected = [
        ("mine",) * 3 + row[::-1] for row in rows if row[0] in (None, *canonical_ids)
    ]
    assert sorted(map(tuple, deduped_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert classes(documents(spark, [])) == {}
    with pytest.raises(ValueError, match="threshold"):
        classes(documents(spark, []), 3, 0)
