"""Compare source mixing with reference water-filling and check that sources interleave evenly."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from siterank.llm.mixing import mix_sources, repeat_documents
from siterank.llm.queries import rotating_weight
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, words_of
from tests.support import collect_as_dict, make_df, capture_plans

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"
BLOCK_SIZE = 16


def make_edge_case_rows():
    rng = random.Random(1)
    sources = rng.choices(["hot", "Z", "é", None, "b"], weights=[12, 3, 3, 3, 2], k=400)
    rows = [(n, source, "w " * rng.randrange(60)) for n, source in enumerate(sources)]
    rows += [(n, "tiny", text) for n, text in enumerate(EDGE_CASE_TEXTS, 400)]
    return [
        *rows,
        (500, "blank", None),
        (501, "hot", "w\n" * 3_000),
        (None, "b", "w w"),
        rows[0],
    ]


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: rank % 3 + 1 for rank, name in enumerate(names)}, {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if weights[name] * words_per_weight > 3 * sizes[name]
        ]
        if not over_cap:
            return capped | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        capped |= {name: 3 * sizes[name] for name in over_cap}
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        make_df(spark, SOURCE_DOCS_SCHEMA, make_edge_case_rows()),
        ["size", "target", "copies"],
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, rotating_weight(), block_words=BLOCK_SIZE)


@pytest.fixture(scope="module")
def accounts(mix):
    return mix.documents.collect()


def test_each_source_meets_target_word_count(accounts):
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in make_edge_case_rows():
        sizes[source] += len(words_of(text))
    targets = compute_expected_targets(sizes)
    for row in accounts:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = row["target"] // max(row["source_size"], 1)
        assert epochs * row["size"] <= row["taken"] <= min(epochs + 1, 3) * row["size"]
        sampled_words[row["source"]] += row["taken"]
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)
    assert (
        sampled_words["tiny"] == 3 * sizes["tiny"]
        and len(accounts) == len(make_edge_case_rows()) - 1
    )


def test_blocks_have_fixed_size_and_interleave_proportionally(mix):
    slots_by_source = defaultdict(set)
    words_per_slot = Counter()
    for segment in mix.schedule.orderBy("slot", "place").collect():
        assert segment["place"] == words_per_slot[segment["slot"]]
        words_per_slot[segment["slot"]] += segment["words"]
        slots_by_source[segment["source"]].add(segment["slot"])
    for source_slots in slots_by_source.values():
        assert sum(words_per_slot[slot] != BLOCK_SIZE for slot in source_slots) <= 1
        n_seen = 0
        for count, slot in enumerate(words_per_slot, 1):
            n_seen += slot in source_slots
            assert abs(n_seen - count * len(source_slots) / len(words_per_slot)) < 4


def test_repeat_documents_replicates_rows_by_rounded_epoch_count(docs, mix, accounts):
    copies = {
        row["doc_id"]: int(row["taken"] / max(row["size"], 1) + 0.5) for row in accounts
    }
    expected = Counter(
        row for row in docs.collect() for _ in range(copies[row["doc_id"]])
    )
    repeated_df = repeat_documents(docs, mix)
    assert (
        repeated_df.columns == docs.columns
        and Counter(repeated_df.collect()) == expected
    )


def test_mix_is_independent_of_partitioning_and_avoids_python_udfs(
    spark, docs, accounts, at_scale
):
    def build_mix():
        return mix_sources(
            docs.repartition(3), rotating_weight(), block_words=BLOCK_SIZE
        ).documents

    actual_df, plans = capture_plans(spark, build_mix)
    assert Counter(actual_df.collect()) == Counter(accounts)
    assert not [
        node for node in ("Python", "Arrow", "Cartesian", "NestedLoop") if node in plans
    ]


def test_negative_and_null_weights_are_treated_as_zero(spark):
    docs = make_df(
        spark,
        SOURCE_DOCS_SCHEMA,
        [(1, "a", "w " * 10), (2, "b", "w " * 90), (3, None, "w")],
    )
    weight = F.when(F.col("source") == "a", 1).when(F.col("source") == "b", -1)
    assert collect_as_dict(mix_sources(docs, weight).documents, "doc_id", "taken") == {
        1: 30,
        2: 0,
        3: 0,
    }


def test_handles_empty_input(spark):
    assert (
        mix_sources(
            make_df(spark, SOURCE_DOCS_SCHEMA, []), rotating_weight()
        ).documents.collect()
        == []
    )
