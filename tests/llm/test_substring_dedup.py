"""Test prefix-doubling substring deduplication against a brute-force n-gram index."""

from __future__ import annotations

import random

import pytest

from siterank.llm.substring_dedup import (
    estimate_max_duplicate_length,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_as_dict, make_df, plan_of


def brute_force_dedup(rows, length):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(length))))

    first_doc_by_ngram = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for _, ngram in enumerate_ngrams(words_of(text)):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start, ngram in enumerate_ngrams(words):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed.update(range(start, start + length))
        yield doc_id, len(words), sorted(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def make_edge_case_rows():
    rng = random.Random(1)
    shared_words = generate_text(rng, 200).split()
    rows = list(enumerate(EDGE_CASE_TEXTS, 1_000))
    for doc_id in range(-20, 60):
        start = rng.randrange(100)
        length = rng.choice([12, 25, 49, 50, 51, 99])
        passage = rng.choice([" ", "\n", " \t"]).join(
            shared_words[start : start + length]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randrange(30))} {passage} {generate_text(rng, 3)}",
            )
        )
    hot_text, repeated, null_id_text = (generate_text(rng, 60) for _ in range(3))
    rows += [(doc_id, hot_text) for doc_id in range(100, 160)]
    rows += [
        (200, f"{repeated} {repeated}"),
        (200, repeated),
        (None, hot_text),
        (None, null_id_text),
        (201, null_id_text),
    ]
    rows += [
        (300, "ha " * 70),
        (301, f"{generate_text(rng, 30_000)} {hot_text} {'ha ' * 50}"),
    ]
    return [*rows, (302, "x" * 500_000)]


@pytest.mark.parametrize(
    ("length", "seed", "direct_blocks"),
    [(50, 16, 100), (7, 1, 100), (3, 16, 100), (50, 16, 1)],
)
def test_matches_brute_force(spark, monkeypatch, length, seed, direct_blocks):
    monkeypatch.setattr("siterank.llm.blocks.BLOCK_BYTES", 60_000)
    monkeypatch.setattr("siterank.llm.blocks.DIRECT_BLOCKS", direct_blocks)
    rows = make_edge_case_rows()
    actual = []
    for row in remove_duplicate_substrings(
        make_df(spark, DOCS_SCHEMA, rows), length, seed
    ).collect():
        removed = [position for span in row["removed"] for position in range(*span)]
        assert row["n_removed"] == len(removed)
        actual.append((row["doc_id"], row["n_words"], removed, words_of(row["text"])))
    assert sorted(actual, key=repr) == sorted(brute_force_dedup(rows, length), key=repr)


def test_preserves_whitespace_and_extra_columns_and_shuffles_text_once(spark):
    docs_df = documents(spark, ["a b c d", " x\ta  b c\nd\n\ny  z\n", None, "a b c d"])
    deduped_df = remove_duplicate_substrings(
        with_conflicting_columns(docs_df, ["block", "N_Words", "a.b", "other_2"]), 4, 2
    )
    assert deduped_df.columns[:6] == [
        "doc_id",
        "text",
        "block",
        "a.b",
        "other_2",
        "n_words",
    ]
    assert {
        row["doc_id"]: (row["text"], row["block"]) for row in deduped_df.collect()
    } == {
        0: ("a b c d", "mine"),
        1: (" x\ty  z\n", "mine"),
        2: (None, "mine"),
        3: ("", "mine"),
    }
    assert plan_of(deduped_df).count("ReusedExchange") == 2


def test_relay_routing_reuses_shuffle_and_handles_no_duplicates(spark, monkeypatch):
    monkeypatch.setattr("siterank.llm.blocks.DIRECT_BLOCKS", 1)
    deduped_df = remove_duplicate_substrings(
        documents(spark, ["a b c d", "e f g h", None]), 4, 2
    )
    assert [row["n_removed"] for row in deduped_df.collect()] == [0, 0, 0]
    deduped_df = remove_duplicate_substrings(
        documents(spark, ["a b c d", "a b c d"]), 4, 4
    )
    assert sorted(row["n_removed"] for row in deduped_df.collect()) == [0, 4]
    assert plan_of(deduped_df).count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_as_dict(
            remove_duplicate_substrings(documents(spark, [])), "doc_id", "text"
        )
        == {}
    )


def test_length_doubles_until_no_candidates_remain(spark):
    passage = generate_text(random.Random(2), 40)
    assert (
        estimate_max_duplicate_length(
            documents(spark, [f"a {passage} b", f"c {passage}", None])
        )
        == 32
    )
