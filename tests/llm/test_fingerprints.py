"""Compare Order MinHash estimates with the exact tuple collision probability."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from siterank.llm.fingerprints import OrderMinHash, fingerprint, fingerprint_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, make_df, plan_of


def compute_kmer_agreement(text_a, text_b, k):
    """Return the fraction of occurrence-indexed k-mer pairs found in both texts in the same order."""

    def get_kmer_positions(text):
        words = text.split()
        counts = Counter()
        positions = {}
        for position, kmer in enumerate(zip(*(words[shift:] for shift in range(k)))):
            counts[kmer] += 1
            positions[kmer, counts[kmer]] = position
        return positions

    a = get_kmer_positions(text_a)
    b = get_kmer_positions(text_b)
    concordant_pairs = sum(
        (a[x] < a[y]) == (b[x] < b[y]) for x, y in combinations(a.keys() & b, 2)
    )
    union_size = len(a.keys() | b)
    return concordant_pairs / (union_size * (union_size - 1) / 2)


@pytest.mark.parametrize("k", [1, 2])
def test_similarity_approximates_collision_probability(spark, k):
    rng = random.Random(k)
    head = generate_text(rng, 700)
    tail = generate_text(rng, 700)
    text = f"{head} {tail}"
    other_texts = [
        text,
        f"{tail} {head}",
        head,
        f"{text} {text}",
        generate_text(rng, 1_400, "xb"),
    ]
    pairs = [
        (text, other)
        for other in (
            *other_texts,
            *(apply_random_edits(rng, text, n) for n in (40, 400)),
        )
    ]
    pairs.append(("ha " * 1_500, "ha " * 750))
    minhash = OrderMinHash(k=k, tuples=1_024)
    pairs_df = make_df(
        spark,
        "id int, a string, b string",
        [(n, *pair) for n, pair in enumerate(pairs)],
    )
    actual = collect_as_dict(
        pairs_df.withColumn(
            "near", fingerprint_similarity(minhash.of("a"), minhash.of("b"))
        ),
        "id",
        "near",
    )
    expected = {n: compute_kmer_agreement(*pair, k) for n, pair in enumerate(pairs)}
    assert actual == pytest.approx(expected, abs=0.07)
    assert actual[0] == 1 and actual[1] < 0.8 and actual[4] == 0


def test_fingerprint_handles_edge_cases_without_python_udfs(spark):
    long_text = "ha ho " * 30_000
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE two",
        "two ONE",
        long_text,
        long_text,
        long_text + generate_text(random.Random(1), 30_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts), ["fingerprint", "x"])
    fingerprinted_df = fingerprint(docs.repartition(4))
    actual = {
        doc_id: tuple(signature)
        for doc_id, signature in collect_as_dict(
            fingerprinted_df, "doc_id", "fingerprint"
        ).items()
    }
    assert {len(signature) for signature in actual.values()} == {64}
    assert (
        actual[0] == actual[1] == actual[2]
        and actual[4] == actual[8]
        and actual[10] == actual[11]
    )
    assert len(set(actual.values())) == len(texts) - 4
    assert "Python" not in plan_of(fingerprinted_df)
    assert fingerprint(documents(spark, [])).collect() == []
