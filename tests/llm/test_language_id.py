"""Test the string kernel against its definition and the language classifier on held-out text."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from siterank.llm.language_id import (
    Landmarks,
    TrainingConfig,
    fit_language_classifier,
    identify_language,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, make_df

LABELLED_SCHEMA = "text string, lang string"
SMALL_TRAINING_CONFIG = TrainingConfig(rows_per_language=40, landmarks=24)


def samples(seed, count):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), weights=[8, 2, 1], k=count)
    return [
        (generate_text(rng, rng.randint(4, 80), language), language)
        for language in languages
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_case_rows = [
        (None, "xa"),
        ("123", "digits"),
        ("kari", None),
        *samples(1, 1) * 200,
    ]
    return make_df(spark, LABELLED_SCHEMA, samples(1, 300) + edge_case_rows)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_classifier(
        with_conflicting_columns(labelled, ["label", "key"]), SMALL_TRAINING_CONFIG
    )


def test_kernel_counts_shared_ngrams_of_one_to_four_bytes():
    def extract_ngrams(text):
        data = (text or "").lower().encode()
        return {
            data[start : start + n]
            for n in range(1, 5)
            for start in range(len(data) - n + 1)
        }

    def compute_kernel(a, b):
        return len(a & b) / math.sqrt(max(len(a), 1) * len(b))

    noise = "".join(random.Random(0).choices("abcdefghijklmnopé ", k=9_000))
    landmarks = ["Banana", "ñ", noise, *(text for text, _ in samples(2, 8))]
    texts = [None, "", "a", "NANA\x00", noise[::-1], *landmarks]
    expected = [
        [compute_kernel(a, b) for b in map(extract_ngrams, landmarks)]
        for a in map(extract_ngrams, texts)
    ]
    actual = Landmarks(pa.array(landmarks)).kernel(pa.array(texts))
    assert actual == pytest.approx(np.array(expected), abs=1e-4)


def test_held_out_accuracy(spark, model):
    predictions = identify_language(
        make_df(spark, LABELLED_SCHEMA, samples(3, 300)), model
    ).collect()
    assert model.languages == ["xa", "xb", "xc"]
    assert sum(row["lang"] == row["lang_pred"] for row in predictions) >= 297
    assert all(0 < row["score"] <= 1 for row in predictions)


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    digit_prefixed_text = "7 " * 200_000 + generate_text(random.Random(4), 50, "xc")
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, digit_prefixed_text, digit_prefixed_text]),
        ["score", "lang_pred", "_"],
    )
    predictions_df = identify_language(docs, model)
    actual = collect_as_dict(predictions_df, "doc_id", "lang_pred", "score")
    assert predictions_df.columns == docs.columns
    assert [doc_id for doc_id in sorted(actual) if actual[doc_id] == ("und", 0.0)] == [
        0,
        1,
        2,
        7,
    ]
    assert actual[8][0] == actual[9][0] == "xc"


def test_model_is_independent_of_partitioning(labelled, model):
    refitted_model = fit_language_classifier(
        labelled.repartition(3), SMALL_TRAINING_CONFIG
    )
    assert np.allclose(refitted_model.weights, model.weights, atol=1e-3)


def test_predicts_undetermined_without_training_data(spark):
    untrained_model = fit_language_classifier(make_df(spark, LABELLED_SCHEMA, []))
    assert identify_language(documents(spark, ["kari"]), untrained_model).first()[
        2:
    ] == ("und", 0.0)
    assert identify_language(documents(spark, []), untrained_model).collect() == []
