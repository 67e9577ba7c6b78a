"""Test the attention model against a reference and on held-out text, plus the unigram baseline."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siterank.llm.attention import Architecture, ForwardPass
from siterank.llm.lm_scoring import (
    AttentionModel,
    Lexicon,
    TrainingSchedule,
    fit_attention_model,
    score_texts,
)
from siterank.llm.queries_sql import UNIGRAM_BASELINE_SQL
from siterank.llm.unigram import unigram_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_as_dict, make_df, run_sql

TINY_ARCHITECTURE = Architecture(context=6, stride=4, width=5, embeddings=9, classes=4)
VOCAB_SIZE = 12
ENCODED_SCHEMA = "id int, token_ids array<int>"


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    lexicon = Lexicon.from_counts(
        rng.integers(0, 50, VOCAB_SIZE + 1), TINY_ARCHITECTURE
    )
    return AttentionModel(
        TINY_ARCHITECTURE, lexicon, rng.normal(0, 0.5, TINY_ARCHITECTURE.size)
    )


def next_token_probabilities(model, window):
    """Compute reference next-token probabilities for the last position of a window."""
    w = TINY_ARCHITECTURE.weights(model.parameters)
    lexicon = model.lexicon
    x = w.embedding[lexicon.embedding[window]] + w.position[: len(window)]
    attention = np.exp(
        (x @ w.key) @ (x[-1] @ w.query) / math.sqrt(TINY_ARCHITECTURE.width)
    )
    exp_logits = np.exp(
        w.output @ np.tanh(x[-1] + attention @ x @ w.value / attention.sum()) + w.prior
    )
    return ((exp_logits / exp_logits.sum())[lexicon.group] * np.exp(lexicon.log_share))[
        :-1
    ]


def test_batched_scoring_is_causal_and_counts_each_token_once(model):
    rng = random.Random(1)
    texts = [
        rng.choices(range(VOCAB_SIZE), k=length) for length in (0, 1, 3, 4, 5, 8, 41)
    ]
    pad_length = TINY_ARCHITECTURE.context - TINY_ARCHITECTURE.stride + 1
    expected = []
    for text in texts:
        padded_tokens = [model.lexicon.padding] * pad_length + text
        log_prob = 0.0
        for position, token in enumerate([*text, VOCAB_SIZE]):
            window = padded_tokens[
                position - position % TINY_ARCHITECTURE.stride : position + pad_length
            ]
            probabilities = next_token_probabilities(model, window)
            assert probabilities.sum() == pytest.approx(1)
            log_prob += math.log10(probabilities[token])
        expected.append(log_prob)
    actual = model.log10_probabilities(
        pa.array(texts, pa.list_(pa.int32())), batch_windows=3
    )
    assert actual == pytest.approx(expected)


def test_gradient_matches_finite_differences(model):
    rng = np.random.default_rng(2)
    inputs = rng.integers(
        0, TINY_ARCHITECTURE.embeddings, (3, TINY_ARCHITECTURE.context)
    )
    targets = rng.integers(0, TINY_ARCHITECTURE.classes, 12)
    loss_mask = np.arange(12) % 5 > 0

    def compute_loss(parameters):
        forward = ForwardPass(
            TINY_ARCHITECTURE.weights(parameters), inputs, TINY_ARCHITECTURE.stride
        )
        return -forward.log_probabilities(targets)[loss_mask].mean()

    gradient = np.zeros(TINY_ARCHITECTURE.size)
    forward = ForwardPass(
        TINY_ARCHITECTURE.weights(model.parameters), inputs, TINY_ARCHITECTURE.stride
    )
    forward.backward(targets, loss_mask, TINY_ARCHITECTURE.weights(gradient))
    perturbations = 1e-6 * np.eye(TINY_ARCHITECTURE.size)
    numerical_gradient = [
        (compute_loss(model.parameters + d) - compute_loss(model.parameters - d)) / 2e-6
        for d in perturbations
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("sharpness", [1, 10, 1_000])
def test_float32_matches_float64_across_logit_scales(model, sharpness):
    rng = np.random.default_rng(3)
    inputs = rng.integers(
        0, TINY_ARCHITECTURE.embeddings, (50, TINY_ARCHITECTURE.context)
    )
    targets = rng.integers(0, TINY_ARCHITECTURE.classes, 50 * TINY_ARCHITECTURE.stride)
    TINY_ARCHITECTURE.weights(model.parameters).output[:] *= sharpness

    def compute_log_probs_and_gradient(dtype):
        parameters = model.parameters.astype(dtype)
        gradient = np.zeros(TINY_ARCHITECTURE.size, dtype)
        forward = ForwardPass(
            TINY_ARCHITECTURE.weights(parameters), inputs, TINY_ARCHITECTURE.stride
        )
        log_probs = forward.log_probabilities(targets)
        forward.backward(
            targets, np.ones(len(targets), bool), TINY_ARCHITECTURE.weights(gradient)
        )
        return np.concatenate([log_probs, gradient])

    expected = compute_log_probs_and_gradient(np.float64)
    assert compute_log_probs_and_gradient(np.float32) == pytest.approx(
        expected, abs=5e-5 * sharpness
    )


def test_training_learns_patterns_that_require_attention(spark):
    """Each text repeats its first three tokens, so the previous token alone is a weak predictor."""
    rng = random.Random(3)
    texts = [rng.choices(range(6), k=3) * 21 for _ in range(4_050)]
    train_df = make_df(spark, ENCODED_SCHEMA, enumerate(texts[50:])).repartition(2)
    architecture = Architecture(
        context=12, stride=8, width=12, embeddings=16, classes=6
    )
    fitted_model = fit_attention_model(
        train_df, 6, architecture, TrainingSchedule(periods=3)
    )

    held_out_texts = [
        *texts[:50],
        *(rng.sample(text, len(text)) for text in texts[:50]),
        None,
        [],
    ]
    held_out_df = with_conflicting_columns(
        make_df(spark, ENCODED_SCHEMA, enumerate(held_out_texts)), ["score"]
    )
    scores = collect_as_dict(score_texts(held_out_df, fitted_model), "id", "score")
    periodic_score, shuffled_score = (
        sum(scores[n] for n in range(start, start + 50)) / (50 * 64)
        for start in (0, 50)
    )
    assert periodic_score > -0.3 and shuffled_score < periodic_score - 0.3
    assert scores[100] == pytest.approx(scores[101]) and scores[100] < 0


def test_predicts_uniform_distribution_without_training_data(spark):
    fitted_model = fit_attention_model(
        make_df(spark, ENCODED_SCHEMA, []), 99, schedule=TrainingSchedule(periods=1)
    )
    scored_df = score_texts(
        make_df(spark, ENCODED_SCHEMA, [(1, [5] * 300_000)]), fitted_model
    )
    assert scored_df.first()["score"] == pytest.approx(-2 * 300_001, rel=1e-5)


@pytest.mark.parametrize("learning_share", [0.8, 0])
def test_unigram_baseline_matches_reference_sql(spark, tmp_path, learning_share):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *(generate_text(rng, 40) for _ in range(60)),
        "ka " * 50_000,
    ]
    rows = [(n, text, rng.random() >= learning_share) for n, text in enumerate(texts)]
    docs = make_df(spark, "doc_id long, text string, held_out boolean", rows)
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    expected = run_sql(UNIGRAM_BASELINE_SQL, str(tmp_path))
    scored_df = unigram_scores(
        with_conflicting_columns(docs, ["n_known", "block", "train_tokens"]), "held_out"
    )
    assert_same_rows(scored_df.select(expected.column_names).toArrow(), expected)
