"""Train a causal self-attention language model on subword ids, and score texts with it.

The output is a class-based softmax: P(token | context) = P(class | context) * P(token | class).
The network in :mod:`siterank.llm.attention` predicts the frequency class, and the within-class
probability comes from token counts over all training texts. This sums to one over the whole
vocabulary at a fraction of a full softmax's cost.

Training is one epoch of local SGD, split into a few periods. In each period every task trains a
replica of the network on its partition of that period's texts, and the replicas are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges
from siterank.llm.attention import Adam, Architecture, ForwardPass
from siterank.llm.bpe import token_ids
from siterank.llm.tasks import iter_chunks, sum_over_partitions, with_computed_columns

# Parameter deltas are summed as integer multiples of 1 / _FIXED_POINT_SCALE.
_FIXED_POINT_SCALE = 1 << 16
_MIN_BATCH_SIZE = 16


@dataclass(frozen=True)
class TrainingSchedule:
    """Hyperparameters for local SGD training.

    Attributes:
        periods: Number of model averaging rounds. Each period reads as many texts as all earlier
            ones combined, so replicas synchronise most often while they change fastest.
        rate: Learning rate of the first period.
        decay: Factor applied to the learning rate after each period.
        batch_windows: Target batch size in windows. Each task ramps up to it from a small batch.
        seed: Seed for parameter initialisation and for assigning texts to periods.
    """

    periods: int = 5
    rate: float = 0.02
    decay: float = 0.7
    batch_windows: int = 192
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """Frequency-based lookup tables for subword ids, followed by end-of-text and padding tokens.

    Attributes:
        embedding: Input embedding index of each token.
        group: Class of each token. Classes are bins of roughly equal mass in frequency order.
        log_share: Natural log of each token's probability within its class.
        class_shares: Prior probability of each class.
    """

    embedding: np.ndarray
    group: np.ndarray
    log_share: np.ndarray
    class_shares: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, architecture: Architecture) -> Lexicon:
        """Build a lexicon from subword and end-of-text counts, with additive smoothing of 0.5."""
        probs = (counts + 0.5) / (counts + 0.5).sum()
        order = np.argsort(-probs, kind="stable")
        cdf, edges = np.cumsum(probs[order]), [0]
        for remaining_classes in range(architecture.classes, 1, -1):
            assigned_mass = cdf[edges[-1] - 1] if edges[-1] else 0.0
            edge = (
                np.searchsorted(
                    cdf, assigned_mass + (1 - assigned_mass) / remaining_classes
                )
                + 1
            )
            edges.append(min(edge, len(order) - remaining_classes + 1))
        rank = np.argsort(order)
        class_ids = np.searchsorted(edges, rank, "right") - 1
        class_probs = np.bincount(class_ids, probs)

        # Embedding 0 is reserved for padding, and rare tokens share the last eighth of the table.
        n_shared = max(architecture.embeddings // 8, 1)
        n_dedicated = architecture.embeddings - n_shared
        embedding_ids = np.where(
            rank + 1 < n_dedicated, rank + 1, n_dedicated + rank % n_shared
        )
        by_token = (embedding_ids, class_ids, np.log(probs / class_probs[class_ids]))
        return cls(*(np.append(column, 0) for column in by_token), class_probs)

    @property
    def padding(self) -> int:
        return len(self.group) - 1


@dataclass(frozen=True)
class AttentionModel:
    """A trained model. Its size depends on the vocabulary and architecture, not on the corpus."""

    architecture: Architecture
    lexicon: Lexicon
    parameters: np.ndarray

    def windows(self, sequences: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split texts into sliding windows and return inputs, targets and per-text offsets.

        Every token, including end-of-text, is a target exactly once. Other targets are padding.
        """
        ids, offsets = token_ids(sequences)
        context = self.architecture.context
        stride = self.architecture.stride
        left_pad = context - stride + 1
        lengths = np.diff(offsets)
        counts = lengths // stride + 1
        padded_offsets = lengths_to_offsets(counts * stride + left_pad)
        padded_ids = np.full(padded_offsets[-1], self.lexicon.padding)
        padded_ids[concat_ranges(padded_offsets[:-1] + left_pad, lengths)] = ids
        padded_ids[padded_offsets[:-1] + left_pad + lengths] = self.lexicon.padding - 1

        starts = np.repeat(padded_offsets[:-1], counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        spans = sliding_window_view(padded_ids, context + 1)[starts]
        return (
            self.lexicon.embedding.take(spans[:, :-1]),
            spans[:, left_pad:],
            lengths_to_offsets(counts),
        )

    def log10_probabilities(
        self, sequences: pa.Array, batch_windows: int = 192
    ) -> np.ndarray:
        """Return the log10 probability of each token sequence, including its end-of-text token."""
        inputs, targets, offsets = self.windows(sequences)
        weights = self.architecture.weights(self.parameters)
        stride = self.architecture.stride
        log_probs = self.lexicon.log_share.take(targets)
        class_ids = self.lexicon.group.take(targets)
        for start in range(0, len(inputs), batch_windows):
            batch = slice(start, start + batch_windows)
            forward = ForwardPass(weights, inputs[batch], stride)
            log_probs[batch] += forward.log_probabilities(
                class_ids[batch].ravel()
            ).reshape(-1, stride)
        log_probs *= targets != self.lexicon.padding
        return segment_sums(log_probs.ravel(), offsets * stride) / math.log(10)


def fit_attention_model(
    docs: DataFrame,
    vocabulary_size: int,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> AttentionModel:
    """Fit a model on ``token_ids``, scanning the input once for token counts and once per period.

    Null ids are treated as an empty text, and rows are not deduplicated. Empty input gives a
    uniform token distribution. Training is deterministic for the same rows and partitioning.
    """
    if architecture.classes > vocabulary_size:
        raise ValueError("There must not be more classes than tokens")
    docs = docs.select("token_ids")
    counts = sum_over_partitions(
        docs, partial(_count_tokens, vocabulary_size), vocabulary_size + 1
    )
    lexicon = Lexicon.from_counts(counts, architecture)
    initial_parameters = architecture.initial(lexicon.class_shares, schedule.seed)
    model = AttentionModel(architecture, lexicon, initial_parameters)

    bucket = F.pmod(
        F.xxhash64("token_ids", F.lit(schedule.seed)), F.lit(2**schedule.periods // 2)
    )
    for period in range(schedule.periods):
        period_df = docs.filter(bucket.between(2**period // 2, 2**period - 1))
        rate = schedule.rate * schedule.decay**period
        train = partial(_train_replica, model, rate, schedule.batch_windows)
        totals = sum_over_partitions(period_df, train, architecture.size + 1)
        mean_delta = totals[:-1] / (_FIXED_POINT_SCALE * max(totals[-1], 1))
        model = replace(
            model, parameters=(model.parameters + mean_delta).astype(np.float32)
        )
    return model


def score_texts(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Add or replace ``score``, the log10 probability of the ``token_ids`` sequence.

    The score includes the end-of-text token, so null or empty ids are scored on that token alone.
    """
    return with_computed_columns(
        docs,
        ["token_ids"],
        lambda sequences: [model.log10_probabilities(sequences)],
        "score double",
    )


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (chunk for batch in batches for chunk in iter_chunks(batch["token_ids"]))


def _count_tokens(
    vocabulary_size: int, batches: Iterator[pa.RecordBatch]
) -> np.ndarray:
    counts = np.zeros(vocabulary_size + 1, np.int64)
    for chunk in _iter_token_chunks(batches):
        counts[:-1] += np.bincount(token_ids(chunk)[0], minlength=vocabulary_size)
        counts[-1] += len(chunk)
    return counts


def _train_replica(
    model: AttentionModel,
    rate: float,
    batch_windows: int,
    batches: Iterator[pa.RecordBatch],
) -> np.ndarray:
    """Train a model replica on one partition.

    Returns the fixed-point parameter deltas weighted by the window count, followed by that count.
    """
    parameters = model.parameters.copy()
    gradient = np.zeros_like(model.parameters)
    weights, gradients = map(model.architecture.weights, (parameters, gradient))
    optimiser, n_windows = Adam(parameters, rate), 0
    for chunk in _iter_token_chunks(batches):
        inputs, targets, _ = model.windows(chunk)
        pending = np.random.default_rng(n_windows).permutation(len(inputs))
        while len(pending):
            batch_size = min(_MIN_BATCH_SIZE + math.isqrt(n_windows), batch_windows)
            batch, pending = np.split(
                pending, [len(pending) // max(len(pending) // batch_size, 1)]
            )
            target_ids = targets[batch].ravel()
            ForwardPass(weights, inputs[batch], model.architecture.stride).backward(
                model.lexicon.group.take(target_ids),
                target_ids != model.lexicon.padding,
                gradients,
            )
            optimiser.step(gradient)
            n_windows += len(batch)
    return (
        np.append(
            np.rint((parameters - model.parameters) * _FIXED_POINT_SCALE).astype(
                np.int64
            ),
            1,
        )
        * n_windows
    )
