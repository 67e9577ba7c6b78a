"""Identify the language of whole texts by kernel ridge regression on a string kernel.

The kernel is the blended spectrum presence kernel: the number of distinct n-grams of one to four
UTF-8 bytes that two lower-cased texts share, normalised so that self-similarity is 1. The Nystroem
approximation expresses the solution in terms of a few landmark texts, so the executors only
aggregate a small linear system, with a one-vs-rest right-hand side for each language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import constant_array
from siterank.llm.arrays import (
    KeyIndex,
    offsets_to_segment_ids,
    find_run_starts,
    unpack_binary,
)
from siterank.llm.tasks import iter_chunks, sum_over_partitions, with_computed_columns
from siterank.runtime.workspace import checkpoint

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_LETTER_PATTERN = r"\p{L}"
# This byte never occurs in valid UTF-8, so it is safe as padding for shorter n-grams.
_BLANK = 0xFF
_CHUNK_BYTES = 1 << 17
_NGRAM_BATCH_SIZE = 1 << 13
# Kernel values are rounded to multiples of 1 / _FIXED_POINT_SCALE, which makes their sums exact.
_FIXED_POINT_SCALE = 1 << 16


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for fitting a language classifier.

    Attributes:
        rows_per_language: Approximate number of labelled rows to sample per language. Languages
            with fewer rows are used in full.
        landmarks: Number of landmark texts. They are split equally across languages, so this must
            be at least the number of languages.
        landmark_bytes: Soft size limit for landmarks. Longer texts are selected only if a language
            has too few within the limit.
        ridge: L2 regularisation strength.
    """

    rows_per_language: int = 2_000
    landmarks: int = 256
    landmark_bytes: int = 4_096
    ridge: float = 0.01


class Landmarks:
    """An n-gram index of the landmark texts, used to compute their kernel with other texts."""

    def __init__(self, texts: pa.Array):
        rows, ngrams = _extract_distinct_ngrams(texts)
        vocabulary, columns = np.unique(ngrams, return_inverse=True)
        self.count = len(texts)
        self._table = KeyIndex(vocabulary)
        self._scales = _scales(rows, self.count)
        self._holders = np.zeros((len(vocabulary), -(-self.count // 8)), np.uint8)
        np.bitwise_or.at(
            self._holders, (columns, rows // 8), (128 >> rows % 8).astype(np.uint8)
        )

    def features(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return the normalised presence matrix of n-grams (rows) by landmarks (columns)."""
        return (
            np.unpackbits(self._holders[ngram_ids], axis=1, count=self.count)
            * self._scales
        )

    def combine(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to a weight matrix with one row per n-gram."""
        ids = np.arange(len(self._holders))
        return np.vstack(
            [
                self.features(ids[batch]) @ coefficients
                for batch in _ngram_batch_slices(ids)
            ]
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix between texts (rows) and landmarks (columns)."""
        return self.multiply(texts, self.features)

    def multiply(
        self, texts: pa.Array, get_rows: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Multiply the texts' normalised presence matrix by a matrix with one row per n-gram id."""
        rows, ngrams = _extract_distinct_ngrams(texts)
        scales = _scales(rows, len(texts))
        ngram_ids = self._table.find(ngrams)
        rows = rows[ngram_ids >= 0]
        ngram_ids = ngram_ids[ngram_ids >= 0]
        is_active = np.bincount(ngram_ids) > 0
        active_ids = np.flatnonzero(is_active)
        presence = np.zeros((len(texts), len(active_ids)), np.uint8)
        presence.ravel()[
            rows * len(active_ids) + (np.cumsum(is_active) - 1).take(ngram_ids)
        ] = 1
        product = sum(
            presence[:, batch].astype(np.float32) @ get_rows(active_ids[batch])
            for batch in _ngram_batch_slices(active_ids)
        )
        return product * scales[:, None].astype(np.float64)


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier: language labels, landmarks and per-n-gram weights."""

    languages: Sequence[str]
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's top language and that language's share of the positive scores."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        scores = self.landmarks.multiply(texts, self.weights.__getitem__)
        positive_scores = np.maximum(scores, 0)
        confidence = positive_scores.max(axis=1) / np.maximum(
            positive_scores.sum(axis=1), 1e-12
        )
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        label_ids = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(label_ids),
            confidence * has_letter,
        )


def fit_language_classifier(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageClassifier:
    """Fit a classifier on the ``text`` and ``lang`` of a bounded sample, selected by text hash.

    Rows with a null language or no letters are dropped, and the sample is deduplicated. If no rows
    remain, the model predicts ``und`` for every text.
    """
    valid_df = labelled_df.select("text", "lang").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(sorted(counts_df.limit(config.landmarks + 1).collect()))
    if len(counts) > config.landmarks:
        raise ValueError(
            f"{config.landmarks} landmarks are too few to give each language one"
        )
    if not counts:
        return LanguageClassifier([])

    label = (
        F.array_position(constant_array(counts, "string"), F.col("lang")) - 1
    ).cast("int")
    bucket = F.pmod(F.xxhash64("text"), constant_array(counts.values(), "long")[label])
    sample_df = valid_df.filter(bucket < config.rows_per_language).select(
        label.alias("label"), "text"
    )
    train_df = checkpoint(sample_df.distinct())
    texts = _select_landmark_texts(
        train_df, config.landmarks // len(counts), config.landmark_bytes
    )
    landmarks = Landmarks(texts)

    gram, targets = _normal_equations(train_df, landmarks, len(counts))
    coefficients = _solve_ridge(landmarks.kernel(texts), gram, targets, config.ridge)
    weights = landmarks.combine(coefficients).astype(np.float32)
    return LanguageClassifier(list(counts), landmarks, weights)


def identify_language(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, computed only from the full ``text``.

    Null texts and texts without letters get ``und`` with score 0. Ties go to the language that
    sorts first. All rows are kept, and existing columns with the output names are replaced.
    """
    schema = "lang_pred string, score double"
    return with_computed_columns(docs, ["text"], model.predict, schema, _CHUNK_BYTES)


def _select_landmark_texts(
    train_df: DataFrame, per_language: int, soft_max_bytes: int
) -> pa.Array:
    """Select up to ``per_language`` texts per language from the keys of the bounded sample."""
    key = F.xxhash64("label", "text")
    size = F.greatest(F.octet_length("text"), F.lit(soft_max_bytes))
    by_label = groupby(
        sorted(train_df.select("label", size, key).collect()), itemgetter(0)
    )
    keys = [row[-1] for _, rows in by_label for row in islice(rows, per_language)]
    landmarks_df = train_df.filter(F.array_contains(constant_array(keys, "long"), key))
    return landmarks_df.toArrow().sort_by("text")["text"].combine_chunks()


def _normal_equations(
    train_df: DataFrame, landmarks: Landmarks, n_languages: int
) -> list[np.ndarray]:
    """Compute K^T K and K^T Y for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    shape = (landmarks.count, landmarks.count + n_languages)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            kernel = np.vstack(
                [landmarks.kernel(texts) for texts in iter_chunks(batch["text"])]
            )
            one_hot = np.eye(n_languages)[batch["label"].to_numpy()]
            augmented = np.rint(np.hstack([kernel, one_hot]) * _FIXED_POINT_SCALE)
            total += (augmented[:, : landmarks.count].T @ augmented).astype(np.int64)
        return total.ravel()

    sums = sum_over_partitions(train_df, accumulate, shape[0] * shape[1]).reshape(shape)
    return np.hsplit(sums / _FIXED_POINT_SCALE**2, [landmarks.count])


def _solve_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression on the Nystroem features and return per-landmark coefficients."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_cutoff = eigenvalues > 1e-5 * eigenvalues.max()
    whitening = eigenvectors[:, above_cutoff] / np.sqrt(eigenvalues[above_cutoff])
    system = whitening.T @ gram @ whitening + ridge * np.eye(above_cutoff.sum())
    return whitening @ np.linalg.solve(system, whitening.T @ targets)


def _extract_distinct_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, n-gram) pairs, with n-gram bytes packed into an integer."""
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    pad_len = MAX_NGRAM_LENGTH - 1
    padded = np.insert(data, np.repeat(offsets[1:], pad_len), _BLANK)
    n_positions = len(padded) - pad_len
    keys = (
        offsets_to_segment_ids(offsets + pad_len * np.arange(len(offsets)))[
            :n_positions
        ].view(np.uint64)
        << 32
    )
    keys |= np.ndarray(n_positions, ">u4", padded, strides=(1,))
    keys.sort()

    # Sorting by the longest n-gram also sorts by each of its prefixes, so one sort is enough.
    keys_by_length = []
    for masked_bytes in range(MAX_NGRAM_LENGTH):
        keys |= np.uint64((1 << 8 * masked_bytes) - 1)
        keys = keys[find_run_starts(keys)]
        first = (keys >> 24).astype(np.uint8)
        last = (keys >> 8 * masked_bytes).astype(np.uint8)
        keys_by_length.append(keys[(first != _BLANK) & (last != _BLANK)])
    keys = np.concatenate(keys_by_length)
    return (keys >> 32).view(np.int64), keys & np.uint64(2**32 - 1)


def _ngram_batch_slices(ngram_ids: np.ndarray) -> list[slice]:
    return [
        slice(i, i + _NGRAM_BATCH_SIZE)
        for i in range(0, len(ngram_ids) + 1, _NGRAM_BATCH_SIZE)
    ]


def _scales(rows: np.ndarray, n_texts: int) -> np.ndarray:
    return (np.maximum(np.bincount(rows, minlength=n_texts), 1) ** -0.5).astype(
        np.float32
    )
