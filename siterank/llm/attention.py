"""A causal self-attention network in NumPy, with backpropagation and an optimiser.

Token and position embeddings pass through masked attention with a residual connection and a tanh
to predict the class of the next token. The leading positions of a window are context only, so
windows can overlap while every token is predicted exactly once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Scores use base 2, because powers of two are the cheapest to compute.
_LOG2_E = math.log2(math.e)
# Scores are clipped to this magnitude so they can be exponentiated and summed safely in float32.
_SCORE_LIMIT = 30.0 * _LOG2_E
_MANTISSA_BITS = 23
# Adding this rounds a score to an integer, which is stored in the low mantissa bits of the sum.
_ROUNDING_BIAS = 1.5 * 2**_MANTISSA_BITS


class Weights(NamedTuple):
    """The network's weight matrices, as views into one flat vector."""

    embedding: np.ndarray
    position: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    output: np.ndarray
    prior: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """Network dimensions. The defaults favour full-corpus throughput over model capacity.

    Attributes:
        context: The number of tokens in a window.
        stride: The number of trailing positions in a window that predict the next token.
        width: The embedding dimension.
        embeddings: The number of input embeddings. Rare tokens share embeddings.
        classes: The number of output token classes.
    """

    context: int = 20
    stride: int = 16
    width: int = 8
    embeddings: int = 1_024
    classes: int = 32

    def __post_init__(self):
        if not 0 < self.stride <= self.context:
            raise ValueError("The stride must be at least 1 and at most the context")

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(map(math.prod, self._shapes()))

    def weights(self, flat: np.ndarray) -> Weights:
        """Split a flat parameter or gradient vector into matrix views."""
        shapes = self._shapes()
        parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes])[:-1])
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return random initial parameters that predict the class priors regardless of context."""
        flat = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, self.size)
            .astype(np.float32)
        )
        weights = self.weights(flat)
        weights.output[:], weights.prior[:] = 0, np.log(class_priors)
        return flat

    def _shapes(self) -> list[tuple[int, ...]]:
        rows = (
            self.embeddings,
            self.context,
            self.width,
            self.width,
            self.width,
            self.classes,
        )
        return [*((count, self.width) for count in rows), (self.classes,)]


class ForwardPass:
    """The network's activations for a batch of windows of embedding ids.

    Both softmaxes run along an outer axis, because NumPy is slow along a short innermost axis.
    """

    def __init__(self, weights: Weights, inputs: np.ndarray, stride: int):
        self._weights, self._inputs = weights, inputs
        (windows, context), width = inputs.shape, weights.embedding.shape[1]
        self._lead = context - stride
        self._by_window = (windows, stride, width)

        self._tokens = weights.embedding.take(inputs, axis=0)
        self._tokens += weights.position
        self._own = self._tokens[:, self._lead :].reshape(-1, width)
        # Project queries into the embedding space to avoid projecting every key.
        self._bilinear = weights.key @ weights.query.T / math.sqrt(width)
        self._queries = self._bilinear @ self._own.T

        self._attention = _odds(self._against_tokens(self._queries * _LOG2_E))
        self._attention *= _causal_mask(windows, context, stride)
        self._attention *= 1 / self._attention.sum(axis=0)
        self._gathered = self._mix_tokens(self._attention)

        self._stream = np.tanh(self._own + self._gathered @ weights.value)
        # Activations are in [-1, 1], so each logit is bounded by the L1 norm of its class weights.
        output = weights.output * _LOG2_E
        self._odds = _odds(output @ self._stream.T, np.abs(output).sum(axis=1).max())
        self._prior = np.exp(weights.prior)
        self._totals = self._prior @ self._odds

    def log_probabilities(self, targets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of the target class at each prediction position."""
        odds = self._odds.take(_flat_target_indices(targets))
        return np.log(odds / self._totals) + self._weights.prior.take(targets)

    def backward(
        self, targets: np.ndarray, loss_mask: np.ndarray, grads: Weights
    ) -> None:
        """Write the gradient of the mean loss over the ``loss_mask`` positions to ``grads``.

        Overwrites cached activations, so the forward pass cannot be reused afterwards.
        """
        weights = self._weights
        loss_weights = (loss_mask / loss_mask.sum()).astype(self._odds.dtype)
        # Each class's row is stored divided by its prior, which is reapplied on smaller matrices.
        d_logits, prior = self._odds, self._prior[:, None]
        d_logits *= loss_weights / self._totals
        d_logits.ravel()[
            _flat_target_indices(targets)
        ] -= loss_weights / self._prior.take(targets)
        grads.prior[:] = self._prior * (d_logits @ np.ones_like(loss_weights))
        grads.output[:] = prior * (d_logits @ self._stream)

        d_residual = d_logits.T @ (prior * weights.output)
        d_residual *= 1 - np.square(self._stream)
        grads.value[:] = self._gathered.T @ d_residual
        d_gathered = weights.value @ d_residual.T
        d_scores = self._against_tokens(d_gathered)
        d_scores -= np.einsum("kq,kq->q", d_scores, self._attention)
        d_scores *= self._attention

        d_queries = self._mix_tokens(d_scores)
        d_residual += d_queries @ self._bilinear
        d_bilinear = d_queries.T @ self._own / math.sqrt(len(self._bilinear))
        grads.key[:], grads.query[:] = (
            d_bilinear @ weights.query,
            d_bilinear.T @ weights.key,
        )

        d_tokens = self._per_window(self._attention) @ self._per_window(d_gathered).mT
        d_tokens += self._per_window(d_scores) @ self._per_window(self._queries).mT
        d_tokens[:, self._lead :] += d_residual.reshape(self._by_window)
        grads.position[:] = d_tokens.sum(axis=0)
        indices = (
            np.arange(grads.embedding.size)
            .reshape(grads.embedding.shape)
            .take(self._inputs, 0)
        )
        grads.embedding[:] = 0
        np.add.at(grads.embedding.ravel(), indices.ravel(), d_tokens.ravel())

    def _per_window(self, columns: np.ndarray) -> np.ndarray:
        """Reshape a matrix with one column per prediction position into one matrix per window."""
        return columns.reshape(len(columns), *self._by_window[:2]).swapaxes(0, 1)

    def _against_tokens(self, columns: np.ndarray) -> np.ndarray:
        """Return the dot product of each position's column with every embedding in its window."""
        products = np.empty((self._tokens.shape[1], len(self._own)), columns.dtype)
        np.matmul(
            self._tokens, self._per_window(columns), out=self._per_window(products)
        )
        return products

    def _mix_tokens(self, columns: np.ndarray) -> np.ndarray:
        """Sum the embeddings in each position's window, weighted by that position's column."""
        return (self._per_window(columns).mT @ self._tokens).reshape(self._own.shape)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates a flat parameter vector in place."""

    def __init__(self, parameters: np.ndarray, learning_rate: float):
        self._parameters = parameters
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilons keep the moments of unused embeddings from decaying into slow subnormals.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient * gradient + 1e-12 - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._parameters -= step_size * self._mean / np.sqrt(self._square)


def _odds(scores: np.ndarray, bound: float = math.inf) -> np.ndarray:
    """Compute values proportional to 2**score in place. ``bound`` is a known limit on abs(score).

    NumPy's exponential is not vectorised on all processors, but its basic arithmetic is. For
    float32, the nearest integer is therefore added to the exponent bits and the remainder is
    evaluated with the (2, 2) Pade approximant. The relative error is below 1e-5.
    """
    if bound > _SCORE_LIMIT:
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    if scores.dtype != np.float32:
        return np.exp2(scores, out=scores)
    rounded = scores + _ROUNDING_BIAS
    scratch = rounded - _ROUNDING_BIAS
    scores -= scratch
    # With c = 3 * log2(e), the approximant is 4c * (x / ((x - c)**2 + c**2 / 3) + 1 / (4c)).
    np.subtract(scores, 3 * _LOG2_E, out=scratch)
    np.square(scratch, out=scratch)
    scratch += 3 * _LOG2_E**2
    scores /= scratch
    scores += 1 / (12 * _LOG2_E)
    bits = scores.view(np.int32)
    exponents = rounded.view(np.int32)
    exponents <<= _MANTISSA_BITS
    bits += exponents
    return scores


@lru_cache(maxsize=8)
def _causal_mask(windows: int, context: int, stride: int) -> np.ndarray:
    """Return a mask of the tokens (rows) that each prediction position (columns) may attend to."""
    return np.tile(np.tri(stride, context, context - stride, np.float32).T, windows)


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the flat index of each position's target in a (classes, positions) matrix."""
    return targets * len(targets) + np.arange(len(targets))
