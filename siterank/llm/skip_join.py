"""Exact set similarity join between one tile of indexed sets and its probe sets.

Implements the two optimizations from Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join" (2017). Index-level skipping groups entries of equal set size into blocks sorted
by position, so a scan stops at the first entry that fails the position filter. Answer-level
skipping reuses the overlaps of a similar, earlier probe and adjusts them by the set difference.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from siterank.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    find_run_starts,
)

# Reuse the pivot's overlaps if a probe differs from it by less than this fraction of its tokens.
_CLOSE = 0.5


@dataclass(frozen=True)
class TokenSets:
    """Sets of zero-based token IDs, with set IDs assigned in ascending order of size.

    Attributes:
        tokens, offsets: The members of each set.
        prefixes, prefix_offsets: Each set's rarest tokens shared with another set, rarest first.
        skipped: The number of tokens omitted before each prefix because they are unique to the set.
    """

    tokens: np.ndarray
    offsets: np.ndarray
    prefixes: np.ndarray
    prefix_offsets: np.ndarray
    skipped: np.ndarray

    def members(self, set_id: int) -> np.ndarray:
        return self.tokens[self.offsets[set_id] : self.offsets[set_id + 1]]

    def prefix(self, set_id: int) -> np.ndarray:
        return self.prefixes[
            self.prefix_offsets[set_id] : self.prefix_offsets[set_id + 1]
        ]


def ceil_multiply(values, factor: Fraction):
    """Multiply integers by a fraction and round up without floating-point error."""
    return -(-values * factor.numerator // factor.denominator)


class SkipIndex:
    """Inverted index of prefix tokens, with postings blocked by set size and sorted by position."""

    def __init__(self, sets: TokenSets, indexed_ids: np.ndarray, threshold: Fraction):
        self._sets = sets
        self._sizes = np.diff(sets.offsets)
        self._threshold = threshold
        self._overlap_share = threshold / (1 + threshold)
        self._radix = int(self._sizes.max()) + 1

        lengths = np.diff(sets.prefix_offsets)[indexed_ids]
        tokens = sets.prefixes[concat_ranges(sets.prefix_offsets[indexed_ids], lengths)]
        set_ids = np.repeat(indexed_ids, lengths)
        positions = concat_ranges(sets.skipped[indexed_ids], lengths)
        keys = tokens * self._radix + self._sizes[set_ids]
        order = np.lexsort((positions, keys))
        self._holders = set_ids[order]
        self._block_starts = find_run_starts(keys[order])
        self._block_keys = keys[order[self._block_starts]]
        blocks = np.searchsorted(self._block_keys, keys[order])
        self._entry_keys = blocks * self._radix + positions[order]

    def candidates(self, probe_id: int) -> np.ndarray:
        """Return indexed IDs below ``probe_id`` that pass the prefix, size and position filters."""
        size = int(self._sizes[probe_id])
        token_keys = self._sets.prefix(probe_id) * self._radix
        first_blocks = self._block_keys.searchsorted(
            token_keys + ceil_multiply(size, self._threshold)
        )
        counts = (
            self._block_keys.searchsorted(token_keys + size, "right") - first_blocks
        )
        blocks = concat_ranges(first_blocks, counts)
        sizes = self._block_keys[blocks] % self._radix
        min_overlap = ceil_multiply(size + sizes, self._overlap_share)
        remaining = np.repeat(
            size - self._sets.skipped[probe_id] - np.arange(len(token_keys)), counts
        )

        starts = self._block_starts[blocks]
        ends = self._entry_keys.searchsorted(
            blocks * self._radix + sizes - min_overlap, "right"
        )
        candidate_ids = self._holders[
            concat_ranges(starts, np.where(remaining >= min_overlap, ends - starts, 0))
        ]
        return np.flatnonzero(np.bincount(candidate_ids)[:probe_id])


class OverlapCounter:
    """Compute overlaps with indexed sets incrementally from a pivot, the last dissimilar probe."""

    def __init__(self, sets: TokenSets, indexed_ids: np.ndarray):
        self._sets = sets
        self._sizes = np.diff(sets.offsets)
        vocab_size = int(sets.tokens.max()) + 1
        tokens = sets.tokens[
            concat_ranges(sets.offsets[indexed_ids], self._sizes[indexed_ids])
        ]
        self._holders = np.repeat(indexed_ids, self._sizes[indexed_ids])[
            np.argsort(tokens)
        ]
        self._list_lengths = np.bincount(tokens, minlength=vocab_size)
        self._list_starts = lengths_to_offsets(self._list_lengths)
        self._last_probe = np.full(vocab_size, -1)
        self._in_pivot = np.zeros(vocab_size, bool)
        self._pivot = sets.tokens[:0]
        self._pivot_overlaps = np.full(len(self._sizes), -1)

    def of(self, probe_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the number of tokens the probe shares with each indexed candidate set."""
        members = self._sets.members(probe_id)
        self._last_probe[members] = probe_id
        added = members[~self._in_pivot[members]]
        removed = self._pivot[self._last_probe[self._pivot] != probe_id]
        if len(added) + len(removed) >= _CLOSE * len(members):
            self._move_pivot(members)
            return self._with_pivot(candidate_ids)
        return (
            self._with_pivot(candidate_ids)
            + (self._hits(added) - self._hits(removed))[candidate_ids]
        )

    def _move_pivot(self, members: np.ndarray) -> None:
        self._in_pivot[self._pivot] = False
        self._in_pivot[members] = True
        self._pivot = members
        self._pivot_overlaps.fill(-1)

    def _with_pivot(self, candidate_ids: np.ndarray) -> np.ndarray:
        uncached_ids = candidate_ids[self._pivot_overlaps[candidate_ids] < 0]
        if len(uncached_ids):
            self._pivot_overlaps[uncached_ids] = self._intersect(uncached_ids)
        return self._pivot_overlaps[candidate_ids]

    def _intersect(self, candidate_ids: np.ndarray) -> np.ndarray:
        tokens = self._sets.tokens[
            concat_ranges(self._sets.offsets[candidate_ids], self._sizes[candidate_ids])
        ]
        return segment_sums(
            self._in_pivot[tokens], lengths_to_offsets(self._sizes[candidate_ids])
        )

    def _hits(self, tokens: np.ndarray) -> np.ndarray:
        set_ids = self._holders[
            concat_ranges(self._list_starts[tokens], self._list_lengths[tokens])
        ]
        return np.bincount(set_ids, minlength=len(self._sizes))


def find_similar_sets(
    sets: TokenSets,
    indexed_ids: np.ndarray,
    probe_ids: Iterable[int],
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe IDs with the smaller indexed IDs whose Jaccard similarity meets the threshold.

    Probe order does not affect the matches, but consecutive similar probes reuse the most work.
    """
    index = SkipIndex(sets, indexed_ids, threshold)
    overlap_counter = OverlapCounter(sets, indexed_ids)
    sizes = np.diff(sets.offsets)
    overlap_ratio = threshold / (1 + threshold)
    for probe_id in probe_ids:
        candidate_ids = index.candidates(probe_id)
        if len(candidate_ids):
            min_overlap = ceil_multiply(
                sizes[probe_id] + sizes[candidate_ids], overlap_ratio
            )
            yield probe_id, candidate_ids[
                overlap_counter.of(probe_id, candidate_ids) >= min_overlap
            ]
