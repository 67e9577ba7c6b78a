"""Tokenize batches of text and hash words and word windows directly on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from siterank.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_sums,
    concat_ranges,
    mix64,
    unpack_binary,
)

# Matches a word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that match :data:`WORD_PATTERN`."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class WordSpans:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` begins with word ``offsets[t]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_words), extra_chunk_counts)
        chunks = uint64_view[self.starts[word_indices] + byte_offsets]
        chunks &= _LOW_BYTE_MASKS.take(
            lengths[word_indices] - byte_offsets, mode="clip"
        )
        chunks += byte_offsets.view(np.uint64) * GOLDEN_GAMMA
        hashes[long_words] += segment_sums(
            mix64(chunks), lengths_to_offsets(extra_chunk_counts)
        )
        return mix64(hashes)


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    is_word_byte: Callable[[np.ndarray], np.ndarray] = not_space,
) -> WordSpans:
    """Split texts into maximal runs of bytes that satisfy ``is_word_byte``. Nulls have no words."""
    data, text_offsets = unpack_binary(texts)
    word_mask = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(word_mask[1:], word_mask[:-1], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_offsets))


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the hash of a sequence from the hashes of its left and right parts."""
    combined = left * GOLDEN_GAMMA
    combined ^= combined >> 29
    combined += right
    combined *= GOLDEN_GAMMA
    combined ^= combined >> 32
    return combined
