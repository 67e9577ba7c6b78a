"""Remove passages that occur in an earlier document, using level-wise window doubling.

A word window can only be a duplicate if both of its halves are. The first level counts all short
windows, and each later level doubles the length and considers only windows with two duplicated
halves. The halves of an odd-length window overlap by one word, so the levels can end at any length,
e.g. 13, 25, 50. Windows are not extended past the target length, because every longer duplicate is
covered by windows of that length. A block stops early once it has no candidates left.

The lower levels only need to avoid false negatives, so they count 32-bit keys. The final level uses
64-bit keys; see :class:`siterank.llm.tally.KeyAggregator` for the collision probability.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siterank.llm.arrays import (
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
    unpack_binary,
)
from siterank.llm.blocks import DocumentBlocks
from siterank.llm.tally import KeyAggregator
from siterank.llm.tasks import checkpoint_and_release_shuffles
from siterank.llm.words import WordSpans, combine_hashes, split_words

# Nearly every window much shorter than this repeats somewhere, so counting them prunes nothing.
SEED_WORDS = 16
_NO_DOC_ID = np.iinfo(np.int64).max
_DEDUP_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, so the first document containing a passage keeps all its occurrences.

    All rows and columns are preserved. Each duplicate passage and its trailing whitespace are
    removed from ``text``, which is otherwise unchanged. ``n_words``, ``n_removed`` and ``removed``
    (half-open ranges of word positions) are added, replacing columns of the same names. Null text
    stays null and has no words. Rows with the same ID are not deduplicated against each other, and
    rows with a null ID are neither modified nor cause removals from other rows.

    Args:
        docs: A DataFrame with an integer ``doc_id`` column and a ``text`` column.
        min_words: The length of the shortest passage to remove.
        seed_words: The maximum window length at the first level.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("A window needs at least one word")
    lengths = [min_words]
    while lengths[0] > seed_words:
        lengths.insert(0, _ceil_half(lengths[0]))

    blocks = DocumentBlocks(docs)
    duplicate_counter = _build_duplicate_counter(blocks)
    min_id_aggregator = KeyAggregator(blocks.count, np.uint64, np.int64, np.minimum)

    responses = None
    for length in lengths[:-1]:
        responses = blocks.ask(
            duplicate_counter,
            partial(_count_candidates, duplicate_counter, length),
            responses,
        )
    responses = blocks.ask(
        min_id_aggregator,
        partial(
            _emit_candidate_doc_ids, duplicate_counter, min_id_aggregator, min_words
        ),
        responses,
    )
    return blocks.annotate(
        partial(_deduplicate_block, min_id_aggregator, min_words),
        _DEDUP_SCHEMA,
        responses,
    )


def estimate_max_duplicate_length(docs: DataFrame, seed_words: int = SEED_WORDS) -> int:
    """Estimate the longest duplicate's length by doubling the window until no candidates remain.

    Returns the largest of ``seed_words``, ``2 * seed_words`` and so on at which a window occurs at
    least twice, or 0. No passage of twice that length repeats, within or across documents.
    """
    blocks = DocumentBlocks(docs.select("doc_id", "text"))
    duplicate_counter = _build_duplicate_counter(blocks)
    responses = None
    max_length = 0
    length = seed_words
    while True:
        responses = checkpoint_and_release_shuffles(
            blocks.ask(
                duplicate_counter,
                partial(_count_candidates, duplicate_counter, length),
                responses,
            )
        )
        if responses.isEmpty():
            return max_length
        max_length, length = length, 2 * length


def _build_duplicate_counter(blocks: DocumentBlocks) -> KeyAggregator:
    return KeyAggregator(blocks.count, np.uint32, np.uint8, at_least=2)


def _ceil_half(length: int) -> int:
    return (length + 1) // 2


def _window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every window of ``length`` words, indexed by start position."""
    if length == 1:
        return hashes
    half_hashes = _window_hashes(hashes, _ceil_half(length))
    shift = length // 2
    return combine_hashes(half_hashes[:-shift], half_hashes[shift:])


def _candidates(
    words: WordSpans,
    length: int,
    repeats: KeyAggregator | None = None,
    answers: pa.Table | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start positions and half hashes of windows whose halves are both duplicated.

    If the previous level's ``answers`` are not provided, every window is a candidate.
    """
    if answers is not None and not len(answers):
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    half_hashes = _window_hashes(words.hashes(), _ceil_half(length))
    shift = length // 2
    starts = words.window_starts(length)
    if answers is not None:
        is_duplicate = repeats.look_up(answers, half_hashes, half_hashes) > 0
        starts = starts[is_duplicate[starts] & is_duplicate[starts + shift]]
    return starts, half_hashes[starts], half_hashes[starts + shift]


def _count_candidates(
    repeats: KeyAggregator, length: int, block: pa.Table, answers: pa.Table | None
):
    _, left, right = _candidates(split_words(block["text"]), length, repeats, answers)
    return repeats.occurrences(combine_hashes(left, right) if length > 1 else left)


def _emit_candidate_doc_ids(
    repeats: KeyAggregator,
    holders: KeyAggregator,
    length: int,
    block: pa.Table,
    answers: pa.Table | None,
):
    words = split_words(block["text"])
    starts, left, right = _candidates(words, length, repeats, answers)
    doc_ids = np.repeat(_get_doc_ids(block, _NO_DOC_ID), words.counts)[starts]
    return holders.values(
        combine_hashes(left, right), doc_ids, combine_hashes(right, left)
    )


def _deduplicate_block(
    holders: KeyAggregator, length: int, block: pa.Table, answers: pa.Table
):
    words = split_words(block["text"])
    starts, left, right = _candidates(words, length)
    min_doc_ids = holders.look_up(
        answers, combine_hashes(left, right), combine_hashes(right, left), _NO_DOC_ID
    )
    rows = offsets_to_segment_ids(words.offsets)[starts]
    is_duplicate = min_doc_ids < _get_doc_ids(block, -_NO_DOC_ID - 1)[rows]
    starts = starts[is_duplicate]
    rows = rows[is_duplicate]

    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (np.diff(starts) > length) | (np.diff(rows) > 0)
    span_starts = starts[is_span_start]
    span_ends = starts[np.roll(is_span_start, -1)] + length
    rows = rows[is_span_start]
    span_offsets = np.searchsorted(rows, np.arange(len(block) + 1))
    doc_starts = words.offsets[rows]
    spans = pa.StructArray.from_arrays(
        [span_starts - doc_starts, span_ends - doc_starts], ["start", "end"]
    )
    return [
        _remove_spans(block["text"], words, span_starts, span_ends, span_offsets),
        words.counts,
        segment_sums(span_ends - span_starts, span_offsets),
        to_list_array(spans, span_offsets),
    ]


def _get_doc_ids(block: pa.Table, fill_value: int) -> np.ndarray:
    return block["doc_id"].cast(pa.int64()).fill_null(fill_value).to_numpy()


def _remove_spans(
    texts: pa.ChunkedArray,
    words: WordSpans,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Remove half-open word spans from the texts. ``span_offsets`` groups the spans by text."""
    text_byte_offsets = unpack_binary(texts)[1]
    word_byte_offsets = np.append(words.starts, len(words.data))
    cleaned = texts.cast(pa.binary()).to_pylist()
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        byte_starts, byte_ends = (
            word_byte_offsets[positions[row_spans]] - text_byte_offsets[row]
            for positions in (span_starts, span_ends)
        )
        cleaned[row] = b"".join(
            cleaned[row][a:b] for a, b in zip([0, *byte_ends], [*byte_starts, None])
        )
    return pa.array(cleaned, pa.binary()).view(pa.string())
