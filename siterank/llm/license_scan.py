"""Find licence names and notices in whole texts with a positional inverted index of rare words.

Words are weighted by inverse document frequency (IDF) across the templates, and only each
template's rarest words are indexed, with their positions. Each index hit in a text votes for a
template start position. Positions with enough votes are checked for the template's mandatory
phrases and scored by the weighted fraction of template words found near their expected positions.

A word is a run of digits, ASCII letters in either case, and non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.llm.arrays import (
    KeyIndex,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from siterank.llm.license_templates import TEMPLATES, Template
from siterank.llm.tasks import with_computed_columns
from siterank.llm.words import WordSpans, split_words

INDEXED_WORDS = 8
MIN_MATCHING_WORDS = 3
# Maximum number of words by which insertions or deletions may shift part of a notice.
ALIGNMENT_TOLERANCE = 6

_CANDIDATE_BATCH_SIZE = 4_096
_SCAN_SCHEMA = (
    "n_words long, matches array<struct<template: string, label: string, first_word: long, "
    "last_word: long, score: double, nested: boolean>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Add ``n_words``, the ``matches`` in each ``text`` and the sorted, distinct ``licenses``.

    Matches are in text order, with 0-based word positions. A match contained in a longer one is
    marked ``nested`` and excluded from ``licenses``, so an LGPL mention is not also reported as
    GPL. Null text is treated as empty. All rows are kept, and existing columns with the output
    names are replaced.
    """
    index = LicenseIndex(templates, min_score)
    outermost = F.filter("matches", lambda match: ~match["nested"])
    scanned_df = with_computed_columns(docs, ["text"], index.scan, _SCAN_SCHEMA)
    return scanned_df.withColumn(
        "licenses", F.array_sort(F.array_distinct(outermost["label"]))
    )


@dataclass(frozen=True)
class _EncodedTemplate:
    """A template's word ids, their IDF weights and the slices of its mandatory phrases."""

    words: np.ndarray
    weights: np.ndarray
    phrases: list[slice]

    @property
    def is_fixed(self) -> bool:
        return self.phrases == [slice(0, len(self.words))]

    def verify(
        self, word_ids: np.ndarray, starts: np.ndarray, bounds: np.ndarray
    ) -> tuple:
        """Return each candidate's first phrase, first word and last word positions, and its score.

        ``bounds`` holds the start and exclusive end offset of each candidate's text. The score is
        0 if a mandatory phrase is missing.
        """
        tolerance = 0 if self.is_fixed else ALIGNMENT_TOLERANCE
        shifts = np.array(sorted(range(-tolerance, tolerance + 1), key=abs))
        expected = starts[:, None] + np.arange(len(self.words))
        positions = expected[:, None, :] + shifts[:, None]
        is_match = word_ids.take(positions, mode="clip") == self.words
        is_match &= (positions >= bounds[:, :1, None]) & (
            positions < bounds[:, 1:, None]
        )

        phrase_matches = np.stack(
            [is_match[:, :, phrase].all(axis=2) for phrase in self.phrases]
        )
        present = is_match.any(axis=1)
        actual = expected + shifts[is_match.argmax(axis=1)]
        missing_fraction = ~present @ self.weights / self.weights.sum()
        return (
            starts + shifts[phrase_matches[0].argmax(axis=1)] + self.phrases[0].start,
            actual.min(axis=1, where=present, initial=len(word_ids)),
            actual.max(axis=1, where=present, initial=0),
            (1 - missing_fraction) * phrase_matches.any(axis=2).all(axis=0),
        )


class LicenseIndex:
    """An inverted index from the templates' rarest words to (template, position) postings."""

    def __init__(self, templates: Sequence[Template], min_score: float):
        if not templates or not 0 < min_score <= 1:
            raise ValueError(
                "A scan needs a template, and a least score above 0 and at most 1"
            )
        self._min_score = min_score
        self._names = pa.array([template.name for template in templates])
        self._labels = pa.array([template.label for template in templates])
        hashes, phrases = zip(*map(_parse_template, templates))
        distinct_hashes = np.concatenate(
            [np.unique(word_hashes) for word_hashes in hashes]
        )
        vocabulary, doc_freq = np.unique(distinct_hashes, return_counts=True)
        self._vocabulary = KeyIndex(vocabulary)
        idf = np.log1p(len(templates) / doc_freq)
        encoded = [np.searchsorted(vocabulary, word_hashes) for word_hashes in hashes]
        self._wordings = [
            _EncodedTemplate(ids, idf[ids], spans)
            for ids, spans in zip(encoded, phrases)
        ]

        postings, min_votes = [], []
        for template_id, template in enumerate(self._wordings):
            rarest = np.argsort(-template.weights, kind="stable")[:INDEXED_WORDS]
            postings += [
                (template.words[position], template_id, position) for position in rarest
            ]
            min_votes.append(
                len(rarest)
                if template.is_fixed
                else min(len(rarest), MIN_MATCHING_WORDS)
            )
        word_ids, self._posted_templates, self._posted_places = np.array(
            sorted(postings)
        ).T
        self._votes_needed = np.array(min_votes)
        # Out-of-vocabulary words map to an extra, empty posting list at the end.
        self._list_lengths = np.bincount(word_ids, minlength=len(vocabulary) + 1)

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the word count and the list of matches for each text."""
        words = _split(texts)
        word_ids = self._vocabulary.find(words.hashes())
        template_ids, rows, starts = self._candidates(word_ids, words.offsets)
        results = [(np.empty(0, np.int64),) * 4 + (np.empty(0),)]
        for template_id in np.unique(template_ids):
            candidates = np.flatnonzero(template_ids == template_id)
            for batch in np.array_split(
                candidates, -(-len(candidates) // _CANDIDATE_BATCH_SIZE)
            ):
                bounds = words.offsets[rows[batch, None] + [0, 1]]
                batch_results = self._wordings[template_id].verify(
                    word_ids, starts[batch], bounds
                )
                results.append((template_ids[batch], *batch_results))
        return words.counts, self._matches(
            *map(np.concatenate, zip(*results)), words.offsets
        )

    def _candidates(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the template id, text index and start of each candidate with enough votes."""
        hits = np.flatnonzero(self._list_lengths.take(word_ids))
        lengths = self._list_lengths[word_ids[hits]]
        postings = concat_ranges(
            lengths_to_offsets(self._list_lengths)[word_ids[hits]], lengths
        )
        hits = np.repeat(hits, lengths)
        rows = np.searchsorted(offsets, hits, "right") - 1
        votes = [
            self._posted_templates[postings],
            rows,
            hits - self._posted_places[postings],
        ]
        votes = np.stack(votes)[:, np.lexsort(votes)]
        run_starts = find_run_starts(*votes)
        has_min_votes = (
            np.diff(run_starts, append=len(hits))
            >= self._votes_needed[votes[0, run_starts]]
        )
        return votes[:, run_starts[has_min_votes]]

    def _matches(
        self, template_ids, anchors, first_words, last_words, scores, offsets
    ) -> pa.Array:
        """Keep the best match per template and anchor, filter by score and group by text."""
        order = np.lexsort((-scores, anchors, template_ids))
        best = order[find_run_starts(template_ids[order], anchors[order])]
        best = best[scores[best] >= self._min_score]
        best = best[np.lexsort((-scores[best], -last_words[best], first_words[best]))]
        first_words = first_words[best]
        last_words = last_words[best]
        match_offsets = np.searchsorted(first_words, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(match_offsets))
        fields = {
            "template": self._names.take(template_ids[best]),
            "label": self._labels.take(template_ids[best]),
            "first_word": first_words - text_starts,
            "last_word": last_words - text_starts,
            "score": scores[best],
            "nested": np.maximum.accumulate(np.append(-1, last_words))[:-1]
            >= last_words,
        }
        return to_list_array(pa.record_batch(fields).to_struct_array(), match_offsets)


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    is_digit = (data >= 0x30) & (data <= 0x39)
    is_letter = (data >= 0x61) & (data <= 0x7A)
    return is_digit | is_letter | (data >= 0x80)


def _split(texts: pa.Array) -> WordSpans:
    return split_words(pc.ascii_lower(texts), _is_word_byte)


def _parse_template(template: Template) -> tuple[np.ndarray, list[slice]]:
    """Return a template's word hashes and the slices of its mandatory phrases."""
    text = template.text if "[" in template.text else f"[{template.text}]"
    words = _split(pa.array(re.split(r"[\[\]]", text)))
    phrases = [
        slice(*bounds) for bounds in zip(words.offsets[1:-1:2], words.offsets[2::2])
    ]
    if any(phrase.start == phrase.stop for phrase in phrases):
        raise ValueError(
            f"The template {template.name} has a mandatory phrase without a word"
        )
    return words.hashes(), phrases
