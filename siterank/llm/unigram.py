"""A word unigram baseline for language-model scores, with exact counts of all training words."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.llm.arrays import segment_sums
from siterank.llm.blocks import DocumentBlocks
from siterank.llm.tally import KeyAggregator
from siterank.llm.tasks import checkpoint_and_release_shuffles
from siterank.llm.words import split_words

SMOOTHING = 0.5
_SCORE_COMPONENTS_SCHEMA = (
    "n_tokens long, n_known long, base_score double, rarity double"
)


def unigram_scores(docs: DataFrame, held_out: str) -> DataFrame:
    """Score each ``text`` using token counts from rows where the ``held_out`` column is not true.

    Tokens are the ASCII-lowercased words followed by an end-of-text token; null text has only the
    end token. With N training tokens and vocabulary size V, a token seen c times has probability
    (c + 0.5) / (N + 0.5 (V + 1)).

    Returns every row without its text and with ``n_tokens``, ``n_known`` (in-vocabulary tokens),
    ``base_score`` (the sum of log10 probabilities), ``rarity`` (the sum of 1 / c over its words,
    using 1 for unseen words) and ``train_tokens`` (N), replacing columns of the same names.
    ``doc_id`` is used only for partitioning, and duplicate rows are each counted.
    """
    blocks = DocumentBlocks(docs)
    held_out_col = blocks.name_of(held_out)
    word_counter = KeyAggregator(blocks.count, np.uint64, np.int64, at_least=1)
    counts = blocks.ask(word_counter, partial(_count_words, word_counter, held_out_col))
    components_df = checkpoint_and_release_shuffles(
        blocks.annotate(
            partial(_sum_word_scores, word_counter), _SCORE_COMPONENTS_SCHEMA, counts
        )
    )

    # Summing rarity over the training texts gives the number of distinct words.
    train_df = components_df.filter(~F.col(held_out).eqNullSafe(True))
    totals = train_df.agg(F.count("*"), F.sum("n_tokens"), F.sum("rarity")).first()
    num_end_tokens, num_tokens, num_distinct_words = (total or 0 for total in totals)
    denominator = num_tokens + SMOOTHING * (
        round(num_distinct_words) + (num_end_tokens > 0) + 1
    )
    log_numerators = F.col("base_score") + math.log10(num_end_tokens + SMOOTHING)
    return components_df.withColumns(
        {
            "n_known": F.col("n_known") + int(num_end_tokens > 0),
            "train_tokens": F.lit(num_tokens).cast("long"),
            "base_score": log_numerators - F.col("n_tokens") * math.log10(denominator),
        }
    )


def _count_words(tally: KeyAggregator, held_out: str, block: pa.Table, _: None):
    words = split_words(pc.ascii_lower(block["text"]))
    is_training = ~block[held_out].fill_null(False).to_numpy()
    hashes = words.hashes()
    return tally.values(
        hashes, np.repeat(is_training.astype(np.int64), words.counts), hashes
    )


def _sum_word_scores(tally: KeyAggregator, block: pa.Table, answers: pa.Table):
    words = split_words(pc.ascii_lower(block["text"]))
    hashes = words.hashes()
    counts = tally.look_up(answers, hashes, hashes)
    return [
        words.counts + 1,
        segment_sums(counts > 0, words.offsets),
        segment_sums(np.log10(counts + SMOOTHING), words.offsets),
        segment_sums(1 / np.maximum(counts, 1), words.offsets),
    ]
