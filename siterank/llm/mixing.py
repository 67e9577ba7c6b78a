"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame operations.

Each source's documents are shuffled and concatenated into a circular word sequence (a ring), which
is read up to the source's target and split into fixed-size blocks. Each schedule slot is assigned
a source by looking up the next van der Corput point in the cumulative weights, so any contiguous
range of slots approximates the final source proportions. The n-th slot of a source is then
assigned the n-th of its shuffled blocks.

Ring offsets and slot ranks use range partitioning to avoid shuffling a large source into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.functions.numeric import sum_columns, nan_to_null
from siterank.llm.words import WORD_PATTERN
from siterank.operators.joins import skew_aware_join
from siterank.operators.ordering import number_rows, running_total
from siterank.runtime.concurrency import run_concurrently
from siterank.runtime.workspace import checkpoint

# Bin size used to turn the point-to-source range join into an equi-join.
_CELL_POINTS = 4_096
_DOCUMENT_KEYS = ["doc_id", "source"]


@dataclass(frozen=True)
class DataMixture:
    """A data mixture's read schedule and per-document word counts.

    Attributes:
        schedule: One row per document segment in a block: ``slot`` (the block order, with gaps),
            ``place`` (word offset within the block), ``doc_id``, ``source``, ``epoch``,
            ``first_word`` (word offset within the document) and ``words``.
        documents: ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and
            the number of words ``taken`` from the document, including repeats.
    """

    schedule: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2_048,
    seed: int = 0,
) -> DataMixture:
    """Schedule ``share`` of all words, allocated to sources by weight to the nearest word.

    A source is read at most ``max_epochs`` times, and any shortfall is redistributed by weight.
    Null text has no words, and a null source is treated as a regular source. Rows with the same
    ``doc_id`` and ``source`` (compared null-safely) are aggregated into one document. Other columns
    are ignored. The result depends on the seed, but not on row order or partitioning.

    Args:
        docs: Rows with ``doc_id``, ``source`` and ``text``.
        weight: An expression over ``source``, ``source_size`` and ``source_rank`` (1-based, by
            name, nulls last), such as ``sqrt(source_size)``. Null, NaN and negative weights are
            treated as 0.
    """
    if share < 0 or min(max_epochs, block_words) < 1:
        raise ValueError(
            "The share must not be negative, and epochs and blocks must be at least 1"
        )
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
    sizes_df = checkpoint(
        docs.groupBy(*_DOCUMENT_KEYS).agg(F.sum(word_count).alias("size"))
    )
    sources_df = _compute_source_quotas(sizes_df, weight, share, max_epochs)
    rings_df, slots_df = run_concurrently(
        docs.sparkSession,
        lambda: _build_source_rings(sizes_df, sources_df, seed),
        lambda: _assign_slots(sources_df, block_words, seed),
    )
    schedule_df = _pieces(rings_df, max_epochs, block_words).join(
        slots_df, ["source_rank", "block"]
    )
    schedule_df = schedule_df.select(
        "slot", "place", *_DOCUMENT_KEYS, "epoch", "first_word", "words"
    )
    stats_df = rings_df.select(*_DOCUMENT_KEYS, "size", "source_size", "target")
    aggregations = [F.max(name).alias(name) for name in stats_df.columns[2:]]
    documents_df = (
        stats_df.unionByName(
            schedule_df.select(*_DOCUMENT_KEYS, "words"), allowMissingColumns=True
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(*aggregations, F.zeroifnull(F.sum("words")).alias("taken"))
    )
    return DataMixture(schedule_df, documents_df)


def repeat_documents(docs: DataFrame, mix: DataMixture) -> DataFrame:
    """Repeat each row unchanged as many times as the mixture reads it, rounded to whole copies."""
    copies = F.round(F.try_divide("taken", "size")).cast("int").alias("copies")
    copies_df = (
        mix.documents.select(*_DOCUMENT_KEYS, copies)
        .filter(F.col("copies") > 0)
        .alias("counted")
    )
    join_condition = [
        F.col(f"docs.{key}").eqNullSafe(F.col(f"counted.{key}"))
        for key in _DOCUMENT_KEYS
    ]
    repeated_rows = F.array_repeat(F.struct("docs.*"), F.col("counted.copies"))
    return (
        docs.alias("docs")
        .join(copies_df, join_condition)
        .select(F.inline(repeated_rows))
    )


def _compute_source_quotas(
    sizes_df: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count and round it to an integer ``quota``."""
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources_df = number_rows(sources_df, [F.asc_nulls_last("source")], "source_rank")
    weight = F.greatest(nan_to_null(weight.cast("double")), F.lit(0.0))
    cap = F.col("source_size") * max_epochs

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, uncapped_weight, remaining_words = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(~is_capped, weight)),
            share * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_n_capped = n_capped
    target = F.least(weight * words_per_weight, cap.cast("double"))
    return sources_df.withColumns({"target": target, "quota": F.floor(target + 0.5)})


def _with_start_offsets(
    df: DataFrame, order_by: list, size_col: str, output_col: str
) -> tuple[DataFrame, int]:
    """Add the exclusive prefix sum of ``size_col``, and also return the grand total."""
    df, total = running_total(df, order_by, size_col, output_col)
    return df.withColumn(output_col, F.col(output_col) - F.col(size_col)), total


def _build_source_rings(
    sizes_df: DataFrame, sources_df: DataFrame, seed: int
) -> DataFrame:
    """Order each source's documents by seeded hash, and add document and ring start offsets."""
    sources_df, _ = _with_start_offsets(
        sources_df, ["source_rank"], "source_size", "ring_start"
    )
    joined_df = skew_aware_join(
        sizes_df, sources_df, ["source"], row_id="doc_id", null_safe=True
    )
    order_by = ["source_rank", F.xxhash64("doc_id", F.lit(seed)), "doc_id"]
    return _with_start_offsets(joined_df, order_by, "size", "start")[0]


def _assign_slots(sources_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a ``slot`` to every ``block`` of every source.

    The first ``2**bits`` van der Corput points (the bit-reversed slot numbers) cover each multiple
    of ``2**-bits`` exactly once. Each source is assigned one point per block.
    """
    sources_df = sources_df.withColumn(
        "blocks", _int_div(F.col("quota") + block_words - 1, block_words)
    )
    sources_df, n_points = _with_start_offsets(
        sources_df, ["source_rank"], "blocks", "first_point"
    )
    bits = (max(n_points, 1) - 1).bit_length()
    digits = (F.getbit("slot", F.lit(bit)).cast("long") for bit in range(bits))
    point = sum_columns(
        F.shiftleft(digit, bits - 1 - bit) for bit, digit in enumerate(digits)
    )
    points_df = (
        sources_df.sparkSession.range(1 << bits).toDF("slot").withColumn("point", point)
    )
    points_df = points_df.filter(F.col("point") < n_points)

    start = F.col("first_point")
    end = F.col("first_point") + F.col("blocks")
    bins = F.sequence(_int_div(start, _CELL_POINTS), _int_div(end - 1, _CELL_POINTS))
    source_bins_df = sources_df.filter(F.col("blocks") > 0).withColumn(
        "cell", F.explode(bins)
    )
    assigned_df = skew_aware_join(
        points_df.withColumn("cell", _int_div(F.col("point"), _CELL_POINTS)),
        source_bins_df.select(
            "cell", "source_rank", "source_size", "first_point", "blocks"
        ),
        ["cell"],
        row_id="slot",
        where=F.col("point").between(start, end - 1),
    ).withColumn("block", F.col("point") - start)

    # Both sides are sorted by source first, so joining on "turn" pairs equal ranks within a source.
    epoch = _int_div(F.col("block") * block_words, F.col("source_size"))
    order_by = [
        "source_rank",
        epoch,
        F.xxhash64("source_rank", "block", F.lit(seed)),
        "block",
    ]
    slots_df, blocks_df = run_concurrently(
        sources_df.sparkSession,
        lambda: number_rows(
            assigned_df.select("source_rank", "slot"), ["source_rank", "slot"], "turn"
        ),
        lambda: number_rows(
            assigned_df.select("source_rank", "source_size", "block"), order_by, "turn"
        ),
    )
    return blocks_df.join(slots_df, ["source_rank", "turn"]).select(
        "source_rank", "block", "slot"
    )


def _pieces(rings_df: DataFrame, max_epochs: int, block_words: int) -> DataFrame:
    """Split documents at block boundaries into one row per document, epoch and block."""
    start = F.col("start") - F.col("ring_start") + F.col("epoch") * F.col("source_size")
    end = F.least(start + F.col("size"), "quota")
    blocks = F.sequence(_int_div(start, block_words), _int_div(end - 1, block_words))
    block_start = F.col("block") * block_words
    low = F.greatest(start, block_start)
    high = F.least(end, block_start + block_words)
    return (
        rings_df.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter(start < end)
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {"place": low - block_start, "first_word": low - start, "words": high - low}
        )
    )


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
