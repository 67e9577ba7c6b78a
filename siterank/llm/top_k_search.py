"""Exact top-k search by inner product, using the MaxScore method of Turtle and Flood (1995).

Each query term has an upper bound on its score contribution. The terms with the lowest bounds,
whose sum is below the current k-th best score, are non-essential. Only the posting lists of
essential terms are traversed; the rest are probed for a candidate only while it can still reach
that score. Bounds use both the minimum and maximum of a list, so weights may be negative.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, and a final step merges the per-shard top-k results.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siterank.llm.arrays import (
    first_per_key,
    flatten,
    offsets_to_segment_ids,
    find_run_starts,
)
from siterank.operators.ordering import top_n_per_group
from siterank.runtime.session import get_shuffle_partitions
from siterank.runtime.workspace import checkpoint_with_aggregates

SHARD_POSTINGS = 2_000_000
BLOCK_POSTINGS = 500_000
# Search each shard in growing windows, so that a small first window sets a threshold cheaply.
FIRST_WINDOW = 256
_WINDOW_GROWTH = 40
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Convert a dense vector to a sparse map from position to ``floor(scale * x)``, omitting zeros.

    Returns null if the vector is null or has a null or non-finite component.
    """
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    entries = F.transform(scaled, lambda x, position: F.struct(position, F.floor(x)))
    vector = F.map_filter(F.map_from_entries(entries), lambda _, weight: weight != 0)
    return F.when(F.forall(scaled, lambda x: F.abs(x) < math.inf), vector)


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """Return each query's ``k`` highest inner products, breaking ties by the smaller ``vec_id``.

    Both inputs need an integer ``vec_id`` and a ``vector`` that maps integer terms to integer
    weights; other columns are ignored. A candidate with no shared terms scores 0. A row is dropped
    if its ID, its vector or any weight is null, or if its squared norm is at least 2**62, since
    scores could overflow. Rows are deduplicated by ID, using a hash as the tiebreaker.

    Args:
        skip_own: Whether to exclude the candidate with the same ID as the query.

    Returns:
        ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. A query has fewer than ``k``
        rows if there are not enough candidates.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, but it is {k}")
    spark = candidates.sparkSession
    queries, num_blocks = _prepare_vectors(queries, BLOCK_POSTINGS)
    candidates, num_shards = _prepare_vectors(candidates, SHARD_POSTINGS)
    num_shards = max(
        num_shards, math.ceil(spark.sparkContext.defaultParallelism / num_blocks)
    )

    def replicate_and_group(
        rows: DataFrame,
        num_parts: int,
        stride: int,
        num_replicas: int,
        replica_stride: int,
    ):
        first_pairing = (
            F.pmod(F.xxhash64("vec_id"), F.lit(num_parts)).cast("int") * stride
        )
        pairings = F.sequence(
            first_pairing,
            first_pairing + (num_replicas - 1) * replica_stride,
            F.lit(replica_stride),
        )
        num_tasks = min(num_shards * num_blocks, get_shuffle_partitions(spark))
        replicated_df = rows.withColumn("pairing", F.explode(pairings))
        return replicated_df.repartitionById(num_tasks, "pairing").groupBy("pairing")

    hits_df = (
        replicate_and_group(queries, num_blocks, num_shards, num_shards, 1)
        .cogroup(replicate_and_group(candidates, num_shards, 1, num_blocks, num_shards))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, skip_own),
            "query_id long, vec_id long, score long",
        )
    )
    order = [F.desc("score"), "vec_id"]
    top_hits_df = top_n_per_group(
        hits_df, ["query_id"], order, k, "rank", row_id="vec_id"
    )
    return top_hits_df.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _prepare_vectors(
    rows: DataFrame, postings_per_partition: int
) -> tuple[DataFrame, int]:
    """Return the checkpointed valid vectors and the number of partitions they require."""
    weights = F.map_values("vector").cast("array<long>")
    squared_norm = F.aggregate(
        weights, F.lit(0.0), lambda acc, weight: acc + F.pow(weight, 2)
    )
    valid_df = rows.filter(F.isnotnull("vec_id") & (squared_norm < 2.0**62)).select(
        F.col("vec_id").cast("long"),
        F.map_keys("vector").alias("terms"),
        weights.alias("weights"),
    )
    valid_df, stats = checkpoint_with_aggregates(
        valid_df.withColumn("tie", F.xxhash64("terms", "weights")),
        size=F.sum(F.size("terms") + 1),
    )
    return valid_df, math.ceil((stats["size"] or 1) / postings_per_partition)


class Postings:
    """One term's posting list in a window, stored as a dense array if it covers most rows."""

    def __init__(self, rows: np.ndarray, weights: np.ndarray, window_size: int):
        self._low = min(int(weights.min()), 0)
        self._high = max(int(weights.max()), 0)
        self._rows, self._weights = rows, weights
        if 2 * len(rows) > window_size:
            self._rows = slice(None)
            self._weights = np.zeros(window_size, np.int64)
            self._weights[rows] = weights

    def bound(self, query_weight: int) -> int:
        """Return the upper bound on the term's score contribution."""
        return max(query_weight * self._low, query_weight * self._high)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add the term's contribution to the score of every row in the posting list."""
        scores[self._rows] += query_weight * self._weights

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Return the term's weight for each of the given rows, or 0 where it is absent."""
        if isinstance(self._rows, slice):
            return self._weights.take(rows)
        positions = self._rows.searchsorted(rows, "right") - 1
        return self._weights[positions] * (self._rows[positions] == rows)


class IndexWindow:
    """Inverted index over one window of a shard's candidates."""

    def __init__(self, vectors: pa.Table):
        self.ids = vectors["vec_id"].to_numpy()
        (terms, offsets), (weights, _) = flatten(vectors["terms"]), flatten(
            vectors["weights"]
        )
        order = np.argsort(terms, kind="stable")
        terms, rows, weights = (
            terms[order],
            offsets_to_segment_ids(offsets)[order],
            weights[order],
        )
        term_offsets = np.append(find_run_starts(terms), len(terms))
        self._lists = {
            int(terms[start]): Postings(
                rows[start:end], weights[start:end], len(vectors)
            )
            for start, end in zip(term_offsets, term_offsets[1:])
        }

    def search(
        self, query: dict[int, int], threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of all candidates that score at least ``threshold``."""
        terms = [
            (self._lists[term], query[term]) for term in query if term in self._lists
        ]
        terms.sort(key=lambda term: term[0].bound(term[1]))
        cumulative_bounds = list(
            accumulate(postings.bound(weight) for postings, weight in terms)
        )
        num_non_essential = bisect_left(cumulative_bounds, threshold)

        rows = np.arange(len(self.ids))
        scores = np.zeros(len(self.ids), np.int64)
        for postings, weight in terms[num_non_essential:]:
            postings.traverse(scores, weight)
        for term_index in reversed(range(num_non_essential)):
            competitive = np.flatnonzero(
                scores >= threshold - cumulative_bounds[term_index]
            )
            rows = rows.take(competitive)
            scores = scores.take(competitive)
            if not len(rows):
                break
            postings, weight = terms[term_index]
            scores += weight * postings.probe(rows)
        meets_threshold = scores >= threshold
        return self.ids[rows[meets_threshold]], scores[meets_threshold]


def _iter_index_windows(shard: pa.Table) -> Iterator[IndexWindow]:
    start, size = 0, FIRST_WINDOW
    while start < len(shard):
        yield IndexWindow(shard.slice(start, size))
        start, size = start + size, size * _WINDOW_GROWTH


def _search_shard(block: pa.Table, shard: pa.Table, k: int, skip_own: bool) -> pa.Table:
    windows = list(_iter_index_windows(first_per_key(shard, "vec_id", "tie")))
    hits = []
    for row in first_per_key(block, "vec_id", "tie").to_pylist():
        query = dict(zip(row["terms"], row["weights"]))
        ids = scores = np.empty(0, np.int64)
        for window in windows:
            window_hits = window.search(
                query, int(scores[-1]) if len(scores) == k else -math.inf
            )
            ids = np.append(ids, window_hits[0])
            scores = np.append(scores, window_hits[1])
            order = np.lexsort((ids, -scores))
            if skip_own:
                order = order[ids[order] != row["vec_id"]]
            ids, scores = ids[order[:k]], scores[order[:k]]
        hits.append(
            pa.record_batch(
                [np.full(len(ids), row["vec_id"]), ids, scores], _HITS_SCHEMA
            )
        )
    return pa.Table.from_batches(hits, _HITS_SCHEMA).combine_chunks()
