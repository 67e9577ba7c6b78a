"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

1. Count shingles across the corpus and order them by ascending document frequency. Two similar
   sets must share one of their rarest shingles (their prefix), so documents whose prefix shingles
   appear nowhere else are pruned immediately.
2. Deduplicate identical sets, keeping a count of copies.
3. Partition the sets into tiles of bounded size, colocating similar sets. A set probes only the
   tiles where one of its prefix shingles appears in a set of compatible size. Each such
   (set, tile) pair is a row of ``visits``.
4. Join each tile with its probe sets using :mod:`siterank.llm.skip_join`. Tiles with many probes
   are replicated across tasks. Each task emits link counts and a spanning forest, so the pairs in a
   large cluster are never materialized.
5. Merge the forests into connected components by star contraction.

Counting links requires comparing all pairs among n near-duplicates. Finding only the components is
cheaper: a first pass probes a few tiles per set, which connects most of each cluster, and a second
probes only the tiles containing a set from another component. This is still exact, and roughly
linear in n.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siterank.llm.arrays import (
    first_per_key,
    flatten,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    concat_ranges,
    find_run_starts,
    mix64,
)
from siterank.llm.blocks import DocumentBlocks
from siterank.llm.skip_join import TokenSets, find_similar_sets, ceil_multiply
from siterank.llm.tally import KeyAggregator
from siterank.llm.tasks import checkpoint_and_release_shuffles
from siterank.llm.words import combine_hashes, split_words
from siterank.operators.clusters import connected_components
from siterank.operators.joins import SizedTable, skew_aware_join, checkpoint_with_size
from siterank.operators.ordering import running_total, top_n_per_group

TILE_SHINGLES = 250_000
VISITING_SHINGLES = 750_000
# A shingle in at least this many tiles is a hot key. Probing fewer is cheaper than a second pass.
CROWDED_TILES = 32
# Number of tiles probed per hot shingle in the first pass, before components are known.
FIRST_TILES = 4
_PROBE = ["set_id", "n_shingles", "shingle"]
_DIGEST = ["digest_low", "digest_high"]
_PROFILES = (
    "doc_id long, n_shingles long, digest_low long, digest_high long, family long, "
    "skipped long, prefix array<long>, text string"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose Jaccard similarity is at least ``threshold`` and label the components.

    Each document is represented by its distinct shingles of ``shingle_words`` words, which are
    ASCII-lowercased and compared by 64-bit hash. A shorter text yields a single shingle. A null or
    blank text has an empty set and no links. Rows with a null id are dropped, and duplicate ids are
    resolved by keeping the text that sorts first. Other columns are ignored.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
        its connected component) and, if ``count_links`` is set, ``n_links`` (the number of other
        documents directly similar to it, including exact duplicates).
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    valid_docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )
    blocks = DocumentBlocks(valid_docs, by_id=True)
    tally = KeyAggregator(blocks.count, np.uint32, np.uint32, at_least=2)
    counts = blocks.ask(tally, partial(_count_shingles, tally, shingle_words))
    profiles = checkpoint_and_release_shuffles(
        blocks.map(
            partial(_profile_documents, tally, shingle_words, exact_threshold),
            _PROFILES,
            counts,
        )
    )

    candidates = profiles.filter(F.isnotnull("text"))
    texts = candidates.select(F.col("doc_id").alias("set_id"), "text")
    join_tiles = partial(_join_tiles, texts, shingle_words, exact_threshold)
    sets = _assign_tiles(_deduplicate_sets(candidates))
    if not count_links:
        return _label_documents(
            profiles, sets, _find_spanning_edges(sets, exact_threshold, join_tiles)
        ).drop("n_links")
    entries = _entries(sets)
    visits = _find_candidate_tiles(
        entries.select(*_PROBE),
        _build_prefix_index(entries, exact_threshold),
        exact_threshold,
    )
    return _label_documents(profiles, sets, join_tiles(sets, visits))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each cluster, plus rows with a null id, unchanged."""
    clusters = cluster_near_duplicates(
        docs, shingle_words, threshold, count_links=False
    )
    duplicates = clusters.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return docs.join(
        checkpoint_with_size(duplicates).for_join, "doc_id", "left_anti"
    ).to(docs.schema)


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    """Return each distinct set with its copy count, using its smallest ``doc_id`` as ``set_id``."""
    set_cols = [
        F.first(name).alias(name)
        for name in ("n_shingles", "family", "skipped", "prefix")
    ]
    return candidates.groupBy(*_DIGEST).agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), *set_cols
    )


def _assign_tiles(sets: DataFrame, *leading_sort_cols: str) -> DataFrame:
    """Add a ``tile`` column that buckets the sorted sets by cumulative shingle count."""
    sort_cols = [*leading_sort_cols, "family", "n_shingles", "set_id"]
    sets, _ = running_total(sets, sort_cols, "n_shingles", "tile")
    return checkpoint_and_release_shuffles(
        sets.withColumn("tile", F.expr(f"(tile - n_shingles) div {TILE_SHINGLES}"))
    )


def _entries(sets: DataFrame) -> DataFrame:
    return sets.select("*", F.posexplode("prefix").alias("place", "shingle")).drop(
        "prefix"
    )


def _build_prefix_index(
    entries: DataFrame, threshold: Fraction, *also: Column
) -> DataFrame:
    """Aggregate the set size range and smallest set id for each prefix shingle and tile."""
    size = F.col("n_shingles")
    numerator = threshold.numerator
    denominator = threshold.denominator
    remaining = size - F.col("skipped") - F.col("place")
    # The overlap is a larger fraction of a pair's smaller set, so a shorter prefix can be indexed.
    return (
        entries.filter(remaining * (numerator + denominator) >= size * 2 * numerator)
        .groupBy("shingle", "tile")
        .agg(
            F.min(size).alias("smallest"),
            F.max(size).alias("largest"),
            F.min("set_id").alias("first_id"),
            *also,
        )
    )


def _find_candidate_tiles(
    probes: DataFrame,
    prefix_index: DataFrame | SizedTable,
    threshold: Fraction,
    keys: Sequence[str] = ("shingle",),
) -> DataFrame:
    """For each set, find indexed tiles that may hold a similar set earlier in (size, id) order."""
    size = F.col("n_shingles")
    has_earlier = (F.col("smallest") < size) | (
        (F.col("smallest") == size) & (F.col("first_id") < F.col("set_id"))
    )
    is_candidate = has_earlier & (
        F.col("largest") * threshold.denominator >= size * threshold.numerator
    )
    candidates = skew_aware_join(
        probes, prefix_index, keys, row_id="set_id", how="inner", where=is_candidate
    )
    return candidates.select("set_id", "n_shingles", "tile")


def _find_spanning_edges(
    sets: DataFrame,
    threshold: Fraction,
    join_tiles: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Find enough edges to reproduce the connected components of the full similarity graph."""
    entries = _entries(sets)
    sort_cols = ["smallest", "first_id"]
    prefix_index = _build_prefix_index(entries, threshold)
    ranked = top_n_per_group(
        prefix_index, ["shingle"], sort_cols, CROWDED_TILES, "rank", row_id="tile"
    )
    is_hot = F.max("rank").over(Window.partitionBy("shingle")) == CROWDED_TILES
    ranked = ranked.withColumn("crowded", is_hot)
    pruned_index = checkpoint_with_size(
        ranked.filter(~F.col("crowded") | (F.col("rank") <= FIRST_TILES))
    )
    visits = _find_candidate_tiles(entries.select(*_PROBE), pruned_index, threshold)
    hot_shingles = checkpoint_with_size(
        pruned_index.rows.filter("crowded and rank = 1").select("shingle")
    )
    if not hot_shingles.count:
        return join_tiles(sets, visits)

    def get_hot_entries(df: DataFrame) -> DataFrame:
        return skew_aware_join(
            _entries(df), hot_shingles, ["shingle"], row_id="set_id", how="left_semi"
        )

    # Similar sets sort together, so probing adjacent tiles connects a cluster across all its tiles.
    hot_sets = checkpoint_and_release_shuffles(
        sets.join(get_hot_entries(sets).select("set_id").distinct(), "set_id")
    )
    adjacent_tiles = F.explode(
        F.sequence(F.greatest(F.col("tile") - 1, F.lit(0)), "tile")
    )
    first_pass = join_tiles(
        sets, visits.union(hot_sets.select("set_id", "n_shingles", adjacent_tiles))
    )

    components = connected_components(first_pass.select("set_id", "root")).toDF(
        "set_id", "leader"
    )
    retiled = _assign_tiles(
        hot_sets.drop("tile").join(components, "set_id", "left"), "leader"
    )
    return first_pass.union(
        join_tiles(
            retiled, _find_cross_component_tiles(get_hot_entries(retiled), threshold)
        )
    )


def _find_cross_component_tiles(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Find candidate tiles, excluding those where only the set's own component has the shingle.

    Sets are joined to the distinct ``side`` (component) values before the tiles themselves, so all
    excluded tiles are pruned in one step.
    """
    component = F.coalesce("leader", "set_id")
    single_component = F.when(F.min(component) == F.max(component), F.min(component))
    # Null marks a tile with multiple components. Wrapping it in an array makes it a valid join key.
    prefix_index = checkpoint_with_size(
        _build_prefix_index(entries, threshold, F.array(single_component).alias("side"))
    )
    probes = skew_aware_join(
        entries.select(*_PROBE, F.array(component).alias("own_side")),
        prefix_index.rows.select("shingle", "side").distinct(),
        ["shingle"],
        row_id="set_id",
        how="inner",
        where=F.col("side") != F.col("own_side"),
    )
    return _find_candidate_tiles(
        probes.drop("own_side"), prefix_index, threshold, ["shingle", "side"]
    )


def _join_tiles(
    texts: DataFrame,
    length: int,
    threshold: Fraction,
    sets: DataFrame,
    visits: DataFrame,
) -> DataFrame:
    """Join each tile with its probe sets, returning link counts and spanning forests."""
    return checkpoint_and_release_shuffles(
        _seats(sets, checkpoint_and_release_shuffles(visits.distinct()))
        .join(sets.drop("tile").join(texts, "set_id"), "set_id")
        .groupBy("tile", "shift")
        .applyInArrow(
            lambda tile: _join_tile(length, threshold, tile),
            "set_id long, root long, links long",
        )
    )


def _seats(sets: DataFrame, visits: DataFrame) -> DataFrame:
    """Salt each tile's probes into buckets of bounded size, replicating its own sets to each."""
    n_buckets = F.ceil(F.sum("n_shingles") / VISITING_SHINGLES).alias("shifts")
    assignments = visits.select("set_id", "tile", F.lit(True).alias("visits")).union(
        sets.select("set_id", "tile", F.lit(False))
    )
    probe_bucket = F.array(F.pmod(F.xxhash64("set_id"), F.col("shifts")))
    buckets = F.when(F.col("visits"), probe_bucket).otherwise(
        F.sequence(F.lit(0), F.col("shifts") - 1)
    )
    return (
        skew_aware_join(
            assignments,
            visits.groupBy("tile").agg(n_buckets),
            ["tile"],
            row_id="set_id",
        )
        .withColumn("shift", F.explode(buckets))
        .repartition("set_id")
        .groupBy("set_id", "tile", "shift")
        .agg(
            F.bool_or("visits").alias("visits"),
            F.bool_or(~F.col("visits")).alias("indexed"),
        )
    )


def _label_documents(
    profiles: DataFrame, sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Join each set's component id and link count back to its documents."""
    components = connected_components(edges.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
    labels = (
        sets.join(link_counts, "set_id", "left")
        .join(components, "set_id", "left")
        .select(
            *_DIGEST,
            F.coalesce("component", "set_id").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("links"),
        )
    )
    docs = profiles.select("doc_id", "n_shingles", *_DIGEST)
    return skew_aware_join(docs, labels, _DIGEST, row_id="doc_id").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        F.zeroifnull("links").alias("n_links"),
    )


def _shingle_sets(texts: pa.ChunkedArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, ascending, as a flat array with offsets."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with too few words still yields a full shingle.
    padded_offsets = words.offsets + (length - 1) * np.arange(len(words.offsets))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    hashes = padded
    for step in range(1, length):
        hashes = combine_hashes(hashes[:-1], padded[step:])

    counts = np.maximum(words.counts - length + 1, words.counts > 0)
    hashes = hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets, offsets[1:]):
        hashes[start:end].sort()
    distinct = find_run_starts(offsets_to_segment_ids(offsets), hashes)
    return hashes[distinct], np.searchsorted(distinct, offsets)


def _count_shingles(tally: KeyAggregator, length: int, block: pa.Table, _: None):
    texts = first_per_key(block, "doc_id", "text")["text"]
    return tally.occurrences(_shingle_sets(texts, length)[0])


def _profile_documents(
    tally: KeyAggregator,
    length: int,
    threshold: Fraction,
    block: pa.Table,
    answers: pa.Table,
):
    """Profile each document's set, keeping its text only if its prefix has a shared shingle."""
    block = first_per_key(block, "doc_id", "text")
    shingles, offsets = _shingle_sets(block["text"], length)
    doc_freqs = tally.look_up(answers, shingles, shingles, missing=1)
    sizes = np.diff(offsets)
    n_singletons = segment_sums(doc_freqs == 1, offsets)
    prefix_ends = np.minimum(sizes - ceil_multiply(sizes, threshold) + 1, sizes)
    is_candidate = n_singletons < prefix_ends

    prefixes = [shingles[:0]]
    min_hashes = np.zeros(len(block), np.uint64)
    for row in np.flatnonzero(is_candidate):
        span = slice(offsets[row], offsets[row + 1])
        rarest = np.argsort(doc_freqs[span], kind="stable")[
            n_singletons[row] : prefix_ends[row]
        ]
        prefixes.append(shingles[span][rarest])
    min_hashes[is_candidate] = shingles[offsets[:-1][is_candidate]]
    return [
        block["doc_id"],
        sizes,
        segment_sums(shingles, offsets).view(np.int64),
        segment_sums(mix64(shingles), offsets).view(np.int64),
        min_hashes.view(np.int64),
        n_singletons,
        to_list_array(
            np.concatenate(prefixes).view(np.int64),
            lengths_to_offsets((prefix_ends - n_singletons) * is_candidate),
        ),
        pc.if_else(is_candidate, block["text"], None),
    ]


def _join_tile(length: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Return each matched set's linked document count and lowest connected set id in this tile."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
    shingles, offsets = _shingle_sets(tile["text"], length)
    vocabulary, tokens = np.unique(shingles, return_inverse=True)
    prefixes, prefix_offsets = flatten(tile["prefix"])
    prefixes = np.searchsorted(vocabulary, prefixes.view(np.uint64))
    sets = TokenSets(
        tokens, offsets, prefixes, prefix_offsets, tile["skipped"].to_numpy()
    )
    min_hash_order = np.argsort(tile["family"].to_numpy(), kind="stable")
    probes = min_hash_order[tile["visits"].to_numpy()[min_hash_order]]
    indexed = np.flatnonzero(tile["indexed"].to_numpy())

    ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    parents = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for probe, matches in find_similar_sets(sets, indexed, probes, threshold):
        n_links[probe] += copies[matches].sum()
        n_links[matches] += copies[probe]
        _union_components(parents, np.append(matches, probe), ids)
    linked = np.flatnonzero(n_links)
    return pa.table(
        {
            "set_id": ids[linked],
            "root": ids[_find_roots(parents, linked)],
            "links": n_links[linked],
        }
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parents[nodes]) != nodes).any():
        nodes = parent_nodes
    return nodes


def _union_components(parents: np.ndarray, nodes: np.ndarray, ids: np.ndarray) -> None:
    roots = _find_roots(parents, nodes)
    parents[roots] = parents[nodes] = roots[ids[roots].argmin()]
