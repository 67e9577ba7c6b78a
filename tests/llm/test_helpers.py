"""Compare the array, word and block helpers with plain Python equivalents."""

from __future__ import annotations

import os
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from siterank.llm.arrays import (
    KeyIndex,
    lengths_to_offsets,
    pack_binary,
    iter_chunk_slices,
    mix64,
    unpack_binary,
)
from siterank.llm.blocks import DocumentBlocks
from siterank.llm.tally import KeyAggregator
from siterank.llm.words import split_words
from tests.llm.corpus import DOCS_SCHEMA, words_of
from tests.support import make_df

KEYS = st.integers(0, 2**64 - 1) | st.integers(0, 20)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab\x00é \n\x1c", max_size=40)))
def test_split_words_matches_reference_and_hashes_consistently(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


@settings(deadline=None)
@given(st.lists(KEYS, unique=True), st.lists(KEYS))
def test_key_index_matches_list_lookup(keys, probe_keys):
    actual = KeyIndex(np.array(keys, np.uint64)).find(
        np.array(keys + probe_keys, np.uint64)
    )
    assert actual.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_packing_round_trips_and_chunks_respect_row_boundaries():
    offsets = lengths_to_offsets([2, 0, 9, 1, 1])
    values, unpacked_offsets = unpack_binary(
        pack_binary(np.arange(13, dtype=np.uint32), offsets), np.uint32
    )
    assert (
        values.tolist() == list(range(13))
        and unpacked_offsets.tolist() == offsets.tolist()
    )
    assert list(iter_chunk_slices(offsets, 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_hot_key_is_preaggregated_to_one_entry_per_block():
    aggregator = KeyAggregator(3, np.uint32, np.uint8, at_least=2)
    rng = np.random.default_rng(0)
    keys = [np.append(rng.integers(1, 300, 100), [0] * 5_000) for _ in range(2)]
    hashes = [mix64(block_keys.astype(np.uint64)) for block_keys in keys]
    block_requests = [
        aggregator.occurrences(block_hashes).packed(block)
        for block, block_hashes in enumerate(hashes)
    ]
    assert len(unpack_binary(block_requests[0]["keys"], np.uint32)[0]) == len(
        set(keys[0])
    )

    requests = pa.concat_tables(block_requests)
    responses = pa.concat_tables(
        aggregator.answer(requests.filter(requests["bucket"].to_numpy() == bucket))
        for bucket in range(3)
    )
    actual = aggregator.look_up(
        responses.filter(responses["block"].to_numpy() == 1), hashes[1], hashes[1], 1
    )
    counts = Counter(np.concatenate(keys))
    assert actual.tolist() == [min(counts[key], 255) for key in keys[1]]


def test_batch_count_is_bounded_with_many_buckets_and_relay_merges_batches():
    aggregator = KeyAggregator(4_000_000, np.uint32, np.uint8)
    width = 2_000
    hashes = mix64(np.arange(200_000, dtype=np.uint64))
    entries = aggregator.occurrences(hashes)
    assert len(entries.packed(0)) > 190_000 and len(entries.packed(0, width)) == width

    batches = pa.concat_tables(entries.packed(block, width) for block in range(3))
    merged = aggregator.merge(batches)
    assert len(merged.keys) == len(hashes)
    responses = aggregator.hand_back(batches, merged.packed(0), width)
    block_responses = responses.filter(responses["block"].to_numpy() == 2)
    assert (
        len(block_responses) == width
        and (aggregator.look_up(block_responses, hashes, hashes) == 3).all()
    )


def test_documents_with_same_id_are_distributed_across_all_blocks(spark):
    blocks = DocumentBlocks(
        make_df(spark, DOCS_SCHEMA, [(7, f"text {number}") for number in range(200)])
    )
    aggregator = KeyAggregator(blocks.count, np.uint32, np.uint8)
    responses_df = blocks.ask(
        aggregator,
        lambda block_docs, _: aggregator.occurrences(
            split_words(block_docs["text"]).hashes()
        ),
    )
    assert responses_df.select("block").distinct().count() == blocks.count


def test_pickled_task_runs_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        lambda: split_words(pa.array(["a b c"])).counts.item()
    )
    program = "import pickle, sys; print(pickle.load(sys.stdin.buffer)())"
    clean_env = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", program]
    assert (
        subprocess.check_output(
            command, input=pickled_task, cwd=tmp_path, env=clean_env
        ).strip()
        == b"3"
    )
