"""Aggregate hashed keys using packed requests and responses between blocks, relays and buckets.

A message holds one block's keys and values for one bucket. A bundle holds them for a range of
buckets, along with each key's bucket offset in that range. :mod:`siterank.llm.blocks` shuffles them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siterank.llm.arrays import KeyIndex, pack_binary, find_run_starts, unpack_binary

MESSAGE_SCHEMA = "block int, bucket int, keys binary, values binary"
BUNDLE_SCHEMA = f"{MESSAGE_SCHEMA}, places binary"


class BucketedEntries(NamedTuple):
    """Keys with their buckets and values. Each block's entries are sorted by bucket."""

    buckets: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    def packed(self, block_ids: np.ndarray | int, bundle_width: int = 1) -> pa.Table:
        """Pack the entries into messages, or into bundles of ``bundle_width`` buckets.

        ``block_ids`` is either a single block ID or one ID per entry.
        """
        block_ids = np.broadcast_to(np.int32(block_ids), len(self.keys))
        range_ids = self.buckets // bundle_width
        run_starts = find_run_starts(block_ids, range_ids)
        offsets = np.append(run_starts, len(self.keys))
        columns = {
            "block": block_ids[run_starts],
            "bucket": (range_ids[run_starts] * bundle_width).astype(np.int32),
            "keys": pack_binary(self.keys, offsets),
            "values": pack_binary(self.values, offsets),
        }
        if bundle_width > 1:
            columns["places"] = pack_binary(
                (self.buckets % bundle_width).astype(np.uint16), offsets
            )
        return pa.table(columns)


@dataclass(frozen=True)
class KeyAggregator:
    """Compute the sum or minimum of a value over all occurrences of each key.

    A key is identified by its bucket and its ``key_type`` bits. There is one bucket per block, so
    the collision probability does not grow with the corpus. It is about 1 in 4,000 with 32 bits,
    which suits filters that tolerate false positives, and 1 in 10**13 with 64 bits.

    Attributes:
        buckets: The number of buckets.
        key_type: ``np.uint32`` or ``np.uint64``.
        value_type: The value dtype. Sums saturate at its maximum.
        combine: ``np.add`` or ``np.minimum``.
        at_least: Aggregates below this threshold are omitted from responses.
    """

    buckets: int
    key_type: type
    value_type: type
    combine: np.ufunc = np.add
    at_least: float = -math.inf

    def occurrences(self, hashes: np.ndarray) -> BucketedEntries:
        """Build request entries with the local count of each 32-bit key."""
        composite_keys = np.sort(_names(self._bucket(hashes), hashes.astype(np.uint32)))
        run_starts = find_run_starts(composite_keys)
        counts = np.diff(run_starts, append=len(composite_keys))
        composite_keys = composite_keys[run_starts]
        return self._entries(composite_keys >> 32, composite_keys, counts)

    def values(
        self, hashes: np.ndarray, values: np.ndarray, bucket_hashes: np.ndarray
    ) -> BucketedEntries:
        """Build request entries pre-aggregated by key and bucketed by ``bucket_hashes``."""
        order = np.argsort(hashes)
        run_starts = find_run_starts(hashes[order])
        aggregates = self.combine.reduceat(values[order], run_starts)
        unique_indices = order[run_starts]
        buckets = self._bucket(bucket_hashes[unique_indices])
        order = np.argsort(buckets, kind="stable")
        return self._entries(
            buckets[order], hashes[unique_indices[order]], aggregates[order]
        )

    def merge(self, bundles: pa.Table) -> BucketedEntries:
        """Merge the requests from all of a relay's blocks into one entry per key."""
        (buckets, keys, values), _ = self._unpacked(bundles)
        order = np.lexsort((keys, buckets))
        run_starts = find_run_starts(buckets[order], keys[order])
        aggregates = self.combine.reduceat(values[order], run_starts, dtype=np.int64)
        return self._entries(
            buckets[order[run_starts]], keys[order[run_starts]], aggregates
        )

    def answer(self, requests: pa.Table) -> pa.Table:
        """Build a bucket's responses by replacing each block's values with the global aggregates."""
        keys, offsets = unpack_binary(requests["keys"], self.key_type)
        values = unpack_binary(requests["values"], self.value_type)[0]
        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        aggregates = self.combine.reduceat(values[order], run_starts, dtype=np.int64)
        results = np.empty_like(values)
        results[order] = np.repeat(
            self._narrowed(aggregates), np.diff(run_starts, append=len(keys))
        )

        selected = np.flatnonzero(results >= self.at_least)
        response_offsets = np.searchsorted(selected, offsets)
        packed = [
            pack_binary(keys[selected], response_offsets),
            pack_binary(results[selected], response_offsets),
        ]
        responses = pa.table([*requests.columns[:2], *packed], requests.column_names)
        return responses.filter(np.diff(response_offsets) > 0)

    def hand_back(
        self, bundles: pa.Table, responses: pa.Table, bundle_width: int
    ) -> pa.Table:
        """Repack a relay's responses into bundles for the requesting blocks."""
        (buckets, keys, _), lengths = self._unpacked(bundles)
        indices, values = self._find(responses, buckets, keys)
        matched = np.flatnonzero(indices >= 0)
        block_ids = np.repeat(bundles["block"].to_numpy(), lengths)[matched]
        return BucketedEntries(
            buckets[matched], keys[matched], values[indices[matched]]
        ).packed(block_ids, bundle_width)

    def look_up(
        self,
        responses: pa.Table,
        hashes: np.ndarray,
        bucket_hashes: np.ndarray,
        missing: int = 0,
    ) -> np.ndarray:
        """Return each hash's aggregate from a block's responses, or ``missing`` if absent."""
        keys = hashes.astype(self.key_type, copy=False)
        indices, values = self._find(responses, self._bucket(bucket_hashes), keys)
        return np.append(values, self.value_type(missing)).take(indices)

    def _find(
        self, responses: pa.Table, buckets: np.ndarray, keys: np.ndarray
    ) -> tuple:
        """Return each key's index in the responses (-1 if absent) and the response values."""
        entries, _ = self._unpacked(responses)
        return (
            KeyIndex(_names(entries.buckets, entries.keys)).find(_names(buckets, keys)),
            entries.values,
        )

    def _unpacked(self, messages: pa.Table) -> tuple[BucketedEntries, np.ndarray]:
        """Unpack messages or bundles into their entries and the entry count per row."""
        keys, offsets = unpack_binary(messages["keys"], self.key_type)
        lengths = np.diff(offsets)
        buckets = np.repeat(messages["bucket"].to_numpy().astype(np.uint64), lengths)
        if "places" in messages.column_names:
            buckets += unpack_binary(messages["places"], np.uint16)[0]
        return (
            BucketedEntries(
                buckets, keys, unpack_binary(messages["values"], self.value_type)[0]
            ),
            lengths,
        )

    def _bucket(self, bucket_hashes: np.ndarray) -> np.ndarray:
        return (bucket_hashes >> 32) * np.uint64(self.buckets) >> 32

    def _narrowed(self, values: np.ndarray) -> np.ndarray:
        return np.minimum(values, np.iinfo(self.value_type).max).astype(self.value_type)

    def _entries(
        self, buckets: np.ndarray, keys: np.ndarray, values: np.ndarray
    ) -> BucketedEntries:
        return BucketedEntries(
            buckets, keys.astype(self.key_type), self._narrowed(values)
        )


def _names(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return (buckets << 32) + keys
