"""Small NumPy and Arrow helpers for ragged data and 64-bit keys, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> shift
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths begin, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element of a ragged array, the number of the piece it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of a ragged array; 0 for an empty piece."""
    sums = np.zeros(len(offsets) - 1, values[:0].sum().dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled], dtype=sums.dtype)
    return sums


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The indexes at which a run of equal rows begins."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def iter_chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive pieces in groups of at most ``size`` elements; a larger piece stands alone."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1, first + 1
        )
        yield slice(first, end)
        first = end


def unpack_binary(
    cells: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """String or binary cells as one flat array of ``dtype`` and its offsets. Nulls are empty."""
    cells = cells.cast(pa.large_binary())
    if cells.null_count:
        cells = cells.fill_null(b"")
    if isinstance(cells, pa.ChunkedArray):
        cells = cells.combine_chunks()
    if not len(cells):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, bounds, data = cells.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(cells) + 1, cells.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary cell per piece of a ragged array; the inverse of :func:`unpack`."""
    bounds = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list cell per piece of a ragged array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten(cells: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """List cells as one flat array and its offsets. Nulls are empty."""
    lengths = pc.list_value_length(cells).fill_null(0)
    return np.asarray(pc.list_flatten(cells)), lengths_to_offsets(np.asarray(lengths))


def first_per_key(rows: pa.Table, key: str, order: str) -> pa.Table:
    """The rows in the order of ``key``, of each key only the one that ``order`` puts first."""
    picks = pc.sort_indices(rows, [(key, "ascending"), (order, "ascending")]).to_numpy()
    return rows.take(picks[find_run_starts(rows[key].to_numpy()[picks])])


class KeyIndex:
    """Finds many unsigned 64-bit keys at once among a fixed set of them."""

    def __init__(self, keys: np.ndarray):
        spread = keys * GOLDEN_GAMMA
        order = np.argsort(spread)
        bits = (4 * len(keys) + 1).bit_length()
        self._shift = 64 - bits
        self._spread = np.append(spread[order], np.uint64(2**64 - 1))
        self._indexes = np.append(order, -1).astype(np.int32)
        slots = np.bincount((spread >> self._shift).view(np.int64), minlength=1 << bits)
        self._first_in_slot = lengths_to_offsets(slots).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key in the set, or -1."""
        spread = keys * GOLDEN_GAMMA
        at = self._first_in_slot.take((spread >> self._shift).view(np.int64)).astype(
            np.intp
        )
        met = self._spread.take(at)
        behind = np.flatnonzero(met < spread)
        while len(behind):
            at[behind] += 1
            met[behind] = self._spread.take(at[behind])
            behind = behind[met[behind] < spread[behind]]
        return np.where(met == spread, self._indexes.take(at), -1)
