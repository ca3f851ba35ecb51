"""Utilities for variable-length sequences stored as flat NumPy arrays with offsets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of keys below 2^31. Sorting packed key-index pairs is faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return `np.unique` with its inverse. Hashing first is much faster at low cardinality."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = np.argsort(distinct)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return distinct[order], ranks[encoded.indices.to_numpy()]


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or -1 if it is not found."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and lengths of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from `data` split at `offsets`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(strings: pa.LargeBinaryArray) -> tuple[bytes, np.ndarray]:
    """Return the data and offsets of an Arrow binary array; the inverse of `to_binary_array`."""
    if not len(strings):
        return b"", lengths_to_offsets([])
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
