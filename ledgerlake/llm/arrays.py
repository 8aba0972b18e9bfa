"""Utilities and Arrow conversions for ragged arrays, stored as flat values plus per-row counts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row position of each element in the flat array."""
    row_idx = np.repeat(np.arange(len(counts)), counts)
    return row_idx, np.arange(len(row_idx)) - counts_to_offsets(counts)[row_idx]


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    sums = np.zeros((len(counts), *values.shape[1:]), np.result_type(values, np.int64))
    mask = counts > 0
    sums[mask] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][mask], dtype=sums.dtype
    )
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size, excluding the last row, is below `limit`."""
    for start, stop in pairwise(
        run_bounds(counts_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def window_counts(lengths: np.ndarray, width: int, stride: int) -> np.ndarray:
    """Count the sliding windows needed to cover each row. An empty row has one window."""
    return 1 + (np.maximum(lengths - width, 0) + stride - 1) // stride


def sliding_windows(
    values: np.ndarray, lengths: np.ndarray, width: int, stride: int, pad_value: int
) -> np.ndarray:
    """Return the windows counted by `window_counts` as a 2D array, padded past each row's end."""
    row_idx, window_idx = ragged_range(window_counts(lengths, width, stride))
    padded = np.concatenate([values, np.zeros(width, values.dtype)])
    starts = counts_to_offsets(lengths)[row_idx] + window_idx * stride
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    windows[np.arange(width) >= (lengths[row_idx] - window_idx * stride)[:, None]] = (
        pad_value
    )
    return windows


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def to_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_binary(values: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """Encode each row as one Arrow binary value containing its raw bytes."""
    values = np.ascontiguousarray(values)
    offsets = pa.array(counts_to_offsets(counts) * values[:1].nbytes, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column to flat values and counts; zero-copy for a single chunk."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(array):
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, np.diff(bounds) // values.itemsize
