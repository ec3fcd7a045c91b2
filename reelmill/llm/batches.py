"""Helpers for processing Arrow batches as flat NumPy arrays.

A ragged column is a pair of ``values`` and ``bounds``: row i is ``values[bounds[i]:bounds[i+1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from reelmill.ragged import (
    bounds_of,
    list_array,
    portions,
    ranges,
    row_numbers,
    run_bounds,
    values_of,
)

__all__ = [
    "SLICE_BYTES",
    "binary_array",
    "bounds_of",
    "bytes_of",
    "distinct_per_row",
    "list_array",
    "portions",
    "ranges",
    "row_numbers",
    "run_bounds",
    "sorted_groups",
    "take_rows",
    "text_slices",
    "values_of",
]

# Process text in slices of roughly this size to limit the memory used by intermediate arrays.
SLICE_BYTES = 2 * 2**20


def bytes_of(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the bounds of a string or binary array. Nulls are empty."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    has_large_offsets = strings.type in (pa.large_string(), pa.large_binary())
    num_offsets = strings.offset + len(strings) + 1
    bounds = np.frombuffer(
        offsets, np.int64 if has_large_offsets else np.int32, num_offsets
    )[strings.offset :]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return values, bounds.astype(np.int64) - bounds[0]


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of ``values``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def take_rows(
    values: np.ndarray, bounds: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of the rows at ``row_indices``."""
    starts = bounds.take(row_indices)
    value_indices, selected_bounds = ranges(
        starts, bounds[1:].take(row_indices) - starts
    )
    return values.take(value_indices), selected_bounds


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct values, ascending, and their bounds. Sorts ``values`` in place."""
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return values[is_first[:-1]], bounds - np.searchsorted(
        np.flatnonzero(~is_first), bounds
    )


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly :data:`SLICE_BYTES` in the ``text`` column."""
    for batch in batches:
        for row_slice in portions(bytes_of(batch["text"])[1], SLICE_BYTES):
            yield batch[row_slice]


def sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each integer key with an iterator of its batches. Input must be sorted by ``key_col``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key_col].to_numpy()
            for start, end in pairwise(run_bounds(keys).tolist()):
                yield int(keys[start]), batch[start:end]

    for key, runs in groupby(iter_runs(), itemgetter(0)):
        yield key, map(itemgetter(1), runs)
