"""Ragged arrays as flat ``values`` and ``offsets``: row i is ``values[offsets[i]:offsets[i+1]]``."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def values_of(
    column: pa.Array | pa.ChunkedArray, null: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric list column into values and offsets, treating null lists as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = bounds_of(column.value_lengths().fill_null(0).to_numpy())
    return column.flatten().fill_null(null).to_numpy(), offsets


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def bounds_of(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the integer ranges ``[start, start + length)`` into values and offsets."""
    offsets = bounds_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1]), offsets


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def portions(offsets: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Yield row slices of about ``batch_size`` values each. Oversized rows are not split."""
    return (
        slice(*span)
        for span in pairwise(run_bounds(offsets[:-1] // batch_size).tolist())
    )
