"""NumPy helpers for tasks. A ragged array is its values end to end and the borders between its rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The borders of rows with these lengths: row ``i`` is ``borders[i]:borders[i + 1]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(borders: np.ndarray) -> np.ndarray:
    """The row of each value."""
    return np.repeat(np.arange(len(borders) - 1), np.diff(borders))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``starts[i]:ends[i]``, end to end."""
    borders = lengths_to_offsets(ends - starts)
    return np.arange(borders[-1]) + np.repeat(starts - borders[:-1], ends - starts)


def from_lists(lists: pa.ListArray | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """A list column as a ragged array, in which a null row is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, borders: np.ndarray) -> pa.ListArray:
    """A ragged array as a list column."""
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of 64-bit integers: the finalizer of SplitMix64."""
    mixed = values.view(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)
