"""Executor-side conversions between Arrow list columns and NumPy arrays. Null elements map to NaN in NumPy."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def flatten(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets, where row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    offsets = np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )
    return lists.flatten().to_numpy(zero_copy_only=False, writable=True), offsets


def unflatten(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and row offsets. The inverse of ``flatten``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, from_pandas=True)
    )


def to_rows(lists: pa.ListArray) -> list[np.ndarray]:
    """Return one NumPy array per row. Null rows become empty arrays."""
    values, offsets = flatten(lists)
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def from_rows(rows: Sequence[np.ndarray | None]) -> pa.ListArray:
    """An ``array<double>`` column with the given rows."""
    return pa.array(rows, pa.list_(pa.float64()), from_pandas=True)
