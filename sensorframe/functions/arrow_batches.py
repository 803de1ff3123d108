"""Map-side grouping of samples by key before a shuffle, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Large enough to yield many rows per group even when all keys are interleaved.
ROWS_PER_TABLE = 131_072


def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce record batches into tables of about ``ROWS_PER_TABLE`` rows."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= ROWS_PER_TABLE:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def deduplicate_positions(
    table: pa.Table, keys: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Deduplicate rows by ``keys`` and ``position``, keeping the first occurrence.

    Return the distinct keys, the retained row indices ordered by group and position, and those rows' group indices.
    """
    indexed_keys = (
        table.select(keys)
        .combine_chunks()
        .append_column("_row", pa.array(np.arange(len(table))))
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("_row", "list")]
    )
    rows_by_group = groups["_row_list"].combine_chunks()
    row_indices = rows_by_group.values.to_numpy()
    group_indices = rows_by_group.value_parent_indices().to_numpy()
    _, unique_indices = np.unique(
        (group_indices << 32) + table["position"].fill_null(0).to_numpy()[row_indices],
        return_index=True,
    )
    return (
        groups.select(keys),
        row_indices[unique_indices],
        group_indices[unique_indices],
    )
