"""Exact top-k inner product search. Vectors are quantized to integers so rounding errors cannot reorder results.

Each pair of query and data blocks is processed in one task, which builds a cover tree over each block and runs a
dual-tree search (``cover_tree``). The task emits at most ``k`` rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorframe.llm.cover_tree import DualTreeSearch
from sensorframe.llm.vectors import (
    VectorSet,
    as_matrix,
    top_k_per_query,
    block_id,
    check_k,
    replicate_to_blocks,
    map_tiles,
)

INT64_INFO = np.iinfo(np.int64)


def top_inner_products(
    queries_df: DataFrame, data_df: DataFrame, k: int, *, scale: float = 1.0
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each component ``x`` is quantized to ``floor(scale * x)``, and the score is the inner product of those integers.
    Both are clipped to the int64 range. Ties are broken by lower ``vec_id``, and a query never matches its own id.
    Rows with a null id, a null vector, or a null or non-finite component are skipped. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored. The result is empty if either input is empty.
    """
    check_k(k)
    query_vectors = VectorSet.usable(queries_df)
    data_vectors = VectorSet.usable(data_df)
    n_dims = max(query_vectors.n_dims, data_vectors.n_dims)

    def search_tile(
        query_table: pa.Table, data_table: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        matrices = [
            _clip_to_int64(np.floor(scale * as_matrix(table["embedding"], n_dims)))
            for table in (query_table, data_table)
        ]
        # float64 represents integers exactly up to 2 ** 53. Fall back to slower extended precision beyond that.
        if (
            np.prod([np.linalg.norm(matrix, axis=1).max() for matrix in matrices])
            > 2.0**52
        ):
            matrices = [
                _clip_to_int64(matrix.astype(np.longdouble)) for matrix in matrices
            ]
        excluded_rows = (
            pc.index_in(query_table["vec_id"], data_table["vec_id"])
            .fill_null(-1)
            .to_numpy()
        )
        search = DualTreeSearch(*matrices, excluded_rows, min(k, len(data_table)))
        match_indices = np.nonzero(search.scores > -np.inf)
        yield pa.record_batch(
            {
                "query_id": query_table["vec_id"].to_numpy()[match_indices[0]],
                "vec_id": data_table["vec_id"].to_numpy()[search.rows[match_indices]],
                "score": _clip_to_int64(search.scores[match_indices]).astype(np.int64),
            }
        )

    n_blocks = data_vectors.n_blocks(n_dims, fill_cluster=True)
    scored_df = map_tiles(
        replicate_to_blocks(query_vectors.rows, "data_block", n_blocks),
        data_vectors.rows.withColumn("data_block", block_id(n_blocks)),
        query_vectors.n_blocks(n_dims),
        search_tile,
        "query_id bigint, vec_id bigint, score bigint",
    )
    return top_k_per_query(scored_df, k)


def _clip_to_int64(values: np.ndarray) -> np.ndarray:
    return np.clip(values, np.int64(INT64_INFO.min), np.int64(INT64_INFO.max))
