"""Shared vector search utilities: input validation, tiling into query and data block pairs, and top-k merging.

Queries and data are tables with ``vec_id`` and ``embedding``. Shorter vectors are treated as zero-padded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.llm.arrays import from_lists
from sensorframe.llm.frames import checkpoint_and_release
from sensorframe.session import task_count

# Number of vector components per block: 16 MB in double precision.
BLOCK_VALUES = 1 << 21
# Number of query-vector pairs that a task scores per batch.
PAIR_BATCH_SIZE = 1 << 19

TileFunction = Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class VectorSet:
    """Materialized vectors with unique ids, along with their row count and maximum dimension."""

    rows: DataFrame
    n_rows: int
    n_dims: int

    @classmethod
    def usable(cls, df: DataFrame, *, nonzero: bool = False) -> VectorSet:
        """Select rows with an id and only finite components, and deduplicate by id, keeping the greatest vector."""
        vectors = df.select(F.col("vec_id").cast("bigint"), "embedding").where(
            "vec_id IS NOT NULL"
        )
        # Spark orders NaN above infinity, and a null component makes the whole predicate null.
        vectors = vectors.where(
            F.forall("embedding", lambda value: F.abs(value) < math.inf)
        )
        if nonzero:
            vectors = vectors.where(F.exists("embedding", lambda value: value != 0))
        deduplicated = checkpoint_and_release(
            vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        )
        n_rows, n_dims = deduplicated.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        return cls(deduplicated, n_rows, n_dims or 1)

    def n_blocks(self, n_dims: int, *, fill_cluster: bool = False) -> int:
        """Return the number of blocks needed at ``n_dims`` dimensions; with ``fill_cluster``, at least one per core."""
        min_blocks = (
            self.rows.sparkSession.sparkContext.defaultParallelism
            if fill_cluster
            else 1
        )
        return max(min_blocks, math.ceil(self.n_rows * n_dims / BLOCK_VALUES))


def check_k(k: int) -> None:
    """Raise ``SettingsError`` if ``k`` is less than 1."""
    if k < 1:
        raise SettingsError("k must be at least 1")


def block_id(n_blocks: int) -> Column:
    """Return a row's block id. Hashing ``vec_id`` distributes rows evenly even if all vectors are identical."""
    return F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")


def map_tiles(
    queries: DataFrame,
    data: DataFrame,
    n_query_blocks: int,
    tile_fn: TileFunction,
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to each query block and the data with the same ``data_block``, both sorted by id."""
    query_side = queries.withColumns(
        {"query_block": block_id(n_query_blocks), "is_query": F.lit(True)}
    )
    data_side = replicate_to_blocks(data, "query_block", n_query_blocks).withColumn(
        "is_query", F.lit(False)
    )

    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches).sort_by("vec_id")
        query_rows = tile.filter(tile["is_query"])
        data_rows = tile.filter(pc.invert(tile["is_query"]))
        del tile
        if len(query_rows) and len(data_rows):
            yield from tile_fn(query_rows, data_rows)

    # Tiles are compute-heavy for their size, so assign them to tasks round-robin rather than by hash or size.
    n_tasks = task_count(data.sparkSession)
    tile_offset = F.col("data_block").cast("bigint") * n_query_blocks
    combined = query_side.unionByName(data_side, allowMissingColumns=True)
    assigned = combined.withColumn(
        "task", ((tile_offset + F.col("query_block")) % n_tasks).cast("int")
    )
    tiles = assigned.repartitionById(n_tasks, "task").groupBy(
        "task", "query_block", "data_block"
    )
    return tiles.applyInArrow(process_tile, schema)


def replicate_to_blocks(df: DataFrame, block_col: str, n_blocks: int) -> DataFrame:
    """Replicate each row once per block of the other side, storing the block id in ``block_col``."""
    return df.withColumn(
        block_col, F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )


def top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest scores per query with a 1-based ``rank``, breaking ties by smallest ``vec_id``."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def as_matrix(
    vectors: pa.ListArray | pa.ChunkedArray, n_dims: int, dtype: type = np.float64
) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to ``n_dims`` or the longest vector's length, whichever is greater."""
    values, offsets = from_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=n_dims)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the ascending column indices of each row's top ``k`` scores (all, if fewer); lower indices win ties."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    excess_tie_rows = np.flatnonzero(is_tied.sum(axis=1, keepdims=True) > n_remaining)
    is_tied[excess_tie_rows] &= (
        is_tied[excess_tie_rows].cumsum(axis=1) <= n_remaining[excess_tie_rows]
    )
    return np.nonzero(is_above | is_tied)[1].reshape(-1, k)
