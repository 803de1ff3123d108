"""Split a table into contiguous shards balanced by byte size, using a global prefix sum.

Rows are range-partitioned and sorted, which is the only full shuffle. Per-partition totals give each partition's
global offset, so every task can continue the prefix sum independently and split at the same evenly spaced boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe.errors import SettingsError
from sensorframe.llm.frames import unused_column_name, checkpoint_and_release
from sensorframe.session import task_count

SHARD_POSITION_SCHEMA = "shard int, slot bigint"


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, the row's consecutive zero-based index within its shard.

    Shards and slots follow ``order_by``, nulls first. A row is assigned to the shard containing its middle byte, so a
    shard deviates from the mean size by at most the largest row, and a row larger than the mean can leave a shard
    empty. Null or negative sizes count as 0; if all sizes are 0, every row goes to shard 0. Ties are broken by content
    hash, and duplicate rows get adjacent positions. Empty input returns no rows.
    """
    if n_shards < 1:
        raise SettingsError("there must be at least one shard")
    size_col, tiebreak_col, partition_col = (
        unused_column_name(df, name) for name in ("weight", "tie", "part")
    )
    hashable_cols = [
        F.col(f"`{name}`") for name, dtype in df.dtypes if "map<" not in dtype
    ]
    # Identical rows are interchangeable, so split them by input partition to avoid skew.
    sorted_df = checkpoint_and_release(
        df.withColumns(
            {
                size_col: F.greatest(size.cast("bigint"), F.lit(0)),
                tiebreak_col: F.xxhash64(*hashable_cols),
            }
        )
        .withColumn(partition_col, F.spark_partition_id())
        .repartitionByRange(
            task_count(df.sparkSession), *order_by, tiebreak_col, partition_col
        )
        .sortWithinPartitions(*order_by, tiebreak_col)
        .withColumn(partition_col, F.spark_partition_id())
        .drop(tiebreak_col, "shard", "slot")
    )
    offsets, total_bytes = _partition_offsets(sorted_df, partition_col, size_col)
    # Byte offsets are doubled so that row midpoints are integers.
    boundaries = np.array(
        [
            max(1, -(-2 * total_bytes * shard // n_shards))
            for shard in range(1, n_shards)
        ],
        np.int64,
    )

    def assign_batch_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = None
        for batch in batches:
            byte_offset, row_offset = (
                running_totals or offsets[batch[partition_col][0].as_py()]
            )
            sizes = batch[size_col].to_numpy()
            end_offsets = byte_offset + np.cumsum(sizes)
            running_totals = end_offsets[-1], row_offset + len(batch)
            shards = pa.array(
                np.searchsorted(boundaries, 2 * end_offsets - sizes, "right"),
                pa.int32(),
            )
            row_numbers = pa.array(np.arange(row_offset, running_totals[1]))
            yield batch.append_column("shard", shards).append_column(
                "slot", row_numbers
            )

    def with_positions(input_df: DataFrame) -> DataFrame:
        return input_df.mapInArrow(
            assign_batch_positions,
            StructType([*input_df.schema, *StructType.fromDDL(SHARD_POSITION_SCHEMA)]),
        )

    first_row_col = unused_column_name(sorted_df, "first_row")
    shard_starts = (
        with_positions(sorted_df.select(partition_col, size_col))
        .groupBy("shard")
        .agg(F.min("slot").alias(first_row_col))
    )
    sharded_df = with_positions(sorted_df).join(F.broadcast(shard_starts), "shard")
    return sharded_df.withColumn("slot", F.col("slot") - F.col(first_row_col)).drop(
        size_col, partition_col, first_row_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as a new Parquet table partitioned by shard, without another shuffle.

    A large shard is written by several tasks. Reading its files in name order yields the rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _partition_offsets(
    sorted_df: DataFrame, partition_col: str, size_col: str
) -> tuple[dict[int, tuple[int, int]], int]:
    """Return the starting byte and row offsets of each partition, and the total size in bytes."""
    offsets, n_bytes, n_rows = {}, 0, 0
    for partition_id, partition_bytes, partition_rows in sorted(
        sorted_df.groupBy(partition_col).agg(F.sum(size_col), F.count("*")).collect()
    ):
        offsets[partition_id] = n_bytes, n_rows
        n_bytes = n_bytes + partition_bytes
        n_rows = n_rows + partition_rows
    return offsets, n_bytes
