"""Row numbers and running aggregates over ordered data too large for a single task.

A window function sends each partition, or the whole table if unpartitioned, to a single task. Here the rows are
range-partitioned into slices instead. Each slice is aggregated independently, then combined with the preceding ones.
``order_by`` must have no ties within a partition, and partition columns must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorframe.storage import checkpoint


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers starting from 0."""
    return with_preceding_sum(df, output_col, F.lit(1), order_by, partition_by)


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows, or 0 for the first row."""
    partial_aggs = _with_preceding_aggregates(df, F.sum, value, order_by, partition_by)
    total = F.zeroifnull("_earlier_slices") + F.zeroifnull("_earlier_rows")
    return partial_aggs.select(*df.columns, total.alias(output_col))


def with_preceding_max(
    df: DataFrame, output_col: str, value: Column, order_by: Sequence[str]
) -> DataFrame:
    """Add the maximum of ``value`` over all preceding rows, or null if they have no non-null value."""
    partial_aggs = _with_preceding_aggregates(df, F.max, value, order_by, ())
    return partial_aggs.select(
        *df.columns, F.greatest("_earlier_slices", "_earlier_rows").alias(output_col)
    )


def _with_preceding_aggregates(
    df: DataFrame,
    agg_func: Callable[[Column], Column],
    value: Column,
    order_by: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Add ``agg_func`` of ``value`` over the preceding slices, and over the preceding rows of the same slice."""
    # Range boundaries are sampled, so checkpoint the slices to keep both downstream branches consistent.
    sliced = checkpoint(
        df.repartitionByRange(*partition_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    slice_key = [*partition_by, "_slice"]
    # This window processes only one row per slice, regardless of table size.
    across_slices = agg_func(F.col("_total")).over(
        _preceding_rows_window(partition_by, ["_slice"])
    )
    slice_totals = sliced.groupBy(*slice_key).agg(agg_func(value).alias("_total"))
    prefix_aggs = slice_totals.select(
        *slice_key, across_slices.alias("_earlier_slices")
    )
    within_slice = agg_func(value).over(_preceding_rows_window(slice_key, order_by))
    return sliced.join(prefix_aggs.hint("shuffle_hash"), slice_key).withColumn(
        "_earlier_rows", within_slice
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
