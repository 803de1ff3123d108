"""Keys, ordering, partitioning and validation of stored examples.

An example has a ``subject_id``, a ``label`` and one array per channel. It is keyed by an ``example_id``, or
in a freshly preprocessed dataset by its window and ``copy_idx``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.labels import is_valid_label
from sensorframe.functions.signals import all_finite, nullify_non_finite
from sensorframe.schemas import CHANNELS, WINDOW_KEY
from sensorframe.session import task_count

SPLITS_PER_CORE = 4


def example_key(examples: DataFrame) -> list[str]:
    """Return the key columns that identify an example."""
    return (
        ["example_id"]
        if "example_id" in examples.columns
        else [*WINDOW_KEY, "copy_idx"]
    )


def example_order(examples: DataFrame) -> list[Column]:
    """Return the sort keys that put one subject's examples in stored order."""
    if "example_id" in examples.columns:
        return [F.col("example_id")]
    return [
        F.col("copy_idx") > 0,
        *map(F.col, ("label", "copy_idx", "record_id", "window_idx")),
    ]


def select_with_key(examples: DataFrame, *columns: str) -> DataFrame:
    """Select the example key, followed by any ``columns`` that are not part of it."""
    return examples.select(*dict.fromkeys([*example_key(examples), *columns]))


def repartition_evenly(examples: DataFrame) -> DataFrame:
    """Hash-partition examples evenly across tasks. Running a network on a row costs far more than shuffling it."""
    return examples.repartition(
        task_count(examples.sparkSession), *example_key(examples)
    )


def repartition_if_small(examples: DataFrame) -> DataFrame:
    """Apply ``repartition_evenly`` unless there are enough input splits to keep all cores busy in a single pass."""
    n_splits = (
        examples.select(F.spark_partition_id().alias("split"))
        .agg(F.approx_count_distinct("split"))
        .first()[0]
    )
    n_cores = examples.sparkSession.sparkContext.defaultParallelism
    return (
        examples
        if n_splits >= SPLITS_PER_CORE * n_cores
        else repartition_evenly(examples)
    )


def channel_lengths() -> Column:
    """Return the distinct lengths of an example's channels, with null for a missing channel."""
    return F.array_distinct(F.array(*map(F.array_size, CHANNELS)))


def has_shape(window_size: int) -> Column:
    """Return whether every channel is present and has ``window_size`` elements."""
    return channel_lengths() == F.lit([window_size])


def is_usable(window_size: int, n_classes: int) -> Column:
    """Return whether an example is valid for training: a known label, the expected shape and finite values."""
    finite_checks = (all_finite(F.col(name)) for name in CHANNELS)
    return reduce(
        operator.and_,
        finite_checks,
        is_valid_label(F.col("label"), n_classes) & has_shape(window_size),
    )


def with_finite_channels(examples: DataFrame) -> DataFrame:
    """Replace NaN and infinite channel values with null."""
    return examples.withColumns(
        {name: nullify_non_finite(F.col(name)) for name in CHANNELS}
    )


def describe_shape(examples: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the example, class and channel counts and the range of lengths, as needed to size a network."""
    return examples.groupBy(*group_by).agg(
        F.count("*").alias("n_examples"),
        F.count_distinct("label").alias("n_classes"),
        F.max(sum(F.isnotnull(name).cast("int") for name in CHANNELS)).alias(
            "n_channels"
        ),
        F.min(F.array_min(channel_lengths())).alias("min_steps"),
        F.max(F.array_max(channel_lengths())).alias("max_steps"),
    )


def count_by_subject(
    examples: DataFrame, subjects: DataFrame | None = None
) -> DataFrame:
    """Build the subject index: ``n_examples`` per subject, with 0 for any of ``subjects`` without examples."""
    counts = examples.select("subject_id", F.lit(1).alias("n"))
    if subjects is not None:
        counts = counts.union(subjects.select("subject_id", F.lit(0)))
    return counts.groupBy("subject_id").agg(F.sum("n").alias("n_examples"))
