"""The valid examples of a dataset, evenly partitioned and cached for repeated training passes."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions import arrow_lists
from sensorframe.functions.integers import explode_below
from sensorframe.model.batches import EpochPlan
from sensorframe.model.network import Moments
from sensorframe.model.scoring import batch_slices, to_signals
from sensorframe.operators.examples import example_key, is_usable, repartition_evenly
from sensorframe.schemas import CHANNELS, N_CLASSES
from sensorframe.session import task_count
from sensorframe.settings import Windowing

# Exclusive upper bound of the ``draw`` column, a non-negative, uniformly distributed hash.
EXAMPLE_HASH_RANGE = 1 << 62
# With fewer examples than this, a task's share of a batch is too small to vectorize well.
ROWS_PER_FULL_TASK = 256


@dataclass(frozen=True)
class ExampleSet:
    """Validated examples, ready for training.

    ``rows`` has two columns in addition to the input's: ``draw``, a hash of the key used as a per-example random
    seed, and ``moments``, the channel means followed by their flattened covariance matrix.

    Rows are sorted within partitions to keep the summation order deterministic.
    """

    rows: DataFrame
    window_size: int
    n_classes: int
    n_partitions: int

    @classmethod
    def usable(
        cls,
        examples: DataFrame,
        window_size: int = Windowing.size,
        n_classes: int = N_CLASSES,
    ) -> ExampleSet:
        """Filter out invalid examples and repartition by example key to avoid skew from large subjects."""
        rows = (
            repartition_evenly(examples.where(is_usable(window_size, n_classes)))
            .withColumn(
                "draw", F.pmod(F.xxhash64(*example_key(examples)), EXAMPLE_HASH_RANGE)
            )
            .sortWithinPartitions("draw")
            .withColumn("moments", _moments_column())
        )
        return cls(rows, window_size, n_classes, task_count(examples.sparkSession))

    @contextmanager
    def cached(self) -> Iterator[ExampleSet]:
        """Persist the examples within a ``with`` block. Partitions on a lost executor are recomputed."""
        self.rows.persist()
        try:
            yield self
        finally:
            self.rows.unpersist()

    def where(self, condition: Column) -> ExampleSet:
        """Filter the examples by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def split(self, split_name: str) -> ExampleSet:
        """Return the examples with the given ``split_name``."""
        return self.where(F.col("split_name") == split_name)

    def dealt(self, plan: EpochPlan) -> ExampleSet:
        """Add the plan's ``batch_no`` column. This needs no shuffle, so all epochs share one cache."""
        return replace(self, rows=self.rows.withColumn("batch_no", plan.batch_no))

    def shared_among(self, n_jobs: int) -> ExampleSet:
        """Coalesce the examples for one of ``n_jobs`` concurrent jobs, if partitions would otherwise be too small."""
        n_full_tasks = min(self.rows.count() // ROWS_PER_FULL_TASK, self.n_partitions)
        n_partitions = max(math.ceil(self.n_partitions / n_jobs), n_full_tasks)
        return replace(
            self, rows=self.rows.coalesce(n_partitions), n_partitions=n_partitions
        )

    def count_by(self, column: str) -> Counter:
        """Count the examples per value of a low-cardinality column, such as the split."""
        return Counter(dict(self.rows.groupBy(column).count().collect()))

    def moments(self) -> Moments | None:
        """Return the channel moments over all examples and time steps, or None if there are no examples."""
        return _moments_by(self.rows, F.lit(0)).get(0)

    def batch_moments(self) -> dict[int, Moments]:
        """Return the moments of each non-empty batch, in batch order. Requires ``batch_no`` from ``dealt``."""
        return _moments_by(self.rows, F.col("batch_no"))


def channel_moments(
    examples: DataFrame, window_size: int = Windowing.size, n_classes: int = N_CLASSES
) -> Moments | None:
    """Compute the moments of the valid examples without repartitioning them. Return None if there are none."""
    valid_df = examples.where(is_usable(window_size, n_classes))
    return _moments_by(valid_df.withColumn("moments", _moments_column()), F.lit(0)).get(
        0
    )


def _moments_by(rows: DataFrame, batch_key: Column) -> dict[int, Moments]:
    """Aggregate moments by batch. Total covariance is the mean per-example covariance plus the covariance of the means."""
    n = len(CHANNELS)
    row_idx = F.col("row")
    col_idx = F.col("column")
    row_mean = F.get("moments", row_idx)
    col_mean = F.get("moments", col_idx)
    covariance = F.avg(F.get("moments", (row_idx + 1) * n + col_idx)) + F.covar_pop(
        row_mean, col_mean
    )
    entries = (
        rows.select("moments", batch_key.alias("batch"))
        .withColumn("row", explode_below(n))
        .withColumn("column", explode_below(n))
        .groupBy("batch", row_idx, col_idx)
        .agg(
            F.count("*").alias("n_examples"),
            F.avg(row_mean).alias("mean"),
            covariance.alias("covariance"),
        )
        .collect()
    )
    moments_by_batch = {
        entry.batch: Moments(entry.n_examples, np.zeros(n), np.zeros((n, n)))
        for entry in sorted(entries)
    }
    for entry in entries:
        moments_by_batch[entry.batch].mean[entry.row] = entry.mean
        moments_by_batch[entry.batch].covariance[
            entry.row, entry.column
        ] = entry.covariance
    return moments_by_batch


def _moments_column() -> Column:
    return F.arrow_udf(_example_moments, "array<double>")(*CHANNELS)


def _example_moments(*channels: pa.Array) -> pa.Array:
    rows = []
    for batch_slice in batch_slices(len(channels[0])):
        signals = to_signals([channel[batch_slice] for channel in channels]).T
        means = signals.mean(axis=2)
        centred = signals - means[..., None]
        covariances = centred @ centred.transpose(0, 2, 1) / signals.shape[2]
        rows.extend(np.hstack([means, covariances.reshape(len(means), -1)]))
    return arrow_lists.from_rows(rows)
