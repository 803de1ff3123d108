"""Assign examples to mini-batches, reshuffled every epoch and reproducible from a seed.

In each epoch an example gets a sort key (``ticket``), a hash of the seed, the epoch and the example's key. Batches are
contiguous ranges of sort keys, so a plan only needs the batch boundaries, and any task can apply it to its own rows.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.operators.examples import example_key
from sensorframe.operators.skew import SALTS_PER_TASK
from sensorframe.session import task_count

BATCHES_PER_EPOCH = 5


@dataclass(frozen=True)
class EpochPlan:
    """Batch assignment for one epoch: the sort key (``ticket``) and the lower bound of each batch after the first."""

    ticket: Column
    starts: Sequence[int]

    @property
    def batch_no(self) -> Column:
        """The zero-based batch index of an example."""
        return F.size(
            F.filter(
                F.lit(list(self.starts)).cast("array<bigint>"),
                lambda start: start <= self.ticket,
            )
        )


def plan_epochs(
    examples: DataFrame, seed: int, n_epochs: int, n_batches: int = BATCHES_PER_EPOCH
) -> list[EpochPlan]:
    """Return one plan per epoch. Each batch has ``ceil(n / n_batches)`` examples, except possibly the last.

    A histogram of the sort keys locates the bucket containing each batch boundary, so only those buckets are sorted.
    """
    if n_batches < 1 or n_epochs < 1:
        raise SettingsError(
            "there must be at least one epoch, and at least one batch in it"
        )

    def build_sort_key(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed).cast("bigint"), epoch, *example_key(examples))

    shift = 64 - (SALTS_PER_TASK * task_count(examples.sparkSession)).bit_length()
    sort_keys_df = (
        examples.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(n_epochs))))
        .select("epoch", build_sort_key(F.col("epoch")).alias("ticket"))
        .withColumn("bucket", F.shiftright("ticket", shift))
    )
    boundary_ids = []
    for epoch, histogram in groupby(
        sorted(sort_keys_df.groupBy("epoch", "bucket").count().collect()),
        lambda row: row.epoch,
    ):
        _, buckets, counts = zip(*histogram)
        *bucket_offsets, n_examples = accumulate(counts, initial=0)
        batch_size = math.ceil(n_examples / n_batches)
        for start in range(batch_size, n_examples, batch_size):
            bucket_idx = bisect_right(bucket_offsets, start) - 1
            boundary_ids.append(
                f"{epoch} {buckets[bucket_idx]} {start - bucket_offsets[bucket_idx] + 1}"
            )

    rank_in_bucket = F.row_number().over(
        Window.partitionBy("epoch", "bucket").orderBy("ticket")
    )
    boundaries = (
        sort_keys_df.where(
            F.concat_ws(" ", "epoch", "bucket").isin(
                {name.rpartition(" ")[0] for name in boundary_ids}
            )
        )
        .withColumn("name", F.concat_ws(" ", "epoch", "bucket", rank_in_bucket))
        .where(F.col("name").isin(boundary_ids))
        .collect()
    )
    epochs = range(1, n_epochs + 1)
    return [
        EpochPlan(
            build_sort_key(F.lit(epoch)),
            sorted(row.ticket for row in boundaries if row.epoch == epoch),
        )
        for epoch in epochs
    ]


def assign_batches(
    examples: DataFrame,
    seeds: Sequence[int],
    n_epochs: int,
    n_batches: int = BATCHES_PER_EPOCH,
) -> DataFrame:
    """Return one row per example, ``seed`` and ``epoch``, with the ``batch_no`` assigned during training."""
    assignments = [
        F.struct(
            F.lit(seed).alias("seed"),
            F.lit(epoch).alias("epoch"),
            plan.batch_no.alias("batch_no"),
        )
        for seed in seeds
        for epoch, plan in enumerate(
            plan_epochs(examples, seed, n_epochs, n_batches), start=1
        )
    ]
    return examples.select("*", F.inline(F.array(*assignments)))
