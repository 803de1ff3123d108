"""Distributed summation of per-example arrays, such as gradients."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.integers import div

# Maximum number of partial sums merged by one task, or by the driver in the final step.
FAN_IN = 64

_PARTIAL_SUMS_SCHEMA = "slot int, total binary"


def sum_over_rows(
    rows: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterator[Sequence[np.ndarray | float]]],
    shapes: Sequence[tuple[int, ...]],
    n_partitions: int,
    rebatch_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> list[np.ndarray]:
    """Return the element-wise sum of the lists of arrays that ``map_fn`` yields for the batches of ``rows``.

    Each of the ``n_partitions`` tasks produces one partial sum. These are merged by tree aggregation in partition
    order, so the result is bitwise reproducible. ``rebatch_fn`` can resize a task's batches first.
    """
    sizes = [math.prod(shape) for shape in shapes]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(sizes))
        for batch in rebatch_fn(batches):
            for arrays in map_fn(batch):
                total += np.concatenate([np.ravel(array) for array in arrays])
        yield _partial_sum_batch(TaskContext.get().partitionId(), total)

    def sum_group(group: pa.Table) -> pa.Table:
        slots = group["slot"].to_pylist()
        totals = group["total"].to_pylist()
        return pa.table(
            _partial_sum_batch(
                slots[0] // FAN_IN, _merge_partial_sums(zip(slots, totals))
            )
        )

    partial_sums = rows.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
    while n_partitions > FAN_IN:
        partial_sums = partial_sums.groupBy(div(F.col("slot"), FAN_IN)).applyInArrow(
            sum_group, _PARTIAL_SUMS_SCHEMA
        )
        n_partitions = math.ceil(n_partitions / FAN_IN)
    total = np.zeros(sum(sizes)) + _merge_partial_sums(partial_sums.collect())
    return [
        values.reshape(shape)
        for values, shape in zip(np.split(total, np.cumsum(sizes)), shapes)
    ]


def _partial_sum_batch(slot: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slot": pa.array([slot], pa.int32()), "total": [total.tobytes()]}
    )


def _merge_partial_sums(partial_sums: Iterable[tuple[int, bytes]]) -> np.ndarray:
    return sum(np.frombuffer(total) for _, total in sorted(partial_sums))
