"""Left-to-right repair of pulse dropouts and accelerometer spikes.

An invalid value is replaced by the mean of its repaired left neighbour and its unrepaired right neighbour.
Spark's array functions can only express this recurrence in quadratic time, so it runs in NumPy.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.functions import arrow_lists

# In accelerometer counts.
SPIKE_THRESHOLD = 5000.0

# Flags values that are anomalous relative to the given neighbours. Only values flagged on both sides are repaired.
RepairRule = Callable[[np.ndarray, np.ndarray], np.ndarray]


def dropout_rule(values: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    """Flag zeros regardless of their neighbours. The pulse sensor reports 0 when it loses contact."""
    return values == 0


def spike_rule(threshold: float = SPIKE_THRESHOLD) -> RepairRule:
    """Build a rule that flags values differing from their neighbours by more than ``threshold``.

    A value with a missing neighbour is never treated as a spike.
    """
    return lambda values, neighbours: np.abs(values - neighbours) > threshold


def find_repair_candidates(
    values: np.ndarray, eligible_mask: np.ndarray, rule: RepairRule
) -> np.ndarray:
    """Return a mask of eligible values flagged against their right neighbour. Only these can be repaired."""
    return eligible_mask & rule(values, np.roll(values, -1))


def repair_in_place(
    values: np.ndarray, candidate_mask: np.ndarray, rule: RepairRule
) -> np.ndarray:
    """Repair ``values`` in place and return a mask of the repaired positions.

    Runs of consecutive candidates are independent, so each vectorized pass processes one value from every run.
    """
    repaired_mask = np.zeros(len(values), bool)
    active_indices = np.flatnonzero(candidate_mask & ~np.roll(candidate_mask, 1))
    while active_indices.size:
        invalid_indices = active_indices[
            rule(values[active_indices], values[active_indices - 1])
        ]
        values[invalid_indices] = (
            values[invalid_indices - 1] + values[invalid_indices + 1]
        ) / 2
        repaired_mask[invalid_indices] = True
        active_indices = active_indices[candidate_mask[active_indices + 1]] + 1
    return repaired_mask


def repair_windows(
    windows: pa.ListArray, rule: RepairRule, wrap: bool
) -> pa.StructArray:
    """Repair each window independently and return a struct of its ``repaired`` values and ``n_repairs``.

    The last value never changes. The first is repaired only with ``wrap``, which uses the last as its left neighbour.
    """
    values, offsets = arrow_lists.flatten(windows)
    non_empty_mask = np.diff(offsets) > 0
    first_indices = offsets[:-1][non_empty_mask]
    last_indices = offsets[1:][non_empty_mask] - 1
    eligible_mask = np.ones(len(values), bool)
    eligible_mask[last_indices] = False
    candidate_mask = find_repair_candidates(values, eligible_mask, rule)

    wrap_mask = (
        candidate_mask[first_indices]
        & rule(values[first_indices], values[last_indices])
        & wrap
    )
    values[first_indices[wrap_mask]] = (
        values[last_indices[wrap_mask]] + values[first_indices[wrap_mask] + 1]
    ) / 2
    candidate_mask[first_indices] = False
    repaired_mask = repair_in_place(values, candidate_mask, rule)
    repaired_mask[first_indices[wrap_mask]] = True

    repair_counts = pa.array(
        np.diff(np.searchsorted(np.flatnonzero(repaired_mask), offsets)), pa.int32()
    )
    columns = [arrow_lists.unflatten(values, offsets), repair_counts]
    return pa.StructArray.from_arrays(
        columns, ["repaired", "n_repairs"], mask=windows.is_null()
    )


def make_repair_udf(rule: RepairRule, *, wrap: bool) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``repair_windows``."""

    @F.arrow_udf("repaired array<double>, n_repairs int")
    def repair(windows: pa.Array) -> pa.Array:
        return repair_windows(windows, rule, wrap)

    return repair
