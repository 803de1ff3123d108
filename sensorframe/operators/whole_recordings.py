"""Clean recordings of any length by processing fixed-size blocks in parallel.

A *channel block* is one channel of one block. Each repair depends on the previous repaired value, so a channel
block needs the final value of the preceding block's last sample. This boundary value is the *exit value* of the
preceding block and the *entry value* of the current one.

A single valid sample anywhere in a channel block determines its exit value. A block with no valid samples, such
as one inside a long dropout or sustained ringing, is *dependent*: its exit value depends on its entry value. The
set of possible exit values is still small, so each dependent block is represented as an entry-to-exit lookup
table, and chains of dependent blocks are resolved by composing these tables with pointer jumping.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions import arrow_lists
from sensorframe.functions.repairs import (
    SPIKE_THRESHOLD,
    dropout_rule,
    find_repair_candidates,
    spike_rule,
    repair_in_place,
)
from sensorframe.operators.blocks import BlockLayout, unpack_blocks
from sensorframe.operators.fusion import fuse_blocks
from sensorframe.operators.skew import lookup_join
from sensorframe.schemas import (
    BLOCK_KEY,
    CHANNELS,
    CLASSES,
    PPG_CHANNELS,
    RECORDING_KEY,
)
from sensorframe.session import task_count
from sensorframe.storage import checkpoint, with_shuffle_reuse

# Pad by two samples: the rules read interpolated neighbours, and interpolating a neighbour needs one more sample.
LAYOUT = BlockLayout(before=2, after=2)

# Each repair halves the contribution of earlier values. After this many repairs, it underflows for any double.
MAX_LOOKBACK_SAMPLES = 2200

_CHAIN_KEY = (*RECORDING_KEY, "channel")
_CHANNEL_BLOCK_KEY = (*_CHAIN_KEY, "block")
_CHANNEL_BLOCK_COLUMNS = ("channel", "positions", "samples")


def clean_recordings(
    acc: DataFrame, ppg: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Fuse the feeds and repair gaps, spikes and dropouts once over each contiguous range of positions.

    The first and last sample of a range are never modified. Returns one row per fused sample.
    """
    blocks = with_shuffle_reuse(fuse_blocks(acc, ppg, LAYOUT, classes))
    channel_blocks = blocks.unpivot(
        [*BLOCK_KEY, "positions"], list(CHANNELS), "channel", "samples"
    )
    # NaN means the exit value is missing after repair; null means the channel block needs no entry value.
    exit_value = F.nvl(F.get("exits", 0), F.lit(math.nan))
    entry_values = (
        _compute_boundary_values(channel_blocks)
        .withColumn("block", F.col("block") + 1)
        .groupBy(*BLOCK_KEY)
        .agg(
            *(
                F.max(F.when(F.col("channel") == name, exit_value)).alias(
                    f"{name}_entry"
                )
                for name in CHANNELS
            )
        )
    )
    repair_udf = _make_channel_block_udf(ChannelBlock.repaired)
    repaired = lookup_join(blocks, entry_values, BLOCK_KEY, "left").withColumns(
        {
            name: repair_udf(
                F.lit(name),
                "positions",
                name,
                F.array_compact(F.array(f"{name}_entry")),
            )
            for name in CHANNELS
        }
    )
    return unpack_blocks(repaired.select(*blocks.columns), RECORDING_KEY, LAYOUT)


class ChannelBlock:
    """In-memory channel block with single-sample gaps interpolated. NaN marks a missing value."""

    def __init__(self, channel: str, positions: np.ndarray, values: np.ndarray) -> None:
        self.rule = dropout_rule if channel in PPG_CHANNELS else spike_rule()
        self.positions = positions
        has_neighbours = (np.roll(positions, 1) == positions - 1) & (
            np.roll(positions, -1) == positions + 1
        )
        neighbour_means = (np.roll(values, 1) + np.roll(values, -1)) / 2
        self.values = np.where(
            has_neighbours & np.isnan(values), neighbour_means, values
        )
        in_block = (positions >= 0) & (positions < LAYOUT.length)
        self.suspects = find_repair_candidates(
            self.values, has_neighbours & in_block, self.rule
        )

    def repaired(self, entry: Sequence[float] = ()) -> np.ndarray:
        """Return the repaired values.

        ``entry`` holds the previous block's exit value, or is empty if that sample needs no repair.
        """
        values = self.values.copy()
        if len(entry):
            values[self.positions == -1] = entry[0]
        repair_in_place(values, self.suspects, self.rule)
        return values

    def exits_for(self, entry_values: Sequence[float] = ()) -> np.ndarray:
        """Return the exit value for each entry value, or a single exit value if none are given.

        The result is empty if the last sample needs no repair.
        """
        exit_mask = self.suspects & (self.positions == LAYOUT.length - 1)
        cases = [[entry] for entry in entry_values] or [[]]
        return np.concatenate([self.repaired(case)[exit_mask] for case in cases])

    def possible_exits(self) -> np.ndarray:
        """Return the possible exit values over all entry values."""
        if self.suspects.sum() < LAYOUT.length:
            return self.exits_for()
        # The entry value is either missing, leaves one of the first MAX_LOOKBACK_SAMPLES samples unchanged,
        # or no longer contributes after that many repairs.
        states, running_average = np.array([np.nan]), 0.0
        for step, idx in enumerate(np.flatnonzero(self.suspects), start=1):
            value = self.values[idx]
            next_value = self.values[idx + 1]
            states = np.where(
                self.rule(value, states), (states + next_value) / 2, value
            )
            running_average = (running_average + next_value) / 2
            if step <= MAX_LOOKBACK_SAMPLES:
                states = np.union1d(
                    states,
                    (
                        [value, running_average]
                        if step == MAX_LOOKBACK_SAMPLES
                        else [value]
                    ),
                )
        return np.unique(states)


def _make_channel_block_udf(method: Callable[..., np.ndarray]) -> Callable[..., Column]:
    """Wrap a ``ChannelBlock`` method in an Arrow UDF taking channel, positions, values and the method's arguments."""

    @F.arrow_udf("array<double>")
    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(columns[0].to_pylist(), *map(arrow_lists.to_rows, columns[1:]))
        return arrow_lists.from_rows(
            [method(ChannelBlock(*row[:3]), *row[3:]) for row in rows]
        )

    return apply


def _compute_boundary_values(channel_blocks: DataFrame) -> DataFrame:
    """Return the channel blocks whose last sample may need repair, with its final value in ``exits[0]``."""
    possible_exits = _make_channel_block_udf(ChannelBlock.possible_exits)(
        *_CHANNEL_BLOCK_COLUMNS
    )
    candidates = checkpoint(
        channel_blocks.where(_last_sample_may_need_repair()).withColumn(
            "exits", possible_exits
        )
    )
    resolved_blocks = candidates.where(F.size("exits") == 1).select(
        *_CHANNEL_BLOCK_KEY, "exits"
    )
    dependent_blocks = candidates.where(F.size("exits") > 1)
    if dependent_blocks.isEmpty():
        return resolved_blocks

    block = F.col("block")
    possible_entries = candidates.select(
        *_CHAIN_KEY, (block + 1).alias("block"), F.col("exits").alias("entries")
    )
    # Dependent blocks are expensive to process, but compress so well that Spark would coalesce them into a few tasks.
    dependent_blocks = dependent_blocks.repartition(
        task_count(channel_blocks.sparkSession), *_CHANNEL_BLOCK_KEY
    )
    lookup_tables = dependent_blocks.join(
        possible_entries, list(_CHANNEL_BLOCK_KEY), "left"
    ).select(
        *_CHANNEL_BLOCK_KEY,
        (block - 1).alias("source"),
        "entries",
        _make_channel_block_udf(ChannelBlock.exits_for)(
            *_CHANNEL_BLOCK_COLUMNS, "entries"
        ).alias("exits"),
    )
    return resolved_blocks.union(
        _resolve_block_dependencies(lookup_tables).select(*_CHANNEL_BLOCK_KEY, "exits")
    )


def _last_sample_may_need_repair() -> Column:
    """Return a predicate for channel blocks whose last sample may need repair.

    Few blocks match, and only those need an extra Python UDF pass.
    """
    next_idx = F.array_position("positions", LAYOUT.length - 1).cast("int")
    last_value = F.get("samples", next_idx - 1)
    next_value = F.get("samples", next_idx)
    is_ppg = F.col("channel").isin(*PPG_CHANNELS)
    is_valid = F.when(is_ppg, last_value != 0).otherwise(
        F.abs(last_value - next_value) <= SPIKE_THRESHOLD
    )
    return (next_idx > 0) & ~is_valid.eqNullSafe(True)


def _resolve_block_dependencies(tables: DataFrame) -> DataFrame:
    """Resolve exit values by composing the blocks' lookup tables with pointer jumping.

    Each row maps exit value ``entries[i]`` of block ``source`` to its own exit value ``exits[i]``. Each iteration
    doubles the distance to the source, until every row has a single distinct exit value.
    """

    def lookup_exit(entry_value: Column) -> Column:
        # Match the nearest entry, since a computed exit value may differ from the listed one in its last bit.
        def to_candidate(entry: Column, exit_value: Column) -> Column:
            distance = F.when(entry.eqNullSafe(entry_value), 0.0).otherwise(
                F.nvl(F.abs(entry - entry_value), F.lit(math.inf))
            )
            return F.struct(distance.alias("distance"), exit_value.alias("outcome"))

        return F.array_min(F.zip_with("entries", "exits", to_candidate))["outcome"]

    is_unresolved = F.size(F.array_distinct("exits")) > 1
    tables = checkpoint(tables)
    while not tables.where(is_unresolved).isEmpty():
        source_lookup = F.struct("source", "entries", "exits").alias("earlier")
        sources = tables.select(
            *_CHAIN_KEY, F.col("block").alias("source"), source_lookup
        )
        composed = (
            tables.where(is_unresolved)
            .join(sources, [*_CHAIN_KEY, "source"])
            .withColumn("exits", F.transform("earlier.exits", lookup_exit))
            .select(*_CHANNEL_BLOCK_KEY, "earlier.source", "earlier.entries", "exits")
        )
        tables = checkpoint(
            tables.where(~is_unresolved)
            .unionByName(composed)
            .repartition(*_CHANNEL_BLOCK_KEY)
        )
    return tables
