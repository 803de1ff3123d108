"""Blocks: bounded-size chunks for processing recordings of any length.

A block row contains the recording key, the ``block`` number, one array per channel, and the ascending ``positions``
of the array elements relative to the block's start. Gaps appear as skipped positions. Each block also includes
a margin of samples from adjacent blocks, so windowing and rules on neighbouring samples need no further shuffle,
and no task has to hold an entire recording.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.integers import div, explode_below
from sensorframe.functions.signals import finite
from sensorframe.operators.bundles import bundle, can_bundle, collect_samples
from sensorframe.settings import Windowing

BLOCK_SAMPLES = 4800


@dataclass(frozen=True)
class BlockLayout:
    """Block ``b`` covers ``length`` positions from ``b * length``, plus margins of ``before`` and ``after`` samples."""

    length: int = BLOCK_SAMPLES
    before: int = 0
    after: int = 0

    @classmethod
    def for_windows(cls, windowing: Windowing) -> BlockLayout:
        """Return a layout in which every window is fully contained in the block where it starts."""
        return cls(
            length=windows_per_block(windowing) * windowing.stride,
            after=max(windowing.overlap, 0),
        )


def windows_per_block(windowing: Windowing) -> int:
    """Return how many windows start in a block: enough to fill it and keep the margin within the block length."""
    return max(
        1,
        BLOCK_SAMPLES // windowing.stride,
        math.ceil(windowing.overlap / windowing.stride),
    )


def assign_blocks(samples: DataFrame, layout: BlockLayout) -> DataFrame:
    """Add each sample's ``block`` and ``position``. Samples in another block's margin are duplicated for that block."""
    sample_idx = F.col("sample_idx")
    block = div(sample_idx + layout.before, layout.length)
    if layout.before or layout.after:
        first_block = div(
            F.greatest(sample_idx - layout.after, F.lit(0)), layout.length
        )
        block = F.explode(F.sequence(first_block, block))
    position = (sample_idx - F.col("block") * layout.length).cast("int")
    return samples.withColumn("block", block).withColumn("position", position)


def pack_blocks(
    feeds: Sequence[DataFrame],
    keys: Sequence[str],
    layout: BlockLayout,
    *,
    bundled: bool = False,
) -> DataFrame:
    """Aggregate feeds of ``keys``, ``sample_idx`` and channel columns into blocks. NaN and infinite values become null.

    This is the only shuffle of the channel values. Samples are deduplicated map-side into a set per block, so duplicate
    deliveries cannot inflate a block. ``positions`` come from the first feed, so with multiple feeds pass only the
    recordings whose positions match.

    ``bundled`` produces the same blocks, but sorts and shuffles each run of samples as one row. This requires a pass
    through Python, which is cheap only if the plan runs with ``session.SAMPLE_BATCH_SETTINGS``.
    """
    feed_dfs = []
    agg_exprs = []
    array_columns = [F.col("feed_0.position").alias("positions")]
    for feed_idx, feed in enumerate(feeds):
        feed_column, channel_dtypes = (
            f"feed_{feed_idx}",
            feed.drop(*keys, "sample_idx").dtypes,
        )
        value_columns = (
            finite(F.col(name)).alias(name) if dtype == "double" else name
            for name, dtype in channel_dtypes
        )
        channels = [name for name, _ in channel_dtypes]
        block_samples = assign_blocks(feed, layout).select(
            *keys, "block", "position", *value_columns
        )
        if bundled and can_bundle(block_samples):
            feed_dfs.append(
                bundle(
                    block_samples,
                    [*keys, "block"],
                    feed_column,
                    f"{feed_column}_bundle",
                )
            )
            agg_exprs.append(
                collect_samples(feed_column, f"{feed_column}_bundle", channels).alias(
                    feed_column
                )
            )
        else:
            feed_dfs.append(
                block_samples.select(
                    *keys, "block", F.struct("position", *channels).alias(feed_column)
                )
            )
            agg_exprs.append(
                F.sort_array(F.collect_set(feed_column)).alias(feed_column)
            )
        array_columns += [f"{feed_column}.{name}" for name in channels]
    samples = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), feed_dfs)
    return (
        samples.groupBy(*keys, "block")
        .agg(*agg_exprs)
        .select(*keys, "block", *array_columns)
    )


def unpack_blocks(
    blocks: DataFrame, keys: Sequence[str], layout: BlockLayout
) -> DataFrame:
    """Explode blocks into one row per sample with its ``sample_idx``, excluding the margins."""
    channels = _channel_columns(blocks, keys)
    position = F.col("position")
    return (
        blocks.select(
            *keys,
            "block",
            F.inline(F.arrays_zip("positions", *channels)).alias("position", *channels),
        )
        .where(position.between(0, layout.length - 1))
        .select(
            *keys,
            (F.col("block") * layout.length + position).alias("sample_idx"),
            *channels,
        )
    )


def segment(
    samples: DataFrame,
    keys: Sequence[str],
    channels: Sequence[str],
    windowing: Windowing = Windowing(),
) -> DataFrame:
    """Segment a row-per-sample table with arbitrary keys and channels into windows that contain no gaps.

    Returns the keys, ``window_idx`` and an array per channel.
    """
    feed = samples.select(*keys, "sample_idx", *channels)
    return extract_windows(
        pack_blocks([feed], keys, BlockLayout.for_windows(windowing)), keys, windowing
    )


def extract_windows(
    blocks: DataFrame, keys: Sequence[str], windowing: Windowing
) -> DataFrame:
    """Return one row per complete window from blocks laid out by ``BlockLayout.for_windows``."""
    channels = _channel_columns(blocks, keys)
    n_slots = windows_per_block(windowing)
    slots = blocks.withColumn("slot", explode_below(n_slots))
    indexed_blocks = slots.withColumn(
        "window_idx", F.col("block") * n_slots + F.col("slot")
    )
    return _slice_windows(indexed_blocks, [*keys, "window_idx"], channels, windowing)


def extract_selected_windows(
    blocks: DataFrame,
    selected_windows: DataFrame,
    keys: Sequence[str],
    windowing: Windowing,
) -> DataFrame:
    """Add the channels to each row of ``selected_windows``, which identifies a window by ``keys`` and ``window_idx``.

    The join key matches the key the blocks were just grouped by, so the blocks are not shuffled again.
    """
    windows_with_block = selected_windows.withColumn(
        "block", div(F.col("window_idx"), windows_per_block(windowing))
    )
    indexed_blocks = blocks.join(
        windows_with_block.hint("shuffle_hash"), [*keys, "block"]
    )
    return _slice_windows(
        indexed_blocks,
        selected_windows.columns,
        _channel_columns(blocks, keys),
        windowing,
    )


def _slice_windows(
    blocks: DataFrame,
    passthrough_columns: Sequence[str],
    channels: Sequence[str],
    windowing: Windowing,
) -> DataFrame:
    """Slice the window at ``window_idx`` from each block, keeping ``passthrough_columns``. Drop incomplete windows."""
    slot = F.col("window_idx") % windows_per_block(windowing)
    first_position = (slot * windowing.stride).cast("int")
    # Unless the block has a gap or a leading margin, a position equals its array index and no search is needed.
    position_matches_index = F.get("positions", first_position) == first_position
    start_expr = F.when(position_matches_index, first_position + 1).otherwise(
        F.array_position("positions", first_position)
    )
    start = F.col("_start")
    is_complete = F.get("positions", start + (windowing.size - 2)) == first_position + (
        windowing.size - 1
    )
    return (
        blocks.withColumn("_start", start_expr.cast("int"))
        .where(F.when(start > 0, is_complete))
        .select(
            *passthrough_columns,
            *(F.slice(name, start, windowing.size).alias(name) for name in channels),
        )
    )


def _channel_columns(blocks: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in blocks.columns if name not in (*keys, "block", "positions")
    ]
