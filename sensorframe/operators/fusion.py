"""Fusion of the accelerometer and PPG feeds by sample position.

A recording is kept only if its activity is a known class and both feeds contain the same positions for it. Any
other recording is dropped entirely, because an inner join would silently truncate it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.integers import WORD_BITS, div
from sensorframe.functions.labels import activity_to_label
from sensorframe.operators.alignment import (
    align_recordings,
    find_dropped_recordings,
    build_position_bitmaps,
)
from sensorframe.operators.blocks import BlockLayout, extract_windows, pack_blocks
from sensorframe.operators.skew import lookup_join, with_group_totals
from sensorframe.operators.strips import pack_strips, unpack_strips
from sensorframe.schemas import BLOCK_KEY, CLASSES, RECORDING_KEY, SENSOR_CHANNELS
from sensorframe.settings import Windowing


def filter_and_label(df: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Keep the rows whose ``activity`` exactly matches one of ``classes``, and add its ``label``."""
    activity = F.col("activity")
    # No label is null after the filter. Making it non-nullable stops each join from repeating the name comparisons.
    label = F.zeroifnull(activity_to_label(activity, classes))
    return df.where(activity.isin(*classes)).withColumn("label", label)


def select_labelled_channels(
    feed: DataFrame, sensor: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Apply ``filter_and_label`` to one sensor's feed and select only its key and channel columns."""
    return filter_and_label(feed, classes).select(
        *RECORDING_KEY, "sample_idx", *SENSOR_CHANNELS[sensor]
    )


def label_feeds(
    acc: DataFrame, ppg: DataFrame, classes: Sequence[str] = CLASSES
) -> list[DataFrame]:
    """Apply ``select_labelled_channels`` to both feeds."""
    return [
        select_labelled_channels(acc, "acc", classes),
        select_labelled_channels(ppg, "ppg", classes),
    ]


def fuse_blocks(
    acc: DataFrame,
    ppg: DataFrame,
    layout: BlockLayout,
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return the aligned recordings as blocks with all four channels."""
    feeds = label_feeds(acc, ppg, classes)
    blocks = pack_blocks(feeds, RECORDING_KEY, layout)
    aligned_keys = _get_aligned_block_keys(
        build_position_bitmaps(*feeds, RECORDING_KEY), layout
    )
    # The blocks are already partitioned by the join key, so they are not shuffled again.
    return blocks.join(aligned_keys.hint("shuffle_hash"), list(BLOCK_KEY), "left_semi")


def fuse_samples(
    acc: DataFrame,
    ppg: DataFrame,
    classes: Sequence[str] = CLASSES,
    dropped: DataFrame | None = None,
) -> DataFrame:
    """Return one labelled row per position of each aligned recording. NaN and infinite values become null.

    Pass a precomputed ``find_dropped_recordings`` result as ``dropped`` to save a scan.
    """
    if dropped is None:
        dropped = find_dropped_recordings(align_recordings(acc, ppg, classes))
    strips = pack_strips(label_feeds(acc, ppg, classes), RECORDING_KEY)
    dropped_keys = filter_and_label(dropped, classes).select(*RECORDING_KEY)
    aligned_strips = lookup_join(
        strips, dropped_keys, RECORDING_KEY, "left_anti", spread_by=["sample_idx"]
    )
    return unpack_strips(aligned_strips, RECORDING_KEY)


def fuse_windows(
    acc: DataFrame,
    ppg: DataFrame,
    windowing: Windowing = Windowing(),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return one row per complete window of each aligned recording, without applying repairs."""
    return extract_windows(
        fuse_blocks(acc, ppg, BlockLayout.for_windows(windowing), classes),
        RECORDING_KEY,
        windowing,
    )


def _get_aligned_block_keys(bitmaps: DataFrame, layout: BlockLayout) -> DataFrame:
    """Return the block keys of the recordings for which both feeds contain the same positions."""
    first_idx = F.col("word") * WORD_BITS
    overlapping_blocks = F.sequence(
        div(first_idx, layout.length), div(first_idx + (WORD_BITS - 1), layout.length)
    )
    blocks = (
        bitmaps.withColumn("block", F.explode(overlapping_blocks))
        .groupBy(*BLOCK_KEY)
        .agg(F.every(F.col("acc_bits") == F.col("ppg_bits")).alias("shared"))
    )
    flagged_blocks = with_group_totals(
        blocks, RECORDING_KEY, F.every("shared").alias("kept"), spread_by=["block"]
    )
    # Reading the same columns on both sides of that join lets Spark compute the bitmaps once.
    return flagged_blocks.where("shared AND kept").select(*BLOCK_KEY)
