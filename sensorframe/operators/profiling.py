"""Profiling of the raw sensor feeds: dropouts, value distributions, jumps and daily coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.integers import bitset_mask, bitset_word_index
from sensorframe.functions.labels import label_to_activity
from sensorframe.functions.repairs import SPIKE_THRESHOLD
from sensorframe.functions.signals import finite
from sensorframe.operators import ranges
from sensorframe.operators.blocks import BlockLayout, pack_blocks
from sensorframe.operators.fusion import select_labelled_channels, label_feeds
from sensorframe.operators.ordering import with_preceding_sum
from sensorframe.operators.strips import pack_strips
from sensorframe.schemas import (
    ACC_CHANNELS,
    CHANNELS,
    CLASSES,
    PPG_CHANNELS,
    RAW_RECORDING_KEY,
    RECORDING_KEY,
)
from sensorframe.storage import checkpoint

VALUE_PERCENTILES = (1, 25, 50, 75, 99)
JUMP_QUANTILES_BPS = (9900, 9990, 9999)

# With 2 ** 14 registers, distinct count estimates have a standard error of about 0.8 percent.
HLL_BITS = 14


def find_dropout_ranges(acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Find maximal ranges of two or more consecutive missing values or PPG zeros, per recording and channel."""
    sample_key = [*RAW_RECORDING_KEY, "sample_idx"]
    range_key = [*RAW_RECORDING_KEY, "channel", "kind"]
    is_missing = finite(F.col("value")).isNull()
    is_zero = F.col("value") == 0
    acc_dropouts = acc.unpivot(
        sample_key, list(ACC_CHANNELS), "channel", "value"
    ).where(is_missing)
    ppg_dropouts = ppg.unpivot(
        sample_key, list(PPG_CHANNELS), "channel", "value"
    ).where(is_missing | is_zero)
    bitmaps = (
        acc_dropouts.union(ppg_dropouts)
        .withColumn("kind", F.when(is_zero, "zero").otherwise("missing"))
        .groupBy(*range_key, bitset_word_index(F.col("sample_idx")))
        .agg(F.bit_or(bitset_mask(F.col("sample_idx"))).alias("bits"))
    )
    return (
        ranges.merge_ranges(ranges.bitmaps_to_ranges(bitmaps), range_key)
        .where("last_idx > first_idx")
        .select(*RAW_RECORDING_KEY, "channel", "first_idx", "last_idx", "kind")
        .withColumn("n_samples", ranges.range_length())
    )


def compute_channel_quantiles(
    acc: DataFrame, ppg: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute percentiles of each channel's finite values per activity. Duplicate rows are counted once."""
    values = (
        pack_strips(label_feeds(acc, ppg, classes), RECORDING_KEY)
        .unpivot("label", list(CHANNELS), "channel", "values")
        .select("label", "channel", F.explode("values").alias("value"))
    )
    return _compute_quantiles(values, VALUE_PERCENTILES, 100).select(
        label_to_activity(F.col("label"), classes).alias("activity"),
        "channel",
        F.col("point").alias("pct"),
        F.col("total").alias("n_values"),
        F.col("value").alias("estimate"),
    )


def compute_jump_quantiles(
    acc: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Compute upper-tail jump quantiles per activity and axis, and count the jumps above the spike threshold.

    A sample's jump is the smaller of its absolute differences from its two raw neighbours.
    """
    layout = BlockLayout(before=1, after=1)
    blocks = pack_blocks(
        [select_labelled_channels(acc, "acc", classes)], RECORDING_KEY, layout
    )
    # Zip each array with copies shifted by one and two to align every sample with its neighbours.
    shifted = {
        f"{name}_{side}": F.slice(name, start, F.size(name))
        for name in ("positions", *ACC_CHANNELS)
        for start, side in enumerate(("left", "own", "right"), start=1)
    }

    def compute_jump(name: str) -> Column:
        left_diff, right_diff = (
            F.abs(F.col(f"{name}_own") - F.col(f"{name}_{side}"))
            for side in ("left", "right")
        )
        return F.when(
            (left_diff + right_diff).isNotNull(), F.least(left_diff, right_diff)
        ).alias(name)

    jumps = (
        blocks.select(
            "label", F.inline(F.arrays_zip(*shifted.values())).alias(*shifted)
        )
        .where(F.col("positions_own").between(0, layout.length - 1))
        .where("positions_right - positions_left = 2")
        .unpivot(
            "label", [compute_jump(name) for name in ACC_CHANNELS], "channel", "value"
        )
    )
    n_spikes = F.sum(
        F.when(F.col("value") > SPIKE_THRESHOLD, F.col("count")).otherwise(0)
    ).alias("n_spikes")
    return _compute_quantiles(jumps, JUMP_QUANTILES_BPS, 10_000, n_spikes).select(
        label_to_activity(F.col("label"), classes).alias("activity"),
        "channel",
        F.col("point").alias("q"),
        F.col("total").alias("n_jumps"),
        F.col("n_spikes").alias(f"n_over_{SPIKE_THRESHOLD:.0f}"),
        F.col("value").alias("estimate"),
    )


def estimate_daily_coverage(feed: DataFrame) -> DataFrame:
    """Estimate distinct subject, recording and sample counts per received date in a single scan.

    Uses HyperLogLog sketches. The daily sketches are merged to get the cumulative subject count.
    """
    sketch_keys = {
        "subjects": F.col("subject_id"),
        "recordings": F.xxhash64(*RAW_RECORDING_KEY),
        "samples": F.xxhash64(*RAW_RECORDING_KEY, "sample_idx"),
    }
    daily_sketches = feed.groupBy(F.to_date("received_at").alias("received_on")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(key, HLL_BITS).alias(name)
            for name, key in sketch_keys.items()
        ),
    )
    # An unpartitioned window is safe here because there is only one row per calendar day.
    subjects_to_date = F.hll_union_agg("subjects").over(Window.orderBy("received_on"))
    return daily_sketches.select(
        "received_on",
        "n_rows",
        *(F.hll_sketch_estimate(name).alias(f"n_{name}") for name in sketch_keys),
        F.hll_sketch_estimate(subjects_to_date).alias("n_subjects_to_date"),
    )


def _compute_quantiles(
    values: DataFrame, points: Sequence[int], scale: int, *extra_aggregates: Column
) -> DataFrame:
    """Compute exact quantiles of ``value`` per ``label`` and ``channel``.

    For each ``point``, returns the smallest value whose cumulative count reaches ``point / scale`` of ``total``.

    Sensor readings are integers, so a histogram is tiny, exact and cheaper than a sketch. The cumulative sum is
    distributed, so higher-cardinality values only cost a sort. A sketch accurate enough for the extreme tail would
    take megabytes per task, and a single task would have to merge all sketches of a group.
    """
    group_keys = ["label", "channel"]
    count = F.col("count")
    histogram = checkpoint(
        values.groupBy(*group_keys, "value").count().where("value IS NOT NULL")
    )
    totals = histogram.groupBy(*group_keys).agg(
        F.sum(count).alias("total"), *extra_aggregates
    )
    scaled_rank = F.col("point") * F.col("total")
    n_smaller = F.col("n_smaller")
    # Safe to broadcast: one row per class, channel and point, regardless of feed size.
    targets = F.broadcast(totals.withColumn("point", F.explode(F.lit(list(points)))))
    return (
        with_preceding_sum(histogram, "n_smaller", count, ["value"], group_keys)
        .join(targets, group_keys)
        .where(
            (n_smaller * scale < scaled_rank)
            & (scaled_rank <= (n_smaller + count) * scale)
        )
    )
