"""Alignment checks between the two sensor feeds: sample counts, position mismatches, clock skew and missing samples.

This module never reads channel values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.integers import bitset_mask, bitset_word_index
from sensorframe.functions.labels import activity_to_label
from sensorframe.operators import ranges
from sensorframe.operators.strips import pack_strips
from sensorframe.schemas import (
    CLASSES,
    RAW_RECORDING_KEY,
    RECORDING_KEY,
    SENSOR_CHANNELS,
)

# Names of the grouping sets in a cube over subject and label, indexed by grouping id.
AGGREGATION_LEVELS = ["subject_label", "subject", "label", "total"]


def build_position_bitmaps(
    acc: DataFrame, ppg: DataFrame, keys: Sequence[str] = RAW_RECORDING_KEY
) -> DataFrame:
    """Build bitmaps of each feed's positions, ``acc_bits`` and ``ppg_bits``, per recording and 64-bit ``word``."""
    word_idx = bitset_word_index(F.col("sample_idx"))
    bit_mask = bitset_mask(F.col("sample_idx"))
    zero = F.lit(0)
    acc_masks = acc.select(
        *keys, word_idx, bit_mask.alias("acc_bit"), zero.alias("ppg_bit")
    )
    ppg_masks = ppg.select(
        *keys, word_idx, zero.alias("acc_bit"), bit_mask.alias("ppg_bit")
    )
    return (
        acc_masks.union(ppg_masks)
        .groupBy(*keys, "word")
        .agg(
            F.bit_or("acc_bit").alias("acc_bits"), F.bit_or("ppg_bit").alias("ppg_bits")
        )
    )


def align_recordings(
    acc: DataFrame, ppg: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Return position counts (``n_acc``, ``n_ppg``, ``n_shared``) and alignment status per recording in either feed."""
    counts = _position_counts(F.col("acc_bits"), F.col("ppg_bits"))
    return with_alignment_status(
        build_position_bitmaps(acc, ppg).groupBy(*RAW_RECORDING_KEY).agg(*counts),
        classes,
    )


def with_alignment_status(
    counts: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Add each recording's ``label`` and ``status``, and flag it as ``kept`` if it is labeled and its feeds match."""
    with_status = counts.withColumns(
        {
            "label": activity_to_label(F.col("activity"), classes),
            "status": _alignment_status(),
        }
    )
    return with_status.withColumn(
        "kept", F.col("label").isNotNull() & (F.col("status") == "matched")
    )


def find_dropped_recordings(recordings: DataFrame) -> DataFrame:
    """Return the recordings that the alignment check excludes from sensor fusion, each with its ``reason``."""
    reason = F.when(F.col("label").isNull(), "other_activity").otherwise(
        F.col("status")
    )
    return recordings.where("NOT kept").select(
        *RAW_RECORDING_KEY, "n_acc", "n_ppg", "n_shared", reason.alias("reason")
    )


def count_samples(recordings: DataFrame) -> DataFrame:
    """Count the ``kept`` recordings and their samples per subject and label, per subject, per label and overall."""
    # A cube over empty input has no grand total, so add a null-key row and filter it out of the other grains.
    placeholder = recordings.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("n_shared")
    )
    return (
        recordings.where("kept")
        .select(*RECORDING_KEY, "n_shared")
        .unionByName(placeholder, allowMissingColumns=True)
        .cube("subject_id", "label")
        .agg(
            F.get(F.lit(AGGREGATION_LEVELS), F.grouping_id().cast("int")).alias(
                "grain"
            ),
            F.count("record_id").alias("n_recordings"),
            F.sum("n_shared").alias("n_samples"),
            F.max("n_shared").alias("longest"),
        )
        .where("n_recordings > 0 OR grain = 'total'")
        .select("grain", "subject_id", "label", "n_recordings", "n_samples", "longest")
    )


def audit_alignment(acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Report each recording's alignment status and the maximum clock skew between the feeds at a shared position."""
    timestamp_feeds = [
        feed.select(
            *RAW_RECORDING_KEY,
            "sample_idx",
            F.col("sampled_at").alias(f"{sensor}_clock"),
        )
        for sensor, feed in zip(SENSOR_CHANNELS, (acc, ppg))
    ]
    clock_gaps = F.zip_with(
        "acc_clock", "ppg_clock", lambda acc_time, ppg_time: F.abs(acc_time - ppg_time)
    )
    max_gap_seconds = F.max("gap").cast("interval second").cast("decimal(19, 6)")
    recordings = (
        pack_strips(timestamp_feeds, RAW_RECORDING_KEY)
        .withColumn("gap", F.array_max(clock_gaps))
        .groupBy(*RAW_RECORDING_KEY)
        .agg(
            *_position_counts(F.get("held", 0), F.get("held", 1)),
            (max_gap_seconds * 1_000_000).cast("bigint").alias("max_clock_gap_us"),
        )
    )
    count_columns = ("n_acc", "n_ppg", "n_shared")
    return recordings.select(
        *RAW_RECORDING_KEY,
        *count_columns,
        _alignment_status().alias("status"),
        "max_clock_gap_us",
    )


def find_missing_ranges(acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Return the missing position ranges per recording and ``sensor``, up to the last position in either feed."""
    sensors = list(SENSOR_CHANNELS)
    bitmap_columns = [F.col(f"{sensor}_bits").alias(sensor) for sensor in sensors]
    bitmaps = build_position_bitmaps(acc, ppg).unpivot(
        [*RAW_RECORDING_KEY, "word"], bitmap_columns, "sensor", "bits"
    )
    present_ranges = ranges.bitmaps_to_ranges(bitmaps)
    last_positions = present_ranges.groupBy(*RAW_RECORDING_KEY).agg(
        F.max("last_idx").alias("last_idx")
    )
    last_positions = last_positions.withColumn("sensor", F.explode(F.lit(sensors)))
    return ranges.find_gaps(
        present_ranges, last_positions, [*RAW_RECORDING_KEY, "sensor"]
    ).withColumn("n_lost", ranges.range_length())


def _position_counts(acc_bits: Column, ppg_bits: Column) -> list[Column]:
    bitmaps = {
        "n_acc": acc_bits,
        "n_ppg": ppg_bits,
        "n_shared": acc_bits.bitwiseAND(ppg_bits),
    }
    return [F.sum(F.bit_count(bits)).alias(name) for name, bits in bitmaps.items()]


def _alignment_status() -> Column:
    n_acc, n_ppg = F.col("n_acc"), F.col("n_ppg")
    return (
        F.when(n_ppg == 0, "acc_only")
        .when(n_acc == 0, "ppg_only")
        .when(n_acc != n_ppg, "unequal_length")
        .when(F.col("n_shared") < n_acc, "other_positions")
        .otherwise("matched")
    )
