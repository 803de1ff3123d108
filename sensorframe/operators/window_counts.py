"""Count the windows in the sensor feeds without materializing them.

A *sample range* is a maximal run of consecutive positions in a recording. Its bounds determine which windows it
contains, so all counts are computed from the feeds' key columns alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.integers import div, explode_below
from sensorframe.operators import ranges
from sensorframe.operators.alignment import (
    with_alignment_status,
    build_position_bitmaps,
)
from sensorframe.operators.fusion import filter_and_label
from sensorframe.operators.skew import lookup_join, with_group_totals
from sensorframe.schemas import CLASSES, RAW_RECORDING_KEY, RECORDING_KEY
from sensorframe.settings import Windowing

_WINDOW_SETTING_COLUMNS = ("window_size", "overlap")


def find_contiguous_ranges(acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Return the contiguous ranges of positions present in either feed, with sample counts ``n_acc`` and ``n_ppg``."""
    bitmaps = build_position_bitmaps(acc, ppg).withColumn(
        "bits", F.col("acc_bits").bitwiseOR(F.col("ppg_bits"))
    )
    counts = {
        "n_acc": ranges.bit_count_in_range("acc_bits"),
        "n_ppg": ranges.bit_count_in_range("ppg_bits"),
    }
    return ranges.merge_ranges(
        ranges.bitmaps_to_ranges(bitmaps).withColumns(counts),
        RAW_RECORDING_KEY,
        summed=list(counts),
    )


def count_recording_windows(
    sample_ranges: DataFrame,
    windowing: Windowing = Windowing(),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return the rows of ``align_recordings`` with ``n_windows`` and ``n_unused`` (positions outside any window).

    Dropped recordings have zero windows.
    """
    n_windows = F.col("n_windows")
    is_kept = F.col("kept")
    n_used = F.when(
        n_windows > 0,
        (n_windows - 1) * min(windowing.size, windowing.stride) + windowing.size,
    )
    counts = (
        sample_ranges.withColumn(
            "n_windows", _count_windows(windowing.size, windowing.stride)
        )
        .groupBy(*RAW_RECORDING_KEY)
        .agg(
            F.sum("n_acc").alias("n_acc"),
            F.sum("n_ppg").alias("n_ppg"),
            F.sum(F.col("n_acc") + F.col("n_ppg") - ranges.range_length()).alias(
                "n_shared"
            ),
            F.sum(n_windows).alias("n_windows"),
            F.sum(n_used).alias("n_used"),
        )
    )
    window_metrics = {
        "n_windows": F.when(is_kept, n_windows).otherwise(0),
        "n_unused": F.col("n_shared") - F.zeroifnull(F.when(is_kept, F.col("n_used"))),
    }
    return (
        with_alignment_status(counts, classes)
        .withColumns(window_metrics)
        .drop("n_used")
    )


def compute_window_spans(
    sample_ranges: DataFrame,
    windowing: Windowing = Windowing(),
    classes: Sequence[str] = CLASSES,
) -> DataFrame:
    """Return the window spans of valid recordings: ``n_windows`` consecutive windows starting at ``first_window``."""
    spans = _filter_valid_ranges(sample_ranges, classes).select(
        *RECORDING_KEY,
        _first_window(windowing.stride).alias("first_window"),
        _count_windows(windowing.size, windowing.stride).alias("n_windows"),
    )
    return spans.where("n_windows > 0")


def count_windows_by_setting(
    sample_ranges: DataFrame, settings: DataFrame, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Count the windows per class that each distinct ``window_size`` and ``overlap`` would produce.

    ``n_recordings`` counts the recordings with at least one window. Both counts are null for an invalid setting.
    """
    size = F.col("window_size")
    overlap = F.col("overlap")
    n_occurrences = F.col("n_alike")
    settings = settings.withColumn("is_valid", (size > 0) & (overlap < size))
    # Gap-free recordings with the same bounds have the same window count, so evaluate them once.
    # Recordings with gaps keep their own key.
    range_key = ["label", "broken_recording", "first_idx", "last_idx"]
    distinct_ranges = (
        _filter_valid_ranges(sample_ranges, classes)
        .withColumn(
            "broken_recording",
            F.when(F.col("n_stretches") > 1, F.struct("subject_id", "record_id")),
        )
        .groupBy(*range_key)
        .agg(F.count("*").alias("n_alike"))
        .withColumn("digits", F.length(F.bin(ranges.range_length())))
    )
    # Join on bit length to prune short ranges: a range's length needs at least as many bits as the window size.
    bit_lengths = F.explode(F.sequence(F.length(F.bin(size)), F.lit(63))).alias(
        "digits"
    )
    candidates = lookup_join(
        distinct_ranges,
        settings.where("is_valid").select(*_WINDOW_SETTING_COLUMNS, bit_lengths),
        ["digits"],
        spread_by=range_key,
    )
    gap_free_bounds = F.when(
        F.col("broken_recording").isNull(), F.struct("first_idx", "last_idx")
    )
    totals = (
        candidates.groupBy(
            *_WINDOW_SETTING_COLUMNS,
            "label",
            "broken_recording",
            gap_free_bounds,
            n_occurrences,
        )
        .agg(F.sum(_count_windows(size, size.cast("bigint") - overlap)).alias("n"))
        .where("n > 0")
        .groupBy(*_WINDOW_SETTING_COLUMNS, "label")
        .agg(
            F.sum(F.col("n") * n_occurrences).alias("n_windows"),
            F.sum(n_occurrences).alias("n_recordings"),
        )
    )
    counts = [
        F.when(F.col("is_valid"), F.zeroifnull(name)).alias(name)
        for name in ("n_windows", "n_recordings")
    ]
    return (
        settings.withColumn("label", explode_below(len(classes)))
        .join(totals, [*_WINDOW_SETTING_COLUMNS, "label"], "left")
        .select(*_WINDOW_SETTING_COLUMNS, "label", "is_valid", *counts)
    )


def _filter_valid_ranges(sample_ranges: DataFrame, classes: Sequence[str]) -> DataFrame:
    sample_ranges = filter_and_label(sample_ranges, classes).withColumn(
        "shared", F.least("n_acc", "n_ppg") == ranges.range_length()
    )
    aggregates = F.every("shared").alias("kept"), F.count("*").alias("n_stretches")
    flagged_ranges = with_group_totals(
        sample_ranges, RECORDING_KEY, *aggregates, spread_by=["first_idx"]
    )
    # Reading the same columns on both sides of the totals join lets Spark compute the ranges once.
    return flagged_ranges.where("shared AND kept")


def _first_window(stride: Column | int) -> Column:
    return div(F.col("first_idx") + (stride - 1), stride)


def _count_windows(size: Column | int, stride: Column | int) -> Column:
    last_window = div(F.col("last_idx") - (size - 1), stride)
    return F.when(
        ranges.range_length() >= size, last_window - _first_window(stride) + 1
    ).otherwise(0)
