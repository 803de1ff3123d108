"""Test segmentation, window counts and sensor fusion with non-default settings."""

import pytest

from sensorframe.errors import DataError
from sensorframe.operators import blocks, fusion, window_counts
from sensorframe.plans import ingestion
from sensorframe.queries import feeds_sql
from sensorframe.settings import Windowing
from sensorframe.sources.tables import read_feeds
from tests.support.tables import (
    assert_same_table,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)

POSITIONS = [
    *range(10),
    *range(11, 30),
    *range(4700, 10_000),
    2**40,
    *range(2**40 + 2, 2**40 + 20),
]


@pytest.mark.parametrize(
    ("size", "overlap"), [(4, 1), (3, -2), (1, 0), (7, 6), (5000, 4990), (2, -4799)]
)
def test_windows_match_contiguous_stride_aligned_ranges(spark, size, overlap):
    stride = size - overlap
    sample_positions = set(POSITIONS)
    candidates = (
        range(start, start + size) for start in POSITIONS if start % stride == 0
    )
    expected = [
        (window.start // stride, list(window))
        for window in candidates
        if sample_positions.issuperset(window)
    ]
    schema = "subject_id bigint, activity string, record_id bigint, sample_idx bigint, level double"
    samples_df = make_dataframe(
        spark,
        schema,
        [(0, "rest", 1, position, float(position)) for position in POSITIONS[::-1] * 2],
    )
    windowing = Windowing(size, overlap)

    assert (
        collect_sorted_rows(
            blocks.segment(samples_df, ["record_id"], ["level"], windowing),
            "window_idx",
            "level",
        )
        == expected
    )
    counts_df = window_counts.count_recording_windows(
        window_counts.find_contiguous_ranges(samples_df, samples_df), windowing
    )
    n_unused = len(sample_positions.difference(*(window for _, window in expected)))
    assert collect_sorted_rows(counts_df, "n_windows", "n_unused") == [
        (len(expected), n_unused)
    ]


@pytest.mark.parametrize(("size", "overlap"), [(4, 4), (4, 5), (0, -1)])
def test_windowing_rejects_non_positive_size_or_stride(size, overlap):
    with pytest.raises(ValueError, match="window size"):
        Windowing(size, overlap)


def test_strict_fusion_reports_dropped_recordings_and_raises(spark, odd_dir, tmp_path):
    with pytest.raises(DataError, match="do not match"):
        ingestion.fuse_feeds(
            *read_feeds(spark, odd_dir), f"{tmp_path}/dropped", strict=True
        )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/dropped"), "subject_id", "activity", "reason"
    ) == [
        (2, "squat", "acc_only"),
        (2, "step", "ppg_only"),
        (3, "", "other_activity"),
        (3, "Rest", "other_activity"),
        (3, "rest ", "other_activity"),
        (5, "squat", "unequal_length"),
        (6, "rest", "other_positions"),
    ]


def test_fusion_detects_unmatched_recordings_when_not_provided(spark, odd_dir):
    assert_same_table(
        fusion.fuse_samples(*read_feeds(spark, odd_dir)),
        run_sql(odd_dir, feeds_sql.FUSED_SAMPLES),
    )


def test_strict_fusion_does_not_raise_on_unlisted_activities(spark, odd_dir, tmp_path):
    acc_df, ppg_df = (
        feed_df.where("subject_id = 3") for feed_df in read_feeds(spark, odd_dir)
    )
    fused_df = ingestion.fuse_feeds(
        acc_df, ppg_df, f"{tmp_path}/dropped", ["walk", "rest "], strict=True
    )
    assert collect_sorted_rows(fused_df.groupBy("label").count()) == [(1, 64)]
