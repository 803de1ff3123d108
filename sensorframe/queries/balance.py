"""Queries that count the sensor feeds' windows and balance each subject's classes."""

from pyspark.sql import DataFrame, SparkSession

from sensorframe.operators import balancing, runs, window_counts
from sensorframe.plans.corpus import FeedCorpus
from sensorframe.schemas import CHANNELS, RECORDING_KEY, WINDOW_KEY
from sensorframe.sources.tables import read_feeds, read_table


def count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows in each fused recording and the samples left unused by windowing."""
    valid_recordings = (
        _load_recording_counts(spark, data_dir)
        .where("kept")
        .withColumnRenamed("n_shared", "n_samples")
    )
    return valid_recordings.select(*RECORDING_KEY, "n_samples", "n_windows", "n_unused")


def window_yield_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows per class that the feeds would yield for each window size and overlap used in past runs."""
    settings = runs.get_distinct_window_settings(
        read_table(spark, data_dir, "training_runs")
    )
    return window_counts.count_windows_by_setting(
        window_counts.find_contiguous_ranges(*read_feeds(spark, data_dir)), settings
    )


def class_balance_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts per subject and class, before and after balancing."""
    return balancing.build_balance_plan(
        _load_recording_counts(spark, data_dir).where("n_windows > 0")
    )


def check_majority_class(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Check that rest is each subject's majority class, as the study assumes. If ``strict``, raise on a violation."""
    return balancing.check_majority(
        _load_recording_counts(spark, data_dir), strict=strict
    )


def oversample_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw windows with row numbers, oversampling minority classes within each train and validation subject."""
    corpus = FeedCorpus(*read_feeds(spark, data_dir))
    plan = balancing.plan_indexed_oversampling(
        corpus.spans(), read_table(spark, data_dir, "subject_splits")
    )
    return corpus.examples(plan).select(
        *WINDOW_KEY,
        "copy_idx",
        balancing.dataset_row_number().alias("row_no"),
        *CHANNELS
    )


def subject_index_with_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's window count before and after balancing, and the row offset of its first example."""
    subject_splits = read_table(spark, data_dir, "subject_splits")
    return balancing.subject_index(
        balancing.compute_oversampling_factors(
            _load_recording_counts(spark, data_dir), subject_splits
        )
    )


def _load_recording_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_counts.count_recording_windows(
        window_counts.find_contiguous_ranges(*read_feeds(spark, data_dir))
    )
