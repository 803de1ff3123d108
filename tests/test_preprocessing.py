"""Tests for the preprocessing jobs and the dataset store they publish to."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sensorframe.errors import SchemaError, UnknownVersionError
from sensorframe.plans import preprocessing, publishing
from sensorframe.queries import jobs
from sensorframe.settings import DatasetSettings
from sensorframe.sources.dataset_store import (
    EXAMPLES,
    QUARANTINE,
    SUBJECT_INDEX,
    DatasetStore,
)
from sensorframe.sources.tables import read_dataset, read_feeds, read_table
from tests.support import plain
from tests.support.odd_study import BAD_FILES, BALANCED_SUBJECTS, FILE_RECORDINGS
from tests.support.tables import (
    make_arrow_table,
    assert_same_table,
    make_dataframe,
    collect_sorted_rows,
)

SUBJECTS_WITH_FOLDERS = (0, 1, 2, 4, 5, 8, 10**18 - 2)


@pytest.fixture(scope="module")
def expected_examples():
    return plain.oversample_windows(
        plain.prepare_windows(FILE_RECORDINGS), BALANCED_SUBJECTS
    )


@pytest.fixture
def uploads(spark, odd_dir):
    return read_table(spark, odd_dir, "recording_files")


@pytest.fixture
def subject_splits(spark, odd_dir):
    return read_table(spark, odd_dir, "subject_splits")


def assert_all_files_processed(store, examples):
    assert_same_table(
        store.registered(EXAMPLES), make_arrow_table(plain.EXAMPLES_SCHEMA, examples)
    )
    counts = [
        (subject_id, sum(row[0] == subject_id for row in examples))
        for subject_id in SUBJECTS_WITH_FOLDERS
    ]
    assert collect_sorted_rows(store.registered(SUBJECT_INDEX)) == counts
    reasons = [
        (path, status) for path, (status, _) in BAD_FILES.items() if status != "stray"
    ]
    assert collect_sorted_rows(store.read(QUARANTINE), "file_path", "reason") == sorted(
        reasons
    )


def test_preprocessing_produces_cleaned_normalized_and_balanced_windows(
    spark, odd_dir, expected_examples
):
    assert_same_table(
        jobs.preprocess_recording_files(spark, odd_dir),
        make_arrow_table(plain.EXAMPLES_SCHEMA, expected_examples),
    )


def test_version_stores_window_settings_and_class_order(
    uploads, subject_splits, workspace
):
    settings = DatasetSettings(500, -100, ("step", "squat", "rest"))
    preprocessing.preprocess_files(
        uploads, subject_splits, workspace.datasets, settings
    )
    relabelled = {
        (s, 2 - label, r): signals for (s, label, r), signals in FILE_RECORDINGS.items()
    }
    examples = plain.oversample_windows(
        plain.prepare_windows(relabelled, 500, -100), BALANCED_SUBJECTS
    )
    assert_all_files_processed(workspace.datasets, examples)
    assert workspace.datasets.open().settings == settings


def test_merge_matches_full_rebuild_and_reprocesses_only_affected_subjects(
    uploads, subject_splits, workspace, expected_examples
):
    store = workspace.datasets
    is_late = F.day("modified_at") > 20
    initial_version = preprocessing.preprocess_files(
        uploads.where(~is_late), subject_splits, store
    )
    initial_count = store.read(EXAMPLES).count()
    # Subject 0's only new file is not a recording. Empty its files so the test fails if they are decoded again.
    content = F.when(F.col("folder") == "S1", F.lit(b"")).otherwise(F.col("file_bytes"))
    emptied_df = uploads.withColumn("file_bytes", content)
    for run_key in ("merge", "again"):
        version = preprocessing.merge_files(
            emptied_df, uploads.where(is_late), subject_splits, store, run_key
        )
        assert_all_files_processed(store, expected_examples)
        assert_same_table(
            store.open().examples,
            make_arrow_table(plain.EXAMPLES_SCHEMA, expected_examples),
        )
        files = Path(store.root, "runs", run_key).glob("examples_*/*.parquet")
        subjects_per_file = [
            pq.read_table(file)["subject_id"].to_pylist() for file in files
        ]
        assert any(subjects_per_file) and all(
            0 not in ids and ids == sorted(ids) for ids in subjects_per_file
        )
        assert store.registered_version() == version
    assert (
        store.read(EXAMPLES, initial_version).count()
        == initial_count
        < len(expected_examples)
    )


def test_patches_upsert_and_delete_subjects_and_compaction_preserves_data(
    spark, workspace
):
    def make_examples(*rows):
        return make_dataframe(spark, "example_id bigint, subject_id bigint", rows)

    def make_subjects(*subject_ids):
        return make_dataframe(spark, "subject_id bigint", zip(subject_ids))

    store = workspace.datasets
    store.publish(make_examples((10, 1), (20, 2), (21, 2), (30, 3)), DatasetSettings())
    store.replace_subjects(make_subjects(2, 4), make_examples((22, 2), (40, 4)))
    store.replace_subjects(make_subjects(3, 4), make_examples())
    assert collect_sorted_rows(store.open(1).examples) == [
        (10, 1),
        (22, 2),
        (30, 3),
        (40, 4),
    ]
    for version in (2, 3):
        assert (
            collect_sorted_rows(store.registered(EXAMPLES))
            == collect_sorted_rows(store.open().examples)
            == [(10, 1), (22, 2)]
        )
        assert collect_sorted_rows(store.registered(SUBJECT_INDEX)) == [
            (1, 1),
            (2, 1),
            (3, 0),
            (4, 0),
        ]
        assert store.registered_version() == version == store.compact() - 1


def test_rejects_feed_with_schema_mismatch(spark, odd_dir, subject_splits, workspace):
    acc_df, ppg_df = read_feeds(spark, odd_dir)
    invalid_df = acc_df.drop("acc_y").withColumn("acc_x", F.col("acc_x").cast("string"))
    with pytest.raises(
        SchemaError,
        match="acc_x should be double but is string; acc_y should be double but is absent",
    ):
        preprocessing.preprocess_feeds(
            invalid_df, ppg_df, subject_splits, workspace.datasets
        )


def test_failed_run_publishes_nothing_and_restart_reuses_written_output(
    spark, workspace
):
    def make_examples(*subject_ids):
        return make_dataframe(
            spark, "example_id bigint, subject_id bigint", enumerate(subject_ids)
        )

    store = workspace.datasets
    settings = DatasetSettings()
    failing_df = spark.range(1).select(
        F.raise_error(F.lit("stopped")).cast("bigint").alias("subject_id")
    )
    assert store.publish(make_examples(1, 1), settings) == 0
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            make_examples(2, 3, 3), settings, subjects=failing_df, run_key="night/1"
        )
    assert store.versions() == [0] == [store.registered_version()]
    assert collect_sorted_rows(publishing.audit_index(store)) == [(1, 2, 2)]

    restarted_store = DatasetStore(spark, store.root, store.name)
    with pytest.raises(ValueError, match="was started with"):
        restarted_store.publish(
            failing_df, DatasetSettings(overlap=0), run_key="night/1"
        )
    for _ in range(2):
        assert restarted_store.publish(failing_df, settings, run_key="night/1") == 1
    assert collect_sorted_rows(store.registered(SUBJECT_INDEX)) == [(2, 1), (3, 2)]
    assert collect_sorted_rows(store.open(0).examples) == [(0, 1), (1, 1)]
    assert collect_sorted_rows(
        store.history(), "data_version", "n_rows", "window_size"
    ) == [(0, 2, 1200), (1, 3, 1200)]
    with pytest.raises(UnknownVersionError):
        store.open(2)


def test_resolves_version_by_number_or_timestamp(spark, odd_dir):
    utc_plus_2 = timezone(timedelta(hours=2))
    selectors = [
        "latest",
        2,
        "9",
        datetime(2026, 3, 13),
        datetime(2026, 3, 13, 1, tzinfo=utc_plus_2),
        datetime(2026, 1, 1),
    ]
    assert [
        read_dataset(spark, odd_dir, selector).number for selector in selectors
    ] == [10, 2, 9, 9, 0, None]


def test_uncommitted_version_cannot_be_read(spark, odd_dir):
    with pytest.raises(UnknownVersionError):
        read_dataset(spark, odd_dir, 11)
