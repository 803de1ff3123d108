"""Tests for the side-output tables that queries write in addition to their results."""

from pathlib import Path

import numpy as np
import pytest

from sensorframe.errors import DataError
from sensorframe.model.weights import load_network
from sensorframe.operators import wide
from sensorframe.queries import datasets, files, models
from sensorframe.schemas import CHANNELS
from sensorframe.sources.tables import read_dataset
from tests.support import odd_study, plain
from tests.support.tables import assert_same_table, make_dataframe, collect_sorted_rows


@pytest.fixture
def written(spark):
    """Return a function that finds the single output with a given prefix that the test added to the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())

    def find_output_path(prefix):
        (path,) = set(checkpoint_dir.glob(f"{prefix}_*")) - existing_paths
        return str(path)

    return find_output_path


def test_quarantines_invalid_files(spark, odd_dir, written):
    files.validate_recording_files(spark, odd_dir)
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(written("quarantine")), "file_path", "status"
    )
    assert dict(quarantined_rows) == {
        path: status for path, (status, _) in odd_study.BAD_FILES.items()
    }


def test_writes_invalid_examples_with_failure_flags(spark, odd_dir, written):
    totals = (
        datasets.check_example_shapes(spark, odd_dir)
        .selectExpr("sum(n_examples - n_sound)")
        .first()
    )
    invalid_df = spark.read.parquet(written("faulty_examples"))
    (unlabelled_id,) = (
        row["example_id"]
        for row in odd_study.dataset_examples()
        if row["label"] is None
    )
    assert invalid_df.count() == totals[0]
    assert collect_sorted_rows(
        invalid_df.where(invalid_df.example_id == unlabelled_id)
    ) == [(unlabelled_id, 10, False, True, False)]


def test_joining_split_features_and_labels_reconstructs_dataset(
    spark, odd_dir, written
):
    datasets.split_examples(spark, odd_dir)
    features_df, labels_df = (
        spark.read.parquet(f"{written('splits')}/{name}")
        for name in ("features", "labels")
    )
    assert features_df.columns == ["example_id", *CHANNELS, "split_name"]
    examples_df = read_dataset(spark, odd_dir).examples.drop("data_version")
    assert_same_table(
        features_df.join(labels_df, ["example_id", "split_name"]).select(
            *examples_df.columns
        ),
        examples_df,
    )


def test_recalibration_saves_network_with_only_batch_norm_stats_changed(
    spark, odd_dir, written
):
    _, means, variances = zip(
        *collect_sorted_rows(
            models.recalibrate_batch_norm(spark, odd_dir).drop(
                "old_mean", "old_variance"
            )
        )
    )
    expected = odd_study.NETWORKS[10][1] | {
        "norm.moving_mean": means,
        "norm.moving_variance": variances,
    }
    np.testing.assert_equal(
        dict(load_network(spark, written("recalibrated")).tensors), expected
    )


def test_restores_wide_table_from_index_and_rejects_count_mismatch(spark):
    rows = [
        (row_no, row_no or None, *np.arange(48.0).reshape(4, 12) + row_no)
        for row_no in range(3)
    ]
    windows_df = make_dataframe(
        spark, f"row_no bigint, label int, {plain.CHANNEL_ARRAYS_SCHEMA}", rows
    )
    wide_df = wide.to_wide(windows_df, 12, ["row_no"])
    assert wide_df.columns == ["row_no", *map(str, range(12)), "target"]

    index_df = make_dataframe(
        spark, "subject_pos bigint, n_examples bigint", [(0, 2), (1, 0), (2, 1)]
    )
    restored_df = wide.restore_subjects(
        wide_df.select(*sorted(wide_df.columns)), index_df
    )
    assert collect_sorted_rows(restored_df, "row_no", "subject_pos") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]
    assert_same_table(restored_df.drop("subject_pos"), windows_df)
    with pytest.raises(DataError, match="counts 2 examples"):
        wide.restore_subjects(wide_df, index_df.where("subject_pos < 2"))
