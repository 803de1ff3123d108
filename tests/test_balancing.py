"""Tests for class balancing and splitting by subject."""

import pytest

from sensorframe.errors import DataError
from sensorframe.operators import balancing, splits
from sensorframe.plans.corpus import COPIES_IN_PLACE, FeedCorpus, FileCorpus
from sensorframe.schemas import CHANNELS, CLASSES, WINDOW_KEY
from sensorframe.settings import DatasetSettings
from tests.support import odd_study, plain
from tests.support.mat_files import make_recording_pair
from tests.support.tables import (
    make_feed_rows,
    make_file_rows,
    make_dataframe,
    collect_sorted_rows,
)

CLASS_SIZES = {
    0: (10, 3, 4),
    1: (5, 3, 5),
    2: (5, 0, 2),
    3: (2, 5, 1),
    4: (10, 3, 4),
    5: (10, 3, 4),
}


def test_oversamples_only_training_and_validation_subjects(spark):
    keys = [
        (subject_id, label, 1, window_idx)
        for subject_id, sizes in CLASS_SIZES.items()
        for label, size in enumerate(sizes)
        for window_idx in range(size)
    ]
    examples_df = balancing.oversample(
        make_dataframe(spark, plain.WINDOW_KEY_SCHEMA, keys),
        splits.splits_from_lists(spark, [0, 1, 2], [3], [4]),
    )
    assert collect_sorted_rows(
        examples_df, *WINDOW_KEY, "copy_idx"
    ) == plain.oversample_windows(dict.fromkeys(keys, ()), {0, 1, 2, 3})
    assert collect_sorted_rows(
        examples_df.groupBy("subject_id").pivot("label", [0, 1, 2]).count()
    ) == [
        (0, 10, 9, 8),
        (1, 5, 3, 5),
        (2, 5, None, 4),
        (3, 4, 5, 5),
        (4, 10, 3, 4),
        (5, 10, 3, 4),
    ]


def test_strict_majority_check_fails_only_if_rest_is_a_minority_class(spark):
    rows = [
        (subject_id, *size)
        for subject_id, sizes in CLASS_SIZES.items()
        for size in enumerate(sizes)
    ]
    counts_df = make_dataframe(
        spark, "subject_id bigint, label int, n_windows bigint", rows
    )
    balancing.check_majority(counts_df.where("subject_id <> 3"), strict=True)
    with pytest.raises(DataError, match="'subject_id': 3"):
        balancing.check_majority(counts_df, strict=True)


@pytest.mark.parametrize("form", ["feeds", "files"])
def test_skewed_oversampling_numbers_rows_in_order_and_spreads_copies_across_partitions(
    spark, form
):
    factor = 3 * COPIES_IN_PLACE
    lengths = {
        (0, 0, 1): 2 * factor + 2,
        (0, 1, 1): 4,
        (0, 2, 1): 30,
        (0, 2, 2): 10,
        (1, 0, 1): 8,
        (1, 1, 1): 20,
    }
    recordings = {
        key: odd_study.signals(length, key[1]) for key, length in lengths.items()
    }
    settings = DatasetSettings(window_size=4, overlap=2)
    rows, contents = [], {}
    for (subject_id, label, record_id), signals in recordings.items():
        rows += make_feed_rows((subject_id, CLASSES[label], record_id), signals)
        contents |= make_recording_pair(
            f"S{subject_id + 1}/{CLASSES[label]}{record_id}", signals
        )
    if form == "feeds":
        corpus = FeedCorpus(
            make_dataframe(spark, "acc_samples", rows),
            make_dataframe(spark, "ppg_samples", rows),
            settings,
        )
    else:
        corpus = FileCorpus(
            make_dataframe(spark, "recording_files", make_file_rows(contents)), settings
        )

    plan = balancing.plan_indexed_oversampling(
        corpus.spans(), splits.splits_from_lists(spark, [0], [1], [])
    )
    examples_df = corpus.examples(plan).withColumn(
        "row_no", balancing.dataset_row_number()
    )
    actual = collect_sorted_rows(
        examples_df.selectExpr(
            "row_no", *WINDOW_KEY, "copy_idx", *CHANNELS, "spark_partition_id()"
        )
    )

    windows = {
        (*key, start // 2): signals[start : start + 4].T.tolist()
        for key, signals in recordings.items()
        for start in range(0, len(signals) - 3, 2)
    }
    expected = sorted(
        plain.oversample_windows(windows, {0, 1}),
        key=lambda row: (row[0], row[4] > 0, row[1], row[4], *row[2:4]),
    )
    assert [row[:-1] for row in actual] == [
        (row_no, *row) for row_no, row in enumerate(expected)
    ]
    assert len({row[-1] for row in actual if row[1:3] == (0, 1)}) > 2


def test_select_subjects_preserves_list_position(spark):
    examples_df = make_dataframe(
        spark,
        "example_id bigint, subject_id bigint",
        [(1, 7), (2, 8), (3, 7), (4, 2**40)],
    )
    assert collect_sorted_rows(
        splits.select_subjects(examples_df, [2**40, 7]), "list_pos", "example_id"
    ) == [(0, 4), (1, 1), (1, 3)]
    assert splits.select_subjects(examples_df, []).isEmpty()


def test_rejects_duplicate_subject_across_splits(spark):
    with pytest.raises(ValueError, match="only once"):
        splits.splits_from_lists(spark, [0, 1], [2], [1])


def test_strict_list_validation_fails_on_unknown_subject(spark):
    subjects_df = make_dataframe(spark, "subject_id bigint", [(0,), (1,), (2,), (3,)])
    splits.find_list_problems(
        splits.splits_from_lists(spark, [0], [1], [2]), subjects_df, strict=True
    )
    with pytest.raises(DataError, match="unknown_subject"):
        splits.find_list_problems(
            splits.splits_from_lists(spark, [0], [1], [9]), subjects_df, strict=True
        )
