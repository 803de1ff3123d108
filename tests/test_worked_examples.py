"""Test queries against hand-computed results on small tables."""

import math

import pytest

from sensorframe.queries import datasets, feeds, files, runs
from tests.support.odd_study import CHECKS
from tests.support.tables import (
    START,
    append_rows,
    day,
    make_feed_rows,
    make_file_rows,
    collect_sorted_rows,
)

REST = [1.0, 0.0, 0.0]
SQUAT = [0.0, 1.0, 0.0]
TIED = [0.0, 2000.0, 2000.0]
LOSS_IF_RIGHT = math.log(math.e + 2) - 1
CONFIDENCE = math.e / (math.e + 2)


def example(example_id, data_version, subject_id, label, channel_values):
    return (example_id, data_version, subject_id, label, *[channel_values] * 4)


def run(run_id, model_name, start_day, **settings):
    return {
        "run_id": run_id,
        "model_name": model_name,
        "started_at": day(start_day),
        "environment": "Staging",
        **settings,
    }


def make_subject_splits(*split_specs):
    return dict(
        zip(("train_subjects", "validation_subjects", "test_subjects"), split_specs)
    )


SIGNALS = [[0, 0, 0, 5], [math.nan, 0, 0, 0], [math.inf, 0, 0, 0], [1, 0, 0, 0]]
MATCHED_FEED_ROWS = make_feed_rows((1, "rest", 1), SIGNALS) * 2 + make_feed_rows(
    (1, "step", 1), [[1] * 4] * 1900
)
TABLES = {
    "recording_files": make_file_rows(
        {"S2/rest1_acc.mat": b"12", "S2/step2_acc.mat": b"", "S5/notes.txt": b"123"}
    )
    + make_file_rows({"S2/step2_ppg.mat": b"1", "S05/rest1_acc.mat": b""}, day(3)),
    "acc_samples": MATCHED_FEED_ROWS
    + make_feed_rows((2, "rest", 1), [[1] * 4] * 3, [0, 3, 4])
    + make_feed_rows((2, "walk", 1), [[1] * 4] * 2),
    "ppg_samples": MATCHED_FEED_ROWS
    + make_feed_rows((2, "rest", 1), [[1] * 4] * 3, [1, 2, 3]),
    "dataset_commits": [
        (1, day(1), 2, 1, ["rest", "squat"]),
        (2, day(5), 2, 0, ["rest", "step", "squat"]),
    ],
    "dataset_examples": [
        example(1, 1, 0, 0, [1.0, 2.0]),
        example(2, 1, 0, 0, [1.0, 2.0]),
        example(3, 1, 4, 2, [3.0, math.nan]),
        example(4, 1, 9, 1, [5.0, 6.0]),
        example(11, 2, 0, 0, [1.0, 2.0]),
        example(12, 2, 0, 1, [1.0, 2.0]),
        example(13, 2, 4, 2, [3.0, math.nan]),
        example(14, 2, 5, None, [7.0]),
        example(15, 2, 6, 0, [8.0, 9.0]),
        example(16, 2, 7, 0, [0.0, 1.0]),
        example(21, 3, 8, 0, [0.0, 0.0]),
    ],
    "subject_splits": [
        (7, "train", 3),
        (4, "train", 5),
        (5, "test", 1),
        (4, "test", 2),
        (6, "Test", 0),
        (9, "test", 0),
    ],
    "training_runs": [
        run(
            1,
            "a",
            2,
            window_size="2",
            accuracy_threshold=" .6 ",
            **make_subject_splits("0-9", "8", "9"),
        ),
        run(
            2,
            "a",
            6,
            overlap=" 0",
            accuracy_threshold="0",
            **make_subject_splits("0", "4", "5-6"),
        ),
        run(
            3,
            "b",
            4,
            data_version="2",
            accuracy_threshold="30%",
            **make_subject_splits("0,4", "5", "6"),
        ),
    ],
    "run_predictions": [
        (run_id, example_no, subject_id, label, logits, START)
        for run_id, example_no, subject_id, label, logits in [
            (1, 0, 5, 0, REST),
            (1, 0, 5, 0, REST),
            (1, 1, 6, 0, SQUAT),
            (1, 2, 6, 1, SQUAT),
            (1, 3, 6, None, REST),
            (2, 0, 5, 2, TIED),
            (3, 0, 5, 0, [1.0, math.nan, 0.0]),
        ]
    ],
    "run_checks": [
        (run_id, name, "Passed", START) for run_id in (1, 2) for name in CHECKS
    ]
    + [(2, CHECKS[0], "Failed", START)],
    "model_versions": [
        ("a", 2, "Production", 1, START),
        ("a", 9, "None", 2, START),
        ("a", 10, "Staging", 2, START),
        ("b", 1, "None", 3, START),
        ("b", 2, "Archived", None, START),
    ],
}

EXPECTED = {
    files.discover_subjects: [(1, 3, 3, day(3), 1), (4, 1, 3, START, 2)],
    files.pair_recording_files: [
        (1, "rest", 1, "S2/rest1_acc.mat", None, False, None),
        (1, "step", 2, "S2/step2_acc.mat", "S2/step2_ppg.mat", True, day(3)),
    ],
    files.count_recordings: [
        (1, "rest", 0, 1, True),
        (1, "squat", 0, 0, True),
        (1, "step", 1, 0, False),
    ],
    feeds.lost_sample_ranges: [
        (2, "rest", 1, "acc", 1, 2, 2),
        (2, "rest", 1, "ppg", 0, 0, 1),
        (2, "rest", 1, "ppg", 4, 4, 1),
        (2, "walk", 1, "ppg", 0, 1, 2),
    ],
    feeds.count_fused_samples: [
        ("label", None, 0, 1, 4, 4),
        ("label", None, 2, 1, 1900, 1900),
        ("subject", 1, None, 2, 1904, 1900),
        ("subject_label", 1, 0, 1, 4, 4),
        ("subject_label", 1, 2, 1, 1900, 1900),
        ("total", None, None, 2, 1904, 1900),
    ],
    feeds.signal_dropout_stretches: [
        (1, "rest", 1, "acc_x", 1, 2, "missing", 2),
        (1, "rest", 1, "ppg", 1, 3, "zero", 3),
    ],
    datasets.dataset_history: [
        (1, True, day(1), 2, 1, False, 4, 3, 3),
        (2, True, day(5), 2, 0, True, 6, 5, 3),
        (3, False, None, None, None, False, 1, 1, 1),
    ],
    datasets.diff_dataset_versions: [
        (0, 1, 1, 1, "changed"),
        (4, 1, 0, 0, "unchanged"),
        *((subject_id, 0, 0, 1, "joined") for subject_id in (5, 6, 7)),
        (9, 0, 1, 0, "left"),
    ],
    datasets.check_example_shapes: [
        (1, 4, 0, 1, 1, 3, False),
        (2, 6, 1, 1, 1, 4, False),
    ],
    datasets.assign_subject_splits: [
        (0, "train", True, 1),
        (4, "test", False, 1),
        (5, "test", False, 0),
        (6, "train", False, 2),
        (7, "train", False, 0),
    ],
    datasets.split_examples: [
        (11, "train", 1, 0, 0),
        (12, "train", 2, 0, 1),
        (13, "test", 1, 4, 2),
        (14, "test", 0, 5, None),
        (15, "train", 3, 6, 0),
        (16, "train", 0, 7, 0),
    ],
    datasets.validate_split_lists: [
        (4, "overlapping", 2, "test,train"),
        (6, "unknown_list", 1, "Test"),
        (9, "unknown_subject", 1, "test"),
    ],
    datasets.head_examples: [
        ("test", 0, 14, None, *[[7.0]] * 4),
        ("test", 1, 13, 2, *[[3.0, None]] * 4),
        ("train", 0, 16, 0, *[[0.0, 1.0]] * 4),
    ],
    datasets.split_shapes: [("test", 2, 1, 4, 1, 2), ("train", 4, 2, 4, 2, 2)],
    datasets.migrate_dataset_store: [
        (0, 0, 1, 2, 0, 2, 0, 40.0),
        (0, 4, 1, 2, 2, 1, 2, 12.0),
        (0, 9, 1, 2, 3, 1, 1, 68.0),
        (1, 0, 2, 2, 0, 2, 1, 40.0),
        (1, 4, 2, 2, 2, 1, 2, 12.0),
        (1, 6, 2, 2, 3, 1, 0, 104.0),
        (1, 7, 2, 2, 4, 1, 0, 8.0),
    ],
    runs.resolve_run_data_versions: [
        (1, "ok", 1, True, False, False),
        (2, "ok", 2, False, True, True),
        (3, "not_found", None, None, None, None),
    ],
    runs.run_split_sizes: [
        (1, "repeated", *[None] * 4),
        (2, "ok", 3, 1, 2, 1),
        (3, "malformed", *[None] * 4),
    ],
    runs.validate_run_settings: [
        (1, "overlap", "600", "out_of_range"),
        (3, "accuracy_threshold", "30%", "malformed"),
    ],
    runs.predicted_classes: [
        (1, 0, 0, "rest", CONFIDENCE, True),
        (1, 1, 1, "squat", CONFIDENCE, False),
        (1, 2, 1, "squat", CONFIDENCE, True),
        (1, 3, 0, "rest", CONFIDENCE, None),
        (2, 0, 1, "squat", 0.5, False),
        (3, 0, None, None, None, None),
    ],
    runs.log_run_metrics: [
        (1, 3, 1, 2 / 3, 5 / 6, 2 / 3, 2 / 3),
        (2, 1, 0, 0.0, 0.0, 0.0, 0.0),
        (3, 0, 1, *[None] * 4),
    ],
    runs.run_cross_entropy: [
        (1, 3, 1, LOSS_IF_RIGHT + 1 / 3),
        (2, 1, 0, math.log(2)),
        (3, 0, 1, None),
    ],
    runs.subject_accuracy: [("a", 5, 2, 2, 0.5, 0.5, 1), ("a", 6, 1, 2, 0.5, 0.5, 1)],
    runs.quality_gate: [
        (1, 2 / 3, 0.6, True, True),
        (2, 0.0, 0.0, False, False),
        (3, None, None, False, False),
    ],
    runs.latest_versus_production: [
        ("a", 10, "Staging", 2, 0.0, 2 / 3, True),
        ("b", 2, "Archived", *[None] * 4),
    ],
    runs.promote_latest_versions: [
        ("a", 2, 1, "Production", "Archived"),
        ("a", 9, 2, "None", "None"),
        ("a", 10, 2, "Staging", "Production"),
        ("b", 1, 3, "None", "None"),
        ("b", 2, None, "Archived", "Production"),
    ],
    runs.trace_subject_lineage: [
        (0, 3, 0, 0, 1, False),
        (4, 1, 0, 0, 1, False),
        (5, 0, 2, 0, 0, False),
        (6, 0, 2, 0, 0, False),
        (7, 2, 0, 0, 0, False),
        (9, 1, 1, 1, 1, True),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    for table_name, rows in TABLES.items():
        append_rows(data_dir, table_name, rows)
    return data_dir


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[query]
    ]
    assert collect_sorted_rows(query(spark, worked_dir)) == expected


def test_models_with_unresolved_lineage_are_reported_with_reason(
    spark, worked_dir, tmp_path
):
    runs.trace_subject_lineage(spark, worked_dir, f"{tmp_path}/report")
    report = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        "model_name",
        "model_version",
        "reason",
    )
    assert report == [("b", 1, "data_version_not_found"), ("b", 2, "no_run")]
