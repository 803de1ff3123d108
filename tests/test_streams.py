"""Tests that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from sensorframe import storage
from sensorframe.operators import splits
from sensorframe.queries import streams, streams_sql
from sensorframe.schemas import FUSED_SAMPLES_SCHEMA, WINDOW_KEY
from sensorframe.settings import DatasetSettings, TrainingSettings
from sensorframe.sources.dataset_store import SUBJECT_INDEX
from sensorframe.sources.tables import stream_table
from sensorframe.streaming import monitors, sinks, uploads
from sensorframe.streaming.sinks import StreamOutput, UpsertTable
from tests.support import odd_study, plain
from tests.support.tables import (
    append_rows,
    make_arrow_table,
    assert_same_table,
    channels_by_key,
    day,
    make_file_rows,
    make_dataframe,
    load_rows,
    collect_sorted_rows,
    run_sql,
    write_files,
)

FEEDS = ("acc_samples", "ppg_samples")


@pytest.fixture
def output(spark, tmp_path):
    return StreamOutput(spark, f"{tmp_path}/output")


@pytest.fixture
def deliveries(odd_dir, tmp_path):
    """Return a generator function that writes the edge-case streaming tables in two batches, yielding the input directory after each."""

    def write_batches(*streaming_tables):
        data_dir = f"{tmp_path}/input"
        for name in ("training_runs", "model_weights"):
            append_rows(data_dir, name, load_rows(odd_dir, name))
        for batch_idx in (0, 1):
            for name in streaming_tables:
                rows = load_rows(odd_dir, name)
                if "sample_idx" in rows.column_names:
                    # The first batch completes the early windows, so duplicates of their samples arrive after completion.
                    first_batch_mask = [
                        i < 1900 or n % 2 == 0
                        for n, i in enumerate(rows["sample_idx"].to_pylist())
                    ]
                else:
                    first_batch_mask = [n % 2 == 0 for n in range(len(rows))]
                add_duplicates = name != "recording_files"
                batch_mask = [
                    in_first_batch != batch_idx or (add_duplicates and n % 7 == 0)
                    for n, in_first_batch in enumerate(first_batch_mask)
                ]
                append_rows(data_dir, name, rows.filter(batch_mask))
            yield data_dir

    return write_batches


@pytest.mark.parametrize(
    ("query", "live", "sql"),
    [
        (streams.stream_fuse_sensors, FEEDS, streams_sql.MATCHED_SAMPLES),
        (streams.stream_prepared_windows, FEEDS, streams_sql.COMPLETED_WINDOWS),
        (streams.stream_recording_progress, FEEDS, streams_sql.RECORDING_PROGRESS),
        (streams.stream_run_accuracy, ["run_predictions"], streams_sql.DAILY_ACCURACY),
    ],
    ids=["samples", "windows", "progress", "accuracy"],
)
def test_restart_does_not_drop_or_duplicate_rows(
    spark, odd_dir, deliveries, output, query, live, sql
):
    for data_dir in deliveries(*live):
        result_df = query(spark, data_dir, output)
    assert_same_table(result_df, run_sql(odd_dir, sql))


def test_replaying_uncommitted_batch_is_idempotent(
    spark, odd_dir, deliveries, output, monkeypatch
):
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        raise InterruptedError("stopped")

    for data_dir in deliveries("ppg_samples"):
        with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail)
            streams.stream_signal_health(spark, data_dir, output)
    result_df = streams.stream_signal_health(spark, data_dir, output)
    assert_same_table(result_df, run_sql(odd_dir, streams_sql.SIGNAL_HEALTH))


def test_recording_predictions_update_as_windows_complete(
    spark, odd_dir, deliveries, output
):
    for data_dir in deliveries(*FEEDS):
        result_df = streams.stream_activity_scoring(spark, data_dir, output)

    windows = channels_by_key(
        run_sql(odd_dir, streams_sql.COMPLETED_WINDOWS).to_pylist(), WINDOW_KEY
    )
    predictions_by_recording = defaultdict(list)
    for key, outputs in sorted(
        plain.predict_windows(odd_study.NETWORKS[10][1], windows).items()
    ):
        predictions_by_recording[key[:3]].append(outputs[-1])
    expected = []
    for key, predictions in predictions_by_recording.items():
        counts = Counter(predictions)
        non_null_predictions = [value for value in predictions if value is not None]
        mode_and_latest = (
            (max(range(3), key=counts.__getitem__), non_null_predictions[-1])
            if non_null_predictions
            else (None, None)
        )
        expected.append(
            (*key, counts[0], counts[1], counts[2], counts[None], *mode_and_latest)
        )
    assert collect_sorted_rows(result_df) == expected
    assert collect_sorted_rows(
        spark.read.parquet(output.path("predictions")), *WINDOW_KEY
    ) == sorted(windows)


def test_processes_backlog_one_file_per_batch(spark, odd_dir, deliveries, output):
    *_, data_dir = deliveries(*FEEDS)
    progress_df = streams.stream_recording_progress(
        spark, data_dir, replace(output, files_per_batch=1)
    )
    assert storage.list_partition_values(spark, output.path("progress"), "batch") == [
        0,
        1,
    ]
    assert_same_table(progress_df, run_sql(odd_dir, streams_sql.RECORDING_PROGRESS))


def test_processing_time_trigger_keeps_ingesting_new_data(
    spark, odd_dir, deliveries, tmp_path
):
    input_batches = deliveries("ppg_samples")
    health_df = monitors.track_signal_health(
        stream_table(spark, next(input_batches), "ppg_samples")
    )
    table = StreamOutput(spark, f"{tmp_path}/output", "100 milliseconds").upsert(
        "health", health_df, monitors.HEALTH_KEY
    )
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        next(input_batches)
        query.processAllAvailable()
    finally:
        query.stop()
    assert table.changes.batches() == [0, 1]
    assert_same_table(table.read(), run_sql(odd_dir, streams_sql.SIGNAL_HEALTH))


def test_pairs_files_across_restart(spark, deliveries, output):
    for data_dir in deliveries("recording_files"):
        tables = uploads.ingest_uploads(data_dir, output)
    samples = odd_study.expected_fused_samples()
    assert_same_table(
        tables.samples.read().drop("batch"),
        make_arrow_table(FUSED_SAMPLES_SCHEMA, samples),
    )
    statuses = sorted(
        (path, status) for path, (status, _) in odd_study.BAD_FILES.items()
    )
    rejected = [
        (path, status)
        for path, status in statuses
        if status not in ("stray", "unpaired")
    ]
    assert (
        collect_sorted_rows(tables.quarantine.read(), "file_path", "reason") == rejected
    )

    expected = []
    for key in sorted({sample[:3] for sample in samples}):
        values = [sample[4:] for sample in samples if sample[:3] == key]
        null_and_zero_counts = sum(row.count(None) for row in values), sum(
            row[3] == 0 for row in values
        )
        expected.append(
            (
                *key,
                len(values),
                *null_and_zero_counts,
                day(25 if key in [(1, 0, 1), (4, 1, 1)] else 2),
            )
        )
    assert (
        collect_sorted_rows(streams.stream_file_ingest(spark, data_dir, output))
        == expected
    )


def test_streaming_from_directory_matches_streaming_from_table(
    spark, odd_dir, tmp_path
):
    write_files(tmp_path / "input store", odd_study.recording_files())
    from_directory_df, from_table_df = (
        streams.stream_file_ingest(spark, source_dir)
        for source_dir in (f"{tmp_path}/input store", odd_dir)
    )
    assert_same_table(from_directory_df, from_table_df)


def test_empty_upload_is_quarantined_and_state_excludes_file_content(
    spark, output, tmp_path
):
    contents = odd_study.make_subject_files(0)
    root = f"{tmp_path}/uploads"
    for upload in (
        {path: contents[path] for path in ("S1/rest1_acc.mat", "S1/step1_acc.mat")},
        {"S1/rest1_ppg.mat": b""},
    ):
        write_files(root, make_file_rows(upload))
        tables = uploads.ingest_uploads(root, output)
    write_files(
        root, make_file_rows({"S1/step1_ppg.mat": contents["S1/step1_ppg.mat"]})
    )
    uploads.ingest_uploads(root, output)

    quarantined_rows = collect_sorted_rows(
        tables.quarantine.read(), "batch", "file_path", "reason"
    )
    assert quarantined_rows == [
        (1, "S1/rest1_acc.mat", "bad_partner"),
        (1, "S1/rest1_ppg.mat", "empty"),
    ]
    assert collect_sorted_rows(
        tables.samples.read().select("batch", "label").distinct()
    ) == [(2, 2)]
    pending_df = spark.read.parquet(output.path("waiting"))
    assert collect_sorted_rows(pending_df, "batch", "activity") == [
        (0, "rest"),
        (0, "step"),
        (1, "step"),
    ]
    assert not {"binary", "array<double>"} & {dtype for _, dtype in pending_df.dtypes}
    assert not Path(output.root, "checkpoints/ingest/state").exists()


def test_only_first_valid_recording_of_new_subject_triggers_retraining(
    spark, workspace, output, tmp_path
):
    initial_files = odd_study.make_subject_files(0) | odd_study.make_subject_files(1)
    late_file = {"S1/step1_ppg.mat": initial_files.pop("S1/step1_ppg.mat")}
    settings = TrainingSettings(
        environment="Production", accuracy_threshold=0
    ).with_widths(2, 2, 2, 2)
    root = f"{tmp_path}/uploads"
    splits_df = splits.splits_from_lists(spark, [0], [], [1])
    # Deliberately corrupt uploads.
    corrupt_pair = {"S8/rest9_acc.mat": b"no matrix", "S8/rest9_ppg.mat": b"no matrix"}
    for contents in (
        initial_files,
        late_file | corrupt_pair,
        odd_study.make_subject_files(7),
    ):
        write_files(root, make_file_rows(contents))
        retraining_runs = uploads.retrain_on_new_subjects(
            root, splits_df, workspace, output, DatasetSettings(12, 6), settings
        )

    columns = (
        "batch",
        "data_version",
        "n_new_subjects",
        "n_train",
        "n_test",
        "model_version",
    )
    assert collect_sorted_rows(retraining_runs.read(), *columns) == [
        (0, 0, 2, 18, 27, 1),
        (2, 1, 1, 54, 27, 2),
    ]
    assert collect_sorted_rows(workspace.datasets.read(SUBJECT_INDEX)) == [
        (0, 27),
        (1, 27),
        (7, 27),
    ]
    assert collect_sorted_rows(workspace.registry.read(), "model_version", "stage") == [
        (1, "Archived"),
        (2, "Production"),
    ]


def test_study_uploads_trigger_single_release(spark, large_study_dir):
    (run,) = streams.stream_retrain_on_new_subjects(spark, large_study_dir).collect()
    assert (
        run.n_new_subjects > 0
        and run.n_test >= 100
        and run.accuracy >= 0.5
        and run.stage == "Staging"
    )


def test_upsert_table_preserves_all_keys_across_snapshots(spark, output, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    schema, expected = "key string, value int", {}
    table = UpsertTable(
        output.batch_table("table", make_dataframe(spark, schema, []).schema), ["key"]
    )
    for batch_id, changes in enumerate(
        [{"a": 1, "b": 1}, {"b": None}, {}, {"c": 3}, {"a": 4}]
    ):
        table.upsert(make_dataframe(spark, schema, changes.items()), batch_id)
        expected |= changes
        assert dict(collect_sorted_rows(table.read())) == expected
