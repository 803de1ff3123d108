"""Tests that every query expressible in SQL matches its reference SQL on the study, edge-case and empty tables."""

import pytest

from sensorframe.queries import (
    balance,
    balance_sql,
    datasets,
    datasets_sql,
    feeds,
    feeds_sql,
    files,
    files_sql,
    jobs,
    models,
    models_sql,
    runs,
    runs_sql,
    streams,
    streams_sql,
    windows,
    windows_sql,
)
from tests.support.tables import assert_same_table, run_sql

REFERENCE_SQL = {
    files.list_input_store: files_sql.INPUT_LISTING,
    files.discover_subjects: files_sql.SUBJECT_FOLDERS,
    files.pair_recording_files: files_sql.RECORDING_PAIRS,
    files.count_recordings: files_sql.RECORDING_COUNTS,
    feeds.fuse_sensors: feeds_sql.FUSED_SAMPLES,
    feeds.audit_sensor_alignment: feeds_sql.SENSOR_ALIGNMENT,
    feeds.lost_sample_ranges: feeds_sql.LOST_RANGES,
    feeds.count_fused_samples: feeds_sql.CORPUS_SIZE,
    feeds.clean_whole_recordings: feeds_sql.CLEAN_RECORDINGS,
    feeds.signal_dropout_stretches: feeds_sql.DROPOUT_STRETCHES,
    windows.segment_windows: windows_sql.RAW_WINDOWS,
    windows.repair_missing_values: windows_sql.FILLED_WINDOWS,
    windows.repair_pulse_zeros: windows_sql.PULSE_WITHOUT_ZEROS,
    windows.repair_acc_spikes: windows_sql.ACC_WITHOUT_SPIKES,
    windows.clean_windows: windows_sql.CLEAN_WINDOWS,
    windows.center_acc_windows: windows_sql.CENTERED_ACC,
    windows.standardize_pulse_windows: windows_sql.STANDARDIZED_PULSE,
    windows.prepare_windows: windows_sql.PREPARED_WINDOWS,
    windows.repair_report: windows_sql.REPAIR_COUNTS,
    balance.count_windows: balance_sql.WINDOW_COUNTS,
    balance.window_yield_by_setting: balance_sql.WINDOW_YIELD,
    balance.class_balance_plan: balance_sql.BALANCE_PLAN,
    balance.check_majority_class: balance_sql.MAJORITY_CHECK,
    balance.oversample_windows: balance_sql.OVERSAMPLED_WINDOWS,
    balance.subject_index_with_offsets: balance_sql.SUBJECT_OFFSETS,
    jobs.preprocess_sample_feed: balance_sql.BALANCED_DATASET,
    datasets.dataset_history: datasets_sql.VERSION_HISTORY,
    datasets.read_dataset_as_of: datasets_sql.EXAMPLES_AS_OF,
    datasets.diff_dataset_versions: datasets_sql.VERSION_DIFFERENCE,
    datasets.check_example_shapes: datasets_sql.EXAMPLE_FAULT_COUNTS,
    datasets.publish_dataset_versions: datasets_sql.PUBLISHED_VERSIONS,
    datasets.export_wide_table: datasets_sql.WIDE_CELLS,
    datasets.assign_subject_splits: datasets_sql.SUBJECT_SPLITS,
    datasets.migrate_dataset_store: datasets_sql.MIGRATED_VERSIONS,
    datasets.validate_split_lists: datasets_sql.LIST_PROBLEMS,
    datasets.split_examples: datasets_sql.SPLIT_ROWS,
    datasets.split_shapes: datasets_sql.SPLIT_SHAPES,
    datasets.head_examples: datasets_sql.HEAD_EXAMPLES,
    models.recalibrate_batch_norm: models_sql.NORMALIZATION_STATISTICS,
    models.model_check_report: models_sql.MODEL_CHECKS,
    runs.resolve_run_data_versions: runs_sql.RUN_DATA_VERSIONS,
    runs.validate_run_settings: runs_sql.SETTING_PROBLEMS,
    runs.run_split_sizes: runs_sql.RUN_SPLIT_SIZES,
    runs.log_run_params: runs_sql.RUN_PARAMS,
    runs.predicted_classes: runs_sql.PREDICTED_CLASSES,
    runs.log_run_metrics: runs_sql.RUN_METRICS,
    runs.run_cross_entropy: runs_sql.RUN_LOSS,
    runs.run_confusion_matrix: runs_sql.CONFUSION_MATRIX,
    runs.subject_accuracy: runs_sql.SUBJECT_ACCURACY,
    runs.quality_gate: runs_sql.QUALITY_GATE,
    runs.release_logged_runs: runs_sql.RELEASED_REGISTRY,
    runs.promote_latest_versions: runs_sql.PROMOTED_STAGES,
    runs.latest_versus_production: runs_sql.LATEST_VERSUS_PRODUCTION,
    runs.audit_model_registry: runs_sql.REGISTRY_PROBLEMS,
    runs.trace_subject_lineage: runs_sql.SUBJECT_LINEAGE,
    streams.stream_fuse_sensors: streams_sql.MATCHED_SAMPLES,
    streams.stream_prepared_windows: streams_sql.COMPLETED_WINDOWS,
    streams.stream_recording_progress: streams_sql.RECORDING_PROGRESS,
    streams.stream_signal_health: streams_sql.SIGNAL_HEALTH,
    streams.stream_run_accuracy: streams_sql.DAILY_ACCURACY,
}


@pytest.mark.parametrize("tables", ["study_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_table(query(spark, data_dir), run_sql(data_dir, REFERENCE_SQL[query]))
