"""Column names, keys and schemas for the jobs' input and output tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from sensorframe.errors import SchemaError

# A label is the index of an activity in this tuple.
CLASSES = ("rest", "squat", "step")
N_CLASSES = len(CLASSES)

ACC_CHANNELS = ("acc_x", "acc_y", "acc_z")
PPG_CHANNELS = ("ppg",)
CHANNELS = ACC_CHANNELS + PPG_CHANNELS
SENSOR_CHANNELS = {"acc": ACC_CHANNELS, "ppg": PPG_CHANNELS}

SPLITS = ("train", "validation", "test")

# A recording is keyed by its raw activity string until it is labelled.
RAW_RECORDING_KEY = ("subject_id", "activity", "record_id")
RECORDING_KEY = ("subject_id", "label", "record_id")
BLOCK_KEY = (*RECORDING_KEY, "block")
WINDOW_KEY = (*RECORDING_KEY, "window_idx")

# Defaults for the sixteen training run settings, used when the logged value is null.
RUN_SETTING_DEFAULTS = {
    "epochs": "1",
    "learning_rate": "0.01",
    "train_subjects": "0-1-2-3",
    "validation_subjects": "4",
    "test_subjects": "5-6",
    "num_cell_dense1": "32",
    "num_cell_lstm1": "32",
    "num_cell_lstm2": "32",
    "num_cell_lstm3": "32",
    "dropout_rate": "0.01",
    "window_size": "1200",
    "overlap": "600",
    "environment": "Development",
    "accuracy_threshold": "0.3",
    "data_version": "latest",
    "classes": "rest-step-squat",
}

_SAMPLE_FIELDS = "subject_id bigint, activity string, record_id bigint, sample_idx bigint, sampled_at timestamp_ntz"
_CHANNEL_ARRAY_FIELDS = ", ".join(f"{channel} array<double>" for channel in CHANNELS)
_RUN_SETTING_FIELDS = ", ".join(f"{name} string" for name in RUN_SETTING_DEFAULTS)

TABLE_SCHEMAS = {
    "recording_files": (
        "file_path string, folder string, modified_at timestamp_ntz, size_bytes bigint, file_bytes binary"
    ),
    "acc_samples": f"{_SAMPLE_FIELDS}, acc_x double, acc_y double, acc_z double, received_at timestamp_ntz",
    "ppg_samples": f"{_SAMPLE_FIELDS}, ppg double, ppg_extra double, received_at timestamp_ntz",
    "subject_splits": "subject_id bigint, split_name string, list_pos bigint",
    "dataset_commits": (
        "data_version bigint, committed_at timestamp_ntz, window_size int, overlap int, classes array<string>"
    ),
    "dataset_examples": (
        f"example_id bigint, data_version bigint, subject_id bigint, label int, {_CHANNEL_ARRAY_FIELDS}"
    ),
    "model_weights": (
        "model_version bigint, layer string, tensor string, input_steps int, dims array<int>, "
        "weights array<double>"
    ),
    "training_runs": f"run_id bigint, model_name string, started_at timestamp_ntz, {_RUN_SETTING_FIELDS}",
    "run_predictions": (
        "run_id bigint, example_no bigint, subject_id bigint, label int, logits array<double>, "
        "scored_at timestamp_ntz"
    ),
    "run_checks": "run_id bigint, check_name string, outcome string, logged_at timestamp_ntz",
    "model_versions": (
        "model_name string, model_version bigint, stage string, run_id bigint, created_at timestamp_ntz"
    ),
}

FUSED_SAMPLES_SCHEMA = (
    "subject_id bigint, label int, record_id bigint, sample_idx bigint, "
    "acc_x double, acc_y double, acc_z double, ppg double"
)


def enforce_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order, raising ``SchemaError`` on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name} should be {dtype} but is {actual_types.get(name, 'absent')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df.select(*expected_types)
