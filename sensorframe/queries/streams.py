"""Streaming jobs. Each job processes all available input and returns the contents of its output table.

``output`` sets the table and checkpoint location, which defaults to a new directory. Reuse a directory to resume
from its checkpoint and process only new rows. If ``output`` has an ``interval``, the job keeps running instead.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorframe import storage
from sensorframe.model.weights import from_table
from sensorframe.schemas import RAW_RECORDING_KEY
from sensorframe.settings import TrainingSettings
from sensorframe.sources.tables import read_table, stream_feeds, stream_table
from sensorframe.sources.workspace import Workspace
from sensorframe.streaming import monitors, sensors, uploads
from sensorframe.streaming.sinks import StreamOutput


def stream_file_ingest(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Fuse each recording once both its files are uploaded, and summarize the stored samples per recording."""
    return uploads.ingest_uploads(
        data_dir, output or _create_stream_output(spark)
    ).summarize()


def stream_fuse_sensors(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Join the accelerometer and PPG streams on recording and sample index."""
    output = output or _create_stream_output(spark)
    samples = sensors.stream_fused_samples(
        *stream_feeds(spark, data_dir, output.files_per_batch)
    )
    return output.append("samples", samples)


def stream_prepared_windows(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Emit each cleaned and normalized window once all its samples have arrived on both streams."""
    output = output or _create_stream_output(spark)
    windows = sensors.prepared_windows(
        *stream_feeds(spark, data_dir, output.files_per_batch)
    )
    return output.append("windows", windows)


def stream_activity_scoring(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Score each complete window with the latest saved model and maintain a running prediction per recording."""
    output = output or _create_stream_output(spark)
    model = from_table(read_table(spark, data_dir, "model_weights"))
    return sensors.score_live(
        *stream_feeds(spark, data_dir, output.files_per_batch), model, output
    ).read()


def stream_recording_progress(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Track each recording's ingestion progress and whether it is ready for preprocessing."""
    output = output or _create_stream_output(spark)
    progress = monitors.track_recording_progress(
        *stream_feeds(spark, data_dir, output.files_per_batch)
    )
    return output.upsert("progress", progress, RAW_RECORDING_KEY).read()


def stream_signal_health(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Track hourly counts of missing values, dropouts and late-arriving samples in the PPG stream."""
    output = output or _create_stream_output(spark)
    health = monitors.track_signal_health(
        stream_table(spark, data_dir, "ppg_samples", output.files_per_batch)
    )
    return output.upsert("signal_health", health, monitors.HEALTH_KEY).read()


def stream_run_accuracy(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Update each model's daily accuracy as predictions are logged, flagging days below the threshold."""
    output = output or _create_stream_output(spark)
    predictions = stream_table(
        spark, data_dir, "run_predictions", output.files_per_batch
    )
    daily_accuracy = monitors.track_daily_accuracy(
        predictions, read_table(spark, data_dir, "training_runs")
    )
    return output.upsert("daily_accuracy", daily_accuracy, monitors.ACCURACY_KEY).read()


def stream_retrain_on_new_subjects(
    spark: SparkSession, data_dir: str, output: StreamOutput | None = None
) -> DataFrame:
    """Publish, retrain and release to Staging whenever new subjects' files arrive. Return one row per retraining."""
    output = output or _create_stream_output(spark)
    workspace = Workspace(
        spark, output.root, model_versions=read_table(spark, data_dir, "model_versions")
    )
    subject_splits = read_table(spark, data_dir, "subject_splits")
    settings = TrainingSettings(environment="Staging")
    table = uploads.retrain_on_new_subjects(
        data_dir, subject_splits, workspace, output, training_settings=settings
    )
    return table.read()


def _create_stream_output(spark: SparkSession) -> StreamOutput:
    return StreamOutput(spark, storage.generate_temp_path(spark, "stream"))
