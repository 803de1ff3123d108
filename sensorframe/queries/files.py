"""Queries over the input store. ``data_dir`` holds the ``recording_files`` table, or is the raw files' root directory.

A recording file's path is ``S<n>/<activity><r>_<sensor>.mat``: record ``r`` of subject ``n - 1``, from the
accelerometer (``acc``) or the PPG sensor (``ppg``). Files that do not match this pattern belong to no recording.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorframe import storage
from sensorframe.operators import inventory
from sensorframe.plans import ingestion
from sensorframe.sources import decoding
from sensorframe.sources.input_store import open_input_store


def list_input_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the input store with the recording it belongs to, if any."""
    return inventory.list_files(open_input_store(spark, data_dir))


def discover_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the subjects that have a folder, with upload statistics and gaps in the subject ID sequence."""
    return inventory.describe_subjects(open_input_store(spark, data_dir))


def pair_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each recording's accelerometer and PPG files, flagging incomplete pairs."""
    return inventory.pair_recordings(open_input_store(spark, data_dir))


def count_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recordings per subject and class, including empty classes, and flag gaps in the record IDs."""
    return inventory.count_recordings(open_input_store(spark, data_dir))


def validate_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation status so bad uploads can be fixed. Write failures to a quarantine table."""
    validation_results = storage.checkpoint(
        decoding.validate_files(open_input_store(spark, data_dir))
    )
    validation_results.where("status <> 'ok'").write.parquet(
        storage.generate_temp_path(spark, "quarantine")
    )
    return validation_results


def decode_acc_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode accelerometer files into samples. List unreadable files in a report table."""
    report_path = storage.generate_temp_path(spark, "unreadable_acc_files")
    return ingestion.decode_sensor_files(
        open_input_store(spark, data_dir), "acc", report_path
    )


def decode_ppg_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode PPG files with at least two columns into samples. List unreadable files in a report table."""
    report_path = storage.generate_temp_path(spark, "unreadable_ppg_files")
    return ingestion.decode_sensor_files(
        open_input_store(spark, data_dir), "ppg", report_path
    )


def ingest_recording_files(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Write and return the fused, labelled samples of valid recordings, and quarantine invalid recordings.

    With ``strict``, fail if any recording is unpaired, is unreadable or has mismatched sensor sample counts.
    """
    output_dir = storage.generate_temp_path(spark, "ingest")
    return ingestion.ingest_files(
        open_input_store(spark, data_dir), output_dir, strict=strict
    )
