"""Inventory of the input store, based on the file listing alone. File contents are never read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.labels import activity_to_label
from sensorframe.functions.parsing import parse_recording_path, parse_subject_folder
from sensorframe.operators.ordering import with_preceding_max
from sensorframe.schemas import CLASSES, RAW_RECORDING_KEY, SENSOR_CHANNELS


def parse_file_paths(files: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Add the recording key, ``label`` and ``sensor`` parsed from each path; null for unrecognized paths."""
    parsed = files.withColumns(parse_recording_path(F.col("file_path"), classes))
    return parsed.withColumn("label", activity_to_label(F.col("activity"), classes))


def recording_files(files: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Parse the file paths and keep only recognized recording files."""
    return parse_file_paths(files, classes).where("sensor IS NOT NULL")


def list_files(files: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """List every file with its size, its upload time and the recording it belongs to, if any."""
    recording_cols = ("subject_id", "activity", "label", "record_id", "sensor")
    return parse_file_paths(files, classes).select(
        "file_path", "size_bytes", "modified_at", *recording_cols
    )


def subjects_with_files(files: DataFrame) -> DataFrame:
    """Return the ``subject_id`` of every subject folder that contains a file of any type."""
    return (
        files.where(F.col("file_path").contains("/"))
        .select(
            parse_subject_folder(F.substring_index("file_path", "/", 1)).alias(
                "subject_id"
            )
        )
        .dropna()
        .distinct()
    )


def describe_subjects(files: DataFrame) -> DataFrame:
    """Return each subject folder's file count, size, last upload time and number of ids skipped just before it."""
    subject_id = F.col("subject_id")
    subject_stats = (
        files.groupBy(parse_subject_folder(F.col("folder")).alias("subject_id"))
        .agg(
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_upload"),
        )
        .where(subject_id.isNotNull())
    )
    return (
        with_preceding_max(subject_stats, "expected_id", subject_id + 1, ["subject_id"])
        .withColumn("n_skipped_before", subject_id - F.zeroifnull("expected_id"))
        .drop("expected_id")
    )


def pair_recordings(files: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Return one row per recording with its sensor paths, a ``paired`` flag and the time the pair was completed."""
    paths = [
        F.max(F.when(F.col("sensor") == sensor, F.col("file_path"))).alias(
            f"{sensor}_path"
        )
        for sensor in SENSOR_CHANNELS
    ]
    is_paired = F.count("*") == len(SENSOR_CHANNELS)
    return (
        recording_files(files, classes)
        .groupBy(*RAW_RECORDING_KEY)
        .agg(
            *paths,
            is_paired.alias("paired"),
            F.when(is_paired, F.max("modified_at")).alias("complete_at"),
        )
    )


def count_recordings(files: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Count paired and unpaired recordings per subject and class, and flag whether the pairs are numbered 1 to n."""
    matches_activity = F.col("activity") == F.col("own_activity")
    is_paired = F.col("paired")
    n_recordings = F.count_if(matches_activity & is_paired)
    max_record_id = F.max(
        F.when(matches_activity & is_paired, F.col("record_id")).otherwise(0)
    )
    return (
        pair_recordings(files, classes)
        .withColumnRenamed("activity", "own_activity")
        .withColumn("activity", F.explode(F.lit(list(classes))))
        .groupBy("subject_id", "activity")
        .agg(
            n_recordings.alias("n_recordings"),
            F.count_if(matches_activity & ~is_paired).alias("n_unpaired"),
            (max_record_id == n_recordings).alias("numbered_from_one"),
        )
    )
