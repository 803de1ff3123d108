"""Ingestion: convert recording files or sensor feeds to samples, and quarantine invalid recordings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import raise_on_invalid_rows
from sensorframe.operators import alignment, fusion, inventory
from sensorframe.schemas import CLASSES, FUSED_SAMPLES_SCHEMA, enforce_schema
from sensorframe.sources import decoding


def decode_sensor_files(
    files: DataFrame, sensor: str, report_path: str, classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Decode one sensor's files into samples, listing unreadable files and their ``reason`` at ``report_path``."""
    sensor_files = inventory.recording_files(files, classes).where(
        F.col("sensor") == sensor
    )
    decoded = decoding.decode_files(
        sensor_files, columns=decoding.FORMATS[sensor].columns
    )
    unreadable = decoded.files.where("fault IS NOT NULL")
    unreadable.select("file_path", F.col("fault").alias("reason")).write.parquet(
        report_path
    )
    return decoding.explode_sensor_samples(decoded.blocks)


def ingest_files(
    files: DataFrame,
    output_dir: str,
    classes: Sequence[str] = CLASSES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the ``quarantine`` and ``samples`` tables to ``output_dir``, and return the samples.

    The quarantine table lists each unpaired, unreadable or length-mismatched file with its reason. With ``strict``,
    any such file fails the job before samples are written.
    """
    decoded = decoding.decode_files(inventory.recording_files(files, classes))
    rejected = decoding.get_rejected_files(decoding.assign_file_status(decoded.files))
    quarantine = storage.write_table(rejected, f"{output_dir}/quarantine")
    if strict:
        raise_on_invalid_rows(quarantine, "some recording files cannot be fused")
    return storage.write_table(
        enforce_schema(decoding.fuse_samples(decoded.blocks), FUSED_SAMPLES_SCHEMA),
        f"{output_dir}/samples",
    )


def fuse_feeds(
    acc: DataFrame,
    ppg: DataFrame,
    report_path: str,
    classes: Sequence[str] = CLASSES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write a report of dropped recordings to ``report_path``, and return the fused samples of the rest.

    With ``strict``, the job fails if any recording in ``classes`` has mismatched sensor feeds.
    """
    recordings = alignment.align_recordings(acc, ppg, classes)
    dropped = storage.write_table(
        alignment.find_dropped_recordings(recordings), report_path
    )
    if strict:
        raise_on_invalid_rows(
            dropped.where("reason <> 'other_activity'"),
            "the sensors of some recordings do not match",
        )
    return fusion.fuse_samples(acc, ppg, classes, dropped)
