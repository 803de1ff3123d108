"""Readers for the project's tables, each stored at ``<data_dir>/<name>.parquet`` as a single file or a folder."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sensorframe.operators.splits import with_split
from sensorframe.operators.versions import DatasetVersion, open_version
from sensorframe.schemas import TABLE_SCHEMAS, enforce_schema
from sensorframe.session import READ_DEFAULTS, apply_default_settings
from sensorframe.settings import LATEST


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, verify: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Spark returns null for declared columns that are missing from the files. Set ``verify`` to validate the stored
    schema first and fail instead.
    """
    apply_default_settings(spark, READ_DEFAULTS)
    path = table_path(data_dir, name)
    if verify:
        return enforce_schema(spark.read.parquet(path), TABLE_SCHEMAS[name])
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def read_feeds(
    spark: SparkSession, data_dir: str, *, verify: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the accelerometer and PPG feeds."""
    acc = read_table(spark, data_dir, "acc_samples", verify=verify)
    return acc, read_table(spark, data_dir, "ppg_samples", verify=verify)


def read_dataset(
    spark: SparkSession, data_dir: str, version: int | str | datetime = LATEST
) -> DatasetVersion:
    """Read a dataset version from the ``dataset_commits`` and ``dataset_examples`` tables; see ``open_version``."""
    commits, examples = (
        read_table(spark, data_dir, name)
        for name in ("dataset_commits", "dataset_examples")
    )
    return open_version(commits, examples, version)


def read_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version's examples with their split assignments from the ``subject_splits`` table."""
    return with_split(
        read_dataset(spark, data_dir).examples,
        read_table(spark, data_dir, "subject_splits"),
    )


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that accepts files of any age, at most ``files_per_batch`` per micro-batch."""
    apply_default_settings(spark, READ_DEFAULTS)
    # By default Spark skips new files modified over a week before the newest one, which can affect copied files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's existing and new Parquet files with its declared schema."""
    # The file source requires a plain path to be a folder. A single-alternative glob also works for a single file.
    escaped_dir = re.sub(r"([][{}*?\\])", r"\\\1", data_dir)
    return create_stream_reader(spark, TABLE_SCHEMAS[name], files_per_batch).parquet(
        f"{escaped_dir}/{{{name}.parquet}}"
    )


def stream_feeds(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the accelerometer and PPG feeds as streams."""
    acc = stream_table(spark, data_dir, "acc_samples", files_per_batch)
    return acc, stream_table(spark, data_dir, "ppg_samples", files_per_batch)
