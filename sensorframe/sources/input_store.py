"""Read a root folder of uploaded files as an input store shaped like the ``recording_files`` table.

Spark's ``binaryFile`` source skips empty and hidden files, which an inventory must include, and holds the full
listing on the driver. Batch jobs therefore list folders on the executors, and the task that decodes a file fetches
its content from under ``root_uri``. The root must be a path shared by all executors, or a URI supported by Arrow's
file systems (``s3``, ``gs``, ``abfs``, ``hdfs``).
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import UTC, datetime
from functools import cache, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.session import task_count
from sensorframe.sources.tables import (
    read_table,
    create_stream_reader,
    stream_table,
    table_path,
)

ENTRIES_PER_BATCH = 4096

_LISTING_SCHEMA = (
    "file_path string, is_folder boolean, modified_at timestamp_ntz, size_bytes bigint"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def is_raw_file_root(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` holds raw uploaded files rather than the ``recording_files`` table."""
    return not storage.exists(spark, table_path(location, "recording_files"))


def open_input_store(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``recording_files`` table in ``location`` if it exists, otherwise list the files under ``location``."""
    if not is_raw_file_root(spark, location):
        return read_table(spark, location, "recording_files")
    return list_files_recursive(spark, location)


def stream_input_store(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read uploads as a stream; the streaming equivalent of ``open_input_store``."""
    if not is_raw_file_root(spark, location):
        return stream_table(spark, location, "recording_files", files_per_batch)
    return stream_files(spark, location, files_per_batch)


def list_files_recursive(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per file under ``root``, including empty and hidden files.

    The tree is listed breadth-first, with each level's folders distributed across all tasks. The listing is
    checkpointed, so every step of a job sees the same snapshot while uploads continue.
    """
    root, levels = _as_uri(root), []
    folders = storage.create_small_dataframe(
        spark, [{"file_path": "", "is_folder": True}], _LISTING_SCHEMA
    )
    while not folders.isEmpty():
        entries = folders.mapInArrow(
            lambda batches: _expand_folders(batches, root), _LISTING_SCHEMA
        )
        levels.append(
            storage.checkpoint(entries.repartition(task_count(spark), "file_path"))
        )
        folders = levels[-1].where("is_folder")
    files = reduce(DataFrame.union, levels).where("NOT is_folder")
    return files.select(
        "file_path",
        _top_level_folder(),
        "modified_at",
        "size_bytes",
        F.lit(root).alias("root_uri"),
    )


def stream_files(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the files under ``root`` as a stream of uploads. Empty and hidden files are skipped."""
    reader = create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    prefix = storage.qualify_path(spark, root).rstrip("/") + "/"
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (
        reader.load(root, recursiveFileLookup=True)
        .withColumn("file_path", F.substr("path", F.lit(len(prefix) + 1)))
        .select(
            "file_path",
            _top_level_folder(),
            F.timestamp_add(
                "MICROSECOND", F.unix_micros("modificationTime"), epoch
            ).alias("modified_at"),
            F.col("length").alias("size_bytes"),
            F.col("content").alias("file_bytes"),
        )
    )


def get_content_column(files: DataFrame) -> str:
    """Return the column that ``read_contents`` needs besides ``file_path``: the inline bytes or the root URI."""
    return "file_bytes" if "file_bytes" in files.columns else "root_uri"


def read_contents(files: pa.RecordBatch) -> Iterator[bytes | None]:
    """Yield each file's content, or None if the file is missing or access is denied. Runs on executors.

    Any other storage error may be transient, so it fails the task and lets Spark retry.
    """
    if "file_bytes" in files.schema.names:
        yield from (content.as_py() for content in files["file_bytes"])
        return
    resolve_filesystem = cache(fs.FileSystem.from_uri)
    for root, path in zip(
        files["root_uri"].to_pylist(), files["file_path"].to_pylist()
    ):
        filesystem, base_path = resolve_filesystem(root)
        location, content = posixpath.join(base_path, path), None
        with suppress(FileNotFoundError, PermissionError), filesystem.open_input_file(
            location
        ) as file:
            content = file.read()
        yield content


def _top_level_folder() -> Column:
    return F.when(
        F.col("file_path").contains("/"), F.substring_index("file_path", "/", 1)
    ).alias("folder")


def _expand_folders(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Replace each folder with its direct children, in batches of bounded size."""
    filesystem, base_path = fs.FileSystem.from_uri(root)
    for batch in batches:
        entries = (
            (posixpath.join(folder, name), *metadata)
            for folder in batch["file_path"].to_pylist()
            for name, *metadata in _iter_folder_entries(
                filesystem, posixpath.join(base_path, folder)
            )
        )
        for chunk in batched(entries, ENTRIES_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), schema=batch.schema)


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str
) -> Iterator[tuple[str, bool, datetime | None, int | None]]:
    """Yield ``(name, is_folder, modified_at, size_bytes)`` for each entry.

    Arrow loads a folder's full listing at once, so locally mounted folders are streamed with ``os.scandir``.
    """
    if not isinstance(filesystem, fs.LocalFileSystem):
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            yield entry.base_name, entry.type == fs.FileType.Directory, entry.mtime, entry.size
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                entry_stat = entry.stat()
                yield entry.name, entry.is_dir(), datetime.fromtimestamp(
                    entry_stat.st_mtime, UTC
                ), entry_stat.st_size


def _as_uri(root: str) -> str:
    if re.match(r"[a-z][a-z0-9]+:/", root):
        return re.sub(r"^s3[an]:", "s3:", root)
    return "file://" + quote(os.path.abspath(root))
