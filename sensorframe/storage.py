"""Utilities for shared cluster storage, reliable checkpoints and write-once outputs.

Nothing here overwrites or deletes data. An output is written to a unique hidden path and renamed on completion,
so readers never see partial output and a restarted job can tell which outputs are complete.
"""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.errors import SettingsError
from sensorframe.session import is_local


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="sensorframe-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for folders and catalog tables."""
    return f"{prefix}_{uuid.uuid4().hex}"


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the checkpoint directory, for jobs with no configured output location."""
    return f"{get_checkpoint_dir(spark)}/{generate_unique_name(purpose)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory so they survive executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def with_shuffle_reuse(rows: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame that reuses its upstream shuffle output across actions.

    Only the shuffle files are stored. If an executor is lost, its shuffle output is recomputed.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows on the driver, such as settings or a network's tensors."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_atomic(rows: DataFrame, path: str) -> None:
    """Write a new Parquet table atomically. Fails if ``path`` already exists."""
    staging_path = _pending(path)
    rows.write.parquet(staging_path)
    _rename(rows.sparkSession, staging_path, path)


def write_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Return the table at ``path``, first writing ``rows`` to it if it does not exist."""
    if not exists(rows.sparkSession, path):
        write_atomic(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_note(spark: SparkSession, path: str, note: Mapping[str, Any]) -> None:
    """Write a small JSON file atomically. Fails if ``path`` already exists."""
    staging_path = _pending(path)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, staging_path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(json.dumps(note, indent=2).encode())
    finally:
        stream.close()
    _rename(spark, staging_path, path)


def read_json(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON file written by ``write_note``, or return None if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if ``path`` is not a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.getFileStatus(hadoop_path).getLen()
        if filesystem.isFile(hadoop_path)
        else None
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified (absolute, with its scheme), as required by the catalog."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_partition_values(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Return the integer values of the ``<prefix>=<n>`` partitions in ``folder``, in ascending order."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    name_parts = (
        entry.getPath().getName().partition("=")
        for entry in filesystem.listStatus(hadoop_path)
    )
    return sorted(int(value) for key, _, value in name_parts if key == prefix)


def _pending(path: str) -> str:
    # Spark's readers skip names that start with an underscore.
    return posixpath.join(
        posixpath.dirname(path.rstrip("/")), generate_unique_name("_pending")
    )


def _rename(spark: SparkSession, pending: str, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    if not filesystem.rename(_resolve_hadoop_path(spark, pending)[1], hadoop_path):
        raise OSError(f"could not rename {pending} to {path}")


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
