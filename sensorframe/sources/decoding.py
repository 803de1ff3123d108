"""Decode recording files into validation results, samples and windows.

A job decodes each file once, producing its validation result and its blocks. The two sensors are joined by shuffling
those blocks, so a long recording is processed in parallel as soon as its file is decoded. An invalid file yields no
blocks and never fails a job. ``parsed_files`` below refers to the output of ``inventory.recording_files``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.functions.integers import div
from sensorframe.operators.blocks import BlockLayout, extract_windows, unpack_blocks
from sensorframe.operators.inventory import parse_file_paths, recording_files
from sensorframe.schemas import (
    ACC_CHANNELS,
    BLOCK_KEY,
    CHANNELS,
    CLASSES,
    PPG_CHANNELS,
    RAW_RECORDING_KEY,
    RECORDING_KEY,
)
from sensorframe.settings import Windowing
from sensorframe.sources.input_store import get_content_column, read_contents
from sensorframe.sources.matfile import CorruptFileError, read_matrix
from sensorframe.storage import checkpoint

BLOCKS_PER_BATCH = 64


@dataclass(frozen=True)
class SensorFormat:
    """Expected layout of the matrix in a sensor's file, with one row per sample."""

    variable: str
    columns: tuple[str, ...]
    allows_more_columns: bool

    def load(self, content: bytes | None) -> tuple[np.ndarray | None, str | None]:
        """Parse the file content and return ``(matrix, fault)``, either of which may be None."""
        if content is None:
            return None, "unavailable"
        if not content:
            return None, "empty"
        try:
            matrix = read_matrix(content, self.variable)
        except CorruptFileError:
            return None, "corrupt"
        if matrix is None:
            return None, "no_matrix"
        n_extra_columns = matrix.shape[1] - len(self.columns)
        has_valid_columns = (
            n_extra_columns >= 0 if self.allows_more_columns else n_extra_columns == 0
        )
        return matrix, None if has_valid_columns else "wrong_columns"


FORMATS = {
    "acc": SensorFormat("ACC", ("time_ms", *ACC_CHANNELS), allows_more_columns=False),
    "ppg": SensorFormat("PPG", ("time_ms", *PPG_CHANNELS), allows_more_columns=True),
}


@dataclass(frozen=True)
class DecodedFiles:
    """Checkpointed result of one decoding pass, matching the outputs of ``inspect_files`` and ``decode_blocks``."""

    files: DataFrame
    blocks: DataFrame


def inspect_files(parsed_files: DataFrame) -> DataFrame:
    """Replace each recording file's content with its file-level ``fault``, ``n_rows`` and ``n_columns``."""
    return _decode(parsed_files, BlockLayout(), ()).drop("block")


def decode_blocks(parsed_files: DataFrame, layout: BlockLayout) -> DataFrame:
    """Decode readable files into blocks, each with its file's ``n_rows`` and its sensor's channels."""
    return _select_blocks(_decode(parsed_files, layout, CHANNELS), CHANNELS)


def decode_files(
    parsed_files: DataFrame,
    layout: BlockLayout = BlockLayout(),
    columns: Sequence[str] = CHANNELS,
) -> DecodedFiles:
    """Fetch and decode each file once, for jobs that need both validation results and blocks."""
    decoded = checkpoint(_decode(parsed_files, layout, columns))
    return DecodedFiles(
        decoded.where("block IS NULL").drop("block", *columns),
        _select_blocks(decoded, columns),
    )


def assign_file_status(inspected_files: DataFrame) -> DataFrame:
    """Add a ``status`` to the output of ``inspect_files``, taking the paired sensor's file into account."""
    recording_window = Window.partitionBy(*RECORDING_KEY)
    fault = F.col("fault")
    status = (
        F.when(fault.isNotNull(), fault)
        .when(F.count("*").over(recording_window) == 1, "unpaired")
        .when(F.count(fault).over(recording_window) > 0, "bad_partner")
        .when(
            F.min("n_rows").over(recording_window)
            < F.max("n_rows").over(recording_window),
            "unequal_length",
        )
        .otherwise("ok")
    )
    return inspected_files.withColumn("status", status)


def validate_files(files: DataFrame, classes: Sequence[str] = CLASSES) -> DataFrame:
    """Return each file's ``status`` and matrix shape. Unrecognized files are marked ``stray`` and not opened."""
    unrecognized = (
        parse_file_paths(files, classes)
        .where("sensor IS NULL")
        .select("file_path", F.lit("stray").alias("status"))
    )
    file_statuses = assign_file_status(inspect_files(recording_files(files, classes)))
    results = file_statuses.select("file_path", "status", "n_rows", "n_columns")
    return results.unionByName(unrecognized, allowMissingColumns=True)


def get_rejected_files(file_statuses: DataFrame) -> DataFrame:
    """The rows of ``judge_files`` that cannot be fused, each with its ``reason``."""
    metadata_columns = (
        "file_path",
        *RAW_RECORDING_KEY,
        "sensor",
        "n_rows",
        "n_columns",
    )
    return file_statuses.where("status <> 'ok'").select(
        *metadata_columns, F.col("status").alias("reason")
    )


def window_spans(file_statuses: DataFrame, windowing: Windowing) -> DataFrame:
    """Return ``first_window`` and ``n_windows`` for each valid recording from ``assign_file_status``."""
    n_extra_rows = F.col("n_rows") - windowing.size
    eligible_recordings = file_statuses.where("status = 'ok' AND sensor = 'acc'").where(
        n_extra_rows >= 0
    )
    n_windows = div(n_extra_rows, windowing.stride) + 1
    return eligible_recordings.select(
        *RECORDING_KEY, F.lit(0).alias("first_window"), n_windows.alias("n_windows")
    )


def explode_sensor_samples(blocks: DataFrame) -> DataFrame:
    """Explode one sensor's default-layout blocks into one row per sample, repartitioning long files across tasks."""
    repartitioned = blocks.drop("label", "n_rows").repartition(
        *RAW_RECORDING_KEY, "block"
    )
    return unpack_blocks(
        _with_positions(repartitioned), RAW_RECORDING_KEY, BlockLayout()
    )


def fuse_blocks(blocks: DataFrame) -> DataFrame:
    """Merge ``decode_blocks`` output into four-channel blocks, for recordings with two valid, equal-length files."""
    # Every block carries its file's row count, so a length mismatch drops all blocks of the recording.
    is_matched = (F.count("*") == len(FORMATS)) & (F.min("n_rows") == F.max("n_rows"))
    fused = (
        # Map-side aggregation would not reduce the data, so repartition first and aggregate after the shuffle.
        blocks.repartition(*BLOCK_KEY)
        .groupBy(*BLOCK_KEY)
        .agg(
            is_matched.alias("matched"),
            *(F.first(name, ignorenulls=True).alias(name) for name in CHANNELS),
        )
        .where("matched")
        .drop("matched")
    )
    return _with_positions(fused)


def fuse_samples(blocks: DataFrame) -> DataFrame:
    """Apply ``fuse_blocks`` to default-layout blocks and return one labelled row per sample."""
    return unpack_blocks(fuse_blocks(blocks), RECORDING_KEY, BlockLayout())


def fuse_windows(
    parsed_files: DataFrame, windowing: Windowing = Windowing()
) -> DataFrame:
    """Return one row per complete window of the recordings from ``fuse_blocks``, without repairing values."""
    blocks = decode_blocks(parsed_files, BlockLayout.for_windows(windowing))
    return extract_windows(fuse_blocks(blocks), RECORDING_KEY, windowing)


def _with_positions(blocks: DataFrame) -> DataFrame:
    # Samples in a file are contiguous, so a block's positions are sequential from 0.
    return blocks.withColumn(
        "positions", F.sequence(F.lit(0), F.size(blocks.columns[-1]) - 1)
    )


def _select_blocks(decoded: DataFrame, columns: Sequence[str]) -> DataFrame:
    return decoded.where("block IS NOT NULL").select(
        *RAW_RECORDING_KEY, "label", "block", "n_rows", *columns
    )


def _decode(
    parsed_files: DataFrame, layout: BlockLayout, columns: Sequence[str]
) -> DataFrame:
    """Emit a metadata row (null ``block``) per file, plus block rows if it is readable and ``columns`` is non-empty."""
    content_column = get_content_column(parsed_files)
    metadata_fields = ["fault string", "n_rows bigint", "n_columns int", "block bigint"]
    added_schema = StructType.fromDDL(
        ", ".join([*metadata_fields, *(f"{name} array<double>" for name in columns)])
    )
    added_type = pa.struct(to_arrow_schema(added_schema))

    def iter_decoded_rows(files: pa.RecordBatch) -> Iterator[dict]:
        for file_idx, (sensor, content) in enumerate(
            zip(files["sensor"].to_pylist(), read_contents(files))
        ):
            (matrix, fault), column_names = (
                FORMATS[sensor].load(content),
                FORMATS[sensor].columns,
            )
            metadata = {"file": file_idx, "fault": fault}
            if matrix is not None:
                metadata |= {
                    "n_rows": len(matrix),
                    "n_columns": matrix.shape[1] if matrix.shape[1] < 2**31 else None,
                }
            yield metadata
            for block_idx, start in enumerate(
                range(0, len(matrix), layout.length) if columns and not fault else ()
            ):
                values = matrix[
                    start : start + layout.length + layout.after, : len(column_names)
                ].T.astype(float)
                values[np.isinf(values)] = np.nan
                yield {
                    **metadata,
                    "block": block_idx,
                    **dict(zip(column_names, values)),
                }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batched(iter_decoded_rows(batch), BLOCKS_PER_BATCH):
                files = batch.drop_columns(content_column).take(
                    [row["file"] for row in rows]
                )
                # from_pandas converts NaN to null.
                added_arrays = pa.array(rows, added_type, from_pandas=True).flatten()
                yield pa.record_batch(
                    [*files.columns, *added_arrays],
                    names=[*files.schema.names, *added_schema.names],
                )

    return parsed_files.mapInArrow(
        decode_batches,
        StructType([*parsed_files.drop(content_column).schema, *added_schema]),
    )
