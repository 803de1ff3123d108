"""Bundling of consecutive samples into a single row to reduce shuffle overhead.

Spark sorts a task's rows before collecting them into sets, and a row per sample is mostly key and padding. A bundle
stores its start ``position`` and an array per channel. It always starts on a multiple of ``BUNDLE_SAMPLES`` and is
always complete, so duplicate deliveries produce identical bundles, and a set of them is as bounded as a set of samples.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from sensorframe.functions.arrow_batches import deduplicate_positions, coalesce_batches

BUNDLE_SAMPLES = 50


def can_bundle(samples: DataFrame) -> bool:
    """Return whether all columns are numeric or plain strings. Arrow cannot transfer or group some other types."""
    return all(
        isinstance(field.dataType, NumericType) or field.dataType == StringType()
        for field in samples.schema
    )


def bundle(
    samples: DataFrame, keys: Sequence[str], sample_col: str, bundle_col: str
) -> DataFrame:
    """Convert rows of ``keys``, ``position`` and channels to rows of ``keys`` and two structs, one of which is null.

    Samples that form a complete bundle within a task go into ``bundle_col``; each other sample into ``sample_col``.
    """
    channels = [
        field
        for field in samples.schema.toNullable()
        if field.name not in (*keys, "position")
    ]
    names = [field.name for field in channels]
    position = StructField("position", IntegerType())
    bundle_type = StructType(
        [
            position,
            *(StructField(field.name, ArrayType(field.dataType)) for field in channels),
        ]
    )

    def make_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            indices = _find_complete_bundles(table, keys)
            is_unbundled = np.ones(len(table), bool)
            is_unbundled[indices] = False
            unbundled = table.filter(is_unbundled)
            first_rows = table.take(indices[:, 0])
            sample_structs = pa.StructArray.from_arrays(
                _to_arrow_arrays(unbundled, ["position", *names]), ["position", *names]
            )
            offsets = np.arange(len(indices) + 1, dtype=np.int32) * BUNDLE_SAMPLES
            channel_arrays = [
                pa.ListArray.from_arrays(offsets, values)
                for values in _to_arrow_arrays(table.take(indices.ravel()), names)
            ]
            bundle_structs = pa.StructArray.from_arrays(
                [*_to_arrow_arrays(first_rows, ["position"]), *channel_arrays],
                ["position", *names],
            )
            columns = [*keys, sample_col, bundle_col]
            yield pa.record_batch(
                [
                    *_to_arrow_arrays(unbundled, keys),
                    sample_structs,
                    pa.nulls(len(unbundled), bundle_structs.type),
                ],
                names=columns,
            )
            yield pa.record_batch(
                [
                    *_to_arrow_arrays(first_rows, keys),
                    pa.nulls(len(first_rows), sample_structs.type),
                    bundle_structs,
                ],
                names=columns,
            )

    schema = (
        samples.select(*keys)
        .schema.toNullable()
        .add(sample_col, StructType([position, *channels]))
    )
    return samples.mapInArrow(make_bundles, schema.add(bundle_col, bundle_type))


def collect_samples(
    sample_col: str, bundle_col: str, channels: Sequence[str]
) -> Column:
    """Return an aggregate that reverses ``bundle``: a group's distinct samples as structs, sorted by position."""

    def unpack_bundle(packed: Column) -> Column:
        positions = F.sequence(
            packed["position"], packed["position"] + (BUNDLE_SAMPLES - 1)
        )
        return F.arrays_zip(
            positions.alias("position"),
            *(packed[name].alias(name) for name in channels),
        )

    def deduplicate_sorted(samples: Column) -> Column:
        # For structs, array_distinct would compare all pairs.
        return F.filter(
            samples, lambda sample, index: ~sample.eqNullSafe(F.get(samples, index - 1))
        )

    unpacked = F.flatten(
        F.transform(F.sort_array(F.collect_set(bundle_col)), unpack_bundle)
    )
    return F.transform(
        F.array(F.sort_array(F.concat(F.collect_set(sample_col), unpacked))),
        deduplicate_sorted,
    )[0]


def _find_complete_bundles(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the row indices of the table's complete bundles as a 2D array with one row per bundle."""
    _, row_indices, group_ids = deduplicate_positions(table, keys)
    positions = table["position"].fill_null(0).to_numpy()[row_indices]
    starts = np.flatnonzero(positions[: 1 - BUNDLE_SAMPLES] % BUNDLE_SAMPLES == 0)
    ends = starts + (BUNDLE_SAMPLES - 1)
    is_complete = (group_ids[ends] == group_ids[starts]) & (
        positions[ends] - positions[starts] == BUNDLE_SAMPLES - 1
    )
    return row_indices[starts[is_complete, None] + np.arange(BUNDLE_SAMPLES)]


def _to_arrow_arrays(table: pa.Table, names: Sequence[str]) -> list[pa.Array]:
    return [table[name].combine_chunks() for name in names]
