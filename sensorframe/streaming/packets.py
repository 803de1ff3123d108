"""Packet serialization: a packet stores rows with the same key as one binary ``payload`` of NumPy records.

Stateful Python operators convert their input and output value by value through pandas. To reduce that overhead,
rows are exchanged as packets, which are packed and unpacked one Arrow batch at a time. Null doubles are encoded
as NaN; other columns must not contain nulls.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorframe.functions import arrow_lists
from sensorframe.functions.arrow_batches import deduplicate_positions, coalesce_batches

# Bounds the memory use of stateful operators, which batch packets by count and copy each batch several times.
MAX_PACKET_BYTES = 32 << 10
# Number of packets unpacked into each Arrow batch returned to Spark.
PACKETS_PER_UNPACK_BATCH = 16

_NUMPY_TYPES = {
    "double": "f8",
    "bigint": "i8",
    "int": "i4",
    "boolean": "?",
    "timestamp_ntz": "M8[us]",
}
_SPARK_TYPES = {np.dtype(code): name for name, code in _NUMPY_TYPES.items()}


def build_record_dtype(columns: Iterable[tuple[str, str]]) -> np.dtype:
    """Build a NumPy structured dtype from (column name, Spark type) pairs."""
    return np.dtype([(name, _NUMPY_TYPES[data_type]) for name, data_type in columns])


def pack_samples(samples: DataFrame, keys: Sequence[str], dtype: np.dtype) -> DataFrame:
    """Pack each partition's rows into packets by ``keys``, deduplicating on ``position`` within a packet.

    This is a map-side combine, used because a streaming query does not allow a ``groupBy`` at this point.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(batches):
            records = np.rec.fromarrays(
                [table[name].to_numpy() for name in dtype.names], dtype
            )
            groups, row_indices, group_ids = deduplicate_positions(table, keys)
            ranks = (
                np.arange(len(group_ids))
                - group_ids.searchsorted(np.arange(len(groups)))[group_ids]
            )
            starts = np.flatnonzero(ranks % _records_per_packet(dtype) == 0)
            offsets = (
                np.append(starts, len(group_ids)).astype(np.int32) * dtype.itemsize
            )
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(records.take(row_indices).tobytes()),
            ]
            payloads = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
            yield from groups.take(group_ids[starts]).append_column(
                "payload", payloads
            ).to_batches()

    schema = f"{key_columns_ddl(samples, keys)}, payload binary"
    return samples.select(*keys, *dtype.names).mapInArrow(pack_batches, schema)


def to_payloads(records: np.ndarray) -> list[bytes]:
    """Split records into payloads of at most ``MAX_PACKET_BYTES``, or one record each if a record exceeds that.

    Empty input yields one empty payload, because a stateful operator buffers state updates until it emits rows.
    """
    chunk_size = _records_per_packet(records.dtype)
    return [
        records[start : start + chunk_size].tobytes()
        for start in range(0, max(len(records), 1), chunk_size)
    ]


def unpack(packets: DataFrame, keys: Sequence[str], dtype: np.dtype) -> DataFrame:
    """Deserialize packets into one row per record, with ``keys`` first. Subarray fields become arrays of doubles."""

    def to_arrow_array(values: np.ndarray) -> pa.Array:
        return (
            arrow_lists.from_rows(list(values))
            if values.ndim > 1
            else pa.array(values.copy(), from_pandas=True)
        )

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PACKETS_PER_UNPACK_BATCH):
                chunk = batch.slice(start, PACKETS_PER_UNPACK_BATCH)
                payloads = [payload.as_buffer() for payload in chunk["payload"]]
                records = np.frombuffer(b"".join(payloads), dtype)
                packet_indices = np.arange(len(chunk)).repeat(
                    [len(payload) // dtype.itemsize for payload in payloads]
                )
                columns = [chunk[name].take(packet_indices) for name in keys]
                columns += [to_arrow_array(records[name]) for name in dtype.names]
                yield pa.record_batch(columns, names=[*keys, *dtype.names])

    spark_types = (
        "array<double>" if dtype[name].shape else _SPARK_TYPES[dtype[name]]
        for name in dtype.names
    )
    fields = (
        f"{name} {data_type}" for name, data_type in zip(dtype.names, spark_types)
    )
    return packets.mapInArrow(
        unpack_batches, ", ".join([key_columns_ddl(packets, keys), *fields])
    )


def key_columns_ddl(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return the DDL of the key columns, made nullable, for use as a schema prefix."""
    return rows.select(*keys).schema.toNullable().toDDL()


def _records_per_packet(dtype: np.dtype) -> int:
    return max(1, MAX_PACKET_BYTES // dtype.itemsize)
