"""DataFrame helpers for operators that pass through arbitrary input columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorframe.errors import SettingsError
from sensorframe.session import temporary_settings
from sensorframe.storage import checkpoint

# Number of string bytes or list elements that a task processes at a time. A single larger value is never split.
MAX_CHUNK_SIZE = 1 << 20


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        # Spark reads this setting when a DataFrame is created, so create a new one with select("*").
        return checkpoint(df.select("*"))


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raise ``SettingsError`` instead of truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SettingsError(f"there are more than {limit} {description}")
    return rows


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a fixed-size object with its class definition, so executors do not need the library installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def with_computed_columns(
    df: DataFrame,
    source_col: str,
    compute: Callable[[pa.Array], Sequence],
    computed_ddl: str,
    *,
    keep_source: bool = True,
) -> DataFrame:
    """Add or replace the columns defined by the schema ``computed_ddl``, without a shuffle.

    ``compute`` receives the string or list column ``source_col`` in chunks of bounded size and returns one array per
    computed column.
    """
    computed_schema = StructType.fromDDL(computed_ddl)
    arrow_types = to_arrow_schema(computed_schema).types
    dropped_cols = {name.lower() for name in computed_schema.names} | (
        set() if keep_source else {source_col.lower()}
    )
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in dropped_cols
    ]
    output_schema = StructType(
        [*(df.schema[i] for i in passthrough_indices), *computed_schema]
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, source_col):
                computed = [
                    pa.array(values, dtype)
                    for values, dtype in zip(
                        compute(chunk[source_col]), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    [*chunk.select(passthrough_indices).columns, *computed],
                    names=output_schema.names,
                )

    return df.mapInArrow(append_columns, output_schema)


def _split_batch(batch: pa.RecordBatch, source_col: str) -> Iterator[pa.RecordBatch]:
    length_func = (
        pc.list_value_length
        if pa.types.is_nested(batch[source_col].type)
        else pc.binary_length
    )
    sizes = length_func(batch[source_col]).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // MAX_CHUNK_SIZE, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)
