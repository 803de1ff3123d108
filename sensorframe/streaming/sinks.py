"""Streaming Parquet sinks with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sensorframe import storage
from sensorframe.session import (
    SHUFFLE_PARTITIONS,
    get_overrides_if_unset,
    task_count,
    temporary_settings,
    get_unset_defaults,
)

STATE_DEFAULTS = {
    # State grows with the number of recordings, so keep it on disk and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These override the library's batch defaults, but never a value set by the user.
ARROW_DEFAULTS = {
    # A stateful Python operator buffers this many rows regardless of size, and each row here is a whole packet.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "128",
    # Disable the byte limit: batches this small do not need it, and checking it costs more than converting a sample.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

# Number of micro-batches between full snapshots of an upsert table. Limits how many partitions readers must merge.
SNAPSHOT_EVERY = 16

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class BatchTable:
    """A table with one atomically written partition per micro-batch. Writes are idempotent on replay."""

    spark: SparkSession
    path: str
    schema: StructType

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of a micro-batch."""
        if storage.exists(self.spark, self._folder(batch_id)):
            # Force evaluation, because the stream commits a batch's state only after its rows are computed.
            rows.write.format("noop").mode("append").save()
        else:
            storage.write_atomic(rows, self._folder(batch_id))

    def batches(self) -> list[int]:
        """Return the IDs of the stored micro-batches."""
        return storage.list_partition_values(self.spark, self.path, "batch")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given micro-batches (all by default), including the ``batch`` partition column."""
        paths = [self.path] if batch_ids is None else list(map(self._folder, batch_ids))
        schema = f"{self.schema.toDDL()}, batch bigint"
        if not paths or not storage.exists(self.spark, self.path):
            return storage.create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Micro-batches write their changed rows, and reads return the latest row per key."""

    changes: BatchTable
    keys: Sequence[str]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of a micro-batch."""
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            existing_rows = self.changes.read(
                range(batch_id - SNAPSHOT_EVERY, batch_id)
            )
            rows = self._latest(
                existing_rows.unionByName(rows.withColumn("batch", F.lit(batch_id)))
            )
        self.changes.add(rows, batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        last_id = max(self.changes.batches(), default=None)
        return self._latest(
            self.changes.read(
                []
                if last_id is None
                else range(last_id - last_id % SNAPSHOT_EVERY, last_id + 1)
            )
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in self.changes.schema.names if name not in self.keys
        ]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*value_columns), "batch").alias("latest")
        )
        return latest.select(*self.keys, "latest.*")


@dataclass(frozen=True)
class StreamOutput:
    """The output directory for a streaming job's tables and checkpoints. Reusing it resumes the job.

    Without an ``interval``, each query processes the available data and the call blocks until it finishes. With
    one, such as ``"1 minute"``, queries keep running in the background. ``files_per_batch`` is only a rate limit:
    every file is still processed, and interrupting a long backfill loses at most one micro-batch of progress.
    """

    spark: SparkSession
    root: str
    interval: str | None = None
    files_per_batch: int | None = FILES_PER_BATCH

    def path(self, name: str) -> str:
        """Return the path of the table ``name``."""
        return f"{self.root}/{name}"

    def batch_table(self, name: str, schema: StructType) -> BatchTable:
        """Return a table for use in an ``each_batch`` callback."""
        return BatchTable(self.spark, self.path(name), schema.toNullable())

    def append(self, name: str, stream: DataFrame) -> DataFrame:
        """Append the stream to a Parquet table and return the table's current contents."""
        self._start(
            name, stream.writeStream.format("parquet").option("path", self.path(name))
        )
        return self.spark.read.schema(stream.schema).parquet(self.path(name))

    def upsert(
        self, name: str, aggregates: DataFrame, keys: Sequence[str]
    ) -> UpsertTable:
        """Upsert a streaming aggregation into a table keyed by ``keys``."""
        table = UpsertTable(self.batch_table(name, aggregates.schema), keys)
        self._start(
            name, aggregates.writeStream.outputMode("update").foreachBatch(table.upsert)
        )
        return table

    def each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        self._start(name, stream.writeStream.foreachBatch(process_batch))

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        writer = writer.option("checkpointLocation", f"{self.root}/checkpoints/{name}")
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        # A stateful query's partition count is fixed on first start, and Spark never coalesces the partitions.
        shuffle_conf = {SHUFFLE_PARTITIONS: str(task_count(self.spark))}
        arrow_conf = get_overrides_if_unset(self.spark, ARROW_DEFAULTS)
        # The query copies the session settings at startup, so they can be restored afterwards.
        with temporary_settings(
            self.spark,
            get_unset_defaults(self.spark, STATE_DEFAULTS | shuffle_conf) | arrow_conf,
        ):
            query = writer.start()
        if self.interval is None:
            query.awaitTermination()
