"""Persistent storage for the model registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe import storage
from sensorframe.schemas import TABLE_SCHEMAS, enforce_schema

_SCHEMA = TABLE_SCHEMAS["model_versions"]


class ModelRegistry:
    """A ``model_versions`` table under ``root``. Each change is written atomically as a new revision.

    Before the first change, reads return ``initial`` (which is never modified), or an empty table if it is not given.
    """

    def __init__(
        self, spark: SparkSession, root: str, initial: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = (
            storage.create_small_dataframe(spark, [], _SCHEMA)
            if initial is None
            else initial
        )

    def revisions(self) -> list[int]:
        """Return the stored revision numbers in ascending order, starting at 0."""
        return storage.list_partition_values(self.spark, self.root, "revision")

    def read(self) -> DataFrame:
        """Return the current model versions."""
        revisions = self.revisions()
        if not revisions:
            return self.initial
        return self.spark.read.schema(_SCHEMA).parquet(
            f"{self.root}/revision={revisions[-1]}"
        )

    def replace(self, versions: DataFrame) -> DataFrame:
        """Write ``versions`` as the next revision and read it back."""
        revision = max(self.revisions(), default=-1) + 1
        storage.write_atomic(
            enforce_schema(versions, _SCHEMA), f"{self.root}/revision={revision}"
        )
        return self.read()
