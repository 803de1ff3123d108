"""A workspace groups a project's dataset store, run log and model registry under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import UnknownVersionError
from sensorframe.model.weights import StoredModel, load_network
from sensorframe.settings import DatasetSettings
from sensorframe.sources.dataset_store import DatasetStore
from sensorframe.sources.registry import ModelRegistry
from sensorframe.sources.run_log import RunLog


class Workspace:
    """Access to the ``dataset``, ``runs`` and ``registry`` folders under ``root``.

    ``table_name`` prefixes the dataset's catalog tables. The registry is initialized from ``model_versions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_name: str | None = None,
        model_versions: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.datasets = DatasetStore(spark, f"{self.root}/dataset", table_name)
        self.log = RunLog(spark, f"{self.root}/runs")
        self.registry = ModelRegistry(spark, f"{self.root}/registry", model_versions)

    @classmethod
    def fresh(
        cls, spark: SparkSession, model_versions: DataFrame | None = None
    ) -> Workspace:
        """Create an empty workspace in the shared checkpoint directory, with unique catalog table names."""
        name = storage.generate_unique_name("activity")
        return cls(
            spark, f"{storage.get_checkpoint_dir(spark)}/{name}", name, model_versions
        )

    def released_model(self, model_name: str, stage: str | None = None) -> StoredModel:
        """Load the latest registered version of a model, optionally filtered by ``stage``."""
        versions = self.registry.read().where(F.col("model_name") == model_name)
        if stage is not None:
            versions = versions.where(F.col("stage") == stage)
        entry = versions.orderBy(F.desc("model_version")).first()
        if entry is None:
            raise UnknownVersionError(
                f"{model_name} has no {stage or 'registered'} version"
            )
        metadata = storage.read_json(
            self.spark, self.log.artifact_path(entry.run_id, "settings.json")
        )
        if metadata is None:
            raise UnknownVersionError(
                f"version {entry.model_version} of {model_name} was not trained in this workspace"
            )
        network = load_network(
            self.spark, self.log.artifact_path(entry.run_id, "weights")
        )
        return StoredModel(
            entry.model_version, network, DatasetSettings.from_note(metadata)
        )
