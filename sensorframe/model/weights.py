"""Network serialization to and from a ``model_weights`` table: one row per tensor, with values in row-major order."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import UnknownVersionError
from sensorframe.model.network import Network, check_size
from sensorframe.schemas import TABLE_SCHEMAS
from sensorframe.settings import DatasetSettings


@dataclass(frozen=True)
class StoredModel:
    """A saved network, its version, and the dataset settings used to build its training windows."""

    version: int
    network: Network
    settings: DatasetSettings = DatasetSettings()


def to_table(
    spark: SparkSession, network: Network, model_version: int = 0
) -> DataFrame:
    """Convert the network's tensors to a single-partition DataFrame."""
    rows = (
        {
            "model_version": model_version,
            **dict(zip(("layer", "tensor"), name.split(".", 1))),
            "input_steps": network.input_steps,
            "dims": tensor.shape,
            "weights": tensor.ravel(),
        }
        for name, tensor in network.tensors.items()
    )
    return storage.create_small_dataframe(
        spark, rows, TABLE_SCHEMAS["model_weights"]
    ).coalesce(1)


def from_table(weights: DataFrame, model_version: int | None = None) -> StoredModel:
    """Load one network from the table, by default the latest version. Its size is checked before it is collected."""
    version = F.col("model_version")
    model_info = (
        (weights if model_version is None else weights.where(version == model_version))
        .groupBy(version)
        .agg(F.sum(F.size("weights")).alias("n_weights"))
        .orderBy(version.desc())
        .first()
    )
    if model_info is None:
        raise UnknownVersionError("the table holds no such network")
    check_size(model_info.n_weights)
    rows = weights.where(version == model_info.model_version).collect()
    tensors = {
        f"{row.layer}.{row.tensor}": np.reshape(row.weights, row.dims) for row in rows
    }
    return StoredModel(model_info.model_version, Network(rows[0].input_steps, tensors))


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Atomically write the network as a standalone table."""
    storage.write_atomic(to_table(spark, network), path)


def load_network(spark: SparkSession, path: str) -> Network:
    """Load a network written by ``save_network``."""
    return from_table(
        spark.read.schema(TABLE_SCHEMAS["model_weights"]).parquet(path)
    ).network
