"""End-to-end workflow in one workspace: list the input files, preprocess, train and release."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.model.scoring import predict
from sensorframe.operators import inventory
from sensorframe.operators.examples import repartition_if_small
from sensorframe.operators.splits import with_split
from sensorframe.plans.preprocessing import preprocess_files
from sensorframe.plans.training import TrainingRun, derive_run_id, train_and_release
from sensorframe.schemas import SPLITS
from sensorframe.settings import DatasetSettings, TrainingSettings
from sensorframe.sources.workspace import Workspace


def run_workflow(
    files: DataFrame,
    subject_splits: DataFrame,
    workspace: Workspace,
    dataset_settings: DatasetSettings = DatasetSettings(),
    training_settings: TrainingSettings = TrainingSettings(),
    run_key: str | None = None,
    **training_options: Any,
) -> TrainingRun:
    """Save a listing of ``files``, publish a dataset version from them, then train and release a model.

    Training reads only the published tables; ``training_options`` are passed to ``train_and_release``. Restarting
    with the same ``run_key`` skips completed jobs.
    """
    run_key = run_key or storage.generate_unique_name("workflow")
    store = workspace.datasets
    file_listing = inventory.list_files(files, dataset_settings.classes)
    storage.write_if_absent(
        file_listing, workspace.log.artifact_path(derive_run_id(run_key), "input_files")
    )
    version = store.version_of_run(run_key)
    if version is None:
        version = preprocess_files(
            files, subject_splits, store, dataset_settings, run_key
        )
    else:
        store.register()
    options = {"subject_splits": subject_splits, "run_key": run_key, **training_options}
    return train_and_release(
        store.open(version), training_settings, workspace, **options
    )


def report_by_split(
    run: TrainingRun, workspace: Workspace, subject_splits: DataFrame
) -> DataFrame:
    """Return one row per split, including empty splits, with its size, accuracy and the model's release status."""
    dataset = workspace.datasets.open(run.summary.first().data_version)
    predictions = storage.checkpoint(
        predict(repartition_if_small(dataset.examples), run.network)
    )
    release_columns = ("registered", "model_version", "stage")
    release_by_split = run.summary.select(
        *release_columns, F.explode(F.lit(list(SPLITS))).alias("split_name")
    )
    return (
        with_split(predictions, subject_splits)
        .unionByName(release_by_split, allowMissingColumns=True)
        .groupBy("split_name")
        .agg(
            F.count_distinct("subject_id").alias("n_subjects"),
            F.count("subject_id").alias("n_examples"),
            F.count("prediction").alias("n_usable"),
            F.avg((F.col("prediction") == F.col("label")).cast("int")).alias(
                "accuracy"
            ),
            *(F.max(name).alias(name) for name in release_columns),
        )
    )
