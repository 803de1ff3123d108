"""End-to-end jobs, each run with default settings in an empty workspace."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorframe import storage
from sensorframe.model.weights import from_table
from sensorframe.plans import preprocessing, scoring, training, workflow
from sensorframe.settings import TrainingSettings
from sensorframe.sources.dataset_store import EXAMPLES
from sensorframe.sources.input_store import open_input_store
from sensorframe.sources.tables import read_dataset, read_feeds, read_table
from sensorframe.sources.workspace import Workspace

STAGING_RUN = TrainingSettings(environment="Staging")


def preprocess_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned, normalized and balanced windows from the raw files, and return the registered table."""
    store = Workspace.fresh(spark).datasets
    preprocessing.preprocess_files(
        open_input_store(spark, data_dir), _read_subject_splits(spark, data_dir), store
    )
    return store.registered(EXAMPLES)


def preprocess_sample_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish cleaned, normalized and balanced windows from the sensor feeds, and return the registered table."""
    store = Workspace.fresh(spark).datasets
    preprocessing.preprocess_feeds(
        *read_feeds(spark, data_dir, verify=True),
        _read_subject_splits(spark, data_dir),
        store
    )
    return store.registered(EXAMPLES)


def train_and_release(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = STAGING_RUN
) -> DataFrame:
    """Train, evaluate and validate a model, release it to a copy of the registry if it passes, and summarize the run."""
    dataset = read_dataset(spark, data_dir, settings.data_version)
    workspace = Workspace.fresh(spark, read_table(spark, data_dir, "model_versions"))
    run = training.train_and_release(
        dataset,
        settings,
        workspace,
        subject_splits=_read_subject_splits(spark, data_dir),
    )
    return run.summary


def reproduce_training_run(
    spark: SparkSession, data_dir: str, epochs: int = 2
) -> DataFrame:
    """Train a model, reproduce it using only the run log, and compare both models on every logged subject."""
    dataset = read_dataset(spark, data_dir)
    workspace = Workspace.fresh(spark)
    splits = _read_subject_splits(spark, data_dir)
    run = training.train_and_release(
        dataset, TrainingSettings(epochs=epochs), workspace, subject_splits=splits
    )
    reproduction = training.reproduce_run(
        run.run_id, workspace, partial(read_dataset, spark, data_dir)
    )
    return training.compare_with_reproduction(run, reproduction, dataset, workspace.log)


def files_to_registered_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow from raw files to a registered model, and return a per-split report."""
    workspace = Workspace.fresh(spark)
    subject_splits = _read_subject_splits(spark, data_dir)
    run = workflow.run_workflow(
        open_input_store(spark, data_dir), subject_splits, workspace
    )
    return workflow.report_by_split(run, workspace, subject_splits)


def score_sample_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the activity for every window of the raw feeds with the latest saved model, and write the results."""
    model = from_table(read_table(spark, data_dir, "model_weights"))
    path = storage.generate_temp_path(spark, "predictions")
    return scoring.score_feeds(*read_feeds(spark, data_dir), model, path).drop(
        "model_version"
    )


def score_recording_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the activity for every window of the raw files with the latest saved model, and write the results."""
    model = from_table(read_table(spark, data_dir, "model_weights"))
    path = storage.generate_temp_path(spark, "predictions")
    return scoring.score_files(open_input_store(spark, data_dir), model, path).drop(
        "model_version"
    )


def _read_subject_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subject_splits")
