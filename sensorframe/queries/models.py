"""Queries that train, fine-tune, apply and validate the classifier on the latest dataset version.

A usable example has label 0, 1 or 2 and 1200 finite values in every channel.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.functions.logits import logit_columns, probability
from sensorframe.model import batches, continuation, refit, selection
from sensorframe.model.estimator import ActivityClassifier, ActivityModel
from sensorframe.model.example_set import ExampleSet, channel_moments
from sensorframe.model.network import Network
from sensorframe.model.scoring import infer_signature, predict
from sensorframe.model.training import DEFAULT_SEED, HISTORY_SCHEMA
from sensorframe.model.weights import from_table, save_network
from sensorframe.operators import model_checks
from sensorframe.operators.examples import (
    is_usable,
    repartition_evenly,
    repartition_if_small,
)
from sensorframe.operators.splits import with_split
from sensorframe.plans.training import sweep_and_log
from sensorframe.schemas import N_CLASSES
from sensorframe.settings import TrainingSettings, Windowing
from sensorframe.sources.run_log import append_new_rows
from sensorframe.sources.tables import read_dataset, read_split_examples, read_table
from sensorframe.sources.workspace import Workspace

logger = logging.getLogger(__name__)

SWEEP_RATES = (0.001, 0.01)
SWEEP_WIDTHS = (16, 32)


def train_classifier(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train a new model on the training split, save it, and score the test split with the reloaded model."""
    examples = read_split_examples(spark, data_dir)
    path = storage.generate_temp_path(spark, "model")
    model = ActivityClassifier(seed=seed).fit(examples.where("split_name = 'train'"))
    model.save(path)
    unusable_counts = (
        examples.where(~is_usable(Windowing.size, N_CLASSES).eqNullSafe(True))
        .groupBy("split_name")
        .count()
    )
    logger.info(
        "saved the model to %s; unusable examples left out by split: %s",
        path,
        dict(unusable_counts.collect()),
    )
    scored = ActivityModel.load(path).transform(_select_test_examples(examples))
    return scored.select("example_id", "label", *logit_columns(N_CLASSES), "prediction")


def deal_epoch_batches(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = (1, 2), epochs: int = 3
) -> DataFrame:
    """Assign each usable training example to a batch for every seed and epoch."""
    examples = read_split_examples(spark, data_dir).where("split_name = 'train'")
    keys = examples.where(is_usable(Windowing.size, N_CLASSES)).select(
        "example_id", "subject_id", "label"
    )
    assignments = batches.assign_batches(storage.checkpoint(keys), seeds, epochs)
    return assignments.select("seed", "epoch", *keys.columns, "batch_no")


def training_history(
    spark: SparkSession, data_dir: str, epochs: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return training and validation loss and accuracy per epoch. Training metrics accumulate batch by batch."""
    examples = read_split_examples(spark, data_dir).where("split_name <> 'test'")
    classifier = ActivityClassifier(
        epochs=epochs, seed=seed, validationIndicatorCol="is_validation"
    )
    model = classifier.fit(
        examples.withColumn("is_validation", F.col("split_name") == "validation")
    )
    return storage.create_small_dataframe(spark, model.history, HISTORY_SCHEMA)


def cross_validate_by_subject(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return out-of-fold predictions for usable examples, using three folds grouped by subject, two epochs each."""
    return selection.cross_validate(
        read_dataset(spark, data_dir).examples, TrainingSettings(epochs=2), seed=seed
    )


def sweep_hyperparameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two learning rates and two widths, log each trial, and select the best on the validation split."""
    candidates = [
        TrainingSettings(learning_rate=rate).with_widths(*[width] * 4)
        for width in SWEEP_WIDTHS
        for rate in SWEEP_RATES
    ]
    subject_splits = read_table(spark, data_dir, "subject_splits")
    trials = sweep_and_log(
        read_dataset(spark, data_dir),
        candidates,
        subject_splits,
        Workspace.fresh(spark).log,
    )
    return (
        trials.drop("run_id")
        .withColumnRenamed("widths", "width")
        .withColumn("width", F.get("width", 0))
    )


def continue_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest saved network's training loss before and after each of five full-batch updates.

    Per-update checkpoints and the final weights are written to ``output_dir``. Pass the same directory to resume.
    """
    output_dir = output_dir or storage.generate_temp_path(spark, "continued")
    with _build_training_set(read_split_examples(spark, data_dir)).cached() as examples:
        _, scores = continuation.continue_training(
            examples, _load_latest_network(spark, data_dir), output_dir
        )
    rows = (
        {"n_updates": n, "n_examples": score.n_examples, "loss": score.loss}
        for n, score in enumerate(scores)
    )
    return storage.create_small_dataframe(
        spark, rows, "n_updates int, n_examples bigint, loss double"
    )


def refit_output_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the latest network's output layer, save the network, and return each test example's class probabilities."""
    examples = read_split_examples(spark, data_dir)
    network = refit.refit_output_layer(
        _build_training_set(examples), _load_latest_network(spark, data_dir)
    )
    save_network(spark, network, storage.generate_temp_path(spark, "refitted"))
    prob_columns = [
        probability(F.col("logits"), label, N_CLASSES).alias(f"prob_{label}")
        for label in range(N_CLASSES)
    ]
    return predict(_select_test_examples(examples), network).select(
        "example_id", "label", *prob_columns
    )


def recalibrate_batch_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest network's batch norm statistics per unit, as stored and as recomputed on the full training set.

    The network is saved with the new statistics. Without training examples they are null and it is saved unchanged.
    """
    original = _load_latest_network(spark, data_dir)
    moments = channel_moments(
        read_split_examples(spark, data_dir).where("split_name = 'train'")
    )
    networks = (
        {"old": original}
        if moments is None
        else {"old": original, "new": original.normalized_for(moments)}
    )
    save_network(
        spark,
        networks.get("new", original),
        storage.generate_temp_path(spark, "recalibrated"),
    )
    columns = {
        f"{prefix}_{statistic}": network[f"norm.moving_{statistic}"]
        for prefix, network in networks.items()
        for statistic in ("mean", "variance")
    }
    rows = (
        {"unit_idx": unit, **dict(zip(columns, values))}
        for unit, values in enumerate(zip(*columns.values()))
    )
    schema = "unit_idx int, old_mean double, old_variance double, new_mean double, new_variance double"
    return storage.create_small_dataframe(spark, rows, schema)


def predict_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest saved network's logits and prediction for every example, or null for invalid inputs."""
    scored = predict(
        _read_all_examples(spark, data_dir), _load_latest_network(spark, data_dir)
    )
    return scored.select(
        "example_id", "subject_id", "label", *logit_columns(N_CLASSES), "prediction"
    )


def infer_model_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the latest saved network's input and output types and lengths from all examples."""
    return infer_signature(
        _read_all_examples(spark, data_dir), _load_latest_network(spark, data_dir)
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every saved network on the same test split to check whether the latest performs best."""
    test_set = read_split_examples(spark, data_dir).where("split_name = 'test'")
    return selection.compare_networks(
        read_table(spark, data_dir, "model_weights"), test_set
    )


def model_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five shape checks on every saved model against the latest dataset, then log and return the results."""
    dataset = read_dataset(spark, data_dir)
    weights, subject_splits = (
        read_table(spark, data_dir, name)
        for name in ("model_weights", "subject_splits")
    )
    split_examples = with_split(dataset.examples, subject_splits)
    versions = weights.select("model_version").distinct()
    checks = model_checks.ShapeChecks.against(
        split_examples, dataset.settings.window_size
    )
    models = (from_table(weights, version) for (version,) in versions.toLocalIterator())
    report = storage.create_small_dataframe(
        spark, checks.run(models), model_checks.CHECK_RESULT_SCHEMA
    )
    return append_new_rows(
        report,
        storage.generate_temp_path(spark, "model_checks"),
        ["model_version", "check_name"],
    )


def _load_latest_network(spark: SparkSession, data_dir: str) -> Network:
    return from_table(read_table(spark, data_dir, "model_weights")).network


def _read_all_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_dataset(spark, data_dir).examples)


def _build_training_set(examples: DataFrame) -> ExampleSet:
    return ExampleSet.usable(examples.where("split_name = 'train'"))


def _select_test_examples(examples: DataFrame) -> DataFrame:
    return repartition_evenly(
        examples.where("split_name = 'test'").where(
            is_usable(Windowing.size, N_CLASSES)
        )
    )
