"""Model selection: cross-validation by subject, hyperparameter sweeps and comparison of saved networks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from sensorframe.model.scoring import NETWORKS_PER_PASS, evaluate, predict
from sensorframe.model.training import DEFAULT_SEED, Score, train
from sensorframe.model.weights import from_table
from sensorframe.operators.examples import (
    example_key,
    is_usable,
    select_with_key,
    repartition_evenly,
)
from sensorframe.operators.model_checks import get_network_shapes, accepts_window_size
from sensorframe.operators.ordering import with_row_number
from sensorframe.operators.skew import lookup_join
from sensorframe.schemas import CLASSES, N_CLASSES
from sensorframe.settings import TrainingSettings, Windowing
from sensorframe.storage import checkpoint, create_small_dataframe

# Number of networks trained concurrently. While one waits on a straggler task, the others keep the cluster busy.
CONCURRENT_TRAININGS = 4

_SCORES_SCHEMA = "model_version bigint, n_scored bigint, loss double, accuracy double"


@dataclass(frozen=True)
class Trial:
    """One trial of a hyperparameter sweep: its settings, the trained network and its final-epoch scores."""

    settings: TrainingSettings
    network: Network
    train: Score
    validation: Score


def sweep_hyperparameters(
    examples: ExampleSet,
    candidates: Sequence[TrainingSettings],
    seed: int = DEFAULT_SEED,
) -> list[Trial]:
    """Train each candidate on the train split and evaluate it on the validation split."""

    def run_trial(job_examples: ExampleSet, settings: TrainingSettings) -> Trial:
        result = train(
            job_examples.split("train"),
            settings,
            validation=job_examples.split("validation"),
            seed=seed,
        )
        return Trial(settings, result.network, **result.epochs[-1])

    return _run_concurrently(examples, run_trial, candidates)


def best_trial(trials: Iterable[Trial]) -> Trial:
    """Return the trial with the best validation accuracy, breaking ties by smallest widths, then learning rate."""
    return min(
        trials,
        key=lambda t: (
            -(t.validation.accuracy or 0),
            t.settings.widths,
            t.settings.learning_rate,
        ),
    )


def cross_validate(
    examples: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return out-of-fold predictions for every usable example, using k-fold cross-validation grouped by subject.

    Subjects are assigned a ``fold`` round-robin in id order. Predictions are null if only one fold has examples.
    """
    window_size = settings.window_size or Windowing.size
    n_classes = len(settings.classes or CLASSES)
    fold = F.col("fold")
    subjects = (
        examples.where(is_usable(window_size, n_classes))
        .select("subject_id")
        .distinct()
    )
    folds = with_row_number(subjects, "fold", ["subject_id"]).withColumn(
        "fold", (fold % n_folds).cast("int")
    )
    examples_with_fold = lookup_join(
        examples, folds, ["subject_id"], spread_by=example_key(examples)
    )

    def train_excluding_fold(job_examples: ExampleSet, fold_id: int) -> Network:
        return train(job_examples.where(fold != fold_id), settings, seed=seed).network

    with ExampleSet.usable(
        examples_with_fold, window_size, n_classes
    ).cached() as usable:
        fold_ids = sorted(usable.count_by("fold"))
        if len(fold_ids) > 1:
            networks = _run_concurrently(usable, train_excluding_fold, fold_ids)
            fold_predictions = [
                predict(usable.rows.where(fold == fold_id), network)
                for fold_id, network in zip(fold_ids, networks)
            ]
            predictions = reduce(DataFrame.union, fold_predictions)
        else:
            predictions = usable.rows.withColumn("prediction", F.lit(None).cast("int"))
        return checkpoint(
            select_with_key(predictions, "subject_id", "fold", "label", "prediction")
        )


def compare_networks(
    weights: DataFrame,
    examples: DataFrame,
    window_size: int = Windowing.size,
    n_classes: int = N_CLASSES,
) -> DataFrame:
    """Evaluate every compatible saved network, as flagged by ``fits``, on the usable examples.

    ``is_best`` marks the most accurate network, with ties broken by the latest version.
    """
    usable = repartition_evenly(examples.where(is_usable(window_size, n_classes)))
    is_compatible = accepts_window_size(window_size) & (F.col("n_classes") == n_classes)
    versions = get_network_shapes(weights).select(
        "model_version", is_compatible.alias("fits")
    )
    scores = create_small_dataframe(weights.sparkSession, [], _SCORES_SCHEMA)
    for version_batch in batched(
        versions.where("fits").toLocalIterator(), NETWORKS_PER_PASS
    ):
        models = [from_table(weights, row.model_version) for row in version_batch]
        scores = scores.unionByName(checkpoint(evaluate(usable, models, n_classes)))
    best_version = scores.agg(
        F.max_by("model_version", F.struct("accuracy", "model_version"))
    ).scalar()
    return versions.join(scores, "model_version", "left").select(
        "model_version",
        "fits",
        F.zeroifnull("n_scored").alias("n_scored"),
        "accuracy",
        "loss",
        F.col("model_version").eqNullSafe(best_version).alias("is_best"),
    )


def _run_concurrently[A, B](
    examples: ExampleSet, job_fn: Callable[[ExampleSet, A], B], items: Sequence[A]
) -> list[B]:
    """Run ``job_fn`` on the examples for each item in a thread pool, dividing the cluster among concurrent jobs."""
    n_jobs = min(len(items), CONCURRENT_TRAININGS)
    job_examples = examples.shared_among(n_jobs)
    make_inheritable = inheritable_thread_target(examples.rows.sparkSession)
    with ThreadPoolExecutor(n_jobs) as pool:
        futures = [
            pool.submit(make_inheritable(job_fn), job_examples, item) for item in items
        ]
        return [future.result() for future in futures]
