"""Training jobs: train, evaluate, check and release a network, reproduce a run, or sweep hyperparameters."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import SettingsError
from sensorframe.model.batches import BATCHES_PER_EPOCH
from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from sensorframe.model.scoring import evaluate, infer_signature, predict
from sensorframe.model.selection import Trial, best_trial, sweep_hyperparameters
from sensorframe.model.training import DEFAULT_SEED, HISTORY_SCHEMA, train
from sensorframe.model.weights import StoredModel, load_network, save_network
from sensorframe.operators import splits
from sensorframe.operators.examples import (
    example_key,
    is_usable,
    select_with_key,
    repartition_if_small,
)
from sensorframe.operators.metrics import METRICS, compute_classification_metrics
from sensorframe.operators.model_checks import CHECK_RESULT_SCHEMA, ShapeChecks
from sensorframe.operators.skew import lookup_join
from sensorframe.operators.versions import DatasetVersion
from sensorframe.plans import releasing
from sensorframe.plans.run_settings import (
    RunOptions,
    resolve_settings_for_dataset,
    log_settings,
    read_settings,
)
from sensorframe.schemas import CHANNELS, SPLITS
from sensorframe.settings import TrainingSettings
from sensorframe.sources.run_log import RunLog
from sensorframe.sources.workspace import Workspace

DEFAULT_MODEL_NAME = "rnn-model"

SUMMARY_SCHEMA = (
    "data_version bigint, n_train bigint, n_validation bigint, n_test bigint, n_dropped bigint, accuracy double, "
    "weighted_precision double, weighted_recall double, weighted_f1 double, checks_passed boolean, "
    "registered boolean, model_version bigint, stage string"
)
TRIALS_SCHEMA = (
    "run_id bigint, learning_rate double, widths array<int>, n_weights bigint, n_train bigint, n_validation bigint, "
    "validation_loss double, validation_accuracy double, chosen boolean"
)
_METRICS_SCHEMA = ", ".join(f"{name} double" for name in METRICS)


@dataclass(frozen=True)
class TrainingRun:
    """A completed run: its ID, network and one ``SUMMARY_SCHEMA`` row of split sizes, metrics and release status."""

    run_id: int
    network: Network
    summary: DataFrame


def train_and_release(
    dataset: DatasetVersion,
    settings: TrainingSettings,
    workspace: Workspace,
    *,
    subject_splits: DataFrame | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    seed: int = DEFAULT_SEED,
    n_batches: int = BATCHES_PER_EPOCH,
    run_key: str | None = None,
) -> TrainingRun:
    """Train on a dataset version, log the run, and register and promote the network if it passes the release gate.

    A ``subject_splits`` table overrides the three subject lists in ``settings``. Unlisted subjects go to training.
    A window size, overlap or class order that differs from the dataset's raises an error before anything is logged.
    Calls are idempotent per ``run_key``: reusing a key resumes that run without training, logging or registering twice.
    """
    spark = workspace.spark
    log = workspace.log
    run_id = derive_run_id(run_key)
    summary_path = log.artifact_path(run_id, "summary")
    if storage.exists(spark, summary_path):
        network = load_network(spark, log.artifact_path(run_id, "weights"))
        return TrainingRun(run_id, network, spark.read.parquet(summary_path))

    settings = resolve_settings_for_dataset(settings, dataset)
    if subject_splits is None:
        subject_splits = splits.splits_from_lists(spark, *settings.subject_lists)
        splits.find_list_problems(subject_splits, dataset.examples, strict=True)
    _start(dataset, settings, log, run_id)
    split_examples = splits.with_split(dataset.examples, subject_splits)
    run_df = log_settings(
        {run_id: settings}, RunOptions(model_name, seed, n_batches), split_examples, log
    )

    shape_checks = ShapeChecks.against(split_examples, settings.window_size)
    with ExampleSet.usable(
        split_examples, settings.window_size, len(settings.classes)
    ).cached() as usable_examples:
        split_sizes = usable_examples.count_by("split_name")
        network = _load_or_train(
            usable_examples, settings, log, run_id, seed=seed, n_batches=n_batches
        )
        test_metrics = _evaluate_on_test_split(usable_examples, network, log, run_id)
        check_results = shape_checks.run([StoredModel(0, network)])
        metrics_df = _create_run_df(log, run_id, [test_metrics], _METRICS_SCHEMA)
        checks_df = _create_run_df(log, run_id, check_results, CHECK_RESULT_SCHEMA)
        log.log_metrics(metrics_df)
        log.log_checks(checks_df)
        releasable_runs = releasing.select_releasable_runs(
            run_df, metrics_df.select("run_id", "accuracy"), checks_df, workspace
        )
        if releasable_runs.collect():
            _log_model_metadata(
                usable_examples, shape_checks.probe, network, log, run_id
            )
            releasing.register(releasable_runs.withColumn("turn", F.lit(0)), workspace)

    registry_entries = (
        workspace.registry.read()
        .where(F.col("run_id") == run_id)
        .select("model_version", "stage")
        .collect()
    )
    summary = {
        "data_version": dataset.number,
        **{f"n_{name}": split_sizes[name] for name in SPLITS},
        "n_dropped": shape_checks.n_examples - split_sizes.total(),
        **test_metrics,
        "checks_passed": not any(result["n_violations"] for result in check_results),
        "registered": bool(registry_entries),
        **(registry_entries[0].asDict() if registry_entries else {}),
    }
    summary_df = storage.write_if_absent(
        storage.create_small_dataframe(spark, [summary], SUMMARY_SCHEMA), summary_path
    )
    return TrainingRun(run_id, network, summary_df)


def reproduce_run(
    run_id: int,
    workspace: Workspace,
    open_dataset: Callable[[int | str], DatasetVersion] | None = None,
    run_key: str | None = None,
) -> TrainingRun:
    """Reproduce a run as a new run, using only its logged data version, settings, seed and subjects.

    Unlogged subjects are excluded. ``open_dataset`` loads the version, by default from the workspace's dataset store.
    """
    logged_run = read_settings(workspace.log, run_id)
    dataset = (open_dataset or workspace.datasets.open)(
        logged_run.settings.data_version
    )
    logged_subjects = logged_run.subject_splits.select("subject_id")
    key = example_key(dataset.examples)
    examples = lookup_join(
        dataset.examples, logged_subjects, ["subject_id"], "left_semi", spread_by=key
    )
    options = {
        "subject_splits": logged_run.subject_splits,
        "run_key": run_key,
        **asdict(logged_run.options),
    }
    return train_and_release(
        replace(dataset, examples=examples), logged_run.settings, workspace, **options
    )


def compare_with_reproduction(
    run: TrainingRun, repeat: TrainingRun, dataset: DatasetVersion, log: RunLog
) -> DataFrame:
    """Return the run's accuracy and loss, and the reproduction's loss, on each logged subject's usable examples."""
    n_classes = len(dataset.settings.classes)
    usable_examples = repartition_if_small(dataset.examples).where(
        is_usable(dataset.settings.window_size, n_classes)
    )
    models = [
        StoredModel(version, training_run.network)
        for version, training_run in enumerate((run, repeat))
    ]
    is_original = F.col("model_version") == 0
    subject_metrics = (
        evaluate(usable_examples, models, n_classes, ["subject_id"])
        .groupBy("subject_id")
        .agg(
            F.max("n_scored").alias("n_usable"),
            *(
                F.max(F.when(is_original, F.col(name))).alias(name)
                for name in ("accuracy", "loss")
            ),
            F.max(F.when(~is_original, F.col("loss"))).alias("rerun_loss"),
        )
    )
    logged_subjects = read_settings(log, run.run_id).subject_splits.withColumnRenamed(
        "list_pos", "split_pos"
    )
    subjects_with_version = logged_subjects.withColumn(
        "data_version", F.lit(dataset.number).cast("bigint")
    )
    return subjects_with_version.join(subject_metrics, "subject_id", "left").fillna(
        {"n_usable": 0}
    )


def sweep_and_log(
    dataset: DatasetVersion,
    candidates: Sequence[TrainingSettings],
    subject_splits: DataFrame,
    log: RunLog,
    *,
    model_name: str = DEFAULT_MODEL_NAME,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and log each candidate as a run, and save the network that performs best on the validation split.

    Returns one ``TRIALS_SCHEMA`` row per candidate. Test examples are not used.
    """
    candidates = [
        resolve_settings_for_dataset(settings, dataset) for settings in candidates
    ]
    run_ids = [derive_run_id(None) for _ in candidates]
    split_examples = splits.with_split(dataset.examples, subject_splits)
    log_settings(
        dict(zip(run_ids, candidates)),
        RunOptions(model_name, seed, BATCHES_PER_EPOCH),
        split_examples,
        log,
    )

    train_val_examples = split_examples.where("split_name <> 'test'")
    with ExampleSet.usable(
        train_val_examples, candidates[0].window_size, len(candidates[0].classes)
    ).cached() as usable_examples:
        trials = dict(
            zip(run_ids, sweep_hyperparameters(usable_examples, candidates, seed))
        )

    best = best_trial(trials.values())
    best_run_id = next(run_id for run_id, trial in trials.items() if trial is best)
    save_network(log.spark, best.network, log.artifact_path(best_run_id, "weights"))
    rows = (
        _build_trial_row(run_id, trial, chosen=trial is best)
        for run_id, trial in trials.items()
    )
    report = storage.create_small_dataframe(log.spark, rows, TRIALS_SCHEMA)
    log.log_metrics(report.select("run_id", "validation_loss", "validation_accuracy"))
    return report


def derive_run_id(run_key: str | None) -> int:
    """Hash a run key to a deterministic 63-bit ID, or generate a new ID if no key is given."""
    digest = hashlib.sha256(
        (run_key or storage.generate_unique_name("run")).encode()
    ).digest()
    return int.from_bytes(digest[:8]) >> 1


def _start(
    dataset: DatasetVersion, settings: TrainingSettings, log: RunLog, run_id: int
) -> None:
    """Save the run's windowing settings for scoring. Raise ``SettingsError`` if a resumed run's settings changed."""
    path = log.artifact_path(run_id, "settings.json")
    saved_settings = storage.read_json(log.spark, path)
    if saved_settings is None:
        storage.write_note(
            log.spark,
            path,
            {**asdict(dataset.settings), "trained_with": repr(settings)},
        )
    elif saved_settings["trained_with"] != repr(settings):
        raise SettingsError(
            f"run {run_id} was started with {saved_settings['trained_with']}, not {settings}"
        )


def _create_run_df(
    log: RunLog, run_id: int, rows: Sequence[dict], schema: str
) -> DataFrame:
    """Create a small DataFrame with ``run_id``, in one partition so it is grouped and written without a shuffle."""
    rows_with_run_id = (row | {"run_id": run_id} for row in rows)
    return storage.create_small_dataframe(
        log.spark, rows_with_run_id, f"run_id bigint, {schema}"
    ).coalesce(1)


def _load_or_train(
    usable_examples: ExampleSet,
    settings: TrainingSettings,
    log: RunLog,
    run_id: int,
    **options: int,
) -> Network:
    """Load the network saved by an earlier attempt, or train it and save its weights and training history."""
    weights_path = log.artifact_path(run_id, "weights")
    if storage.exists(log.spark, weights_path):
        return load_network(log.spark, weights_path)
    result = train(
        usable_examples.split("train"),
        settings,
        validation=usable_examples.split("validation"),
        **options,
    )
    storage.write_if_absent(
        storage.create_small_dataframe(log.spark, result.history(), HISTORY_SCHEMA),
        log.artifact_path(run_id, "history"),
    )
    save_network(log.spark, result.network, weights_path)
    return result.network


def _evaluate_on_test_split(
    usable_examples: ExampleSet, network: Network, log: RunLog, run_id: int
) -> dict[str, float | None]:
    """Save the test predictions and return their classification metrics."""
    predictions = predict(
        select_with_key(
            usable_examples.split("test").rows, "subject_id", "label", *CHANNELS
        ),
        network,
    )
    saved_predictions = storage.write_if_absent(
        predictions, log.artifact_path(run_id, "predictions")
    )
    return (
        compute_classification_metrics(
            saved_predictions, n_classes=usable_examples.n_classes
        )
        .select(*METRICS)
        .first()
        .asDict()
    )


def _log_model_metadata(
    usable_examples: ExampleSet,
    probe: DataFrame,
    network: Network,
    log: RunLog,
    run_id: int,
) -> None:
    """Save the model signature and an input example, which consumers need in addition to the weights."""
    storage.write_if_absent(
        infer_signature(probe, network), log.artifact_path(run_id, "signature")
    )
    input_example = splits.take_from_split(usable_examples.rows, "train", 1).select(
        *CHANNELS
    )
    storage.write_if_absent(input_example, log.artifact_path(run_id, "input_example"))


def _build_trial_row(run_id: int, trial: Trial, *, chosen: bool) -> dict[str, object]:
    return {
        "run_id": run_id,
        "learning_rate": trial.settings.learning_rate,
        "widths": trial.settings.widths,
        "n_weights": trial.network.n_weights,
        "n_train": trial.train.n_examples,
        "n_validation": trial.validation.n_examples,
        "validation_loss": trial.validation.loss,
        "validation_accuracy": trial.validation.accuracy,
        "chosen": chosen,
    }
