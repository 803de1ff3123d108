"""Command-line interface with one subcommand per job. ``sensorframe <command> --help`` lists a job's options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import SensorframeError
from sensorframe.model.batches import BATCHES_PER_EPOCH
from sensorframe.model.training import DEFAULT_SEED
from sensorframe.model.weights import from_table
from sensorframe.operators import inventory, metrics
from sensorframe.operators.release import LIVE_STAGES
from sensorframe.operators.splits import splits_from_lists
from sensorframe.operators.versions import utc_timestamp
from sensorframe.plans import (
    exchange,
    ingestion,
    preprocessing,
    releasing,
    scoring,
    training,
    workflow,
)
from sensorframe.queries import (
    balance,
    datasets,
    feeds,
    files,
    jobs,
    models,
    runs,
    streams,
    windows,
)
from sensorframe.schemas import CLASSES, SPLITS, TABLE_SCHEMAS, enforce_schema
from sensorframe.session import build_session
from sensorframe.settings import ENVIRONMENTS, LATEST, DatasetSettings, TrainingSettings
from sensorframe.sources.input_store import open_input_store
from sensorframe.sources.tables import read_dataset, read_feeds, read_table
from sensorframe.sources.workspace import Workspace
from sensorframe.streaming.sinks import FILES_PER_BATCH, StreamOutput

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    arguments = build_parser().parse_args(argv)
    try:
        arguments.job(build_session(), arguments).show(truncate=40)
    except SensorframeError as error:
        raise SystemExit(f"sensorframe: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="sensorframe", description="Activity recognition from wearable sensors."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("list", _run_list, _add_input_option, _add_output_option)

    ingest_parser = add_command("ingest", _run_ingest, _add_input_option)
    ingest_parser.add_argument(
        "--output", required=True, help="new folder for the samples and the quarantine"
    )
    ingest_parser.add_argument(
        "--classes",
        type=_parse_names,
        default=CLASSES,
        help="activities joined by dashes",
    )
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad recording"
    )

    dataset_options = (
        _add_workspace_run_options,
        _add_dataset_options,
        _add_subject_options,
    )
    add_command(
        "preprocess",
        _run_preprocess,
        _add_input_option,
        _add_source_option,
        *dataset_options,
    )

    merge_parser = add_command(
        "merge",
        _run_merge,
        _add_input_option,
        _add_workspace_run_options,
        _add_subject_options,
    )
    merge_parser.add_argument(
        "--since",
        required=True,
        type=datetime.fromisoformat,
        help="UTC time of the first new upload",
    )

    add_command("compact", _run_compact, _add_workspace_run_options)

    train_parser = add_command(
        "train", _run_train, *dataset_options, _add_training_options
    )
    train_parser.add_argument(
        "--input",
        help="train on this folder's dataset tables, not on the workspace's dataset",
    )
    train_parser.add_argument(
        "--data-version", type=_parse_version, help=f"a version number or {LATEST}"
    )

    repeat_parser = add_command("repeat", _run_repeat, _add_workspace_run_options)
    repeat_parser.add_argument(
        "--run-id",
        required=True,
        type=int,
        help="the id of the run in the workspace's log",
    )
    repeat_parser.add_argument(
        "--input", help="the folder of dataset tables, if the run was trained on one"
    )

    add_command(
        "workflow",
        _run_workflow,
        _add_input_option,
        *dataset_options,
        _add_training_options,
    )

    score_parser = add_command(
        "score", _score, _add_input_option, _add_source_option, _add_dataset_options
    )
    score_parser.add_argument(
        "--output", required=True, help="new folder for the predictions"
    )
    score_parser.add_argument(
        "--workspace",
        help="use a model released here, not the input's table of weights",
    )
    score_parser.add_argument("--model-name", default=training.DEFAULT_MODEL_NAME)
    score_parser.add_argument(
        "--stage",
        choices=LIVE_STAGES,
        help="by default the newest version in any stage",
    )

    add_command("release", _run_release, _add_input_option, _add_workspace_option)
    promote_parser = add_command("promote", _run_promote, _add_workspace_option)
    promote_parser.add_argument("--environment", required=True, choices=ENVIRONMENTS)
    add_command("history", _run_history, _add_workspace_option)

    export_parser = add_command("export", _run_export, _add_workspace_option)
    export_parser.add_argument(
        "--output",
        required=True,
        help="new folder for the wide table and the subject index",
    )
    export_parser.add_argument(
        "--table-name",
        default="ppg_acc_wide",
        help="prefix of their names in the catalog",
    )
    export_parser.add_argument(
        "--data-version",
        type=_parse_version,
        default=LATEST,
        help=f"a version number or {LATEST}",
    )

    import_parser = add_command("import", _run_import, _add_workspace_run_options)
    import_parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables dataset and subjects_index",
    )
    import_parser.add_argument(
        "--overlap",
        type=int,
        default=DatasetSettings.overlap,
        help="samples shared by two windows",
    )
    import_parser.add_argument(
        "--classes",
        type=_parse_names,
        default=CLASSES,
        help="activities in label order, joined by dashes",
    )

    stream_parser = add_command("stream", _run_stream, _add_input_option)
    stream_parser.add_argument("name", choices=_discover_queries(streams))
    stream_parser.add_argument(
        "--output",
        required=True,
        help="folder for tables and checkpoints; reuse it to resume",
    )
    stream_parser.add_argument(
        "--interval", help="keep running at this interval, such as '1 minute'"
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="most files in one micro-batch",
    )

    query_parser = add_command(
        "query", _run_query, _add_input_option, _add_output_option
    )
    query_parser.add_argument(
        "name",
        choices=_get_batch_queries(),
        metavar="name",
        help=", ".join(_get_batch_queries()),
    )
    return parser


def _run_list(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the files in the input store and the recording each belongs to."""
    return _write_if_requested(
        inventory.list_files(open_input_store(spark, arguments.input)), arguments
    )


def _run_ingest(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Ingest recording files into a single table of fused, labelled samples."""
    uploads = open_input_store(spark, arguments.input)
    return ingestion.ingest_files(
        uploads, arguments.output, arguments.classes, strict=arguments.strict
    )


def _run_preprocess(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish a dataset version of cleaned, normalized and balanced windows."""
    settings = _override_settings(DatasetSettings(), arguments)
    store = _get_workspace(spark, arguments).datasets
    common_args = (
        _get_subject_splits(spark, arguments),
        store,
        settings,
        arguments.run_key,
    )
    if arguments.source == "feeds":
        preprocessing.preprocess_feeds(
            *read_feeds(spark, arguments.input, verify=True), *common_args
        )
    else:
        preprocessing.preprocess_files(
            open_input_store(spark, arguments.input), *common_args
        )
    return store.history()


def _run_merge(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Rebuild the subjects with new uploads and publish a new dataset version."""
    uploads = open_input_store(spark, arguments.input)
    store = _get_workspace(spark, arguments).datasets
    new_uploads = uploads.where(F.col("modified_at") >= utc_timestamp(arguments.since))
    subject_splits = _get_subject_splits(spark, arguments)
    version = preprocessing.merge_files(
        uploads, new_uploads, subject_splits, store, arguments.run_key
    )
    return preprocessing.report_merge(store, version - 1, version, new_uploads).where(
        "touched"
    )


def _run_compact(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compact the latest dataset version into a new single-part version to speed up reads after many merges."""
    store = _get_workspace(spark, arguments).datasets
    store.compact(arguments.run_key)
    return store.history()


def _run_train(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Train, evaluate and validate a model, then register and promote it if it passes."""
    settings = _override_settings(TrainingSettings(), arguments)
    workspace = _get_workspace(spark, arguments)
    if arguments.input:
        dataset = read_dataset(spark, arguments.input, settings.data_version)
    else:
        dataset = workspace.datasets.open(settings.data_version)
    subject_splits = (
        _get_subject_splits(spark, arguments) if arguments.subject_splits else None
    )
    options = _get_run_options(arguments)
    return training.train_and_release(
        dataset, settings, workspace, subject_splits=subject_splits, **options
    ).summary


def _run_repeat(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Reproduce a training run as a new run, using only its logged settings."""
    open_dataset = (
        partial(read_dataset, spark, arguments.input) if arguments.input else None
    )
    return training.reproduce_run(
        arguments.run_id,
        _get_workspace(spark, arguments),
        open_dataset,
        arguments.run_key,
    ).summary


def _run_workflow(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run the end-to-end workflow: list, preprocess, train and release."""
    settings = _override_settings(DatasetSettings(), arguments), _override_settings(
        TrainingSettings(), arguments
    )
    inputs = open_input_store(spark, arguments.input), _get_subject_splits(
        spark, arguments
    )
    return workflow.run_workflow(
        *inputs,
        _get_workspace(spark, arguments),
        *settings,
        **_get_run_options(arguments),
    ).summary


def _score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Predict the activity for each window of the raw recordings."""
    if arguments.workspace:
        model = Workspace(spark, arguments.workspace).released_model(
            arguments.model_name, arguments.stage
        )
    else:
        model = from_table(read_table(spark, arguments.input, "model_weights"))
    common_args = (
        replace(model, settings=_override_settings(model.settings, arguments)),
        arguments.output,
    )
    if arguments.source == "feeds":
        return scoring.score_feeds(
            *read_feeds(spark, arguments.input, verify=True), *common_args
        )
    return scoring.score_files(open_input_store(spark, arguments.input), *common_args)


def _run_release(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Apply the release gate to logged runs, then register and promote those that pass."""
    table_names = ("training_runs", "run_predictions", "run_checks", "model_versions")
    logged_runs, predictions, checks, versions = (
        read_table(spark, arguments.input, name) for name in table_names
    )
    workspace = Workspace(spark, arguments.workspace, model_versions=versions)
    return releasing.release_runs(
        logged_runs, metrics.compute_run_accuracy(predictions), checks, workspace
    ).where("is_new")


def _run_promote(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Promote the latest version of each model and archive the versions it replaces."""
    transitions = releasing.promote(
        Workspace(spark, arguments.workspace), arguments.environment
    )
    return transitions.where("old_stage <> new_stage")


def _run_history(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """List the published versions of the dataset."""
    return Workspace(spark, arguments.workspace).datasets.history()


def _run_export(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Export a dataset version in wide format (one column per time step), along with its subject index."""
    dataset = Workspace(spark, arguments.workspace).datasets.open(
        arguments.data_version
    )
    return exchange.export_table_pair(dataset, arguments.output, arguments.table_name)


def _run_import(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Publish a wide table and its subject index as a new dataset version."""
    store = _get_workspace(spark, arguments).datasets
    exchange.import_table_pair(
        arguments.input, store, arguments.overlap, arguments.classes, arguments.run_key
    )
    return store.history()


def _run_stream(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a streaming job until all available data is processed, or indefinitely if --interval is set."""
    output = StreamOutput(
        spark, arguments.output, arguments.interval, arguments.files_per_batch
    )
    result_df = _discover_queries(streams)[arguments.name](
        spark, arguments.input, output
    )
    if arguments.interval:
        spark.streams.awaitAnyTermination()
    return result_df


def _run_query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a built-in batch query."""
    return _write_if_requested(
        _get_batch_queries()[arguments.name](spark, arguments.input), arguments
    )


def _add_input_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="folder of tables, or root folder of recording files",
    )


def _add_source_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source",
        choices=("files", "feeds"),
        default="files",
        help="the form of the recordings",
    )


def _add_output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result, as Parquet")


def _add_workspace_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--workspace",
        required=True,
        help="output folder with the dataset, run log and registry",
    )


def _add_workspace_run_options(parser: argparse.ArgumentParser) -> None:
    _add_workspace_option(parser)
    parser.add_argument(
        "--table-name",
        default="ppg_acc",
        help="prefix of the dataset's two catalog tables",
    )
    parser.add_argument(
        "--run-key", help="a name for this run; repeat it to resume after a stop"
    )


def _add_dataset_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--window-size",
        type=int,
        help=f"samples per window, normally {DatasetSettings.window_size}",
    )
    parser.add_argument(
        "--overlap",
        type=int,
        help=f"samples shared by two, normally {DatasetSettings.overlap}",
    )
    parser.add_argument(
        "--classes",
        type=_parse_names,
        help=f"activities in label order, normally {'-'.join(CLASSES)}",
    )


def _add_subject_options(parser: argparse.ArgumentParser) -> None:
    for split, default_ids in zip(SPLITS, TrainingSettings().subject_lists):
        parser.add_argument(
            f"--{split}-subjects",
            type=_parse_ids,
            help=f"default {'-'.join(map(str, default_ids))}",
        )
    parser.add_argument(
        "--subject-splits", help="Parquet table to use in place of the three lists"
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    for setting in fields(TrainingSettings):
        if isinstance(setting.default, int | float):
            option = "--" + setting.name.replace("_", "-")
            parser.add_argument(
                option, type=type(setting.default), help=f"default {setting.default}"
            )
    parser.add_argument(
        "--environment",
        choices=ENVIRONMENTS,
        help=f"default {TrainingSettings.environment}",
    )
    parser.add_argument("--model-name", default=training.DEFAULT_MODEL_NAME)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    parser.add_argument(
        "--batches-per-epoch", type=int, default=BATCHES_PER_EPOCH, dest="n_batches"
    )


def _override_settings[S](defaults: S, arguments: Arguments) -> S:
    """Return a copy of ``defaults`` with fields overridden by any supplied CLI options of the same name."""
    overrides = {
        setting.name: getattr(arguments, setting.name, None)
        for setting in fields(defaults)
    }
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _get_run_options(arguments: Arguments) -> dict[str, object]:
    return {
        name: getattr(arguments, name)
        for name in ("model_name", "seed", "n_batches", "run_key")
    }


def _get_subject_splits(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.subject_splits:
        return enforce_schema(
            spark.read.parquet(arguments.subject_splits),
            TABLE_SCHEMAS["subject_splits"],
        )
    return splits_from_lists(
        spark, *_override_settings(TrainingSettings(), arguments).subject_lists
    )


def _get_workspace(spark: SparkSession, arguments: Arguments) -> Workspace:
    return Workspace(spark, arguments.workspace, arguments.table_name)


def _write_if_requested(result_df: DataFrame, arguments: Arguments) -> DataFrame:
    return (
        storage.write_table(result_df, arguments.output)
        if arguments.output
        else result_df
    )


def _get_batch_queries() -> dict[str, Callable]:
    return _discover_queries(
        files, feeds, windows, balance, datasets, models, runs, jobs
    )


def _discover_queries(*modules: object) -> dict[str, Callable]:
    """Return the public functions defined in the given query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module and not name.startswith("_")
    }


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.split("-"))


def _parse_ids(text: str) -> tuple[int, ...]:
    return tuple(map(int, text.split("-"))) if text else ()


def _parse_version(text: str) -> int | str:
    return text if text == LATEST else int(text)
