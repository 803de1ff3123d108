"""Log a run's settings and read back everything needed to reproduce the run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import SettingsError, UnknownVersionError
from sensorframe.operators import splits
from sensorframe.operators.versions import DatasetVersion
from sensorframe.schemas import SPLITS, TABLE_SCHEMAS
from sensorframe.settings import LATEST, TrainingSettings
from sensorframe.sources.run_log import RunLog

_SUBJECT_LIST_PARAMS = [f"{name}_subjects" for name in SPLITS]
# Placeholder stored in ``params`` when a list's subject IDs are in the log's ``subjects`` table.
_SUBJECTS_TABLE_MARKER = "table:subjects"


@dataclass(frozen=True)
class RunOptions:
    """Options logged for a run in addition to its sixteen training settings."""

    model_name: str
    seed: int
    n_batches: int


@dataclass(frozen=True)
class LoggedRun:
    """A run read from the log. Its three subject lists are in ``subject_splits``, not in ``settings``."""

    settings: TrainingSettings
    options: RunOptions
    subject_splits: DataFrame


def resolve_settings_for_dataset(
    settings: TrainingSettings, dataset: DatasetVersion
) -> TrainingSettings:
    """Pin the dataset's version, window size, overlap and classes. Raise ``SettingsError`` on conflicting settings."""
    dataset_settings = asdict(dataset.settings)
    for name, value in dataset_settings.items():
        if getattr(settings, name) not in (None, value):
            raise SettingsError(
                f"the dataset was made with {name} {value}, not {getattr(settings, name)}"
            )
    return replace(settings, data_version=dataset.number, **dataset_settings)


def log_settings(
    runs: Mapping[int, TrainingSettings],
    options: RunOptions,
    split_examples: DataFrame,
    log: RunLog,
) -> DataFrame:
    """Log the settings of runs starting now and return them as ``training_runs`` rows without subject lists.

    ``split_examples`` is the output of ``with_split``. The logged lists contain exactly the subjects used, so an
    unlisted subject appears in the training list. They are saved as the first run's ``subjects`` artifact, then
    copied to the log's ``subjects`` table with one row per run and subject. The three subject list settings in
    ``params`` point to that table.
    """
    subjects = split_examples.select("subject_id", "split_name", "list_pos").distinct()
    subject_splits = splits.with_split_position(
        storage.write_if_absent(subjects, log.artifact_path(min(runs), "subjects"))
    )
    # Log the subjects first, so any run with readable settings also has complete subject lists.
    log.log_subjects(
        subject_splits.withColumn(
            "run_id", F.explode(F.lit(list(runs)).cast("array<bigint>"))
        )
    )
    rows = [
        {"run_id": run_id, **_serialize_params(asdict(settings) | asdict(options))}
        for run_id, settings in runs.items()
    ]
    params = [
        row | dict.fromkeys(_SUBJECT_LIST_PARAMS, _SUBJECTS_TABLE_MARKER)
        for row in rows
    ]
    schema = ", ".join(
        f"{name} {'bigint' if name == 'run_id' else 'string'}" for name in params[0]
    )
    log.log_params(
        storage.create_small_dataframe(log.spark, params, schema).coalesce(1),
        list(asdict(options)),
    )
    run_metadata = {"started_at": datetime.now(UTC)}
    return storage.create_small_dataframe(
        log.spark, (row | run_metadata for row in rows), TABLE_SCHEMAS["training_runs"]
    )


def read_settings(log: RunLog, run_id: int) -> LoggedRun:
    """Read the settings, options and subject splits that ``log_settings`` wrote for one run."""
    if not storage.exists(log.spark, f"{log.root}/params"):
        raise UnknownVersionError(f"no run is logged in {log.root}")
    params = log.read("params").where(F.col("run_id") == run_id)
    is_subject_list = F.col("param_name").isin(_SUBJECT_LIST_PARAMS)
    raw_params = dict(
        params.where(~is_subject_list).select("param_name", "param_value").collect()
    )
    if "seed" not in raw_params:
        raise UnknownVersionError(f"run {run_id} was not trained in this workspace")
    parsers = {
        field.name: type(field.default)
        for field in fields(TrainingSettings)
        if field.name not in _SUBJECT_LIST_PARAMS
    }
    parsers |= {
        "window_size": int,
        "overlap": int,
        "classes": lambda text: tuple(text.split("-")),
    }
    parsers["data_version"] = lambda text: LATEST if text is None else int(text)
    settings = TrainingSettings(
        **{name: parse(raw_params[name]) for name, parse in parsers.items()}
    )
    options = RunOptions(
        raw_params["model_name"], int(raw_params["seed"]), int(raw_params["n_batches"])
    )
    return LoggedRun(
        settings,
        options,
        _read_subject_splits(log, run_id, params.where(is_subject_list)),
    )


def _read_subject_splits(log: RunLog, run_id: int, list_params: DataFrame) -> DataFrame:
    """Read a run's ``subject_splits``. Older logs store the IDs directly in ``params`` instead of a separate table."""
    if list_params.where(F.col("param_value") == _SUBJECTS_TABLE_MARKER).isEmpty():
        return splits.parse_split_lists(
            list_params.select(F.substring_index("param_name", "_", 1), "param_value")
        )
    subjects = log.read("subjects").where(F.col("run_id") == run_id)
    return subjects.select(
        "subject_id", "split_name", F.col("split_pos").alias("list_pos")
    )


def _serialize_params(params: Mapping[str, object]) -> dict[str, str | None]:
    def serialize_value(value: object) -> str | None:
        if isinstance(value, tuple):
            return "-".join(value)
        return None if value is None else str(value)

    return {
        name: serialize_value(value)
        for name, value in params.items()
        if name not in _SUBJECT_LIST_PARAMS
    }
