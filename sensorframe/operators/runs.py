"""Parsing, validation and resolution of the raw settings logged for training runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.parsing import parse_id, parse_int, parse_number
from sensorframe.operators.examples import count_by_subject
from sensorframe.operators.ordering import with_preceding_max
from sensorframe.operators.skew import lookup_join
from sensorframe.schemas import RUN_SETTING_DEFAULTS, SPLITS
from sensorframe.settings import ENVIRONMENTS, LATEST

_DATA_INDEPENDENT_SETTINGS = [
    name
    for name in RUN_SETTING_DEFAULTS
    if name not in ("data_version", "classes") and not name.endswith("_subjects")
]


def with_defaults(runs: DataFrame) -> DataFrame:
    """Fill null settings with their default string values."""
    return runs.fillna(
        {
            name: default
            for name, default in RUN_SETTING_DEFAULTS.items()
            if name in runs.columns
        }
    )


def get_distinct_window_settings(runs: DataFrame) -> DataFrame:
    """Return the distinct ``window_size`` and ``overlap`` pairs where both parse as integers."""
    pairs = with_defaults(runs).select(
        *(parse_int(F.col(name)).alias(name) for name in ("window_size", "overlap"))
    )
    return pairs.dropna().distinct()


def find_setting_problems(runs: DataFrame) -> DataFrame:
    """Return one row per run and setting that training would reject, with its ``problem``: malformed or out_of_range.

    Subject lists and the data version depend on the dataset; see ``compute_split_sizes`` and ``resolve_data_versions``.
    """
    name = F.col("param_name")
    value = F.col("param_value")
    number = F.col("number")
    is_count = name.isin("epochs", "window_size") | name.startswith("num_cell_")
    in_range = (
        F.when(is_count | (name == "learning_rate"), number > 0)
        .when(name == "overlap", number < parse_int(F.col("typed_window")))
        .when(name == "dropout_rate", (number >= 0) & (number < 1))
    )
    problem = (
        F.when(
            name == "environment", F.when(~value.isin(*ENVIRONMENTS), "out_of_range")
        )
        .when(number.isNull(), "malformed")
        .when(~in_range, "out_of_range")
    )
    return (
        with_defaults(runs)
        .withColumn("typed_window", F.col("window_size"))
        .unpivot(
            ["run_id", "typed_window"],
            _DATA_INDEPENDENT_SETTINGS,
            "param_name",
            "param_value",
        )
        .withColumn(
            "number",
            F.when(is_count | (name == "overlap"), parse_int(value)).otherwise(
                parse_number(value)
            ),
        )
        .select("run_id", name, value, problem.alias("problem"))
        .where("problem IS NOT NULL")
    )


def with_latest_version(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Add ``latest_version``: the highest dataset version committed as of the run's start time, if any.

    The as-of join is implemented as a running maximum over time-ordered runs and commits, avoiding a range join.
    """
    commit_events = commits.select(
        F.col("data_version").alias("committed"),
        F.col("committed_at").alias("started_at"),
    )
    events = runs.unionByName(commit_events, allowMissingColumns=True)
    # Commits have a null run_id, so they sort before runs with the same timestamp.
    resolved = with_preceding_max(
        events,
        "latest_version",
        F.col("committed"),
        ["started_at", "run_id", "committed"],
    )
    return resolved.where("run_id IS NOT NULL").drop("committed")


def pin_data_versions(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Fill in defaults and resolve a ``data_version`` of "latest" to the version number as of the run's start."""
    raw_version = F.col("data_version")
    pinned = F.when(
        raw_version == LATEST, F.col("latest_version").cast("string")
    ).otherwise(raw_version)
    return (
        with_latest_version(with_defaults(runs), commits)
        .withColumn("data_version", pinned)
        .drop("latest_version")
    )


def unpivot_settings(runs: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot run settings into ``param_name`` and ``param_value`` rows, using the environment as ``experiment``."""
    return (
        runs.withColumn("experiment", F.col("environment"))
        .unpivot(
            ["run_id", "experiment"],
            [*RUN_SETTING_DEFAULTS, *extra_columns],
            "param_name",
            "param_value",
        )
        .select("run_id", "param_name", "experiment", "param_value")
    )


def resolve_data_versions(runs: DataFrame, commits: DataFrame) -> DataFrame:
    """Resolve each run's requested dataset version and check that window size, overlap and class order match it."""
    settings = with_defaults(runs).select(
        "run_id", "started_at", "data_version", "window_size", "overlap", "classes"
    )
    uses_latest = F.col("data_version") == LATEST
    requested_version = F.when(uses_latest, F.col("latest_version")).otherwise(
        parse_id(F.col("data_version"))
    )
    version_requests = with_latest_version(settings, commits).withColumn(
        "asked", requested_version
    )
    versions = commits.select(
        F.col("data_version").alias("asked"),
        "committed_at",
        F.col("window_size").cast("string").alias("its_window"),
        F.col("overlap").cast("string").alias("its_overlap"),
        F.array_join("classes", "-").alias("its_classes"),
    )
    status = (
        F.when(~uses_latest & F.isnull("asked"), "malformed")
        .when(F.col("committed_at") <= F.col("started_at"), "ok")
        .otherwise("not_found")
    )
    details = {
        "resolved_version": F.col("asked"),
        "window_matches": F.trim("window_size") == F.col("its_window"),
        "overlap_matches": F.trim("overlap") == F.col("its_overlap"),
        "classes_match": F.trim("classes") == F.col("its_classes"),
    }
    resolved = lookup_join(
        version_requests, versions, ["asked"], "left", spread_by=["run_id"]
    )
    return _build_status_report(resolved.withColumn("status", status), details)


def explode_subject_lists(runs: DataFrame) -> DataFrame:
    """Explode each run's three subject lists into rows of ``split_name`` and ``subject_id`` (null if malformed)."""
    return (
        with_defaults(runs)
        .unpivot(
            "run_id",
            [F.col(f"{name}_subjects").alias(name) for name in SPLITS],
            "split_name",
            "list",
        )
        .withColumn("entry", F.explode(F.split("list", "-")))
        .select("run_id", "split_name", parse_id(F.col("entry")).alias("subject_id"))
    )


def compute_split_sizes(runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Validate each run's three subject lists against ``examples`` and compute the split sizes a rerun would get."""
    entries = explode_subject_lists(runs)
    subject_counts = count_by_subject(examples)
    n_listed = F.count("*")
    status = (
        F.when(F.count("subject_id") < n_listed, "malformed")
        .when(F.count_distinct("subject_id") < n_listed, "repeated")
        .when(F.count("n_examples") < n_listed, "unknown_subject")
        .otherwise("ok")
    )
    holdout_counts = [
        F.sum(F.when(F.col("split_name") == name, F.col("n_examples"))).alias(
            f"in_{name}"
        )
        for name in ("validation", "test")
    ]
    totals = subject_counts.agg(
        F.struct(
            F.count("*").alias("n_subjects"), F.sum("n_examples").alias("n_examples")
        )
    )
    run_counts = (
        lookup_join(
            entries, subject_counts, ["subject_id"], "left", spread_by=["run_id"]
        )
        .groupBy("run_id")
        .agg(status.alias("status"), n_listed.alias("n_listed"), *holdout_counts)
        .withColumn("dataset", totals.scalar())
    )
    details = {
        "n_train": F.col("dataset.n_examples")
        - F.col("in_validation")
        - F.col("in_test"),
        "n_validation": F.col("in_validation"),
        "n_test": F.col("in_test"),
        "n_new_subjects": F.col("dataset.n_subjects") - F.col("n_listed"),
    }
    return _build_status_report(run_counts, details)


def _build_status_report(runs: DataFrame, details: Mapping[str, Column]) -> DataFrame:
    """Select each run's status and the ``details`` columns, which are null unless the status is ok."""
    is_ok = F.col("status") == "ok"
    return runs.select(
        "run_id",
        "status",
        *(F.when(is_ok, value).alias(name) for name, value in details.items()),
    )
