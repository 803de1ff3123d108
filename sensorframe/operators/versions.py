"""Operators to select, describe, validate and diff versions of the stored dataset.

``commits`` has one row per published version, like the ``dataset_commits`` table. ``examples`` contains the
examples of all versions, each with its ``data_version``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorframe.errors import UnknownVersionError
from sensorframe.functions.labels import is_valid_label
from sensorframe.functions.signals import all_finite
from sensorframe.operators.examples import channel_lengths
from sensorframe.operators.skew import lookup_join
from sensorframe.schemas import CHANNELS
from sensorframe.settings import LATEST, DatasetSettings

EXAMPLE_ERROR_TYPES = ("bad_shape", "bad_label", "not_finite")


@dataclass(frozen=True)
class DatasetVersion:
    """A published dataset version. Before the first commit, it has no ``number``, no examples and default settings."""

    number: int | None
    settings: DatasetSettings
    examples: DataFrame

    @classmethod
    def of_commit(cls, commit: Row, examples: DataFrame) -> DatasetVersion:
        """Build a version from a row of ``commits``. The literal filter is pushed down to the ``examples`` scan."""
        settings = DatasetSettings(
            commit.window_size, commit.overlap, tuple(commit.classes)
        )
        return cls(
            commit.data_version,
            settings,
            examples.where(F.col("data_version") == commit.data_version),
        )


def utc_timestamp(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC ``timestamp_ntz`` literal, as the tables store it. Naive input is treated as UTC."""
    naive_utc = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return F.lit(naive_utc.isoformat()).cast("timestamp_ntz")


def open_version(
    commits: DataFrame, examples: DataFrame, version: int | str | datetime = LATEST
) -> DatasetVersion:
    """Open a committed version: ``"latest"``, the latest as of a timestamp, or a version number that must exist."""
    by_number = version != LATEST and not isinstance(version, datetime)
    if by_number:
        commits = commits.where(F.col("data_version") == int(version))
    elif version != LATEST:
        commits = commits.where(F.col("committed_at") <= utc_timestamp(version))
    commit = commits.orderBy(F.desc("data_version")).first()
    if commit is not None:
        return DatasetVersion.of_commit(commit, examples)
    if by_number:
        raise UnknownVersionError(f"dataset version {version} is not committed")
    return DatasetVersion(None, DatasetSettings(), examples.where(F.lit(False)))


def describe_versions(commits: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each version's settings and size. A version with examples but no commit is an incomplete write."""
    sizes = (
        examples.groupBy("data_version", "subject_id", "label")
        .count()
        .groupBy("data_version")
        .agg(
            F.sum("count").alias("n_examples"),
            F.count_distinct("subject_id").alias("n_subjects"),
            F.count_distinct("label").alias("n_labels"),
        )
    )
    latest_version = commits.agg(F.max("data_version")).scalar()
    return commits.join(sizes, "data_version", "full").select(
        "data_version",
        F.col("committed_at").isNotNull().alias("committed"),
        "committed_at",
        "window_size",
        "overlap",
        F.col("data_version").eqNullSafe(latest_version).alias("is_latest"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_examples", "n_subjects", "n_labels")
        ),
    )


def flag_invalid_examples(commits: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each committed example's id and version, with the ``EXAMPLE_ERROR_TYPES`` flags and ``is_sound``."""
    non_finite_flags = (
        F.col(name).isNotNull() & ~all_finite(F.col(name)) for name in CHANNELS
    )
    example_stats = examples.select(
        "example_id",
        "data_version",
        "label",
        channel_lengths().alias("lengths"),
        F.greatest(*non_finite_flags).alias("not_finite"),
    )
    version_settings = commits.select(
        "data_version", "window_size", F.size("classes").alias("n_classes")
    )
    flagged = lookup_join(
        example_stats, version_settings, ["data_version"], spread_by=["example_id"]
    ).select(
        "example_id",
        "data_version",
        (F.col("lengths") != F.array("window_size")).alias("bad_shape"),
        (~is_valid_label(F.col("label"), F.col("n_classes"))).alias("bad_label"),
        "not_finite",
    )
    return flagged.withColumn("is_sound", ~F.greatest(*EXAMPLE_ERROR_TYPES))


def count_invalid_examples(commits: DataFrame, flagged: DataFrame) -> DataFrame:
    """Count the ``flag_invalid_examples`` flags per committed version. Missing values alone do not fail a version."""
    return (
        commits.select("data_version")
        .unionByName(flagged, allowMissingColumns=True)
        .groupBy("data_version")
        .agg(
            F.count("example_id").alias("n_examples"),
            *(
                F.count_if(error_type).alias(f"n_{error_type}")
                for error_type in EXAMPLE_ERROR_TYPES
            ),
            F.count_if("is_sound").alias("n_sound"),
        )
        .withColumn("passed", (F.col("n_bad_shape") == 0) & (F.col("n_bad_label") == 0))
    )


def diff_examples(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count the examples kept, removed and added from ``old`` to ``new`` per subject, matching on content, not id.

    Examples are compared by a 128-bit fingerprint of their channels to avoid shuffling the channel arrays.
    """
    content_columns = ["subject_id", "label", *_fingerprint()]
    is_new = F.col("is_new")
    n_old = F.sum("n_old")
    n_new = F.sum("n_new")
    n_kept = F.sum(F.least("n_old", "n_new"))
    status = (
        F.when(n_old == 0, "joined")
        .when(n_new == 0, "left")
        .when(F.greatest(n_old, n_new) == n_kept, "unchanged")
        .otherwise("changed")
    )
    unioned = old.select(*content_columns, F.lit(False).alias("is_new")).union(
        new.select(*content_columns, F.lit(True))
    )
    return (
        unioned.groupBy("subject_id", "label", "hash_0", "hash_1")
        .agg(F.count_if(~is_new).alias("n_old"), F.count_if(is_new).alias("n_new"))
        .groupBy("subject_id")
        .agg(
            n_kept.alias("n_kept"),
            (n_old - n_kept).alias("n_removed"),
            (n_new - n_kept).alias("n_added"),
            status.alias("status"),
        )
    )


def _fingerprint() -> list[Column]:
    hash_inputs = []
    for values in map(F.col, CHANNELS):
        # xxhash64 skips nulls, so also hash each channel's length and null mask.
        null_mask = F.when(~all_finite(values), F.transform(values, F.isnull))
        hash_inputs += [F.nvl(F.array_size(values), F.lit(-1)), values, null_mask]
    return [
        F.xxhash64(F.lit(seed), *hash_inputs).alias(f"hash_{seed}") for seed in (0, 1)
    ]
