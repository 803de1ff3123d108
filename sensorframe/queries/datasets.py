"""Queries over the stored dataset: versions, data quality, splits and wide-format export."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.functions.labels import label_to_activity
from sensorframe.operators import splits, versions, wide
from sensorframe.operators.examples import describe_shape, with_finite_channels
from sensorframe.operators.model_checks import PROBE_SIZE
from sensorframe.plans import exchange, publishing
from sensorframe.schemas import CHANNELS
from sensorframe.sources.tables import read_dataset, read_split_examples, read_table
from sensorframe.sources.workspace import Workspace

DEFAULT_AS_OF = datetime(2026, 3, 16)


def dataset_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dataset versions with their size and class count, flagging the latest and any uncommitted versions."""
    return versions.describe_versions(*_read_commits_and_examples(spark, data_dir))


def read_dataset_as_of(
    spark: SparkSession, data_dir: str, version: int | str | datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Read the dataset as of a UTC timestamp, to reproduce a past run.

    ``version`` may also be ``"latest"`` or a version number. A number that was never committed raises an error.
    """
    dataset = read_dataset(spark, data_dir, version)
    activity = label_to_activity(F.col("label"), dataset.settings.classes).alias(
        "activity"
    )
    examples = with_finite_channels(dataset.examples)
    return examples.select(
        "example_id", "data_version", "subject_id", "label", activity, *CHANNELS
    )


def diff_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the examples added, removed and retained per subject by the latest dataset overwrite."""
    commits, examples = _read_commits_and_examples(spark, data_dir)
    latest = versions.open_version(commits, examples)
    previous = versions.open_version(
        commits.where(F.col("data_version") < latest.number), examples
    )
    return versions.diff_examples(previous.examples, latest.examples)


def check_example_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count examples per version with an invalid shape, unknown label or missing values. Write their IDs to a table."""
    commits, examples = _read_commits_and_examples(spark, data_dir)
    flagged_examples = storage.checkpoint(
        versions.flag_invalid_examples(commits, examples)
    )
    flagged_examples.where("NOT is_sound").drop("is_sound").write.parquet(
        storage.generate_temp_path(spark, "faulty_examples")
    )
    return versions.count_invalid_examples(commits, flagged_examples)


def publish_dataset_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every committed version to an empty store, then reconcile each version's index with its examples."""
    store = Workspace.fresh(spark).datasets
    publishing.import_versions(*_read_commits_and_examples(spark, data_dir), store)
    return publishing.audit_imported_versions(store)


def export_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the latest version with one column per time step, and return the table unpivoted."""
    table_name = storage.generate_unique_name("activity_wide")
    table = publishing.export_wide(
        read_dataset(spark, data_dir),
        f"{storage.get_checkpoint_dir(spark)}/{table_name}",
        table_name,
    )
    return wide.unpivot_steps(table, ["example_id"])


def migrate_dataset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate every version to an empty store via a wide table and subject index, and return reconciliation totals."""
    workspace = Workspace.fresh(spark)
    sources = exchange.migrate(
        *_read_commits_and_examples(spark, data_dir),
        f"{workspace.root}/pairs",
        workspace.datasets,
    )
    return exchange.reconcile(workspace.datasets, sources)


def assign_subject_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every subject in the latest version to a split. Unlisted subjects default to training."""
    return splits.assign_subjects(
        read_dataset(spark, data_dir).examples,
        read_table(spark, data_dir, "subject_splits"),
    )


def validate_split_lists(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Report duplicates, overlaps, unknown split names and unknown subjects in the subject lists.

    If ``strict``, raise when any problem is found.
    """
    subject_splits = read_table(spark, data_dir, "subject_splits")
    return splits.find_list_problems(
        subject_splits, read_dataset(spark, data_dir).examples, strict=strict
    )


def split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's split and row number within it, and write each split's features and labels separately."""
    examples = read_dataset(spark, data_dir).examples
    subject_splits = read_table(spark, data_dir, "subject_splits")
    return publishing.export_splits(
        examples, subject_splits, storage.generate_temp_path(spark, "splits")
    )


def split_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each split's size in the latest version, with the classes, channels and lengths a network must support."""
    return describe_shape(read_split_examples(spark, data_dir), ["split_name"])


def head_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first training example (a model's input example) and first three test examples (its probe batch)."""
    examples = read_split_examples(spark, data_dir)
    first_examples = splits.take_from_split(examples, "train", 1).union(
        splits.take_from_split(examples, "test", PROBE_SIZE)
    )
    return with_finite_channels(first_examples).select(
        "split_name", "split_row", "example_id", "label", *CHANNELS
    )


def _read_commits_and_examples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "dataset_commits"), read_table(
        spark, data_dir, "dataset_examples"
    )
