"""Publish stored examples as dataset store versions, as a wide table, or as tables partitioned by split."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.operators import splits, wide
from sensorframe.operators.examples import example_key, select_with_key
from sensorframe.operators.versions import DatasetVersion
from sensorframe.schemas import CHANNELS
from sensorframe.settings import LATEST
from sensorframe.sources.catalog import register_table
from sensorframe.sources.dataset_store import EXAMPLES, SUBJECT_INDEX, DatasetStore

_AUDIT_SCHEMA = (
    "store_version bigint, subject_id bigint, data_version bigint, n_indexed bigint, n_stored bigint, "
    "first_example_id bigint, last_example_id bigint, is_current boolean"
)


def import_versions(
    commits: DataFrame, examples: DataFrame, store: DatasetStore
) -> None:
    """Publish each committed version with all its examples, in ascending order. A restart resumes the import."""
    for commit in commits.orderBy("data_version").toLocalIterator():
        source = DatasetVersion.of_commit(commit, examples)
        store.publish(
            source.examples, source.settings, run_key=f"import_{source.number}"
        )


def audit_index(store: DatasetStore, version: int | str = LATEST) -> DataFrame:
    """Compare each subject's indexed count with the number of examples actually read from a version."""
    dataset = store.open(version)
    indexed_counts = store.read(SUBJECT_INDEX, dataset.number).withColumnRenamed(
        "n_examples", "n_indexed"
    )
    stored_counts = dataset.examples.groupBy("subject_id").agg(
        F.count("*").alias("n_stored")
    )
    return indexed_counts.join(stored_counts, "subject_id", "full").fillna(
        0, ["n_stored"]
    )


def audit_imported_versions(store: DatasetStore) -> DataFrame:
    """Compare indexed and stored example counts per version and subject.

    ``is_current`` marks the version registered in the catalog.
    """
    current_version = store.registered_version()

    def read_all_versions(table: str) -> DataFrame:
        version_dfs = (
            store.read(table, version).withColumn(
                "store_version", F.lit(version).cast("bigint")
            )
            for version in store.versions()
        )
        return reduce(DataFrame.union, version_dfs)

    empty_report = storage.create_small_dataframe(store.spark, [], _AUDIT_SCHEMA)
    if not store.versions():
        return empty_report
    stored_counts = (
        read_all_versions(EXAMPLES)
        .groupBy("store_version", "subject_id")
        .agg(
            F.max("data_version").alias("data_version"),
            F.count("*").alias("n_stored"),
            F.min("example_id").alias("first_example_id"),
            F.max("example_id").alias("last_example_id"),
        )
    )
    indexed_counts = read_all_versions(SUBJECT_INDEX).withColumnRenamed(
        "n_examples", "n_indexed"
    )
    joined = stored_counts.join(indexed_counts, ["store_version", "subject_id"], "full")
    return joined.withColumn(
        "is_current", F.col("store_version").eqNullSafe(current_version)
    ).select(*empty_report.columns)


def export_wide(dataset: DatasetVersion, path: str, table_name: str) -> DataFrame:
    """Write a version in wide format, register it as ``table_name``, and return the registered table."""
    spark = dataset.examples.sparkSession
    wide_df = wide.to_wide(
        dataset.examples, dataset.settings.window_size, example_key(dataset.examples)
    )
    wide_df.write.parquet(path)
    register_table(spark, table_name, path, wide_df.schema)
    return spark.table(table_name)


def export_splits(
    examples: DataFrame, subject_splits: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``features`` and ``labels`` tables with a shared key, partitioned by split, and return the labels.

    The labels also include each example's subject and ``split_row``, its row number within the split, ordered by
    the split's subject list.
    """
    split_examples = splits.with_split(examples, subject_splits)
    labels = select_with_key(
        splits.number_split_rows(split_examples),
        "split_name",
        "split_row",
        "subject_id",
        "label",
    )
    storage.write_table(
        select_with_key(split_examples, "split_name", *CHANNELS),
        f"{output_dir}/features",
        ["split_name"],
    )
    return storage.write_table(labels, f"{output_dir}/labels", ["split_name"]).select(
        *labels.columns
    )
