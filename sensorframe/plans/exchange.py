"""Transfer dataset versions between stores as a table pair: the wide table and its subject index.

The wide table has no subject column. Its rows are numbered in subject order, and the index stores each subject's row
count in ``subjects_index``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe import storage
from sensorframe.errors import DataError, SettingsError
from sensorframe.operators import wide
from sensorframe.operators.examples import (
    count_by_subject,
    example_key,
    example_order,
    has_shape,
    select_with_key,
)
from sensorframe.operators.ordering import with_row_number
from sensorframe.operators.skew import lookup_join
from sensorframe.operators.versions import DatasetVersion
from sensorframe.schemas import CHANNELS
from sensorframe.settings import DatasetSettings, Windowing
from sensorframe.sources.catalog import register_table
from sensorframe.sources.dataset_store import DatasetStore

WIDE = "dataset"
INDEX = "subjects_index"
LEFT_OUT = "left_out"

_RECONCILIATION_SCHEMA = (
    "store_version bigint, subject_id bigint, data_version bigint, window_size int, first_row bigint, "
    "n_examples bigint, label_sum bigint, signal_sum double"
)


def export_table_pair(
    dataset: DatasetVersion, output_dir: str, table_prefix: str
) -> DataFrame:
    """Write the table pair to ``output_dir``, register both tables under ``table_prefix``, and return the index.

    Examples that do not match the version's shape are listed in ``left_out``. A restart skips completed tables.
    Raises ``SettingsError`` if the directory contains an export of another version.
    """
    examples = dataset.examples
    window_size = dataset.settings.window_size
    _claim_export_folder(output_dir, dataset)
    join_key = example_key(examples)
    sort_key = F.struct(*example_order(examples))
    flagged = examples.withColumns({"fits": has_shape(window_size), "place": sort_key})
    flagged = storage.checkpoint(
        select_with_key(flagged, "subject_id", "fits", "place")
    )
    storage.write_if_absent(
        flagged.where("NOT fits").drop("fits", "place"), f"{output_dir}/{LEFT_OUT}"
    )
    row_numbers = with_row_number(
        flagged.where("fits"), "row_no", ["subject_id", "place"]
    ).select(*join_key, "row_no")
    tables = {
        WIDE: wide.to_wide(
            lookup_join(examples, row_numbers, join_key), window_size, ["row_no"]
        ),
        INDEX: count_by_subject(flagged.where("fits")).withColumnRenamed(
            "n_examples", INDEX
        ),
    }
    for name, df in tables.items():
        stored_df = storage.write_if_absent(df, f"{output_dir}/{name}")
        register_table(
            df.sparkSession, f"{table_prefix}_{name}", f"{output_dir}/{name}", df.schema
        )
    return stored_df


def import_table_pair(
    input_dir: str,
    store: DatasetStore,
    overlap: int,
    classes: Sequence[str],
    run_key: str | None = None,
) -> int:
    """Publish the table pair in ``input_dir`` as the store's next version, using row numbers as ``example_id``.

    A missing ``row_no`` or ``subject_id`` column is derived from file and row order. Nothing is published if the index
    is missing or its counts do not sum to the row count.
    """
    for name in (WIDE, INDEX):
        if not storage.exists(store.spark, f"{input_dir}/{name}"):
            raise DataError(f"{input_dir} lacks the table {name}")
    wide_df = _with_storage_row_number(
        store.spark.read.parquet(f"{input_dir}/{WIDE}"), "row_no"
    )
    index_df = _with_storage_row_number(
        store.spark.read.parquet(f"{input_dir}/{INDEX}"), "subject_id"
    )
    windowing = Windowing(sum(name.isdecimal() for name in wide_df.columns), overlap)
    windows = wide.restore_subjects(
        wide_df,
        index_df.selectExpr("subject_id AS subject_pos", f"{INDEX} AS n_examples"),
    )
    examples = windows.withColumnsRenamed(
        {"row_no": "example_id", "subject_pos": "subject_id"}
    )
    settings = DatasetSettings(windowing.size, windowing.overlap, tuple(classes))
    return store.publish(examples, settings, subjects=index_df, run_key=run_key)


def migrate(
    commits: DataFrame, examples: DataFrame, staging_dir: str, store: DatasetStore
) -> dict[int, int]:
    """Migrate each committed version to ``store`` via a table pair, and return a mapping of new to source versions."""
    source_versions = {}
    table_prefix = f"{store.name or 'migrated'}_wide"
    for commit in commits.orderBy("data_version").toLocalIterator():
        source = DatasetVersion.of_commit(commit, examples)
        export_dir = f"{staging_dir}/version_{source.number}"
        settings = source.settings
        export_table_pair(source, export_dir, table_prefix)
        source_versions[
            import_table_pair(
                export_dir,
                store,
                settings.overlap,
                settings.classes,
                f"pair_{source.number}",
            )
        ] = source.number
    return source_versions


def reconcile(store: DatasetStore, source_versions: Mapping[int, int]) -> DataFrame:
    """Return the row count and two checksums per imported version and subject, for comparison with the source.

    ``signal_sum`` weights each absolute value by its step number, so it also detects reordered steps.
    """

    def weighted_abs_sum(channel: str) -> Column:
        terms = F.transform(
            channel, lambda value, step: F.zeroifnull(F.abs(value)) * (step + 1)
        )
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    report = storage.create_small_dataframe(store.spark, [], _RECONCILIATION_SCHEMA)
    for store_version, source_version in source_versions.items():
        dataset = store.open(store_version)
        totals = dataset.examples.groupBy("subject_id").agg(
            F.lit(store_version).alias("store_version"),
            F.lit(source_version).alias("data_version"),
            F.lit(dataset.settings.window_size).alias("window_size"),
            F.min("example_id").alias("first_row"),
            F.count("*").alias("n_examples"),
            F.zeroifnull(F.sum("label")).alias("label_sum"),
            F.sum(sum(map(weighted_abs_sum, CHANNELS))).alias("signal_sum"),
        )
        report = report.unionByName(totals)
    return report


def _claim_export_folder(output_dir: str, dataset: DatasetVersion) -> None:
    spark = dataset.examples.sparkSession
    path = f"{output_dir}/source.json"
    metadata = {"data_version": dataset.number, "made_with": repr(dataset.settings)}
    existing_metadata = storage.read_json(spark, path)
    if existing_metadata is None:
        storage.write_note(spark, path, metadata)
    elif existing_metadata != metadata:
        raise SettingsError(
            f"{output_dir} holds the export of another version: {existing_metadata}"
        )


def _with_storage_row_number(df: DataFrame, column_name: str) -> DataFrame:
    if column_name in df.columns:
        return df
    row_key = ["file_path", "row_index"]
    keyed_df = df.select("*", *(f"_metadata.{field}" for field in row_key))
    return lookup_join(
        keyed_df,
        with_row_number(keyed_df.select(*row_key), column_name, row_key),
        row_key,
    ).drop(*row_key)
