"""Versioned dataset storage, using plain Parquet tables and one small manifest per version.

    <root>/runs/<run key>/examples_<id>/        table data, written once
    <root>/runs/<run key>/examples.json         completion marker for the table
    <root>/versions/version=<n>                 manifest listing the completed tables of version n

Readers resolve tables only through manifests, which are written last. The examples and their subject index are
therefore published atomically, and versions are immutable. A store supports only one writer at a time.

A version that replaces some subjects writes only their examples, as a patch. Its manifest lists the previous
version's examples, followed by each patch and the table of subjects that the patch supersedes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime
from functools import reduce
from posixpath import basename
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe import storage
from sensorframe.errors import SettingsError, UnknownVersionError
from sensorframe.operators.examples import count_by_subject, example_key
from sensorframe.operators.skew import lookup_join
from sensorframe.operators.versions import DatasetVersion
from sensorframe.schemas import TABLE_SCHEMAS
from sensorframe.settings import LATEST, DatasetSettings
from sensorframe.sources.catalog import register_table, register_view, registered_source

EXAMPLES = "examples"
SUBJECT_INDEX = "subject_index"
QUARANTINE = "quarantine"
SUPERSEDED = "superseded"

# Tables registered in the catalog, mapped to their catalog name suffixes.
REGISTERED_TABLES = {EXAMPLES: "dataset", SUBJECT_INDEX: "subjects_index"}

# Maps each logical table name to its stored path and schema.
TableEntries = dict[str, dict[str, str]]


class DatasetStore:
    """A store of dataset versions under ``root``.

    If ``name`` is set, the catalog tables ``<name>_dataset`` and ``<name>_subjects_index`` track the latest version.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    def publish(
        self,
        examples: DataFrame,
        settings: DatasetSettings,
        *,
        subjects: DataFrame | None = None,
        quarantine: DataFrame | None = None,
        run_key: str | None = None,
    ) -> int:
        """Write ``examples`` and their subject index as the next version, and return its number.

        ``subjects`` are indexed even if they have no examples. Publishing is idempotent per ``run_key``: retrying
        an interrupted run reuses its completed tables, and repeating a completed run publishes nothing new.
        """
        run_key = run_key or storage.generate_unique_name("run")
        version = self.version_of_run(run_key)
        if version is None:
            tables = {EXAMPLES: self.write_table(run_key, EXAMPLES, examples, settings)}
            index = count_by_subject(self._read(tables[EXAMPLES]), subjects)
            tables[SUBJECT_INDEX] = self.write_table(
                run_key, SUBJECT_INDEX, index, settings
            )
            if quarantine is not None:
                tables[QUARANTINE] = self.write_table(
                    run_key, QUARANTINE, quarantine, settings
                )
            version = self._commit(run_key, tables, settings)
        self.register()
        return version

    def replace_subjects(
        self,
        affected_subjects: DataFrame,
        examples: DataFrame,
        *,
        subjects: DataFrame | None = None,
        quarantine: DataFrame | None = None,
        run_key: str | None = None,
    ) -> int:
        """Publish a patch on the latest version that replaces the data for ``affected_subjects`` with ``examples``.

        Other subjects' examples are not read or written. See ``publish`` for the remaining arguments.
        """
        run_key = run_key or storage.generate_unique_name("run")
        version = self.version_of_run(run_key)
        if version is None:
            previous = self._manifest(LATEST)
            settings = DatasetSettings.from_note(previous)
            patch_dfs = {
                SUPERSEDED: affected_subjects.select("subject_id").distinct(),
                EXAMPLES: examples,
            }
            patch = {
                table: self.write_table(run_key, table, df, settings)
                for table, df in patch_dfs.items()
            }
            previous_index = self._read(previous["tables"][SUBJECT_INDEX])
            index = (
                previous_index.join(
                    self._read(patch[SUPERSEDED]), "subject_id", "left_anti"
                )
                .union(previous_index.select("subject_id", F.lit(0)))
                .union(count_by_subject(self._read(patch[EXAMPLES]), subjects))
                .groupBy("subject_id")
                .agg(F.sum("n_examples").alias("n_examples"))
            )
            tables = previous["tables"] | {
                SUBJECT_INDEX: self.write_table(run_key, SUBJECT_INDEX, index, settings)
            }
            if quarantine is not None:
                tables[QUARANTINE] = self.write_table(
                    run_key, QUARANTINE, quarantine, settings
                )
            version = self._commit(
                run_key, tables, settings, [*previous["patches"], patch]
            )
        self.register()
        return version

    def compact(self, run_key: str | None = None) -> int:
        """Republish the latest version with its patches merged into a single examples table."""
        dataset = self.open()
        tables = self._manifest(LATEST)["tables"]
        quarantine = self._read(tables[QUARANTINE]) if QUARANTINE in tables else None
        index = self._read(tables[SUBJECT_INDEX])
        return self.publish(
            dataset.examples,
            dataset.settings,
            subjects=index,
            quarantine=quarantine,
            run_key=run_key,
        )

    def write_table(
        self, run_key: str, table: str, df: DataFrame, settings: DatasetSettings
    ) -> dict[str, str]:
        """Stage a table for a run, skipping the write if it already completed, and return its manifest entry."""
        run_folder = _get_run_folder(run_key)
        marker_path = f"{self.root}/{run_folder}/{table}.json"
        entry = storage.read_json(self.spark, marker_path)
        if entry is None:
            path = f"{run_folder}/{storage.generate_unique_name(table)}"
            # Sorting within partitions enables data skipping by subject and keeps large subjects spread across files.
            written_df = storage.write_table(
                df.sortWithinPartitions("subject_id"), f"{self.root}/{path}"
            )
            entry = {
                "path": path,
                "schema": written_df.schema.toDDL(),
                "made_with": repr(settings),
            }
            storage.write_note(self.spark, marker_path, entry)
        elif entry["made_with"] != repr(settings):
            raise SettingsError(
                f"run {run_key!r} was started with {entry['made_with']}, not {settings}"
            )
        return entry

    def written_table(self, run_key: str, table: str) -> DataFrame | None:
        """Read a run's table, whether published or not. Return None if the write has not completed."""
        entry = storage.read_json(
            self.spark, f"{self.root}/{_get_run_folder(run_key)}/{table}.json"
        )
        return None if entry is None else self._read(entry)

    def versions(self) -> list[int]:
        """Return the published version numbers in ascending order, starting at 0."""
        return storage.list_partition_values(
            self.spark, f"{self.root}/versions", "version"
        )

    def version_of_run(self, run_key: str) -> int | None:
        """Return the version that a run published, or None if it has not completed."""
        if not storage.exists(self.spark, f"{self.root}/{_get_run_folder(run_key)}"):
            return None
        return next(
            (
                v
                for v in reversed(self.versions())
                if self._manifest(v)["run_key"] == run_key
            ),
            None,
        )

    def open(self, version: int | str = LATEST) -> DatasetVersion:
        """Load a version's examples and the settings used to build them."""
        manifest = self._manifest(version)
        settings = DatasetSettings.from_note(manifest)
        return DatasetVersion(
            manifest["data_version"], settings, self._examples(manifest)
        )

    def read(self, table: str, version: int | str = LATEST) -> DataFrame:
        """Read one table of a version: ``EXAMPLES``, ``SUBJECT_INDEX`` or ``QUARANTINE``."""
        manifest = self._manifest(version)
        return (
            self._examples(manifest)
            if table == EXAMPLES
            else self._read(manifest["tables"][table])
        )

    def register(self) -> None:
        """Point the catalog tables at the latest version, creating them if needed. Patched examples use a view."""
        if self.name is None:
            return
        manifest = self._manifest(LATEST)
        for table, entry in _get_latest_table_entries(manifest).items():
            name = self._catalog_name(table)
            path = f"{self.root}/{entry['path']}"
            if table == EXAMPLES and manifest["patches"]:
                register_view(self.spark, name, self._examples_sql(manifest), path)
            else:
                register_table(
                    self.spark, name, path, StructType.fromDDL(entry["schema"])
                )

    def registered(self, table: str) -> DataFrame:
        """Read ``EXAMPLES`` or ``SUBJECT_INDEX`` through the catalog."""
        return self.spark.table(self._catalog_name(table))

    def registered_version(self) -> int | None:
        """Return the version that both catalog tables point to, or None if there is no such version."""
        if not all(
            self.spark.catalog.tableExists(self._catalog_name(table))
            for table in REGISTERED_TABLES
        ):
            return None
        locations = {
            table: registered_source(self.spark, self._catalog_name(table))
            for table in REGISTERED_TABLES
        }
        for version in reversed(self.versions()):
            tables = _get_latest_table_entries(self._manifest(version))
            if all(
                basename(location) == basename(tables[table]["path"])
                for table, location in locations.items()
            ):
                return version
        return None

    def history(self) -> DataFrame:
        """Return one row per version, with its commit timestamp, settings and ``n_rows``."""
        manifests = map(self._manifest, self.versions())
        rows = (
            {**entry, "committed_at": datetime.fromisoformat(entry["committed_at"])}
            for entry in manifests
        )
        return storage.create_small_dataframe(
            self.spark,
            rows,
            f"{TABLE_SCHEMAS['dataset_commits']}, n_rows bigint, run_key string",
        )

    def _commit(
        self,
        run_key: str,
        tables: TableEntries,
        settings: DatasetSettings,
        patches: Sequence[TableEntries] = (),
    ) -> int:
        version = max(self.versions(), default=-1) + 1
        manifest = {
            "data_version": version,
            "committed_at": datetime.now(UTC).isoformat(),
            **asdict(settings),
            "n_rows": self._read(tables[SUBJECT_INDEX])
            .agg(F.sum("n_examples"))
            .first()[0]
            or 0,
            "run_key": run_key,
            "tables": tables,
            "patches": patches,
        }
        storage.write_note(
            self.spark, f"{self.root}/versions/version={version}", manifest
        )
        return version

    def _catalog_name(self, table: str) -> str:
        return f"{self.name}_{REGISTERED_TABLES[table]}"

    def _manifest(self, version: int | str) -> dict[str, Any]:
        version_number = (
            max(self.versions(), default=0) if version == LATEST else int(version)
        )
        manifest = storage.read_json(
            self.spark, f"{self.root}/versions/version={version_number}"
        )
        if manifest is None:
            raise UnknownVersionError(f"{self.root} has no published version {version}")
        return {"patches": []} | manifest

    def _examples(self, manifest: dict[str, Any]) -> DataFrame:
        """Read each subject's examples from the latest patch that supersedes it, falling back to the base table."""
        base_df = self._read(manifest["tables"][EXAMPLES])
        patches = list(enumerate(manifest["patches"], start=1))
        if not patches:
            return base_df

        def union_patches(table: str) -> DataFrame:
            patch_dfs = (
                self._read(patch[table]).withColumn("patch", F.lit(patch_id))
                for patch_id, patch in patches
            )
            return reduce(DataFrame.unionByName, patch_dfs)

        latest_patches = (
            union_patches(SUPERSEDED)
            .groupBy("subject_id")
            .agg(F.max("patch").alias("owner"))
        )
        all_examples = base_df.unionByName(
            union_patches(EXAMPLES), allowMissingColumns=True
        )
        joined_df = lookup_join(
            all_examples,
            latest_patches,
            ["subject_id"],
            "left",
            spread_by=example_key(base_df),
        )
        return joined_df.where("patch <=> owner").select(*base_df.columns)

    def _examples_sql(self, manifest: dict[str, Any]) -> str:
        """Build the SQL equivalent of ``_examples`` for use as a view definition."""
        layers = [manifest["tables"], *manifest["patches"]]
        columns = ", ".join(StructType.fromDDL(layers[0][EXAMPLES]["schema"]).names)

        def build_table_ref(entry: dict[str, str]) -> str:
            path = storage.qualify_path(self.spark, f"{self.root}/{entry['path']}")
            return f"parquet.`{path.replace('`', '``')}`"

        def build_current_rows_sql(i: int) -> str:
            superseded = " UNION ALL ".join(
                f"SELECT * FROM {build_table_ref(p[SUPERSEDED])}"
                for p in layers[i + 1 :]
            )
            query = f"SELECT {columns} FROM {build_table_ref(layers[i][EXAMPLES])}"
            return (
                f"{query} ANTI JOIN ({superseded}) USING (subject_id)"
                if superseded
                else query
            )

        return " UNION ALL ".join(map(build_current_rows_sql, range(len(layers))))

    def _read(self, entry: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(entry["schema"]).parquet(
            f"{self.root}/{entry['path']}"
        )


def _get_latest_table_entries(manifest: dict[str, Any]) -> TableEntries:
    """Return the entries for ``REGISTERED_TABLES`` written by the run that committed this manifest."""
    entries = manifest["tables"] | (manifest["patches"] or [{}])[-1]
    return {table: entries[table] for table in REGISTERED_TABLES}


def _get_run_folder(run_key: str) -> str:
    return f"runs/{quote(run_key, safe='')}"
