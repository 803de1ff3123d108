"""Streaming ingestion of uploaded recording file pairs, and retraining triggered by new subjects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorframe import storage
from sensorframe.operators import inventory
from sensorframe.operators.skew import lookup_join
from sensorframe.plans.preprocessing import merge_files, preprocess_files
from sensorframe.plans.training import SUMMARY_SCHEMA, derive_run_id, train_and_release
from sensorframe.schemas import CHANNELS, CLASSES, FUSED_SAMPLES_SCHEMA, RECORDING_KEY
from sensorframe.settings import DatasetSettings, TrainingSettings
from sensorframe.sources import decoding
from sensorframe.sources.dataset_store import SUBJECT_INDEX
from sensorframe.sources.input_store import (
    is_raw_file_root,
    list_files_recursive,
    open_input_store,
    stream_input_store,
)
from sensorframe.sources.workspace import Workspace
from sensorframe.streaming.sinks import BatchTable, StreamOutput

_RECORDING_COLUMNS_DDL = (
    "subject_id bigint, activity string, record_id bigint, label int"
)
_PENDING_FILES_SCHEMA = (
    f"{_RECORDING_COLUMNS_DDL}, file_path string, sensor string, modified_at timestamp_ntz, fault string, n_rows bigint, "
    "n_columns int, arrived_in bigint"
)
_PENDING_BLOCKS_SCHEMA = (
    f"{_RECORDING_COLUMNS_DDL}, block bigint, n_rows bigint, "
    + ", ".join(f"{name} array<double>" for name in CHANNELS)
)
_RECORDINGS_SCHEMA = (
    "subject_id bigint, label int, record_id bigint, complete_at timestamp_ntz"
)
_QUARANTINE_SCHEMA = (
    "file_path string, subject_id bigint, activity string, record_id bigint, sensor string, n_rows bigint, "
    "n_columns int, reason string"
)


@dataclass(frozen=True)
class IngestedTables:
    """Ingestion outputs: the fused ``samples``, their source ``recordings``, and a ``quarantine`` of rejected files."""

    samples: BatchTable
    recordings: BatchTable
    quarantine: BatchTable

    def summarize(self) -> DataFrame:
        """Return the sample, missing-value and zero-PPG counts and the completion time of each non-empty recording."""
        return (
            self.samples.read()
            .groupBy(*RECORDING_KEY)
            .agg(
                F.count("*").alias("n_samples"),
                sum(F.count_if(F.isnull(name)) for name in CHANNELS).alias("n_missing"),
                F.count_if(F.col("ppg") == 0).alias("n_zero_ppg"),
            )
            .join(self.recordings.read().drop("batch"), list(RECORDING_KEY))
        )


def ingest_uploads(
    location: str, output: StreamOutput, classes: Sequence[str] = CLASSES
) -> IngestedTables:
    """Fuse each recording uploaded to ``location`` once both its files arrive, regardless of the delay between them.

    Each file is decoded once, on arrival. An unpaired file's blocks are staged in the ``parked`` table, and only its
    metadata (path, timestamp, shape and fault) is carried between batches, in ``waiting``. An unreadable file is
    quarantined on arrival. Its counterpart, and pairs of unequal length, are quarantined once the pair is complete.
    """
    tables = IngestedTables(
        samples=output.batch_table("samples", StructType.fromDDL(FUSED_SAMPLES_SCHEMA)),
        recordings=output.batch_table(
            "recordings", StructType.fromDDL(_RECORDINGS_SCHEMA)
        ),
        quarantine=output.batch_table(
            "quarantine", StructType.fromDDL(_QUARANTINE_SCHEMA)
        ),
    )
    pending_files = output.batch_table(
        "waiting", StructType.fromDDL(_PENDING_FILES_SCHEMA)
    )
    pending_blocks = output.batch_table(
        "parked", StructType.fromDDL(_PENDING_BLOCKS_SCHEMA)
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        if is_raw_file_root(output.spark, location):
            # Spark's file source triggers a batch for an empty file but emits no row for it.
            empty_files = (
                list_files_recursive(output.spark, location)
                .where("size_bytes = 0")
                .drop("root_uri")
            )
            new_empty_files = empty_files.join(
                tables.quarantine.read().where(F.col("batch") < batch_id),
                "file_path",
                "left_anti",
            )
            batch = batch.unionByName(
                new_empty_files.withColumn("file_bytes", F.lit(b""))
            )
        decoded = decoding.decode_files(inventory.recording_files(batch, classes))
        new_files = decoded.files.withColumn("arrived_in", F.lit(batch_id)).select(
            *pending_files.schema.names
        )
        prior_files = pending_files.read(
            [prior_id for prior_id in pending_files.batches() if prior_id < batch_id][
                -1:
            ]
        ).drop("batch")
        is_unpaired = F.count("*").over(Window.partitionBy(*RECORDING_KEY)) == 1
        is_new = F.col("arrived_in") == batch_id
        file_statuses = storage.checkpoint(
            decoding.assign_file_status(prior_files.unionByName(new_files)).withColumn(
                "alone", is_unpaired
            )
        )

        def filter_blocks(files: DataFrame, blocks: DataFrame) -> DataFrame:
            return lookup_join(
                blocks,
                files.select(*RECORDING_KEY),
                RECORDING_KEY,
                "left_semi",
                spread_by=["block"],
            )

        valid_files = file_statuses.where("status = 'ok'")
        pending_batch_ids = [
            prior_id
            for (prior_id,) in valid_files.where(~is_new)
            .select("arrived_in")
            .distinct()
            .collect()
        ]
        blocks = decoded.blocks.unionByName(
            filter_blocks(
                valid_files.where(~is_new),
                pending_blocks.read(pending_batch_ids).drop("batch"),
            )
        )
        newly_resolved = file_statuses.where(
            (F.col("status") != "unpaired") & (F.isnull("fault") | is_new)
        )
        tables.quarantine.add(decoding.get_rejected_files(newly_resolved), batch_id)
        tables.samples.add(decoding.fuse_samples(blocks), batch_id)
        tables.recordings.add(
            valid_files.groupBy(*RECORDING_KEY).agg(
                F.max("modified_at").alias("complete_at")
            ),
            batch_id,
        )
        pending_blocks.add(
            filter_blocks(file_statuses.where("alone").where(is_new), decoded.blocks),
            batch_id,
        )
        pending_files.add(
            file_statuses.where("alone").select(*pending_files.schema.names), batch_id
        )

    output.each_batch(
        "ingest",
        stream_input_store(output.spark, location, output.files_per_batch),
        ingest_batch,
    )
    return tables


def retrain_on_new_subjects(
    location: str,
    subject_splits: DataFrame,
    workspace: Workspace,
    output: StreamOutput,
    dataset_settings: DatasetSettings = DatasetSettings(),
    training_settings: TrainingSettings = TrainingSettings(),
) -> BatchTable:
    """Publish a dataset version, retrain and release whenever a new subject has a valid file pair that yields a window.

    A subject is new until a version published by this job contains examples for it. The stream monitors the file
    listing of the input store at ``location`` and opens only new subjects' recordings. Other uploads are deferred to
    the next version. Subjects missing from ``subject_splits`` go to the training split. Returns the ``retrainings``
    table, with the summary of each training run and the number of subjects that triggered it.
    """
    listing = stream_input_store(output.spark, location, output.files_per_batch).select(
        "file_path", "modified_at"
    )
    uploads = output.batch_table("uploads", listing.schema)
    retrainings = output.batch_table(
        "retrainings", StructType.fromDDL(f"n_new_subjects bigint, {SUMMARY_SCHEMA}")
    )
    store = workspace.datasets

    def count_new_subjects(new_files: DataFrame, files: DataFrame) -> int:
        recordings = (
            inventory.recording_files(new_files, dataset_settings.classes)
            .select(*RECORDING_KEY)
            .distinct()
        )
        latest_version = retrainings.read().agg(F.max("data_version")).first()[0]
        if latest_version is not None:
            known_subjects = (
                store.read(SUBJECT_INDEX, latest_version)
                .where("n_examples > 0")
                .select("subject_id")
            )
            recordings = lookup_join(
                recordings,
                known_subjects,
                ["subject_id"],
                "left_anti",
                spread_by=RECORDING_KEY,
            )
        pairs = lookup_join(
            inventory.recording_files(files, dataset_settings.classes),
            recordings,
            RECORDING_KEY,
        )
        spans = decoding.window_spans(
            decoding.assign_file_status(decoding.inspect_files(pairs)),
            dataset_settings.windowing,
        )
        return spans.select("subject_id").distinct().count()

    def retrain_if_needed(batch: DataFrame, batch_id: int) -> None:
        uploads.add(batch, batch_id)
        last_retrain_batch = max(retrainings.batches(), default=-1)
        if last_retrain_batch >= batch_id:
            return
        all_uploads = uploads.read()
        files = open_input_store(output.spark, location)
        n_new_subjects = count_new_subjects(uploads.read([batch_id]), files)
        if not n_new_subjects:
            return
        # Idempotency key: a replayed batch resumes its own dataset publication and training run.
        run_key = f"uploads_{derive_run_id(output.root)}_{batch_id}"
        if last_retrain_batch < 0:
            version = preprocess_files(
                files, subject_splits, store, dataset_settings, run_key
            )
        else:
            version = merge_files(
                files,
                all_uploads.where(F.col("batch") > last_retrain_batch),
                subject_splits,
                store,
                run_key,
            )
        run = train_and_release(
            store.open(version),
            training_settings,
            workspace,
            subject_splits=subject_splits,
            run_key=run_key,
        )
        retrainings.add(
            run.summary.withColumn(
                "n_new_subjects", F.lit(n_new_subjects).cast("bigint")
            ),
            batch_id,
        )

    output.each_batch("retrain", listing, retrain_if_needed)
    return retrainings
