"""Preprocessing: build and publish a dataset version from recording files or sensor feeds.

Each job segments the recordings into windows, cleans and normalizes them, balances the classes of the training and
validation subjects, and publishes the examples with their subject index and a quarantine table of rejected inputs.
It returns the new version number. To resume an interrupted run, pass the same ``run_key`` again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.operators import balancing, cleaning, inventory
from sensorframe.operators.examples import select_with_key
from sensorframe.operators.skew import lookup_join
from sensorframe.plans.corpus import Corpus, FeedCorpus, FileCorpus
from sensorframe.schemas import ACC_CHANNELS, CHANNELS, TABLE_SCHEMAS, enforce_schema
from sensorframe.session import (
    SAMPLE_BATCH_ROWS,
    SAMPLE_BATCH_SETTINGS,
    get_overrides_if_unset,
    temporary_settings,
)
from sensorframe.settings import DatasetSettings
from sensorframe.sources.dataset_store import EXAMPLES, QUARANTINE, DatasetStore

# The Arrow batch byte limit is disabled only if a full batch of windows has at most this many values (32 MB).
VALUES_PER_BATCH = 4 << 20


def preprocess_files(
    files: DataFrame,
    subject_splits: DataFrame,
    store: DatasetStore,
    settings: DatasetSettings = DatasetSettings(),
    run_key: str | None = None,
) -> int:
    """Publish a version built from an input store's files. Invalid files are quarantined and never fail the job."""
    return _publish(FileCorpus(files, settings), subject_splits, store, run_key)


def preprocess_feeds(
    acc: DataFrame,
    ppg: DataFrame,
    subject_splits: DataFrame,
    store: DatasetStore,
    settings: DatasetSettings = DatasetSettings(),
    run_key: str | None = None,
) -> int:
    """Publish a version built from the two row-per-sample feeds, which must match their declared schemas."""
    feeds = enforce_schema(acc, TABLE_SCHEMAS["acc_samples"]), enforce_schema(
        ppg, TABLE_SCHEMAS["ppg_samples"]
    )
    within_batch_limit = (
        SAMPLE_BATCH_ROWS * settings.window_size * len(CHANNELS) <= VALUES_PER_BATCH
    )
    with temporary_settings(
        store.spark,
        (
            get_overrides_if_unset(store.spark, SAMPLE_BATCH_SETTINGS)
            if within_batch_limit
            else {}
        ),
    ):
        return _publish(
            FeedCorpus(*feeds, settings, bundled=True), subject_splits, store, run_key
        )


def merge_files(
    files: DataFrame,
    new_files: DataFrame,
    subject_splits: DataFrame,
    store: DatasetStore,
    run_key: str | None = None,
) -> int:
    """Publish a version incrementally, rebuilding only the subjects affected by ``new_files``.

    ``files`` is the whole input store, including the new files. An affected subject is rebuilt from all its files,
    since a late-arriving file can complete a pair and change the class balance. Other subjects' files are not
    decoded, and their examples are not rewritten. The result equals a full rebuild with the same subject splits.
    """
    previous = store.open()
    classes = previous.settings.classes
    affected_subjects = _get_affected_subjects(new_files, previous.settings)

    def filter_by_subject(df: DataFrame, how: str, row_key: list[str]) -> DataFrame:
        return lookup_join(
            df, affected_subjects, ["subject_id"], how, spread_by=row_key
        )

    affected_files = filter_by_subject(
        inventory.recording_files(files, classes), "left_semi", ["file_path"]
    )
    unaffected_quarantine = filter_by_subject(
        store.read(QUARANTINE, previous.number), "left_anti", ["file_path"]
    )
    corpus = FileCorpus(affected_files, previous.settings)
    return store.replace_subjects(
        affected_subjects,
        _build_balanced_examples(corpus, subject_splits),
        subjects=inventory.subjects_with_files(new_files),
        quarantine=corpus.quarantine().unionByName(unaffected_quarantine),
        run_key=run_key,
    )


def report_merge(
    store: DatasetStore, old_version: int, new_version: int, new_files: DataFrame
) -> DataFrame:
    """Return example counts per subject and label before and after a merge, flagging rebuilt subjects as ``touched``.

    ``sum_abs_acc`` is the sum of absolute accelerometer values, a checksum for comparison with a full rebuild.
    """
    group_key = ["subject_id", "label"]
    merged = store.open(new_version)
    abs_acc_sum = F.aggregate(
        F.concat(*ACC_CHANNELS),
        F.lit(0.0),
        lambda total, x: total + F.zeroifnull(F.abs(x)),
    )
    previous_counts = (
        store.open(old_version)
        .examples.groupBy(*group_key)
        .agg(F.count("*").alias("n_before"))
    )
    affected_subjects = _get_affected_subjects(new_files, merged.settings).withColumn(
        "touched", F.lit(True)
    )
    return (
        merged.examples.groupBy(*group_key)
        .agg(F.count("*").alias("n_after"), F.sum(abs_acc_sum).alias("sum_abs_acc"))
        .join(previous_counts, group_key, "left")
        .join(affected_subjects, "subject_id", "left")
        .fillna({"touched": False, "n_before": 0})
        .select(*group_key, "touched", "n_before", "n_after", "sum_abs_acc")
    )


def _get_affected_subjects(
    new_files: DataFrame, settings: DatasetSettings
) -> DataFrame:
    return (
        inventory.recording_files(new_files, settings.classes)
        .select("subject_id")
        .distinct()
    )


def _build_balanced_examples(corpus: Corpus, subject_splits: DataFrame) -> DataFrame:
    plan = balancing.plan_oversampling(corpus.spans(), subject_splits)
    return select_with_key(corpus.examples(plan, cleaning.prepare), *CHANNELS)


def _publish(
    corpus: Corpus, subject_splits: DataFrame, store: DatasetStore, run_key: str | None
) -> int:
    examples = store.written_table(run_key, EXAMPLES) if run_key else None
    if examples is None:
        examples = _build_balanced_examples(corpus, subject_splits)
    subjects = corpus.subjects()
    quarantine = corpus.quarantine()
    return store.publish(
        examples,
        corpus.settings,
        subjects=subjects,
        quarantine=quarantine,
        run_key=run_key,
    )
