"""Subject-level train, validation and test splits.

Overlapping windows from one subject are near-duplicates, so a random row-level split would cause data leakage.
Assignment precedence is test, then validation, then train. New (unlisted) subjects default to train.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError, raise_on_invalid_rows
from sensorframe.operators.examples import example_key, example_order
from sensorframe.operators.ordering import with_row_number
from sensorframe.operators.skew import lookup_join
from sensorframe.schemas import CHANNELS, SPLITS, TABLE_SCHEMAS
from sensorframe.storage import create_small_dataframe


def splits_from_lists(
    spark: SparkSession,
    train: Sequence[int],
    validation: Sequence[int],
    test: Sequence[int],
) -> DataFrame:
    """Build a ``subject_splits`` table from three lists of subject ids. Duplicate ids raise ``SettingsError``."""
    _check_distinct([*train, *validation, *test])
    entries = (
        {"subject_id": subject_id, "split_name": name, "list_pos": position}
        for name, subject_ids in zip(SPLITS, (train, validation, test))
        for position, subject_id in enumerate(subject_ids)
    )
    return create_small_dataframe(spark, entries, TABLE_SCHEMAS["subject_splits"])


def with_split_position(subjects: DataFrame) -> DataFrame:
    """Assign each subject a consecutive, zero-based ``split_pos`` within its ``split_name``, in ``list_pos`` order."""
    numbered = with_row_number(
        subjects.withColumn("place", _subject_order()),
        "split_pos",
        ["place"],
        ["split_name"],
    )
    return numbered.select("split_name", "split_pos", "subject_id")


def parse_split_lists(split_lists: DataFrame) -> DataFrame:
    """Parse rows of split name and dash-separated subject ids into a ``subject_splits`` table."""
    subject_ids = F.regexp_extract_all("ids", F.lit("(?:^|-)(-?[0-9]+)")).cast(
        "array<bigint>"
    )
    entries = split_lists.toDF("split_name", "ids").select(
        "split_name", F.posexplode(subject_ids)
    )
    return entries.selectExpr(
        "col AS subject_id", "split_name", "bigint(pos) AS list_pos"
    )


def select_subjects(examples: DataFrame, subject_ids: Sequence[int]) -> DataFrame:
    """Filter examples to the given subjects and add their ``list_pos``. The filter is pushed down to the scan."""
    _check_distinct(subject_ids)
    subject_id = F.col("subject_id")
    list_pos = (
        F.array_position(F.lit(list(subject_ids)).cast("array<bigint>"), subject_id) - 1
    )
    return examples.where(subject_id.isin(*subject_ids)).withColumn(
        "list_pos", list_pos
    )


def resolve_listed_subjects(subject_splits: DataFrame) -> DataFrame:
    """Return one row per listed subject with its highest-precedence ``split_name`` and first ``list_pos`` in it.

    Both are null if the subject appears only under unknown split names.
    """
    precedence = F.array_position(F.lit(list(reversed(SPLITS))), F.col("split_name"))
    return (
        subject_splits.groupBy("subject_id")
        .agg(
            F.min(
                F.when(precedence > 0, F.struct(precedence, "list_pos", "split_name"))
            ).alias("winner")
        )
        .select(
            "subject_id",
            "winner.split_name",
            "winner.list_pos",
            F.lit(False).alias("is_new"),
        )
    )


def with_split(examples: DataFrame, subject_splits: DataFrame) -> DataFrame:
    """Add the subject's ``split_name`` and ``list_pos`` to each example, and flag unlisted subjects as ``is_new``."""
    listed = resolve_listed_subjects(subject_splits)
    return _assign_new_subjects_to_train(
        lookup_join(
            examples, listed, ["subject_id"], "left", spread_by=example_key(examples)
        )
    )


def assign_subjects(examples: DataFrame, subject_splits: DataFrame) -> DataFrame:
    """Return one row per subject in ``examples`` with its split, ``is_new`` flag and zero-based ``split_pos``."""
    subjects = examples.select("subject_id").distinct()
    assigned = _assign_new_subjects_to_train(
        subjects.join(resolve_listed_subjects(subject_splits), "subject_id", "left")
    )
    numbered = with_row_number(
        assigned.withColumn("place", _subject_order()),
        "split_pos",
        ["place"],
        ["split_name"],
    )
    return numbered.select("subject_id", "split_name", "is_new", "split_pos")


def number_split_rows(examples: DataFrame) -> DataFrame:
    """Return the keys and labels of examples from ``with_split``, with a consecutive ``split_row`` per split."""
    keys = examples.drop(*CHANNELS).withColumn(
        "place", F.struct(_subject_order(), *example_order(examples))
    )
    return with_row_number(keys, "split_row", ["place"], ["split_name"]).drop("place")


def take_from_split(examples: DataFrame, split_name: str, count: int) -> DataFrame:
    """Return the first ``count`` examples of one split from ``with_split``, numbered by ``split_row``.

    Only the keys are collected at first. The full rows are then read with a filter that is pushed down to the scan.
    """
    key_columns = example_key(examples)
    sort_columns = [_subject_order(), *example_order(examples)]
    split_examples = examples.where(F.col("split_name") == split_name)
    selected_keys = (
        split_examples.orderBy(*sort_columns).select(*key_columns).take(count)
    )
    for name in key_columns:
        split_examples = split_examples.where(
            F.col(name).isin([row[name] for row in selected_keys])
        )
    split_row = (
        F.row_number().over(Window.partitionBy("split_name").orderBy(*sort_columns)) - 1
    )
    return (
        split_examples.orderBy(*sort_columns)
        .limit(count)
        .withColumn("split_row", split_row.cast("bigint"))
    )


def find_list_problems(
    subject_splits: DataFrame, subjects: DataFrame, *, strict: bool = False
) -> DataFrame:
    """Return one row per listed subject and ``problem``: repeated, overlapping, unknown_list or unknown_subject.

    ``subjects`` is any table of the known ``subject_id`` values. If ``strict`` is set, any problem raises an error.
    """
    listed = (
        subject_splits.groupBy("subject_id", "split_name")
        .count()
        .groupBy("subject_id")
        .agg(
            F.sum("count").alias("n_entries"),
            F.array_join(F.sort_array(F.collect_list("split_name")), ",").alias(
                "split_names"
            ),
            (F.max("count") > 1).alias("repeated"),
            (F.count("*") > 1).alias("overlapping"),
            F.some(~F.col("split_name").isin(*SPLITS)).alias("unknown_list"),
        )
    )
    known_subjects = (
        subjects.select("subject_id").distinct().withColumn("known", F.lit(True))
    )
    problem_flags = [
        "repeated",
        "overlapping",
        "unknown_list",
        F.isnull("known").alias("unknown_subject"),
    ]
    problems = (
        listed.join(known_subjects, "subject_id", "left")
        .unpivot(
            ["subject_id", "n_entries", "split_names"],
            problem_flags,
            "problem",
            "applies",
        )
        .where("applies")
        .select("subject_id", "problem", "n_entries", "split_names")
    )
    if strict:
        raise_on_invalid_rows(problems, "the subject lists are faulty")
    return problems


def _assign_new_subjects_to_train(joined: DataFrame) -> DataFrame:
    return joined.fillna({"is_new": True, "split_name": "train"})


def _subject_order() -> Column:
    """Return the sort key within a split: listed subjects in list order, then unlisted subjects by id."""
    return F.struct(F.isnull("list_pos").alias("unlisted"), "list_pos", "subject_id")


def _check_distinct(subject_ids: Sequence[int]) -> None:
    if len(set(subject_ids)) < len(subject_ids):
        raise SettingsError("a subject may be listed only once, and in only one list")
