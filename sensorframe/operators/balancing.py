"""Class balancing by deterministic oversampling within each subject.

Each window of a balanced subject appears ``floor(M / n)`` times, where ``n`` is the subject's window count for that
label and ``M`` is the count for its majority class. ``window_counts`` is any DataFrame with ``subject_id``,
``label`` and ``n_windows``; it can be derived from recording lengths before any window is extracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.errors import raise_on_invalid_rows
from sensorframe.functions.integers import div, explode_below
from sensorframe.operators.ordering import with_preceding_sum
from sensorframe.operators.skew import explode_range, lookup_join
from sensorframe.operators.splits import resolve_listed_subjects
from sensorframe.schemas import N_CLASSES, WINDOW_KEY

_CLASS_KEY = ("subject_id", "label")
_SPAN_ORDER = ("record_id", "first_window")


def build_balance_plan(
    window_counts: DataFrame, n_classes: int = N_CLASSES
) -> DataFrame:
    """Return ``n_windows``, the oversampling ``factor`` (null for absent classes) and ``n_balanced`` per subject and class."""
    n_windows = F.col("n_windows")
    return (
        window_counts.select("subject_id", F.col("label").alias("own_label"), n_windows)
        .withColumn("label", explode_below(n_classes))
        .groupBy(*_CLASS_KEY)
        .agg(
            F.sum(
                F.when(F.col("label") == F.col("own_label"), n_windows).otherwise(0)
            ).alias("n_windows")
        )
        .withColumn("factor", _balancing_factor())
        .withColumn("n_balanced", F.zeroifnull(n_windows * F.col("factor")))
    )


def check_majority(window_counts: DataFrame, *, strict: bool = False) -> DataFrame:
    """Check that class 0 (rest) is each subject's majority class, allowing ties. If ``strict``, raise on failure."""
    n_windows = F.col("n_windows")
    report = (
        _count_windows_by_class(window_counts)
        .groupBy("subject_id")
        .agg(
            F.sum(F.when(F.col("label") == 0, n_windows).otherwise(0)).alias("n_rest"),
            F.max(n_windows).alias("n_largest"),
            F.min_by(
                "label", F.when(n_windows > 0, F.struct(-n_windows, "label"))
            ).alias("largest_label"),
        )
        .withColumn("passed", F.col("n_rest") == F.col("n_largest"))
    )
    if strict:
        raise_on_invalid_rows(
            report.where("NOT passed"), "rest is not every subject's largest class"
        )
    return report


def compute_oversampling_factors(
    window_counts: DataFrame, subject_splits: DataFrame
) -> DataFrame:
    """Return ``n_windows`` and ``factor`` per subject and label, oversampling only train and validation subjects.

    Test subjects and subjects not listed in ``subject_splits`` keep their original class distribution.
    """
    factor = F.coalesce(
        F.when(F.col("split_name") != "test", _balancing_factor()), F.lit(1)
    )
    return (
        _count_windows_by_class(window_counts)
        .join(resolve_listed_subjects(subject_splits), "subject_id", "left")
        .select(*_CLASS_KEY, "n_windows", factor.alias("factor"))
    )


def subject_index(factors: DataFrame) -> DataFrame:
    """Return each subject's ``n_windows``, ``n_examples`` after balancing, and ``first_row`` offset in the dataset."""
    subject_counts = factors.groupBy("subject_id").agg(
        F.sum("n_windows").alias("n_windows"),
        F.sum(F.col("n_windows") * F.col("factor")).alias("n_examples"),
    )
    return with_preceding_sum(
        subject_counts, "first_row", F.col("n_examples"), ["subject_id"]
    )


def oversample(windows: DataFrame, subject_splits: DataFrame) -> DataFrame:
    """Balance a stored table of windows, adding ``copy_idx``. Jobs that extract windows use ``plan_oversampling``."""
    factors = compute_oversampling_factors(
        windows.withColumn("n_windows", F.lit(1)), subject_splits
    ).drop("n_windows")
    return replicate_windows_distributed(
        lookup_join(windows, factors, _CLASS_KEY, spread_by=WINDOW_KEY)
    )


def replicate_windows(windows: DataFrame) -> DataFrame:
    """Explode each window into ``factor`` rows numbered by ``copy_idx`` (0 is the original), and drop ``factor``."""
    copy_idx = F.explode(F.sequence(F.lit(0), F.col("factor").cast("int") - 1))
    return windows.withColumn("copy_idx", copy_idx).drop("factor")


def replicate_windows_distributed(windows: DataFrame) -> DataFrame:
    """Like ``replicate_windows``, but distribute a window's copies across tasks to avoid skew from large factors."""
    copies = explode_range(windows, WINDOW_KEY, "copy_idx", F.lit(0), F.col("factor"))
    return copies.withColumn("copy_idx", F.col("copy_idx").cast("int")).drop("factor")


def plan_oversampling(spans: DataFrame, subject_splits: DataFrame) -> DataFrame:
    """Add the oversampling ``factor`` to each span of windows."""
    factors = compute_oversampling_factors(spans, subject_splits).drop("n_windows")
    return lookup_join(spans, factors, _CLASS_KEY, spread_by=_SPAN_ORDER)


def plan_indexed_oversampling(spans: DataFrame, subject_splits: DataFrame) -> DataFrame:
    """Like ``plan_oversampling``, but also add the columns that ``dataset_row_number`` uses to number the examples.

    Row numbers are derived from span sizes, so the windows themselves are never sorted.
    """
    n_windows = F.col("n_windows")
    by_subject = Window.partitionBy("subject_id")
    factors = compute_oversampling_factors(spans, subject_splits)
    cumulative_originals = F.sum(n_windows).over(by_subject.orderBy("label"))
    class_offsets = with_preceding_sum(
        factors, "rows_before", n_windows * F.col("factor"), _CLASS_KEY
    ).select(
        *_CLASS_KEY,
        "factor",
        n_windows.alias("class_size"),
        (
            F.min("rows_before").over(by_subject) + cumulative_originals - n_windows
        ).alias("first_original"),
        (
            F.col("rows_before")
            + n_windows
            + F.sum(n_windows).over(by_subject)
            - cumulative_originals
        ).alias("first_copy"),
    )
    ranked_spans = with_preceding_sum(
        spans, "rank_shift", n_windows, _SPAN_ORDER, _CLASS_KEY
    )
    ranked_spans = ranked_spans.withColumn(
        "rank_shift", F.col("rank_shift") - F.col("first_window")
    )
    return lookup_join(ranked_spans, class_offsets, _CLASS_KEY, spread_by=_SPAN_ORDER)


def dataset_row_number() -> Column:
    """Return the gapless row number of an example planned by ``plan_indexed_oversampling``.

    The order is: subject, originals before copies, label, ``copy_idx``, record and window.
    """
    copy_idx = F.col("copy_idx")
    copy_offset = F.col("first_copy") + (copy_idx - 1) * F.col("class_size")
    rank_in_class = F.col("window_idx") + F.col("rank_shift")
    return (
        F.when(copy_idx == 0, F.col("first_original")).otherwise(copy_offset)
        + rank_in_class
    )


def _count_windows_by_class(window_counts: DataFrame) -> DataFrame:
    return window_counts.groupBy(*_CLASS_KEY).agg(F.sum("n_windows").alias("n_windows"))


def _balancing_factor() -> Column:
    # A subject has one row per class here, so the window partition is tiny even for the largest subject.
    return div(
        F.max("n_windows").over(Window.partitionBy("subject_id")),
        F.nullifzero("n_windows"),
    )
