"""Convert to and from the wide format: step columns ``0`` to ``window_size - 1`` (channel vectors) and ``target``.

With over a thousand columns, the format is slow to plan and scan, so it is used only for export and import. Step
columns are referenced in SQL expressions, which takes one JVM call instead of thousands.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.errors import DataError
from sensorframe.functions.signals import finite
from sensorframe.operators.examples import has_shape
from sensorframe.operators.ordering import with_preceding_sum
from sensorframe.operators.skew import explode_range, lookup_join
from sensorframe.schemas import CHANNELS


def to_wide(examples: DataFrame, window_size: int, keys: Sequence[str]) -> DataFrame:
    """Convert examples with the expected shape to wide format, replacing NaN and infinite values with null."""
    steps = F.transform(
        F.arrays_zip(*CHANNELS),
        lambda step: F.array(*(finite(step[name]) for name in CHANNELS)),
    )
    return (
        examples.where(has_shape(window_size))
        .select(
            *keys, steps.alias("steps"), F.col("label").cast("double").alias("target")
        )
        .selectExpr(
            *keys,
            *(f"steps[{step}] AS `{step}`" for step in range(window_size)),
            "target",
        )
    )


def unpivot_steps(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot to one row per example and step, with ``step_idx``, ``step_values`` and ``target``."""
    return wide_df.select(
        *keys,
        F.posexplode(_step_array(wide_df)).alias("step_idx", "step_values"),
        "target",
    )


def from_wide(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert wide rows to a ``label`` and one array per channel. Inverse of ``to_wide``."""

    def extract_channel(channel_idx: int) -> Column:
        return F.transform("steps", lambda step: F.get(step, channel_idx)).alias(
            CHANNELS[channel_idx]
        )

    steps_df = wide_df.select(
        *keys,
        F.col("target").cast("int").alias("label"),
        _step_array(wide_df).alias("steps"),
    )
    return steps_df.select(*keys, "label", *map(extract_channel, range(len(CHANNELS))))


def restore_subjects(wide_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Rebuild windows with their subjects from a wide table keyed only by ``row_no``.

    ``index_df`` holds ``n_examples`` per ``subject_pos``; each subject's rows are contiguous and in that order.
    Raises ``DataError`` if the counts do not sum to the row count, as rows would be assigned to the wrong subjects.
    """
    n_examples = F.col("n_examples")
    n_rows, *row_no_stats = wide_df.agg(
        F.count("*"), F.count_distinct("row_no"), F.min("row_no"), F.max("row_no")
    ).first()
    n_indexed, n_invalid = index_df.agg(
        F.zeroifnull(F.sum(n_examples)), F.count("*") - F.count_if(n_examples >= 0)
    ).first()
    if n_indexed != n_rows:
        raise DataError(
            f"the subject index counts {n_indexed} examples, but the wide table has {n_rows}"
        )
    if n_invalid or n_rows and row_no_stats != [n_rows, 0, n_rows - 1]:
        raise DataError(
            "the counts of the index must not be null or negative, and rows must be numbered from 0"
        )
    row_ranges = with_preceding_sum(index_df, "first_row", n_examples, ["subject_pos"])
    row_subjects = explode_range(
        row_ranges, ["subject_pos"], "row_no", F.col("first_row"), n_examples
    )
    windows = lookup_join(
        from_wide(wide_df, ["row_no"]),
        row_subjects.select("row_no", "subject_pos"),
        ["row_no"],
        "left",
    )
    return windows.select("row_no", "subject_pos", "label", *CHANNELS)


def _step_array(wide_df: DataFrame) -> Column:
    """Return an array of all step columns in numeric order, so that column 2 comes before column 10."""
    step_columns = sorted(
        (name for name in wide_df.columns if name.isdecimal()), key=int
    )
    return F.expr(
        "array(" + ", ".join(f"`{name}`" for name in step_columns) + ")"
    ).cast("array<array<double>>")
