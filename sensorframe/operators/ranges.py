"""Sets of sample positions, represented as 64-bit bitmaps or inclusive ranges from ``first_idx`` to ``last_idx``.

Positions are first grouped into bitmap words (see ``integers.bitset_word_index``). Ranges are then sorted only within
regions of ``REGION_SIZE`` positions, and at most two per region reach the window that spans a whole recording.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.integers import div

REGION_SIZE = 1 << 20


def range_length() -> Column:
    """Return the number of positions in a range."""
    return F.expr("last_idx - first_idx + 1")


def bitmaps_to_ranges(bitmaps: DataFrame) -> DataFrame:
    """Explode ``word`` and ``bits`` into one row per run of set bits, adding ``first_idx`` and ``last_idx``."""
    ranges_expr = """
        inline(IF(
            bits = -1,
            array(struct(word * 64 AS first_idx, word * 64 + 63 AS last_idx)),
            zip_with(
                filter(sequence(0, 63), i -> bit_get(bits & ~shiftleft(bits, 1), i) = 1),
                filter(sequence(0, 63), i -> bit_get(bits & ~shiftrightunsigned(bits, 1), i) = 1),
                (low, high) -> struct(word * 64 + low AS first_idx, word * 64 + high AS last_idx))))"""
    return bitmaps.selectExpr("*", ranges_expr)


def bit_count_in_range(bitmap_col: str) -> Column:
    """Count the set bits of ``bitmap_col`` that fall within a range from ``bitmaps_to_ranges``."""
    shifted_bits = f"shiftrightunsigned({bitmap_col}, int(first_idx % 64))"
    return F.expr(
        f"bigint(bit_count(shiftleft({shifted_bits}, int(63 - (last_idx - first_idx)))))"
    )


def merge_ranges(
    ranges: DataFrame, keys: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Merge adjacent ranges from ``bitmaps_to_ranges`` into maximal ranges per key, summing the ``summed`` columns."""
    region_keys = [*keys, "region"]
    # Gaps and islands: the cumulative count of skipped positions changes only at a gap between ranges.
    island_id = F.col("last_idx") - F.sum(range_length()).over(
        Window.partitionBy(*region_keys).orderBy("first_idx")
    )
    aggregates = [
        F.min("first_idx").alias("first_idx"),
        F.max("last_idx").alias("last_idx"),
    ]
    aggregates += [F.sum(name).alias(name) for name in summed]

    def merge_by_region(df: DataFrame, region: Column) -> DataFrame:
        islands = df.withColumn("region", region).withColumn("skipped", island_id)
        return (
            islands.groupBy(*region_keys, "skipped")
            .agg(*aggregates)
            .drop("region", "skipped")
        )

    # The second pass assigns a null region to ranges on a region boundary, so they merge across regions.
    is_interior = F.expr(
        f"first_idx % {REGION_SIZE} > 0 AND last_idx % {REGION_SIZE} < {REGION_SIZE - 1}"
    )
    return merge_by_region(
        merge_by_region(ranges, _region_index()), F.when(is_interior, _region_index())
    )


def find_gaps(
    ranges: DataFrame, end_positions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find the maximal gaps not covered by the ranges from ``bitmaps_to_ranges``.

    Each key is checked from position 0 to its ``last_idx`` in ``end_positions``.
    """
    region_keys = [*keys, "region"]
    ranges = ranges.withColumn("region", _region_index())
    spans = ranges.groupBy(*region_keys).agg(
        F.min("first_idx").alias("first_idx"), F.max("last_idx").alias("last_idx")
    )
    sentinels = end_positions.select(
        *keys, "last_idx", (F.col("last_idx") + 1).alias("first_idx")
    )
    within_regions = _find_preceding_gaps(ranges, region_keys, before_first=None).drop(
        "region"
    )
    between_regions = _find_preceding_gaps(
        spans.drop("region").unionByName(sentinels), keys, before_first=-1
    )
    return within_regions.unionByName(between_regions)


def _region_index() -> Column:
    return div(F.col("first_idx"), REGION_SIZE)


def _find_preceding_gaps(
    ranges: DataFrame, keys: Sequence[str], before_first: int | None
) -> DataFrame:
    previous_end = F.lag("last_idx", 1, before_first).over(
        Window.partitionBy(*keys).orderBy("first_idx")
    )
    gaps = ranges.select(
        *keys,
        (previous_end + 1).alias("first_idx"),
        (F.col("first_idx") - 1).alias("last_idx"),
    )
    return gaps.where("first_idx <= last_idx")
