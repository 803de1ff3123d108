"""Packing and unpacking of strips: rows that hold a fixed number of consecutive samples from all sensors.

Grouping samples into strips fuses the feeds, deduplicates samples and greatly reduces the row count, all before
the shuffle. Because strips have a fixed size, Spark can build them with its code-generated hash aggregate, unlike
``collect_list`` or ``collect_set``, and duplicates cannot grow the aggregation buffer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.functions.integers import bitset_mask, explode_below
from sensorframe.functions.signals import finite

# Longer strips generate so much code that compilation time outweighs the runtime savings.
STRIP_SAMPLES = 8


def pack_strips(feeds: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Pack feeds with ``keys``, ``sample_idx`` and channel columns into strips.

    Each strip has the ``sample_idx`` of its first slot and one array per channel, with nulls for empty slots, NaN
    and infinite values. ``held`` contains one bitmap per feed, marking the slots for which that feed has a sample.
    """
    tagged_feeds = (feed.withColumn("feed", F.lit(i)) for i, feed in enumerate(feeds))
    samples = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_feeds,
    )
    channel_types = {
        name: dtype
        for name, dtype in samples.dtypes
        if name not in (*keys, "sample_idx", "feed")
    }
    sample_idx = F.col("sample_idx")
    slot = F.col("slot")
    presence_bitmaps = [
        F.bit_or(F.when(F.col("feed") == i, bitset_mask(slot)).otherwise(0))
        for i in range(len(feeds))
    ]

    def aggregate_by_slot(name: str) -> Column:
        # Duplicate rows are identical, so max() returns the slot's only distinct value.
        slot_exprs = ", ".join(
            f"max(`{name}`) FILTER (WHERE slot = {i})" for i in range(STRIP_SAMPLES)
        )
        return F.expr(f"array({slot_exprs})").alias(name)

    return (
        samples.withColumns(
            {
                name: finite(F.col(name))
                for name in channel_types
                if channel_types[name] == "double"
            }
        )
        .withColumn("slot", (sample_idx % STRIP_SAMPLES).cast("int"))
        .groupBy(*keys, (sample_idx - slot).alias("sample_idx"))
        .agg(
            F.array(*presence_bitmaps).alias("held"),
            *map(aggregate_by_slot, channel_types),
        )
    )


def unpack_strips(strips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode strips into one row per sample present in the first feed, with its ``sample_idx`` and channels."""
    slot = F.col("slot")
    values = [F.get(name, slot).alias(name) for name in _channel_columns(strips, keys)]
    return (
        strips.withColumn("slot", explode_below(STRIP_SAMPLES))
        .where(F.bit_get(F.get("held", 0), slot) == 1)
        .select(*keys, (F.col("sample_idx") + slot).alias("sample_idx"), *values)
    )


def _channel_columns(strips: DataFrame, keys: Sequence[str]) -> list[str]:
    return [
        name for name in strips.columns if name not in (*keys, "sample_idx", "held")
    ]
