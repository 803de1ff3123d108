"""Mix data sources to target weights, where a document may belong to several sources.

Documents with the same membership pattern form a pool. A minimum-cost flow uses only the pool sizes to allocate tokens
from each pool to each source (see ``quotas``). Every document has a seeded sampling hash, and each pool is sampled in
hash order, wrapping around for each epoch. A plan is therefore just a few hash ranges per pool, and applying it does
not shuffle the documents.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.llm.frames import (
    collect_at_most,
    unused_column_name,
    checkpoint_and_release,
)
from sensorframe.llm.quotas import Source, capped_targets, route_tokens
from sensorframe.operators.skew import SALTS_PER_TASK
from sensorframe.session import task_count
from sensorframe.storage import create_small_dataframe

SAMPLING_HASH_RANGE = 1 << 62
MAX_PATTERNS = 100_000

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that defines which documents are selected, how many times and for which source.

    ``quotas`` has one row per source: ``source``, ``source_size``, ``target`` and ``routed``, the number of tokens
    allocated by the flow. ``routed`` is below the target only when sources compete for the same documents.
    """

    quotas: DataFrame
    ranges: DataFrame
    pattern: Column
    draw: Column

    def with_picks(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``picked_for``, an array with one source name per sampled copy of the document."""
        join_key = unused_column_name(docs, "pattern")
        ranges_col = unused_column_name(docs, "ranges")
        joined_df = docs.join(
            F.broadcast(self.ranges.toDF(join_key, ranges_col)),
            self.pattern == F.col(join_key),
            "left",
        )
        picked_sources = F.filter(
            ranges_col,
            lambda hash_range: (hash_range.low <= self.draw)
            & (self.draw < hash_range.high),
        ).getField("source")
        return joined_df.withColumn(
            "picked_for", F.coalesce(picked_sources, F.array())
        ).drop(join_key, ranges_col)

    def select(self, docs: DataFrame) -> DataFrame:
        """Return one row per sampled copy, with a zero-based ``copy_idx`` and its source in ``picked_for``."""
        picks_col = unused_column_name(docs, "picks")
        picks_df = (
            self.with_picks(docs)
            .withColumnRenamed("picked_for", picks_col)
            .drop("copy_idx")
        )
        return picks_df.select(
            "*", F.posexplode(picks_col).alias("copy_idx", "picked_for")
        ).drop(picks_col)


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 2,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus size, with at most ``max_epochs`` passes over any pool.

    ``sources`` is the array of sources a document belongs to, and ``size`` is its token count. ``weights`` maps source
    names to weights, or is a callable that builds the mapping from all names sorted by code point, nulls last. A
    source without a weight gets no tokens. Documents are never split, so a source can deviate from its routed token
    count by at most one document per pool.

    A null name is treated as a regular source. A document with a null or empty array has no source and is never
    sampled. A null or negative size counts as 0. Rows with the same ``doc_id``, including null, share a hash and are
    sampled together. Empty input produces an empty plan. The flow is solved on the driver using one total per pattern,
    so exceeding ``max_patterns`` patterns raises an error.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise SettingsError(
            "the budget must not be negative, and max_epochs must be positive"
        )
    pattern = F.to_json(F.array_sort(F.array_distinct(sources.cast("array<string>"))))
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 2)
    size = F.greatest(size.cast("bigint"), F.lit(0))
    eligible_df = docs.where(F.size(sources) > 0)
    doc_sizes_df = checkpoint_and_release(
        eligible_df.select(
            pattern.alias("pattern"), sampling_hash.alias("draw"), size.alias("size")
        )
    )

    pattern_totals = dict(
        sorted(
            collect_at_most(
                doc_sizes_df.groupBy("pattern").sum("size"),
                max_patterns,
                "membership patterns",
            )
        )
    )
    pool_sizes = {
        tuple(json.loads(pattern_key)): total
        for pattern_key, total in pattern_totals.items()
    }
    source_sizes: Counter[Source] = Counter()
    for source_names, total in pool_sizes.items():
        source_sizes.update(dict.fromkeys(source_names, total))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=lambda name: (name is None, name)))
    targets = capped_targets(
        source_sizes, weights, budget_share * sum(pool_sizes.values()), max_epochs
    )
    flow = route_tokens(
        pool_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    routed_tokens: Counter[Source] = Counter()
    for allocations in flow.values():
        routed_tokens.update(allocations)
    rows = (
        {
            "source": source,
            "source_size": source_sizes[source],
            "target": targets[source],
            "routed": routed_tokens[source],
        }
        for source in source_sizes
    )
    quotas_df = create_small_dataframe(
        docs.sparkSession,
        rows,
        "source string, source_size bigint, target double, routed bigint",
    )
    token_ranges = {
        pattern_key: list(_stretches(flow[source_names], pattern_totals[pattern_key]))
        for pattern_key, source_names in zip(pattern_totals, pool_sizes)
    }
    return MixPlan(
        quotas_df,
        _to_hash_ranges(doc_sizes_df, token_ranges, pattern_totals),
        pattern,
        sampling_hash,
    )


def _stretches(
    allocations: Mapping[Source, int], pool_size: int
) -> Iterator[tuple[Source, int, int]]:
    """Yield consecutive ``(source, start, end)`` token ranges for the allocations, wrapping at ``pool_size``."""
    offset = 0
    for source, remaining in allocations.items():
        while remaining:
            end = min(offset + remaining, pool_size)
            yield source, offset, end
            remaining = remaining - (end - offset)
            offset = end % pool_size


def _to_hash_ranges(
    doc_sizes_df: DataFrame,
    token_ranges: Mapping[str, list[tuple[Source, int, int]]],
    pattern_totals: Mapping[str, int],
) -> DataFrame:
    """Convert each pool's token ranges to sampling hash ranges."""
    boundaries = {
        (pattern, end)
        for pattern, pool_ranges in token_ranges.items()
        for _, _, end in pool_ranges
        if end < pattern_totals[pattern]
    }
    cutoffs = _find_hash_cutoffs(doc_sizes_df, boundaries)
    for pattern, total in pattern_totals.items():
        cutoffs[pattern, 0], cutoffs[pattern, total] = 0, SAMPLING_HASH_RANGE
    rows = (
        {
            "pattern": pattern,
            "ranges": [
                (source, cutoffs[pattern, start], cutoffs[pattern, end])
                for source, start, end in pool_ranges
            ],
        }
        for pattern, pool_ranges in token_ranges.items()
    )
    schema = "pattern string, ranges array<struct<source: string, low: bigint, high: bigint>>"
    return create_small_dataframe(doc_sizes_df.sparkSession, rows, schema)


def _find_hash_cutoffs(
    doc_sizes_df: DataFrame, boundaries: set[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """Map each (pattern, token offset) to a hash cutoff selecting exactly the documents with an earlier midpoint.

    A histogram of the hashes locates the bucket containing the offset, and only that bucket is sorted. The bucket
    count scales with the cluster and does not affect the result.
    """
    spark = doc_sizes_df.sparkSession
    shift = (
        SAMPLING_HASH_RANGE // (SALTS_PER_TASK * task_count(spark))
    ).bit_length() - 1
    bucketed_df = doc_sizes_df.withColumn("bucket", F.shiftright("draw", shift))
    boundaries_df = create_small_dataframe(
        spark,
        ({"pattern": pattern, "cut": offset} for pattern, offset in boundaries),
        "pattern string, cut bigint",
    )
    size = F.col("size")
    offset_in_bucket = F.col("rest")
    boundary_buckets_df = (
        bucketed_df.groupBy("pattern", "bucket")
        .agg(F.sum(size).alias("size"))
        .withColumn(
            "before",
            F.sum(size).over(Window.partitionBy("pattern").orderBy("bucket")) - size,
        )
        .join(F.broadcast(boundaries_df), "pattern")
        .withColumn("rest", F.col("cut") - F.col("before"))
        .where((offset_in_bucket >= 0) & (offset_in_bucket < size))
        .select("pattern", "bucket", "cut", "rest")
    )
    doubled_midpoint = (
        2 * F.sum(size).over(Window.partitionBy("pattern", "cut").orderBy("draw"))
        - size
    )
    cutoffs_df = (
        bucketed_df.join(F.broadcast(boundary_buckets_df), ["pattern", "bucket"])
        .groupBy("pattern", "cut", "rest", "bucket", "draw")
        .agg(F.sum(size).alias("size"))
        .withColumn("is_before", doubled_midpoint < 2 * offset_in_bucket)
        .withColumn(
            "holds_cut",
            (doubled_midpoint - size <= 2 * offset_in_bucket)
            & (2 * offset_in_bucket < doubled_midpoint + size),
        )
        .where("holds_cut")
        .select("pattern", "cut", F.col("draw") + F.col("is_before").cast("bigint"))
    )
    return {
        (pattern, offset): cutoff for pattern, offset, cutoff in cutoffs_df.collect()
    }
