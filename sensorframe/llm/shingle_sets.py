"""Build the deduplicated candidate shingle sets of a corpus for the Jaccard similarity join.

A set cannot reach the threshold if too many of its shingles are unique to it. Counting only the shingles in one hash
range prunes most documents at a fraction of the shuffle cost. The remaining documents have all their shingles counted.
Pruning is exact: a set is dropped only if it cannot match any other set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.errors import SettingsError
from sensorframe.llm.arrays import lengths_to_offsets, from_lists, to_lists
from sensorframe.llm.frames import checkpoint_and_release, with_computed_columns
from sensorframe.llm.prefix_filter import compute_prefix_masks
from sensorframe.llm.words import hash_words, shingle_sets
from sensorframe.operators.skew import lookup_join, with_group_totals

# Size of the probed hash range, as a multiple of the fraction of a set that may be missing from a match.
PROBE_FACTOR = 1.6
# Target number of tokens per block. Each set counts as at least MIN_WEIGHT, which also limits the sets per block.
BLOCK_WEIGHT, MIN_WEIGHT = 1 << 18, 1 << 10

SET_KEY_COLUMNS = ("set_id", "doc_id", "n_shingles")
PROFILE_SCHEMA = (
    "set_id bigint, doc_id bigint, n_shingles bigint, tokens array<bigint>, marks array<tinyint>, "
    "home bigint, n_at_home bigint, n_unusual bigint"
)


@dataclass(frozen=True)
class ShingleSets:
    """``sizes`` holds the ``doc_id`` and ``n_shingles`` of every row. ``copies`` maps each duplicate's ``doc_id`` to
    ``first_id``, the smallest id with the same set. ``sets`` holds one representative per candidate set, with its
    shared ``tokens``, their prefix masks (``marks``), and a ``block`` that tends to contain its near-duplicates too.
    """

    sizes: DataFrame
    copies: DataFrame
    sets: DataFrame


def prepare_sets(docs: DataFrame, width: int, min_percent: int) -> ShingleSets:
    """Build candidate sets from the full texts. Shingles are compared by 64-bit hash and whole sets by 128-bit hash."""
    if width < 1 or not 0 < min_percent <= 100:
        raise SettingsError(
            "a shingle needs a word, and the similarity must be from 1 to 100 percent"
        )
    # "edition" is a content hash that distinguishes different texts with the same id.
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("edition"), "text"
    )
    probed = _probe_shingle_sets(texts, width, min_percent)
    candidates = probed.where("doc_id IS NOT NULL AND n_shingles > 0").where(
        _can_meet_threshold(F.col("n_shingles") - F.col("n_own"), min_percent)
    )
    first_id = F.min("doc_id").alias("first_id")
    candidates = checkpoint_and_release(
        with_group_totals(candidates, ["fingerprint"], first_id, spread_by=["set_id"])
    )
    representatives = (
        candidates.where("doc_id = first_id")
        .groupBy("doc_id", "edition")
        .agg(F.min("set_id").alias("set_id"))
    )
    sets = _build_profiles(
        lookup_join(texts, representatives, ["doc_id", "edition"]).drop("edition"),
        width,
        min_percent,
    )
    duplicates = candidates.where("doc_id != first_id").select("doc_id", "first_id")
    return ShingleSets(
        probed.select("doc_id", "n_shingles"), duplicates, _assign_blocks(sets)
    )


def _can_meet_threshold(n_shared: Column, min_percent: int) -> Column:
    return 100 * n_shared.cast("bigint") >= min_percent * F.col("n_shingles")


def _probe_shingle_sets(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Compute each row's set size, fingerprint and ``n_own``, the number of probed shingles unique to that row."""
    n_probed_buckets = math.ceil(1024 * PROBE_FACTOR * (100 - min_percent) / 100)

    def summarize(values: pa.Array) -> list:
        shingles, offsets = shingle_sets(*hash_words(values), width)
        fingerprints = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        is_probed = shingles & 1023 < n_probed_buckets
        return [
            np.diff(offsets),
            fingerprints,
            to_lists(shingles[is_probed], lengths_to_offsets(is_probed)[offsets]),
        ]

    schema = "n_shingles bigint, fingerprint binary, counted array<bigint>"
    summaries = with_computed_columns(
        texts, "text", summarize, schema, keep_source=False
    )
    summaries = checkpoint_and_release(
        summaries.withColumn("set_id", F.monotonically_increasing_id())
    )
    unique_counts = (
        summaries.select("set_id", F.explode("counted").alias("token"))
        .groupBy("token")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .where("set_id = last")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_own"))
    )
    return checkpoint_and_release(
        summaries.drop("counted")
        .join(unique_counts, "set_id", "left")
        .fillna({"n_own": 0})
    )


def _build_profiles(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Compute all shingle frequencies and build a profile for each set that can still meet the threshold."""

    def compute_shingles(values: pa.Array) -> list:
        shingles, offsets = shingle_sets(*hash_words(values), width)
        return [np.diff(offsets), to_lists(shingles, offsets)]

    shingled = with_computed_columns(
        texts,
        "text",
        compute_shingles,
        "n_shingles bigint, tokens array<bigint>",
        keep_source=False,
    )
    occurrences = checkpoint_and_release(shingled.dropDuplicates(["set_id"])).select(
        *SET_KEY_COLUMNS, F.explode("tokens").alias("token")
    )
    # Both sides of the join are checkpointed, which lets Spark split the skewed partition of a frequent shingle.
    frequencies = checkpoint_and_release(
        occurrences.groupBy("token").count().where("count > 1")
    )
    shared_tokens = (
        occurrences.join(frequencies.hint("shuffle_hash"), "token")
        .repartition("set_id")
        .groupBy(*SET_KEY_COLUMNS)
        .agg(
            F.collect_list("token").alias("tokens"),
            F.collect_list("count").alias("frequencies"),
        )
        .where(_can_meet_threshold(F.size("tokens"), min_percent))
    )
    return checkpoint_and_release(
        shared_tokens.mapInArrow(
            lambda batches: _profile_batches(batches, min_percent), PROFILE_SCHEMA
        )
    )


def _profile_batches(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    """Compute each set's prefix masks and blocking key ``home``: its smallest token of typical frequency, which its
    near-duplicates usually share. ``n_unusual`` counts the atypical tokens and is lowest for the original of a group.
    """
    for batch in batches:
        (all_tokens, offsets), all_frequencies = (
            from_lists(batch["tokens"]),
            from_lists(batch["frequencies"])[0],
        )
        prefix_masks, set_stats = [], []
        for size, (start, end) in zip(
            batch["n_shingles"].to_pylist(), pairwise(offsets)
        ):
            tokens = all_tokens[start:end]
            frequencies = all_frequencies[start:end]
            prefix_masks.append(
                compute_prefix_masks(tokens, frequencies, size, min_percent)
            )
            median = np.sort(frequencies)[len(tokens) // 2]
            typical_indices = np.flatnonzero(
                (2 * frequencies >= median) & (frequencies <= 2 * median)
            )
            key_index = typical_indices[tokens[typical_indices].argmin()]
            set_stats.append(
                (tokens[key_index], frequencies[key_index], size - len(typical_indices))
            )
        new_columns = {"marks": to_lists(np.concatenate(prefix_masks), offsets)}
        new_columns |= zip(("home", "n_at_home", "n_unusual"), np.array(set_stats).T)
        yield pa.record_batch(
            {name: batch[name] for name in (*SET_KEY_COLUMNS, "tokens")} | new_columns
        )


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Hash sets into blocks by ``home``, salting any key that would fill more than half a block."""
    weight = F.greatest(F.size("tokens"), F.lit(MIN_WEIGHT))
    total_weight = sets.agg(F.sum(weight)).first()[0] or 1
    salt = F.pmod(
        F.xxhash64("doc_id"), F.ceil(2 * F.col("n_at_home") * weight / BLOCK_WEIGHT)
    )
    return sets.withColumn(
        "block",
        F.pmod(F.xxhash64("home", salt), math.ceil(total_weight / BLOCK_WEIGHT)),
    )
