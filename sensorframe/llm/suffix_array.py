"""Distributed suffix array, longest common prefix (LCP) array and longest previous factors for integer sequences.

``sequences`` is a materialized table of ``seq``, a unique non-negative id, and ``symbols``, an array of non-negative
integers. A suffix is identified by ``seq`` and ``offset``, and is earlier than another if that pair is smaller. Matches
never cross sequence boundaries. Work is partitioned by sequence or by rank range to avoid skew from frequent symbols.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm.frames import checkpoint_and_release
from sensorframe.session import task_count

SUFFIXES_PER_TASK = 1 << 19
# Prefix doubling starts by directly sorting prefixes of this many symbols (Flick and Aluru, 2015).
INITIAL_PREFIX_LENGTH = 8

SUFFIX_COLUMNS = ("seq", "offset", "symbol")
RANGE_RANK_SCHEMA = (
    "seq bigint, offset int, symbol bigint, rank bigint, matched int, live boolean, part int, "
    "row int, rank_start int, key_start int, agreeing int, tied boolean, end_key array<bigint>"
)


def build_suffix_array(sequences: DataFrame, n_suffixes: int) -> DataFrame:
    """Sort suffixes by prefix doubling; return ``seq``, ``offset``, first ``symbol``, 0-based ``rank`` and ``matched``.

    Each round orders suffixes of equal rank by the rank of their second half. ``matched`` is a lower bound on the LCP
    with the preceding suffix, recorded when their tie was broken: exact below ``INITIAL_PREFIX_LENGTH``, otherwise more
    than half the LCP. A sequence is finished once none of its suffixes is tied, so late rounds see only long repeats.
    """
    spark = sequences.sparkSession
    seq_window = Window.partitionBy("seq")
    # Each sequence ends in a unique sentinel that sorts before all symbols and ranks.
    sentinel = -1 - F.col("seq")
    padded_prefix = F.concat(
        F.slice("symbols", F.col("offset") + 1, INITIAL_PREFIX_LENGTH),
        F.array_repeat(sentinel, INITIAL_PREFIX_LENGTH),
    )
    initial_state = {
        "rank": F.lit(0).cast("bigint"),
        "matched": F.lit(0),
        "live": F.lit(True),
    }
    suffixes = (
        sequences.select(
            "seq", "symbols", F.posexplode("symbols").alias("offset", "symbol")
        )
        .select(
            *SUFFIX_COLUMNS,
            F.slice(padded_prefix, 1, INITIAL_PREFIX_LENGTH).alias("rest"),
        )
        .withColumns(initial_state)
    )
    finished = []
    prefix_length = 0
    n_active = n_suffixes
    while True:
        local_ranks = checkpoint_and_release(
            suffixes.repartitionByRange(
                _n_ranges(spark, n_active), "rank", "rest", "seq", "offset"
            )
            .sortWithinPartitions(F.desc("live"), "rank", "rest")
            .withColumn("part", F.spark_partition_id())
            .mapInArrow(_rank_range, RANGE_RANK_SCHEMA)
        )
        finished.append(local_ranks.where("NOT live"))
        ranked, n_active, has_ties = _merge_range_ranks(
            local_ranks.where("live"), prefix_length
        )
        if not has_ties:
            results = [
                df.select(*SUFFIX_COLUMNS, "rank", "matched")
                for df in [*finished, ranked]
            ]
            return reduce(DataFrame.union, results).coalesce(
                max(task_count(spark), _n_ranges(spark, n_suffixes))
            )
        prefix_length = 2 * prefix_length or INITIAL_PREFIX_LENGTH
        second_half_rank = F.coalesce(
            F.lead("rank", prefix_length).over(seq_window.orderBy("offset")), sentinel
        )
        suffixes = ranked.withColumns(
            {"rest": F.array(second_half_rank), "live": F.max("tied").over(seq_window)}
        )


def with_lcp(suffix_array: DataFrame, sequences: DataFrame) -> DataFrame:
    """Replace ``matched`` with ``lcp``, the length of the longest common prefix with the preceding suffix by rank.

    Adjacent suffix pairs with the same two sequences, the same offset difference and overlapping known matches end at
    the same mismatch. They share one slice comparison, so the cost of a long repeat is linear rather than quadratic.
    """
    entries = checkpoint_and_release(suffix_array.withColumnRenamed("matched", "half"))
    known_lcp = entries.where(F.col("half") < INITIAL_PREFIX_LENGTH).withColumnRenamed(
        "half", "lcp"
    )
    previous = entries.selectExpr(
        "rank + 1 AS rank", "seq AS other_seq", "offset AS other_offset"
    )
    start = F.expr("int(offset div half + 1) * half")
    shift = F.col("other_offset") - F.col("offset")
    comparisons = (
        entries.where(F.col("half") >= INITIAL_PREFIX_LENGTH)
        .join(previous, "rank")
        .groupBy("seq", "other_seq", "half", start.alias("start"), shift.alias("shift"))
        .agg(F.collect_list(F.struct("offset", "symbol", "rank")).alias("suffixes"))
    )

    def with_slice(
        df: DataFrame, seq_col: str, output_col: str, start_offset: Column
    ) -> DataFrame:
        joined = df.join(
            sequences.select(F.col("seq").alias(seq_col), "symbols"), seq_col
        )
        return joined.withColumn(
            output_col, F.slice("symbols", start_offset + 1, 2 * F.col("half"))
        ).drop("symbols")

    sliced = with_slice(comparisons, "seq", "own", F.col("start"))
    sliced = with_slice(sliced, "other_seq", "other", F.col("start") + F.col("shift"))
    matches = F.zip_with(
        "own", "other", lambda left, right: F.coalesce(left == right, F.lit(False))
    )
    end = (
        F.col("start")
        + F.array_position(F.array_append(matches, False), False).cast("int")
        - 1
    )
    compared = sliced.select("seq", "suffixes", end.alias("end")).select(
        "seq", "end", F.inline("suffixes")
    )
    return known_lcp.unionByName(
        compared.withColumn("lcp", F.col("end") - F.col("offset")).drop("end")
    )


def longest_previous_factors(sequences: DataFrame) -> DataFrame:
    """Compute ``factor``, the length of the longest substring at each ``seq`` and ``offset`` that also starts earlier.

    Suffixes that share a prefix form an LCP interval, in which all but the earliest are repeats of that prefix.
    The first pass resolves the intervals contained in each rank range. For intervals still open at either end of a
    range it leaves one suffix per depth, which a second pass resolves.
    """
    n_suffixes = sequences.agg(F.sum(F.size("symbols"))).first()[0] or 0
    range_size = max(
        1, math.ceil(n_suffixes / _n_ranges(sequences.sparkSession, n_suffixes))
    )
    entries = with_lcp(build_suffix_array(sequences, n_suffixes), sequences)
    schema = "seq bigint, offset int, symbol bigint, rank bigint, lcp int, factor int"
    by_range = entries.withColumn("range", F.expr(f"rank div {range_size}")).groupBy(
        "range"
    )
    first_pass = checkpoint_and_release(
        by_range.applyInArrow(
            lambda table: _close_intervals(table, whole=False), schema
        )
    )
    by_symbol = first_pass.where("factor IS NULL").groupBy("symbol")
    second_pass = by_symbol.applyInArrow(
        lambda table: _close_intervals(table, whole=True), schema
    )
    return (
        first_pass.where("factor IS NOT NULL")
        .union(second_pass)
        .select("seq", "offset", "factor")
    )


def _n_ranges(spark: SparkSession, n_suffixes: int) -> int:
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(n_suffixes / SUFFIXES_PER_TASK)
    )


def _rank_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Annotate each row of a sorted partition with the start indices of its rank and full key, and whether it is tied.

    ``agreeing`` counts the leading elements of ``rest`` shared with the previous key. The first and last ``live`` rows
    also get an ``end_key``: their key followed by the number of tied rows in the partition.
    """
    if not (all_batches := list(batches)):
        return
    batch = pa.concat_batches(all_batches)
    row_indices = np.arange(len(batch), dtype=np.int32)
    is_active = batch["live"].to_numpy(zero_copy_only=False)
    keys = np.column_stack(
        [
            batch["rank"].to_numpy(),
            batch["rest"].flatten().to_numpy().reshape(len(batch), -1),
        ]
    )
    differs = np.diff(keys, axis=0, prepend=keys[:1] - 1) != 0
    is_new_key = differs.any(axis=1)
    key_start = np.maximum.accumulate(row_indices * is_new_key)
    tied = ~(is_new_key & np.append(is_new_key[1:], True))
    end_keys: list[list[int] | None] = [None] * len(batch)
    for row in (0, is_active.sum() - 1) if is_active.any() else ():
        end_keys[row] = [*keys[row], tied.sum()]
    new_columns = {
        "row": row_indices,
        "rank_start": np.maximum.accumulate(row_indices * differs[:, 0]),
        "key_start": key_start,
        "agreeing": differs[key_start, 1:].argmax(axis=1).astype(np.int32),
        "tied": tied,
        "end_key": pa.array(end_keys, pa.list_(pa.int64())),
    }
    yield pa.record_batch(
        {
            name: batch[name]
            for name in (*SUFFIX_COLUMNS, "rank", "matched", "live", "part")
        }
        | new_columns
    )


def _merge_range_ranks(
    local_ranks: DataFrame, prefix_length: int
) -> tuple[DataFrame, int, bool]:
    """Increase each rank by the number of suffixes with the same rank and a smaller key.

    Return the re-ranked suffixes, their count, and whether any ties remain.
    """
    endpoints = sorted(
        local_ranks.where("end_key IS NOT NULL").collect(),
        key=lambda end: (end.part, end.row),
    )
    by_partition = [list(rows) for _, rows in groupby(endpoints, lambda end: end.part)]
    boundaries = _resolve_range_boundaries(
        [(rows[0], rows[-1]) for rows in by_partition]
    )
    boundaries_json = json.dumps(
        [
            boundaries.get(partition_id)
            for partition_id in range(max(boundaries, default=0) + 1)
        ]
    )
    schema = "array<struct<same_rank: bigint, same_key: bigint, agreeing: int, runs_on: int>>"
    boundary = F.from_json(F.lit(boundaries_json), schema)[F.col("part")]
    row = F.col("row")

    def adjust_start(start_col: str, n_preceding: Column) -> Column:
        return F.when(F.col(start_col) == 0, -n_preceding).otherwise(F.col(start_col))

    rank_delta = adjust_start("key_start", boundary.same_key) - adjust_start(
        "rank_start", boundary.same_rank
    )
    key_lcp = F.when(F.col("key_start") == 0, boundary.agreeing).otherwise(
        F.col("agreeing")
    )
    ranked = local_ranks.select(
        *SUFFIX_COLUMNS,
        (F.col("rank") + rank_delta).alias("rank"),
        F.when(rank_delta > 0, prefix_length + key_lcp)
        .otherwise(F.col("matched"))
        .alias("matched"),
        (
            F.col("tied")
            | (row == 0) & (boundary.same_key > 0)
            | (row == boundary.runs_on)
        ).alias("tied"),
    )
    has_ties = any(end.end_key[-1] for end in endpoints) or any(
        entry["same_key"] for entry in boundaries.values()
    )
    return ranked, sum(rows[-1].row + 1 for rows in by_partition), has_ties


def _resolve_range_boundaries(
    ranges: list[tuple[Row, Row]],
) -> dict[int, dict[str, int]]:
    """Compute boundary metadata for each partition from its first and last rows.

    ``same_rank`` and ``same_key`` count the preceding rows with its first rank and first key. ``agreeing`` is that
    key's match length with the previous key. ``runs_on`` is the last row's index if its key continues into the next
    partition, otherwise -1.
    """
    boundaries = {}
    last_key = []
    previous = {}
    run_lengths = (0, 0)
    for first, last in ranges:
        key = first.end_key[:-1]
        n_equal = len(commonprefix([key, last_key]))
        boundary = {
            "same_rank": run_lengths[0] * (n_equal > 0),
            "same_key": 0,
            "agreeing": max(n_equal - 1, 0),
            "runs_on": -1,
        }
        if n_equal == len(key):
            boundary |= {"same_key": run_lengths[1], "agreeing": previous["agreeing"]}
            boundaries[previous["part"]]["runs_on"] = previous["row"]
        run_starts = (
            last.rank_start or -boundary["same_rank"],
            last.key_start or -boundary["same_key"],
        )
        boundaries[first.part], last_key, run_lengths = (
            boundary,
            last.end_key[:-1],
            [last.row + 1 - start for start in run_starts],
        )
        previous = {
            "part": last.part,
            "row": last.row,
            "agreeing": last.agreeing if last.key_start else boundary["agreeing"],
        }
    return boundaries


def _close_intervals(table: pa.Table, whole: bool) -> pa.Table:
    """Assign a factor to each suffix whose best-matching remaining neighbour is earlier, and pop it from the stack.

    This is safe because that neighbour matches any other suffix at least as far. Unresolved suffixes get their ``lcp``
    with the preceding unresolved suffix. ``whole`` means that no suffix after the table shares a prefix with it.
    """
    table = table.sort_by("rank")
    text_order = np.lexsort(
        (table["offset"].to_numpy(), table["seq"].to_numpy())
    ).argsort().tolist() + [-1]
    lcp = table["lcp"].to_pylist() + [0]
    factors: list[int | None] = [None] * len(table)
    stack: list[int] = []
    for row in range(len(table) + whole):
        while stack:
            top = stack[-1]
            repeats_left = (
                len(stack) > 1
                and text_order[stack[-2]] < text_order[top]
                and lcp[top] >= lcp[row]
            )
            repeats_right = text_order[row] < text_order[top] and lcp[row] >= lcp[top]
            if not (repeats_left or repeats_right or lcp[top] == lcp[row] == 0):
                break
            factors[stack.pop()], lcp[row] = max(lcp[top], lcp[row]), min(
                lcp[top], lcp[row]
            )
        stack.append(row)
    suffixes = table.select([*SUFFIX_COLUMNS, "rank"])
    return suffixes.append_column("lcp", pa.array(lcp[:-1], pa.int32())).append_column(
        "factor", pa.array(factors, pa.int32())
    )
