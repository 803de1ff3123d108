"""Skew-resistant joins, aggregations and explodes that distribute hot keys across the cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.session import task_count
from sensorframe.storage import checkpoint

# Session config key and default for the lookup broadcast threshold, in bytes.
BROADCAST_BYTES_SETTING = "spark.sensorframe.broadcastBytes"
BROADCAST_BYTES = 32 * 1024 * 1024

# Using several salts per task distributes a hot key roughly evenly across all tasks.
SALTS_PER_TASK = 16
# A group's salts are collected into one row, so the salt count must not grow with cluster size.
GROUP_SALTS = 1024


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` with a narrow, slower-growing lookup table of scalar columns, such as one row per subject.

    The lookup is checkpointed and its size estimated. A small lookup is broadcast to avoid shuffling ``df``.
    Otherwise this uses ``salted_join``, or an unsalted shuffle hash join if ``spread_by`` is left empty because
    ``on`` is unique in ``df``. ``how`` must be inner or any left join type.
    """
    lookup = checkpoint(lookup)
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    if _estimate_size_bytes(lookup) <= broadcast_threshold:
        return df.join(F.broadcast(lookup), list(on), how)
    if spread_by:
        return salted_join(df, lookup, on, how, spread_by=spread_by)
    return df.join(lookup.hint("shuffle_hash"), list(on), how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join ``df`` with a ``lookup`` that has one row per key, salting the join key with a hash of ``spread_by``.

    Lookup rows are replicated only for the salts their key uses, so rare keys need few copies. Finding those
    salts requires a second pass over the key columns of ``df``.
    """
    salted = df.withColumn(
        "_salt", _salt(spread_by, SALTS_PER_TASK * task_count(df.sparkSession))
    )
    replicated_lookup = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(
        replicated_lookup.hint("shuffle_hash"), [*on, "_salt"], how
    ).drop("_salt")


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys`` but without moving a group to one partition.

    The totals are pre-aggregated, then joined back on the salts that the group uses. Keys must not be null.
    """
    salted = df.withColumn("_salt", _salt(spread_by, GROUP_SALTS))
    totals = salted.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *aggregates
    )
    return salted.join(
        totals.withColumn("_salt", F.explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def explode_range(
    df: DataFrame, keys: Sequence[str], output_col: str, first: Column, count: Column
) -> DataFrame:
    """Explode each row into ``count`` rows, with ``output_col`` counting up from ``first``.

    Each row is split into about ``sqrt(count)`` chunks, which are repartitioned by ``keys`` and chunk start and
    then exploded, so no single task generates all the output of one row.
    """
    last = first + count - 1
    chunk_size = F.ceil(F.sqrt(count))
    chunk_start = F.col("_start")
    return (
        df.where(count > 0)
        .withColumn(
            "_start", F.explode(F.sequence(first.cast("bigint"), last, chunk_size))
        )
        .repartition(task_count(df.sparkSession), *keys, chunk_start)
        .withColumn(
            output_col,
            F.explode(
                F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, last))
            ),
        )
        .drop("_start")
    )


def _salt(columns: Sequence[str], n_salts: int) -> Column:
    return F.pmod(F.xxhash64(*columns), n_salts)


def _estimate_size_bytes(df: DataFrame) -> int:
    # An in-memory row takes one 8-byte word per column, a few header words, and the bytes of its strings.
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    return (
        df.agg(F.sum(sum(string_sizes, F.lit(8 * (len(df.columns) + 3))))).first()[0]
        or 0
    )
