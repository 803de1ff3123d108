"""Tests that sorting and shuffling samples in bundles gives the same result as using one row per sample."""

import random

import pytest
from pyspark.sql import functions as F

from sensorframe.operators import blocks
from sensorframe.operators.blocks import BlockLayout, assign_blocks, pack_blocks
from sensorframe.operators.bundles import bundle
from sensorframe.plans.preprocessing import preprocess_feeds
from sensorframe.session import SAMPLE_BATCH_SETTINGS
from sensorframe.sources.tables import read_feeds, read_table


def test_bundling_consecutive_samples_reduces_shuffle_rows(spark):
    samples_df = spark.range(5007, numPartitions=1).selectExpr(
        "1 AS key", "int(id) AS position", "id / 2 AS x"
    )
    counts_df = bundle(samples_df, ["key"], "loose", "bundled").agg(
        F.count("loose"), F.count("bundled"), F.count("*")
    )
    assert tuple(counts_df.first()) == (7, 100, 107)


@pytest.mark.parametrize("key", ["key", "array(key)"])
@pytest.mark.parametrize("mixed", [False, True])
def test_pack_blocks_deduplicates_samples_with_gaps_and_nulls(spark, mixed, key):
    rows = [
        (name, i, i / 4 if i % 9 else None)
        for name in ("a", None)
        for i in range(900)
        if i not in (120, 449)
    ]
    rows += [*rows[:300], *rows[::7], ("a", 10, -1.0), ("a", None, 2.0), ("b", 3, 1.0)]
    if mixed:
        random.Random(0).shuffle(rows)
    feed_df = spark.createDataFrame(
        rows, "key string, sample_idx bigint, x double"
    ).withColumn("key", F.expr(key))
    layout = BlockLayout(length=400, before=60, after=100)
    samples = F.sort_array(F.collect_set(F.struct("position", "x")))
    expected_df = (
        assign_blocks(feed_df, layout)
        .groupBy("key", "block")
        .agg(samples["position"], samples["x"])
    )
    actual_df = pack_blocks([feed_df.coalesce(2)], ["key"], layout, bundled=True)
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        map(tuple, expected_df.collect()), key=repr
    )


def test_preprocessing_bundles_both_feeds_and_restores_spark_conf(
    spark, odd_dir, workspace, monkeypatch
):
    bundled_cols = []
    monkeypatch.setattr(
        blocks,
        "bundle",
        lambda df, *args: bundled_cols.append(df.columns[-1]) or bundle(df, *args),
    )
    tables = *read_feeds(spark, odd_dir), read_table(spark, odd_dir, "subject_splits")
    original_conf = list(map(spark.conf.get, SAMPLE_BATCH_SETTINGS))
    preprocess_feeds(*tables, workspace.datasets)
    assert (
        set(bundled_cols) == {"acc_z", "ppg"}
        and list(map(spark.conf.get, SAMPLE_BATCH_SETTINGS)) == original_conf
    )
