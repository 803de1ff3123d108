"""Tests that the data skew utilities preserve results and distribute work across partitions."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.model import sums
from sensorframe.operators import examples, ordering, skew
from sensorframe.plans import corpus
from sensorframe.queries import (
    balance,
    balance_sql,
    datasets,
    datasets_sql,
    feeds,
    feeds_sql,
    runs,
    runs_sql,
)
from tests.support.tables import (
    assert_same_table,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def large_cluster(configure):
    """Simulate large inputs by disabling broadcast joins and shuffle partition coalescing."""
    configure(skew.BROADCAST_BYTES_SETTING, "-1")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which key 0 has half of the rows."""
    return spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id % 101 END AS key"
    )


def max_partition_fraction(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_without_broadcast_matches_regular_join(
    spark, large_cluster, skewed, how
):
    lookup_df = spark.range(50).selectExpr("id AS key", "string(id) AS name")
    joined_df = skew.lookup_join(skewed, lookup_df, ["key"], how, spread_by=["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert max_partition_fraction(joined_df) < 0.25


def test_lookup_join_checks_size_in_bytes_before_broadcasting(
    spark, configure, skewed, capsys
):
    configure(skew.BROADCAST_BYTES_SETTING, "1000")
    for length, is_broadcast in [(10, True), (1000, False)]:
        lookup_df = make_dataframe(
            spark, "key bigint, name string", [(0, "x" * length)]
        )
        skew.lookup_join(skewed, lookup_df, ["key"]).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


def test_group_totals_match_window_aggregation(large_cluster, skewed):
    df = skewed.dropna()
    totals_df = skew.with_group_totals(
        df, ["key"], F.sum("id").alias("total"), spread_by=["id"]
    )
    assert collect_sorted_rows(totals_df, "id", "total") == collect_sorted_rows(
        df.selectExpr("id", "sum(id) OVER (PARTITION BY key)")
    )
    assert max_partition_fraction(totals_df) < 0.25


def test_explode_range_distributes_long_range_across_partitions(spark):
    ranges = [(1, 5, 0), (2, 5, 1), (3, -2, 10), (4, 2**60, 10_001)]
    df = make_dataframe(spark, "key int, first bigint, count bigint", ranges)
    exploded_df = skew.explode_range(df, ["key"], "n", F.col("first"), F.col("count"))
    assert collect_sorted_rows(exploded_df, "key", "n") == [
        (key, first + n) for key, first, count in ranges for n in range(count)
    ]
    assert max_partition_fraction(exploded_df) < 0.25


def test_repartitions_examples_only_when_partition_count_is_low(spark):
    n_partitions = 2 * examples.SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    single_partition_df, multi_partition_df = (
        spark.range(4000, numPartitions=n).toDF("example_id") for n in (1, n_partitions)
    )
    assert (
        max_partition_fraction(examples.repartition_if_small(single_partition_df))
        < 0.25
    )
    assert examples.repartition_if_small(multi_partition_df) is multi_partition_df


def test_running_aggregates_accumulate_across_partitions(spark, large_cluster):
    values = random.Random(0).choices(range(-5, 1000), k=600)
    groups = ["a"] * 400 + ["b"] * 199 + ["c"]
    df = make_dataframe(
        spark, "id int, grp string, value int", zip(range(600), groups, values)
    )

    running_sum_df = ordering.with_preceding_sum(df, "result", F.col("value"), ["id"])
    assert collect_sorted_rows(running_sum_df, "id", "result") == list(
        enumerate(accumulate(values[:-1], initial=0))
    )
    running_max_df = ordering.with_preceding_max(df, "result", F.col("value"), ["id"])
    assert collect_sorted_rows(running_max_df, "id", "result") == list(
        enumerate([None, *accumulate(values[:-1], max)])
    )
    numbered_df = ordering.with_row_number(df, "result", ["id"], ["grp"])
    assert collect_sorted_rows(numbered_df, "id", "result") == list(
        enumerate([*range(400), *range(199), 0])
    )


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 2)

    def compute_partial_sums(batch):
        yield [len(batch), np.eye(2) * batch["id"].to_numpy().sum()]

    count, total = sums.sum_over_rows(
        spark.range(100, numPartitions=7), compute_partial_sums, [(), (2, 2)], 7
    )
    assert (count, total.tolist()) == (100, [[4950, 0], [0, 4950]])


LOOKUP_QUERY_SQL = {
    balance.oversample_windows: balance_sql.OVERSAMPLED_WINDOWS,
    balance.window_yield_by_setting: balance_sql.WINDOW_YIELD,
    feeds.fuse_sensors: feeds_sql.FUSED_SAMPLES,
    datasets.split_examples: datasets_sql.SPLIT_ROWS,
    runs.resolve_run_data_versions: runs_sql.RUN_DATA_VERSIONS,
    runs.run_split_sizes: runs_sql.RUN_SPLIT_SIZES,
    runs.subject_accuracy: runs_sql.SUBJECT_ACCURACY,
    runs.release_logged_runs: runs_sql.RELEASED_REGISTRY,
}


@pytest.mark.parametrize("query", LOOKUP_QUERY_SQL, ids=lambda query: query.__name__)
def test_queries_match_sql_with_broadcast_disabled(
    spark, large_cluster, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(corpus, "COPIES_IN_PLACE", 10)
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, LOOKUP_QUERY_SQL[query]))
