"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from sensorframe.model import example_set
from sensorframe.operators import whole_recordings
from sensorframe.plans import corpus
from sensorframe.queries import balance, datasets, feeds, files, models, windows


@pytest.fixture
def plan_of(spark, configure, study_dir, capsys):
    """Return a function that runs a query and returns the lines of its final physical plan."""
    configure("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(query):
        result_df = query(spark, study_dir)
        result_df.toArrow()
        result_df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0].splitlines()

    return get_final_plan


def find_file_scans(plan):
    return [line for line in plan if "FileScan" in line]


def count_exchanges_with_values(df):
    """Count exchanges in the executed plan that shuffle channel values, as columns or aggregated from the feeds."""
    df.toArrow()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    n_exchanges = 0
    while stack:
        node = stack.pop()
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
        if node.nodeName() == "Exchange":
            n_exchanges += (
                "double" in node.schema().catalogString()
                or "feed_0" in node.child().simpleString(99)
            )
    return n_exchanges


@pytest.mark.parametrize(
    "query",
    [windows.segment_windows, windows.prepare_windows, balance.oversample_windows],
)
def test_channel_values_are_read_once_and_shuffled_once(
    spark, study_dir, plan_of, query
):
    plan = plan_of(query)
    assert sum("acc_x" in scan for scan in find_file_scans(plan)) == 1
    assert any("partial_collect_set(feed_0" in line for line in plan)
    assert count_exchanges_with_values(query(spark, study_dir)) == 1


def test_recalibration_does_not_shuffle_windows(spark, study_dir, monkeypatch):
    counts = []
    monkeypatch.setattr(
        example_set,
        "_moments_by",
        lambda df, _: counts.append(count_exchanges_with_values(df)) or {},
    )
    models.recalibrate_batch_norm(spark, study_dir)
    assert counts == [0]


def test_clean_whole_recordings_checkpoints_exit_states_without_channel_columns(
    spark, study_dir, monkeypatch
):
    checkpointed_columns = []
    checkpoint = whole_recordings.checkpoint
    monkeypatch.setattr(
        whole_recordings,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or checkpoint(df),
    )
    feeds.clean_whole_recordings(spark, study_dir)
    assert checkpointed_columns and all(
        "exits" in columns and "acc_x" not in columns
        for columns in checkpointed_columns
    )


def test_minority_class_samples_are_selected_before_aggregation(plan_of, monkeypatch):
    monkeypatch.setattr(corpus, "COPIES_IN_PLACE", 1)
    plan = plan_of(balance.oversample_windows)
    join_indices = [
        i
        for i, line in enumerate(plan)
        if re.search("BroadcastHashJoin.*LeftSemi", line)
    ]
    join_inputs = [
        next(line for line in plan[i:] if re.search("Aggregate|Exchange|Scan", line))
        for i in join_indices
    ]
    assert len(find_file_scans(join_inputs)) == len(join_indices) == 2


def test_feed_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    feed_scans = find_file_scans(plan_of(windows.segment_windows))
    assert len(feed_scans) == 4
    for scan in feed_scans:
        assert "In(activity, [rest,squat,step])" in scan
        assert not re.search("sampled_at|received_at|ppg_extra", scan)


def test_counting_windows_does_not_read_channel_columns(plan_of):
    assert not any(
        "double" in scan
        for scan in find_file_scans(plan_of(balance.class_balance_plan))
    )


def test_inventory_does_not_read_file_content(plan_of):
    assert not any(
        "file_bytes" in scan
        for scan in find_file_scans(plan_of(files.count_recordings))
    )


def test_version_filter_is_pushed_down_to_scan(plan_of):
    plan = plan_of(datasets.read_dataset_as_of)
    assert "EqualTo(data_version," in find_file_scans(plan)[0]
    assert not any("Exchange" in line for line in plan)
