"""Tests that approximate queries stay within their error bounds."""

import math
from collections import defaultdict

import pytest

from sensorframe.queries import feeds
from sensorframe.schemas import CLASSES, RAW_RECORDING_KEY, SENSOR_CHANNELS
from tests.support.plain import non_finite_to_null
from tests.support.tables import load_rows, collect_sorted_rows


@pytest.fixture(params=["study_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def finite_values(data_dir, sensor):
    """Return finite values keyed by (activity, channel), then by (subject_id, record_id, sample_idx)."""
    groups = defaultdict(dict)
    for row in (
        load_rows(data_dir, f"{sensor}_samples")
        .drop_columns(["sampled_at", "received_at"])
        .to_pylist()
    ):
        for channel in SENSOR_CHANNELS[sensor]:
            if row["activity"] in CLASSES and non_finite_to_null([row[channel]]) != [
                None
            ]:
                groups[row["activity"], channel][
                    row["subject_id"], row["record_id"], row["sample_idx"]
                ] = row[channel]
    return groups


def quantile(values, q, scale):
    return sorted(values)[math.ceil(len(values) * q / scale) - 1]


def test_channel_quantiles(spark, data_dir):
    expected = [
        (*group, pct, len(values), quantile(values.values(), pct, 100))
        for sensor in SENSOR_CHANNELS
        for group, values in finite_values(data_dir, sensor).items()
        for pct in (1, 25, 50, 75, 99)
    ]
    assert collect_sorted_rows(
        feeds.approx_channel_quantiles(spark, data_dir)
    ) == sorted(expected)


def test_jump_quantiles(spark, data_dir):
    expected = []
    for group, values in finite_values(data_dir, "acc").items():
        triples = (
            (value, values.get((s, r, i - 1)), values.get((s, r, i + 1)))
            for (s, r, i), value in values.items()
        )
        jumps = [
            min(abs(value - left), abs(value - right))
            for value, left, right in triples
            if None not in (left, right)
        ]
        counts = len(jumps), sum(jump > 5000 for jump in jumps)
        expected += [
            (*group, q, *counts, quantile(jumps, q, 10_000)) for q in (9900, 9990, 9999)
        ]
    assert collect_sorted_rows(feeds.approx_spike_threshold(spark, data_dir)) == sorted(
        expected
    )


def test_daily_coverage_is_within_five_percent(spark, data_dir):
    keys_by_day = defaultdict(list)
    for row in load_rows(data_dir, "acc_samples").to_pylist():
        keys_by_day[row["received_at"].date()].append(
            tuple(row[name] for name in (*RAW_RECORDING_KEY, "sample_idx"))
        )
    actual = collect_sorted_rows(feeds.approx_feed_coverage(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (day, len(keys)) for day, keys in keys_by_day.items()
    )
    subjects_to_date = set()
    for day, _, *estimates in actual:
        subjects_to_date |= {key[0] for key in keys_by_day[day]}
        exact_counts = [
            len({key[:prefix_length] for key in keys_by_day[day]})
            for prefix_length in (1, 3, 4)
        ]
        assert estimates == pytest.approx(
            [*exact_counts, len(subjects_to_date)], rel=0.05, abs=2
        )
