"""Tests for signal repair and normalization, within windows and across whole recordings."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorframe.errors import DataError
from sensorframe.functions import repairs
from sensorframe.operators import cleaning, whole_recordings
from sensorframe.operators.blocks import BLOCK_SAMPLES
from sensorframe.schemas import CHANNELS, FUSED_SAMPLES_SCHEMA
from tests.support import odd_study, plain
from tests.support.tables import (
    make_arrow_table,
    assert_same_table,
    make_feed_rows,
    make_dataframe,
)

_ = None
WORKED_EXAMPLES = {
    cleaning.repair_missing: [
        ([1, _, 3, 4], [1, 2, 3, 4]),
        ([1, _, _, 4], [1, _, _, 4]),
        ([_, 2, 3, 10], [6, 2, 3, 10]),
        ([1, 2, 3, _], [1, 2, 3, _]),
        ([_], [_]),
    ],
    cleaning.repair_zeros: [
        ([8, 0, 4, 6], [8, 6, 4, 6]),
        ([8, 0, 0, 0, 6], [8, 4, 2, 4, 6]),
        ([0, 2, 3, 10], [6, 2, 3, 10]),
        ([1, 2, 3, 0], [1, 2, 3, 0]),
        ([8, 0, _, _, 6], [8, _, _, _, 6]),
    ],
    cleaning.repair_spikes: [
        ([0, 6000, 0, 0], [0, 0, 0, 0]),
        ([0, 5000, 0, 0], [0, 5000, 0, 0]),
        ([0, 9000, 0, 9000, 0], [0, 0, 0, 0, 0]),
        ([0, 9000, 9000, 0], [0, 9000, 9000, 0]),
        ([0, 6000, 20000, 20000], [0, 10000, 20000, 20000]),
        ([0, _, _, 9000, 0], [0, _, _, 9000, 0]),
        ([9000, 0, 0, 9000], [9000, 0, 0, 9000]),
    ],
    cleaning.center: [([1, 2, 3, 6], [-2, -1, 0, 3]), ([1, _, _, 3], [_, _, _, _])],
    cleaning.standardize: [
        ([2, 4, 4, 4, 5, 5, 7, 9], [-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2]),
        ([0.1, 0.1, 0.1], [0, 0, 0]),
        ([1, _, _, 3], [-1, _, _, 1]),
        ([_, _], [_, _]),
    ],
}


@pytest.mark.parametrize(
    "operator", WORKED_EXAMPLES, ids=lambda operator: operator.__name__
)
def test_operator_matches_worked_examples(spark, operator):
    raw, expected = zip(*WORKED_EXAMPLES[operator], ([], []), (None, None))
    windows_df = make_dataframe(spark, "id int, signal array<double>", enumerate(raw))
    assert (
        tuple(row.signal for row in sorted(operator(windows_df, ["signal"]).collect()))
        == expected
    )


def test_strict_cleaning_fails_only_on_fault_in_last_sample(spark):
    valid = [1, 2, 3]
    rows = [
        (0, [1, _, 3], valid, valid, [0, 2, 3]),
        (1, valid, valid, valid, [1, 2, 0]),
        (2, [1, 2, _], *[valid] * 3),
    ]
    windows_df = make_dataframe(spark, f"id int, {plain.CHANNEL_ARRAYS_SCHEMA}", rows)
    cleaning.clean(windows_df.where("id = 0"), strict=True)
    with pytest.raises(DataError, match="'id': 1.*'id': 2"):
        cleaning.clean(windows_df, strict=True)


@given(
    st.lists(
        st.lists(
            st.sampled_from([None, 0.0, 0.0, 1.0, 5000.0, 9000.0, -9000.0, 2e4]),
            min_size=1,
        ),
        min_size=1,
    )
)
def test_vectorized_repair_matches_reference_implementation(windows):
    column = pa.array(windows, pa.list_(pa.float64()))
    without_zeros = repairs.repair_windows(
        column, repairs.dropout_rule, wrap=True
    ).field("repaired")
    without_spikes = repairs.repair_windows(
        column, repairs.spike_rule(), wrap=False
    ).field("repaired")
    assert without_zeros.to_pylist() == [
        plain.repair_faults(window, plain.is_dropout, wrap=True) for window in windows
    ]
    assert without_spikes.to_pylist() == [
        plain.repair_faults(window, plain.is_spike) for window in windows
    ]


def test_repair_propagates_across_multiple_blocks(spark):
    n_samples = 6 * BLOCK_SAMPLES + 100
    recordings = {}
    for record_id, first_value in enumerate([0, 9000]):
        signals = odd_study.signals(n_samples)
        # Spike repair flattens the whole oscillation to the value that precedes it.
        signals[:, 0] = [first_value] * 10 + [0, 9000] * (n_samples // 2 - 5)
        signals[:, 1] = np.arange(n_samples) % 3 * 20_000 + np.random.default_rng(
            record_id
        ).normal(0, 999, n_samples)
        signals[:, 2] = np.arange(n_samples) * 6000.1
        # In the second recording the zeros follow missing values, so they all become null.
        signals[50:-20, 3] = 0
        signals[48:50, 3] = [700, np.nan][record_id]
        recordings[record_id] = signals
    rows = [
        row
        for record_id, signals in recordings.items()
        for row in make_feed_rows((0, "rest", record_id), signals)
    ]
    expected = [
        (0, 0, record_id, sample_idx, *values)
        for record_id, signals in recordings.items()
        for sample_idx, values in enumerate(
            zip(
                *(
                    plain.clean(*channel, wrap=False)
                    for channel in zip(CHANNELS, signals.T)
                )
            )
        )
    ]
    cleaned_df = whole_recordings.clean_recordings(
        make_dataframe(spark, "acc_samples", rows),
        make_dataframe(spark, "ppg_samples", rows),
    )
    assert_same_table(cleaned_df, make_arrow_table(FUSED_SAMPLES_SCHEMA, expected))
