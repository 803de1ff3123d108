"""Tests that examples are rebatched into full slices for scoring, regardless of Spark's Arrow batch size."""

import numpy as np
import pyarrow as pa
import pytest

from sensorframe.model import scoring
from sensorframe.model.network import Network
from tests.support import odd_study
from tests.support.tables import make_dataframe, collect_sorted_rows

N_STEPS = 12
NETWORK = Network.random(N_STEPS, (2, 2, 2, 2), 3, seed=0)
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def examples(spark):
    return make_dataframe(
        spark, "dataset_examples", odd_study.make_short_examples(12, n_steps=N_STEPS)
    ).coalesce(1)


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ([], []),
        ([0], []),
        ([55, 0, 24], [79]),
        ([55] * 4, [64, 64, 92]),
        ([161], [64, 64, 33]),
    ],
)
def test_rebatching_preserves_rows_and_order(given, expected):
    row_ids = iter(range(sum(given)))
    batches = [
        pa.record_batch(
            {"n": pa.array([next(row_ids) for _ in range(size)], pa.int64())}
        )
        for size in given
    ]
    slices = [batch["n"].to_pylist() for batch in scoring.full_slices(batches)]
    assert list(map(len, slices)) == expected and sum(slices, []) == list(
        range(sum(given))
    )


def test_small_arrow_batches_are_merged_for_scoring(examples, configure):
    configure(ARROW_BATCH_SIZE_KEY, "10")
    sizes_df = scoring._apply_networks(
        examples,
        lambda _, x: np.full((x.shape[-1], 1), float(x.shape[-1])),
        {"size": NETWORK},
    )
    assert (
        collect_sorted_rows(sizes_df.selectExpr("size[0]"))
        == [(64,)] * 64 + [(80,)] * 80
    )
