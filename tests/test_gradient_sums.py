"""Each task sums its partial gradient over full slices, so the result is independent of Spark's Arrow batch size."""

import numpy as np

from sensorframe.model import training
from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from tests.support import odd_study
from tests.support.tables import make_dataframe

N_STEPS = 12


def test_gradients_are_bitwise_identical_across_arrow_batch_sizes(spark, configure):
    examples_df = make_dataframe(
        spark, "dataset_examples", odd_study.make_short_examples(12, n_steps=N_STEPS)
    )
    network = Network.random(N_STEPS, (4, 4, 4, 4), 3, seed=0)
    dropout = training.DropoutConfig((0.1, 0.1, 0.5), seed=1)
    results = []
    with ExampleSet.usable(examples_df, N_STEPS).cached() as example_set:
        moments = example_set.moments()
        for batch_size in ("2", "1000"):
            configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
            results.append(
                training.batch_gradients(example_set, network, moments, dropout)
            )
    (score, grads), (other_score, other_grads) = results
    assert score == other_score and all(
        np.array_equal(grads[name], other_grads[name]) for name in grads
    )
