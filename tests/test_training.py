"""Test distributed training against a reference optimizer where results are exact, otherwise by held-out accuracy."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import functions as F

from sensorframe.model import batches, continuation, refit, selection, training
from sensorframe.model.estimator import ActivityClassifier
from sensorframe.model.example_set import ExampleSet
from sensorframe.model.network import Network
from sensorframe.model.weights import load_network
from sensorframe.queries import models
from sensorframe.settings import TrainingSettings
from tests.support import odd_study, plain
from tests.support.tables import (
    START,
    append_rows,
    assert_same_table,
    make_dataframe,
    collect_sorted_rows,
)

N_STEPS = 12
ROWS = odd_study.make_short_examples(4, n_steps=N_STEPS)
SMALL_MODEL_SETTINGS = TrainingSettings(window_size=N_STEPS).with_widths(4, 4, 4, 4)


@pytest.fixture
def examples(spark):
    return make_dataframe(spark, "dataset_examples", ROWS)


def assert_same_weights(actual, expected, tolerance):
    for name, tensor in expected.tensors.items():
        np.testing.assert_allclose(
            actual[name], tensor, rtol=tolerance, atol=tolerance, err_msg=name
        )


def test_continued_training_matches_reference_adam_and_resumes_from_checkpoint(
    spark, examples, tmp_path
):
    inputs, labels = odd_study.to_network_inputs(ROWS)

    def compute_loss(tensors):
        return plain.mean_loss(
            plain.logits(tensors, inputs, batch_statistics=True), labels
        )

    initial_tensors = odd_study.make_network_tensors((2, 2, 2, 2))
    tensors = dict(initial_tensors)
    m = dict.fromkeys(initial_tensors, 0)
    v = dict.fromkeys(initial_tensors, 0)
    expected_losses = [compute_loss(tensors)]
    for step in (1, 2, 3):
        for name, gradient in plain.gradients(tensors, compute_loss).items():
            m[name], v[name] = (
                0.9 * m[name] + 0.1 * gradient,
                0.999 * v[name] + 0.001 * gradient**2,
            )
            update = (
                m[name]
                / (1 - 0.9**step)
                / (np.sqrt(v[name] / (1 - 0.999**step)) + 1e-7)
            )
            tensors[name] = tensors[name] - 0.001 * update
        expected_losses.append(compute_loss(tensors))

    train_set = ExampleSet.usable(examples, N_STEPS)
    continuation.continue_training(
        train_set, Network(N_STEPS, initial_tensors), str(tmp_path), n_updates=2
    )
    # Resume with different initial weights and partitioning; neither should affect the result.
    random_network = Network.random(N_STEPS, (2, 2, 2, 2), 3, seed=1)
    resumed, scores = continuation.continue_training(
        train_set.shared_among(8), random_network, str(tmp_path), n_updates=3
    )
    assert [score.loss for score in scores] == pytest.approx(expected_losses, abs=1e-10)
    assert_same_weights(load_network(spark, f"{tmp_path}/weights_3"), resumed, 0)


def test_seeded_training_is_reproducible_after_cache_eviction_and_repartitioning(
    spark, examples, monkeypatch
):
    settings = TrainingSettings(epochs=2).with_widths(*SMALL_MODEL_SETTINGS.widths)
    original_step = training.Adam.step

    def clear_cache_and_step(*args):
        spark.catalog.clearCache()
        return original_step(*args)

    with ExampleSet.usable(examples, N_STEPS).cached() as train_set:
        expected = training.train(
            train_set.shared_among(8), settings, seed=7, n_batches=2
        )
        monkeypatch.setattr(training.Adam, "step", clear_cache_and_step)
        actual = training.train(train_set, settings, seed=7, n_batches=2)
    assert [scores["train"].n_examples for scores in actual.epochs] == [len(ROWS)] * 2
    assert_same_weights(actual.network, expected.network, 1e-4)


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(0, []), (3, [1, 1, 1]), (11, [3, 3, 3, 2]), (1003, [201] * 4 + [199])],
)
def test_batches_fill_sequentially_and_are_reshuffled_per_seed_and_epoch(
    spark, configure, n, sizes
):
    rows = collect_sorted_rows(
        batches.assign_batches(spark.range(n).toDF("example_id"), [1, 2], 2)
    )
    configure("spark.sql.shuffle.partitions", "37")
    assert rows == collect_sorted_rows(
        batches.assign_batches(
            spark.range(n - 1, -1, -1, 3).toDF("example_id"), [1, 2], 2
        )
    )
    assignments = [
        [row[3] for row in rows if row[1:3] == key]
        for key in itertools.product((1, 2), repeat=2)
    ]
    assert all(
        Counter(assignment) == dict(enumerate(sizes)) for assignment in assignments
    )
    for left, right in (
        itertools.combinations([*assignments, sorted(assignments[0])], 2)
        if n > 100
        else ()
    ):
        pair_counts = Counter(zip(left, right))
        assert len(pair_counts) == 25 and all(
            abs(count - n / 25) <= math.sqrt(n) for count in pair_counts.values()
        )


def test_training_batches_match_assign_batches_for_same_seed(examples, monkeypatch):
    actual_batches = []

    def record_batch(batch, *_):
        actual_batches.append(collect_sorted_rows(batch.rows, "example_id"))
        return training.Score(), {}

    monkeypatch.setattr(training, "batch_gradients", record_batch)
    training.train(
        ExampleSet.usable(examples, N_STEPS),
        TrainingSettings(epochs=2),
        seed=4,
        n_batches=2,
    )
    expected_df = (
        batches.assign_batches(examples, [4], 2, 2)
        .groupBy("epoch", "batch_no")
        .agg(F.collect_list("example_id"))
    )
    assert (
        actual_batches
        == [sorted(zip(ids)) for *_, ids in collect_sorted_rows(expected_df)]
        and actual_batches[0] not in actual_batches[2:]
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_and_predict(name, relabeled_subjects):
        rows = [
            {
                **row,
                "label": (row["label"] + (row["subject_id"] in relabeled_subjects)) % 3,
            }
            for row in odd_study.make_short_examples(3, per_class=1, n_steps=1200)
        ]
        append_rows(tmp_path / name, "dataset_examples", rows)
        append_rows(
            tmp_path / name,
            "dataset_commits",
            [(rows[0]["data_version"], START, 1200, 600, ["a", "b", "c"])],
        )
        append_rows(
            tmp_path / name, "subject_splits", [(1, "validation", 0), (2, "test", 0)]
        )
        return np.array(
            collect_sorted_rows(
                models.train_classifier(spark, str(tmp_path / name)).drop("label")
            )
        )

    expected = train_and_predict("as given", ())
    assert train_and_predict("held out changed", (1, 2)) == pytest.approx(
        expected, abs=1e-9
    )
    assert train_and_predict("training changed", (0,)) != pytest.approx(
        expected, abs=1e-3
    )


def test_cross_validation_does_not_leak_held_out_fold_labels(examples, monkeypatch):
    networks, original_predict = [], selection.predict
    monkeypatch.setattr(
        selection,
        "predict",
        lambda rows, network: networks.append(network)
        or original_predict(rows, network),
    )
    relabeled_df = examples.withColumn(
        "label", F.expr("int((label + 1 - subject_id % 2) % 3)")
    )
    for df in (examples, relabeled_df):
        selection.cross_validate(df, SMALL_MODEL_SETTINGS, n_folds=2)
    assert_same_weights(networks[2], networks[0], 1e-9)
    assert networks[3]["dense2.kernel"] != pytest.approx(
        networks[1]["dense2.kernel"], abs=1e-3
    )


def test_continued_training_reduces_training_loss(spark, study_dir):
    n_updates, n_examples, losses = zip(
        *collect_sorted_rows(models.continue_training(spark, study_dir))
    )
    n_usable = models.deal_epoch_batches(spark, study_dir).count() // 6
    assert (
        n_updates == tuple(range(6))
        and n_examples == (n_usable,) * 6
        and 0 < losses[-1] < losses[0]
    )


def test_estimator_fits_on_valid_training_examples_only(spark, examples):
    params = {
        "windowSize": N_STEPS,
        "widths": SMALL_MODEL_SETTINGS.widths,
        "batchesPerEpoch": 2,
    }
    invalid_rows = [
        {**ROWS[0], "example_id": -1, "label": 3},
        {**ROWS[0], "example_id": -2, "ppg": [math.nan] * N_STEPS},
    ]
    input_df = make_dataframe(
        spark, "dataset_examples", ROWS + invalid_rows
    ).withColumn("held_out", F.col("subject_id") == 3)
    model = ActivityClassifier(validationIndicatorCol="held_out", **params).fit(
        input_df
    )
    assert model.n_dropped == 2
    assert [(row["split_name"], row["n_examples"]) for row in model.history] == [
        ("train", 36),
        ("validation", 12),
    ]
    assert_same_weights(
        model.network,
        ActivityClassifier(**params).fit(examples.where("subject_id < 3")).network,
        1e-9,
    )


def test_pipeline_save_load_round_trip_preserves_logits(examples, tmp_path):
    classifier = ActivityClassifier(
        windowSize=N_STEPS, widths=SMALL_MODEL_SETTINGS.widths, batchesPerEpoch=1
    )
    fitted = Pipeline(stages=[classifier]).fit(examples)
    fitted.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    assert_same_table(
        loaded.transform(examples), fitted.transform(examples), tolerance=0
    )
    assert loaded.stages[0].history == fitted.stages[0].history


def test_refit_on_empty_input_zeroes_output_layer(examples):
    network = Network(N_STEPS, odd_study.make_network_tensors((2, 2, 2, 2)))
    refitted = refit.refit_output_layer(
        ExampleSet.usable(examples.limit(0), N_STEPS), network
    )
    assert not refitted["dense2.kernel"].any() and not refitted["dense2.bias"].any()


def test_cross_validation_with_single_subject_returns_null_predictions(examples):
    predictions_df = selection.cross_validate(
        examples.where("subject_id = 2"), SMALL_MODEL_SETTINGS
    )
    assert collect_sorted_rows(predictions_df, "fold", "prediction") == [(0, None)] * 12


def test_training_loss_decreases_over_epochs(spark, large_study_dir):
    history = {
        (row.split_name, row.epoch): row
        for row in models.training_history(spark, large_study_dir).collect()
    }
    assert sorted(history) == [
        (name, epoch) for name in ("train", "validation") for epoch in (1, 2, 3)
    ]
    assert history["train", 3].loss < min(history["train", 1].loss, math.log(3))


def test_classifier_meets_minimum_accuracy_on_test_subjects(spark, large_study_dir):
    rows = models.train_classifier(spark, large_study_dir).collect()
    assert all(
        row.prediction == np.argmax([row.logit_0, row.logit_1, row.logit_2])
        for row in rows
    )
    assert (
        len(rows) >= 100
        and np.mean([row.prediction == row.label for row in rows]) >= 0.5
    )


def test_cross_validation_beats_majority_class_baseline_on_unseen_subjects(
    spark, large_study_dir
):
    rows = models.cross_validate_by_subject(spark, large_study_dir).collect()
    subject_folds = sorted({(row.subject_id, row.fold) for row in rows})
    assert [fold for _, fold in subject_folds] == [
        i % 3 for i in range(len(subject_folds))
    ]
    assert sum(row.prediction == row.label for row in rows) > max(
        Counter(row.label for row in rows).values()
    )


def test_hyperparameter_sweep_selects_trial_with_highest_validation_accuracy(
    spark, study_dir
):
    trials = sorted(
        models.sweep_hyperparameters(spark, study_dir).collect(),
        key=lambda t: (t.width, t.learning_rate),
    )
    expected_grid = [
        (lr, width, n_weights)
        for width, n_weights in [(16, 6531), (32, 25347)]
        for lr in (0.001, 0.01)
    ]
    assert [trial[:3] for trial in trials] == expected_grid
    assert [trial for trial in trials if trial.chosen] == [
        max(trials, key=lambda t: t.validation_accuracy)
    ]


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (models.train_classifier, 0),
        (models.deal_epoch_batches, 0),
        (models.training_history, 6),
        (models.cross_validate_by_subject, 0),
        (models.sweep_hyperparameters, 4),
        (models.continue_training, 0),
        (models.compare_stored_models, len(odd_study.NETWORKS)),
    ],
)
def test_model_queries_handle_empty_dataset(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows
