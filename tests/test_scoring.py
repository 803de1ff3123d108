"""Tests that compare scoring queries on saved networks with a reference implementation."""

import numpy as np
import pytest

from sensorframe.errors import UnknownVersionError
from sensorframe.model.weights import from_table
from sensorframe.plans import scoring
from sensorframe.queries import jobs, models, windows_sql
from sensorframe.schemas import CHANNELS, WINDOW_KEY
from sensorframe.sources.tables import read_feeds, read_table
from tests.support import odd_study, plain
from tests.support.tables import (
    make_arrow_table,
    assert_same_table,
    channels_by_key,
    collect_sorted_rows,
    run_sql,
)

OUTPUT_SCHEMA = "logit_0 double, logit_1 double, logit_2 double, prediction int"
_, NEWEST = odd_study.NETWORKS[10]
LATEST_EXAMPLES = [
    row for row in odd_study.dataset_examples() if row["data_version"] == 10
]


def expected_predictions(key_schema, windows):
    rows = [
        (*key, *outputs)
        for key, outputs in plain.predict_windows(NEWEST, windows).items()
    ]
    return make_arrow_table(f"{key_schema}, {OUTPUT_SCHEMA}", rows)


def usable(subject_ids):
    def is_valid_channel(values):
        return (
            values is not None
            and len(values) == 1200
            and None not in plain.non_finite_to_null(values)
        )

    rows = [
        row
        for row in LATEST_EXAMPLES
        if row["subject_id"] in subject_ids
        and all(is_valid_channel(row[name]) for name in CHANNELS)
    ]
    return sorted(rows, key=lambda row: row["example_id"])


def test_stored_example_predictions_match_reference(spark, odd_dir):
    examples = channels_by_key(LATEST_EXAMPLES, ["example_id", "subject_id", "label"])
    expected = expected_predictions(
        "example_id bigint, subject_id bigint, label int", examples
    )
    assert_same_table(models.predict_examples(spark, odd_dir), expected)


def test_sensor_feed_predictions_match_reference(spark, odd_dir):
    windows = channels_by_key(
        run_sql(odd_dir, windows_sql.PREPARED_WINDOWS).to_pylist(), WINDOW_KEY
    )
    assert_same_table(
        jobs.score_sample_feed(spark, odd_dir),
        expected_predictions(plain.WINDOW_KEY_SCHEMA, windows),
    )


def test_recording_file_predictions_match_reference(spark, odd_dir):
    windows = plain.prepare_windows(odd_study.FILE_RECORDINGS)
    assert_same_table(
        jobs.score_recording_files(spark, odd_dir),
        expected_predictions(plain.WINDOW_KEY_SCHEMA, windows),
    )


@pytest.mark.parametrize(
    "model_version", [1, 2], ids=["shorter window", "fewer channels"]
)
def test_rejects_model_with_incompatible_input_shape(
    spark, odd_dir, tmp_path, model_version
):
    model = from_table(read_table(spark, odd_dir, "model_weights"), model_version)
    with pytest.raises(ValueError, match="takes windows of shape"):
        scoring.score_feeds(
            *read_feeds(spark, odd_dir), model, f"{tmp_path}/predictions"
        )


def test_rejects_unknown_model_version(spark, odd_dir):
    with pytest.raises(UnknownVersionError):
        from_table(read_table(spark, odd_dir, "model_weights"), 5)


def test_model_signature_describes_scored_examples(spark, odd_dir):
    expected_stats = (
        1200,
        1200,
        len(usable({row["subject_id"] for row in LATEST_EXAMPLES})),
    )
    inputs = [("input", name, "array<double>", *expected_stats) for name in CHANNELS]
    output = ("output", "logits", "array<double>", 3, 3, expected_stats[-1])
    assert collect_sorted_rows(models.infer_model_signature(spark, odd_dir)) == [
        *inputs,
        output,
    ]


def test_evaluates_every_compatible_model_on_test_subjects(spark, odd_dir):
    inputs, labels = odd_study.to_network_inputs(usable({5, 6}))
    logits_by_version = {
        version: plain.logits(odd_study.NETWORKS[version][1], inputs)
        for version in (3, 9, 10)
    }
    accuracies = {
        version: (logits.argmax(axis=1) == labels).mean()
        for version, logits in logits_by_version.items()
    }
    best_version = max(
        logits_by_version, key=lambda version: (accuracies[version], version)
    )
    rows = [(version, False, 0, None, None, False) for version in (1, 2, 4)]
    rows += [
        (
            v,
            True,
            len(labels),
            accuracies[v],
            plain.mean_loss(logits_by_version[v], labels),
            v == best_version,
        )
        for v in logits_by_version
    ]
    schema = "model_version bigint, fits boolean, n_scored bigint, accuracy double, loss double, is_best boolean"
    assert_same_table(
        models.compare_stored_models(spark, odd_dir), make_arrow_table(schema, rows)
    )


def test_refitted_output_layer_matches_gradient_descent(spark, odd_dir):
    def extract_features_and_targets(rows):
        inputs, labels = odd_study.to_network_inputs(rows)
        feature_extractor = {
            **NEWEST,
            "dense2.kernel": np.eye(6, 7),
            "dense2.bias": np.eye(7)[6],
        }
        return plain.logits(feature_extractor, inputs), np.eye(3)[labels]

    (x_train, y_train), test_rows = extract_features_and_targets(
        usable({0, 1, -7, odd_study.BIG_ID})
    ), usable({5, 6})
    weights = np.zeros((7, 3))
    for _ in range(5000):
        weights -= 0.5 * (
            x_train.T @ (plain.softmax(x_train @ weights) - y_train) / len(x_train)
            + 0.01 * weights
        )
    probs = plain.softmax(extract_features_and_targets(test_rows)[0] @ weights)
    rows = [
        (row["example_id"], row["label"], *row_probs)
        for row, row_probs in zip(test_rows, probs)
    ]
    expected = make_arrow_table(
        "example_id bigint, label int, prob_0 double, prob_1 double, prob_2 double",
        rows,
    )
    assert_same_table(
        models.refit_output_layer(spark, odd_dir), expected, tolerance=1e-6
    )
