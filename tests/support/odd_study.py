"""A small synthetic study covering edge cases. All data, including the corrupt files, is generated for the tests."""

import random
from datetime import timedelta

import numpy as np

from sensorframe.schemas import CHANNELS
from tests.support import mat_files
from tests.support.plain import non_finite_to_null
from tests.support.tables import append_rows, day, make_feed_rows, make_file_rows

NAN, INF = float("nan"), float("inf")
BIG_ID = 2**53 + 1
# Subjects in the training or validation split that are not also in the test split.
BALANCED_SUBJECTS = {0, 1, 2, 4}
CHECKS = [
    f"test_{name}"
    for name in "shape_input shape_output model_input model_output prediction_shape".split()
]


def signals(n_samples, label=0, seed=0):
    """Generate valid sensor values, one row per sample. The amplitude increases with the label."""
    rng = np.random.default_rng([seed, label, n_samples])
    waveform = np.sin(np.arange(n_samples)[:, None] / 9 + rng.uniform(0, 6, 4))
    values = waveform * (1 + 8 * label) + rng.normal(0, 1, (n_samples, 4))
    return np.round(values) * [125, 125, 125, 3] + [1000, 8000, -2000, 500]


def make_faulty_signals(n_samples, label=0, seed=0):
    """Generate ``signals`` with injected gaps, spikes and dropouts, including at window boundaries."""
    rng = np.random.default_rng(seed)
    values = signals(n_samples, label, seed)
    acc_faults = [
        [NAN],
        [INF],
        [30000],
        [30000, 30000],
        [20000, 40000],
        [-20000, 20000] * 4,
        [NAN, 30000],
    ]
    ppg_faults = [[NAN], [-INF], [0], [-0.0], [0] * 9, [0, NAN, 0], [NAN, NAN, 0, 0]]
    positions = [
        *rng.integers(0, n_samples - 9, n_samples // 150),
        *range(0, n_samples - 9, 600),
    ]
    for position in positions:
        channel = rng.integers(4)
        faults = ppg_faults if channel == 3 else acc_faults
        fault = faults[rng.integers(len(faults))]
        start = max(0, position - rng.integers(3))
        values[start : start + len(fault), channel] = fault
    return values


def make_feeds():
    long_signals = make_faulty_signals(15_000)
    long_signals[4700:9700, 0] = np.tile([0, 9000], 2500)
    long_signals[4790:4810, 3] = long_signals[9590:9610, 3] = 0
    long_signals[9588:9590, 3] = long_signals[14399:14401, 1] = NAN
    flat_signals = signals(1800) * [1, NAN, 0, 0] + [0, 0, 0.1, 0.1]
    sparse_idx = [
        *range(300, 2500),
        *range(2501, 4300),
        *range(2**20 - 1500, 2**20 + 1500),
        *range(2**60, 2**60 + 1900),
    ]
    shared_rows = [
        *make_feed_rows(
            (0, "rest", 1), long_signals, received_at=day(6) + timedelta(minutes=119)
        ),
        *make_feed_rows(
            (0, "squat", 1), make_faulty_signals(1200, 1), received_at=day(20)
        ),
        *make_feed_rows((0, "step", 1), make_faulty_signals(1799, 2)),
        *make_feed_rows((0, "step", 3), signals(2400, 2)),
        *make_feed_rows(
            (1, "rest", -4), make_faulty_signals(len(sparse_idx), seed=1), sparse_idx
        ),
        *make_feed_rows((1, "squat", 1), flat_signals),
        *make_feed_rows((2, "rest", 1), signals(1199)),
        *make_feed_rows((2, "rest", 2), signals(1)),
        *make_feed_rows((3, "Rest", 1), make_faulty_signals(1200)),
        *make_feed_rows((3, "rest ", 1), signals(64)),
        *make_feed_rows((3, "", 1), signals(128) * NAN),
        *make_feed_rows((4, "rest", 1), signals(1200) * [1, 1, 1, 0]),
        *make_feed_rows(
            (4, "squat", 1), signals(3000, 1) * [1, 1, 1, NAN], received_at=day(20)
        ),
        *make_feed_rows((5, "rest", 1), signals(2400)),
        *make_feed_rows((5, "step", 1), signals(1200, 2)),
        *make_feed_rows((-7, "squat", 1), signals(1200, 1)),
        *make_feed_rows(
            (BIG_ID, "rest", BIG_ID),
            make_faulty_signals(1800, seed=2),
            received_at=day(20),
        ),
        *make_feed_rows((BIG_ID, "step", 1), signals(1200, 2), received_at=day(20)),
    ]
    for row in shared_rows[::37]:
        row["sampled_at"] = None
    for row in shared_rows[::2]:
        row.update({name: None for name in CHANNELS if np.isnan(row[name])})
    acc = [
        *make_feed_rows((2, "squat", 1), signals(1300)),
        *make_feed_rows((5, "squat", 1), signals(5001)),
        *make_feed_rows((6, "rest", 1), signals(1300), [*range(1299), 1310]),
    ]
    ppg = [
        *make_feed_rows((2, "step", 1), signals(1300), range(5, 1305)),
        *make_feed_rows(
            (5, "squat", 1),
            signals(5000),
            received_at=day(1) + timedelta(microseconds=7),
        ),
        *make_feed_rows((6, "rest", 1), signals(1300)),
    ]
    for seconds, row in enumerate(ppg[:100]):
        row["received_at"] = row["sampled_at"] + timedelta(seconds=seconds)
    return {
        "acc_samples": _shuffle_with_duplicates(shared_rows + acc),
        "ppg_samples": _shuffle_with_duplicates(shared_rows + ppg),
    }


# Recordings with valid files, keyed by (subject_id, label, record_id).
FILE_RECORDINGS = {
    (0, 0, 1): make_faulty_signals(11_000, seed=3),
    (0, 1, 1): signals(1800, 1),
    (0, 2, 2): make_faulty_signals(1200, 2),
    (1, 0, 1): signals(2400),
    (1, 1, 1): signals(1200, 1),
    (1, 1, 2): signals(1),
    (1, 2, 1): signals(0),
    (4, 1, 1): signals(1799, 1),
    (5, 0, 1): signals(3000, seed=5),
    (5, 2, 1): signals(1200, 2, seed=5),
    (10**18 - 2, 2, 10**18 - 1): signals(1200, 2),
}

# Invalid files, as path -> (expected status, content).
_ACC = np.ones((1200, 4))
_PPG = np.ones((1200, 2))
BAD_FILES = {
    "S1/rest2_acc.mat": ("unpaired", mat_files.make_mat_file("ACC", _ACC)),
    "S1/rest3_acc.mat": (
        "unequal_length",
        mat_files.make_mat_file("ACC", np.ones((1201, 4))),
    ),
    "S1/rest3_ppg.mat": (
        "unequal_length",
        mat_files.make_mat_file("PPG", np.ones((1200, 3))),
    ),
    "S3/rest1_acc.mat": ("empty", b""),
    "S3/rest1_ppg.mat": ("bad_partner", mat_files.make_mat_file("PPG", _PPG)),
    "S3/squat1_acc.mat": ("corrupt", mat_files.make_mat_file("ACC", _ACC)[:-8]),
    "S3/squat1_ppg.mat": ("corrupt", b"time,pulse\n0,500\n" * 20),
    "S3/step1_acc.mat": ("no_matrix", mat_files.make_mat_file("acc", _ACC)),
    "S3/step1_ppg.mat": ("wrong_columns", mat_files.make_mat_file("PPG", _PPG[:, :1])),
    "S3/step2_acc.mat": (
        "wrong_columns",
        mat_files.make_mat_file("ACC", np.ones((9, 5))),
    ),
    **dict.fromkeys(
        [
            "notes.txt",
            "S9/.hidden",
            "S9/_draft a+b%20.txt",
            "S01/rest1_acc.mat",
            "S0/rest1_acc.mat",
        ]
        + [
            "s1/rest1_acc.mat",
            "S1/old/rest1_acc.mat",
            "S1/forest1_acc.mat",
            "S1/rest01_acc.mat",
        ]
        + [
            "S1/walk1_acc.mat",
            "S1/rest1_acc.mat\n",
            "S1/rest١_acc.mat",
            f"S{10**18}/rest1_acc.mat",
        ],
        ("stray", mat_files.make_mat_file("ACC", _ACC[:2])),
    ),
}


def expected_fused_samples():
    """Return the sample rows expected from ingesting the files of ``FILE_RECORDINGS``."""
    return [
        (*key, i, *non_finite_to_null(row))
        for key, values in FILE_RECORDINGS.items()
        for i, row in enumerate(values)
    ]


def recording_files():
    variants = [
        {"compress": True},
        {"order": ">", "stored": "i2"},
        {"stored": "f4", "small": False},
    ]
    contents = {path: content for path, (_, content) in BAD_FILES.items()}
    for i, ((subject_id, label, record_id), values) in enumerate(
        FILE_RECORDINGS.items()
    ):
        stem = f"S{subject_id + 1}/{('rest', 'squat', 'step')[label]}{record_id}"
        contents |= mat_files.make_recording_pair(stem, values, **variants[i % 3])
    late_paths = (
        "S2/rest1_ppg.mat",
        "S3/rest1_acc.mat",
        "S5/squat1_acc.mat",
        "S5/squat1_ppg.mat",
        "S1/walk1_acc.mat",
    )
    return make_file_rows(
        {path: contents.pop(path) for path in late_paths}, day(25)
    ) + make_file_rows(contents, day(2))


def example(subject_id, label, seed=0, n_steps=1200, **overrides):
    """Build a valid dataset example, then apply the column ``overrides``."""
    values = signals(n_steps, label, seed + abs(subject_id))
    values = (values - values.mean(axis=0)) / [1, 1, 1, values[:, 3].std()]
    return {
        "subject_id": subject_id,
        "label": label,
        **dict(zip(CHANNELS, values.round(2).T.tolist())),
        **overrides,
    }


def dataset_examples():
    valid = [
        example(s, label, seed)
        for s in (0, 1, 4, 5, 6, -7, BIG_ID)
        for label in range(3)
        for seed in (0, 1)
    ]
    ones = [1.0] * 1199
    invalid_v10 = [
        example(0, 0, acc_x=None),
        example(0, 0, acc_x=[]),
        example(0, 1, acc_y=[NAN] * 1200),
        example(1, 1, ppg=[None, *ones]),
        example(1, 2, ppg=[INF, *ones]),
        example(5, 0, acc_z=ones),
        example(6, 0, acc_z=[*ones, 1.0, -INF]),
        example(8, 0) | {"label": None},
    ]
    invalid_v9 = [
        example(0, 0, acc_x=[]),
        example(0, 0, acc_x=[]),
        example(0, 1, acc_y=[NAN] * 1200),
        example(1, 1, ppg=[*ones, None]),
        example(1, 1, ppg=[NAN, *ones]),
        example(2, 0) | {"label": -1},
        example(2, 0) | {"label": 3},
    ]
    versions = {
        2: [example(0, 0, n_steps=800), example(0, 2, n_steps=800), example(1, 0)],
        9: invalid_v9 + valid[:30],
        10: invalid_v10 + valid + valid[:4],
        11: valid[:2],
    }
    rows = [
        {"data_version": version, **row}
        for version, rows in versions.items()
        for row in rows
    ]
    ids = random.Random(0).sample(range(-50, 500), len(rows))
    return [
        {"example_id": example_id * 2**40, **row} for example_id, row in zip(ids, rows)
    ]


def make_short_examples(n_subjects, per_class=4, n_steps=12):
    """Build valid ``dataset_examples`` rows with short windows to keep training fast."""
    rows = [
        example(subject_id, label, 100 * i, n_steps)
        for subject_id in range(n_subjects)
        for label in range(3)
        for i in range(per_class)
    ]
    return [
        {"example_id": example_id, "data_version": 0, **row}
        for example_id, row in enumerate(rows)
    ]


def to_network_inputs(rows):
    """Convert examples to an input array of shape (example, step, channel) and a label array."""
    inputs = np.array([[row[name] for name in CHANNELS] for row in rows]).swapaxes(1, 2)
    return inputs, np.array([row["label"] for row in rows])


def make_subject_files(subject_id, n_samples=60):
    """Return file contents, keyed by path, for one short, valid recording per class."""
    contents = {}
    for label, activity in enumerate(("rest", "squat", "step")):
        contents |= mat_files.make_recording_pair(
            f"S{subject_id + 1}/{activity}1", signals(n_samples, label, subject_id)
        )
    return contents


def make_network_tensors(widths, n_channels=4, n_classes=3, seed=0):
    """Generate the 17 tensors of a small network, keyed by ``<layer>.<tensor>``."""
    rng = np.random.default_rng(seed)
    shapes = {"dense1.kernel": (n_channels, widths[0]), "dense1.bias": widths[0]}
    shapes |= {
        f"norm.{name}": widths[0]
        for name in ("gamma", "beta", "moving_mean", "moving_variance")
    }
    for layer_no, (n_in, width) in enumerate(zip(widths, widths[1:]), start=1):
        shapes[f"lstm{layer_no}.kernel"] = (n_in, 4 * width)
        shapes[f"lstm{layer_no}.recurrent_kernel"] = (width, 4 * width)
        shapes[f"lstm{layer_no}.bias"] = 4 * width
    shapes |= {"dense2.kernel": (widths[-1], n_classes), "dense2.bias": n_classes}
    tensors = {name: rng.normal(0, 0.6, shape) for name, shape in shapes.items()}
    tensors["norm.moving_variance"] = rng.uniform(1e5, 1e6, widths[0])
    tensors["dense2.bias"] = np.zeros(n_classes)
    return tensors


# Saved networks, as model version -> (input steps, tensors). Versions 3 and 10 are identical.
NETWORKS = {
    1: (800, make_network_tensors((3, 3, 3, 3))),
    2: (1200, make_network_tensors((3, 3, 3, 3), n_channels=3)),
    3: (1200, make_network_tensors((5, 4, 3, 6), seed=1)),
    4: (1200, make_network_tensors((3, 3, 3, 3), n_classes=4)),
    9: (1200, make_network_tensors((2, 3, 4, 2), seed=2)),
    10: (1200, make_network_tensors((5, 4, 3, 6), seed=1)),
}


def model_weights():
    return [
        (version, *name.split("."), input_steps, tensor.shape, tensor.ravel())
        for version, (input_steps, tensors) in NETWORKS.items()
        for name, tensor in tensors.items()
    ]


def make_run_log_tables():
    choice = random.Random(1).choice
    run_values = {
        "model_name": [
            "rnn-model",
            "rnn-model",
            "RNN-model",
            " rnn-model",
            "modèle",
            "new",
        ],
        "environment": [
            "Development",
            "Staging",
            "Staging",
            "Production",
            "production",
            "",
            "a/b=c%",
            "007",
        ],
        "started_at": [day(offset) for offset in (-1, 1, 5, 11, 12, 19, 25)],
        "epochs": [None, "", " 2", "0"],
        "dropout_rate": [None, "0", "1", "-.1", "1%"],
        "window_size": [
            None,
            None,
            "1200",
            " 800 ",
            "0800",
            "0",
            "-5",
            "1",
            "999999999",
            "1e3",
            "\t9",
            "9" * 10,
        ],
        "overlap": [
            None,
            None,
            "600",
            "400",
            "-0",
            "-700",
            "-999999999",
            "1200",
            "+1",
            "5\n",
        ],
        "accuracy_threshold": [None] * 6
        + [" .25 ", "3e-1", "1.", "0", "-1", "0,3", "30%", "NaN", "1e999", "1d", ""],
        "data_version": [
            None,
            "latest",
            " latest",
            "Latest",
            "2",
            " 009 ",
            "10",
            "11",
            "-1",
            "",
            "9" * 19,
        ],
        "classes": [
            None,
            "rest-squat-step",
            " rest-squat-step ",
            "step-rest",
            "Rest-squat-step",
        ],
        "train_subjects": [
            None,
            "0-1",
            "0-1",
            " 0 - 01",
            "0",
            f"0-{BIG_ID}",
            "0-0",
            "0-4",
            "0--7",
            "0-",
            "",
            "0 1",
        ],
        "validation_subjects": [None, None, "4", "8"],
        "test_subjects": [None, None, "6-5", "5", "99"],
    }
    runs = [
        {
            "run_id": n * 2**40,
            **{name: choice(values) for name, values in run_values.items()},
        }
        for n in range(-3, 150)
    ]
    valid_logits = [
        [3.0, 1.0, 0.0],
        [0.5, 2.0, -1.0],
        [1.0, 3.0, 3.0],
        [2.0, 2.0, 2.0],
        [-4000.0, 10.0, 9000.0],
    ]
    valid_logits += [[-0.0, 0.0, -1.0]]
    invalid_logits = [
        None,
        [],
        [1.0, 2.0],
        [1.0, 2.0, 3.0, 4.0],
        [1.0, None, 0.0],
        [NAN, 1.0, 0.0],
        [0.0, 1.0, -INF],
    ]
    predictions, checks = [], []
    for run_id in [run["run_id"] for run in runs] + [77]:
        for example_no in [-1, 0, 1, 2, 3, 4, 5, 4096, 4097, 2**62][
            : choice([0, 1, 4, 10, 10, 10])
        ]:
            label = choice([0, 0, 0, 1, 1, 1, 2, 2, None, 3, -1])
            logits = choice(valid_logits * 5 + invalid_logits)
            predictions.append(
                (
                    run_id,
                    example_no,
                    choice([4, 5, 6, BIG_ID]),
                    label,
                    logits,
                    day(choice([3, 3.99, 4])),
                )
            )
        outcomes = ["Passed"] * 60 + ["Failed", "passed", None]
        checks += [
            (run_id, name, choice(outcomes), day(4))
            for name in choice([CHECKS] * 5 + [CHECKS[1:] * 2, []])
        ]
    return {
        "training_runs": runs,
        "run_predictions": _shuffle_with_duplicates(predictions),
        "run_checks": _shuffle_with_duplicates(checks),
    }


def write(data_dir):
    """Write all project tables to ``data_dir``."""
    classes = ["rest", "squat", "step"]
    splits = [
        (1, "train"),
        (0, "train"),
        (1, "train"),
        (4, "validation"),
        (4, "train"),
        (6, "test"),
        (5, "train"),
    ]
    splits += [
        (5, "test"),
        (99, "test"),
        (-7, "Test"),
        (-7, "test "),
        (-7, "épreuve"),
        (2, "validation"),
    ]
    versions = [
        (9, "Production", 0),
        (10, "Staging", None),
        (2, "Production", 2**40),
        (3, "Staging", 2**40),
    ]
    tables = {
        **make_feeds(),
        **make_run_log_tables(),
        "recording_files": recording_files(),
        "subject_splits": [
            (*entry, 3 * position - 4) for position, entry in enumerate(splits)
        ],
        "dataset_commits": [
            (0, day(1), 1200, 600, classes),
            (2, day(12), 800, 400, ["step", "rest"]),
            (9, day(11), 1200, 600, classes),
            (10, day(19), 1200, 600, classes),
        ],
        "dataset_examples": dataset_examples(),
        "model_weights": model_weights(),
        "model_versions": [
            *(("rnn-model", *entry, day(20 - entry[0])) for entry in versions),
            *(
                ("modèle", n, stage, n * 2**40, day(3))
                for n, stage in [(4, "Production"), (5, "production")]
            ),
            *(("unreleased", n, "Production", n * 2**40, day(3)) for n in (6, 7)),
            *(
                ("worse", n, stage, n * 2**40, day(3))
                for n, stage in [(8, "Production"), (11, "Archived")]
            ),
            ("RNN-model", -2, "None", 12345, day(3)),
        ],
    }
    for name, rows in tables.items():
        append_rows(data_dir, name, rows)


def _shuffle_with_duplicates(rows):
    """Return the rows in random order, with some appearing two or three times."""
    rows = rows + rows[::11] + rows[::77]
    return random.Random(0).sample(rows, len(rows))
