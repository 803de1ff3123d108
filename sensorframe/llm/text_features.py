"""Document-level features for quality ranking: byte class ratios, repetition and hashed word frequencies."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from sensorframe.llm.arrays import offsets_to_row_indices
from sensorframe.llm.words import hash_words, shingle_sets

PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    PUNCTUATION.encode(),
    b"!?",
    "".join(char for char in string.punctuation if char not in PUNCTUATION).encode(),
)
REPETITION_WIDTHS = (1, 3)
N_WORD_BUCKETS = 512

N_STATISTICS = 2 * len(BYTE_CLASSES) + 2 * (len(REPETITION_WIDTHS) + 1) + 4
N_FEATURES = N_STATISTICS + N_WORD_BUCKETS


def text_features(texts: pa.Array) -> np.ndarray:
    """Return ``N_STATISTICS`` statistics, then a unit-norm hashed bag of words, per text. Nulls count as empty."""
    contents = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            for content in contents
        ]
    )
    n_bytes = byte_counts.sum(axis=1)
    class_ratios = [
        byte_counts[:, list(byte_class)].sum(axis=1) / np.maximum(n_bytes, 1)
        for byte_class in BYTE_CLASSES
    ]

    words, offsets = hash_words(texts)
    n_words = np.diff(offsets)
    row_indices = offsets_to_row_indices(offsets)
    is_adjacent_repeat = (words[1:] == words[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    repetition_ratios = [
        np.bincount(row_indices[1:][is_adjacent_repeat], minlength=len(texts))
        / np.maximum(n_words - 1, 1)
    ]
    for width in REPETITION_WIDTHS:
        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        n_distinct = np.diff(shingle_sets(words, offsets, width)[1])
        repetition_ratios.append((n_shingles - n_distinct) / np.maximum(n_shingles, 1))
    flat_indices = row_indices * N_WORD_BUCKETS + words % N_WORD_BUCKETS
    word_counts = np.bincount(
        flat_indices, minlength=len(texts) * N_WORD_BUCKETS
    ).reshape(-1, N_WORD_BUCKETS)
    inv_n_words = 1 / np.maximum(n_words, 1)

    statistics = [
        *class_ratios,
        *np.sqrt(class_ratios),
        *repetition_ratios,
        *np.square(repetition_ratios),
        np.maximum(word_counts.max(axis=1) - 1, 0) * inv_n_words,
        np.log1p(n_bytes * inv_n_words),
        np.log1p(n_words),
        inv_n_words,
    ]
    return np.column_stack(
        [*statistics, np.sqrt(word_counts * inv_n_words[:, None])]
    ).astype(np.float32)
