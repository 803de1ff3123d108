"""Word tokenization and shingling. Words are delimited by ASCII whitespace, and a null text has no words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorframe.llm.arrays import lengths_to_offsets, mix64

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("bigint")


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's ASCII-lowercased words as a ragged array (values, offsets)."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return (
        hashes.view(np.int64)[codes[is_word]],
        lengths_to_offsets(is_word)[
            lengths_to_offsets(tokens.value_lengths().to_numpy())
        ],
    )


def shingle_sets(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a ragged array of the sorted, distinct ``width``-word shingle hashes for each row of ``hash_words``.

    A row shorter than ``width`` yields a single shingle of all its words, and an empty row yields none.
    """
    n_words = np.diff(offsets)
    n_remaining = np.repeat(offsets[1:], n_words) - np.arange(len(words))
    padded = np.concatenate([words, np.zeros(width, np.int64)])
    hashes = np.zeros_like(words)
    for shift in range(width):
        hashes = mix64(
            hashes + padded[shift : shift + len(words)] * (n_remaining > shift)
        )
    shingles = hashes[n_remaining >= np.repeat(np.minimum(n_words, width), n_words)]
    offsets = lengths_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][n_words > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]
