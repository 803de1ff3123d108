"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is assigned the language whose dictionary
compresses it best, unless the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.llm.frames import collect_at_most, with_computed_columns
from sensorframe.session import temporary_settings

UNDETERMINED = "und"

EXCERPTS_PER_LANGUAGE, EXCERPT_CHARS = 400, 400
MAX_LANGUAGES = 500
MIN_MARGIN = 0.02

COMPRESSION_LEVEL = 3
# Compress in blocks, because back-references in a long text soon point to the text itself instead of the dictionary.
BLOCK_BYTES = 4096
# Without compressible padding, Zstandard stores very short inputs uncompressed regardless of the dictionary.
BLOCK_PADDING = bytes(48)
# Softmax temperature: saving this many bytes makes a language e times as likely as another.
BYTES_PER_NAT = 2.0


def build_dictionaries(
    docs_df: DataFrame,
    *,
    excerpts_per_language: int = EXCERPTS_PER_LANGUAGE,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
    seed: int = 0,
) -> dict[str, bytes]:
    """Build a compression dictionary per ``lang`` from a bounded, seeded sample, most frequent language first.

    Samples up to ``excerpts_per_language`` documents per language and takes ``excerpt_chars`` characters from a random
    offset in each. Rows with a null ``lang`` or no letters are skipped, and excerpts are deduplicated. Raises
    ``SettingsError`` if there are more than ``max_languages`` languages.
    """
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    start = 1 + F.pmod(
        sample_hash, F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    )
    excerpt = F.substring("text", start.cast("int"), excerpt_chars)
    samples_df = (
        docs_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .select("lang", sample_hash.alias("draw"), excerpt.alias("excerpt"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("rank") <= excerpts_per_language)
        .groupBy("lang")
        .agg(
            F.collect_set("excerpt").alias("excerpts"),
            F.max("rank").alias("n"),
            F.max("draw").alias("last_draw"),
        )
    )
    # Up to this threshold, Spark applies the rank limit before the shuffle, which avoids skew from frequent languages.
    window_limit_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(excerpts_per_language)
    }
    with temporary_settings(docs_df.sparkSession, window_limit_conf):
        sample_rows = collect_at_most(samples_df, max_languages, "languages")
    # The more documents a language has, the lower the maximum hash in its sample.
    sample_rows.sort(key=lambda row: (-row.n, row.last_draw, row.lang))
    return {
        row.lang: b"".join(_normalize_texts(pa.array(sorted(row.excerpts))))
        for row in sample_rows
    }


def identify_languages(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    *,
    min_margin: float = MIN_MARGIN,
    keep_text: bool = True,
) -> DataFrame:
    """Add or replace four language identification columns, computed solely from each row's full ``text``.

    ``best_guess`` is the language that compresses best, with ties broken by dictionary order, and ``score`` is its
    likelihood from 0 to 1. ``margin`` is the fraction of bytes saved over the runner-up, or 1 if there is none.
    ``language`` is the best guess if the margin is at least ``min_margin``, otherwise ``und``. If the text is null or
    has no letters, or there are no dictionaries, both labels are ``und`` and score and margin are 0. Duplicate rows
    are preserved.
    """
    labels = np.array([*dictionaries, UNDETERMINED], object)
    dictionaries_bc = docs_df.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    def classify_batch(texts: pa.Array) -> list[np.ndarray]:
        label_indices, (scores, margins) = np.full(len(texts), -1), np.zeros(
            (2, len(texts))
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if dictionaries_bc.value and has_letter.any():
            blocks_per_text = [
                _split_into_blocks(text)
                for text in _normalize_texts(texts.filter(has_letter))
            ]
            sizes = np.array(
                [
                    _compressed_sizes(blocks_per_text, dict_bytes)
                    for dict_bytes in dictionaries_bc.value
                ]
            ).T
            sorted_sizes = np.sort(sizes, axis=1)
            label_indices[has_letter] = sizes.argmin(axis=1)
            scores[has_letter] = 1 / np.exp(
                (sorted_sizes[:, :1] - sorted_sizes) / BYTES_PER_NAT
            ).sum(axis=1)
            margins[has_letter] = (
                1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]
                if len(dictionaries_bc.value) > 1
                else 1
            )
        return [
            labels[np.where(margins >= min_margin, label_indices, -1)],
            labels[label_indices],
            scores,
            margins,
        ]

    computed_ddl = "language string, best_guess string, score double, margin double"
    return with_computed_columns(
        docs_df, "text", classify_batch, computed_ddl, keep_source=keep_text
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Reduce each text to lowercase, space-delimited words. Case, digits and markup carry little language signal."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r" *[^\pL\pM ][^\pL\pM]*|  +", " "
    )
    return [
        b" %b " % text.strip()
        for text in normalized.cast(pa.large_binary()).to_pylist()
    ]


def _split_into_blocks(text: bytes) -> list[bytes]:
    return [
        text[start : start + BLOCK_BYTES] + BLOCK_PADDING
        for start in range(0, len(text), BLOCK_BYTES)
    ]


def _compressed_sizes(
    blocks_per_text: list[list[bytes]], dict_bytes: bytes
) -> list[int]:
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=COMPRESSION_LEVEL)
    compressor = zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )
    return [
        sum(len(compressor.compress(block)) for block in blocks)
        for blocks in blocks_per_text
    ]
