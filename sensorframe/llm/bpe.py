"""Byte-pair encoding and decoding of whole texts, using a byte-level vocabulary in the ``tokenizers`` JSON format.

Neither operation requires a shuffle. Each task splits its texts at word boundaries and encodes each distinct chunk
once, using the backtracking encoder in ``merges``. The ``tokenizers`` package only runs the file's normalizer and
pre-tokenizer, which depend on its Unicode tables. Decoding looks up token bytes by offset in a single buffer.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sensorframe.errors import SettingsError
from sensorframe.llm.arrays import lengths_to_offsets, from_lists, to_lists
from sensorframe.llm.frames import broadcast_object, with_computed_columns
from sensorframe.llm.merges import BacktrackingEncoder

# Per-worker memory budget for the cache of encoded chunks, and the overhead per cache entry.
CACHE_BYTES = 80 << 20
ENTRY_BYTES = 130

# A byte-level vocabulary maps these bytes to themselves, and all others to code points starting at 256.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_CODE_POINT = {byte: byte for byte in PRINTABLE_BYTES} | dict(
    enumerate((byte for byte in range(256) if byte not in PRINTABLE_BYTES), 256)
)
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the ``text`` column and replace it with ``token_ids``, overwriting any column of that name.

    A null or empty text produces no ids. Special tokens are not added, but those present in the text are mapped to
    their ids. Rows are encoded independently, so duplicates are preserved and an empty input gives an empty result.
    """
    broadcast = broadcast_object(docs.sparkSession, vocabulary)
    schema = "token_ids array<int>"
    return with_computed_columns(
        docs,
        "text",
        lambda texts: [broadcast.value.encode(texts)],
        schema,
        keep_source=False,
    )


def decode_ids(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, and add or replace the ``decoded`` column.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. If the vocabulary defines no decoder, the raw token strings are joined with spaces.
    """
    broadcast = broadcast_object(rows.sparkSession, vocabulary.spellings)
    return with_computed_columns(
        rows, "token_ids", lambda ids: [broadcast.value.decode(ids)], "decoded string"
    )


def encode_with_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one pass, with checksums for verifying both results.

    Besides ``token_ids``, this adds or replaces ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit
    integers) and ``decoded_sha256`` (over the decoded text in UTF-8).
    """
    broadcast = broadcast_object(docs.sparkSession, vocabulary)

    def round_trip(texts: pa.Array) -> list:
        id_lists = broadcast.value.encode(texts)
        ids, offsets = from_lists(id_lists)
        id_digests = [
            sha256(ids[start:end].astype("<u4")).hexdigest()
            for start, end in pairwise(offsets)
        ]
        text_digests = [
            sha256(text.encode()).hexdigest()
            for text in broadcast.value.spellings.decode(id_lists)
        ]
        return [id_lists, np.diff(offsets), id_digests, text_digests]

    schema = "token_ids array<int>, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return with_computed_columns(docs, "text", round_trip, schema, keep_source=False)


class TokenBytesTable:
    """Lookup table that stores all token bytes in one buffer, with a start offset for each token id."""

    def __init__(self, tokens: dict[int, bytes], separator: bytes):
        by_id = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        self.buffer = b"".join(by_id)
        self.offsets = lengths_to_offsets(np.array([len(token) for token in by_id]))
        self.separator = separator

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        n_ids = len(self.offsets) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (
            (ids >= 0)
            & (ids < n_ids)
            & (np.diff(self.offsets).take(ids, mode="clip") > 0)
        )
        token_bytes = _to_binary_array(self.buffer, self.offsets).take(ids[is_known])
        rows = to_lists(
            token_bytes, lengths_to_offsets(is_known)[from_lists(id_lists)[1]]
        )
        joined = pc.binary_join(rows, pa.scalar(self.separator, pa.large_binary()))
        return [text.decode(errors="replace") for text in joined.to_pylist()]


class Vocabulary:
    """Byte-level BPE vocabulary with an optional end-of-word suffix. Words must end before spaces and punctuation."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        ids = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int32,
        )
        # With an end-of-word suffix, a word's last byte is a separate symbol, shifted past all byte code points.
        self._end_shift = max(BYTE_OF_CODE_POINT) + 1 if suffix else 0
        self._symbols = {chr(point): ids[chr(point)] for point in BYTE_OF_CODE_POINT}
        self._symbols |= {
            chr(point + self._end_shift): ids[chr(point) + suffix]
            for point in BYTE_OF_CODE_POINT
        }
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
            "post_processor": None,
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

        has_decoder = config["decoder"] is not None
        tokens = {token_id: text.encode() for text, token_id in self._special.items()}
        for text, token_id in ids.items():
            if token_id not in tokens:
                tokens[token_id] = (
                    text.translate(BYTE_OF_CODE_POINT).encode("latin-1")
                    if has_decoder
                    else text.encode()
                )
        self.spellings = TokenBytesTable(tokens, b"" if has_decoder else b" ")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_offsets = _split_at_word_boundaries(texts)
        dict_array = chunks.dictionary_encode()
        get_cached = self._cache.get
        unique_chunks = dict_array.dictionary.to_numpy(zero_copy_only=False)
        packed = [
            ids if (ids := get_cached(chunk)) is not None else self._encode_chunk(chunk)
            for chunk in unique_chunks
        ]
        n_ids = np.fromiter(map(len, packed), np.int64) // np.dtype(np.intc).itemsize
        ids_by_chunk = to_lists(
            np.frombuffer(b"".join(packed), np.intc), lengths_to_offsets(n_ids)
        )
        ids, id_offsets = from_lists(ids_by_chunk.take(dict_array.indices))
        return to_lists(ids, id_offsets[chunk_offsets])

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._symbols, self._merges.tolist())

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array("i")
        for i, part in enumerate(
            self._special_pattern.split(chunk.decode(errors="replace"))
        ):
            if i % 2:
                ids.append(self._special[part])
                continue
            normalized = (
                part
                if self._normalizer is None
                else self._normalizer.normalize_str(part)
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                ids.extend(
                    self._encoder.encode(
                        word[:-1] + chr(ord(word[-1]) + self._end_shift)
                    )
                )
        if self._cached_bytes > CACHE_BYTES:
            # Evict the newest entries, since frequent chunks tend to be cached first.
            while self._cached_bytes > 0.9 * CACHE_BYTES:
                self._cached_bytes -= ENTRY_BYTES + sum(map(len, self._cache.popitem()))
        packed = self._cache[chunk] = ids.tobytes()
        self._cached_bytes += ENTRY_BYTES + len(chunk) + len(packed)
        return packed


def _check_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"]
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if (
        model.get("type") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or decoder
        and decoder["type"] != "ByteLevel"
    ):
        raise SettingsError("only byte-level BPE vocabularies are supported")
    options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "add_prefix_space",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    unsupported = {name for name in options if model.get(name) or last_step.get(name)}
    unsupported |= {
        name
        for name in token_options
        for token in config["added_tokens"]
        if token[name]
    }
    if unsupported:
        raise SettingsError(
            f"the vocabulary uses options that are not supported: {sorted(unsupported)}"
        )


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, and return the chunks and each text's offset into them.

    Splits occur before a space or line feed that follows a visible character, and before a period or comma that
    follows an ASCII letter.
    """
    _, offsets, content = pa.concat_arrays(
        [texts.fill_null("").cast(pa.large_binary())]
    ).buffers()
    text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(content, np.uint8, text_offsets[-1])
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev = data.take(space_idx - 1, mode="clip")
    second_prev = data.take(space_idx - 2, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        space_idx[
            (prev > ord(" "))
            & ((prev < 0x80) | ~np.isin(second_prev, WIDE_SPACE_BYTES))
        ]
    ] = True
    punct_idx = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    prev_lower = data.take(punct_idx - 1, mode="clip") | 0x20
    is_boundary[punct_idx[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _to_binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)


def _to_binary_array(content: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
