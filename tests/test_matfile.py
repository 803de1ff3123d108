"""Tests for the MAT file reader. All test files, including the corrupt ones, are synthetic."""

import struct
import zlib
from contextlib import suppress

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorframe.sources.matfile import COMPRESSED, CorruptFileError, read_matrix
from tests.support import mat_files
from tests.support.mat_files import make_header, make_mat_file, variable

MATRIX = np.arange(12).reshape(3, 4)


@given(
    shape=st.tuples(st.integers(0, 9), st.integers(0, 5)),
    order=st.sampled_from("<>"),
    stored=st.sampled_from(list(mat_files.TYPE_CODES)),
    flags=st.sampled_from(
        [mat_files.DOUBLE_CLASS, mat_files.SINGLE_CLASS, mat_files.INT16_CLASS]
    ),
    compress=st.booleans(),
    small=st.booleans(),
)
def test_matrix_round_trips_in_every_storage_format(shape, order, **storage_options):
    matrix = np.arange(np.prod(shape)).reshape(shape)
    note = variable(
        "note",
        [[104, 105]],
        order=order,
        stored="u2",
        flags=mat_files.CHAR_CLASS,
        compress=True,
    )
    content = (
        make_header(order)
        + note
        + variable("ACC", matrix, order=order, **storage_options)
        + note
    )
    assert np.array_equal(read_matrix(content, "ACC"), matrix)


@pytest.mark.parametrize(
    "content",
    [
        make_header(),
        make_mat_file("acc", MATRIX),
        make_mat_file("ACC2", MATRIX),
        make_mat_file("ACC", MATRIX, flags=mat_files.CHAR_CLASS, stored="u2"),
        make_mat_file("ACC", MATRIX, flags=mat_files.DOUBLE_CLASS | mat_files.COMPLEX),
        make_mat_file(
            "ACC",
            MATRIX % 2,
            flags=mat_files.UINT8_CLASS | mat_files.LOGICAL,
            stored="u1",
        ),
        make_mat_file("ACC", np.ones((3, 4, 2))),
    ],
    ids=[
        "no variable",
        "other case",
        "other name",
        "text",
        "complex",
        "logical",
        "three dimensions",
    ],
)
def test_returns_none_without_real_numeric_matrix_of_exact_name(content):
    assert read_matrix(content, "ACC") is None


@pytest.mark.parametrize("compress", [False, True])
def test_truncation_within_header_or_variable_raises_corrupt_file_error(compress):
    single_variable_file = make_mat_file("ACC", MATRIX, compress=compress)
    content = single_variable_file + variable("rate", [[200]], compress=compress)
    for length in set(range(len(content))) - {
        len(make_header()),
        len(single_variable_file),
    }:
        with pytest.raises(CorruptFileError):
            read_matrix(content[:length], "ACC")


def test_variable_is_not_decompressed_beyond_declared_size():
    compressed = zlib.compress(variable("ACC", MATRIX) + bytes(1_000_000))
    with pytest.raises(CorruptFileError, match="longer than it says"):
        read_matrix(
            make_header()
            + struct.pack("<II", COMPRESSED, len(compressed))
            + compressed,
            "ACC",
        )


@given(
    st.booleans(),
    st.dictionaries(st.integers(124, 195), st.integers(0, 255), min_size=1, max_size=4),
)
def test_byte_mutations_raise_only_corrupt_file_error(compress, mutations):
    content = bytearray(make_mat_file("ACC", MATRIX, compress=compress))
    for offset, byte in mutations.items():
        content[offset] = byte
    with suppress(CorruptFileError):
        read_matrix(bytes(content), "ACC")
