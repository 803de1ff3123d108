"""Read one numeric matrix from a Level 5 MAT file, following the published MAT-file format."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator

import numpy as np

HEADER_BYTES = 128
TAG_BYTES = 8
# The header ends with the version 0x0100 and the endian indicator MI, both in the file's byte order.
BYTE_ORDERS = {b"\x00\x01IM": "<", b"\x01\x00MI": ">"}

# Element type codes: the numeric types mapped to NumPy dtypes, then the two container types.
NUMBER_TYPES = {
    1: "i1",
    2: "u1",
    3: "i2",
    4: "u2",
    5: "i4",
    6: "u4",
    7: "f4",
    9: "f8",
    12: "i8",
    13: "u8",
}
MATRIX = 14
COMPRESSED = 15

# Numeric array classes (double, single and eight integer types), and the flags marking complex or logical arrays.
NUMERIC_CLASSES = range(6, 16)
COMPLEX_FLAG = 0x0800
LOGICAL_FLAG = 0x0200


class CorruptFileError(ValueError):
    """Raised when the content is not a complete, readable Level 5 MAT file."""


def read_matrix(content: bytes, name: str) -> np.ndarray | None:
    """Return the real, two-dimensional numeric variable ``name`` in its stored dtype, or None if there is none.

    The entire file is validated, including data after that variable, so a truncated upload is never partially accepted.
    """
    byte_order = BYTE_ORDERS.get(content[HEADER_BYTES - 4 : HEADER_BYTES])
    if byte_order is None:
        raise CorruptFileError("no Level 5 header")
    matrix = None
    try:
        for type_code, body in _iter_elements(
            memoryview(content)[HEADER_BYTES:], byte_order
        ):
            variable = _parse_numeric_variable(type_code, body, byte_order)
            if variable and variable[0] == name.encode():
                matrix = variable[1]
    except (struct.error, zlib.error, ValueError) as error:
        raise CorruptFileError(str(error)) from error
    return matrix if matrix is not None and matrix.ndim == 2 else None


def _iter_elements(
    data: memoryview, byte_order: str
) -> Iterator[tuple[int, memoryview]]:
    """Yield the type code and body of each element in ``data``."""
    while data:
        type_code, size = struct.unpack_from(byte_order + "II", data)
        if type_code >> 16:
            # Small data element format: size and type share the tag's first four bytes, and the body uses the rest.
            type_code, size, buffer, data = (
                type_code & 0xFFFF,
                type_code >> 16,
                data[4:TAG_BYTES],
                data[TAG_BYTES:],
            )
        else:
            padding = 0 if type_code == COMPRESSED else -size % TAG_BYTES
            buffer = data[TAG_BYTES:]
            data = data[TAG_BYTES + size + padding :]
        if size > len(buffer):
            raise ValueError("an element is cut off")
        yield type_code, buffer[:size]


def _parse_numeric_variable(
    type_code: int, body: memoryview, byte_order: str
) -> tuple[bytes, np.ndarray] | None:
    """Return the name and values of a top-level element, or None if it is not a real numeric array."""
    if type_code == COMPRESSED:
        ((type_code, body),) = _iter_elements(
            _decompress_element(body, byte_order), byte_order
        )
    if type_code != MATRIX:
        raise ValueError(
            f"an element of type {type_code} stands where a variable should"
        )
    subelements = list(_iter_elements(body, byte_order))
    if not subelements:
        return None
    (flags,) = struct.unpack_from(byte_order + "I", subelements[0][1])
    if flags & 0xFF not in NUMERIC_CLASSES or flags & (COMPLEX_FLAG | LOGICAL_FLAG):
        return None
    _, dims, (_, name), real_part = subelements
    shape = _parse_numeric_array(*dims, byte_order).astype(int).tolist()
    values = _parse_numeric_array(*real_part, byte_order)
    if min(shape) < 0 or math.prod(shape) != len(values):
        raise ValueError("a variable's values do not fill its shape")
    return bytes(name), values.reshape(shape, order="F")


def _decompress_element(body: memoryview, byte_order: str) -> memoryview:
    """Decompress an element, limiting the output to the size declared in its tag plus padding."""
    _, size = struct.unpack(
        byte_order + "II", zlib.decompressobj().decompress(body, TAG_BYTES)
    )
    decompressor = zlib.decompressobj()
    element = decompressor.decompress(body, size + 2 * TAG_BYTES)
    if not decompressor.eof:
        raise ValueError("a compressed element is cut off, or longer than it says")
    return memoryview(element)


def _parse_numeric_array(
    type_code: int, body: memoryview, byte_order: str
) -> np.ndarray:
    if type_code not in NUMBER_TYPES:
        raise ValueError(f"an element of type {type_code} stands where numbers should")
    return np.frombuffer(body, byte_order + NUMBER_TYPES[type_code])
