"""Level 5 MAT-file writer for generating test recordings in every variant of the format."""

import struct
import zlib

import numpy as np

TYPE_CODES = {
    "i1": 1,
    "u1": 2,
    "i2": 3,
    "u2": 4,
    "i4": 5,
    "u4": 6,
    "f4": 7,
    "f8": 9,
    "i8": 12,
    "u8": 13,
}
CHAR_CLASS = 4
DOUBLE_CLASS = 6
SINGLE_CLASS = 7
UINT8_CLASS = 9
INT16_CLASS = 10
COMPLEX, LOGICAL = 0x800, 0x200


def variable(
    name,
    values,
    *,
    order="<",
    stored="f8",
    flags=DOUBLE_CLASS,
    compress=False,
    small=True,
):
    """Encode ``values`` as a top-level data element with storage dtype ``stored``."""

    def encode_element(type_code, payload):
        if small and 0 < len(payload) <= 4:
            return struct.pack(
                order + "I", len(payload) << 16 | type_code
            ) + payload.ljust(4, b"\0")
        return (
            struct.pack(order + "II", type_code, len(payload))
            + payload
            + bytes(-len(payload) % 8)
        )

    def encode_array(array, dtype):
        return encode_element(
            TYPE_CODES[dtype], np.asarray(array).astype(order + dtype).tobytes("F")
        )

    subelements = [
        encode_array([flags, 0], "u4"),
        encode_array(np.shape(values), "i4"),
        encode_element(1, name.encode()),
    ]
    subelements += [encode_array(values, stored)] * (2 if flags & COMPLEX else 1)
    matrix = encode_element(14, b"".join(subelements))
    if not compress:
        return matrix
    compressed = zlib.compress(matrix)
    return struct.pack(order + "II", 15, len(compressed)) + compressed


def make_header(order="<"):
    return b"MATLAB 5.0 MAT-file, made up for a test".ljust(124) + struct.pack(
        order + "HH", 0x0100, 0x4D49
    )


def make_mat_file(name, values, *, order="<", **options):
    """Return the bytes of a complete MAT file containing a single variable."""
    return make_header(order) + variable(name, values, order=order, **options)


def make_recording_pair(stem, signals, **options):
    """Return a recording's ACC and PPG file contents, keyed by path. ``signals`` has shape (samples, channels)."""
    time_ms = np.arange(len(signals))[:, None] * 5
    return {
        f"{stem}_acc.mat": make_mat_file(
            "ACC", np.hstack([time_ms, signals[:, :3]]), **options
        ),
        f"{stem}_ppg.mat": make_mat_file(
            "PPG", np.hstack([time_ms, signals[:, 3:]]), **options
        ),
    }
