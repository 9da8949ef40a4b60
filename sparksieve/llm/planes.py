"""Byte-plane compression for integer arrays.

The first bytes of all values form one plane, their second bytes the next, and so on. High-order planes are
nearly constant, so zstandard compresses separate planes better than it does the interleaved bytes.
"""

import struct
from collections.abc import Sequence

import numpy as np
import zstandard

_ARRAY_HEADER = "<QB"
_PLANE_HEADER = "<Q"


def compress_planes(values: np.ndarray, byte_width: int, level: int = 1) -> list[bytes]:
    """Compress the lowest ``byte_width`` byte planes of little-endian integers into one zstandard frame each."""
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    byte_matrix = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
    )
    return [
        compressor.compress(byte_matrix[:, byte_idx].tobytes())
        for byte_idx in range(byte_width)
    ]


def decompress_planes(planes: Sequence[bytes], count: int, dtype: str) -> np.ndarray:
    """Decompress the output of ``compress_planes``. Omitted planes are zero-filled, and a corrupt plane raises."""
    decompressor = zstandard.ZstdDecompressor()
    values = np.zeros(count, dtype)
    byte_matrix = values.view(np.uint8).reshape(count, values.itemsize)
    for byte_idx, plane in enumerate(planes):
        byte_matrix[:, byte_idx] = np.frombuffer(
            decompressor.decompress(plane), np.uint8
        )
    return values


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialise integer arrays into one compressed blob, to be shuffled or stored in a binary column."""
    parts = []
    for array in arrays:
        values = np.asarray(array, "<i8")
        byte_width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        parts.append(struct.pack(_ARRAY_HEADER, len(values), byte_width))
        for plane in compress_planes(values, byte_width):
            parts += [struct.pack(_PLANE_HEADER, len(plane)), plane]
    return b"".join(parts)


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialise the output of ``pack_arrays``."""
    arrays, offset = [], 0
    while offset < len(packed):
        count, byte_width = struct.unpack_from(_ARRAY_HEADER, packed, offset)
        offset += struct.calcsize(_ARRAY_HEADER)
        planes = []
        for _ in range(byte_width):
            (size,) = struct.unpack_from(_PLANE_HEADER, packed, offset)
            offset += struct.calcsize(_PLANE_HEADER) + size
            planes.append(packed[offset - size : offset])
        arrays.append(decompress_planes(planes, count, "<i8"))
    return arrays
