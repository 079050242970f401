"""Transpose unsigned integers into byte or bit planes, which compress better than raw values.

Plane ``i`` holds byte (or bit) ``i`` of every value, least significant first.
"""

from collections.abc import Sequence

import numpy as np
import zstandard

UNITS = ("byte", "bit")


def byte_planes(values: np.ndarray) -> np.ndarray:
    """Split ``values`` into byte planes, with one row per byte of the dtype."""
    little_endian = np.ascontiguousarray(values, values.dtype.newbyteorder("<"))
    return np.ascontiguousarray(
        little_endian.view(np.uint8).reshape(-1, values.itemsize).T
    )


def from_byte_planes(planes: np.ndarray, dtype: str) -> np.ndarray:
    """Invert :func:`byte_planes`, treating missing high-order planes as zero."""
    values = np.zeros((planes.shape[1], np.dtype(dtype).itemsize), np.uint8)
    for index, plane in enumerate(planes):
        values[:, index] = plane
    return values.view(dtype).ravel()


def compress_planes(ids: np.ndarray, unit: str, level: int) -> list[bytes]:
    """Compress ``ids`` into one zstandard frame per plane, up to the highest nonzero plane."""
    bit_width = int(ids.max(initial=0)).bit_length()
    planes = byte_planes(ids)[: (bit_width + 7) // 8]
    if unit == "bit":
        planes = [
            np.packbits(planes[bit // 8] & (1 << bit % 8)) for bit in range(bit_width)
        ]
    compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
    return [compressor.compress(plane) for plane in planes]


def decompress_planes(frames: Sequence[bytes], unit: str, count: int) -> np.ndarray:
    """Decompress the output of :func:`compress_planes` into ``count`` uint32 ids."""
    decompressor = zstandard.ZstdDecompressor()
    ids = np.zeros(count, "<u4")
    for index, frame in enumerate(frames):
        plane = np.frombuffer(decompressor.decompress(frame), np.uint8)
        if unit == "bit":
            ids |= np.unpackbits(plane, count=count).astype("<u4") << index
        else:
            ids |= plane.astype("<u4") << 8 * index
    return ids
