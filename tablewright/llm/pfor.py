"""Patched frame-of-reference (PFOR) encoding of uint32 values, in blocks of 128.

Each value is stored relative to its block's minimum, using the bit width needed for a given
percentile of the block. Values that do not fit are exceptions, and their high bits are stored in a
trailing list. All fields are little-endian:

    minimum (4 bytes), bit width (1), exception count (1)
    one 16-byte bit plane for each bit of the width, least significant first
    for each exception, its index in the block (1) and its high bits (4)
"""

import numpy as np

from tablewright.llm import arrays

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_BIT_PLANE_DTYPE = np.dtype(f"V{BLOCK_SIZE // 8}")


def _record_view(data: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a strided view of ``data`` for accessing ``dtype`` records at any byte offset."""
    return np.ndarray(max(len(data) - dtype.itemsize + 1, 0), dtype, data, strides=(1,))


def _exception_offsets(starts: np.ndarray, headers: np.ndarray) -> np.ndarray:
    counts = headers["exceptions"]
    list_offsets = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BIT_PLANE_DTYPE.itemsize * headers["width"].astype(np.int64)
    )
    return np.repeat(list_offsets, counts) + _EXCEPTION_DTYPE.itemsize * arrays.ranges(
        0, counts
    )


def encode(values: np.ndarray, percentile: float = 98) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and block offsets. The last block is padded with the last value."""
    blocks = np.pad(
        values.astype(np.uint32), (0, -len(values) % BLOCK_SIZE), "edge"
    ).reshape(-1, BLOCK_SIZE)
    headers = np.zeros(len(blocks), _HEADER_DTYPE)
    headers["minimum"] = blocks.min(axis=1)
    blocks -= headers["minimum"][:, None]
    rank = int(np.ceil(percentile / 100 * (BLOCK_SIZE - 1)))
    widths = headers["width"] = np.frexp(np.sort(blocks, axis=1)[:, rank])[1]
    high_bits = blocks >> headers["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_bits > 0), BLOCK_SIZE)
    counts = headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    exceptions = np.zeros(len(block_indices), _EXCEPTION_DTYPE)
    exceptions["place"], exceptions["high"] = (
        positions,
        high_bits[block_indices, positions],
    )

    sizes = (
        _HEADER_DTYPE.itemsize
        + _BIT_PLANE_DTYPE.itemsize * widths
        + _EXCEPTION_DTYPE.itemsize * counts
    )
    offsets = arrays.lengths_to_offsets(sizes)
    data = np.zeros(offsets[-1], np.uint8)
    starts = offsets[:-1]
    _record_view(data, _HEADER_DTYPE)[starts] = headers
    _record_view(data, _EXCEPTION_DTYPE)[
        _exception_offsets(starts, headers)
    ] = exceptions
    byte_lanes = [
        (blocks >> shift).astype(np.uint8) for shift in range(0, widths.max(), 8)
    ]
    for bit in range(widths.max()):
        planes = np.packbits(byte_lanes[bit // 8] & 1 << bit % 8).view(_BIT_PLANE_DTYPE)
        has_plane = widths > bit
        plane_offsets = (
            starts[has_plane] + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_DTYPE.itemsize
        )
        _record_view(data, _BIT_PLANE_DTYPE)[plane_offsets] = planes[has_plane]
    return data, offsets


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in ``starts``, including any padding."""
    headers = _record_view(data, _HEADER_DTYPE)[starts]
    byte_lanes = np.zeros((4, len(starts) * BLOCK_SIZE), np.uint8)
    for bit in range(int(headers["width"].max())):
        planes = np.zeros(len(starts), _BIT_PLANE_DTYPE)
        has_plane = headers["width"] > bit
        plane_offsets = (
            starts[has_plane] + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_DTYPE.itemsize
        )
        planes[has_plane] = _record_view(data, _BIT_PLANE_DTYPE)[plane_offsets]
        byte_lanes[bit // 8] |= np.unpackbits(planes.view(np.uint8)) * np.uint8(
            1 << bit % 8
        )
    blocks = np.column_stack(byte_lanes).view("<u4").reshape(-1, BLOCK_SIZE)
    exceptions = _record_view(data, _EXCEPTION_DTYPE)[
        _exception_offsets(starts, headers)
    ]
    block_indices = np.repeat(np.arange(len(starts)), headers["exceptions"])
    blocks[block_indices, exceptions["place"]] |= (
        exceptions["high"] << headers["width"][block_indices]
    )
    return (blocks + headers["minimum"][:, None]).ravel()
