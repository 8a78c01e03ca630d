"""Patched frame-of-reference (PFOR) compression of unsigned 32-bit integers.

Based on Zukowski et al., "Super-Scalar RAM-CPU Cache Compression" (2006). Values are split into
blocks of 128. Each block stores its minimum and bit-packs the deltas from that minimum, using the
bit width needed for a given percentile of the deltas. The high bits of outliers are stored in an
exception list.

The encoding is little-endian and has four sections:

    count       uint64: the number of values
    index       per block, plus an end sentinel: minimum, plane offset, exception offset
    planes      16-byte bit planes: one bit of all 128 deltas, least significant plane first
    exceptions  position within the block, and the delta's bits above the block's bit width

The index allows any block to be decoded independently.
"""

import numpy as np

from streetpulse.llm.common.arrays import lengths_to_offsets, parent_indices

BLOCK_SIZE = 128

_COUNT_DTYPE = np.dtype("<u8")
_INDEX_DTYPE = np.dtype([("minimum", "<u4"), ("plane", "<u4"), ("exception", "<u4")])
_PLANE_DTYPE = np.dtype((np.uint8, BLOCK_SIZE // 8))
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high_bits", "<u4")])
_BLOCKS_PER_BATCH = 1_024


def encode(values: np.ndarray, percentile: float = 95) -> bytes:
    """Compress ``values``, using a bit width per block that fits ``percentile`` percent of it."""
    rank = int(np.clip(np.ceil(BLOCK_SIZE * percentile / 100), 1, BLOCK_SIZE))
    step = BLOCK_SIZE * _BLOCKS_PER_BATCH
    batches = [
        _pack_blocks(values[i : i + step], rank)
        for i in range(0, max(len(values), 1), step)
    ]
    minimums, widths, exception_counts, planes, exceptions = map(
        np.concatenate, zip(*batches)
    )
    index = np.zeros(len(minimums) + 1, _INDEX_DTYPE)
    index["minimum"][:-1] = minimums
    index["plane"], index["exception"] = lengths_to_offsets(widths), lengths_to_offsets(
        exception_counts
    )
    sections = np.array(len(values), _COUNT_DTYPE), index, planes, exceptions
    return b"".join(section.tobytes() for section in sections)


class PackedValues:
    """Reader that decodes ranges of values without copying the encoded buffer."""

    def __init__(self, encoded: bytes | memoryview) -> None:
        self.count = int(np.frombuffer(encoded, _COUNT_DTYPE, 1)[0])
        offset = _COUNT_DTYPE.itemsize
        self._index = np.frombuffer(
            encoded, _INDEX_DTYPE, -(-self.count // BLOCK_SIZE) + 1, offset
        )
        offset += self._index.nbytes
        self._planes = np.frombuffer(
            encoded, _PLANE_DTYPE, self._index["plane"][-1], offset
        )
        offset += self._planes.nbytes
        self._exceptions = np.frombuffer(
            encoded, _EXCEPTION_DTYPE, self._index["exception"][-1], offset
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Decode the values in the index range ``[start, end)``."""
        if not 0 <= start <= end <= self.count:
            raise IndexError(f"{start} to {end} is not within {self.count} values")
        index = self._index[start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1]
        widths = np.diff(index["plane"])
        blocks = np.zeros((len(widths), BLOCK_SIZE), "<u4")
        for bit in range(widths.max(initial=0)):
            plane = np.zeros(len(widths), _PLANE_DTYPE)
            plane[widths > bit] = self._planes[index["plane"][:-1][widths > bit] + bit]
            blocks |= (
                np.unpackbits(plane).reshape(-1, BLOCK_SIZE).astype(np.uint32) << bit
            )
        exceptions = self._exceptions[index["exception"][0] : index["exception"][-1]]
        block_ids = parent_indices(np.diff(index["exception"]))
        blocks[block_ids, exceptions["place"]] |= (
            exceptions["high_bits"] << widths[block_ids]
        )
        blocks += index["minimum"][:-1, None]
        return blocks.ravel()[start % BLOCK_SIZE :][: end - start]


def _pack_blocks(values: np.ndarray, rank: int) -> tuple[np.ndarray, ...]:
    """Bit-pack ``values``, using a bit width per block that fits its ``rank`` smallest deltas.

    Returns the per-block minimums, bit widths and exception counts, then all planes and exceptions.
    """
    padding = np.repeat(values[-1:], -len(values) % BLOCK_SIZE)
    blocks = (
        np.concatenate([values, padding])
        .astype(np.uint32, copy=False)
        .reshape(-1, BLOCK_SIZE)
    )
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    _, widths = np.frexp(np.partition(deltas, rank - 1, axis=1)[:, rank - 1])

    plane_offsets = lengths_to_offsets(widths)
    planes = np.zeros(plane_offsets[-1], _PLANE_DTYPE)
    for bit in range(widths.max(initial=0)):
        plane = np.packbits((deltas & np.uint32(1 << bit)) != 0).reshape(
            -1, BLOCK_SIZE // 8
        )
        planes[plane_offsets[:-1][widths > bit] + bit] = plane[widths > bit]

    high_bits = deltas >> widths[:, None].astype(np.uint32)
    block_ids, positions = np.divmod(np.flatnonzero(high_bits != 0), BLOCK_SIZE)
    exceptions = np.zeros(len(block_ids), _EXCEPTION_DTYPE)
    exceptions["place"], exceptions["high_bits"] = (
        positions,
        high_bits[block_ids, positions],
    )
    return (
        minimums,
        widths,
        np.bincount(block_ids, minlength=len(blocks)),
        planes,
        exceptions,
    )
