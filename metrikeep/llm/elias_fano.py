"""Elias-Fano encoding: near-optimal compression of sorted integers with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np

from metrikeep.llm.arrays import lengths_to_offsets, sliding_uint64_view

# The select directory stores the number of set bits before each block of the high bit vector.
BLOCK_BYTES = 64
# A value of this width fits in a single 8-byte read at any bit offset.
MAX_LOW_BITS = 56

# Header fields: value count, low-bit width and block count.
_HEADER = struct.Struct("<IBI")


@dataclass(frozen=True)
class EliasFano:
    """A sequence of `count` non-decreasing integers, using `2 + log2(max_value / count)` bits each.

    The lowest `low_bits` bits of each value are packed into `lows`. The high part of value `i` is
    unary-encoded by setting bit `high + i` of `highs`.
    """

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = min(
            max((max_value // max(count, 1)).bit_length() - 1, 0), MAX_LOW_BITS
        )
        as_bytes = values.astype("<u8").view(np.uint8).reshape(count, 8)
        lows = np.unpackbits(as_bytes, axis=1, bitorder="little")[:, :low_bits]

        n_blocks = ((max_value >> low_bits) + count) // (8 * BLOCK_BYTES) + 1
        highs = np.zeros((n_blocks, 8 * BLOCK_BYTES), bool)
        highs.flat[
            (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        ] = True
        return cls(
            count,
            low_bits,
            np.packbits(lows, bitorder="little"),
            np.packbits(highs, axis=1, bitorder="little"),
            lengths_to_offsets(highs.sum(axis=1))[:-1].astype("<u4"),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_bits, n_blocks = _HEADER.unpack_from(data)
        sizes = [4 * n_blocks, BLOCK_BYTES * n_blocks]
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        directory, highs, lows = np.split(body, np.cumsum(sizes))
        return cls(
            count, low_bits, lows, highs.reshape(n_blocks, -1), directory.view("<u4")
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.directory))
        return header + b"".join(
            part.tobytes() for part in (self.directory, self.highs, self.lows)
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.take(np.array([index]))[0])

    def take(self, indexes: np.ndarray) -> np.ndarray:
        """Decode only the values at `indexes`."""
        if ((indexes < 0) | (indexes >= self.count)).any():
            raise IndexError(f"there are only {self.count} numbers")
        high = (self._select(indexes) - indexes).astype(np.uint64)
        byte, bit = np.divmod(indexes * self.low_bits, 8)
        low = sliding_uint64_view(self.lows)[byte] >> bit.astype(np.uint64)
        return high << np.uint64(self.low_bits) | low & np.uint64(2**self.low_bits - 1)

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions in `highs` of the set bits with the given zero-based `ranks`."""
        block = np.searchsorted(self.directory, ranks, "right") - 1
        ranks = ranks - self.directory[block]
        byte, ranks = _locate_ranks(np.bitwise_count(self.highs[block]), ranks)
        bits = np.unpackbits(
            self.highs[block, byte][:, None], axis=1, bitorder="little"
        )
        bit, _ = _locate_ranks(bits, ranks)
        return 8 * (BLOCK_BYTES * block + byte) + bit


def _locate_ranks(
    popcounts: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the column containing the set bit of the given rank and its local rank."""
    is_before = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
    return is_before.sum(axis=1), ranks - (popcounts * is_before).sum(
        axis=1, dtype=np.int64
    )
