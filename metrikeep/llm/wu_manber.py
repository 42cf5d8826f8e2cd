"""Multi-pattern byte string search (Wu and Manber, 1994)."""

from __future__ import annotations

import numpy as np

from metrikeep.llm import arrays

# The text is split into lanes of this size, which are scanned in lockstep with one cursor each.
LANE_BYTES = 256
# Maximum length of the pattern prefix indexed in the tables, in bytes.
MAX_SPAN = 32
# Shift table entries per pattern block. The table size is clamped to the limits below.
TABLE_SPARSITY = 8
MIN_TABLE_BITS, MAX_TABLE_BITS = 12, 25
COMPARED_BYTES_PER_BATCH = 2**20


class PatternSet:
    """A set of non-empty patterns, where pattern `i` is `data[starts[i] : starts[i] + lengths[i]]`.

    The shortest pattern caps the shift distance, so short patterns use separate tables.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data = data
        self.starts = starts
        self.lengths = lengths
        spans = np.minimum(lengths, MAX_SPAN)
        size_classes = np.frexp(spans)[1]
        self.tables = [
            _Tables(data, starts, pattern_ids, int(spans[pattern_ids].min()))
            for pattern_ids in (
                np.flatnonzero(size_classes == c) for c in np.unique(size_classes)
            )
        ]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of every match, including overlapping matches."""
        words = arrays.sliding_uint64_view(text)
        matches = [np.zeros((2, 0), np.int64)]
        for tables in self.tables:
            positions = tables.stops(words)
            bucket_starts, bucket_ends = tables.buckets(words, positions)
            n_bytes = (bucket_ends - bucket_starts) * tables.span
            for batch in arrays.slices_by_size(n_bytes, COMPARED_BYTES_PER_BATCH):
                sizes = bucket_ends[batch] - bucket_starts[batch]
                pattern_ids = tables.patterns[
                    arrays.concat_ranges(bucket_starts[batch], sizes)
                ]
                matches += self._confirmed(
                    text, np.stack((np.repeat(positions[batch], sizes), pattern_ids))
                )
        return tuple(np.concatenate(matches, axis=1))

    def _confirmed(self, text: np.ndarray, candidates: np.ndarray) -> list[np.ndarray]:
        """Return the (position, pattern index) columns of `candidates` that match byte for byte."""
        candidates = candidates[
            :, candidates[0] + self.lengths[candidates[1]] <= len(text)
        ]
        matches = []
        for batch in arrays.slices_by_size(
            self.lengths[candidates[1]], COMPARED_BYTES_PER_BATCH
        ):
            positions, pattern_ids = pairs = candidates[:, batch]
            lengths = self.lengths[pattern_ids]
            actual = text[arrays.concat_ranges(positions, lengths)]
            expected = self.data[
                arrays.concat_ranges(self.starts[pattern_ids], lengths)
            ]
            n_mismatches = arrays.row_sums(
                actual != expected, arrays.lengths_to_offsets(lengths)
            )
            matches.append(pairs[:, n_mismatches == 0])
        return matches


class _Tables:
    """Shift table and hash buckets for the first `span` bytes of a subset of the patterns."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, pattern_ids: np.ndarray, span: int
    ):
        self.span = span
        self.block = min(8, (span + 1) // 2)
        self.last_block = span - self.block
        n_entries = TABLE_SPARSITY * len(pattern_ids) * (self.last_block + 1)
        self.bits = min(max(n_entries.bit_length(), MIN_TABLE_BITS), MAX_TABLE_BITS)

        words = arrays.sliding_uint64_view(data)
        starts = starts[pattern_ids]
        self.shifts = np.full(2**self.bits, self.last_block + 1, np.uint8)
        for offset in range(self.last_block + 1):
            self.shifts[self._hashes(words[starts + offset])] = self.last_block - offset
        keys = self._bucket_keys(words, starts)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.patterns = pattern_ids[order]

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return candidate match positions, where the last block of the span has a zero shift."""
        n_positions = max(len(words) - self.span, 0)
        cursors = np.arange(0, n_positions, LANE_BYTES)
        lane_ends = np.minimum(cursors + LANE_BYTES, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._hashes(words[cursors + self.last_block])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def buckets(
        self, words: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of `patterns` matching each position's suffix and prefix hashes."""
        keys = self._bucket_keys(words, positions)
        return np.searchsorted(self.keys, keys), np.searchsorted(
            self.keys, keys, "right"
        )

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix_hashes = self._hashes(words[starts + self.last_block])
        return suffix_hashes << self.bits | self._hashes(words[starts])

    def _hashes(self, words: np.ndarray) -> np.ndarray:
        blocks = words & np.uint64(2 ** (8 * self.block) - 1)
        return (blocks * arrays.GOLDEN_RATIO_64 >> np.uint64(64 - self.bits)).view(
            np.int64
        )
