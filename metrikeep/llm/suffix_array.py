"""Per-shard suffix arrays, longest common prefix (LCP) arrays, and merging of sorted runs."""

from __future__ import annotations

import numpy as np

from metrikeep.llm.arrays import (
    differs_from_previous,
    sliding_uint64_view,
    row_numbers,
    run_offsets,
)

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = 2**21 - 1
KASAI_LANE_BYTES = 32
# The comparison stride grows up to this limit while suffixes keep matching.
MAX_STRIDE_BYTES = 128


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Build the suffix array of `data` by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes are first sorted by their leading bytes, and each is ranked by the last position in its
    group of ties. Each pass doubles the depth, re-sorting only the groups that are still tied by
    the rank of the suffix `depth` bytes ahead.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes, not {size}")
    bits = max(size, 1).bit_length()
    keys, depth = _pack_prefixes(data, 63 - bits)
    unsorted_idx = starts = np.arange(size)
    order = np.empty(size, np.int64)
    # Ranks start at 1 so that the empty suffix at the end sorts first.
    ranks = np.zeros(size + 1, np.int32)
    while len(unsorted_idx):
        keys <<= bits
        keys |= starts
        keys.sort()
        starts = keys & ((1 << bits) - 1)
        order[unsorted_idx] = starts
        group_offsets = run_offsets(keys >> bits)
        group_sizes = np.diff(group_offsets)
        group_ranks = np.repeat(unsorted_idx[group_offsets[1:] - 1] + 1, group_sizes)
        ranks[starts] = group_ranks.astype(np.int32)
        tied_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        unsorted_idx = unsorted_idx[tied_idx]
        starts = starts[tied_idx]
        keys = group_ranks[tied_idx] << bits | ranks.take(starts + depth, mode="clip")
        depth *= 2
    return order


def build_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with its predecessor, capped at `limit`.

    Follows Kasai et al. (2001): in text order, the LCP drops by at most one per position, so each
    comparison resumes from there. The text is split into lanes for vectorized processing.
    """
    size = len(data)
    words = sliding_uint64_view(data)
    padded = np.pad(data, (0, MAX_STRIDE_BYTES))
    n_lanes = -(-size // KASAI_LANE_BYTES)
    predecessors = np.full(n_lanes * KASAI_LANE_BYTES, size, np.int32)
    predecessors[order[1:]] = order[:-1].astype(np.int32)
    # Transpose to one row per step so that each step reads and writes contiguous memory.
    predecessors = predecessors.reshape(n_lanes, KASAI_LANE_BYTES).T.copy()
    lcp_by_step = np.empty_like(predecessors)
    lcp = np.zeros(n_lanes, np.int64)
    for step in range(min(KASAI_LANE_BYTES, size)):
        starts = np.arange(step, size, KASAI_LANE_BYTES)
        prev_starts = predecessors[step, : len(starts)].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(starts, prev_starts), limit)
        lcp = np.minimum(np.maximum(lcp[: len(starts)] - 1, 0), max_lcp)
        n_matched = _count_matching_low_bytes(
            words[starts + lcp], words[prev_starts + lcp]
        )
        lcp += n_matched
        active = np.flatnonzero((n_matched == 8) & (lcp < max_lcp))
        stride = 8
        while len(active):
            active_lcp = lcp[active]
            stride = min(4 * stride, MAX_STRIDE_BYTES)
            n_matched = _common_prefix_lengths(
                padded,
                starts[active] + active_lcp,
                prev_starts[active] + active_lcp,
                stride,
            )
            lcp[active] = active_lcp = active_lcp + n_matched
            active = active[(n_matched == stride) & (active_lcp < max_lcp[active])]
        lcp_by_step[step, : len(starts)] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_step.T.ravel()[order]


def merge_runs(
    data: np.ndarray,
    starts: np.ndarray,
    run_ids: np.ndarray,
    group_ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Merge each group's sorted runs and return the starts of substrings found in multiple runs.

    Each start identifies a `length`-byte substring of `data`. `starts` must be sorted by group, run
    and substring, with no duplicate substrings within a run. Each pass merges adjacent pairs of
    runs by binary search and keeps one copy of each duplicate.
    """
    padded = np.pad(data, 8)
    repeated_starts = [starts[:0]]
    while len(starts):
        run_numbers = np.cumsum(differs_from_previous(group_ids, run_ids))
        group_offsets = run_offsets(group_ids)
        group_ids = row_numbers(group_offsets)
        run_ids = run_numbers - run_numbers[group_offsets[:-1]][group_ids]
        needs_merge = (run_ids[group_offsets[1:] - 1] > 0)[group_ids]
        starts, run_ids, group_ids = (
            starts[needs_merge],
            run_ids[needs_merge],
            group_ids[needs_merge],
        )

        pair_ids = np.cumsum(differs_from_previous(group_ids, run_ids >> 1))
        left, right = np.flatnonzero(run_ids & 1 == 0), np.flatnonzero(run_ids & 1)
        insert_idx, found = _search_sorted(
            *(
                _sort_keys(pair_ids[side], padded, starts[side], length)
                for side in (left, right)
            )
        )
        repeated_starts += [starts[right[found]], starts[left[insert_idx[found]]]]
        merged = np.insert(left, insert_idx[~found], right[~found])
        starts, run_ids, group_ids = (
            starts[merged],
            run_ids[merged] >> 1,
            group_ids[merged],
        )
    return np.concatenate(repeated_starts)


def _pack_prefixes(data: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack each suffix's leading bytes into `bits` bits and return the keys and prefix length."""
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    width = max(int(codes[-1]), 1).bit_length()
    depth = bits // width
    symbols = np.concatenate((codes.take(data), np.zeros(depth, np.int64)))
    keys = symbols[: len(data)].copy()
    for offset in range(1, depth):
        keys <<= width
        keys |= symbols[offset : offset + len(data)]
    return keys, depth


def _count_matching_low_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the consecutive matching low-order bytes in each pair of 64-bit integers."""
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, size: int
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, capped at `size` bytes."""
    mismatches = _strings_at(data, left, size) != _strings_at(data, right, size)
    first_mismatch = mismatches.argmax(axis=1)
    return np.where((first_mismatch > 0) | mismatches[:, 0], first_mismatch, size)


def _strings_at(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Copy `size` bytes from each position in `starts` into a row of a 2D array."""
    strings = np.ndarray(len(data) - size + 1, f"V{size}", data, strides=1)
    return strings[starts].view(np.uint8).reshape(-1, size)


def _sort_keys(
    pair_ids: np.ndarray, padded: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Prefix each substring with its run pair's ID so that a single search covers all pairs.

    `padded` has eight bytes of padding at each end; `starts` index into the unpadded data.
    """
    keys = _strings_at(padded, starts, 8 * (1 + -(-length // 8)))
    keys[:, 8 + length :] = 0
    keys.view(">u8")[:, 0] = pair_ids
    return keys.view(np.uint64)


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query row's insertion index in the sorted `keys`, and whether it was found."""
    bytes_dtype = f"S{8 * keys.shape[1]}"
    insert_idx = np.searchsorted(
        keys.view(bytes_dtype).ravel(), queries.view(bytes_dtype).ravel()
    )
    return insert_idx, (keys[np.minimum(insert_idx, len(keys) - 1)] == queries).all(
        axis=1
    )
