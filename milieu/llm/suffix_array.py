"""Build the suffix array and longest common prefix (LCP) array of a shard of bytes with NumPy."""

from __future__ import annotations

import numpy as np

from milieu.llm.arrays import sliding_uint64, run_offsets

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SHARD_BYTES = (1 << 21) - 1

_LANE_LENGTH = 32


def _pack_leading_symbols(data: np.ndarray, key_bits: int) -> tuple[np.ndarray, int]:
    """Pack as many leading bytes of each suffix as fit, coded from 1 so that 0 marks the end."""
    symbol_codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(symbol_codes[-1]).bit_length(), 1)
    prefix_length = key_bits // symbol_bits
    symbols = np.concatenate([symbol_codes[data], np.zeros(prefix_length, np.int64)])
    keys = np.zeros(len(data), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    return keys, prefix_length


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``data`` in lexicographic order.

    Uses prefix doubling, following Larsson and Sadakane, "Faster Suffix Sorting" (2007). Suffixes
    with the same prefix form a group, ranked by its last slot. Each pass sorts only the unsorted
    groups, by the rank of the suffix that follows the prefix, which doubles the prefix length.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard holds at most {MAX_SHARD_BYTES} bytes.")
    index_bits = size.bit_length()
    keys, prefix_length = _pack_leading_symbols(data, 63 - index_bits)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        packed = keys << index_bits | suffixes
        packed.sort()
        suffixes = packed & (1 << index_bits) - 1
        suffix_array[slots] = suffixes
        group_offsets = run_offsets(packed >> index_bits)
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = group_ranks = np.repeat(
            slots[group_offsets[1:] - 1] + 1, group_sizes
        )
        unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        slots = slots[unsorted]
        suffixes = suffixes[unsorted]
        keys = group_ranks[unsorted] << index_bits | ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``limit`` bytes.

    Follows Kasai et al. (2001): in text order, the LCP decreases by at most one from one suffix to
    the next, so comparison resumes from there. To vectorize this, the text is split into short
    lanes that advance in lockstep, comparing eight bytes at a time.
    """
    size = len(data)
    uint64_windows = sliding_uint64(data)
    predecessors = np.empty(size, np.int64)
    predecessors[suffix_array] = np.concatenate([[size], suffix_array])[:-1]
    lcp_by_position = np.empty(size, np.int64)
    lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(_LANE_LENGTH):
        positions = np.arange(step, size, _LANE_LENGTH)
        prev_positions = predecessors[positions]
        max_lcp = np.minimum(size - np.maximum(positions, prev_positions), limit)
        lcp = np.maximum(lcp[: len(positions)] - 1, 0)
        active_lanes = np.flatnonzero(lcp < max_lcp)
        while len(active_lanes):
            matched = lcp[active_lanes]
            diff_bits = (
                uint64_windows[positions[active_lanes] + matched]
                ^ uint64_windows[prev_positions[active_lanes] + matched]
            )
            matched += np.bitwise_count(~diff_bits & diff_bits - np.uint64(1)) >> 3
            lcp[active_lanes] = matched
            active_lanes = active_lanes[
                (diff_bits == 0) & (matched < max_lcp[active_lanes])
            ]
        lcp_by_position[positions] = lcp = np.minimum(lcp, max_lcp)
    return lcp_by_position[suffix_array]
