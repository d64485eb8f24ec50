"""A static map from 128-bit hashes to counts, backed by a minimal perfect hash function.

Based on Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
At each level, keys that hash to a unique position set that bit, and colliding keys move on to the
next level. A key's slot is the rank of its bit, i.e. the number of set bits before it. The hash
function takes about 3.3 bits per key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from milieu.llm.arrays import splitmix64, lengths_to_offsets

_BITS_PER_KEY = 2
_MAX_COUNT = np.iinfo(np.uint32).max


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = splitmix64(keys[:, 0] ^ splitmix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(size)).astype(np.int64)


class CountArrays(NamedTuple):
    """The serialised form of a ``CountMap``."""

    level_sizes: bytes
    bits: bytes
    fingerprints: bytes
    counts: bytes


class CountMap:
    """Read-only count lookup for keys given as rows of two unsigned 64-bit integers.

    An unknown key can also hash to a slot. These false positives are rejected by checking the
    slot's fingerprint, which is the second half of the stored key.
    """

    def __init__(self, arrays: CountArrays) -> None:
        self._level_sizes = np.frombuffer(arrays.level_sizes, np.int64)
        self._words = np.frombuffer(arrays.bits, "<u8")
        self._set_before = lengths_to_offsets(np.bitwise_count(self._words))
        self._fingerprints = np.frombuffer(arrays.fingerprints, np.uint64)
        self._counts = np.frombuffer(arrays.counts, np.uint32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return a unique 0-based slot per stored key; unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        levels = zip(self._level_sizes, lengths_to_offsets(self._level_sizes))
        for level, (size, bit_offset) in enumerate(levels):
            word, bit = np.divmod(
                bit_offset + _bit_positions(keys[pending], level, size), 64
            )
            prefix_bits = self._words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits.view(np.int64) < 0
            slots[pending[is_set]] = (
                self._set_before[word[is_set]]
                + np.bitwise_count(prefix_bits[is_set])
                - 1
            )
            pending = pending[~is_set]
        return slots

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 for unknown keys."""
        slots = self.slots(keys)
        candidates = np.flatnonzero(slots >= 0)
        matched = candidates[
            self._fingerprints[slots[candidates]] == keys[candidates, 1]
        ]
        counts = np.zeros(len(keys), np.int64)
        counts[matched] = self._counts[slots[matched]]
        return counts


def build_count_arrays(keys: np.ndarray, counts: np.ndarray) -> CountArrays:
    """Build the arrays for distinct ``keys``. Counts are capped at the uint32 maximum."""
    levels = []
    pending = keys
    while len(pending):
        size = -(-_BITS_PER_KEY * len(pending) // 64) * 64
        positions = _bit_positions(pending, len(levels), size)
        levels.append(np.bincount(positions, minlength=size) == 1)
        pending = pending[~levels[-1][positions]]
    hash_arrays = CountArrays(
        level_sizes=np.array([len(level) for level in levels], np.int64).tobytes(),
        bits=b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        ),
        fingerprints=b"",
        counts=b"",
    )
    slot_order = np.argsort(CountMap(hash_arrays).slots(keys))
    return hash_arrays._replace(
        fingerprints=keys[slot_order, 1].tobytes(),
        counts=np.minimum(counts[slot_order], _MAX_COUNT).astype(np.uint32).tobytes(),
    )
