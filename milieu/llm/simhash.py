"""SimHash fingerprints of word windows, and an index for Hamming radius search.

The fingerprints follow Charikar, "Similarity Estimation Techniques from Rounding Algorithms"
(2002). The index follows Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing"
(2012).
"""

from __future__ import annotations

import numpy as np

from milieu.llm.arrays import lengths_to_offsets, concat_ranges

MAX_WINDOW_WORDS = 255

_NUM_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 17


class BitCounters:
    """Prefix sums of each of the 64 bits over a sequence of word hashes.

    Eight one-byte counters are packed into each 64-bit sum. They overflow into each other, but the
    difference of two sums is still exact for windows of up to ``MAX_WINDOW_WORDS`` words.
    """

    def __init__(self, words: np.ndarray) -> None:
        bits = np.unpackbits(words.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._sums = np.zeros((len(words) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def fingerprints(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return each window's SimHash, the bitwise majority vote of its word hashes."""
        counts = self._sums.take(starts + width, axis=0) - self._sums.take(
            starts, axis=0
        )
        return np.packbits(counts.view(np.uint8) > width // 2).view(np.uint64)


def block_error_masks(radius: int) -> list[np.ndarray]:
    """Return the XOR masks of the bit errors that each 16-bit block must tolerate.

    A budget of ``radius + 1`` bits is split across the blocks. By the pigeonhole principle,
    fingerprints within ``radius`` differ by less than the budget of at least one block.
    """
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    budgets = (
        (radius + _NUM_BLOCKS - block) // _NUM_BLOCKS for block in range(_NUM_BLOCKS)
    )
    return [masks[np.bitwise_count(masks) < budget] for budget in budgets if budget]


def _extract_block(fingerprints: np.ndarray, block_index: int) -> np.ndarray:
    return fingerprints.view(np.uint16)[block_index::_NUM_BLOCKS]


class HammingIndex:
    """Indexes fingerprints by all tolerated block variants, so queries need one lookup per block."""

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for block_index, masks in enumerate(block_error_masks(radius)):
            variants = (
                _extract_block(fingerprints, block_index)[:, None] ^ masks
            ).ravel()
            lengths = np.bincount(variants, minlength=_BLOCK_VALUES)
            postings = (np.argsort(variants, kind="stable") // len(masks)).astype(
                np.int32
            )
            self._tables.append((lengths_to_offsets(lengths), lengths, postings))
        max_postings = max(len(postings) for *_, postings in self._tables)
        self._step = _CANDIDATE_BATCH_SIZE // (max_postings // _BLOCK_VALUES + 1) + 1

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, stored fingerprint) index pairs within the radius; pairs may repeat."""
        pairs = [np.empty((2, 0), np.int64)]
        for batch_start in range(0, len(queries), self._step):
            batch = queries[batch_start : batch_start + self._step]
            for block_index, (offsets, lengths, postings) in enumerate(self._tables):
                block_values = _extract_block(batch, block_index).astype(np.intp)
                counts = lengths[block_values]
                candidates = postings[concat_ranges(offsets[block_values], counts)]
                diff_bits = np.repeat(batch, counts) ^ self._fingerprints.take(
                    candidates
                )
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                batch_indices = np.searchsorted(np.cumsum(counts), matches, "right")
                pairs.append(
                    np.stack([batch_start + batch_indices, candidates[matches]])
                )
        query_indices, entry_indices = np.concatenate(pairs, axis=1)
        return query_indices, entry_indices
