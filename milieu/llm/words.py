"""Vectorized 64-bit hashing of words, n-grams and shingles over batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash

from milieu.llm.arrays import (
    RaggedArray,
    sliding_uint64,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TRANSLATION = _build_translation_table(string.whitespace.encode())
ALPHANUMERIC_TRANSLATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

_MAX_VECTORIZED_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: Sequence[bytes], translation_table: bytes) -> RaggedArray:
    """Return the word hashes of each UTF-8 text, in order."""
    joined = b" ".join(texts).translate(translation_table)
    data = np.frombuffer(joined, np.uint8)
    starts, ends = find_true_runs(data != ord(" "))
    lengths = ends - starts
    uint64_windows = sliding_uint64(data)
    hashes = (
        uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64) * _HASH_MULTIPLIER
    long_words = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
        remaining_bytes = lengths[long_words] - offset
        next_chunk = (
            uint64_windows[starts[long_words] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[long_words] = splitmix64(hashes[long_words]) ^ next_chunk
        long_words = long_words[remaining_bytes > 8]
    for i in long_words:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : ends[i]])
    return splitmix64(hashes), np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def sliding_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` words, ignoring text boundaries."""
    count = max(len(words) - size + 1, 0)
    hashes = words[:count].copy()
    for step in range(1, size):
        hashes *= _HASH_MULTIPLIER
        hashes += words[step : step + count]
    return hashes


def ngram_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> RaggedArray:
    """Return each text's n-gram hashes in order. Texts with fewer than ``size`` words have none."""
    if size == 1:
        return words, offsets
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return sliding_hashes(words, size)[
        concat_ranges(offsets[:-1], counts)
    ], lengths_to_offsets(counts)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> RaggedArray:
    """Return each text's sorted, distinct n-gram hashes. A shorter non-empty text is one shingle."""
    lengths = np.diff(offsets)
    pad_lengths = np.where(lengths > 0, np.maximum(size - lengths, 0), 0)
    padded = np.insert(words, np.repeat(offsets[1:], pad_lengths), 0)
    shingles, offsets = ngram_hashes(
        padded, lengths_to_offsets(lengths + pad_lengths), size
    )
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    duplicates = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
    duplicates = duplicates[~np.isin(duplicates, offsets)]
    return np.delete(shingles, duplicates), offsets - np.searchsorted(
        duplicates, offsets
    )
