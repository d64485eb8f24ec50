"""Winnowing: fingerprint each byte window with the minimum hash of its substrings.

Based on Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Long
runs of consecutive windows share this fingerprint, the *anchor*. Identical windows have the same
anchor at the same relative offset, so they fall in different runs. A run with a unique anchor
therefore contains no duplicate windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from milieu.llm.arrays import sliding_uint64, splitmix64, run_offsets

_STRETCH = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class AnchorRuns(NamedTuple):
    """Parallel arrays of each run's text index, anchor, start offset in the text and window count."""

    texts: np.ndarray
    anchors: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    span = 8 if length >= 8 else 1
    hashes = splitmix64(
        sliding_uint64(data)[:-8] if span == 8 else data.astype(np.uint64)
    )
    while span < length:
        multiplier = splitmix64(np.array([span], np.uint64)) | np.uint64(1)
        hashes = hashes[:-span] * multiplier + hashes[span:]
        span *= 2
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> AnchorRuns:
    """Group consecutive windows into runs by anchor, excluding windows that cross a text boundary."""
    substring_length = 1 << max(window // 3, 1).bit_length() - 1
    parts = [np.empty((3, 0), np.int64)]
    for start in range(0, len(data) - window + 1, _STRETCH):
        hashes = _substring_hashes(
            data[start : start + _STRETCH + window - 1], substring_length
        )
        keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(keys, window - substring_length + 1)
        run_starts = run_offsets(min_keys)[:-1]
        anchor_positions = (min_keys[run_starts] & _POSITION_MASK).view(np.int64)
        parts.append(
            [
                start + run_starts,
                start + anchor_positions,
                hashes[anchor_positions].view(np.int64),
            ]
        )
    candidates = np.concatenate(parts, axis=1)
    run_starts, anchor_positions, anchors = candidates[
        :, run_offsets(candidates[1])[:-1]
    ]

    text_indices = np.searchsorted(offsets, anchor_positions, "right") - 1
    run_ends = np.minimum(
        np.append(run_starts, len(data))[1:], offsets[text_indices + 1] - window + 1
    )
    run_starts = np.maximum(run_starts, offsets[text_indices])
    runs = AnchorRuns(
        text_indices, anchors, run_starts - offsets[text_indices], run_ends - run_starts
    )
    return AnchorRuns(*(column[runs.counts > 0] for column in runs))
