"""Helpers for ragged NumPy arrays and their conversion to and from Arrow columns.

A ragged array is a pair ``values, offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.concatenate([[False], mask, [False]])
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def find_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search ``sorted_values`` and return the matched keys' indices and their positions in it."""
    positions = np.searchsorted(sorted_values, keys)
    in_bounds = np.flatnonzero(positions < len(sorted_values))
    matched = in_bounds[sorted_values[positions[in_bounds]] == keys[in_bounds]]
    return matched, positions[matched]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Convert a ragged array to an Arrow binary column; without offsets, all values form one row."""
    byte_offsets = (
        np.asarray([0, len(values)] if offsets is None else offsets) * values.itemsize
    )
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    buffers = [None, pa.array(byte_offsets, pa.int32()).buffers()[1], data_buffer]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_binary_array(column: pa.Array, dtype: type | str = np.uint8) -> RaggedArray:
    """View a binary or string column as a read-only ragged array, without copying its data."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.Array) -> RaggedArray:
    """Convert a numeric Arrow list column to a ragged array."""
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def to_python_values(column: pa.Array) -> list:
    """Convert a string or binary column to a Python list; much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_bytes(column: pa.Array) -> list[bytes]:
    """Return the values of a string column as UTF-8 bytes."""
    return to_python_values(column.cast(pa.large_binary()))


def slices_by_bytes(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield column slices of at most ``max_bytes``; an oversized value gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(column):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column to bound per-batch memory use."""
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
