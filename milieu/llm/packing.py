"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). A histogram counts
the open (partly filled) windows at each fill level, and each piece is assigned to the level that
minimises the sum of squared counts. This keeps gaps of all sizes available, so most windows end up
exactly full. The algorithm is online: each task packs its own documents in a streaming pass, with
no shuffle. Gaps left at the end of a partition would become padding, so large ones can optionally
be filled by splitting pieces from the task's least-filled windows.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from milieu.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    split_batches,
    to_list_array,
)
from milieu.llm.corpus import read_corpus, texts
from milieu.llm.stages import BatchIterator
from milieu.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    Encoder,
    Vocabulary,
    broadcast_encoder,
    resolve_tokenizer_path,
)

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"""sequence_id long, n_tokens long, input_ids array<int>,
    pieces array<struct<{", ".join(f"{name}: long" for name in _PIECE_FIELDS)}>>"""
_DIGEST_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_SEQUENCES_PER_BATCH = 256


class PackingConfig(NamedTuple):
    """Window capacity, padding token id and maximum number of open windows per task.

    If ``max_gap`` is set, documents are split to fill larger gaps left at the end of a task.
    """

    capacity: int = 2048
    pad_id: int = 0
    max_open: int = 8192
    max_gap: int | None = None


# Fragments shorter than this have too little context to be more useful than padding.
TIGHT_PACKING = PackingConfig(max_gap=16)


class DocumentPiece(NamedTuple):
    """A slice of a document's token ids that begins at ``start`` and fits in one window."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


def best_fill_level(counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding ``size`` tokens minimises the sum of squared counts.

    ``counts`` is indexed by fill level, from 0 (a new window) to full. Both ends stay zero because
    only partly filled windows are counted. Ties are broken by the highest level.
    """
    source_counts = counts[: len(counts) - size]
    target_counts = counts[size:]
    cost_delta = 2 * (target_counts - source_counts + 1)
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def _fill_level(window: list[DocumentPiece]) -> int:
    return sum(len(piece.ids) for piece in window)


def fill_window_gaps(
    windows: Iterable[list[DocumentPiece]], capacity: int, max_gap: int
) -> Iterator[list[DocumentPiece]]:
    """Fill the fullest windows from the emptiest until at most one has a gap over ``max_gap``.

    Filling a window splits at most one piece.
    """
    pending = deque(sorted(windows, key=_fill_level))
    while pending:
        window = pending.pop()
        gap = capacity - _fill_level(window)
        while pending and gap > max_gap:
            piece = pending[0].pop()
            window.append(piece._replace(ids=piece.ids[:gap]))
            if len(piece.ids) > gap:
                pending[0].append(
                    piece._replace(start=piece.start + gap, ids=piece.ids[gap:])
                )
            elif not pending[0]:
                pending.popleft()
            gap -= len(window[-1].ids)
        yield window


def pack_windows(
    pieces: Iterable[DocumentPiece],
    capacity: int,
    max_open: int,
    max_gap: int | None = None,
) -> Iterator[list[DocumentPiece]]:
    """Pack pieces in order, yielding each window when it is full or the input is exhausted.

    To bound memory, the fullest window is flushed early when more than ``max_open`` are open.
    """
    counts = np.zeros(capacity + 1, np.int32)
    open_windows: dict[int, list[list[DocumentPiece]]] = defaultdict(list)

    def pop_window(level: int) -> list[DocumentPiece]:
        counts[level] -= 1
        return open_windows[level].pop()

    for piece in pieces:
        level = best_fill_level(counts, len(piece.ids))
        window = pop_window(level) if level else []
        window.append(piece)
        new_level = level + len(piece.ids)
        if new_level == capacity:
            yield window
            continue
        counts[new_level] += 1
        open_windows[new_level].append(window)
        if not level and counts.sum() > max_open:
            yield pop_window(int(np.flatnonzero(counts)[-1]))
    remaining = chain.from_iterable(open_windows.values())
    yield from (
        remaining if max_gap is None else fill_window_gaps(remaining, capacity, max_gap)
    )


def _tokenize_into_pieces(
    batches: BatchIterator, get_encoder: Callable[[], Encoder], capacity: int
) -> Iterator[DocumentPiece]:
    for batch in split_batches(batches, ENCODING_BATCH_BYTES):
        ids, offsets = get_encoder().encode(batch["text"])
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            tokens = ids[doc_start:doc_end]
            for start in range(0, len(tokens), capacity):
                yield DocumentPiece(
                    doc_id, start, len(tokens), tokens[start : start + capacity].copy()
                )


def _build_sequence_batch(
    windows: list[list[DocumentPiece]], first_id: int, capacity: int, pad_id: int
) -> pa.RecordBatch:
    token_counts = np.array([_fill_level(window) for window in windows])
    offsets = lengths_to_offsets(
        np.where(token_counts & (token_counts - 1), capacity, token_counts)
    )
    ids = np.full(offsets[-1], pad_id, np.int32)
    piece_records = []
    for window, base in zip(windows, offsets.tolist()):
        offset = 0
        for doc_id, start, doc_tokens, piece_ids in window:
            ids[base + offset : base + offset + len(piece_ids)] = piece_ids
            piece_records.append((doc_id, start, len(piece_ids), doc_tokens, offset))
            offset += len(piece_ids)
    pieces = pa.array(
        piece_records, pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(windows)),
            "n_tokens": token_counts,
            "input_ids": to_list_array(ids, offsets),
            "pieces": to_list_array(
                pieces, lengths_to_offsets([len(window) for window in windows])
            ),
        }
    )


def _pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig,
    format_batch: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    get_encoder = broadcast_encoder(docs.sparkSession, vocabulary)
    capacity, pad_id, max_open, max_gap = config

    def pack_partition(batches: BatchIterator) -> BatchIterator:
        next_id = TaskContext.get().partitionId() << 32
        windows = pack_windows(
            _tokenize_into_pieces(batches, get_encoder, capacity),
            capacity,
            max_open,
            max_gap,
        )
        while window_batch := list(islice(windows, _SEQUENCES_PER_BATCH)):
            yield format_batch(
                _build_sequence_batch(window_batch, next_id, capacity, pad_id)
            )
            next_id += len(window_batch)

    return (
        texts(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, schema)
    )


def pack_sequences(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack all documents into rows of ``sequence_id``, ``n_tokens``, ``input_ids`` and ``pieces``.

    A document is split only if it exceeds the window capacity, or to fill a gap over ``max_gap``.
    Null or empty documents produce only the end token, and duplicate rows are all packed.
    ``input_ids`` is padded to the capacity unless ``n_tokens`` is a power of two. Each piece holds
    its ``doc_id``, its ``start`` in the document, the document length ``doc_tokens``, its own
    ``length`` and its ``offset`` in the sequence. Sequence ids are unique but not consecutive.
    Rows are sorted within each partition first, so packing is deterministic across reruns.
    """
    return _pack_documents(
        docs, vocabulary, config, lambda sequences: sequences, _SEQUENCE_SCHEMA
    )


def _explode_pieces(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    ids, offsets = from_list_array(batch["input_ids"])
    sequence_indices = np.repeat(
        np.arange(len(batch)), batch["pieces"].value_lengths().to_numpy()
    )
    columns = dict(zip(_PIECE_FIELDS, batch["pieces"].flatten().flatten()))
    starts = offsets[sequence_indices] + columns["offset"].to_numpy()
    lengths = columns["length"].to_numpy()
    piece_tokens = [
        ids[start : start + length] for start, length in zip(starts, lengths)
    ]
    return columns | {
        "sequence_id": batch["sequence_id"].take(sequence_indices),
        "ids_crc32": pa.array(
            [zlib.crc32(tokens.astype("<u4")) for tokens in piece_tokens], pa.int64()
        ),
        "ids": to_list_array(np.concatenate(piece_tokens), lengths_to_offsets(lengths)),
    }


def pack_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    config: PackingConfig = PackingConfig(),
    with_ids: bool = False,
) -> DataFrame:
    """Like ``pack_sequences``, but return one row per piece with a CRC-32 of its packed ids."""
    column_types = dict.fromkeys(_DIGEST_COLUMNS, "long") | (
        {"ids": "array<int>"} if with_ids else {}
    )

    def to_piece_batch(sequences: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(_explode_pieces(sequences)).select(list(column_types))

    return _pack_documents(
        docs,
        vocabulary,
        config,
        to_piece_batch,
        ", ".join(map(" ".join, column_types.items())),
    )


def byte_level_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the byte-level BPE vocabulary used to pack the corpus."""
    return Vocabulary(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir), by_word=True
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and return the position of each piece."""
    vocabulary = byte_level_vocabulary(tokenizer_dir)
    return pack_pieces(read_corpus(spark, source_dir), vocabulary, TIGHT_PACKING)
