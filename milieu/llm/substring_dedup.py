"""Remove every substring that occurs more than once in the corpus, using suffix arrays.

1. ``anchors`` filters out windows that cannot repeat, with no false negatives. The rest of each
   text is split into *pieces*, and pieces with the same anchors are routed to the same *shard*.
2. Each shard groups its identical windows using a suffix array and an LCP array.
3. Windows whose anchor also occurs outside their shard may repeat there. Each shard exports one
   representative per such group, as a sorted run of 128-bit fingerprints (1/25 of the bytes). The
   runs are range-partitioned on shared boundaries and merged by binary search, range by range.

No task holds more than one shard or one range, however often a substring repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.llm.anchors import find_anchor_runs
from milieu.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    split_batches,
    to_binary_array,
    to_bytes,
    to_list_array,
    find_true_runs,
)
from milieu.llm.corpus import read_corpus, row_key, document_text
from milieu.llm.stages import (
    BatchIterator,
    join_blocks,
    map_groups,
    settle,
    shuffle_partition_count,
    total,
)
from milieu.llm.suffix_array import MAX_SHARD_BYTES, build_lcp_array, build_suffix_array
from milieu.operators.joins import null_safe_join

_BATCH_BYTES = 2 << 20
_TARGET_PIECE_RUNS = 64
_MAX_PIECE_RUNS = 256
_COPIES_PER_BUCKET = 512
_MAX_SHARD_PIECES = 20_000
_WINDOWS_PER_RANGE = 1 << 20

_ROW_KEY_SCHEMA = "row struct<doc_id: long, text_hash: long>"
_SHARD_SCHEMA = """shard long,
    pieces array<struct<row: struct<doc_id: long, text_hash: long>, start: long, content: long>>,
    offsets binary, repeated binary,
    exports array<struct<range: long, fingerprints: binary, positions: binary>>"""
_REMOVAL_SCHEMA = "spans array<struct<start: long, end: long>>, kept binary"
_RUN_DTYPE = np.dtype([("anchor", "i8"), ("windows", "i8"), ("occurrences", "i8")])
_ENTRY_DTYPE = np.dtype([("fingerprint", "S16"), ("shard", "i8"), ("position", "i4")])
_ALREADY_REPEATED = -1


def _find_runs(batches: BatchIterator, window: int) -> BatchIterator:
    for batch in split_batches(batches, _BATCH_BYTES):
        runs = find_anchor_runs(*from_binary_array(batch["text"]), window)
        columns = [
            batch["row"].take(runs.texts),
            runs.anchors,
            runs.firsts,
            runs.counts,
        ]
        yield pa.record_batch(columns, names=["row", "anchor", "first", "windows"])


def _find_candidate_runs(keyed_docs: DataFrame, window: int) -> DataFrame:
    """Return, per ``row``, the ``runs`` with a non-unique anchor and their total ``windows``."""
    schema = f"{_ROW_KEY_SCHEMA}, anchor long, first long, windows long"
    runs = settle(keyed_docs.mapInArrow(partial(_find_runs, window=window), schema))
    anchor_counts = runs.groupBy("anchor").agg(F.count("*").alias("occurrences"))
    sorted_runs = F.sort_array(F.collect_set(F.struct("first", *_RUN_DTYPE.names)))
    return settle(
        null_safe_join(runs, anchor_counts.filter("occurrences > 1"), ["anchor"])
        .groupBy("row")
        .agg(sorted_runs.alias("runs"), F.sum("windows").alias("windows"))
    )


def _split_into_pieces(batches: BatchIterator, window: int) -> BatchIterator:
    """Merge adjacent runs into pieces. Content-defined chunking makes duplicates split alike."""
    for batch in split_batches(batches, _BATCH_BYTES):
        run_starts, *columns = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        runs = np.rec.fromarrays(columns, _RUN_DTYPE)
        row_indices = offsets_to_row_indices(
            lengths_to_offsets(batch["runs"].value_lengths().to_numpy())
        )
        run_ends = run_starts + runs["windows"]
        is_boundary = runs["anchor"] % _TARGET_PIECE_RUNS == 1
        is_boundary |= (row_indices != np.roll(row_indices, 1)) | (
            run_starts != np.roll(run_ends, 1)
        )
        runs_since_boundary = (
            np.arange(len(runs))
            - np.flatnonzero(is_boundary)[np.cumsum(is_boundary) - 1]
        )
        piece_offsets = np.append(
            np.flatnonzero(runs_since_boundary % _MAX_PIECE_RUNS == 0), len(runs)
        )
        row_indices, starts = (
            row_indices[piece_offsets[:-1]],
            run_starts[piece_offsets[:-1]],
        )
        ends = run_ends[piece_offsets[1:] - 1] + window - 1
        min_anchor_runs = runs[
            np.lexsort([runs["anchor"], offsets_to_row_indices(piece_offsets)])[
                piece_offsets[:-1]
            ]
        ]
        texts = to_bytes(batch["text"])
        yield pa.record_batch(
            {
                "row": batch["row"].take(row_indices),
                "start": starts,
                "content": [
                    texts[i][start:end]
                    for i, start, end in zip(row_indices, starts, ends)
                ],
                "runs": to_binary_array(runs, piece_offsets),
                "anchor": min_anchor_runs["anchor"].copy(),
                "occurrences": min_anchor_runs["occurrences"].copy(),
            }
        )


def _pack_shards(
    batches: BatchIterator, shard_bytes: int
) -> Iterator[tuple[list[dict], list[dict]]]:
    """Yield each shard's distinct pieces, and all of its pieces with an index into that list.

    A full shard is flushed when the ``place`` key changes, or within a key at twice that size.
    """
    distinct_pieces = []
    content_ids = {}
    pieces = []
    size = 0
    previous_key = None
    for batch in batches:
        for piece in batch.to_pylist():
            size_limit = shard_bytes * (2 if piece["place"] == previous_key else 1)
            if size >= size_limit or len(pieces) == _MAX_SHARD_PIECES:
                yield distinct_pieces, pieces
                distinct_pieces = []
                content_ids = {}
                pieces = []
                size = 0
            content_id = content_ids.setdefault(piece["content"], len(distinct_pieces))
            if content_id == len(distinct_pieces):
                distinct_pieces.append(piece)
                size += len(piece["content"])
            pieces.append(
                {"row": piece["row"], "start": piece["start"], "content": content_id}
            )
            previous_key = piece["place"]
    if pieces:
        yield distinct_pieces, pieces


def _export_sorted_fingerprints(
    content: bytes,
    positions: np.ndarray,
    repeated: np.ndarray,
    window: int,
    range_count: int,
) -> pa.Array:
    """Return sorted, range-partitioned window fingerprints, with positions for unresolved ones."""
    digests = [
        xxhash.xxh3_128_digest(content[start : start + window])
        for start in positions.tolist()
    ]
    fingerprints = np.frombuffer(b"".join(digests), "S16")
    order = np.argsort(fingerprints)
    fingerprints = fingerprints[order]
    pending_positions = np.where(repeated[positions], _ALREADY_REPEATED, positions)[
        order
    ].astype(np.int32)
    range_ids = fingerprints.view(">u4")[::4].astype(np.int64) * range_count >> 32
    offsets = run_offsets(range_ids)
    columns = [
        range_ids[offsets[:-1]],
        to_binary_array(fingerprints, offsets),
        to_binary_array(pending_positions, offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["range", "fingerprints", "positions"])


def _search_shard(
    distinct_pieces: list[dict], copy_counts: np.ndarray, window: int, range_count: int
) -> dict:
    """Find the windows that repeat inside a shard, and export those that may repeat outside."""
    content = b"".join(piece["content"] for piece in distinct_pieces)
    data = np.frombuffer(content, np.uint8)
    offsets = lengths_to_offsets([len(piece["content"]) for piece in distinct_pieces])
    runs, piece_run_offsets = from_binary_array(
        pa.array([piece["runs"] for piece in distinct_pieces]), _RUN_DTYPE
    )
    run_copy_counts = copy_counts[offsets_to_row_indices(piece_run_offsets)]
    _, anchor_ids = np.unique(runs["anchor"], return_inverse=True)
    occurs_outside = (
        np.bincount(anchor_ids, run_copy_counts)[anchor_ids] < runs["occurrences"]
    )

    window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
    suffix_array = build_suffix_array(data)
    group_ids = np.empty(len(data), np.int64)
    group_ids[suffix_array] = np.cumsum(
        build_lcp_array(data, suffix_array, window) < window
    )
    group_ids = group_ids[window_starts]
    repeated = np.zeros(len(data), bool)
    repeated[window_starts] = (
        np.bincount(group_ids, np.repeat(run_copy_counts, runs["windows"]))[group_ids]
        > 1
    )

    export_mask = np.repeat(occurs_outside, runs["windows"])
    representatives = np.full(len(data) + 1, -1)
    representatives[group_ids[export_mask]] = window_starts[export_mask]
    exports = _export_sorted_fingerprints(
        content, representatives[representatives >= 0], repeated, window, range_count
    )
    return {
        "offsets": to_binary_array(offsets),
        "repeated": to_binary_array(np.packbits(repeated)),
        "exports": to_list_array(exports, np.array([0, len(exports)])),
    }


def _search_shards(
    batches: BatchIterator, window: int, shard_bytes: int, range_count: int
) -> BatchIterator:
    row_type = pa.struct([("doc_id", pa.int64()), ("text_hash", pa.int64())])
    pieces_type = pa.list_(
        pa.struct([("row", row_type), ("start", pa.int64()), ("content", pa.int64())])
    )
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, (distinct_pieces, pieces) in enumerate(
        _pack_shards(batches, shard_bytes), first_shard_id
    ):
        copy_counts = np.bincount([piece["content"] for piece in pieces])
        result = _search_shard(distinct_pieces, copy_counts, window, range_count)
        yield pa.record_batch(
            {"shard": [shard_id], "pieces": pa.array([pieces], pieces_type), **result}
        )


def _merge_range(batches: BatchIterator) -> BatchIterator:
    """Merge the shards' sorted runs and emit, per shard, the positions of newly matched windows."""
    merged = np.empty(0, _ENTRY_DTYPE)
    for batch in batches:
        fingerprints, offsets = from_binary_array(batch["fingerprints"], "S16")
        shard_ids = batch["shard"].to_numpy()[offsets_to_row_indices(offsets)]
        positions, _ = from_binary_array(batch["positions"], np.int32)
        run = np.rec.fromarrays([fingerprints, shard_ids, positions], _ENTRY_DTYPE)
        run = run[np.argsort(fingerprints, kind="stable")]
        merged = np.insert(
            merged, np.searchsorted(merged["fingerprint"], run["fingerprint"]), run
        )
    group_sizes = np.diff(run_offsets(merged["fingerprint"]))
    matches = merged[
        np.repeat(group_sizes > 1, group_sizes)
        & (merged["position"] != _ALREADY_REPEATED)
    ]
    matches = matches[np.argsort(matches["shard"])]
    shard_offsets = run_offsets(matches["shard"])
    columns = [
        matches["shard"][shard_offsets[:-1]],
        to_binary_array(matches["position"], shard_offsets),
    ]
    yield pa.record_batch(columns, names=["shard", "met"])


def _emit_spans(
    shard: pa.RecordBatch, answers: BatchIterator, window: int
) -> BatchIterator:
    repeated = np.unpackbits(from_binary_array(shard["repeated"])[0]).view(bool)
    for batch in answers:
        repeated[from_binary_array(batch["met"], np.int32)[0]] = True
    starts, ends = find_true_runs(repeated)
    offsets, _ = from_binary_array(shard["offsets"], np.int64)
    rows, piece_starts, content_ids = shard["pieces"].flatten().flatten()
    content_ids = content_ids.to_numpy()
    span_offsets = np.searchsorted(starts, offsets)
    counts = np.diff(span_offsets)[content_ids]
    span_indices = concat_ranges(span_offsets[content_ids], counts)
    piece_indices = offsets_to_row_indices(lengths_to_offsets(counts))
    shifts = (piece_starts.to_numpy() - offsets[content_ids])[piece_indices]
    columns = [
        rows.take(piece_indices),
        starts[span_indices] + shifts,
        ends[span_indices] + shifts + window - 1,
    ]
    yield pa.record_batch(columns, names=["row", "start", "end"])


def _find_repeated_spans(
    keyed_docs: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the repeated spans as ``row``, ``start`` and ``end``. Spans may overlap."""
    candidates = _find_candidate_runs(keyed_docs, window)
    candidate_bytes = total(candidates, "windows")
    range_count = candidate_bytes // _WINDOWS_PER_RANGE + 1
    pieces = keyed_docs.join(candidates.drop("windows"), "row").mapInArrow(
        partial(_split_into_pieces, window=window),
        f"{_ROW_KEY_SCHEMA}, start long, content binary, runs binary, anchor long, occurrences long",
    )
    salt = F.expr(f"pmod(xxhash64(row), occurrences div {_COPIES_PER_BUCKET} + 1)")
    search = partial(
        _search_shards, window=window, shard_bytes=shard_bytes, range_count=range_count
    )
    shards = settle(
        pieces.select(
            F.xxhash64("anchor", salt).alias("place"), "row", "start", "content", "runs"
        )
        .repartition(
            shuffle_partition_count(keyed_docs.sparkSession, candidate_bytes), "place"
        )
        .sortWithinPartitions("place")
        .mapInArrow(search, _SHARD_SCHEMA)
    )
    exports = shards.select("shard", F.inline("exports"))
    matches = map_groups(
        exports, "range", _merge_range, "shard long, met binary", size=candidate_bytes
    )
    emit_spans = partial(_emit_spans, window=window)
    schema = f"{_ROW_KEY_SCHEMA}, start long, end long"
    return join_blocks(
        shards.drop("exports"), matches, "shard", emit_spans, schema, candidate_bytes
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    results = []
    for text, raw_spans in zip(to_bytes(texts), found.to_pylist()):
        spans: list[tuple[int, int]] = []
        for start, end in sorted(raw_spans or ()):
            if spans and start <= spans[-1][1]:
                start = spans[-1][0]
                end = max(spans.pop()[1], end)
            spans.append((start, end))
        gaps = pairwise([(0, 0), *spans, (len(text), len(text))])
        results.append(
            (spans, b"".join(text[before[1] : after[0]] for before, after in gaps))
        )
    span_type = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(
        results, pa.struct([("spans", pa.list_(span_type)), ("kept", pa.binary())])
    )


def remove_repeated_substrings(
    docs: DataFrame, window: int = 400, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, removed ``spans`` and remaining bytes (``kept``).

    A byte is removed if it is covered by a ``window``-byte substring that also occurs elsewhere,
    in the same document or another. All occurrences are removed, so a duplicate row loses its text
    if it is long enough. Matches never cross documents. Spans are maximal, end-exclusive ranges of
    UTF-8 bytes. They may split a character, which is why ``kept`` is binary. ``shard_bytes``
    controls the size of the suffix arrays and does not affect the result.
    """
    if window < 2 or 2 * shard_bytes + (_MAX_PIECE_RUNS + 1) * window > MAX_SHARD_BYTES:
        raise ValueError(
            "The window is under 2 bytes, or it or the shards are too large."
        )
    keyed_docs = docs.select(row_key().alias("row"), document_text())
    spans = _find_repeated_spans(keyed_docs, window, shard_bytes)
    spans_by_row = settle(
        spans.groupBy("row").agg(F.collect_set(F.array("start", "end")).alias("found"))
    )
    removal_result = F.arrow_udf(_remove_spans, _REMOVAL_SCHEMA)("text", "found")
    return (
        keyed_docs.join(spans_by_row, "row", "left")
        .withColumns(
            {"n_bytes": F.octet_length("text").cast("long"), "cut": removal_result}
        )
        .select("row.doc_id", "n_bytes", "cut.spans", "cut.kept")
    )


def substring_dedup_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document counts and a SHA-256 of the rest."""
    return remove_repeated_substrings(read_corpus(spark, source_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "CAST(size(spans) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
