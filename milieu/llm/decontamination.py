"""Detect documents that are contaminated by items from an evaluation benchmark.

Each document is scanned with sliding windows of roughly an item's length. A window is a candidate
if its SimHash is within a Hamming radius of an item's window. A candidate is a match if the
surrounding passage contains enough of that item's shingles, weighted by inverse document frequency
so that the benchmark's boilerplate contributes little. Verbatim copies are always detected, and
every reported match passes this exact check. Case, punctuation and whitespace are ignored.
Documents are only shuffled if the benchmark is too large for a single broadcast.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.llm.arrays import (
    RaggedArray,
    find_sorted,
    splitmix64,
    slices_by_bytes,
    concat_ranges,
    offsets_to_row_indices,
    to_binary_array,
    to_python_values,
)
from milieu.llm.corpus import (
    read_corpus,
    read_table,
    row_key,
    texts,
    unique_column_name,
    document_text,
)
from milieu.llm.count_tables import (
    NgramCounts,
    count_ngrams,
    chunk_documents,
    join_counts,
)
from milieu.llm.simhash import (
    MAX_WINDOW_WORDS,
    HammingIndex,
    BitCounters,
    block_error_masks,
)
from milieu.llm.stages import cache_per_worker, settle, total
from milieu.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    shingle_sets,
    sliding_hashes,
    word_hashes,
)

_BATCH_BYTES = 1 << 20
_SEGMENT_WORDS = 1 << 14
_MAX_STRIDE = 16
_INDEX_BYTES_PER_TEXT_BYTE = 16
_MATCH_FIELDS = [
    ("n_items", pa.int64()),
    ("similarity", pa.float64()),
    ("item_id", pa.int64()),
]

# Punctuation and whitespace in the Latin-1, General Punctuation and CJK Unicode blocks.
_PUNCTUATION = re.compile("[\u0080-¿ -⁯　-〿]")


class MatchCriteria(NamedTuple):
    """Thresholds for matching a passage to an item, and the memory limit for each item index.

    A smaller ``radius`` makes the index much smaller and faster, but lowers recall on edited copies.
    """

    shingle_words: int = 5
    min_similarity: float = 0.75
    radius: int = 11
    max_index_bytes: int = 128 << 20


def _words(contents: Sequence[str]) -> RaggedArray:
    def normalize(text: str) -> str:
        return _PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text).casefold())

    encoded = [
        (text if text.isascii() else normalize(text)).encode() for text in contents
    ]
    return word_hashes(encoded, ALPHANUMERIC_TRANSLATION)


def _hash_shingles(contents: list[bytes], size: int) -> RaggedArray:
    return shingle_sets(*_words([content.decode() for content in contents]), size)


def _add_shingle_weights(
    items: pa.RecordBatch, joined: list[NgramCounts], item_count: int
) -> pa.RecordBatch:
    ((_, offsets, doc_freqs),) = joined
    item_indices = offsets_to_row_indices(offsets)
    weights = np.log1p(item_count / doc_freqs.astype(np.float64))
    normalized_weights = weights / np.bincount(item_indices, weights)[item_indices]
    return items.append_column("shares", to_binary_array(normalized_weights, offsets))


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Deduplicate items by ``text``, keeping the smallest ``item_id``, and weight their shingles.

    ``shares`` holds the normalized IDF weights of an item's sorted shingles. Shingles are counted
    over the whole benchmark, so the weights do not depend on how it is partitioned.
    """
    chunks = chunk_documents(
        benchmark.select(F.col("item_id").cast("long"), document_text())
        .groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "text")
    )
    doc_freqs = count_ngrams(chunks, partial(_hash_shingles, size=shingle_words))
    add_weights = partial(
        _add_shingle_weights, item_count=total(chunks, F.size("docs"))
    )
    return settle(
        join_counts(
            chunks, [doc_freqs], add_weights, "item_id long, text string, shares binary"
        )
    )


def window_shape(item_words: int) -> tuple[int, int]:
    """Return the window width (always odd) and stride used to search for an item.

    Item lengths are bucketed by factors of 1.5, with one shape per bucket. ``stride`` consecutive
    windows fit inside the item, so one of a document's windows always aligns with one of them.
    """
    min_words = 1
    while (next_min_words := (3 * min_words + 1) // 2) <= item_words:
        min_words = next_min_words
    stride = min(max(min_words // 4, 1), _MAX_STRIDE)
    width = min(min_words - stride + 1, MAX_WINDOW_WORDS)
    return width - 1 | 1, stride


class _WindowIndex(NamedTuple):
    """Hamming index over the windows of one shape, with each window's item and start position."""

    width: int
    stride: int
    index: HammingIndex
    items: np.ndarray
    starts: np.ndarray


def _build_window_indexes(
    words: np.ndarray, offsets: np.ndarray, criteria: MatchCriteria
) -> list[_WindowIndex]:
    """Index ``stride`` consecutive windows at the start, middle and end of every item."""
    windows_by_shape = defaultdict(list)
    for item in np.flatnonzero(np.diff(offsets) >= criteria.shingle_words):
        item_hashes = words[offsets[item] : offsets[item + 1]]
        width, stride = window_shape(len(item_hashes))
        last_start = len(item_hashes) - width - stride + 1
        starts = np.unique(
            np.add.outer([0, last_start // 2, last_start], np.arange(stride))
        )
        fingerprints = BitCounters(item_hashes).fingerprints(starts, width)
        windows_by_shape[width, stride].append(
            (fingerprints, np.full(len(starts), item), starts)
        )
    indexes = []
    for shape, windows in windows_by_shape.items():
        fingerprints, items, starts = map(np.concatenate, zip(*windows))
        indexes.append(
            _WindowIndex(
                *shape, HammingIndex(fingerprints, criteria.radius), items, starts
            )
        )
    return indexes


def _window_starts(offsets: np.ndarray, window_index: _WindowIndex) -> np.ndarray:
    """Return window positions, aligned to each text's start so results do not depend on batching."""
    counts = np.maximum(
        (np.diff(offsets) - window_index.width) // window_index.stride + 1, 0
    )
    return np.repeat(offsets[:-1], counts) + window_index.stride * concat_ranges(
        np.zeros_like(counts), counts
    )


class ContaminationDetector:
    """Searches text columns for benchmark items, given as (id, text, packed weights) tuples."""

    def __init__(
        self, items: Sequence[tuple[int | None, str, bytes]], criteria: Sequence
    ) -> None:
        self._criteria = MatchCriteria(*criteria)
        self._ids = [item_id for item_id, _, _ in items]
        words, offsets = _words([text for _, text, _ in items])
        self._lengths = np.diff(offsets)
        self._shapes = _build_window_indexes(words, offsets, self._criteria)

        shingles, offsets = shingle_sets(words, offsets, self._criteria.shingle_words)
        keys = self._keyed(shingles, offsets_to_row_indices(offsets))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._shares = np.frombuffer(
            b"".join(weights for _, _, weights in items), np.float64
        )[order]

    @staticmethod
    def _keyed(shingles: np.ndarray, items: np.ndarray) -> np.ndarray:
        return shingles ^ splitmix64(items.astype(np.uint64))

    def _near_windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each segment's candidates: text indices, item indices and implied start positions."""
        all_starts = [
            _window_starts(offsets, window_index) for window_index in self._shapes
        ]
        for segment_start in range(
            0, len(words) if self._shapes else 0, _SEGMENT_WORDS
        ):
            counters = BitCounters(
                words[segment_start : segment_start + _SEGMENT_WORDS + MAX_WINDOW_WORDS]
            )
            candidates = []
            for window_index, starts in zip(self._shapes, all_starts):
                starts = starts[
                    slice(
                        *np.searchsorted(
                            starts, [segment_start, segment_start + _SEGMENT_WORDS]
                        )
                    )
                ]
                windows, hits = window_index.index.search(
                    counters.fingerprints(starts - segment_start, window_index.width)
                )
                doc_indices = np.searchsorted(offsets, starts[windows], "right") - 1
                candidates.append(
                    [
                        doc_indices,
                        window_index.items[hits],
                        starts[windows] - window_index.starts[hits],
                    ]
                )
            yield np.unique(np.concatenate(candidates, axis=1), axis=1)

    def _similarities(
        self, shingles: np.ndarray, offsets: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the weighted fraction of the item's shingles found in each candidate passage."""
        doc_indices, items, starts = candidates
        margin = self._lengths[items] // 4
        passage_starts = np.maximum(starts - margin, offsets[doc_indices])
        passage_ends = np.minimum(
            starts + self._lengths[items] + margin, offsets[doc_indices + 1]
        )
        counts = np.maximum(
            passage_ends - passage_starts - self._criteria.shingle_words + 1, 0
        )
        candidate_indices = np.repeat(np.arange(len(items)), counts)
        passage_keys = self._keyed(
            shingles[concat_ranges(passage_starts, counts)], items[candidate_indices]
        )
        found, key_indices = find_sorted(self._keys, passage_keys)
        distinct_pairs = np.unique(
            candidate_indices[found] * len(self._keys) + key_indices
        )
        candidate_indices, key_indices = np.divmod(distinct_pairs, len(self._keys))
        return np.bincount(candidate_indices, self._shares[key_indices], len(items))

    def find(self, column: pa.Array) -> pa.Array:
        """Return each text's number of matched items, and the best match's similarity and id."""
        words, offsets = _words(to_python_values(column))
        shingles = sliding_hashes(words, self._criteria.shingle_words)
        matches: dict[int, dict[int, float]] = defaultdict(dict)
        for candidates in self._near_windows(words, offsets):
            similarities = self._similarities(shingles, offsets, candidates).round(9)
            verified = np.flatnonzero(similarities >= self._criteria.min_similarity)
            for candidate_index in verified[np.argsort(similarities[verified])]:
                doc_index, item, _ = candidates[:, candidate_index]
                matches[doc_index][item] = float(similarities[candidate_index])
        results = [(0, 0.0, None)] * len(column)
        for doc_index, item_scores in matches.items():
            best_item = max(sorted(item_scores), key=item_scores.get)
            results[doc_index] = (
                len(item_scores),
                item_scores[best_item],
                self._ids[best_item],
            )
        return pa.array(results, pa.struct(_MATCH_FIELDS))


def _contamination_column(items: DataFrame, criteria: MatchCriteria) -> Column:
    item_rows = [tuple(row) for row in items.orderBy("item_id", "text").collect()]
    get_detector = cache_per_worker(
        items.sparkSession, ContaminationDetector, item_rows, tuple(criteria)
    )

    def find_matches(column: pa.Array) -> pa.Array:
        slices = slices_by_bytes(column, _BATCH_BYTES)
        return pa.concat_arrays(
            [get_detector().find(column[batch_slice]) for batch_slice in slices]
        )

    return F.arrow_udf(find_matches, "n_items long, similarity double, item_id long")(
        document_text()
    )


def _with_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria, output_col: str
) -> DataFrame:
    """Add the match struct as ``output_col``, with one pass per shard if the benchmark needs several."""
    items = _build_weighted_items(benchmark, criteria.shingle_words)
    posting_bytes = (
        3 * _MAX_STRIDE * 4 * sum(map(len, block_error_masks(criteria.radius)))
    )
    text_bytes = F.octet_length("text").cast("long") * _INDEX_BYTES_PER_TEXT_BYTE
    shard_count = (
        total(items, text_bytes + posting_bytes) // criteria.max_index_bytes + 1
    )
    if shard_count == 1:
        return docs.withColumn(output_col, _contamination_column(items, criteria))

    key_col = unique_column_name(docs, "row")
    shard_matches = []
    for shard in range(shard_count):
        match = _contamination_column(
            items.filter(F.pmod(F.xxhash64("text"), F.lit(shard_count)) == shard),
            criteria,
        )
        scored = docs.select(row_key().alias("row"), match.alias("finding"))
        shard_matches.append(
            settle(scored.select("row", "finding.*").filter("n_items > 0").distinct())
        )
    merged_match = F.struct(
        F.sum("n_items").alias("n_items"),
        F.max("similarity").alias("similarity"),
        F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias("item_id"),
    )
    matches = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("row")
        .agg(merged_match)
        .toDF(key_col, output_col)
    )
    return (
        docs.withColumn(key_col, row_key()).join(matches, key_col, "left").drop(key_col)
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Flag whether each row is ``contaminated`` by the benchmark items (``item_id``, ``text``).

    ``n_items`` is the number of distinct item texts matched. ``similarity`` and ``item_id`` describe
    the best match, with ties broken by smallest id, and are 0 and null for a clean document.
    Items that are null or shorter than one shingle are ignored, as they would match by chance.
    """
    return _with_contamination(texts(docs), benchmark, criteria, "finding").selectExpr(
        "doc_id",
        "coalesce(finding.n_items, 0) > 0 AS contaminated",
        "coalesce(finding.n_items, 0) AS n_items",
        "coalesce(finding.similarity, 0) AS similarity",
        "finding.item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` flags and return the rest unchanged."""
    match_col = unique_column_name(docs, "finding")
    is_clean = F.coalesce(F.col(match_col)["n_items"], F.lit(0)) == 0
    return (
        _with_contamination(docs, benchmark, criteria, match_col)
        .filter(is_clean)
        .drop(match_col)
    )


def benchmark_quotes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every document in the corpus for contamination by any benchmark item."""
    return detect_contamination(
        read_corpus(spark, source_dir), read_table(spark, source_dir, "benchmark")
    )
