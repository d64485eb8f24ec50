"""Build hash-partitioned, corpus-wide n-gram count tables and join them back to the documents.

A corpus has about as many n-grams as words. One Spark row per n-gram would take several times the
size of the text, so both sides of the join are stored as columnar blocks: each row holds the sorted
n-grams of one hash partition, for either a *chunk* of documents or a whole table. Chunks are
pre-aggregated map-side, so even the most frequent n-gram is shuffled only once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.llm.arrays import (
    RaggedArray,
    find_sorted,
    from_binary_array,
    run_offsets,
    split_batches,
    to_binary_array,
    to_bytes,
    to_list_array,
)
from milieu.llm.stages import BatchIterator, join_blocks, map_groups, settle, total

# Maps a list of texts to the n-gram hashes of each text.
NgramExtractor = Callable[[list[bytes]], RaggedArray]

_CHUNK_BYTES = 4_500_000
_TEXT_BYTES_PER_PARTITION = 4 << 20
# A six-byte word produces a twelve-byte entry: the n-gram hash plus its count.
_GRAM_BYTES_PER_TEXT_BYTE = 2
_MERGE_FROM = 1 << 21


class CountTable(NamedTuple):
    """One block per ``partition``: sorted ``grams``, their ``counts`` and the ``total`` before pruning."""

    blocks: DataFrame
    partitions: int
    explode: NgramExtractor


class NgramCounts(NamedTuple):
    """The n-grams of a chunk's documents as a ragged array, with their counts from a count table."""

    grams: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray


def chunk_documents(docs: DataFrame) -> DataFrame:
    """Pack rows into numbered chunks of a few megabytes and materialise them; ``text`` must be non-null."""

    def build_chunks(batches: BatchIterator) -> BatchIterator:
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, batch in enumerate(
            split_batches(batches, _CHUNK_BYTES), first_chunk_id
        ):
            chunk_docs = to_list_array(
                batch.to_struct_array(), np.array([0, len(batch)])
            )
            yield pa.record_batch(
                {"chunk": [chunk_id], "bytes": [batch.nbytes], "docs": chunk_docs}
            )

    schema = f"chunk long, bytes long, docs array<{docs.schema.simpleString()}>"
    return settle(docs.mapInArrow(build_chunks, schema))


def _count_chunk_ngrams(
    chunks_df: DataFrame, extractor: NgramExtractor, num_partitions: int
) -> DataFrame:
    """Return the distinct ``grams`` and their ``counts`` for each ``chunk`` and ``partition``."""

    def build_blocks(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for chunk_id, texts in zip(batch["chunk"], batch["text"]):
                ngrams = np.sort(extractor(to_bytes(texts.values))[0])
                ngram_offsets = run_offsets(ngrams)
                ngrams = ngrams[ngram_offsets[:-1]]
                partition_ids = (ngrams >> np.uint64(32)) * np.uint64(
                    num_partitions
                ) >> np.uint64(32)
                partition_offsets = run_offsets(partition_ids)
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(chunk_id, len(partition_offsets) - 1),
                        "partition": partition_ids[partition_offsets[:-1]].view(
                            np.int64
                        ),
                        "grams": to_binary_array(ngrams, partition_offsets),
                        "counts": to_binary_array(
                            np.diff(ngram_offsets).astype(np.int32), partition_offsets
                        ),
                    }
                )

    schema = "chunk long, partition long, grams binary, counts binary"
    return chunks_df.select("chunk", "docs.text").mapInArrow(build_blocks, schema)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    sort_indices = np.argsort(ngrams)
    ngrams = ngrams[sort_indices]
    run_starts = run_offsets(ngrams)[:-1]
    return ngrams[run_starts], np.add.reduceat(
        counts[sort_indices], run_starts, dtype=np.int64
    )


def count_ngrams(
    chunks_df: DataFrame, extractor: NgramExtractor, min_count: int = 1
) -> CountTable:
    """Count n-grams across all chunks, keeping those that occur at least ``min_count`` times."""

    def count_partition(batches: BatchIterator) -> BatchIterator:
        partial_counts, num_unmerged = [], 0
        for batch in batches:
            ngrams, _ = from_binary_array(batch["grams"], np.uint64)
            partial_counts.append(
                (ngrams, from_binary_array(batch["counts"], np.int32)[0])
            )
            num_unmerged += len(ngrams)
            if num_unmerged > _MERGE_FROM:
                partial_counts = [_merge_counts(partial_counts)]
                num_unmerged = 0
        ngrams, counts = _merge_counts(partial_counts)
        is_frequent = counts >= min_count
        yield pa.record_batch(
            {
                "partition": batch["partition"][:1],
                "total": [counts.sum()],
                "grams": to_binary_array(ngrams[is_frequent]),
                "counts": to_binary_array(counts[is_frequent]),
            }
        )

    text_bytes = total(chunks_df, "bytes")
    num_partitions = text_bytes // _TEXT_BYTES_PER_PARTITION + 1
    blocks_df = map_groups(
        _count_chunk_ngrams(chunks_df, extractor, num_partitions).drop("chunk"),
        "partition",
        count_partition,
        "partition long, total long, grams binary, counts binary",
        size=text_bytes * _GRAM_BYTES_PER_TEXT_BYTE,
    )
    return CountTable(settle(blocks_df), num_partitions, extractor)


def _lookup_partition_counts(
    block: pa.RecordBatch, batches: BatchIterator
) -> BatchIterator:
    table_ngrams, _ = from_binary_array(block["grams"], np.uint64)
    table_counts, _ = from_binary_array(block["counts"], np.int64)
    for batch in batches:
        lookup_keys, offsets = from_binary_array(batch["wanted"], np.uint64)
        matched, positions = find_sorted(table_ngrams, lookup_keys)
        counts = np.zeros(len(lookup_keys), np.float32)
        counts[matched] = table_counts[positions]
        yield batch.select(["chunk", "partition"]).append_column(
            "found", to_binary_array(counts, offsets)
        )


def _left_join_counts(
    chunks_df: DataFrame, table: CountTable, text_bytes: int
) -> DataFrame:
    """Look up each chunk's n-gram counts as ``found``, preserving order so the keys can be omitted."""
    chunk_ngrams_df = _count_chunk_ngrams(chunks_df, table.explode, table.partitions)
    return join_blocks(
        table.blocks.drop("total"),
        chunk_ngrams_df.select("chunk", "partition", F.col("grams").alias("wanted")),
        "partition",
        _lookup_partition_counts,
        "chunk long, partition long, found binary",
        size=text_bytes * _GRAM_BYTES_PER_TEXT_BYTE,
    )


def join_counts(
    chunks_df: DataFrame,
    tables: Sequence[CountTable],
    func: Callable[[pa.RecordBatch, list[NgramCounts]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk's documents and their n-gram counts from every table.

    N-grams missing from a table get a count of 0. Counts are shuffled as float32, which is exact
    up to 16 million and accurate to seven significant digits above that.
    """

    def process_chunk(chunk: pa.RecordBatch, batches: BatchIterator) -> BatchIterator:
        docs = pa.RecordBatch.from_struct_array(chunk["docs"].flatten())
        texts = to_bytes(docs["text"])
        lookups = pa.concat_batches([chunk[:0], *batches])
        sorted_lookups = lookups.sort_by(
            [("table", "ascending"), ("partition", "ascending")]
        )
        counts, _ = from_binary_array(sorted_lookups["found"], np.float32)
        counts_by_table = []
        for extractor in extractors:
            ngrams, offsets = extractor(texts)
            distinct_ngrams, inverse_indices = np.unique(ngrams, return_inverse=True)
            counts_by_table.append(
                NgramCounts(ngrams, offsets, counts[inverse_indices])
            )
            counts = counts[len(distinct_ngrams) :]
        yield func(docs, counts_by_table)

    extractors = [table.explode for table in tables]
    text_bytes = total(chunks_df, "bytes")
    lookup_dfs = [
        settle(_left_join_counts(chunks_df, table, text_bytes)).withColumn(
            "table", F.lit(table_index)
        )
        for table_index, table in enumerate(tables)
    ]
    shuffle_bytes = text_bytes * (1 + len(tables))
    return join_blocks(
        chunks_df,
        reduce(DataFrame.unionByName, lookup_dfs),
        "chunk",
        process_chunk,
        schema,
        shuffle_bytes,
    )
