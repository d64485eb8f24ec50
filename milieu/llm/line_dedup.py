"""Remove boilerplate lines that appear in many documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The document frequency
of each key's 128-bit hash is stored in a sharded index. Each shard is a minimal perfect hash over
arrays of fingerprints and counts, using about 12.5 bytes per line. Lookups probe those arrays, so
line text is never joined or shuffled. The index is broadcast if its measured size is small enough.
Otherwise it stays partitioned and the line hashes are shuffled to its shards.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.llm.arrays import (
    lengths_to_offsets,
    slices_by_bytes,
    run_offsets,
    split_batches,
    to_bytes,
)
from milieu.llm.corpus import (
    read_corpus,
    row_key,
    texts,
    unique_column_name,
    document_text,
)
from milieu.llm.perfect_hash import CountArrays, CountMap, build_count_arrays
from milieu.llm.stages import (
    BatchIterator,
    join_blocks,
    cache_per_worker,
    settle,
    shuffle_partition_count,
    replicate_for_salts,
    total,
)
from milieu.operators.joins import MAX_BROADCAST_BYTES

_BATCH_BYTES = 2 << 20
_INDEX_ARRAY_FIELDS = CountArrays._fields
_CLEANED_SCHEMA = "text string, n_lines long, n_dropped long"


class LineIndex(NamedTuple):
    """Line frequency index with one row of arrays per shard, sharded by hash modulo ``shard_count``.

    A shard's ``hits`` column is the sum of its counts, which estimates its lookup load.
    """

    shards: DataFrame
    shard_count: int


def _normalize_lines(text: bytes) -> list[bytes]:
    return [line.strip() for line in text.lower().split(b"\n")]


def _hash_lines(keys: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, keys)), np.uint64
    ).reshape(-1, 2)


def _read_hashes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()]).view(
        np.uint64
    )


def _distinct_line_hashes(docs: DataFrame) -> DataFrame:
    """Return the ``row`` key and both hash halves for each document's distinct non-empty line keys."""

    def explode_line_hashes(batches: BatchIterator) -> BatchIterator:
        for batch in split_batches(batches, _BATCH_BYTES):
            keys = [
                set(_normalize_lines(text)) - {b""} for text in to_bytes(batch["text"])
            ]
            high, low = (
                _hash_lines(key for doc_keys in keys for key in doc_keys)
                .view(np.int64)
                .T
            )
            doc_indices = np.repeat(
                np.arange(len(keys)), [len(doc_keys) for doc_keys in keys]
            )
            yield pa.record_batch(
                {"row": batch["row"].take(doc_indices), "high": high, "low": low}
            )

    keyed_docs = docs.select(row_key().alias("row"), document_text())
    return keyed_docs.mapInArrow(
        explode_line_hashes,
        f"row {dict(keyed_docs.dtypes)['row']}, high long, low long",
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    counts = lines["count"].to_numpy()
    arrays = build_count_arrays(_read_hashes(lines), counts)
    shard = {
        "shard": lines["shard"][0].as_py(),
        "hits": int(counts.sum()),
        **arrays._asdict(),
    }
    return pa.Table.from_pylist([shard])


def build_line_index(
    docs: DataFrame, min_documents: int = 1, lines_per_shard: int = 250_000
) -> LineIndex:
    """Index the document frequency of lines that appear in at least ``min_documents`` documents."""
    line_counts = _distinct_line_hashes(docs).groupBy("high", "low").count()
    lines = settle(line_counts.filter(F.col("count") >= min_documents))
    shard_count = lines.count() // lines_per_shard + 1
    schema = "shard long, hits long, " + ", ".join(
        f"{name} binary" for name in _INDEX_ARRAY_FIELDS
    )
    non_empty_shards = (
        lines.withColumn("shard", F.pmod("high", F.lit(shard_count)))
        .groupBy("shard")
        .applyInArrow(_build_shard, schema)
    )
    all_shards = (
        docs.sparkSession.range(shard_count)
        .toDF("shard")
        .join(non_empty_shards, "shard", "left")
    )
    array_defaults = {
        name: F.coalesce(name, F.lit(b"")) for name in _INDEX_ARRAY_FIELDS
    }
    return LineIndex(
        settle(all_shards.withColumns(array_defaults).fillna({"hits": 0})), shard_count
    )


def _remove_lines(contents: list[bytes], drop_masks: Iterable[np.ndarray]) -> pa.Array:
    rows = [
        (b"\n".join(compress(text.split(b"\n"), ~mask)), len(mask), int(mask.sum()))
        for text, mask in zip(contents, drop_masks)
    ]
    fields = [("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())]
    return pa.array(rows, pa.struct(fields))


def _load_shards(stored: list[tuple[bytes, ...]]) -> list[CountMap]:
    return [CountMap(CountArrays(*arrays)) for arrays in stored]


def _probe_broadcast_index(index: LineIndex, min_documents: int) -> Column:
    """Remove frequent lines from ``text`` using a broadcast copy of the index."""
    shard_rows = sorted(index.shards.select("shard", *_INDEX_ARRAY_FIELDS).collect())
    get_shards = cache_per_worker(
        index.shards.sparkSession, _load_shards, [row[1:] for row in shard_rows]
    )

    def clean_batch(contents: list[bytes]) -> pa.Array:
        keys = [_normalize_lines(text) for text in contents]
        hashes = _hash_lines(key for doc_keys in keys for key in doc_keys)
        shard_ids = hashes[:, 0].view(np.int64) % len(get_shards())
        shard_order = np.argsort(shard_ids)
        is_frequent = np.zeros(len(hashes), bool)
        for start, end in pairwise(run_offsets(shard_ids[shard_order])):
            indices = shard_order[start:end]
            is_frequent[indices] = (
                get_shards()[shard_ids[indices[0]]].counts(hashes[indices])
                >= min_documents
            )
        offsets = lengths_to_offsets([len(doc_keys) for doc_keys in keys])
        return _remove_lines(contents, np.split(is_frequent, offsets[1:-1]))

    def clean_texts(column: pa.Array) -> pa.Array:
        slices = slices_by_bytes(column, _BATCH_BYTES)
        return pa.concat_arrays(
            [clean_batch(to_bytes(column[batch_slice])) for batch_slice in slices]
        )

    return F.arrow_udf(clean_texts, _CLEANED_SCHEMA)(document_text())


def _probe_sharded_index(
    docs: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the ``fingerprints`` of the frequent lines for each ``row`` key.

    The join is salted to avoid skew. Each shard is replicated in proportion to its share of the
    hits and documents are hashed across the replicas, so even a line that appears in every
    document is spread over all tasks.
    """

    def probe_shard(shard: pa.RecordBatch, lines: BatchIterator) -> BatchIterator:
        lookup_counts = CountMap(
            CountArrays(*(shard[name][0].as_py() for name in _INDEX_ARRAY_FIELDS))
        ).counts
        for batch in lines:
            is_frequent = lookup_counts(_read_hashes(batch)) >= min_documents
            yield batch.select(["row", "low"]).filter(is_frequent)

    hits_per_salt = (
        total(index.shards, "hits") // shuffle_partition_count(docs.sparkSession) + 1
    )
    shards = index.shards.withColumn("lanes", F.expr(f"hits div {hits_per_salt} + 1"))
    lines = (
        _distinct_line_hashes(docs)
        .withColumn("shard", F.pmod("high", F.lit(index.shard_count)))
        # Safe to broadcast: total hits < hits_per_salt * tasks, so there are fewer hot shards than tasks.
        .join(
            F.broadcast(shards.filter("lanes > 1").select("shard", "lanes")),
            "shard",
            "left",
        )
        .withColumn("lane", F.expr("pmod(xxhash64(row), coalesce(lanes, 1))"))
    )
    salted_key = F.xxhash64("shard", "lane").alias("place")
    frequent_lines = join_blocks(
        replicate_for_salts(shards, "lanes").select(salted_key, *_INDEX_ARRAY_FIELDS),
        lines.select(salted_key, "row", "high", "low"),
        "place",
        probe_shard,
        lines.select("row", "low").schema,
    )
    return frequent_lines.groupBy("row").agg(F.collect_set("low").alias("fingerprints"))


def _drop_lines_by_fingerprint(column: pa.Array, fingerprints: pa.Array) -> pa.Array:
    contents = to_bytes(column)
    drop_masks = (
        np.isin(
            _hash_lines(_normalize_lines(text))[:, 1].view(np.int64),
            np.array(doc_fingerprints or [], np.int64),
        )
        for text, doc_fingerprints in zip(contents, fingerprints.to_pylist())
    )
    return _remove_lines(contents, drop_masks)


def drop_frequent_lines(
    docs: DataFrame,
    min_documents: int = 10,
    *,
    with_counts: bool = False,
    index: LineIndex | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove from ``text`` every line whose key appears in at least ``min_documents`` documents.

    Lines are split on ``\\n``. Blank lines are always kept, and a null text becomes an empty string.
    Every row counts as a document, including duplicates. Other columns pass through unchanged.
    ``with_counts`` adds or replaces ``n_lines`` and ``n_dropped``. If no ``index`` is given, one is
    built from ``docs``.
    """
    index = index or build_line_index(docs, min_documents)
    result_col, key_col, fingerprints_col = (
        unique_column_name(docs, name) for name in ("cleaned", "row", "fingerprints")
    )
    if (
        total(index.shards, sum(map(F.octet_length, _INDEX_ARRAY_FIELDS)))
        <= max_broadcast_bytes
    ):
        cleaned = docs.withColumn(
            result_col, _probe_broadcast_index(index, min_documents)
        )
    else:
        frequent_lines = _probe_sharded_index(docs, index, min_documents).toDF(
            key_col, fingerprints_col
        )
        cleaned = (
            docs.withColumn(key_col, row_key())
            .join(frequent_lines, key_col, "left")
            .withColumn(
                result_col,
                F.arrow_udf(_drop_lines_by_fingerprint, _CLEANED_SCHEMA)(
                    document_text(), fingerprints_col
                ),
            )
        )
    output_cols = ("text", "n_lines", "n_dropped") if with_counts else ("text",)
    cleaned = cleaned.withColumns(
        {name: F.col(result_col)[name] for name in output_cols}
    )
    return cleaned.drop(result_col, key_col, fingerprints_col)


def line_dedup_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and SHA-256."""
    cleaned = drop_frequent_lines(
        texts(read_corpus(spark, source_dir)), with_counts=True
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )
