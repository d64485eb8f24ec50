"""Store a tokenized corpus as Parquet, laid out for selective reads.

``<path>/tokens`` has one row per document and one file per *shard*, a range of ``doc_id``. Token
ids are a dictionary-encoded list column; the other columns mostly increase and are delta-encoded.
Row groups and pages are small and indexed, so a range scan reads only a few pages, and a metadata
query reads no token data. ``<path>/shards`` stores each shard's start offset in the corpus's token
stream. It is written last, so it also serves as a completion marker.
"""

from __future__ import annotations

import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milieu.llm.arrays import from_list_array, split_batches, to_list_array
from milieu.llm.corpus import read_table, texts
from milieu.llm.stages import BatchIterator, new_scratch_path, shuffle_partition_count
from milieu.llm.tokenizing import (
    ENCODING_BATCH_BYTES,
    Vocabulary,
    broadcast_encoder,
    resolve_tokenizer_path,
)
from milieu.operators.joins import join_lookup

_SCHEMA = "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"


class ParquetLayout(NamedTuple):
    """Size limits for row groups and pages. A page is the smallest unit a reader decodes."""

    row_group_bytes: int = 16 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 1000

    def writer_options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    shards: int | None = None,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize every document and write the ids to a new directory ``path``, sorted by ``doc_id``.

    Null ``doc_id`` values sort first, and ties are broken by text hash. A null or empty text yields
    only the end-of-document id. ``shards`` defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, vocabulary)

    def encode_shard(batches: BatchIterator) -> BatchIterator:
        tokens_written = 0
        for batch in split_batches(batches, ENCODING_BATCH_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        texts(docs)
        .repartitionByRange(shards or shuffle_partition_count(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(encode_shard, _SCHEMA)
        .write.options(**layout.writer_options())
        .parquet(f"{path}/tokens")
    )
    _summarize_shards(_read_token_rows(spark, path)).write.parquet(f"{path}/shards")


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{path}/tokens")


def _summarize_shards(token_rows: DataFrame) -> DataFrame:
    shard_stats = token_rows.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    running_total = F.sum("tokens").over(Window.orderBy("shard"))
    return shard_stats.withColumn("shard_start", running_total - F.col("tokens"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids``.

    Supports predicate pushdown on ``doc_id`` and column pruning.
    """
    shard_starts = spark.read.parquet(f"{path}/shards").select("shard", "shard_start")
    return join_lookup(
        _read_token_rows(spark, path), shard_starts, ["shard"]
    ).selectExpr("doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids")


def _compute_checksums(lists: pa.Array) -> pa.Array:
    ids, offsets = from_list_array(lists)
    checksums = [
        zlib.crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)
    ]
    return pa.array(checksums, pa.int64())


def token_file_digests(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and CRC-32."""
    path = target_dir or new_scratch_path(spark, "tokens")
    vocabulary = Vocabulary(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    write_token_files(read_table(spark, source_dir, "documents"), path, vocabulary)
    checksum = F.arrow_udf(_compute_checksums, "long")("ids")
    return read_token_files(spark, path).withColumn("ids_crc32", checksum).drop("ids")
