"""Approximate maximum inner product search using a permutation index.

Based on Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted Files"
(2008): vectors with similar directions rank a set of pivots in a similar order. Each vector is
added to the posting lists of its nearest pivots, along with each pivot's rank. A query scans the
posting lists of its own nearest pivots to compute its Spearman footrule distance to every vector,
and the top candidates are reranked exactly. The index is hash-partitioned into blocks by id, so
vector clusters and popular pivots cannot cause task skew.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milieu.llm.arrays import (
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
)
from milieu.llm.corpus import read_table
from milieu.llm.stages import (
    BatchIterator,
    join_blocks,
    map_groups,
    settle,
    shuffle_partition_count,
    replicate_for_salts,
)

# Arrays stored in each index block: the vectors and their posting lists, ordered by pivot.
_BLOCK_ARRAYS = {
    "ids": np.int64,
    "vectors": np.float64,
    "file_offsets": np.int64,
    "posted_rows": np.int32,
    "posted_positions": np.int16,
}
_CALIBRATION_ROWS = 256
_QUERIES_PER_COPY = 256


class Pivots(NamedTuple):
    """Unit pivot directions relative to ``centre``, and the permutation prefix length."""

    centre: np.ndarray
    directions: np.ndarray
    prefix: int

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of each vector's nearest pivots, nearest first."""
        similarities = (
            (_l2_normalize(vectors) - self.centre) @ self.directions.T
        ).astype(np.float32)
        return np.argsort(-similarities, axis=1)[:, : self.prefix].copy()


class PermutationIndex(NamedTuple):
    """Materialised index ``blocks`` (numbered from 0), their pivots and estimated size in bytes."""

    blocks: DataFrame
    block_count: int
    pivots: Pivots
    size: int


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _to_vector_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return from_list_array(batch["vector"])[0].reshape(len(batch), -1)


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one ``vector`` of doubles per non-null ``vec_id``, keeping the minimum of duplicates.

    Embeddings that are null, empty or all zero, or contain null or non-finite values, are dropped.
    """
    return (
        embeddings.select(
            F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
        )
        .toDF("vec_id", "vector")
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _choose_pivots(vectors: DataFrame, pivot_count: int, prefix_length: int) -> Pivots:
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return Pivots(np.empty(0), np.empty((0, 0)), 0)
    distinct_df = (
        vectors.select("vector")
        .filter(F.size("vector") == most_common["length"])
        .distinct()
    )
    sample = _l2_normalize(
        np.array(
            [
                row[0]
                for row in distinct_df.orderBy(F.xxhash64("vector")).take(pivot_count)
            ]
        )
    )
    centre = sample.mean(axis=0)
    return Pivots(
        centre, _l2_normalize(sample - centre), min(prefix_length, len(sample))
    )


def _build_block(batches: BatchIterator, pivots: Pivots) -> BatchIterator:
    batch = pa.concat_batches(list(batches))
    vectors = _to_vector_matrix(batch)
    nearest_pivots = pivots.nearest(vectors).ravel()
    postings = np.divmod(np.argsort(nearest_pivots, kind="stable"), pivots.prefix)
    posting_offsets = lengths_to_offsets(
        np.bincount(nearest_pivots, minlength=len(pivots.directions))
    )
    arrays = (batch["vec_id"].to_numpy(), vectors.ravel(), posting_offsets, *postings)
    serialized = {
        name: to_binary_array(array.astype(dtype))
        for (name, dtype), array in zip(_BLOCK_ARRAYS.items(), arrays)
    }
    yield pa.record_batch({"block": batch["block"][:1], **serialized})


def build_index(
    embeddings: DataFrame,
    pivot_count: int = 512,
    prefix_length: int = 64,
    block_rows: int = 8192,
) -> PermutationIndex:
    """Index the valid vectors of the most common dimension by their nearest pivots.

    The pivots are a hash-based sample of ``pivot_count`` distinct vectors. Each vector returned by
    ``get_valid_vectors`` with that dimension is indexed under ``prefix_length`` of them.
    """
    vectors = settle(get_valid_vectors(embeddings))
    pivots = _choose_pivots(vectors, pivot_count, prefix_length)
    row_count = vectors.count()
    block_count = row_count // block_rows + 1
    size_bytes = row_count * pivots.centre.nbytes
    bucketed_df = vectors.filter(F.size("vector") == len(pivots.centre)).withColumns(
        {
            "block": F.pmod(F.xxhash64("vec_id"), F.lit(block_count)),
            "shuffled": F.hash("vec_id"),
        }
    )
    schema = "block long, " + ", ".join(f"{name} binary" for name in _BLOCK_ARRAYS)
    build_block = partial(_build_block, pivots=pivots)
    blocks = map_groups(
        bucketed_df, "block", build_block, schema, ["shuffled"], size_bytes
    )
    return PermutationIndex(settle(blocks), block_count, pivots, size_bytes)


class _IndexBlock:
    def __init__(self, stored: pa.RecordBatch) -> None:
        self.ids, vectors, offsets, rows, positions = (
            from_binary_array(stored[name], dtype)[0]
            for name, dtype in _BLOCK_ARRAYS.items()
        )
        self._vectors = vectors.reshape(len(self.ids), -1)
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._calibration = _l2_normalize(self._vectors[:_CALIBRATION_ROWS])
        self._rows = np.split(rows.astype(np.intp), offsets[1:-1])
        self._positions = np.split(positions, offsets[1:-1])

    def footrule(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance, ranking missing pivots just past the prefix."""
        prefix_length = len(query_pivots)
        posting_lists = [self._rows[pivot] for pivot in query_pivots]
        indexed_ranks = np.concatenate(
            [self._positions[pivot] for pivot in query_pivots]
        )
        query_ranks = np.repeat(
            np.arange(prefix_length, dtype=np.int16),
            [len(rows) for rows in posting_lists],
        )
        overlap = np.bincount(
            np.concatenate(posting_lists),
            prefix_length - np.maximum(query_ranks, indexed_ranks),
            len(self.ids),
        )
        return prefix_length * (prefix_length + 1) - 2 * overlap

    def candidates(
        self, query: np.ndarray, query_pivots: np.ndarray, count: int
    ) -> np.ndarray:
        """Return the top ``count`` rows by estimated score, including ties at the cutoff.

        Permutations capture only direction. A linear fit on a few calibration rows converts the
        footrule distance to an estimated cosine, which is then scaled by each vector's norm.
        """
        if count >= len(self.ids):
            return np.arange(len(self.ids))
        distances = self.footrule(query_pivots)
        distances -= distances[:_CALIBRATION_ROWS].mean()
        sample_distances = distances[:_CALIBRATION_ROWS]
        cosines = self._calibration @ query
        slope = (
            abs(sample_distances @ cosines)
            / max(sample_distances @ sample_distances, 1)
            or 1
        )
        estimated_scores = (cosines.mean() - slope * distances) * self._norms
        return np.flatnonzero(
            estimated_scores >= np.partition(estimated_scores, -count)[-count]
        )

    def rerank(
        self, query: np.ndarray, rows: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and exact scores. Identical vectors get identical scores."""
        scores = (self._vectors[rows] * query).sum(axis=1)
        top_k = np.lexsort([self.ids[rows], -scores])[:k]
        return self.ids[rows[top_k]], scores[top_k]


def _search_block(
    stored: pa.RecordBatch,
    batches: BatchIterator,
    pivots: Pivots,
    k: int,
    rerank_share: float,
) -> BatchIterator:
    if stored["ids"].null_count:
        return
    block = _IndexBlock(stored)
    candidate_count = int(rerank_share * len(block.ids)) + 10 * k
    for batch in batches:
        queries, results = _to_vector_matrix(batch), []
        for query_id, query, query_pivots in zip(
            batch["vec_id"].to_numpy(), queries, pivots.nearest(queries)
        ):
            rows = block.candidates(query, query_pivots, candidate_count)
            results.append(block.rerank(query, rows[block.ids[rows] != query_id], k))
        offsets = lengths_to_offsets([len(ids) for ids, _ in results])
        ids, scores = map(np.concatenate, zip(*results))
        top_k = pa.StructArray.from_arrays([ids, scores], ["vec_id", "score"])
        yield pa.record_batch(
            {"query_id": batch["vec_id"], "best": to_list_array(top_k, offsets)}
        )


def search(
    index: PermutationIndex, queries: DataFrame, k: int = 20, rerank_share: float = 0.1
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact inner product ``score``.

    Each valid query (see ``get_valid_vectors``) that matches the index dimension gets the top ``k``
    vectors found, excluding its own id. Ties are broken by the smaller id. Each block reranks
    ``rerank_share`` of its vectors plus ``10 * k`` more, so a share of 1 gives an exact search.
    """
    queries_df = settle(
        get_valid_vectors(queries).filter(F.size("vector") == len(index.pivots.centre))
    )
    query_count = queries_df.count()
    # Replicate blocks only if there is spare parallelism and each replica gets enough queries.
    max_extra_replicas = (
        2 * shuffle_partition_count(queries.sparkSession) // index.block_count
    )
    salt_count = F.lit(min(max_extra_replicas, query_count // _QUERIES_PER_COPY) + 1)
    queries_df = queries_df.withColumn("lane", F.pmod(F.xxhash64("vec_id"), salt_count))
    join_key = F.xxhash64("block", "lane").alias("place")
    results_df = join_blocks(
        replicate_for_salts(index.blocks, salt_count).select(join_key, *_BLOCK_ARRAYS),
        replicate_for_salts(queries_df, F.lit(index.block_count), "block").select(
            join_key, "vec_id", "vector"
        ),
        "place",
        partial(_search_block, pivots=index.pivots, k=k, rerank_share=rerank_share),
        "query_id long, best array<struct<vec_id: long, score: double>>",
        size=index.size + index.block_count * query_count * index.pivots.centre.nbytes,
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = results_df.select("query_id", F.inline("best")).withColumn("rank", rank)
    return ranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"))
