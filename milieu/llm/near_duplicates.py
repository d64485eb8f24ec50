"""Group near-duplicate documents by exact Jaccard similarity, without an all-pairs comparison.

1. Deduplicate identical texts, so that each distinct text becomes one point.
2. Count shingles across all points. Shingles unique to one text only contribute to its set size.
3. Apply prefix filtering: with shingles ordered rarest first, two similar sets must share a prefix
   shingle. Points connected by prefix shingles form the initial regions; most texts are in none.
4. ``voronoi`` recursively partitions each region around pivots and finds the similarity edges.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milieu.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    to_binary_array,
    to_list_array,
)
from milieu.llm.corpus import (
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
from milieu.llm.stages import settle
from milieu.llm.voronoi import find_spanning_edges
from milieu.llm.words import WHITESPACE_TRANSLATION, shingle_sets, word_hashes
from milieu.operators.components import connected_components
from milieu.operators.joins import null_safe_join

_POINT_SCHEMA = """digest binary, node long, size long, elements binary, prefix array<long>,
    centrality double"""


def _text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _hash_shingles(contents: list[bytes], size: int) -> RaggedArray:
    return shingle_sets(*word_hashes(contents, WHITESPACE_TRANSLATION), size)


def _build_point_batch(
    docs: pa.RecordBatch, joined: list[NgramCounts], percent: int
) -> pa.RecordBatch:
    ((shingles, offsets, counts),) = joined
    sizes = np.diff(offsets)
    shared_indices = np.flatnonzero(counts)
    doc_indices = offsets_to_row_indices(offsets)[shared_indices]
    shared_sizes = np.bincount(doc_indices, minlength=len(docs))
    min_overlap = np.maximum(-(-sizes * percent // 100), 1)
    prefix_lengths = np.maximum(shared_sizes - min_overlap + 1, 0)

    has_prefix = prefix_lengths[doc_indices] > 0
    shared_indices = shared_indices[has_prefix]
    doc_indices = doc_indices[has_prefix]
    offsets = lengths_to_offsets(np.where(prefix_lengths > 0, shared_sizes, 0))
    # Each set is already sorted by hash, so the stable sort breaks frequency ties by hash.
    sorted_shingles = shingles[
        shared_indices[np.lexsort([counts[shared_indices], doc_indices])]
    ]
    prefixes = sorted_shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(
        np.int64
    )
    return pa.record_batch(
        {
            "digest": docs["digest"],
            "node": docs["node"],
            "size": sizes,
            "elements": to_binary_array(sorted_shingles, offsets),
            "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            "centrality": np.bincount(doc_indices, counts[shared_indices], len(docs))
            / np.maximum(sizes, 1),
        }
    )


def _build_points(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    distinct_texts = texts(docs).select("text").distinct()
    node_id = F.monotonically_increasing_id().alias("node")
    chunks = chunk_documents(
        distinct_texts.select(_text_digest(F.col("text")), node_id, "text")
    )
    counts = count_ngrams(
        chunks, partial(_hash_shingles, size=shingle_words), min_count=2
    )
    build_batch = partial(_build_point_batch, percent=percent)
    return settle(join_counts(chunks, [counts], build_batch, _POINT_SCHEMA))


def _assign_initial_regions(points: DataFrame) -> DataFrame:
    prefixes = points.select("node", F.explode("prefix").alias("shingle"))
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("other"), F.count("*").alias("n")
    )
    components = connected_components(
        null_safe_join(prefixes, shingle_stats.filter("n > 1"), ["shingle"])
    )
    members = components.selectExpr(
        "explode(array(node, component)) AS node", "component AS region"
    )
    return points.drop("digest", "prefix").join(members.distinct(), "node")


def _assign_components(
    docs: DataFrame, shingle_words: int, percent: int, task_weight: int
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("The least similarity is a percentage above 0.")
    points = _build_points(docs, shingle_words, percent)
    edges = settle(
        find_spanning_edges(
            settle(_assign_initial_regions(points)), percent, task_weight
        )
    )
    text_components = points.join(
        connected_components(edges), "node", "left"
    ).selectExpr(
        "digest", "size AS n_shingles", "coalesce(component, node) AS component"
    )
    digests = docs.select(row_key().alias("row"), _text_digest(document_text()))
    row_components = settle(digests.join(text_components, "digest"))
    min_doc_ids = row_components.groupBy("component").agg(
        F.min("row.doc_id").alias("smallest")
    )
    return null_safe_join(row_components, min_doc_ids, ["component"]).selectExpr(
        "row",
        "n_shingles",
        "component",
        "IF(n_shingles = 0, row.doc_id, smallest) AS component_id",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    task_weight: int = 1 << 21,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased. A document is represented by its set of
    distinct shingles, or by a single shingle of all its words if it is too short. Two documents are
    connected if their Jaccard similarity is at least ``percent`` percent; a document with no words
    is never connected. ``component_id`` is the smallest id in the connected component, and is null
    only if all of its ids are null. Matching depends only on text, not on ids. ``task_weight``
    limits how many shingles a task compares at a time and does not affect the result.
    """
    groups = _assign_components(docs, shingle_words, percent, task_weight)
    return groups.select("row.doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    task_weight: int = 1 << 21,
) -> DataFrame:
    """Keep one row with the smallest id from each ``find_near_duplicate_groups`` group, unchanged.

    Documents with no words are all kept, but rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "row")
    rank_col = unique_column_name(docs, "rank")
    representatives = (
        _assign_components(docs, shingle_words, percent, task_weight)
        .filter("row.doc_id <=> component_id")
        .groupBy("component", "component_id")
        .agg(F.min("row").alias(key_col))
    )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    distinct_docs = (
        docs.withColumn(key_col, row_key())
        .withColumn(rank_col, row_number)
        .filter(F.col(rank_col) == 1)
    )
    return distinct_docs.join(
        settle(representatives.select(key_col)), key_col, "left_semi"
    ).drop(key_col, rank_col)


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents into connected components at 75% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(read_table(spark, source_dir, "documents"))
