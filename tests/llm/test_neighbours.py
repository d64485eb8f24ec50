"""Tests for the permutation index against brute-force nearest neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from milieu.llm import neighbours
from tests.llm.corpora import to_multiset, make_corpus, sample_rows

SCHEMA = "vec_id long, embedding array<float>"


def check_and_compute_recall(result, vectors, query_ids, k=20):
    """Assert that all scores and their ranking are correct, then return recall@k."""
    rows, hits = sorted(result.collect()), 0
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    for start in range(0, len(rows), k):
        top_k = rows[start : start + k]
        scores = vectors @ vectors[top_k[0].query_id]
        scores[top_k[0].query_id] = -np.inf
        assert all(
            math.isclose(row.score, scores[row.vec_id], rel_tol=1e-12) for row in top_k
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += len({row.vec_id for row in top_k} & set(np.argsort(-scores)[:k]))
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(sample_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    vectors = np.array([vector for _, vector in rows])
    result = neighbours.nearest_embeddings(spark, sample_dir)
    assert result.dtypes[1] == ("rank", "int")
    assert check_and_compute_recall(result, vectors, range(0, len(rows), 20)) >= 0.95


@pytest.mark.parametrize("shape", ["sphere", "uneven_lengths", "off_centre"])
def test_recall_holds_when_few_vectors_are_reranked(spark, shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(2 * (shape == "off_centre"), 1, (12_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors *= rng.lognormal(
        0, {"sphere": 0, "uneven_lengths": 0.5}.get(shape, 0.02), (12_000, 1)
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    embeddings = spark.createDataFrame(table).coalesce(4)
    index = neighbours.build_index(embeddings)
    assert index.block_count > 1
    result = neighbours.search(index, embeddings.filter("vec_id % 100 = 0"))
    assert (
        check_and_compute_recall(result, vectors, range(0, len(vectors), 100)) >= 0.93
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [9.0] * 3,
    ]
    rows = [
        *((vec_id, [1.0, 2.0]) for vec_id in (*range(200, 0, -1), 1, 1)),
        (300, [4.0, 2.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 400),
    ]
    embeddings = make_corpus(spark, rows, SCHEMA)
    index = neighbours.build_index(embeddings, block_rows=80)
    result = neighbours.search(
        index, embeddings.filter("vec_id = 2 OR vec_id >= 400"), k=3
    )
    assert to_multiset(result) == to_multiset(
        [(2, 1, 300, 8.0), (2, 2, 1, 5.0), (2, 3, 3, 5.0)]
    )


def test_returns_all_other_vectors_when_fewer_than_k(spark):
    embeddings = make_corpus(spark, [(0, [1.0]), (1, [-2.0])], SCHEMA)
    result = neighbours.search(
        neighbours.build_index(embeddings, block_rows=1), embeddings
    )
    assert to_multiset(result) == to_multiset([(0, 1, 1, -2.0), (1, 1, 0, -2.0)])
