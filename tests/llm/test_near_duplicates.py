"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from milieu.llm import near_duplicates, voronoi
from tests.llm.corpora import (
    to_multiset,
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    sample_rows,
)


def reference_cluster_labels(sets, percent):
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if labels[i] != labels[j] and left and not left.isdisjoint(right):
            if 100 * len(left & right) >= percent * len(left | right):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    return labels


def reference_duplicate_groups(rows, size=5, percent=75):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - size + 1, bool(words)))
        return {b" ".join(words[start : start + size]) for start in starts}

    shingle_sets = [extract_shingles(text) for _, text in rows]
    labels = reference_cluster_labels(shingle_sets, percent)
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            i
            for (i, _), other_label in zip(rows, labels)
            if other_label == label and i is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def generate_overlapping_sets(seed):
    """Sample sets from integer ranges to mix chains, dense clusters and singletons at all distances."""
    rng = random.Random(seed)
    starts = [rng.randrange(rng.choice([10, 100, 400])) for _ in range(120)]
    return [
        set(rng.sample(range(start, start + 24), rng.randint(18, 24)))
        for start in starts
    ]


@pytest.mark.parametrize("seed", range(8))
def test_similar_sets_always_share_a_voronoi_cell(seed):
    sets = generate_overlapping_sets(seed)
    distances = np.array([[1 - len(a & b) / len(a | b) for a in sets] for b in sets])
    cells = voronoi.assign_overlapping_cells(distances[:6], 0.25).astype(int)
    assert (cells.T @ cells)[distances <= 0.25].all()
    assert cells.sum(axis=1).max() < len(sets)


@pytest.mark.parametrize("percent", [40, 75, 90])
@pytest.mark.parametrize("seed", range(8))
def test_local_similarity_join_matches_reference(seed, percent):
    sets = generate_overlapping_sets(seed)
    points = {
        "region": [0] * len(sets),
        "node": range(len(sets)),
        "size": [len(elements) for elements in sets],
        "elements": [
            np.array(list(elements), np.uint64).tobytes() for elements in sets
        ],
        "core": [False] * len(sets),
    }
    (edges,) = voronoi._local_similarity_join(iter([pa.record_batch(points)]), percent)
    labels = reference_cluster_labels(sets, percent)
    assert edges["other"].to_pylist() == [labels.index(label) for label in labels]


def test_sample_corpus_groups_match_reference(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(
        near_duplicates.document_components(spark, sample_dir)
    ) == to_multiset(reference_duplicate_groups(rows))


def test_clusters_and_chains_exceeding_task_weight_match_reference(spark):
    chain_words = generate_text("story", 400).split()
    threshold_text = generate_text("edge", 8)
    texts = [
        *(apply_random_edits(generate_text("crowd", 60), n, n % 4) for n in range(150)),
        *(
            " ".join(chain_words[start : start + 60])
            for start in range(0, 340, 4)
            if start % 100 > 10
        ),
        *["One  Two", "one\ttwo", "one two three", "É", "é"] * 2,
        threshold_text,
        threshold_text.rsplit(" ", 1)[0],
        threshold_text.split(" ", 2)[2],
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]
    result = near_duplicates.find_near_duplicate_groups(
        make_corpus(spark, rows), task_weight=12_000
    )
    assert to_multiset(result) == to_multiset(reference_duplicate_groups(rows))


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    unique_rows = [
        (2, text),
        (4, ""),
        (5, None),
        (6, other_text),
        (6, generate_text(3, 9)),
        (None, generate_text(4, 9)),
    ]
    duplicate_rows = [
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (2, text),
        (7, other_text),
    ]
    result = near_duplicates.drop_near_duplicates(
        make_corpus(spark, duplicate_rows + unique_rows)
    )
    assert result.columns == make_corpus(spark, unique_rows).columns
    assert to_multiset(result) == to_multiset(make_corpus(spark, unique_rows))
