"""Tests for windowed SimHash, the Hamming index and benchmark contamination detection."""

import math
import re

import numpy as np
import pytest

from milieu.llm import decontamination
from milieu.llm.decontamination import MatchCriteria
from milieu.llm.simhash import HammingIndex, BitCounters
from tests.llm.corpora import (
    to_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    sample_rows,
)

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (length, generate_text(f"item {length}", length))
    for length in (*range(5, 45), 61, 62, 300, 900)
]
EDGE_CASE_ITEMS = [(1, None), (2, ""), (3, "ba ke"), (1000, ITEMS[0][1]), ITEMS[1]]


@pytest.mark.parametrize("width", [1, 9, 255])
def test_fingerprint_is_bitwise_majority_of_word_hashes(width):
    word_hashes = np.random.default_rng(0).integers(0, 2**64, 1500, np.uint64)
    word_hashes[700:1100] = 2**64 - 1
    bits = np.unpackbits(word_hashes.view(np.uint8)).reshape(-1, 64)
    starts = np.arange(len(word_hashes) - width + 1)
    expected = np.packbits(
        [bits[start : start + width].mean(axis=0) > 0.5 for start in starts]
    )
    assert (
        BitCounters(word_hashes).fingerprints(starts, width).tobytes()
        == expected.tobytes()
    )


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    bit_flips = [rng.permutation(64) < rng.integers(radius + 3) for _ in range(6000)]
    probes = np.tile(fingerprints, 20) ^ np.packbits(bit_flips).view(np.uint64)
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert set(zip(*HammingIndex(fingerprints, radius).search(probes))) == set(
        zip(*expected)
    )


@pytest.mark.parametrize(
    "max_index_bytes", [3 << 20, 128 << 20], ids=["in_parts", "at_once"]
)
def test_detects_exact_match_at_any_offset(spark, max_index_bytes):
    contaminated_rows = [
        (
            100 * item_id + offset,
            f"{generate_text(offset, offset)} {text} {generate_text(-offset, offset % 3)}",
        )
        for item_id, text in ITEMS
        for offset in range(17)
    ]
    two_item_row = (
        1,
        f"{generate_text('before', 20_000)} {ITEMS[20][1]} and {ITEMS[9][1]}",
    )
    item_words = ITEMS[35][1].split()
    split_item_rows = [(2, " ".join(item_words[:20])), (3, " ".join(item_words[20:]))]
    docs = make_corpus(
        spark,
        [
            *edge_case_rows(),
            *split_item_rows,
            two_item_row,
            two_item_row,
            *contaminated_rows,
        ],
    )
    benchmark = make_corpus(spark, ITEMS + EDGE_CASE_ITEMS, ITEM_SCHEMA)
    result = decontamination.detect_contamination(
        docs, benchmark, MatchCriteria(max_index_bytes=max_index_bytes)
    )
    assert to_multiset(result) == to_multiset(
        [
            *(
                (doc_id, False, 0, 0.0, None)
                for doc_id, _ in edge_case_rows() + split_item_rows
            ),
            *[(1, True, 2, 1.0, ITEMS[9][0])] * 2,
            *((doc_id, True, 1, 1.0, doc_id // 100) for doc_id, _ in contaminated_rows),
        ]
    )


def test_drops_fuzzy_matches_and_keeps_boilerplate(spark):
    boilerplate = generate_text("stock", 50)
    item = generate_text("quoted", 60)
    items = [
        (0, item),
        *((n, f"{boilerplate} {generate_text(n, 9)}") for n in range(1, 40)),
    ]
    words = item.split()
    contaminated_rows = [
        (1, "“" + item.upper().replace(" ", ",\n ") + "”"),
        (2, " ".join([*words[:30], "changed", *words[31:]])),
        (3, " ".join(words[:45] + words[46:])),
    ]
    clean_rows = [
        (4, " ".join(reversed(words))),
        (5, f"{boilerplate} {generate_text('own', 9)}"),
        (None, None),
    ]
    result = decontamination.drop_contaminated(
        make_corpus(spark, contaminated_rows + clean_rows),
        make_corpus(spark, items, ITEM_SCHEMA),
    )
    assert to_multiset(result) == to_multiset(make_corpus(spark, clean_rows))


def test_similarity_is_independent_of_benchmark_partitioning(spark):
    boilerplate = generate_text("stock", 30)
    items = [(n, f"{generate_text(n, 40)} {boilerplate}") for n in range(12)]
    docs = make_corpus(spark, [(n, text.rsplit(" ", 6)[0]) for n, text in items])
    benchmark = make_corpus(spark, items, ITEM_SCHEMA)
    unique_weight = math.log1p(12)
    shared_weight = math.log1p(1)
    expected = (40 * unique_weight + 20 * shared_weight) / (
        40 * unique_weight + 26 * shared_weight
    )
    for max_index_bytes in (500_000, 128 << 20):
        criteria = MatchCriteria(max_index_bytes=max_index_bytes)
        result = decontamination.detect_contamination(
            docs, benchmark, criteria
        ).collect()
        assert [row.similarity for row in result] == pytest.approx([expected] * 12)


@pytest.mark.parametrize(
    "items", [[], [(1, None), (None, "...")]], ids=["no_rows", "no_words"]
)
def test_empty_benchmark_keeps_all_documents(spark, items):
    docs = make_corpus(spark, ITEMS)
    benchmark = make_corpus(spark, items, ITEM_SCHEMA)
    assert to_multiset(
        decontamination.drop_contaminated(docs, benchmark)
    ) == to_multiset(docs)


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    def normalise(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.casefold()), ""])

    items = [
        normalise(text) for (text,) in sample_rows(sample_dir, "benchmark", "text")
    ]
    rows = [
        (i, normalise(text))
        for i, text in sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, sum(item in text for item in items)) for doc_id, text in rows]
    assert any(count for _, count in expected)
    result = decontamination.benchmark_quotes(spark, sample_dir)
    assert to_multiset(result.select("doc_id", "n_items")) == to_multiset(expected)
