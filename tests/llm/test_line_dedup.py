"""Tests for the minimal perfect hash and line deduplication with broadcast and sharded lookups."""

from collections import Counter

import numpy as np
import pytest

from milieu.llm import line_dedup
from milieu.llm.perfect_hash import CountMap, build_count_arrays
from tests.llm.corpora import to_multiset, make_corpus, edge_case_rows, generate_text


def reference_line_dedup(rows, min_documents):
    def normalise(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequency = Counter(
        key for _, lines in doc_lines for key in set(map(normalise, lines)) if key
    )
    for doc_id, lines in doc_lines:
        kept_lines = [
            line for line in lines if doc_frequency[normalise(line)] < min_documents
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize("size", [0, 1, 64, 20_000])
def test_perfect_hash_is_minimal_and_missing_keys_count_zero(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size + 5000, 2), np.uint64)
    stored_keys = keys[:size]
    missing_keys = keys[size:]
    arrays = build_count_arrays(stored_keys, np.arange(1, size + 1))
    count_map = CountMap(arrays)
    assert sorted(count_map.slots(stored_keys)) == list(range(size))
    assert count_map.counts(stored_keys).tolist() == list(range(1, size + 1))
    assert not count_map.counts(missing_keys).any()
    assert 8 * len(arrays.bits) < 3.6 * size + 512


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1 << 20], ids=["at_shards", "in_place"]
)
def test_drops_frequent_lines_from_every_document(spark, max_broadcast_bytes):
    line_variants = ["Cookie Notice", " cookie notice\r", "\x0bCOOKIE NOTICE\t"]
    rows = [
        *edge_case_rows(),
        *(
            (
                n,
                f"{line_variants[n % 3]}\n{generate_text(n, 5)}\n\n{generate_text(n % 90, 4)}\n",
            )
            for n in range(200)
        ),
        (300, "\n".join(["often, but in one document"] * 9)),
        *enumerate(["É", "É", "é", "\xa0é", "x\ry", "X\ry ", "x\ry"], 301),
    ]
    docs = make_corpus(spark, rows)
    index = line_dedup.build_line_index(docs, lines_per_shard=40)
    assert index.shard_count > 5
    result = line_dedup.drop_frequent_lines(
        docs, 3, with_counts=True, index=index, max_broadcast_bytes=max_broadcast_bytes
    )
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert to_multiset(
        result.select("doc_id", "text", "n_lines", "n_dropped", "row")
    ) == to_multiset((*row, "own row") for row in reference_line_dedup(rows, 3))


def test_corpus_without_frequent_lines_is_unchanged(spark):
    docs = make_corpus(spark, [(1, "a\nb"), (2, "a\n")])
    assert to_multiset(line_dedup.drop_frequent_lines(docs)) == to_multiset(docs)
