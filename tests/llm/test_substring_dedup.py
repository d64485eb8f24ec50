"""Tests for suffix arrays, anchors and substring deduplication against brute-force references."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from milieu.llm import anchors, substring_dedup
from milieu.llm.arrays import lengths_to_offsets
from milieu.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    to_multiset,
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20, b"\0" * 30])
).map(b"".join)


def without_repeats(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[pos : pos + window] for _, t in texts for pos in range(len(t) - window + 1)
    )
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(max_examples=200, deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(), st.integers(1, 100))
def test_suffix_and_lcp_arrays_match_reference(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    adjacent_suffixes = pairwise([b"", *(text[pos:] for pos in suffix_array)])
    expected = [
        min(len(os.path.commonprefix(pair)), limit) for pair in adjacent_suffixes
    ]
    assert build_lcp_array(data, suffix_array, limit).tolist() == expected


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES | st.binary(), max_size=4),
    st.sampled_from([2, 5, 24, 50]),
)
def test_duplicate_windows_share_an_anchor_but_not_a_run(texts, window):
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = lengths_to_offsets([*map(len, texts)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "_STRETCH", 37)
        runs = anchors.find_anchor_runs(data, offsets, window)
    anchor_by_window, covered_positions = {}, []
    for text_index, anchor, start, count in zip(*runs):
        windows = [
            texts[text_index][pos : pos + window] for pos in range(start, start + count)
        ]
        assert len(set(windows)) == count
        assert all(
            anchor_by_window.setdefault(content, anchor) == anchor
            for content in windows
        )
        covered_positions += [(text_index, pos) for pos in range(start, start + count)]
    assert covered_positions == [
        (n, pos) for n, t in enumerate(texts) for pos in range(len(t) - window + 1)
    ]


@pytest.mark.parametrize(("window", "shard_bytes"), [(12, 300), (50, 1), (50, 1 << 18)])
def test_removes_repeated_substrings_within_and_across_shards(
    spark, monkeypatch, window, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_RANGE", 5000)
    rng = random.Random(window)
    source_text = generate_text("story", 300)
    substrings = [
        source_text[pos : pos + rng.randrange(150)]
        for pos in rng.sample(range(1500), 40)
    ]
    texts = [
        *(
            f"{generate_text(n, 9)}{substring}{generate_text(-n, n % 5)}"
            for n, substring in enumerate(substrings)
        ),
        *(apply_random_edits(generate_text("crowd", 50), n, n % 3) for n in range(40)),
        "z" * window,
        "y" * (window + 1),
        "abc" * 9000,
        generate_text("twice", 20) * 2,
    ]
    rows = [*edge_case_rows()[:-1], *enumerate(texts)]
    result = substring_dedup.remove_repeated_substrings(
        make_corpus(spark, rows), window, shard_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    assert to_multiset(actual) == to_multiset(without_repeats(rows, window))


def test_digests_match_reference_with_400_byte_window(spark, tmp_path):
    passage = generate_text("passage", 200).encode("ascii", "ignore").decode()
    long_text = edge_case_rows()[-1][1]
    texts = [
        f"1{passage[:399]}1",
        f"2{passage[:399]}2{passage[500:900]}",
        passage[500:900],
    ]
    rows = [*edge_case_rows(), *enumerate(texts), (3, long_text[-90_000:-5])]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(
        substring_dedup.substring_dedup_digests(spark, str(tmp_path))
    ) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in without_repeats(rows, 400)
    )
