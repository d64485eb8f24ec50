"""Tests for encoding, token files and sequence packing against full-text tokenizer output."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milieu.llm import packing, token_files, tokenizing
from milieu.llm.tokenizing import Encoder, Vocabulary, resolve_tokenizer_path
from tests.llm.corpora import (
    to_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import get_physical_plan

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aZé1,.'!\n\r\t\x00\x1c\x7f\x85\xa0́  　…字😀Σİ",
    *"Éß×÷:;?",
    *[" "] * 6,
    "'s",
    "<|endoftext|>",
]


@cache
def tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name, by_word):
    return Encoder(tokenizer(name).to_str(), 1, by_word)


def ids_of(text, name):
    return (*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1)


def compute_checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)),
    st.booleans(),
)
def test_per_word_encoding_matches_full_text_encoding(name, texts, by_word):
    ids, offsets = encoder(name, by_word).encode(pa.array(["skipped", *texts])[1:])
    actual = [tuple(ids[start:end]) for start, end in pairwise(offsets)]
    assert actual == [ids_of(text, name) for text in texts]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@pytest.mark.parametrize(
    "odd_word", ["Straße", "İstanbul", "ΟΔΟΣ", "字字", "\u0958a", "x" * 300]
)
def test_batch_encoding_preserves_per_word_token_ids(name, odd_word):
    words = [f" {word}" for word in generate_text(odd_word, 1500).split()]
    texts = [*words[:700], odd_word, f" {odd_word}", " a1", *words[700:]]
    ids, offsets = Encoder(tokenizer(name).to_str(), 1, by_word=True).encode(
        pa.array(texts)
    )
    actual = [tuple(ids[start:end]) for start, end in pairwise(offsets)]
    assert actual == [ids_of(text, name) for text in texts]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_unicode_word_encoding_matches_tokenizer(name):
    rng = random.Random(0)
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    words = [
        "".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(5000)
    ] + letters
    texts = [prefix + word for word in words for prefix in ("", " ")]
    ids, offsets = encoder(name, True).encode(pa.array(texts))
    actual = [tuple(ids[start:end]) for start, end in pairwise(offsets)]
    assert actual == [ids_of(text, name) for text in texts]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_matches_added_token_inside_word(name):
    extended_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    extended_tokenizer.add_tokens(["zqx"])
    ids, _ = Encoder(extended_tokenizer.to_str(), 1, by_word=True).encode(
        pa.array(["an azqxa"])
    )
    assert ids.tolist() == [
        *extended_tokenizer.encode("an azqxa", add_special_tokens=False).ids,
        1,
    ]


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_word_splitting_preserves_token_ids_of_short_texts(name):
    texts = [
        "".join(characters) for characters in product("sZé×.!'\n 1\u0301", repeat=4)
    ]
    ids, offsets = encoder(name, True).encode(pa.array(texts))
    actual = [tuple(ids[start:end]) for start, end in pairwise(offsets)]
    assert actual == [ids_of(text, name) for text in texts]


def test_cache_collisions_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 7)
    small_cache_encoder = Encoder(tokenizer(BYTE_LEVEL).to_str(), 1, by_word=True)
    for text in [generate_text(seed, 50) for seed in range(9)] + [
        "a\0",
        "a",
        "a" * 23,
        "a" * 24,
    ] * 2:
        assert tuple(small_cache_encoder.encode(pa.array([text]))[0]) == ids_of(
            text, BYTE_LEVEL
        )


def test_token_files_round_trip_in_doc_id_order(spark, target_dir):
    rows = [*edge_case_rows(), *((n, generate_text(n, n)) for n in range(60, 0, -1))]
    vocabulary = Vocabulary(resolve_tokenizer_path(WORD_LEVEL), by_word=True)
    token_files.write_token_files(
        make_corpus(spark, rows), target_dir, vocabulary, shards=3
    )
    stored_rows = (
        token_files.read_token_files(spark, target_dir).sort("start").collect()
    )
    assert to_multiset((r.doc_id, tuple(r.ids)) for r in stored_rows) == to_multiset(
        (doc_id, ids_of(text, WORD_LEVEL)) for doc_id, text in rows
    )
    assert [r.doc_id for r in stored_rows] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [r.start + r.n_tokens for r in stored_rows] == list(
        accumulate(len(r.ids) for r in stored_rows)
    )


def test_token_files_support_predicate_pushdown_and_column_pruning(
    spark, sample_dir, target_dir
):
    rows = sorted(sample_rows(sample_dir, "documents", "doc_id", "text"))
    encoded = [ids_of(text, WORD_LEVEL) for _, text in rows]
    starts = accumulate(map(len, encoded), initial=0)
    assert to_multiset(
        token_files.token_file_digests(spark, sample_dir, target_dir)
    ) == to_multiset(
        (doc_id, start, len(ids), compute_checksum(ids))
        for (doc_id, _), start, ids in zip(rows, starts, encoded)
    )
    row_group = pq.read_metadata(
        next(Path(target_dir, "tokens").glob("*.parquet"))
    ).row_group(0)
    doc_id_column = row_group.column(0)
    ids_column = row_group.column(row_group.num_columns - 1)
    assert (
        "DELTA_BINARY_PACKED" in doc_id_column.encodings
        and "RLE_DICTIONARY" in ids_column.encodings
    )
    assert doc_id_column.has_column_index and ids_column.has_offset_index

    metadata_df = (
        token_files.read_token_files(spark, target_dir).filter("doc_id = 7").drop("ids")
    )
    assert "EqualTo(doc_id,7)" in get_physical_plan(
        metadata_df
    ) and "ids#" not in get_physical_plan(metadata_df)


def test_best_fill_level_minimises_sum_of_squares():
    rng = random.Random(1)
    for _ in range(500):
        counts, size = [0, *rng.choices(range(4), k=11), 0], rng.randint(1, 12)

        def sum_of_squares(level):
            updated_counts = Counter(dict(enumerate(counts)))
            updated_counts.update({level: -1, level + size: 1})
            return sum(updated_counts[fill_level] ** 2 for fill_level in range(1, 12))

        candidate_levels = [
            level for level in range(12 - size, -1, -1) if counts[level] or not level
        ]
        assert packing.best_fill_level(np.array(counts), size) == min(
            candidate_levels, key=sum_of_squares
        )


@pytest.mark.parametrize("max_open", [2, 8192])
def test_packed_sequences_contain_every_token_exactly_once(spark, max_open):
    rows = [*edge_case_rows(), *((n, generate_text(n, n % 40)) for n in range(200))]
    vocabulary = packing.byte_level_vocabulary()
    config = packing.PackingConfig(96, -1, max_open)
    sequences = packing.pack_sequences(
        make_corpus(spark, rows), vocabulary, config
    ).collect()
    pieces = []
    for sequence in sequences:
        n_tokens, ids = sequence.n_tokens, sequence.input_ids
        assert ids[n_tokens:] == [-1] * (
            96 - n_tokens if n_tokens.bit_count() > 1 else 0
        )
        expected_offsets = accumulate(
            (piece.length for piece in sequence.pieces), initial=0
        )
        assert [*(piece.offset for piece in sequence.pieces), n_tokens] == list(
            expected_offsets
        )
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            pieces.append(
                (doc_id, start, doc_tokens, tuple(ids[offset : offset + length]))
            )
    encoded = [(doc_id, ids_of(text, BYTE_LEVEL)) for doc_id, text in rows]
    assert to_multiset(pieces) == to_multiset(
        (doc_id, start, len(ids), ids[start : start + 96])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 96)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


@given(st.lists(st.integers(1, 32), max_size=60), st.integers(0, 32))
@settings(deadline=None)
def test_pack_windows_fills_large_gaps_and_preserves_tokens(lengths, max_gap):
    pieces = [
        packing.DocumentPiece(n, 0, length, np.arange(length))
        for n, length in enumerate(lengths)
    ]
    windows = list(packing.pack_windows(pieces, 32, 8192, max_gap))
    gaps = sorted(32 - sum(len(piece.ids) for piece in window) for window in windows)
    assert all(0 <= gap < 32 for gap in gaps) and all(
        gap <= max_gap for gap in gaps[:-1]
    )

    packed_pieces = [piece for window in windows for piece in window]
    assert len(packed_pieces) <= len(pieces) + len(windows)
    assert all(piece.ids[0] == piece.start for piece in packed_pieces)
    assert to_multiset(
        (piece.doc_id, token) for piece in packed_pieces for token in piece.ids
    ) == to_multiset((piece.doc_id, token) for piece in pieces for token in piece.ids)


def test_sample_corpus_packs_with_little_padding(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    encoded = {doc_id: ids_of(text, BYTE_LEVEL) for doc_id, text in rows}
    tokens_per_sequence = defaultdict(int)
    tokens_per_doc = defaultdict(int)
    for piece in sorted(packing.packed_pieces(spark, sample_dir).collect()):
        ids = encoded[piece.doc_id]
        assert piece.ids_crc32 == compute_checksum(
            ids[piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids)
        assert piece.start == tokens_per_doc[piece.doc_id]
        tokens_per_doc[piece.doc_id] += piece.length
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert max(tokens_per_sequence.values()) == 2048
    assert (
        sum(map(len, encoded.values()))
        == sum(tokens_per_sequence.values())
        > 0.98 * 2048 * len(tokens_per_sequence)
    )
