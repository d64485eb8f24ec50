"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from milieu.llm.arrays import (
    RaggedArray,
    from_binary_array,
    splitmix64,
    lengths_to_offsets,
    to_binary_array,
    to_python_values,
)
from milieu.llm.stages import cache_per_worker

ENCODING_BATCH_BYTES = 2 << 20

# The word cache uses about 70 MB. The last byte of each key stores the word's length.
_CACHE_SLOTS = 1_500_007
_KEY_BYTES = 24
_IDS_PER_SLOT = 10
_WORDS_PER_CALL = 256

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# Latin, Greek and Cyrillic letters, whose normalization never depends on adjacent characters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]


class Vocabulary(NamedTuple):
    """A tokenizer file readable from the driver, and the end-of-document token id.

    Set ``by_word`` if no token crosses a boundary from ``find_word_boundaries``, as with standard
    byte-level and word-level BPE. Each distinct word is then encoded only once, which is several
    times faster.
    """

    path: str
    end_id: int = 1
    by_word: bool = False


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that split UTF-8 texts into words, including the text boundaries.

    Texts are split before a space that precedes a visible character, after a newline between two
    visible characters, and between a lowercase ASCII letter and a comma or period.
    """
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[text_offsets] = True
    is_visible = data > ord(" ")
    for lead_byte in _WHITESPACE_LEAD_BYTES:
        is_visible &= data != lead_byte
    next_is_visible = (is_visible & ~is_text_start[:-1])[1:]
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = is_text_start.copy()
    is_boundary[:-2] |= (data[:-1] == ord(" ")) & next_is_visible
    is_boundary[2:-1] |= (
        is_visible[:-2] & (data[1:-1] == ord("\n")) & next_is_visible[1:]
    )
    is_boundary[1:-1] |= is_lowercase[:-1] & (
        (data[1:] == ord(",")) | (data[1:] == ord("."))
    )
    return np.flatnonzero(is_boundary)


def _pad_rows(values: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row of a ragged array to ``width`` values."""
    windows = sliding_window_view(
        np.concatenate([values, np.zeros(width, values.dtype)]), width
    )
    return windows[offsets[:-1]] * (np.arange(width) < np.diff(offsets)[:, None])


class _WordCache:
    """Fixed-size, direct-mapped cache of token ids for short words; collisions evict the entry."""

    def __init__(self, max_token_id: int) -> None:
        self._keys = np.zeros((_CACHE_SLOTS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (_CACHE_SLOTS, _IDS_PER_SLOT), np.min_scalar_type(max_token_id)
        )
        self._counts = np.zeros(_CACHE_SLOTS, np.uint8)

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], RaggedArray]
    ) -> pa.Array:
        """Return each non-empty word's 32-bit ids as a blob, calling ``encode`` on cache misses."""
        data, offsets = from_binary_array(words)
        key_bytes = _pad_rows(data, offsets, _KEY_BYTES)
        key_bytes[:, -1] = lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = key_bytes.view(np.uint64)
        hashes = reduce(lambda acc, part: splitmix64(acc) ^ part, keys.T)
        slots = (hashes % np.uint64(_CACHE_SLOTS)).view(np.int64)
        is_hit = (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        counts = self._counts[slots[hits]]
        ids = self._ids.take(slots[hits], axis=0)[
            np.arange(_IDS_PER_SLOT) < counts[:, None]
        ]
        new_ids, new_offsets = encode(words.take(misses))
        new_counts = np.diff(new_offsets)
        cacheable = np.flatnonzero(
            (lengths[misses] < _KEY_BYTES) & (new_counts <= _IDS_PER_SLOT)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        to_cache = cacheable[first_indices]
        self._keys[target_slots] = keys[misses[to_cache]]
        self._ids[target_slots] = _pad_rows(new_ids, new_offsets, _IDS_PER_SLOT)[
            to_cache
        ]
        self._counts[target_slots] = new_counts[to_cache]

        blobs = [
            to_binary_array(ids.astype(np.int32), lengths_to_offsets(counts)),
            to_binary_array(new_ids, new_offsets),
        ]
        return pa.concat_arrays(blobs).take(
            np.argsort(np.concatenate([hits, misses]), kind="stable")
        )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> RaggedArray:
    ids, offsets = array("i"), [0]
    for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
        ids.fromlist(encoding.ids)
        offsets.append(len(ids))
    return np.array(ids, np.int32), np.array(offsets)


def _build_normalization_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map the leading space, and each letter that does not split a word, to its model input form."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    may_match_in_word = any(
        token == " " or token.strip().isalpha() for token in added_tokens
    )
    if (
        may_match_in_word
        or not tokenizer.pre_tokenizer
        or pre_tokenize("a") != ["a"]
        or pre_tokenize(" a")[1:]
    ):
        return {}
    pieces_by_letter = {letter: pre_tokenize(f"a{letter}a") for letter in _LETTERS}
    letter_map = {
        letter: pieces[0][1:-1]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }
    return {" ": pre_tokenize(" a")[0][:-1], **letter_map}


class _BulkWordEncoder:
    """Encodes alphabetic words in bulk, which is much cheaper than encoding each separately.

    The words are passed to the tokenizer's model as one pre-normalized text. The ids are split back
    into words by end-of-word suffix if the vocabulary has one, and otherwise by token byte length.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._mark = getattr(tokenizer.model, "end_of_word_suffix", None)
        preserves_bytes = (
            isinstance(tokenizer.pre_tokenizer, ByteLevel) and not tokenizer.normalizer
        )
        normalization_map = (
            _build_normalization_map(tokenizer) if self._mark or preserves_bytes else {}
        )
        self._letters = "".join(filter(str.isalpha, normalization_map))
        self._spellings = str.maketrans({"\n": "\n", **normalization_map})
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = CharDelimiterSplit("\n")
        vocab = tokenizer.get_vocab()
        self._sizes = np.zeros(max(vocab.values()) + 1, np.int32)
        self._sizes[list(vocab.values())] = [
            token.endswith(self._mark) if self._mark else len(token) for token in vocab
        ]

    def among(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the bulk-encodable words; all false if the tokenizer is unsupported."""
        if not self._letters:
            return np.zeros(len(words), bool)
        is_eligible = pc.match_substring_regex(words, f"^ ?[{self._letters}]+$")
        return is_eligible.to_numpy(zero_copy_only=False)

    def encode(self, words: pa.Array) -> RaggedArray | None:
        """Return each eligible word's ids, or None if the tokens do not align with the words."""
        text = "\n".join(to_python_values(words)).translate(self._spellings)
        ids, _ = _encode_texts(self._model, [text])
        word_boundaries = (
            np.arange(len(words) + 1) if self._mark else from_binary_array(words)[1]
        )
        token_boundaries = lengths_to_offsets(self._sizes[ids])
        offsets = np.searchsorted(token_boundaries, word_boundaries)
        is_aligned = (
            offsets[-1] == len(ids)
            and (token_boundaries[offsets] == word_boundaries).all()
        )
        return (ids, offsets) if is_aligned else None


class Encoder:
    """Encodes text columns, matching the library's output with ``add_special_tokens=False``."""

    def __init__(self, tokenizer_json: str, end_id: int, by_word: bool) -> None:
        # Spark already runs one task on each core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_word = by_word
        self._cache = _WordCache(max(self._tokenizer.get_vocab().values()))
        self._plain = _BulkWordEncoder(self._tokenizer)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return each text's token ids followed by the end-of-document id, as 32-bit integers."""
        data, text_offsets = from_binary_array(texts)
        word_offsets = (
            find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = (
            to_binary_array(data, word_offsets).view(pa.string()).dictionary_encode()
        )
        word_ids = self._cache.ids_of(words.dictionary, self._encode_words)
        ids, id_offsets = from_binary_array(word_ids.take(words.indices), np.int32)
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        bulk_mask = self._plain.among(words)
        blobs = [pa.array([], pa.binary())]
        for use_bulk in (False, True):
            group = words.filter(bulk_mask == use_bulk)
            for start in range(0, len(group), _WORDS_PER_CALL):
                chunk = group[start : start + _WORDS_PER_CALL]
                bulk_result = self._plain.encode(chunk) if use_bulk else None
                blobs.append(
                    to_binary_array(
                        *bulk_result
                        or _encode_texts(self._tokenizer, to_python_values(chunk))
                    )
                )
        inverse_order = np.argsort(np.argsort(bulk_mask, kind="stable"), kind="stable")
        return from_binary_array(pa.concat_arrays(blobs).take(inverse_order), np.int32)


def broadcast_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[], Encoder]:
    """Broadcast the vocabulary so that executors do not need a local copy of the file."""
    tokenizer_json = Path(vocabulary.path).read_text(encoding="utf-8")
    return cache_per_worker(
        spark, Encoder, tokenizer_json, vocabulary.end_id, vocabulary.by_word
    )
