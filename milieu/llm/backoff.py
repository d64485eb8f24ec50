"""Score documents with a stupid-backoff word n-gram model.

Based on Brants et al., "Large Language Models in Machine Translation" (2007): a word's score is the
relative frequency of the longest known n-gram ending in that word, multiplied by 0.4 for each
context word dropped. There is one hash-partitioned count table per n-gram order. Each is joined to
the documents' exploded n-grams, and the log scores are summed per document. No table is broadcast,
so the model can be as large as the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.llm.arrays import RaggedArray, offsets_to_row_indices
from milieu.llm.corpus import read_corpus, texts
from milieu.llm.count_tables import (
    NgramCounts,
    CountTable,
    count_ngrams,
    chunk_documents,
    join_counts,
)
from milieu.llm.stages import settle, total
from milieu.llm.words import ALPHANUMERIC_TRANSLATION, ngram_hashes, word_hashes

BACKOFF_FACTOR = 0.4


class BackoffModel(NamedTuple):
    """One count table per n-gram order, starting with unigrams, and the total word count."""

    tables: list[CountTable]
    words: int


def _hash_ngrams(contents: list[bytes], size: int) -> RaggedArray:
    return ngram_hashes(*word_hashes(contents, ALPHANUMERIC_TRANSLATION), size)


def _train_on_chunks(chunks_df: DataFrame, order: int, min_count: int) -> BackoffModel:
    ngram_sizes = range(1, order + 1)
    tables = [
        count_ngrams(chunks_df, partial(_hash_ngrams, size=size), min_count)
        for size in ngram_sizes
    ]
    return BackoffModel(tables, total(tables[0].blocks, "total"))


def _sum_scores(
    docs: pa.RecordBatch, joined: list[NgramCounts], words: int, own: int
) -> pa.RecordBatch:
    offsets = joined[0].offsets
    doc_indices = offsets_to_row_indices(offsets)
    max_context = np.minimum(
        np.arange(len(doc_indices)) - offsets[doc_indices], len(joined) - 1
    )
    lower_order_counts = joined[0].counts.astype(np.float64) - own
    frequencies = np.maximum(lower_order_counts, BACKOFF_FACTOR) / max(words - own, 1)
    backoffs = max_context.copy()
    for context_length, ngrams in enumerate(joined[1:], 1):
        counts = np.zeros(len(doc_indices))
        counts[max_context >= context_length] = ngrams.counts
        counts -= own
        matched = np.flatnonzero((counts > 0) & (np.roll(lower_order_counts, 1) > 0))
        frequencies[matched] = counts[matched] / lower_order_counts[matched - 1]
        backoffs[matched] = max_context[matched] - context_length
        lower_order_counts = counts
    scores = np.log10(frequencies) + backoffs * np.log10(BACKOFF_FACTOR)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"],
            "n_words": np.diff(offsets),
            "n_backoffs": np.bincount(doc_indices, backoffs, len(docs)).astype(
                np.int64
            ),
            "log10_score": np.bincount(doc_indices, scores, len(docs)).astype(
                np.float64
            ),
        }
    )


def _score_chunks(chunks_df: DataFrame, model: BackoffModel, own: int) -> DataFrame:
    scores_df = join_counts(
        chunks_df,
        model.tables,
        partial(_sum_scores, words=model.words, own=own),
        "doc_id long, n_words long, n_backoffs long, log10_score double",
    )
    perplexity = F.pow(F.lit(10), -F.try_divide("log10_score", "n_words"))
    return settle(scores_df).withColumn("perplexity", perplexity)


def train_backoff_model(
    docs: DataFrame, order: int = 3, min_count: int = 1
) -> BackoffModel:
    """Count all n-grams of up to ``order`` words; n-grams never cross document boundaries."""
    return _train_on_chunks(chunk_documents(texts(docs)), order, min_count)


def score_documents(docs: DataFrame, model: BackoffModel) -> DataFrame:
    """Return each document's ``n_words``, ``n_backoffs``, summed ``log10_score`` and ``perplexity``.

    A document's first words are not penalised for their shorter context. An out-of-vocabulary word
    counts as 0.4 occurrences. A document with no words scores 0 and has a null perplexity. Scores
    are not normalised, so perplexities are only comparable under the same model.
    """
    return _score_chunks(chunk_documents(texts(docs)), model, own=0)


def score_leave_one_out(docs: DataFrame, order: int = 3) -> DataFrame:
    """Score documents like ``score_documents``, using a model trained on the same documents.

    Each n-gram's own occurrence is subtracted from its count; otherwise every n-gram would match
    and none would back off. Singletons then have a count of 0, so they are pruned from the tables.
    """
    chunks_df = chunk_documents(texts(docs))
    return _score_chunks(
        chunks_df, _train_on_chunks(chunks_df, order, min_count=2), own=1
    )


def document_perplexities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the whole corpus."""
    return score_leave_one_out(read_corpus(spark, source_dir))
