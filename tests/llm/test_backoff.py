"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
import re
from collections import Counter

import pytest

from milieu.llm import backoff, count_tables
from tests.llm.corpora import (
    make_corpus,
    apply_random_edits,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows


def words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def reference_scores(rows, training_rows, order, own):
    ngram_counts = Counter(
        tokens[start : start + size]
        for tokens in (words(text) for _, text in training_rows)
        for size in range(1, order + 1)
        for start in range(len(tokens) - size + 1)
    )
    total_words = max(sum(len(words(text)) for _, text in training_rows) - own, 1)

    def score_ngram(ngram):
        if len(ngram) == 1:
            return max(ngram_counts[ngram] - own, 0.4) / total_words, 0
        if ngram_counts[ngram] > own:
            return (ngram_counts[ngram] - own) / (ngram_counts[ngram[:-1]] - own), 0
        lower_order_score, backoffs = score_ngram(ngram[1:])
        return 0.4 * lower_order_score, backoffs + 1

    for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in rows):
        scores = [
            score_ngram(tokens[max(end - order, 0) : end])
            for end in range(1, len(tokens) + 1)
        ]
        log10_score = math.fsum(math.log10(score) for score, _ in scores)
        yield {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_backoffs": sum(backoffs for _, backoffs in scores),
            "log10_score": log10_score,
            "perplexity": 10 ** (-log10_score / len(tokens)) if tokens else None,
        }


@pytest.fixture(autouse=True)
def _small_chunks(monkeypatch):
    monkeypatch.setattr(count_tables, "_CHUNK_BYTES", 2000)
    monkeypatch.setattr(count_tables, "_TEXT_BYTES_PER_PARTITION", 20_000)
    monkeypatch.setattr(count_tables, "_MERGE_FROM", 50)


def test_leave_one_out_scores_match_reference(spark):
    rows = [
        *edge_case_rows(),
        *(
            (n, apply_random_edits(generate_text(n % 9, 40), n, 4).title())
            for n in range(60)
        ),
    ]
    result = backoff.score_leave_one_out(make_corpus(spark, rows))
    assert_same_rows(result, list(reference_scores(rows, rows, order=3, own=1)))


def test_trained_model_scores_unseen_documents(spark, monkeypatch):
    monkeypatch.setattr(count_tables, "_TEXT_BYTES_PER_PARTITION", 2)
    training_rows = [(1, "a b c a b"), (2, "d")]
    rows = [(1, "A, b!"), (2, "b d unknown c"), (3, None), (4, generate_text(4, 300))]
    model = backoff.train_backoff_model(make_corpus(spark, training_rows), order=2)
    result = backoff.score_documents(make_corpus(spark, rows), model)
    assert_same_rows(
        result, list(reference_scores(rows, training_rows, order=2, own=0))
    )
