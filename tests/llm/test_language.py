"""Tests for language identification: held-out accuracy, edge cases and filtering."""

import zlib

import numpy as np
import pytest

from milieu.llm import language
from tests.llm.corpora import (
    to_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    sample_rows,
)

SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages; the first two share an alphabet.
SYLLABLES = {
    "aa": "ka to mi".split(),
    "bb": "akk oot imm".split(),
    "cc": "ж да 字 ою".split(),
}
LABELLED_ROWS = [
    (n, generate_text(n, 30, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 10)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(100, None, "xx"), (101, "123", "yy"), (102, "kato", None)]
    return language.train_language_model(
        make_corpus(spark, LABELLED_ROWS + invalid_rows, SCHEMA)
    )


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def collect_predictions(spark, model, rows):
    prediction_col = language.predict_language(spark, model)
    return [
        tuple(row[0])
        for row in make_corpus(spark, rows).select(prediction_col).collect()
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(sample_rows(sample_dir, "documents", "doc_id", "lang"))
    result = language.document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(labels)
    assert all(row.held_out == is_held_out(row.doc_id) for row in result)
    assert all(0 <= row.score <= 1 for row in result)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "zz" if is_held_out(n) else lang) for n, text, lang in LABELLED_ROWS
    ]
    make_corpus(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    result = language.document_languages(spark, str(tmp_path)).select(
        "doc_id", "lang_pred"
    )
    assert to_multiset(result) == to_multiset((n, lang) for n, _, lang in LABELLED_ROWS)


def test_prediction_uses_full_text(spark, model):
    text = (
        generate_text(1, 9_000, SYLLABLES["aa"])
        + generate_text(2, 60_000, SYLLABLES["bb"]).upper()
    )
    assert collect_predictions(spark, model, [(1, text), (2, "Дажою")])[0] == (
        "bb",
        1.0,
    )


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    for (_, text), (lang, score) in zip(
        edge_case_rows(), collect_predictions(spark, model, edge_case_rows())
    ):
        if any(map(str.isalpha, text or "")):
            assert lang in model.languages and score >= 1 / 3
        else:
            assert (lang, score) == ("und", 0)


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    ambiguous_docs = make_corpus(spark, [(1, "kato", "y"), (2, "kato", "x")], SCHEMA)
    tied_model = language.train_language_model(ambiguous_docs)
    assert collect_predictions(spark, tied_model, [(1, "kato")]) == [("x", 0.5)]
    assert language.filter_by_language(ambiguous_docs, tied_model).isEmpty()


def test_filter_returns_selected_languages_unchanged(spark, model):
    docs = make_corpus(
        spark,
        [*LABELLED_ROWS, *LABELLED_ROWS[:1], (50, "?!", "aa"), (51, None, None)],
        SCHEMA,
    )
    result = language.filter_by_language(docs, model, languages=["aa", "cc"])
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        docs.filter("doc_id < 50 AND lang != 'bb'")
    )


def test_empty_model_only_drops_texts_without_letters(spark):
    docs = make_corpus(spark, [(1, "kato", None), (2, "42", None)], SCHEMA)
    empty_model = language.train_language_model(docs)
    assert collect_predictions(spark, empty_model, [(1, "kato")]) == [("und", 0.0)]
    assert [
        row.doc_id for row in language.filter_by_language(docs, empty_model).collect()
    ] == [1]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="room for 2 languages"):
        language.train_language_model(
            make_corpus(spark, LABELLED_ROWS, SCHEMA), bits=25
        )
