"""End-to-end tests for the corpus pipeline, using documents that exercise every stage."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from milieu.llm.packing import byte_level_vocabulary
from milieu.llm.stages import settle
from tests.llm.corpora import make_corpus, apply_random_edits, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 30)


def write_tables(spark, data_dir, texts):
    rows = [(doc_id, text, "xx" if doc_id else None, None, 0) for doc_id, text in texts]
    make_corpus(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = make_corpus(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch):
    results = []

    def settle_spy(df):
        results.append(settle(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "settle", settle_spy)
    return results


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, stage_results):
    clean_texts = {doc_id: generate_text(doc_id, 80) for doc_id in (*range(12), None)}
    footer = generate_text("footer", 60)
    texts = [
        *((doc_id, f"{text}\n{footer}") for doc_id, text in clean_texts.items()),
        (20, None),
        (21, "12 + 34"),
        # Only becomes a near-duplicate after the footer is removed from the original.
        (22, apply_random_edits(clean_texts[3], 1, 1)),
        (5, clean_texts[5]),
        (23, f"{generate_text('host', 50)} {BENCHMARK_ITEM}"),
    ]
    pieces = corpus_pipeline.run(spark, write_tables(spark, tmp_path, texts))

    assert [result.count() for result in stage_results] == [16, 16, 14, 13, 13]
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    assert all(result.dtypes == input_dtypes for result in stage_results[:-1])
    assert stage_results[1].filter("n_chars != length(text)").isEmpty()
    tokenizer = Tokenizer.from_file(byte_level_vocabulary().path)
    assert {
        row.doc_id: tokenizer.decode(row.ids[:-1]) for row in pieces.collect()
    } == clean_texts


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
