"""Tests shared by the corpus jobs: empty input, and parity with plain SQL where it exists."""

import duckdb
import pytest

from milieu import plain_sql
from milieu.llm.backoff import document_perplexities
from milieu.llm.decontamination import benchmark_quotes
from milieu.llm.language import document_languages
from milieu.llm.line_dedup import line_dedup_digests
from milieu.llm.near_duplicates import document_components
from milieu.llm.neighbours import nearest_embeddings
from milieu.llm.packing import packed_pieces
from milieu.llm.personal_data import personal_data_spans
from milieu.llm.substring_dedup import substring_dedup_digests
from milieu.llm.token_files import token_file_digests
from tests.support import assert_same_rows

COLUMNS = {
    token_file_digests: "doc_id start n_tokens ids_crc32",
    benchmark_quotes: "doc_id contaminated n_items similarity item_id",
    packed_pieces: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    document_perplexities: "doc_id n_words n_backoffs log10_score perplexity",
    substring_dedup_digests: "doc_id n_bytes n_removed n_spans kept_sha256",
    document_languages: "doc_id held_out lang_pred score",
    personal_data_spans: (
        "doc_id n_email n_ip n_card n_phone base_sha256 spans n_terms sanitised_sha256"
    ),
    line_dedup_digests: "doc_id n_lines n_dropped kept_sha256",
    nearest_embeddings: "query_id rank vec_id score",
    document_components: "doc_id n_shingles component_id",
}


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "benchmark.parquet", "embeddings.parquet"):
        spark.read.parquet(f"{sample_dir}/{name}").limit(0).write.parquet(
            str(data_dir / name)
        )
    return str(data_dir)


@pytest.mark.parametrize("job", COLUMNS)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    result = job(spark, empty_dir)
    assert result.columns == COLUMNS[job].split()
    assert result.collect() == []


@pytest.mark.parametrize("job", [line_dedup_digests, document_perplexities])
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected_rows = connection.execute(
            plain_sql.build_statement(job.__name__)
        ).fetchall()
    columns = COLUMNS[job].split()
    assert_same_rows(
        job(spark, sample_dir), [dict(zip(columns, row)) for row in expected_rows]
    )
