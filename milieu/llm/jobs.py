"""Re-export the entry points of all corpus jobs, e.g. ``jobs.packed_pieces(spark, source_dir)``."""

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

__all__ = [
    "benchmark_quotes",
    "document_components",
    "document_languages",
    "document_perplexities",
    "line_dedup_digests",
    "nearest_embeddings",
    "packed_pieces",
    "personal_data_spans",
    "substring_dedup_digests",
    "token_file_digests",
]
