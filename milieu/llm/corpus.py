"""Corpus table readers and the document column expressions shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.runtime import repartition_small_scan
from milieu.sources.inputs import table_path


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(source_dir, name))


def read_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning small inputs so that even a single file uses all cores."""
    return repartition_small_scan(read_table(spark, source_dir, "documents"), "doc_id")


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, to avoid name collisions with temporary columns."""
    return docs.select(document_id(), document_text())


def row_key() -> Column:
    """Return a non-null join key shared only by rows with the same ID and text.

    The key depends only on the row, so it is deterministic across task retries. It also spreads
    duplicate texts across partitions, which avoids skew.
    """
    return F.struct(document_id(), F.xxhash64(document_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
