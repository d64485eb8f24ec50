"""Compaction of the raw tables, which accumulate one small file per poll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.operators.joins import null_safe_join, null_safe_anti_join
from milieu.operators.latest import top_n_per_key
from milieu.operators.sieve import KeyBloomFilter
from milieu.operators.unions import union_with_label, union_by_name
from milieu.operators.unnest import parse_batch_payloads
from milieu.runtime import checkpoint_as_table, map_concurrently
from milieu.sources.inputs import RAW_TABLES, read_documents
from milieu.sources.raw import (
    LANDING_DATE,
    STORED_SCHEMA,
    to_stored_schema,
    get_raw_table,
)
from milieu.sources.warehouse import FILE_COLUMN, Table, Warehouse, collect_file_paths


def _rows_to_compact(table: Table) -> DataFrame:
    """Read the partitions that have uncompacted batches, including each row's file path."""
    uncompacted_partitions = table.partitions_of(
        table.read().filter("copies_removed IS NULL")
    )
    return to_stored_schema(table.read(uncompacted_partitions, with_file=True))


def _deduplicate_batches(batches: DataFrame) -> DataFrame:
    duplicate_count = F.expr(
        "sum(coalesce(copies_removed, 0) + 1) - 1 AS copies_removed"
    )
    earliest_df = top_n_per_key(
        batches, ["batch_id"], ["ingested_at", F.desc("raw_json")], 1, "_rank"
    )
    deduped_df = earliest_df.drop("_rank", "copies_removed")
    return null_safe_join(
        deduped_df,
        batches.groupBy("batch_id").agg(duplicate_count).hint("merge"),
        ["batch_id"],
    )


def _one_per_batch(batches: DataFrame) -> DataFrame:
    """Return one row per batch, with its payload count.

    Duplicates are detected by id alone to avoid sorting and shuffling the JSON of unique batches.
    """
    duplicate_ids = batches.groupBy("batch_id").count().filter("count > 1")
    candidates_df, unique_df = KeyBloomFilter(duplicate_ids, ["batch_id"]).split(
        batches
    )
    deduped_df = unique_df.fillna({"copies_removed": 0}).unionByName(
        _deduplicate_batches(candidates_df)
    )
    return deduped_df.withColumn(
        "payload_count", F.array_size(parse_batch_payloads(deduped_df)).cast("bigint")
    )


def compact(
    warehouse: Warehouse, name: str, incoming_df: DataFrame | None = None
) -> DataFrame:
    """Compact a raw table, adding any new batches from ``incoming_df``, and read it back.

    Batches that are not valid JSON arrays are moved to ``<name>_quarantine``. The ``outcome``
    column distinguishes kept from quarantined batches.
    """
    stored_df = _rows_to_compact(get_raw_table(warehouse, name))
    table = warehouse.table(name, STORED_SCHEMA, LANDING_DATE)
    quarantine = warehouse.table(f"{name}_quarantine", STORED_SCHEMA)
    batches = stored_df.drop(FILE_COLUMN)
    if incoming_df is not None:
        existing_df = (
            get_raw_table(warehouse, name).read().unionByName(quarantine.read())
        )
        batches = batches.unionByName(
            to_stored_schema(
                null_safe_anti_join(incoming_df, existing_df, ["batch_id"])
            )
        )

    def check_no_missing_batches(written_df: DataFrame) -> None:
        missing_df = null_safe_anti_join(
            batches, written_df.unionByName(quarantine.read()), ["batch_id"]
        )
        if missing_row := missing_df.select("batch_id").first():
            raise RuntimeError(
                f"Compacting {table.path} would lose batch {missing_row.batch_id}."
            )

    # Caching would hold each split's JSON uncompressed, which takes gigabytes per task.
    compacted_df = checkpoint_as_table(_one_per_batch(batches), compression="zstd")
    is_malformed = F.col("payload_count").isNull()
    quarantine.append_new(
        compacted_df.filter(is_malformed).hint("rebalance"), ["batch_id"]
    )
    valid_df = compacted_df.filter(~is_malformed).hint("rebalance", LANDING_DATE)
    table.exchange(
        collect_file_paths(stored_df), valid_df, check=check_no_missing_batches
    )
    return union_with_label(
        {"kept": table.read(), "quarantined": quarantine.read()}, "outcome"
    )


def raw_compaction(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Compact both raw tables to one row per batch and a few files per landing date.

    The target tables are compacted; the source tables are only read, unless source and target are
    the same. Already compacted partitions are skipped. Batches that are not valid JSON arrays are
    quarantined with their raw text, and a file is only replaced once all its batches are verified
    to be in the new files. The result describes every stored batch after compaction.
    """
    warehouse = Warehouse(spark, target_dir)

    def compact_table(name: str) -> DataFrame:
        incoming_df = (
            None
            if warehouse.is_at(source_dir)
            else read_documents(spark, source_dir, name)
        )
        return compact(warehouse, name, incoming_df).selectExpr(
            f"'{name}' AS table_name",
            "batch_id",
            LANDING_DATE,
            "outcome",
            "copies_removed",
            "payload_count",
            "sha2(raw_json, 256) AS sha256",
        )

    return union_by_name(map_concurrently(spark, compact_table, RAW_TABLES))
