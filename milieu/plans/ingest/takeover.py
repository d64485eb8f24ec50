"""Incremental loads into an existing warehouse populated by another tool."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.models import water
from milieu.operators.joins import null_safe_join
from milieu.operators.unions import union_with_label
from milieu.operators.unnest import parse_batch_payloads
from milieu.plans.datasets import read_city_tables
from milieu.plans.ingest.landing import land_polls
from milieu.plans.water.loading import WATER_TABLE, get_water_sink
from milieu.runtime import checkpoint, map_concurrently
from milieu.sources.inputs import RAW_SCHEMA, RAW_TABLES, read_documents
from milieu.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_ITEM_KEYS = ("table_name", "item")


def _read_stored_items(warehouse: Warehouse) -> DataFrame:
    """Read every stored row as a plain Parquet reader would, labeled with its batch id or city."""
    items_by_table = {}
    for name in RAW_TABLES:
        raw = warehouse.table(name, RAW_SCHEMA).read()
        payload_count = F.coalesce(
            F.array_size(parse_batch_payloads(raw)), F.lit(0)
        ).alias("payloads")
        items_by_table[name] = raw.select(
            F.col("batch_id").cast("string").alias("item"), payload_count
        )
    samples = warehouse.table(WATER_TABLE, water.SCHEMA).read()
    items_by_table[WATER_TABLE] = samples.selectExpr(
        "CITY_NAME AS item", "int(CONFORMITE_BACT <=> 'N') AS bact_failed"
    )
    return union_with_label(items_by_table, "table_name")


def append_new_inputs(source_dir: str, warehouse: Warehouse) -> dict[str, int]:
    """Append new polls and archives to the warehouse and return the rows written per table."""
    spark = warehouse.spark

    def append_to_table(name: str) -> int:
        if name != WATER_TABLE:
            responses = read_documents(spark, source_dir, "api_responses")
            return land_polls(responses, name.removesuffix("_raw"), warehouse).polls
        sink = get_water_sink(warehouse, ["archive_id"])
        part_id = sink.table.next_part()
        new_archives = sink.unseen(
            read_documents(spark, source_dir, "water_archives"), part_id
        )
        return sink.load(new_archives, part_id, *read_city_tables(spark, source_dir))

    table_names = (*RAW_TABLES, WATER_TABLE)
    return dict(zip(table_names, map_concurrently(spark, append_to_table, table_names)))


def warehouse_takeover(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    runs: int = 1,
) -> DataFrame:
    """Append new polls and archives to tables written by another tool, and reconcile row counts.

    The target may contain ``weather_raw``, ``air_raw`` and ``water_clean`` as plain Parquet, with
    the columns in any order. The result has before and after row counts per batch or city, along
    with the number of payloads or failed bacterial tests. Set ``runs`` above 1 to verify that the
    load is idempotent.
    """
    warehouse = Warehouse(spark, target_dir)
    before_df = checkpoint(
        _read_stored_items(warehouse)
        .groupBy(*_ITEM_KEYS)
        .agg(F.count("*").alias("rows_before"))
    )
    for run_number in range(1, runs + 1):
        log.info(
            "Rows written in run %d: %s",
            run_number,
            append_new_inputs(source_dir, warehouse),
        )
    sum_aggs = [F.sum(name).alias(name) for name in ("payloads", "bact_failed")]
    after_df = (
        _read_stored_items(warehouse)
        .groupBy(*_ITEM_KEYS)
        .agg(F.count("*").alias("rows_after"), *sum_aggs)
    )
    return null_safe_join(before_df, after_df, _ITEM_KEYS, "full").fillna(
        0, ["rows_before", "rows_after"]
    )
