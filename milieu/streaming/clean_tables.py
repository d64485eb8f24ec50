"""Streaming jobs that maintain the clean weather, air and water tables.

These tables accept arbitrarily late data, so they use no watermark or state store. The target
table holds the state, and each micro-batch rewrites only the files in which it changes a row.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milieu.models import air, water, weather
from milieu.models.fields import PAYLOAD_VERSION
from milieu.operators.latest import keep_latest
from milieu.operators.names import build_substring_lookup
from milieu.plans.datasets import read_city_tables
from milieu.plans.increments import (
    upsert_readings,
    get_readings_table,
    with_partition_day,
)
from milieu.plans.water.loading import LOAD_AUDIT_SCHEMA, ArchiveSink
from milieu.plans.weather.tables import quarantine_rejects
from milieu.runtime import cached, checkpoint_as_table
from milieu.sources.warehouse import Warehouse
from milieu.streaming.runner import InputStreamRunner


def stream_weather_clean(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Stream upserts into the clean weather table. Older batches never overwrite newer revisions."""
    warehouse = Warehouse(spark, target_dir)
    runner = InputStreamRunner(source_dir, "weather_raw", warehouse)
    parsed_df = with_partition_day(weather.type_payloads(runner.read()))
    table = get_readings_table(
        warehouse, "weather_live", weather.filter_accepted(parsed_df)
    )
    deduplicate = partial(keep_latest, keys=weather.KEYS, version=PAYLOAD_VERSION)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(weather.get_latest_and_rejected(batch_df)) as payloads_df:
            quarantine_rejects(payloads_df, warehouse)
            upsert_readings(
                table, weather.filter_accepted(payloads_df), weather.KEYS, deduplicate
            )

    runner.run(parsed_df, process_batch, "weather_live", interval)
    return table.read().selectExpr(*weather.COLUMNS)


def stream_air_clean(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Stream upserts into the clean air table, deduplicating to the latest row per key."""
    warehouse = Warehouse(spark, target_dir)
    runner = InputStreamRunner(source_dir, "air_raw", warehouse)
    parsed_df = with_partition_day(air.parse_payloads(runner.read()))
    table = get_readings_table(warehouse, "air_live", parsed_df)
    deduplicate = partial(keep_latest, keys=air.KEYS, version=PAYLOAD_VERSION)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(deduplicate(batch_df)) as payloads_df:
            upsert_readings(table, payloads_df, air.KEYS, deduplicate)

    runner.run(parsed_df, process_batch, "air_live", interval)
    return table.read().selectExpr(*air.COLUMNS)


def stream_water_archives(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Append the samples for monitored cities from each incoming archive, exactly once.

    The outcome of every archive, including unreadable ones, is recorded in ``water_live_audit``.
    """
    warehouse = Warehouse(spark, target_dir)
    sink = ArchiveSink(
        warehouse.parted("water_live", f"archive_id bigint, {water.SCHEMA}"),
        warehouse.parted("water_live_audit", LOAD_AUDIT_SCHEMA),
        ["archive_id"],
    )
    cities_df, aliases_df = read_city_tables(spark, source_dir)
    substring_lookup_df = checkpoint_as_table(build_substring_lookup(cities_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_archives_df = sink.unseen(batch_df, batch_id).dropDuplicates(["archive_id"])
        sink.load(new_archives_df, batch_id, substring_lookup_df, aliases_df)

    runner = InputStreamRunner(source_dir, "water_archives", warehouse)
    runner.run(runner.read(), process_batch, "water_live", interval)
    return sink.table.read()
