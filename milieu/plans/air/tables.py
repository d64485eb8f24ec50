"""Full and incremental loads of the clean air table, and tables flattened from its nested data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.models import air
from milieu.plans.datasets import air_readings
from milieu.plans.increments import (
    RUN_CUTOFFS,
    get_candidate_partitions,
    get_readings_table,
    overwrite_readings,
    split_into_runs,
    with_partition_day,
)
from milieu.runtime import cached
from milieu.sources.coverage import covering
from milieu.sources.inputs import read_documents
from milieu.sources.warehouse import Warehouse


def rebuild_air(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean ``raw`` and overwrite ``air_clean`` with the result."""
    return overwrite_readings(warehouse, "air_clean", air.clean(raw))


def air_clean(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed air-quality table: one row per station and measurement time.

    The last delivered payload is kept for each key. A failed run leaves the previous table intact.
    """
    warehouse = Warehouse(spark, target_dir)
    with covering(warehouse, "air_clean", source_dir, "air_raw"):
        return rebuild_air(read_documents(spark, source_dir, "air_raw"), warehouse)


def append_air(raw: DataFrame, warehouse: Warehouse, run_number: int) -> DataFrame:
    """Run one incremental load, appending the readings in ``raw`` that are not yet stored."""
    readings = air.deduplicate_payloads(with_partition_day(air.parse_payloads(raw)))
    with cached(readings.withColumn("load_run", F.lit(run_number))) as incoming_df:
        table = get_readings_table(warehouse, "air_incremental", incoming_df)
        table.append_new(
            incoming_df, air.KEYS, get_candidate_partitions(table, incoming_df)
        )
    return table.read().selectExpr(*air.COLUMNS, "load_run")


def air_incremental(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    cutoffs: Sequence[str] = RUN_CUTOFFS,
) -> DataFrame:
    """Load air readings incrementally, appending only new (station, measurement time) keys.

    Batches are split into runs at ``cutoffs`` by ingestion time and loaded in that order.
    ``load_run`` records which run inserted each row.
    """
    warehouse = Warehouse(spark, target_dir)
    raw = read_documents(spark, source_dir, "air_raw")
    for run_number, batches in split_into_runs(raw, "ingested_at", cutoffs):
        stored_df = append_air(batches, warehouse, run_number)
    return stored_df


def dim_station(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the air station dimension, with exact coordinates and the latest measurement."""
    stations = air.get_latest_per_station(read_documents(spark, source_dir, "air_raw"))
    return Warehouse(spark, target_dir).replace("dim_station", stations)


def air_detail(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the flattened detail table from each station's latest reading.

    The table has one row per combination of that reading's indicators, forecasts and providers.
    An empty array is treated as a single entry of nulls.
    """
    raw = read_documents(spark, source_dir, "air_raw")
    latest_df = air.get_latest_per_station(
        raw, [*air.STATION_ATTRIBUTES, *air.ARRAY_COLUMNS]
    )
    return Warehouse(spark, target_dir).replace(
        "air_detail", air.flatten_station_details(latest_df)
    )


def pollutants_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per air reading and indicator, without rounding or filtering by key."""
    return air.explode_indicators(
        air_readings(spark, source_dir, "indicators")
    ).selectExpr(
        "station_id AS idx", "dt", "iaqi_pollutant AS pollutant", "iaqi_value AS value"
    )


def forecast_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the daily forecasts of each air reading, by pollutant and day."""
    return air.explode_forecasts(
        air_readings(spark, source_dir, "forecasts")
    ).selectExpr(
        "station_id AS idx",
        "dt",
        "forecast_pollutant AS pollutant",
        "forecast_pos AS pos",
        "forecast_day AS jour",
        "avg_value",
        "max_value",
        "min_value",
    )


def attributions_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the data providers credited by each air reading, including duplicates."""
    return air.explode_providers(
        air_readings(spark, source_dir, "providers")
    ).selectExpr("station_id AS idx", "dt", *air.PROVIDER_COLUMNS)


def station_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each station's data providers and the period over which each is credited."""
    return (
        attributions_long(spark, source_dir)
        .distinct()
        .groupBy("idx", *air.PROVIDER_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
    )
