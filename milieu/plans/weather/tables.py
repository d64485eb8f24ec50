"""Full and incremental loads of the clean weather table, and the location dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import WEEK, from_epoch, period_index
from milieu.models import weather
from milieu.models.fields import INGESTION_COLUMNS, PAYLOAD_VERSION
from milieu.operators.ordered import (
    SLICE_COLUMN,
    collapse_runs,
    with_lag_and_lead,
    with_range_slices,
    with_running_total,
)
from milieu.plans.datasets import weather_readings
from milieu.plans.increments import (
    RUN_CUTOFFS,
    upsert_readings,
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


def quarantine_rejects(parsed: DataFrame, warehouse: Warehouse) -> None:
    """Append payloads that failed type validation to ``weather_quarantine``, without duplicates."""
    table = warehouse.table("weather_quarantine", weather.QUARANTINE_SCHEMA)
    table.append_new(weather.get_rejected(parsed).hint("rebalance"), PAYLOAD_VERSION)


def rebuild_weather(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite ``weather_clean`` with the valid rows of ``raw``, parsing each batch once."""
    with cached(weather.get_latest_and_rejected(weather.type_payloads(raw))) as parsed:
        quarantine_rejects(parsed, warehouse)
        return overwrite_readings(
            warehouse,
            "weather_clean",
            weather.filter_accepted(parsed).drop(*INGESTION_COLUMNS),
        )


def weather_clean(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the typed weather table, with one row per location and measurement time.

    Payloads with a non-numeric value in a numeric field are quarantined first, then the latest
    delivered payload is kept for each key. A failed run leaves the previous table in place.
    """
    warehouse = Warehouse(spark, target_dir)
    with covering(warehouse, "weather_clean", source_dir, "weather_raw"):
        return rebuild_weather(
            read_documents(spark, source_dir, "weather_raw"), warehouse
        )


def append_weather(raw: DataFrame, warehouse: Warehouse, run_no: int) -> DataFrame:
    """Append the measurements in ``raw`` that are not stored yet, as one incremental run."""
    with cached(with_partition_day(weather.type_payloads(raw))) as parsed:
        quarantine_rejects(parsed, warehouse)
        rows = weather.get_latest_accepted(parsed).withColumn("load_run", F.lit(run_no))
        table = get_readings_table(warehouse, "weather_incremental", rows)
        table.append_new(rows, weather.KEYS, get_candidate_partitions(table, parsed))
    return table.read().selectExpr(*weather.COLUMNS, "load_run")


def weather_incremental(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    cutoffs: Sequence[str] = RUN_CUTOFFS,
) -> DataFrame:
    """Load the weather incrementally, appending new measurements and never updating stored ones.

    Batches are processed in ingestion order and split into runs at ``cutoffs``.
    ``load_run`` records the run that added each row.
    """
    warehouse = Warehouse(spark, target_dir)
    raw = read_documents(spark, source_dir, "weather_raw")
    for run_no, batches in split_into_runs(raw, "ingested_at", cutoffs):
        stored = append_weather(batches, warehouse, run_no)
    return stored


def _latest_with_first_run(rows: DataFrame) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in (*weather.KEYS, "first_run")
    ]
    return (
        rows.groupBy(*weather.KEYS)
        .agg(
            F.expr(
                f"max_by(struct({', '.join(value_columns)}), struct(batch_id, pos)) AS latest"
            ),
            F.min("first_run").alias("first_run"),
        )
        .select(*weather.KEYS, "latest.*", "first_run")
    )


def upsert_weather(raw: DataFrame, warehouse: Warehouse, run_no: int) -> DataFrame:
    """Upsert the new and revised measurements in ``raw``, as one incremental run."""
    with cached(
        with_partition_day(weather.get_latest_and_rejected(weather.type_payloads(raw)))
    ) as parsed:
        quarantine_rejects(parsed, warehouse)
        rows = weather.filter_accepted(parsed).withColumn("first_run", F.lit(run_no))
        table = get_readings_table(warehouse, "weather_merged", rows)
        upsert_readings(table, rows, weather.KEYS, _latest_with_first_run)
    return table.read().selectExpr(*weather.COLUMNS, "batch_id", "first_run")


def weather_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    cutoffs: Sequence[str] = RUN_CUTOFFS,
) -> DataFrame:
    """Upsert the weather incrementally, matching a full rebuild without rereading history.

    A row is replaced only by a later batch, so a late-arriving old batch cannot revert a revision.
    ``first_run`` records the run that inserted each key.
    """
    warehouse = Warehouse(spark, target_dir)
    with covering(warehouse, "weather_merged", source_dir, "weather_raw"):
        raw = read_documents(spark, source_dir, "weather_raw")
        for run_no, batches in split_into_runs(raw, "ingested_at", cutoffs):
            stored = upsert_weather(batches, warehouse, run_no)
    return stored


def dim_city(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the location dimension from each location's latest weather reading."""
    locations = weather.get_latest_locations(
        weather_readings(spark, source_dir, *weather.LOCATION_ATTRIBUTES)
    )
    return Warehouse(spark, target_dir).replace("dim_city", locations)


def build_location_history(readings: DataFrame) -> DataFrame:
    """Collapse each location's consecutive readings with equal attributes into one version row."""
    keys = ["city_id"]
    runs = collapse_runs(
        readings,
        keys,
        "dt",
        period_index("dt", WEEK),
        state=weather.LOCATION_ATTRIBUTES,
    )
    sliced = with_range_slices(runs, keys, ["run_start"])
    versions = with_running_total(sliced, keys, ["run_start"], F.lit(1), "version_no")
    return with_lag_and_lead(
        versions, keys, "run_start", F.col(SLICE_COLUMN), ["run_start"]
    ).select(
        "city_id",
        "version_no",
        *weather.LOCATION_ATTRIBUTES,
        from_epoch(F.col("run_start")).alias("valid_from"),
        from_epoch(F.col("next.run_start")).alias("valid_to"),
        F.col("run_length").alias("readings"),
    )


def dim_city_history(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each location's name, coordinates and UTC offset.

    A version is valid from its first reading until the next version starts. The current version
    has a null ``valid_to``.
    """
    versions = build_location_history(
        weather_readings(spark, source_dir, *weather.LOCATION_ATTRIBUTES)
    )
    return Warehouse(spark, target_dir).replace("dim_city_history", versions)
