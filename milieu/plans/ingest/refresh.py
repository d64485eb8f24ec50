"""Half-hourly job that lands new responses and rebuilds the clean tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import utc_now, timestamp_ntz_literal
from milieu.operators.unions import union_with_label, union_by_name
from milieu.plans.air.tables import rebuild_air
from milieu.plans.ingest.landing import LandingResult, land_polls
from milieu.plans.weather.tables import rebuild_weather
from milieu.runtime import map_concurrently, create_single_row
from milieu.sources import paths
from milieu.sources.coverage import covering
from milieu.sources.inputs import read_documents, read_input, table_path
from milieu.sources.warehouse import Warehouse

_REBUILD_FUNCTIONS = {"weather": rebuild_weather, "air": rebuild_air}


def scheduled_refresh(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Land new weather and air polls, then rebuild both clean tables from the full history.

    The history consists of any raw tables in the source directory, which are only read, plus the
    polls landed in the target by this and earlier runs. Every stage is idempotent, so an
    interrupted run can be restarted. Each run, successful or not, appends a row to
    ``refresh_runs``. The result has one row per clean reading, with the temperature or air quality
    index as ``measure``.
    """
    warehouse = Warehouse(spark, target_dir)
    responses = read_documents(spark, source_dir, "api_responses")
    landing_results: dict[str, LandingResult] = {}

    def read_source_history(
        feed: str, reader: Callable[..., DataFrame]
    ) -> list[DataFrame]:
        path = table_path(source_dir, f"{feed}_raw")
        has_source_history = not warehouse.is_at(source_dir) and paths.exists(
            spark, path
        )
        return [reader(spark, source_dir, f"{feed}_raw")] if has_source_history else []

    def land_feed(feed: str) -> None:
        landing_results[feed] = land_polls(
            responses, feed, warehouse, *read_source_history(feed, read_input)
        )

    def rebuild_clean_table(feed: str) -> DataFrame:
        with covering(warehouse, f"{feed}_clean", warehouse.root, f"{feed}_raw"):
            history = [
                landing_results[feed].table.read(),
                *read_source_history(feed, read_documents),
            ]
            return _REBUILD_FUNCTIONS[feed](union_by_name(history), warehouse)

    started_at, succeeded = utc_now(), False
    try:
        map_concurrently(spark, land_feed, _REBUILD_FUNCTIONS)
        weather_df, air_df = map_concurrently(
            spark, rebuild_clean_table, _REBUILD_FUNCTIONS
        )
        succeeded = True
    finally:
        usable_count = sum(result.payloads for result in landing_results.values())
        run_df = create_single_row(
            spark,
            started_at=timestamp_ntz_literal(started_at),
            status=F.lit(int(succeeded)),
            duration_seconds=F.lit((utc_now() - started_at).total_seconds()),
            usable_responses=F.lit(usable_count).cast("bigint"),
        )
        warehouse.table("refresh_runs", run_df.schema).append(run_df)

    readings_by_feed = {
        "weather": weather_df.selectExpr(
            "city_id AS source_id", "dt", "city_name", "temperature AS measure"
        ),
        "air": air_df.selectExpr(
            "station_id AS source_id", "dt", "city_name", "double(aqi) AS measure"
        ),
    }
    return union_with_label(readings_by_feed, "feed")
