"""Streaming views of air quality and weather for each requested city."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.bands import UNHEALTHY_AQI_THRESHOLD, BANDS, aqi_band
from milieu.functions.clock import HOUR
from milieu.models.responses import RESPONSE_KEYS, USABLE
from milieu.models.snapshots import POLL_KEYS, parse_responses
from milieu.operators.joins import null_safe_join, null_safe_semi_join
from milieu.operators.latest import keep_latest
from milieu.operators.ordered import SLICE_COLUMN, with_lag_and_lead, with_range_slices
from milieu.operators.unions import union_by_name
from milieu.runtime import cached, run_concurrently
from milieu.sources.warehouse import Table, Warehouse
from milieu.streaming.runner import InputStreamRunner
from milieu.streaming.windows import (
    EVENT_HOUR,
    to_event_hour,
    get_hourly_table,
    maintain_window_aggregates,
    with_request_hour,
)

_BAND_STARTS_SCHEMA = f"""city string, batch_id bigint, aqi double, previous_band string,
    band string, worsened boolean, {EVENT_HOUR} bigint"""


def _read_usable_responses(runner: InputStreamRunner, *feeds: str) -> DataFrame:
    responses = parse_responses(
        runner.read(), feeds, ("aqi", "temperature", "wind_speed")
    )
    return responses.filter(F.col("outcome") == USABLE)


def stream_latest_conditions(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest temperature and air quality index for each city.

    The state is one row per city. Failed responses, null readings and older responses never
    overwrite a value.
    """
    warehouse = Warehouse(spark, target_dir)
    runner = InputStreamRunner(source_dir, "api_responses", warehouse)
    conditions = (
        _read_usable_responses(runner, "weather", "air")
        .selectExpr(
            "city",
            "nvl2(temperature, struct(batch_id, temperature), NULL) AS weather",
            "nvl2(aqi, struct(batch_id, aqi), NULL) AS air",
        )
        .groupBy("city")
        .agg(F.max("weather").alias("weather"), F.max("air").alias("air"))
        .dropna(how="all", subset=["weather", "air"])
        .selectExpr(
            "city",
            "weather.temperature",
            "weather.batch_id AS weather_batch_id",
            "air.aqi",
            "air.batch_id AS air_batch_id",
        )
        .withColumn("band", aqi_band(F.col("aqi")))
    )
    table = warehouse.parted("latest_conditions", conditions.schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.replace(batch_df)

    runner.run(
        conditions, process_batch, "latest_conditions", interval, mode="complete"
    )
    return table.read()


def stream_aqi_windows(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain per-city air quality statistics over three-hour windows that slide hourly."""
    runner = InputStreamRunner(
        source_dir, "api_responses", Warehouse(spark, target_dir)
    )
    records = (
        _read_usable_responses(runner, "air")
        .select(*RESPONSE_KEYS, "started_at", "aqi")
        .dropna(subset="aqi")
    )
    aggregations = {
        "records": F.count("*"),
        "aqi_mean": F.avg("aqi"),
        "aqi_max": F.max("aqi"),
        "bad_records": F.count_if(F.col("aqi") > UNHEALTHY_AQI_THRESHOLD),
    }
    window_options = {"length": 3 * HOUR, "step": HOUR, "name": "aqi_windows"}
    return maintain_window_aggregates(
        runner, records, ["city"], aggregations, interval=interval, **window_options
    )


def _join_responses(responses: DataFrame, tolerance: str) -> DataFrame:
    weather = responses.filter("feed = 'weather'").alias("weather")
    same_poll = [
        F.col(f"air.{key}") == F.col(f"weather.{key}")
        for key in (EVENT_HOUR, *POLL_KEYS)
    ]
    within_tolerance = F.expr(
        f"abs(air.started_at - weather.started_at) <= {tolerance}"
    )
    return (
        responses.filter("feed = 'air'")
        .alias("air")
        .join(weather, [*same_poll, within_tolerance], "left")
        .selectExpr(
            *(f"air.{name}" for name in (EVENT_HOUR, *POLL_KEYS, "started_at", "aqi")),
            "weather.feed IS NOT NULL AS has_weather",
            "weather.temperature",
            "weather.wind_speed",
        )
    )


def stream_air_weather_join(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
    max_apart: int = 600,
) -> DataFrame:
    """Left join air records to weather from the same poll and city within ``max_apart`` seconds.

    Spark's stream-stream outer join would buffer unmatched records until the watermark passes, and
    drop matches that arrive later. Instead, both sides are stored in a log partitioned by hour, and
    the join is recomputed for the polls and cities in each micro-batch. Weather rows are replicated
    to every hourly partition within the tolerance.
    """
    warehouse = Warehouse(spark, target_dir)
    runner = InputStreamRunner(source_dir, "api_responses", warehouse)
    tolerance = f"INTERVAL '{max_apart}' SECOND"
    candidate_hours = F.sequence(
        *(to_event_hour(F.expr(f"started_at {sign} {tolerance}")) for sign in "-+")
    )
    common_columns = (*RESPONSE_KEYS, "started_at", EVENT_HOUR)
    air = with_request_hour(_read_usable_responses(runner, "air")).select(
        *common_columns, "aqi"
    )
    weather = (
        _read_usable_responses(runner, "weather")
        .withColumn(EVENT_HOUR, F.explode(candidate_hours))
        .select(*common_columns, "temperature", "wind_speed")
    )
    responses = union_by_name([air, weather])
    log_table = get_hourly_table(warehouse, "air_weather_answers", responses)
    joined_table = get_hourly_table(
        warehouse, "air_weather", _join_responses(log_table.read([]), tolerance)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.dropDuplicates([*RESPONSE_KEYS, EVENT_HOUR])
        ) as deduped_df:
            hours = log_table.partitions_of(deduped_df)
            join_keys = [EVENT_HOUR, *POLL_KEYS]
            log_table.append_new(deduped_df, [*RESPONSE_KEYS, EVENT_HOUR], hours)
            affected_df = null_safe_semi_join(
                log_table.read(hours), deduped_df, join_keys
            )
            joined_table.redo(
                deduped_df, _join_responses(affected_df, tolerance), join_keys, hours
            )

    runner.run(responses, process_batch, "air_weather", interval)
    return joined_table.read().drop(EVENT_HOUR)


def _find_band_starts(records: DataFrame, opening_bands: DataFrame) -> DataFrame:
    """Return the records that start a new band, given each city's ``opening_band``, if any."""
    sliced = with_range_slices(records, ["city"], ["batch_id"])
    lagged = with_lag_and_lead(
        sliced, ["city"], "batch_id", F.col(SLICE_COLUMN), ["band"]
    )
    severity = partial(F.array_position, F.lit(list(BANDS)))
    return (
        null_safe_join(lagged, opening_bands, ["city"], "left")
        .withColumn("previous_band", F.coalesce("previous.band", "opening_band"))
        .filter("band IS DISTINCT FROM previous_band")
        .withColumn(
            "worsened", severity(F.col("band")) > severity(F.col("previous_band"))
        )
    )


class _BandHistory:
    """State tables for band change alerts. Each step of ``add`` is idempotent across restarts."""

    def __init__(self, warehouse: Warehouse, records: DataFrame) -> None:
        self.starts = warehouse.table("band_changes", _BAND_STARTS_SCHEMA, EVENT_HOUR)
        self._records = get_hourly_table(warehouse, "aqi_records", records)
        self._last_polls = warehouse.table(
            "aqi_hours", f"{EVENT_HOUR} bigint, batch_id bigint"
        )
        self._last_bands = warehouse.table(
            "last_bands", records.select(*POLL_KEYS, "band").schema
        )

    def add(self, records: DataFrame) -> None:
        """Append deduplicated records and recompute each city from its oldest new record."""
        (min_batch_id,) = records.agg(F.min("batch_id")).first()
        if min_batch_id is None:
            return
        last_polls = records.groupBy(EVENT_HOUR).agg(
            F.max("batch_id").alias("batch_id")
        )
        run_concurrently(
            records.sparkSession,
            lambda: self._records.append_new(records, POLL_KEYS),
            lambda: self._merge_last(self._last_polls, last_polls, EVENT_HOUR),
        )
        hours = self.starts.partitions_of(
            self._last_polls.read().filter(f"batch_id >= {min_batch_id}")
        )
        city_cutoffs = records.groupBy("city").agg(F.min("batch_id").alias("since"))

        def filter_affected(df: DataFrame) -> DataFrame:
            return (
                null_safe_join(df, city_cutoffs, ["city"])
                .filter("batch_id >= since")
                .drop("since")
            )

        def recompute_starts(old_starts: DataFrame) -> DataFrame:
            # The opening band is the next change's previous_band, or else the city's latest band.
            previous_bands = old_starts.selectExpr(
                "city", "previous_band AS band", "0 AS last", "batch_id"
            )
            candidates = previous_bands.unionByName(
                self._last_bands.read().withColumn("last", F.lit(1))
            )
            opening_band = F.min_by("band", F.struct("last", "batch_id")).alias(
                "opening_band"
            )
            opening_bands = candidates.groupBy("city").agg(opening_band)
            return _find_band_starts(
                filter_affected(self._records.read(hours)), opening_bands
            )

        self.starts.update(filter_affected, recompute_starts, POLL_KEYS, hours)
        self._merge_last(self._last_bands, records, "city")

    @staticmethod
    def _merge_last(table: Table, df: DataFrame, key: str) -> None:
        table.merge(df, [key], partial(keep_latest, keys=[key], version=["batch_id"]))


def stream_band_changes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Emit an alert whenever a city's air quality moves into another colour band.

    A late record can add or retract subsequent alerts. Each micro-batch therefore recomputes its
    cities from their oldest new record onwards, reading only the hourly partitions that contain
    those polls.
    """
    runner = InputStreamRunner(
        source_dir, "api_responses", Warehouse(spark, target_dir)
    )
    records = (
        with_request_hour(_read_usable_responses(runner, "air"))
        .select(*POLL_KEYS, "aqi", aqi_band(F.col("aqi")).alias("band"), EVENT_HOUR)
        .dropna(subset=["batch_id", "aqi"])
    )
    history = _BandHistory(runner.warehouse, records)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.dropDuplicates(list(POLL_KEYS))) as deduped_df:
            history.add(deduped_df)

    runner.run(records, process_batch, "band_changes", interval)
    return history.starts.read().dropna(subset="previous_band").drop(EVENT_HOUR)
