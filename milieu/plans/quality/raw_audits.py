"""Audits of raw-table data quality issues that are not visible in the clean tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.models import air, weather
from milieu.models.fields import PAYLOAD_VERSION
from milieu.operators.json_shapes import count_shapes, extract_leaves, explode_shapes
from milieu.operators.unions import union_with_label
from milieu.operators.unnest import explode_batches
from milieu.sources.inputs import read_documents

DEFAULT_ERROR_MESSAGE = "Status not OK"


def _first_and_last_seen(first_column: str, last_column: str) -> tuple[Column, Column]:
    return F.min(first_column).alias("first_seen"), F.max(last_column).alias(
        "last_seen"
    )


def weather_type_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each raw weather value that causes its payload to be quarantined, with its location."""
    return weather.find_type_violations(
        read_documents(spark, source_dir, "weather_raw")
    )


def air_error_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the provider error responses that were ingested into the raw air table."""
    # Only JSON strings cast to binary, so this type avoids copying the data of valid payloads.
    envelope_schema = "struct<status: string, message: string, data: binary>"
    return (
        explode_batches(read_documents(spark, source_dir, "air_raw"), envelope_schema)
        .filter("payload.status IS DISTINCT FROM 'ok'")
        .selectExpr(
            "*",
            "payload.status",
            f"coalesce(payload.message, '{DEFAULT_ERROR_MESSAGE}') AS message",
            "string(payload.data) AS detail",
        )
        .drop("payload")
        .distinct()
        .groupBy("status", "message", "detail")
        .agg(
            F.count("*").alias("payloads"),
            F.count_distinct("batch_id").alias("batches"),
            *_first_and_last_seen("ingested_at", "ingested_at"),
        )
    )


def payload_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the JSON paths and types in each feed, and when each was first and last seen.

    No schema is assumed. Payloads are counted by shape, so only distinct shapes are traversed.
    """
    shape_counts = {
        feed: count_shapes(
            explode_shapes(read_documents(spark, source_dir, f"{feed}_raw"))
        )
        for feed in ("weather", "air")
    }
    return (
        union_with_label(shape_counts, "feed")
        .select("*", F.inline(extract_leaves(F.col("shape"))))
        .groupBy("feed", "json_path", "json_type")
        .agg(
            F.sum("payloads").alias("payloads"),
            *_first_and_last_seen("first_seen", "last_seen"),
        )
    )


def reading_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find temperature and AQI readings that were redelivered with a different value."""
    weather_raw = read_documents(spark, source_dir, "weather_raw")
    weather_payloads = weather.type_payloads(weather_raw, ["temperature"])
    air_payloads = air.parse_payloads(
        read_documents(spark, source_dir, "air_raw"), ["aqi"]
    )
    readings = {
        "weather": weather.filter_accepted(weather_payloads).selectExpr(
            *PAYLOAD_VERSION, "city_id AS source_id", "dt", "temperature AS value"
        ),
        "air": air_payloads.selectExpr(
            *PAYLOAD_VERSION, "station_id AS source_id", "dt", "double(aqi) AS value"
        ),
    }
    reading_keys = ["feed", "source_id", "dt"]
    version = F.struct(*PAYLOAD_VERSION)
    return (
        union_with_label(
            {feed: df.dropna().distinct() for feed, df in readings.items()}, "feed"
        )
        .groupBy(*reading_keys, "value")
        .agg(
            F.count("*").alias("times"),
            F.min(version).alias("first"),
            F.max(version).alias("last"),
        )
        .groupBy(*reading_keys)
        .agg(
            F.sum("times").alias("deliveries"),
            F.count("*").alias("distinct_values"),
            F.min_by("value", "first").alias("earliest_value"),
            F.max_by("value", "last").alias("latest_value"),
            (F.max("value") - F.min("value")).alias("spread"),
        )
        .filter("distinct_values > 1")
    )


def air_clock_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find key collisions that cause distinct air measurements to be lost in deduplication.

    ``dt`` is the station's local time, which repeats an hour when daylight saving time ends. Each
    row reports the number of distinct ``instants`` for one key, and the one delivered last.
    """
    payloads = air.parse_payloads(
        read_documents(spark, source_dir, "air_raw"), ["measurement_time"]
    )
    return (
        payloads.groupBy(*air.KEYS, "measurement_time")
        .agg(F.max(F.struct(*PAYLOAD_VERSION)).alias("version"))
        .dropna()
        .groupBy(*air.KEYS)
        .agg(
            F.count("*").alias("instants"),
            F.min("measurement_time").alias("first_instant"),
            F.max("measurement_time").alias("last_instant"),
            F.max_by("measurement_time", "version").alias("delivered_last"),
        )
        .filter("instants > 1")
    )
