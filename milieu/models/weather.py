"""Weather table: one strictly typed row per location and measurement time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.json_values import (
    has_non_numeric_value,
    json_number,
    json_source,
    json_text,
    json_type,
    json_whole,
)
from milieu.models.fields import (
    INGESTION_COLUMNS,
    PAYLOAD_VERSION,
    Field,
    local_time,
    schema_from_fields,
    select_fields,
    extract_fields,
    utc_time,
)
from milieu.operators.latest import keep_latest
from milieu.operators.unnest import explode_batches

# Clean table columns in output order, with their JSON paths in the provider's payload.
FIELDS = (
    Field("dt", "dt", json_whole),
    Field("dt_utc", "dt", utc_time),
    Field("dt_utc_plus2", "dt", local_time),
    Field("latitude", "coord.lat", json_number),
    Field("longitude", "coord.lon", json_number),
    Field("weather_id", "weather[0].id", json_whole),
    Field("weather_main", "weather[0].main", json_text),
    Field("weather_description", "weather[0].description", json_text),
    Field("weather_icon", "weather[0].icon", json_text),
    Field("temperature", "main.temp", json_number),
    Field("feels_like", "main.feels_like", json_number),
    Field("temp_min", "main.temp_min", json_number),
    Field("temp_max", "main.temp_max", json_number),
    Field("pressure", "main.pressure", json_whole),
    Field("humidity", "main.humidity", json_whole),
    Field("sea_level", "main.sea_level", json_whole),
    Field("ground_level", "main.grnd_level", json_whole),
    Field("visibility", "visibility", json_whole),
    Field("wind_speed", "wind.speed", json_number),
    Field("wind_deg", "wind.deg", json_whole),
    Field("rain_1h", "rain.1h", json_number),
    Field("rain_3h", "rain.3h", json_number),
    Field("cloudiness", "clouds.all", json_whole),
    Field("sys_type", "sys.type", json_whole),
    Field("sys_id", "sys.id", json_whole),
    Field("country", "sys.country", json_text),
    Field("sunrise", "sys.sunrise", utc_time),
    Field("sunset", "sys.sunset", utc_time),
    Field("timezone_offset", "timezone", json_whole),
    Field("city_id", "id", json_whole),
    Field("city_name", "name", json_text),
    Field("status_code", "cod", json_whole),
    Field("base_source", "base", json_text),
)
COLUMNS = tuple(field.name for field in FIELDS)
KEYS = ("city_id", "dt")
LOCATION_ATTRIBUTES = (
    "city_name",
    "country",
    "latitude",
    "longitude",
    "timezone_offset",
)
QUARANTINE_SCHEMA = "batch_id bigint, pos int, rejected_payload string"

# Fields that must be numeric. The two timestamp columns derived from ``dt`` need no extra check.
_NUMERIC_FIELDS = tuple(
    field
    for field in FIELDS
    if field.read is not json_text and field.name not in ("dt_utc", "dt_utc_plus2")
)


def _has_type_violation() -> Column:
    return has_non_numeric_value(*(field.node() for field in _NUMERIC_FIELDS))


def type_payloads(raw: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Parse raw batches into one row per payload with ``INGESTION_COLUMNS``, keys and ``columns``.

    Also adds ``rejected_payload``, which holds the payload's original values as JSON if a numeric
    field contains a non-numeric value.
    """
    fields = select_fields(FIELDS, [*columns, *KEYS])
    return explode_batches(raw, schema_from_fields([*fields, *_NUMERIC_FIELDS])).select(
        *INGESTION_COLUMNS,
        *extract_fields(fields),
        F.when(_has_type_violation(), json_source("payload")).alias("rejected_payload"),
    )


def filter_accepted(payloads: DataFrame) -> DataFrame:
    """Keep the payloads that passed type validation."""
    return payloads.filter("rejected_payload IS NULL").drop("rejected_payload")


def get_rejected(payloads: DataFrame) -> DataFrame:
    """Return the distinct payloads that failed type validation, in ``QUARANTINE_SCHEMA``."""
    rejected = payloads.filter("rejected_payload IS NOT NULL")
    return rejected.select(*PAYLOAD_VERSION, "rejected_payload").distinct()


def get_latest_accepted(payloads: DataFrame) -> DataFrame:
    """Return the latest accepted payload per key, without the ``INGESTION_COLUMNS``."""
    return keep_latest(filter_accepted(payloads), KEYS, PAYLOAD_VERSION).drop(
        *INGESTION_COLUMNS
    )


def get_latest_and_rejected(payloads: DataFrame) -> DataFrame:
    """Return the latest accepted payload per key and all rejected payloads, using one shuffle."""
    reject_key = F.when(
        F.col("rejected_payload").isNotNull(), F.concat_ws(":", *PAYLOAD_VERSION)
    )
    latest = keep_latest(
        payloads.withColumn("_apart", reject_key), [*KEYS, "_apart"], PAYLOAD_VERSION
    )
    return latest.drop("_apart")


def clean(raw: DataFrame, columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Build the clean table from raw batches, optionally limited to the keys and ``columns``."""
    return get_latest_accepted(type_payloads(raw, columns))


def find_type_violations(raw: DataFrame) -> DataFrame:
    """Return one row per value that fails type validation, with its JSON type and text."""
    map_args = ", ".join(f"'{field.name}', {field.node()}" for field in _NUMERIC_FIELDS)
    return (
        explode_batches(raw, schema_from_fields(_NUMERIC_FIELDS))
        .filter(_has_type_violation())
        .selectExpr(
            *PAYLOAD_VERSION, f"explode(map({map_args})) AS (column_name, node)"
        )
        .filter(has_non_numeric_value("node"))
        .select(
            *PAYLOAD_VERSION,
            "column_name",
            json_type("node").alias("json_type"),
            json_source("node").alias("bad_value"),
        )
        .distinct()
    )


def get_latest_locations(clean_readings: DataFrame) -> DataFrame:
    """Return one row per location, with the attributes from its latest reading."""
    readings = clean_readings.dropna(subset=KEYS)
    return keep_latest(readings, ["city_id"], ["dt"]).select(
        "city_id", *LOCATION_ATTRIBUTES
    )
