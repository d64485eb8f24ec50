"""Air-quality tables: one row per station and timestamp, plus the exploded nested collections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.functions.json_values import (
    json_indicator_map,
    json_node,
    json_number,
    json_text,
    json_whole,
)
from milieu.models.fields import (
    INGESTION_COLUMNS,
    PAYLOAD_VERSION,
    Field,
    calendar_day,
    local_time,
    moment,
    schema_from_fields,
    select_fields,
    extract_fields,
    utc_time,
)
from milieu.operators.latest import keep_latest
from milieu.operators.unnest import explode_batches
from milieu.runtime import repartition_for_explode

# Clean table columns in output order, with their JSON paths in the provider's payload.
FIELDS = (
    Field("station_id", "data.idx", json_whole),
    Field("dt", "data.time.v", json_whole),
    Field("dt_utc", "data.time.v", utc_time),
    Field("dt_paris", "data.time.v", local_time),
    Field("status", "status", json_text),
    Field("aqi", "data.aqi", json_whole),
    Field("dominent_pol", "data.dominentpol", json_text),
    Field("city_name", "data.city.name", json_text),
    Field("city_url", "data.city.url", json_text),
    Field("city_location", "data.city.location", json_text),
    Field("lat", "data.city.geo[0]", json_whole),
    Field("lon", "data.city.geo[1]", json_whole),
    Field("iaqi_co", "data.iaqi.co.v", json_whole),
    Field("iaqi_no2", "data.iaqi.no2.v", json_whole),
    Field("iaqi_o3", "data.iaqi.o3.v", json_whole),
    Field("iaqi_pm10", "data.iaqi.pm10.v", json_whole),
    Field("iaqi_pm25", "data.iaqi.pm25.v", json_whole),
    Field("iaqi_so2", "data.iaqi.so2.v", json_whole),
    Field("iaqi_temp", "data.iaqi.t.v", json_whole),
    Field("iaqi_humidity", "data.iaqi.h.v", json_whole),
    Field("iaqi_pressure", "data.iaqi.p.v", json_whole),
    Field("iaqi_wind", "data.iaqi.w.v", json_whole),
    Field("iaqi_wind_gust", "data.iaqi.wg.v", json_whole),
    Field("time_str", "data.time.s", json_text),
    Field("tz_offset", "data.time.tz", json_text),
    Field("time_iso", "data.time.iso", json_text),
)
COLUMNS = tuple(field.name for field in FIELDS)
KEYS = ("station_id", "dt")

# Fields omitted from the clean table: the unrounded coordinates, the true UTC timestamp (``dt``
# is in the station's local time) and the three nested collections.
DETAIL_FIELDS = (
    Field("latitude", "data.city.geo[0]", json_number),
    Field("longitude", "data.city.geo[1]", json_number),
    Field("measurement_time", "data.time.iso", moment),
    Field("indicators", "data.iaqi", json_node),
    Field("forecasts", "data.forecast.daily", json_node),
    Field("providers", "data.attributions", json_node),
)
STATION_ATTRIBUTES = (
    "city_name",
    "city_url",
    "latitude",
    "longitude",
    "aqi",
    "dominent_pol",
    "measurement_time",
)
ARRAY_COLUMNS = ("indicators", "forecasts", "providers")
_FORECAST_FIELDS = (
    Field("forecast_day", "day", calendar_day),
    Field("avg_value", "avg", json_whole),
    Field("max_value", "max", json_whole),
    Field("min_value", "min", json_whole),
)
PROVIDER_COLUMNS = ("source_name", "source_url", "source_logo")
_PROVIDERS_SCHEMA = "array<struct<name: string, url: string, logo: string>>"


def parse_payloads(
    raw: DataFrame, columns: Sequence[str] = COLUMNS, *, rounded: bool = True
) -> DataFrame:
    """Parse raw batches into one row per payload with ``INGESTION_COLUMNS``, keys and ``columns``.

    ``columns`` may include ``DETAIL_FIELDS``. Casting is lenient: non-numeric values become null,
    and an error envelope becomes a row of nulls. Measurements and coordinates are rounded to
    integers, as downstream consumers expect, unless ``rounded`` is false.
    """
    fields = [
        (
            field._replace(read=json_number)
            if not rounded and field.read is json_whole and field.name not in KEYS
            else field
        )
        for field in select_fields([*FIELDS, *DETAIL_FIELDS], [*columns, *KEYS])
    ]
    payloads = explode_batches(raw, schema_from_fields(fields))
    return payloads.select(*INGESTION_COLUMNS, *extract_fields(fields))


def deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Keep the latest payload per key. Error envelopes collapse into one row with null keys."""
    return keep_latest(payloads, KEYS, PAYLOAD_VERSION).drop(*INGESTION_COLUMNS)


def clean(
    raw: DataFrame, columns: Sequence[str] = COLUMNS, *, rounded: bool = True
) -> DataFrame:
    """Build the clean table from raw batches, optionally limited to the keys and ``columns``."""
    return deduplicate_payloads(parse_payloads(raw, columns, rounded=rounded))


def get_latest_per_station(
    raw: DataFrame, columns: Sequence[str] = STATION_ATTRIBUTES
) -> DataFrame:
    """Return ``idx`` and ``columns`` from the latest reading of each station."""
    payloads = parse_payloads(raw, columns).dropna(subset=KEYS)
    latest = keep_latest(payloads, ["station_id"], ["dt", *PAYLOAD_VERSION])
    return latest.selectExpr("station_id AS idx", *columns)


def explode_indicators(readings: DataFrame) -> DataFrame:
    """Explode readings into one row per indicator, adding ``iaqi_pollutant, iaqi_value``."""
    entries = F.col("indicators").try_cast("map<string, struct<v: variant>>")
    return (
        readings.select("*", F.explode(entries).alias("iaqi_pollutant", "entry"))
        .withColumn("iaqi_value", json_number("entry.v"))
        .drop("indicators", "entry")
    )


def explode_forecasts(readings: DataFrame, *, outer: bool = False) -> DataFrame:
    """Explode forecasts into one row per pollutant and day. ``outer`` keeps rows with none."""
    explode = F.inline_outer if outer else F.inline
    daily_forecasts = F.expr(
        f"""flatten(transform(
              map_entries(try_cast(forecasts AS map<string, array<{schema_from_fields(_FORECAST_FIELDS)}>>)),
              series -> transform(coalesce(series.value, array()), (entry, at) ->
                struct(series.key AS forecast_pollutant, at AS forecast_pos, entry AS entry))))"""
    )
    return (
        readings.select("*", explode(daily_forecasts))
        .select("*", *extract_fields(_FORECAST_FIELDS, "entry"))
        .drop("forecasts", "entry")
    )


def explode_providers(readings: DataFrame) -> DataFrame:
    """Explode readings into one row per attributed provider, adding ``PROVIDER_COLUMNS``."""
    entries = F.col("providers").try_cast(_PROVIDERS_SCHEMA)
    return readings.select("*", F.inline(entries).alias(*PROVIDER_COLUMNS)).drop(
        "providers"
    )


def flatten_station_details(stations: DataFrame) -> DataFrame:
    """Explode the ``ARRAY_COLUMNS`` of each station into one row per combination of entries.

    Expects the output of ``get_latest_per_station``. The collections are exploded in place, as
    joining them back by station would need three more shuffles. Entries are cast before the
    explode multiplies the rows.
    """
    typed_stations = repartition_for_explode(stations, "idx").withColumns(
        {
            "indicators": json_indicator_map("indicators", keep_bare=True),
            "providers": F.col("providers").try_cast(_PROVIDERS_SCHEMA),
        }
    )
    return explode_forecasts(typed_stations, outer=True).select(
        *(name for name in stations.columns if name not in ARRAY_COLUMNS),
        F.explode_outer("indicators").alias("iaqi_pollutant", "iaqi_value"),
        "forecast_pollutant",
        *(field.name for field in _FORECAST_FIELDS),
        F.inline_outer("providers").alias(*PROVIDER_COLUMNS),
    )
