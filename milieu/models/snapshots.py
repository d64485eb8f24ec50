"""Snapshots per poll and city: air records, weather/pollution bundles and their wide tables.

Payloads use the providers' own location names, so feeds are matched on the requested city.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.clock import format_iso_timestamp
from milieu.functions.json_values import (
    json_indicator_map,
    json_number,
    json_number_array,
    json_number_map,
    json_source,
    json_text,
    json_whole,
)
from milieu.functions.text import format_plain_decimal
from milieu.models.fields import Field, schema_from_fields
from milieu.models.responses import FEEDS, USABLE, with_outcome
from milieu.operators.profiling import WideTableSpec
from milieu.operators.unnest import discover_keys, map_to_columns
from milieu.runtime import checkpoint

POLL_KEYS = ("batch_id", "city")
# Values of the ``source`` column for the two providers.
AIR_SOURCE = "aqicn"
BUNDLE_SOURCE = "openweather"
# Map keys that always get a column, so consumers of the wide tables can rely on them.
KNOWN_INDICATORS = (
    "co",
    "dew",
    "h",
    "no2",
    "o3",
    "p",
    "pm10",
    "pm25",
    "so2",
    "t",
    "w",
    "wg",
)
KNOWN_COMPONENTS = ("co", "nh3", "no", "no2", "o3", "pm10", "pm2_5", "so2")

# Fields available in each feed's responses.
FEED_FIELDS = {
    "air": (
        Field("aqi", "data.aqi", json_number),
        Field("dominant_pollutant", "data.dominentpol", json_text),
        Field("station_time", "data.time.s", json_text),
        Field("station_offset", "data.time.tz", json_text),
        Field("station_name", "data.city.name", json_text),
        Field("station_url", "data.city.url", json_text),
        Field("station_geo", "data.city.geo", json_number_array),
        Field("pollutants", "data.iaqi", json_indicator_map),
        Field("attributions", "data.attributions", json_source),
        Field("forecast", "data.forecast", json_source),
    ),
    "weather": (
        Field("temperature", "main.temp", json_number),
        Field("feels_like", "main.feels_like", json_number),
        Field("humidity", "main.humidity", json_whole),
        Field("pressure", "main.pressure", json_whole),
        Field("wind_speed", "wind.speed", json_number),
        Field("wind_deg", "wind.deg", json_whole),
        Field("weather_main", "weather[0].main", json_text),
        Field("weather_description", "weather[0].description", json_text),
    ),
    "pollution": (
        Field("aqi_openweather", "list[0].main.aqi", json_whole),
        Field("components", "list[0].components", json_number_map),
    ),
}

# Fields required by the air records and by each of the two wide tables.
AIR_RECORD_FIELDS = tuple(field.name for field in FEED_FIELDS["air"])
AIR_METRICS = ("aqi", "dominant_pollutant", "station_name", "station_geo", "pollutants")
BUNDLE_METRICS = tuple(
    field.name for feed in ("weather", "pollution") for field in FEED_FIELDS[feed]
)
# Fields that distinguish a successful air response from an error envelope.
_ENVELOPE_FIELDS = (Field("status", "status", json_text), FEED_FIELDS["air"][0])

# Predicates that select air records and bundles from the output of ``pivot_poll_responses``.
IS_AIR_RECORD = "has_air"
IS_BUNDLE = "has_weather AND has_pollution"


def parse_responses(
    responses: DataFrame, feeds: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Parse the requested ``FEED_FIELDS`` from the responses of ``feeds``, keeping duplicates.

    A field is null unless the response belongs to its feed and the ``outcome`` is usable. An
    otherwise usable air response is marked ``error_envelope`` unless its status is "ok" and its
    data is an object. Also supports streaming DataFrames.
    """
    feed_by_field = {
        field: feed
        for feed in feeds
        for field in FEED_FIELDS[feed]
        if field.name in field_names
    }
    outcome = f"""CASE WHEN feed != 'air' OR outcome != '{USABLE}' THEN outcome
                       WHEN string(payload.status) = 'ok' AND payload.data IS NOT NULL THEN outcome
                       ELSE 'error_envelope' END"""
    field_columns = {
        field.name: field.read(
            field.node(f"IF(feed = '{feed}' AND outcome = '{USABLE}', payload, NULL)")
        )
        for field, feed in feed_by_field.items()
    }
    return (
        with_outcome(
            responses.filter(F.col("feed").isin(*feeds)),
            schema_from_fields([*_ENVELOPE_FIELDS, *feed_by_field]),
        )
        .withColumn("outcome", F.expr(outcome))
        .withColumns(field_columns)
        .drop("payload")
    )


def pivot_poll_responses(
    responses: DataFrame, feeds: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Pivot the responses of ``feeds`` into one row per poll and city, with the requested fields.

    Each feed also adds ``has_<feed>``, ``<feed>_outcome``, ``<feed>_started_at`` and
    ``<feed>_body``, which are pruned unless selected. Deduplicating and combining the feeds
    takes a single scan and a single shuffle.
    """
    agg_exprs = [f"any_value({name}, true) AS {name}" for name in field_names]
    for feed in feeds:
        agg_exprs.append(f"max(feed = '{feed}' AND outcome = '{USABLE}') AS has_{feed}")
        for name in ("outcome", "started_at", "body"):
            agg_exprs.append(
                f"any_value(IF(feed = '{feed}', {name}, NULL), true) AS {feed}_{name}"
            )
    return (
        parse_responses(responses, feeds, field_names)
        .groupBy(*POLL_KEYS)
        .agg(*map(F.expr, agg_exprs))
    )


def get_dropped_responses(
    poll_responses: DataFrame, feeds: Sequence[str] = FEEDS
) -> DataFrame:
    """Return ``batch_id, city, feed, reason`` for each missing or unusable feed response."""
    reasons = [f"coalesce({feed}_outcome, 'no_response') AS {feed}" for feed in feeds]
    return (
        poll_responses.selectExpr(*POLL_KEYS, *reasons)
        .unpivot(list(POLL_KEYS), list(feeds), "feed", "reason")
        .filter(F.col("reason") != USABLE)
    )


def air_records(poll_responses: DataFrame) -> DataFrame:
    """Build a nested record for each successful air response."""
    return poll_responses.filter(IS_AIR_RECORD).select(
        "batch_id",
        F.lit(AIR_SOURCE).alias("source"),
        "city",
        format_iso_timestamp(F.col("air_started_at")).alias("timestamp"),
        F.expr("concat(station_time, 'T', station_offset) AS data_timestamp"),
        "aqi",
        "dominant_pollutant",
        F.expr(
            "struct(station_name AS name, station_url AS url, station_geo AS geo) AS station"
        ),
        F.expr("coalesce(pollutants, map()) AS pollutants"),
        F.expr("coalesce(attributions, '[]') AS attributions"),
        F.expr("coalesce(forecast, '{}') AS forecast"),
    )


def air_table_spec() -> WideTableSpec:
    """Return the wide table spec for air records, for use on ``pivot_poll_responses`` output."""
    lat, lon = (format_plain_decimal(F.get("station_geo", index)) for index in (0, 1))
    columns = {
        "city": F.col("city"),
        "timestamp": format_iso_timestamp(F.col("air_started_at")),
        **{name: F.col(name) for name in ("aqi", "dominant_pollutant", "station_name")},
        "station_geo": F.concat(F.lit("["), lat, F.lit(", "), lon, F.lit("]")),
    }
    return WideTableSpec(
        IS_AIR_RECORD, columns, "pollutants", "pollutant_", KNOWN_INDICATORS
    )


def bundle_collected_at() -> Column:
    """Return a bundle's collection time: the later of its two request start times."""
    return F.greatest("weather_started_at", "pollution_started_at")


def with_city_coordinates(poll_responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Add each requested city's ``lat`` and ``lon`` from the city list."""
    return poll_responses.join(cities.select("city", "lat", "lon"), "city", "left")


def build_bundles(poll_responses: DataFrame, cities: DataFrame) -> DataFrame:
    """Bundle the pollution and weather bodies for each poll and city where both calls succeeded."""
    bundles = with_city_coordinates(poll_responses.filter(IS_BUNDLE), cities)
    return bundles.withColumn(
        "timestamp", format_iso_timestamp(bundle_collected_at())
    ).selectExpr(
        "batch_id",
        f"'{BUNDLE_SOURCE}' AS source",
        "city",
        "timestamp",
        "struct(lat, lon) AS coordinates",
        "pollution_body AS air_pollution",
        "weather_body AS weather",
    )


def bundle_table_spec() -> WideTableSpec:
    """Return the wide table spec for bundles, for use on ``with_city_coordinates`` output."""
    columns = {
        "city": F.col("city"),
        "timestamp": format_iso_timestamp(bundle_collected_at()),
        "latitude": F.col("lat"),
        "longitude": F.col("lon"),
        **{name: F.col(name) for name in BUNDLE_METRICS if name != "components"},
    }
    return WideTableSpec(
        IS_BUNDLE, columns, "components", "component_", KNOWN_COMPONENTS
    )


def select_metrics(poll_responses: DataFrame, spec: WideTableSpec) -> DataFrame:
    """Select ``batch_id`` and a wide table's columns, leaving the dynamic keys in a map column."""
    columns = (column.alias(name) for name, column in spec.columns.items())
    return poll_responses.filter(spec.condition).select(
        "batch_id", *columns, spec.entries
    )


def build_wide_table(
    poll_responses: DataFrame, spec: WideTableSpec, keys: Sequence[str] = ()
) -> DataFrame:
    """Build a wide table with one column per map key. Scan for the keys if ``keys`` is empty."""
    metrics = select_metrics(poll_responses, spec)
    if not keys:
        metrics = checkpoint(metrics)
        keys = [*spec.known_keys, *discover_keys(metrics, spec.entries)]
    return map_to_columns(metrics, spec.entries, spec.prefix, keys)


def get_paired_responses(responses: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Return the requested fields for each poll and city with both an air record and a bundle."""
    poll_responses = pivot_poll_responses(responses, FEEDS, field_names)
    return poll_responses.filter(f"{IS_AIR_RECORD} AND {IS_BUNDLE}").select(
        *POLL_KEYS, *field_names
    )
