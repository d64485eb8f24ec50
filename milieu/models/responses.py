"""Request building, response validation and batching for the three feeds."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.functions.json_values import json_whole
from milieu.functions.text import percent_encode, format_plain_decimal
from milieu.models import fields
from milieu.operators.unnest import EMPTY_OUTLINE, with_payload

FEEDS = ("weather", "air", "pollution")
# Deduplication key for responses.
RESPONSE_KEYS = ("batch_id", "feed", "city")
USABLE = "usable"
HTTP_TOO_MANY_REQUESTS = 429
# JSON path of the weather location ID or air station ID, for the feeds landed in the raw layer.
SOURCE_ID_PATHS = {"weather": "id", "air": "data.idx"}


class Endpoints(NamedTuple):
    """Base URL of each feed. API keys are handled by the transport layer."""

    weather: str = "https://meteo.example/weather"
    pollution: str = "https://meteo.example/air_pollution"
    air: str = "https://air.example/feed"


def build_requests(cities: DataFrame, endpoints: Endpoints = Endpoints()) -> DataFrame:
    """Build ``ord, city, feed, url`` rows. Air is queried by name, other feeds by coordinates."""
    lat = format_plain_decimal(F.col("lat"))
    lon = format_plain_decimal(F.col("lon"))
    query_string = F.format_string("?lat=%s&lon=%s", lat, lon)
    urls = {
        "weather": F.concat(
            F.lit(endpoints.weather), query_string, F.lit("&units=metric&lang=fr")
        ),
        "air": F.concat(
            F.lit(f"{endpoints.air}/"), percent_encode(F.col("city")), F.lit("/")
        ),
        "pollution": F.concat(F.lit(endpoints.pollution), query_string),
    }
    return cities.withColumns(urls).unpivot(["ord", "city"], list(urls), "feed", "url")


def with_outcome(
    responses: DataFrame, payload_schema: str = EMPTY_OUTLINE
) -> DataFrame:
    """Add the parsed ``payload`` and an ``outcome``: ``USABLE`` or the first failure reason."""
    outcome = f"""CASE WHEN error_text IS NOT NULL OR http_status IS NULL THEN 'request_failed'
                       WHEN http_status >= 400 THEN 'http_error'
                       WHEN NOT is_json THEN 'invalid_json'
                       ELSE '{USABLE}' END"""
    successful_body = "IF(error_text IS NULL AND http_status < 400, body, NULL)"
    parsed = with_payload(responses, successful_body, payload_schema)
    return parsed.withColumn("outcome", F.expr(outcome)).drop("is_json")


def validate_responses(responses: DataFrame) -> DataFrame:
    """Validate and deduplicate responses, adding ``outcome`` and a ``usable`` flag.

    Deduplication runs after validation, so bodies are shuffled only if the caller selects them.
    """
    return (
        with_outcome(responses)
        .drop("payload")
        .withColumn("usable", F.col("outcome") == USABLE)
        .dropDuplicates(list(RESPONSE_KEYS))
    )


def pack_polls(responses: DataFrame, feed: str) -> DataFrame:
    """Aggregate one feed's responses into one row per poll, with counts and ``rejects``.

    ``raw_json`` is a JSON array of the usable bodies in city order, and ``source_ids`` holds their
    location or station IDs. The raw layer stores each poll as one row, whose size is bounded by
    one collector's city list. Partial aggregation removes duplicates before the shuffle.
    """
    source_id_fields = [fields.Field("source_id", SOURCE_ID_PATHS[feed], json_whole)]
    accepted_sql = f"IF(outcome = '{USABLE}', struct(ord, city, source_id, body), NULL)"
    rejected_sql = (
        f"IF(outcome = '{USABLE}', NULL, struct(city, http_status, outcome AS reason))"
    )
    return (
        with_outcome(responses, fields.schema_from_fields(source_id_fields))
        .select("*", *fields.extract_fields(source_id_fields))
        .groupBy("batch_id")
        .agg(
            F.expr(f"sort_array(collect_set({accepted_sql}))").alias("answers"),
            F.expr(f"collect_set({rejected_sql})").alias("rejects"),
        )
        .selectExpr(
            "batch_id",
            "concat('[', array_join(answers.body, ','), ']') AS raw_json",
            "bigint(size(answers)) AS payload_count",
            "bigint(size(rejects)) AS rejected_count",
            "answers.source_id AS source_ids",
            "rejects",
        )
    )
