"""Entity resolution for provider ids, and a combined report per city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.bands import UNHEALTHY_AQI_THRESHOLD, aqi_band
from milieu.functions.clock import parse_iso_date
from milieu.functions.json_values import json_text, json_whole
from milieu.models import snapshots, water
from milieu.models.fields import Field, schema_from_fields, extract_fields
from milieu.models.responses import FEEDS, RESPONSE_KEYS, USABLE, with_outcome
from milieu.operators.components import with_components
from milieu.operators.joins import null_safe_join
from milieu.operators.names import match_cities
from milieu.operators.unions import union_by_name
from milieu.plans.datasets import read_city_tables, weather_readings
from milieu.plans.snapshots.tables import read_poll_responses
from milieu.runtime import checkpoint
from milieu.sources.inputs import read_documents, read_input

_SOURCE_FIELDS = (
    Field("place_id", "id", json_whole),
    Field("place_name", "name", json_text),
    Field("station_id", "data.idx", json_whole),
    Field("station_name", "data.city.name", json_text),
)


def city_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each requested city to the weather places and air stations returned for it.

    ``is_main`` marks the source with the most responses per city and feed.
    """
    responses = read_documents(spark, source_dir, "api_responses")
    source_counts = checkpoint(
        with_outcome(
            responses.filter("feed IN ('weather', 'air')"),
            schema_from_fields(_SOURCE_FIELDS),
        )
        .filter(F.col("outcome") == USABLE)
        .select(*RESPONSE_KEYS, *extract_fields(_SOURCE_FIELDS))
        .selectExpr(
            *RESPONSE_KEYS,
            "IF(feed = 'air', station_id, place_id) AS source_id",
            "IF(feed = 'air', station_name, place_name) AS source_name",
        )
        .dropna(subset="source_id")
        .distinct()
        .groupBy("city", "feed", "source_id")
        .agg(
            F.max_by("source_name", "batch_id").alias("source_name"),
            F.count("*").alias("responses"),
        )
    )
    totals = source_counts.groupBy("city", "feed").agg(
        F.sum("responses").alias("total"),
        F.expr("min_by(source_id, struct(-responses, source_id))").alias("main_id"),
    )
    return null_safe_join(source_counts, totals, ["city", "feed"]).selectExpr(
        *source_counts.columns,
        "responses / total AS share",
        "source_id = main_id AS is_main",
    )


def place_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster weather place ids into connected components by shared name or coordinates.

    Ids that share a value are each linked to the lowest id in that group, rather than pairwise.
    """
    places = checkpoint(
        weather_readings(spark, source_dir, "city_name", "latitude", "longitude")
        .selectExpr(
            "city_id AS node", "nullif(city_name, '') AS name", "latitude", "longitude"
        )
        .distinct()
    )

    def build_edges(*join_keys: str) -> DataFrame:
        nodes = places.select("node", *join_keys).dropna()
        min_nodes = nodes.groupBy(*join_keys).agg(F.min("node").alias("other"))
        return null_safe_join(nodes, min_nodes, join_keys).select("node", "other")

    edges = union_by_name([build_edges("name"), build_edges("latitude", "longitude")])
    return with_components(places.select("node").distinct(), edges).selectExpr(
        "node AS city_id", "component AS cluster_id", "component_size AS cluster_size"
    )


def city_environment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine weather, air and drinking water metrics into one row per monitored city.

    Each source is aggregated to one row per city before joining to avoid fan-out.
    """
    cities, aliases = read_city_tables(spark, source_dir)
    feed_stats = (
        read_poll_responses(spark, source_dir, FEEDS, "aqi", "temperature")
        .groupBy("city")
        .agg(
            F.expr(
                f"avg(temperature) FILTER (WHERE {snapshots.IS_BUNDLE}) AS temperature_mean"
            ),
            F.avg("aqi").alias("aqi_mean"),
            F.count_if(F.col("aqi") > UNHEALTHY_AQI_THRESHOLD).alias("bad_air_polls"),
        )
    )
    commune_stats = (
        read_input(spark, source_dir, "water_samples")
        .groupBy(water.COMMUNE_COLUMN)
        .agg(
            F.count("*").alias("samples"),
            F.count_if(water.has_verdict("N")).alias("failed"),
            F.max(parse_iso_date(F.col("dateprel"))).alias("last_date"),
        )
    )
    water_stats = (
        match_cities(commune_stats, water.COMMUNE_COLUMN, cities, aliases)
        .groupBy("city")
        .agg(
            F.sum("samples").alias("water_rows"),
            F.sum("failed").alias("water_failed"),
            F.max("last_date").alias("last_sample_date"),
        )
    )
    count_columns = ["bad_air_polls", "water_rows", "water_failed"]
    return (
        cities.join(feed_stats, "city", "left")
        .join(water_stats, "city", "left")
        .fillna(0, count_columns)
        .withColumn("band", aqi_band(F.col("aqi_mean")))
        .select(
            "ord",
            "city",
            "temperature_mean",
            "aqi_mean",
            "band",
            *count_columns,
            "last_sample_date",
        )
    )
