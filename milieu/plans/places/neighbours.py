"""Proximity analysis of cities, air stations and weather locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.bands import UNHEALTHY_AQI_THRESHOLD
from milieu.functions.clock import HOUR, to_epoch_seconds
from milieu.models import air
from milieu.operators.joins import null_safe_join
from milieu.operators.latest import keep_latest
from milieu.operators.ordered import asof_join
from milieu.operators.spatial import nearest_within, with_zones
from milieu.plans.datasets import air_readings, weather_readings
from milieu.runtime import checkpoint, map_concurrently
from milieu.sources.inputs import read_documents, read_input

NEARBY_KM = 10.0
_POSITION_COLUMNS = ("latitude AS lat", "longitude AS lon")


def _get_latest_positions(readings: DataFrame, id_column: str) -> DataFrame:
    return keep_latest(readings, [id_column], ["dt"]).select(id_column, "lat", "lon")


def nearest_station(
    spark: SparkSession, source_dir: str, *, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Find each city's nearest air station within ``radius_km`` and count the stations in range."""
    cities = read_input(spark, source_dir, "cities")
    raw = read_documents(spark, source_dir, "air_raw")
    stations = air.get_latest_per_station(raw, ["latitude", "longitude", "aqi"])
    targets = checkpoint(
        stations.selectExpr("idx AS target_id", *_POSITION_COLUMNS, "aqi")
    )
    nearest = nearest_within(cities, targets, radius_km, count=True)
    nearest_with_aqi = nearest.join(targets.select("target_id", "aqi"), "target_id")
    return cities.join(nearest_with_aqi, ["lat", "lon"], "left").selectExpr(
        "ord",
        "city",
        "target_id AS station_id",
        "distance_km",
        "aqi",
        "coalesce(in_range, 0) AS stations_in_range",
    )


def air_weather_asof(
    spark: SparkSession,
    source_dir: str,
    *,
    radius_km: float = NEARBY_KM,
    max_age: int = 2 * HOUR,
) -> DataFrame:
    """As-of join each air reading to the latest weather reading at the nearest weather location.

    The join uses the absolute measurement time, not the station's local time in ``dt``. The
    weather reading may be up to ``max_age`` seconds older than the air reading.
    """
    instant = to_epoch_seconds(F.col("measurement_time")).cast("double")
    metrics = ("temperature", "humidity", "wind_speed")
    projections = [
        air_readings(
            spark, source_dir, "aqi", "measurement_time", "latitude", "longitude"
        )
        .withColumn("instant", instant)
        .selectExpr(*air.KEYS, "aqi", "instant", *_POSITION_COLUMNS),
        weather_readings(
            spark, source_dir, *metrics, "latitude", "longitude"
        ).selectExpr("city_id", "dt", *metrics, *_POSITION_COLUMNS),
    ]
    readings, weather = map_concurrently(spark, checkpoint, projections)

    stations = _get_latest_positions(readings, "station_id")
    locations = _get_latest_positions(weather, "city_id").withColumnRenamed(
        "city_id", "target_id"
    )
    nearest = null_safe_join(
        stations, nearest_within(stations, locations, radius_km), ["lat", "lon"]
    )
    air_with_city = readings.drop("lat", "lon").join(
        checkpoint(nearest.selectExpr("station_id", "target_id AS city_id")),
        "station_id",
        "left",
    )
    candidates = weather.selectExpr("city_id", "dt AS weather_dt", *metrics)
    return asof_join(
        air_with_city, candidates, ["city_id"], "instant", "weather_dt", max_age
    ).select(*air.KEYS, "aqi", "city_id", "weather_dt", *metrics)


def pollution_zones(
    spark: SparkSession, source_dir: str, *, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Cluster nearby stations that had an unhealthy AQI on the same day into zones.

    A zone is a connected component of stations linked by distances within ``radius_km``. Its ID
    is the lowest station ID in the component.
    """
    daily_stats = checkpoint(
        air_readings(spark, source_dir, "aqi", "dt_utc", "latitude", "longitude")
        .groupBy("station_id", F.col("dt_utc").cast("date").alias("reading_date"))
        .agg(
            F.max("aqi").alias("aqi_max"),
            F.max("dt").alias("dt"),
            F.max_by("latitude", "dt").alias("lat"),
            F.max_by("longitude", "dt").alias("lon"),
        )
    )
    polluted = (
        daily_stats.filter(F.col("aqi_max") > UNHEALTHY_AQI_THRESHOLD)
        .select("reading_date", "station_id", "aqi_max")
        .join(_get_latest_positions(daily_stats, "station_id"), "station_id")
    )
    return with_zones(polluted, "station_id", radius_km, keys=["reading_date"]).select(
        "reading_date", "station_id", "aqi_max", "zone_id", "zone_size"
    )
