"""Spatial interpolation of station air quality onto a regular latitude/longitude grid."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import HOUR, truncate_timestamp
from milieu.functions.geo import EARTH_RADIUS_KM, haversine_km
from milieu.operators.joins import null_safe_join
from milieu.operators.latest import keep_latest
from milieu.plans.datasets import air_readings
from milieu.runtime import checkpoint, repartition_for_explode


def _grid_index_range(
    center: Column,
    radius_deg: Column,
    points_per_degree: float,
    min_index: int,
    max_index: int,
) -> Column:
    """Return the grid indexes covering ``radius_deg`` around ``center``, clipped to the bounds."""
    low = F.greatest(
        F.floor((center - radius_deg) * points_per_degree), F.lit(min_index)
    ).cast("int")
    high = F.least(
        F.ceil((center + radius_deg) * points_per_degree), F.lit(max_index)
    ).cast("int")
    return F.when(low <= high, F.sequence(low, high)).otherwise(F.array())


def grid_points_near(
    positions: DataFrame, spacing: float, radius_km: float
) -> DataFrame:
    """Return one row per ``lat``/``lon`` position and grid point in range, with ``distance_km``.

    Points are generated around each position, wrapping across the antimeridian and the poles, so
    the full grid is never materialized. The grid excludes the poles and longitude +180, which
    duplicates -180.
    """
    points_per_degree = 1 / spacing
    angular_radius = radius_km / EARTH_RADIUS_KM
    max_lat_index = math.ceil(90 * points_per_degree) - 1
    max_lon_index = math.ceil(180 * points_per_degree) - 1
    min_lon_index = -math.floor(180 * points_per_degree)
    lat = F.col("lat")
    lon = F.col("lon")
    lat_radius = F.lit(math.degrees(angular_radius))
    lon_radius = F.when(F.abs(lat) + lat_radius >= 90, 180.0).otherwise(
        F.degrees(
            F.asin(
                F.least(math.sin(angular_radius) / F.cos(F.radians(lat)), F.lit(1.0))
            )
        )
    )
    lon_ranges = (
        _grid_index_range(
            lon + offset, lon_radius, points_per_degree, min_lon_index, max_lon_index
        )
        for offset in (-360, 0, 360)
    )
    distance = haversine_km(
        "lat",
        "lon",
        f"lat_index / {points_per_degree}D",
        f"lon_index / {points_per_degree}D",
    )
    return (
        positions.withColumn(
            "lon_index", F.explode(F.array_distinct(F.concat(*lon_ranges)))
        )
        .withColumn(
            "lat_index",
            F.explode(
                _grid_index_range(
                    lat, lat_radius, points_per_degree, -max_lat_index, max_lat_index
                )
            ),
        )
        .withColumn("distance_km", distance)
        .filter(F.col("distance_km") <= radius_km)
    )


def aqi_map_grid(
    spark: SparkSession,
    source_dir: str,
    *,
    spacing: float = 0.1,
    radius_km: float = 25.0,
) -> DataFrame:
    """Interpolate the stations' hourly air quality index onto a map grid of ``spacing`` degrees.

    Each point is the inverse-distance-weighted mean (power 2) of all stations within
    ``radius_km``, with distances clamped to a minimum of 1 km. A station's value is its mean over
    the actual UTC hour, and its coordinates come from its latest reading.
    """
    readings = checkpoint(
        air_readings(
            spark, source_dir, "aqi", "measurement_time", "latitude", "longitude"
        )
    )
    stations = (
        keep_latest(readings, ["station_id"], ["dt"])
        .selectExpr("station_id", "latitude AS lat", "longitude AS lon")
        .filter("abs(lat) <= 90 AND abs(lon) <= 180")
    )
    hourly_aqi = (
        readings.dropna(subset=["aqi", "measurement_time"])
        .groupBy(
            "station_id",
            truncate_timestamp(F.col("measurement_time"), HOUR).alias("hour_utc"),
        )
        .agg(F.avg("aqi").alias("aqi"))
    )
    # Pre-aggregate co-located stations before the explode multiplies the rows.
    aqi_by_position = (
        null_safe_join(hourly_aqi, stations, ["station_id"])
        .groupBy("hour_utc", "lat", "lon")
        .agg(F.count("*").alias("stations"), F.sum("aqi").alias("aqi_sum"))
    )
    return (
        grid_points_near(
            repartition_for_explode(aqi_by_position, "hour_utc", "lat", "lon"),
            spacing,
            radius_km,
        )
        .withColumn("weight", F.expr("1 / pow(greatest(distance_km, 1D), 2)"))
        .groupBy("hour_utc", "lat_index", "lon_index")
        .agg(
            F.sum("stations").alias("stations"),
            F.expr("sum(aqi_sum * weight) / sum(stations * weight) AS aqi_estimate"),
        )
    )
