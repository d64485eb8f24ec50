"""Cluster stations by their daily AQI profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.plans.datasets import air_readings
from milieu.runtime import checkpoint

HOURS = range(24)
MIN_HOURS = 12
_MAX_KMEANS_ATTEMPTS = 20


def build_daily_profiles(readings_df: DataFrame) -> DataFrame:
    """Compute each station's mean AQI per hour of day, normalised by its mean over those hours.

    Stations with data for fewer than ``MIN_HOURS`` hours are dropped; missing hours default to 1.
    """
    normalized_sql = "coalesce(try_element_at(by_hour, hour) / level, 1D)"
    return (
        readings_df.select("station_id", F.hour("dt_utc").alias("hour"), "aqi")
        .dropna()
        .groupBy("station_id", "hour")
        .agg(F.avg("aqi").alias("mean"))
        .groupBy("station_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias(
                "by_hour"
            ),
            F.avg("mean").alias("level"),
        )
        .filter((F.size("by_hour") >= MIN_HOURS) & (F.col("level") > 0))
        .selectExpr(
            "station_id",
            f"transform(sequence(0, 23), hour -> {normalized_sql}) AS profile",
        )
    )


def _assign_clusters(profiles_df: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``group`` by running k-means to convergence, retrying with a new seed on empty clusters."""
    if (
        profiles_df.select("profile").distinct().limit(num_clusters + 1).count()
        <= num_clusters
    ):
        return profiles_df.withColumn("group", F.col("profile"))
    features_df = profiles_df.withColumn("features", array_to_vector(F.col("profile")))
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(k=num_clusters, predictionCol="group", maxIter=300, tol=1e-4)
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_MAX_KMEANS_ATTEMPTS} attempts."
    )


def station_profile_clusters(
    spark: SparkSession, source_dir: str, *, clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster stations by daily pollution pattern, such as rush-hour or evening heating peaks.

    Clusters are numbered by their lowest station ID; ``distance`` is Euclidean, to the centroid.
    """
    profiles_df = checkpoint(
        build_daily_profiles(air_readings(spark, source_dir, "dt_utc", "aqi"))
    )
    clustered_df = _assign_clusters(profiles_df, clusters, seed)
    centroids_df = (
        clustered_df.groupBy("group")
        .agg(
            F.min("station_id").alias("lowest"),
            F.array(*(F.expr(f"avg(profile[{hour}])") for hour in HOURS)).alias(
                "centre"
            ),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("lowest", "group", "centre"))).alias(
                "ordered"
            )
        )
        .select(F.posexplode("ordered").alias("cluster_no", "cluster"))
        .select("cluster_no", "cluster.group", "cluster.centre")
    )
    squared_distance_sql = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in HOURS
    )
    return clustered_df.join(centroids_df, "group").selectExpr(
        "station_id",
        "profile",
        "cluster_no",
        f"sqrt({squared_distance_sql}) AS distance",
    )
