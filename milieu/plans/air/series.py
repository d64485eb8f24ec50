"""Per-station time series analysis: rolling means, episodes, gaps, latency and baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.bands import UNHEALTHY_AQI_THRESHOLD
from milieu.functions.clock import DAY, HOUR, WEEK, period_index, seconds_between
from milieu.models import air
from milieu.operators.clipping import sigma_clip
from milieu.operators.distribution import summarize_values
from milieu.operators.ordered import collapse_runs, with_lag_and_lead, with_rolling_sums
from milieu.plans.datasets import air_readings
from milieu.sources.inputs import read_documents

STATION_KEYS = ("station_id",)


def particulate_rolling_24h(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the station's trailing 24-hour PM2.5 and PM10 means for every reading."""
    sum_exprs, metric_exprs = {}, []
    for pollutant in ("pm25", "pm10"):
        sum_exprs[f"{pollutant}_count"] = F.expr(f"int(iaqi_{pollutant} IS NOT NULL)")
        sum_exprs[f"{pollutant}_sum"] = F.col(f"iaqi_{pollutant}").cast(
            "decimal(19, 0)"
        )
        metric_exprs += [
            f"{pollutant}_count",
            f"try_divide(double({pollutant}_sum), {pollutant}_count) AS {pollutant}_mean",
        ]
    readings = air_readings(spark, source_dir, "iaqi_pm25", "iaqi_pm10")
    rolling_sums = with_rolling_sums(readings, STATION_KEYS, "dt", DAY, sum_exprs)
    return rolling_sums.selectExpr("station_id", "dt", *metric_exprs)


def pollution_episodes(
    spark: SparkSession,
    source_dir: str,
    *,
    max_gap: int = 2 * HOUR,
    min_readings: int = 3,
) -> DataFrame:
    """Find each station's runs of at least ``min_readings`` consecutive unhealthy AQI readings.

    A run ends at a reading at or below the threshold, or at a gap of over ``max_gap`` seconds.
    """
    flagged_readings = (
        air_readings(spark, source_dir, "aqi")
        .dropna(subset="aqi")
        .selectExpr(
            *air.KEYS,
            f"aqi > {UNHEALTHY_AQI_THRESHOLD} AS bad",
            "aqi AS aqi_max",
            "double(aqi) AS total",
        )
    )
    runs = collapse_runs(
        flagged_readings,
        STATION_KEYS,
        "dt",
        period_index("dt", WEEK),
        state=["bad"],
        max_gap=max_gap,
        totals={"aqi_max": F.max, "total": F.sum},
    )
    return runs.filter(F.col("bad") & (F.col("run_length") >= min_readings)).selectExpr(
        "station_id",
        "run_start AS start_dt",
        "run_end AS end_dt",
        "run_length AS readings",
        "aqi_max",
        "total / run_length AS aqi_mean",
    )


def station_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find gaps in each station's hourly series and count the missing hours in each."""
    readings = air_readings(spark, source_dir)
    return (
        with_lag_and_lead(
            readings, STATION_KEYS, "dt", period_index("dt", WEEK), ["dt"]
        )
        .withColumn("gap", F.try_subtract("next.dt", "dt"))
        .filter(F.col("gap") > HOUR)
        .selectExpr(
            "station_id",
            "dt AS last_dt",
            "next.dt AS next_dt",
            f"(gap - 1) div {HOUR} AS missing_hours",
        )
    )


def station_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each station's ingestion latency in seconds.

    ``age_seconds`` is the age of the latest measurement at the station's most recent ingestion,
    which identifies stations that keep reporting stale data.
    """
    payloads = air.parse_payloads(
        read_documents(spark, source_dir, "air_raw"), ["measurement_time"]
    )
    delay = seconds_between(F.col("measurement_time"), F.min("ingested_at"))
    delays = (
        payloads.groupBy("station_id", "measurement_time")
        .agg(
            delay.cast("double").alias("value"),
            F.max("ingested_at").alias("last_landed"),
        )
        .dropna()
        .withColumn("weight", F.lit(1))
    )
    latest_time = F.max("measurement_time")
    age = seconds_between(latest_time, F.max("last_landed")).cast("double")
    extra_aggs = [latest_time.alias("newest"), age.alias("age_seconds")]
    return summarize_values(
        delays, STATION_KEYS, {"median_delay": 0.5}, extra_aggs
    ).selectExpr(
        "station_id",
        "value_count AS measurements",
        "median_delay",
        "max_value AS max_delay",
        "newest",
        "age_seconds",
    )


def station_baselines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each station's baseline PM2.5 level by sigma clipping until no outliers remain."""
    readings = air_readings(spark, source_dir, "iaqi_pm25")
    return sigma_clip(readings, STATION_KEYS, "iaqi_pm25").selectExpr(
        "station_id",
        "kept",
        "removed",
        "passes AS rounds",
        "mean AS baseline_mean",
        "std AS baseline_std",
    )
