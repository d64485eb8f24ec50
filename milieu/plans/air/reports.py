"""Daily summaries, rankings and forecast accuracy for air quality stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.bands import BANDS, aqi_band_index
from milieu.models import air
from milieu.operators.latest import keep_latest
from milieu.operators.ordered import with_row_number
from milieu.plans.datasets import air_readings
from milieu.runtime import checkpoint

READING_DATE = "date(dt_utc) AS reading_date"


def air_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate air quality by station and day, including reading counts per AQI band."""
    band_index = aqi_band_index(F.col("aqi"))
    first_peak_sql = "min_by(dt, IF(aqi IS NULL, NULL, struct(-1 - aqi, dt)))"
    return (
        air_readings(spark, source_dir, "dt_utc", "aqi", "dominent_pol")
        .groupBy("station_id", F.expr(READING_DATE))
        .agg(
            F.count("*").alias("readings"),
            F.avg("aqi").alias("aqi_mean"),
            F.max("aqi").alias("aqi_max"),
            F.expr(first_peak_sql).alias("peak_dt"),
            *(
                F.count_if(band_index == position).alias(name)
                for position, name in enumerate(BANDS)
            ),
            F.mode(F.nullif("dominent_pol", F.lit("")), deterministic=True).alias(
                "top_pollutant"
            ),
        )
    )


def daily_worst_stations(
    spark: SparkSession, source_dir: str, *, top: int = 10
) -> DataFrame:
    """Return each day's ``top`` stations by mean AQI, with their previous day's overall rank."""
    daily_means = (
        air_readings(spark, source_dir, "dt_utc", "aqi")
        .dropna(subset="aqi")
        .groupBy(F.expr(READING_DATE), "station_id")
        .agg(F.avg("aqi").alias("aqi_mean"), F.count("*").alias("readings"))
    )
    ranked = with_row_number(
        daily_means, ["reading_date"], [F.desc("aqi_mean"), "station_id"], "rank_no"
    )
    previous_ranks = ranked.selectExpr(
        "date_add(reading_date, 1) AS reading_date",
        "station_id",
        "rank_no AS previous_rank",
    )
    return (
        ranked.filter(F.col("rank_no") <= top)
        .join(previous_ranks, ["reading_date", "station_id"], "left")
        .select(
            "reading_date",
            "rank_no",
            "station_id",
            "aqi_mean",
            "readings",
            "previous_rank",
        )
    )


def forecast_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute bias, MAE and RMSE of the provider's forecasts by pollutant and lead time in days.

    Forecasts are taken from each station's latest reading of the day, and compared with the
    station's observed mean for that pollutant on the forecast day.
    """
    readings = checkpoint(
        air_readings(spark, source_dir, "dt_utc", "indicators", "forecasts").selectExpr(
            "station_id", "dt", READING_DATE, "indicators", "forecasts"
        )
    )
    observed = (
        air.explode_indicators(readings)
        .groupBy(
            "station_id",
            F.col("iaqi_pollutant").alias("forecast_pollutant"),
            F.col("reading_date").alias("forecast_day"),
        )
        .agg(F.avg("iaqi_value").alias("observed"))
    )
    forecasts = air.explode_forecasts(
        keep_latest(readings, ["station_id", "reading_date"], ["dt"])
    )
    return (
        forecasts.join(observed, ["station_id", "forecast_pollutant", "forecast_day"])
        .selectExpr(
            "forecast_pollutant AS pollutant",
            "datediff(forecast_day, reading_date) AS lead_days",
            "avg_value - observed AS error",
        )
        .filter("lead_days >= 0 AND error IS NOT NULL")
        .groupBy("pollutant", "lead_days")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
        )
    )
