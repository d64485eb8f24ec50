"""Aggregation and resampling of the weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import HOUR, WEEK, from_epoch, period_index
from milieu.operators.distribution import QUARTILES
from milieu.operators.ordered import with_lag_and_lead
from milieu.plans.datasets import weather_readings

MAIN_METRICS = ("temperature", "humidity", "pressure", "wind_speed")
_LOCAL_DATE = "date(dt_utc_plus2) AS local_date"


def weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate the weather per location and Paris date, including the most frequent condition."""
    columns = (
        "temperature",
        "humidity",
        "wind_speed",
        "rain_1h",
        "rain_3h",
        "weather_main",
    )
    return (
        weather_readings(spark, source_dir, "dt_utc_plus2", *columns)
        .groupBy("city_id", F.expr(_LOCAL_DATE))
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature").alias("temperature_min"),
            F.max("temperature").alias("temperature_max"),
            F.avg("temperature").alias("temperature_mean"),
            F.avg("humidity").alias("humidity_mean"),
            F.max("wind_speed").alias("wind_max"),
            F.expr("count_if(rain_1h > 0 OR rain_3h > 0)").alias("rainy_readings"),
            F.mode("weather_main", deterministic=True).alias("main_condition"),
        )
    )


def weather_hourly_grid(
    spark: SparkSession, source_dir: str, *, max_gap: int = 6 * HOUR
) -> DataFrame:
    """Resample each location's temperatures to an hourly UTC grid.

    Hours between two readings at most ``max_gap`` seconds apart are linearly interpolated.
    Longer gaps are not filled, and nothing is extrapolated.
    """
    readings = weather_readings(spark, source_dir, "temperature", "dt_utc").dropna()
    intervals = with_lag_and_lead(
        readings, ["city_id"], "dt", period_index("dt", WEEK), ["dt", "temperature"]
    )
    interpolation = (
        "temperature + (next.temperature - temperature) * (hour - dt) / (next.dt - dt)"
    )
    return (
        intervals.withColumn("first_hour", F.expr(f"dt + pmod(-dt, {HOUR})"))
        .withColumn("reach", F.expr(f"IF(next.dt - dt <= {max_gap}, next.dt - 1, dt)"))
        .filter("first_hour <= reach")
        .withColumn("hour", F.expr(f"explode(sequence(first_hour, reach, {HOUR}L))"))
        .select(
            "city_id",
            from_epoch(F.col("hour")).alias("hour_utc"),
            F.expr(f"IF(hour = dt, temperature, {interpolation})").alias("temperature"),
            F.expr("hour != dt").alias("interpolated"),
        )
    )


def approx_weather_quartiles(
    spark: SparkSession, source_dir: str, *, accuracy: int = 1000
) -> DataFrame:
    """Compute approximate quartiles of the main metrics, per Paris date and overall.

    Mergeable sketches keep the rank error within ``1 / accuracy`` in one pass and fixed memory.
    The overall rows have a null ``local_date``.
    """
    probabilities = list(QUARTILES.values())
    return (
        weather_readings(spark, source_dir, "dt_utc_plus2", *MAIN_METRICS)
        .selectExpr(
            _LOCAL_DATE, *(f"double({name}) AS {name}" for name in MAIN_METRICS)
        )
        .unpivot("local_date", list(MAIN_METRICS), "measure", "value")
        .dropna(subset="value")
        .groupingSets([["measure", "local_date"], ["measure"]], "measure", "local_date")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", probabilities, accuracy).alias("quartiles"),
            F.grouping("local_date").alias("overall"),
        )
        .filter("overall = 1 OR local_date IS NOT NULL")
        .selectExpr(
            "measure",
            "local_date",
            "value_count",
            *(f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
        )
    )
