"""Impute missing PM2.5 readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import timestamp_ntz_literal
from milieu.learning.fitting import (
    fit_linear,
    from_log_scale,
    record_scores,
    to_log_scale,
)
from milieu.models import air
from milieu.operators.joins import null_safe_join
from milieu.plans.datasets import air_readings
from milieu.runtime import checkpoint
from milieu.sources.warehouse import Warehouse

TARGET_COLUMN = "iaqi_pm25"
# PM10 is the strongest predictor of PM2.5. The others get separate weights for when it is missing.
PRIMARY_PREDICTOR = "iaqi_pm10"
SECONDARY_PREDICTORS = ("iaqi_no2", "iaqi_o3", "iaqi_co", "iaqi_so2", "iaqi_wind")


def pm25_imputation(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    train_until: str = "2025-10-26",
) -> DataFrame:
    """Predict PM2.5 for every reading from its other indicators, and fill in missing values.

    On the log scale, the deviation of PM2.5 from its station mean is regressed on the deviations
    of the other indicators. Stations with no training data fall back to the global means.
    """
    indicators = (TARGET_COLUMN, PRIMARY_PREDICTOR, *SECONDARY_PREDICTORS)
    readings_df = checkpoint(
        air_readings(spark, source_dir, "dt_utc", *indicators).select(
            *air.KEYS,
            TARGET_COLUMN,
            (F.col("dt_utc") < timestamp_ntz_literal(train_until)).alias("training"),
            *(to_log_scale(name).alias(f"log_{name}") for name in indicators),
        )
    )
    mean_exprs = [F.avg(f"log_{name}").alias(f"usual_{name}") for name in indicators]
    global_means = (
        readings_df.filter("training").agg(*mean_exprs).fillna(0.0).first().asDict()
    )
    station_means_df = (
        readings_df.filter("training").groupBy("station_id").agg(*mean_exprs)
    )
    joined_df = null_safe_join(
        readings_df, station_means_df, ["station_id"], "left"
    ).fillna(global_means)

    def deviation_sql(name: str, condition: str = "true") -> str:
        return f"IF({condition}, coalesce(log_{name} - usual_{name}, 0D), 0D)"

    features = [
        deviation_sql(name) for name in (PRIMARY_PREDICTOR, *SECONDARY_PREDICTORS)
    ]
    features += [
        deviation_sql(name, f"log_{PRIMARY_PREDICTOR} IS NULL")
        for name in SECONDARY_PREDICTORS
    ]
    predicted_deviation = fit_linear(
        joined_df.filter("training"),
        [F.expr(feature) for feature in features],
        F.expr(f"log_{TARGET_COLUMN} - usual_{TARGET_COLUMN}"),
    )
    predictions_df = joined_df.withColumn(
        "predicted_pm25",
        from_log_scale(F.col(f"usual_{TARGET_COLUMN}") + predicted_deviation),
    )
    metrics = {
        "mae": f"avg(abs(predicted_pm25 - {TARGET_COLUMN}))",
        "usual_level_mae": f"avg(abs(expm1(usual_{TARGET_COLUMN}) - {TARGET_COLUMN}))",
    }
    record_scores(
        predictions_df.filter("NOT training"),
        metrics,
        Warehouse(spark, target_dir),
        "pm25",
    )
    return predictions_df.selectExpr(
        *air.KEYS,
        TARGET_COLUMN,
        "predicted_pm25",
        f"{TARGET_COLUMN} IS NULL AS imputed",
        f"coalesce(double({TARGET_COLUMN}), predicted_pm25) AS pm25_filled",
    )
