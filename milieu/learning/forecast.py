"""Forecast the air quality index (AQI) for each station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import DAY, HOUR, to_epoch_seconds, timestamp_ntz_literal
from milieu.learning.fitting import (
    fit_linear,
    from_log_scale,
    record_scores,
    to_log_scale,
)
from milieu.models import air
from milieu.operators.ordered import with_rolling_sums
from milieu.plans.datasets import air_readings
from milieu.runtime import checkpoint
from milieu.sources.warehouse import Warehouse

# Rolling window length, and the Fourier harmonics (cycles per day) that model daily seasonality.
LOOKBACK_SECONDS = 4 * DAY
HARMONICS = (1, 2, 3)
# Seasonal terms are shrunk towards zero; with this many readings they get half weight.
_SHRINKAGE_PRIOR_COUNT = 24


def _fourier_term_sql(trig_fn: str, harmonic: int, offset_seconds: int = 0) -> str:
    return f"{trig_fn}(2 * pi() * {harmonic} * (pmod(dt, {DAY}) + {offset_seconds}) / {DAY})"


def with_history_features(
    readings_df: DataFrame, horizon: int
) -> tuple[DataFrame, list[str]]:
    """Add rolling features without look-ahead, and return the DataFrame and the feature names.

    The features are the gap to the station's rolling mean log AQI, and each harmonic of its daily
    seasonality evaluated at the reading time and ``horizon`` seconds later.
    """
    trig_fns = ("cos", "sin")
    sum_exprs = {"seen": F.lit(1), "level_sum": F.col("level")}
    features = {"to_usual": "level_sum / seen - level"}
    for harmonic in HARMONICS:
        for trig_fn in trig_fns:
            sum_exprs[f"{trig_fn}{harmonic}"] = F.expr(
                _fourier_term_sql(trig_fn, harmonic)
            )
            sum_exprs[f"level_{trig_fn}{harmonic}"] = F.expr(
                f"level * {_fourier_term_sql(trig_fn, harmonic)}"
            )
        for suffix, offset_seconds in (("now", 0), ("ahead", horizon)):
            terms = (
                f"(level_{trig_fn}{harmonic} - level_sum / seen * {trig_fn}{harmonic})"
                f" * {_fourier_term_sql(trig_fn, harmonic, offset_seconds)}"
                for trig_fn in trig_fns
            )
            features[f"rhythm{harmonic}_{suffix}"] = (
                f"2 * ({' + '.join(terms)}) / (seen + {_SHRINKAGE_PRIOR_COUNT})"
            )
    log_aqi_df = readings_df.withColumn(
        "level", F.coalesce(to_log_scale("aqi"), F.lit(0.0))
    )
    features_df = with_rolling_sums(
        log_aqi_df, ["station_id"], "dt", LOOKBACK_SECONDS, sum_exprs
    ).selectExpr(
        *log_aqi_df.columns, *(f"{sql} AS {name}" for name, sql in features.items())
    )
    return features_df, list(features)


def aqi_forecast_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    train_until: str = "2025-10-26",
    horizon: int = 6 * HOUR,
) -> DataFrame:
    """Forecast the AQI ``horizon`` seconds after each reading from ``train_until`` onwards.

    The model predicts the change in log AQI and is evaluated against a no-change baseline.
    """
    readings_df = air_readings(spark, source_dir, "aqi").dropna(subset="aqi")
    features_df, feature_names = with_history_features(readings_df, horizon)
    features_df = checkpoint(features_df)
    labels_df = features_df.selectExpr(
        "station_id", f"try_subtract(dt, {horizon}) AS dt", "aqi AS actual_aqi"
    )
    examples_df = features_df.join(labels_df, list(air.KEYS), "left")

    cutoff = to_epoch_seconds(timestamp_ntz_literal(train_until))
    predicted_change = fit_linear(
        examples_df.filter(F.col("dt") < cutoff - horizon),
        [F.col(name) for name in feature_names],
        to_log_scale("actual_aqi") - F.col("level"),
    )
    forecasts_df = examples_df.filter(F.col("dt") >= cutoff).select(
        *air.KEYS,
        "aqi",
        from_log_scale(F.col("level") + predicted_change).alias("predicted_aqi"),
        "actual_aqi",
    )
    metrics = {
        "mae": "avg(abs(predicted_aqi - actual_aqi))",
        "no_change_mae": "avg(abs(double(aqi) - actual_aqi))",
    }
    record_scores(forecasts_df, metrics, Warehouse(spark, target_dir), "aqi_forecast")
    return forecasts_df
