"""Classifiers for AQI bands and for water inspection conclusions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.bands import aqi_band
from milieu.functions.clock import timestamp_ntz_literal
from milieu.learning.fitting import (
    fit_linear,
    from_log_scale,
    record_scores,
    to_log_scale,
)
from milieu.models import snapshots, water
from milieu.models.responses import FEEDS
from milieu.plans.snapshots.tables import read_poll_responses
from milieu.runtime import checkpoint
from milieu.sources.inputs import read_input
from milieu.sources.warehouse import Warehouse

_NUM_HASH_FEATURES = 1 << 16


def aqi_band_classifier(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    train_until: str = "2025-10-28",
) -> DataFrame:
    """Predict a city's AQI band from wind speed and modelled pollution, without a station reading.

    The bands are ordinal, so the model predicts the numeric AQI and maps it to a band. The result
    covers all bundles from ``train_until`` onwards, including those with no station response.
    """
    predictors = {
        "wind_speed": F.col("wind_speed"),
        "rating": F.col("aqi_openweather"),
        **{
            key: F.try_element_at("components", F.lit(key))
            for key in snapshots.KNOWN_COMPONENTS
        },
    }
    bundles_df = checkpoint(
        read_poll_responses(
            spark,
            source_dir,
            FEEDS,
            "aqi",
            "wind_speed",
            "aqi_openweather",
            "components",
        )
        .filter(snapshots.IS_BUNDLE)
        .select(
            *snapshots.POLL_KEYS,
            "aqi",
            (
                snapshots.bundle_collected_at() < timestamp_ntz_literal(train_until)
            ).alias("training"),
            *(
                to_log_scale(column).alias(f"log_{name}")
                for name, column in predictors.items()
            ),
        )
    )
    features = [F.expr(f"coalesce(log_{name}, 0D)") for name in predictors]
    features += [F.expr(f"double(log_{name} IS NULL)") for name in predictors]
    predicted_aqi = from_log_scale(
        fit_linear(bundles_df.filter("training"), features, to_log_scale("aqi"))
    )
    predictions_df = bundles_df.filter("NOT training").select(
        *snapshots.POLL_KEYS,
        aqi_band(F.col("aqi")).alias("actual_band"),
        aqi_band(predicted_aqi).alias("predicted_band"),
    )
    metrics = {"accuracy": "avg(int(actual_band = predicted_band))"}
    record_scores(predictions_df, metrics, Warehouse(spark, target_dir), "aqi_band")
    return predictions_df


def _with_term_features(df: DataFrame) -> DataFrame:
    """Hash the unigrams and bigrams of ``wording`` into ``features``; bigrams capture negations."""
    bigrams_sql = (
        "transform(words, (word, at) -> concat_ws(' ', word, get(words, at + 1)))"
    )
    terms_df = df.withColumn("words", F.split("wording", " ")).withColumn(
        "terms", F.expr(f"concat(words, {bigrams_sql})")
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.setBinary(True).transform(terms_df)


def _train_failure_classifier(
    labeled_df: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Train on distinct examples weighted by count, and return a transform that adds ``prediction``."""
    grouped = labeled_df.groupBy(
        "wording", F.col("actual_failed").cast("double").alias("label")
    )
    train_df = checkpoint(
        _with_term_features(grouped.count()).select("features", "label", "count")
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return lambda df: df.withColumn("prediction", F.lit(min_label or 0.0))
    estimator = LogisticRegression(
        weightCol="count", regParam=1e-3, maxIter=15, tol=1e-4
    )
    model = estimator.fit(train_df)
    return lambda df: model.transform(_with_term_features(df))


def water_conclusion_classifier(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    train_until: str = "2025-01-01",
) -> DataFrame:
    """Predict whether a water sample failed, using only the inspector's free-text conclusion.

    The result covers samples from ``train_until`` onwards, including those without verdict codes.
    """
    is_compliant = F.expr("plvconformitebacterio = 'C' AND plvconformitechimique = 'C'")
    samples_df = (
        water.filter_valid_dates(read_input(spark, source_dir, "water_samples"))
        .dropna(subset="conclusionprel")
        .withColumns(
            {
                "actual_failed": F.when(water.has_verdict("N"), True).when(
                    is_compliant, False
                ),
                "wording": F.trim(
                    F.regexp_replace(F.lower("conclusionprel"), r"\P{L}+", " ")
                ),
                "training": F.col("sample_date").cast("timestamp_ntz")
                < timestamp_ntz_literal(train_until),
            }
        )
    )
    predict = _train_failure_classifier(
        samples_df.filter("training AND actual_failed IS NOT NULL")
    )
    predictions_df = checkpoint(
        predict(samples_df.filter("NOT training")).selectExpr(
            "referenceprel",
            "cdreseau",
            "conclusionprel",
            "actual_failed",
            "prediction = 1 AS predicted_failed",
        )
    )
    metrics = {
        "precision": "avg(int(actual_failed)) FILTER (WHERE predicted_failed)",
        "recall": "avg(int(predicted_failed)) FILTER (WHERE actual_failed)",
    }
    record_scores(
        predictions_df, metrics, Warehouse(spark, target_dir), "water_conclusion"
    )
    return predictions_df
