"""Tests that models beat their baselines on a time-based holdout without data leakage."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from milieu import jobs
from milieu.learning.anomalies import MeasureSpec, score_sensors
from milieu.learning.regression import WEATHER_FEATURES, fit_least_squares
from tests.builders import HOUR, T0, air_payload, make_batch, sample, weather_payload
from tests.support import (
    get_physical_plan,
    run_named_query,
    read_warehouse_table,
    collect_sorted_tuples,
    write_inputs,
)

CUTOFF = T0 + 72 * HOUR


def query_to_pandas(source_dir, name):
    return pd.DataFrame(run_named_query(source_dir, name))


def read_model_scores(spark, target_dir):
    return dict(
        collect_sorted_tuples(
            read_warehouse_table(spark, target_dir, "model_scores"), "metric", "value"
        )
    )


def periodic_aqi(station, hour):
    return round(60 + 30 * math.sin((hour + 6 * station) * math.pi / 12))


def test_regression_matches_numpy(spark, sample_dir):
    pairs = query_to_pandas(sample_dir, "air_answers").merge(
        query_to_pandas(sample_dir, "bundle_answers"), on=["batch_id", "city"]
    )
    pairs = pairs[["aqi", *WEATHER_FEATURES]].dropna()
    design_matrix = np.column_stack(
        [np.ones(len(pairs)), pairs[list(WEATHER_FEATURES)]]
    )
    coefficients, (residual,), *_ = np.linalg.lstsq(design_matrix, pairs.aqi)
    result = jobs.aqi_weather_regression(spark, sample_dir).toPandas()
    assert list(result.term) == ["intercept", *WEATHER_FEATURES]
    assert list(result.coefficient) == pytest.approx(coefficients, rel=1e-8)
    assert set(result.pairs) == {len(pairs)}
    assert result.r2[0] == pytest.approx(
        1 - residual / (pairs.aqi.var(ddof=0) * len(pairs))
    )


@pytest.mark.parametrize(
    "rows",
    [
        [(1, 2, 1), (2, 4, 5), (3, 6, 2), (4, 8, 9)],
        [(1, 7, 1), (2, 7, 5), (3, 7, 2), (4, 7, 9)],
        [(1, 2, 3), (2, 1, 3), (3, 6, 3), (4, 0, 3)],
        [(1, 2, 1), (2, 7, 5)],
    ],
    ids=["collinear", "constant term", "constant target", "too few rows"],
)
def test_regression_returns_null_for_degenerate_input(spark, rows):
    fit_df = fit_least_squares(
        spark.createDataFrame(rows, "a int, b int, y int"), ["a", "b"], "y"
    )
    assert collect_sorted_tuples(fit_df) == [
        (term, None, len(rows), None) for term in ("a", "b", "intercept")
    ]


def test_forecast_beats_persistence_baseline(spark, sample_dir, target_dir):
    readings = query_to_pandas(sample_dir, "air_readings").dropna(subset="aqi")
    aqi_series = readings.set_index(["station_id", "dt"]).aqi
    result = jobs.aqi_forecast_model(spark, sample_dir, target_dir).toPandas()
    assert len(result) == (aqi_series.index.get_level_values("dt") >= CUTOFF).sum()
    future_aqi = aqi_series.reindex(list(zip(result.station_id, result.dt + 6 * HOUR)))
    np.testing.assert_array_equal(result.actual_aqi, future_aqi)
    assert np.isfinite(result.predicted_aqi).all() and (result.predicted_aqi >= 0).all()
    mae = (result.predicted_aqi - result.actual_aqi).abs().mean()
    assert mae <= 0.9 * (result.aqi - result.actual_aqi).abs().mean()
    assert read_model_scores(spark, target_dir)["mae"] == pytest.approx(mae)


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    def run_forecast(dir_name, future_aqi):
        payloads = [
            air_payload(
                station,
                T0 + hour * HOUR,
                periodic_aqi(station, hour) if hour < 75 else future_aqi,
            )
            for station in range(3)
            for hour in range(90)
        ]
        source_dir = write_inputs(
            tmp_path / dir_name, air_raw=[make_batch(1, *payloads)]
        )
        early_forecasts_df = jobs.aqi_forecast_model(spark, source_dir).where(
            f"dt < {T0 + 75 * HOUR}"
        )
        return [
            row[2]
            for row in collect_sorted_tuples(
                early_forecasts_df, "station_id", "dt", "predicted_aqi"
            )
        ]

    assert run_forecast("calm", 5) == pytest.approx(run_forecast("smog", 500))


def test_imputation_beats_median_baseline(spark, sample_dir, target_dir):
    result = jobs.pm25_imputation(spark, sample_dir, target_dir).toPandas()
    assert len(result) == len(run_named_query(sample_dir, "air_readings"))
    assert (
        np.isfinite(result.predicted_pm25).all() and (result.predicted_pm25 >= 0).all()
    )
    assert result.imputed.equals(result.iaqi_pm25.isna())
    assert result.pm25_filled.equals(result.iaqi_pm25.fillna(result.predicted_pm25))
    holdout = result[result.dt >= CUTOFF]
    train_median = result[result.dt < CUTOFF].iaqi_pm25.median()
    mae = (holdout.predicted_pm25 - holdout.iaqi_pm25).abs().mean()
    assert mae <= 0.6 * (train_median - holdout.iaqi_pm25).abs().mean()
    assert read_model_scores(spark, target_dir)["mae"] == pytest.approx(mae)


def test_band_classifier_beats_majority_class_baseline(spark, sample_dir, target_dir):
    result = jobs.aqi_band_classifier(spark, sample_dir, target_dir).toPandas()
    assert (
        len(result)
        == (
            query_to_pandas(sample_dir, "bundle_answers").timestamp >= "2025-10-28"
        ).sum()
    )
    assert set(result.predicted_band) <= {"green", "yellow", "orange", "red"}
    labelled = result.dropna()
    error_rate = (labelled.predicted_band != labelled.actual_band).mean()
    assert error_rate <= 0.8 * (
        1 - labelled.actual_band.value_counts(normalize=True).max()
    )
    assert read_model_scores(spark, target_dir)["accuracy"] == pytest.approx(
        1 - error_rate
    )


def test_conclusion_classifier_predicts_failed_samples(spark, sample_dir, target_dir):
    result = jobs.water_conclusion_classifier(spark, sample_dir, target_dir).toPandas()
    dated_samples = query_to_pandas(sample_dir, "dated_samples").dropna(
        subset=["sample_date", "conclusionprel"]
    )
    assert len(result) == (dated_samples.dateprel >= "2025").sum()
    assert (
        result.groupby(result.conclusionprel.str.lower())
        .predicted_failed.nunique()
        .max()
        == 1
    )
    labelled = result.dropna(subset="actual_failed").astype({"actual_failed": bool})
    precision = labelled.actual_failed[labelled.predicted_failed].mean()
    recall = labelled.predicted_failed[labelled.actual_failed].mean()
    assert min(precision, recall) >= 0.8
    assert read_model_scores(spark, target_dir) == pytest.approx(
        {"precision": precision, "recall": recall}
    )


def test_conclusion_classifier_uses_verdict_at_end_of_long_text(spark, tmp_path):
    filler = "Prélèvement de routine. " * 500
    rows = [
        sample("A", day, code, conclusionprel=filler + verdict)
        for day in ["2024-01-01"] * 20 + ["2025-01-01"]
        for code, verdict in (("C", "Eau conforme."), ("N", "Eau non conforme."))
    ]
    result = jobs.water_conclusion_classifier(
        spark, write_inputs(tmp_path, water_samples=rows)
    )
    assert collect_sorted_tuples(result, "actual_failed", "predicted_failed") == [
        (False, False),
        (True, True),
    ]


def test_clustering_assigns_each_station_to_nearest_centroid(spark, source_dir):
    readings = query_to_pandas(source_dir, "air_readings").dropna(subset="aqi")
    hourly = (
        readings.groupby(["station_id", readings.dt_utc.dt.hour]).aqi.mean().unstack()
    )
    hourly = hourly[(hourly.count(axis=1) >= 12) & (hourly.mean(axis=1) > 0)]
    normalized = hourly.div(hourly.mean(axis=1), axis=0)
    profiles = normalized.reindex(columns=range(24)).fillna(1).to_numpy()

    result = (
        jobs.station_profile_clusters(spark, source_dir)
        .toPandas()
        .sort_values("station_id")
    )
    assert list(result.station_id) == list(hourly.index)
    np.testing.assert_allclose(np.stack(result.profile), profiles)
    cluster_ids = list(result.cluster_no.unique())
    assert cluster_ids == list(range(min(4, len(profiles))))
    centroids = np.stack(
        [
            profiles[result.cluster_no == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(profiles)), result.cluster_no]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-12)
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()


def test_anomaly_scores_flag_injected_faults_but_not_regional_smog(spark, tmp_path):
    rng = random.Random(1)
    air_payloads, weather_payloads = [], []
    for sensor in range(5):
        for hour in range(72):
            aqi = rng.randint(40, 60) * (5 if 50 <= hour < 56 else 1)
            if (sensor, hour) == (0, 10):
                aqi = 600
            if sensor == 1 and 20 <= hour < 32:
                aqi = 47
            air_payloads.append(air_payload(sensor, T0 + hour * HOUR, aqi, iaqi={}))
            temperature = rng.gauss(10, 1) + (
                273.15 if (sensor, hour) == (2, 40) else 0
            )
            weather_payloads.append(
                weather_payload(sensor, T0 + hour * HOUR, temperature)
            )
    source_dir = write_inputs(
        tmp_path,
        air_raw=[make_batch(1, *air_payloads)],
        weather_raw=[make_batch(1, *weather_payloads)],
    )

    faults = (
        jobs.sensor_anomaly_scores(spark, source_dir)
        .where("fault IS NOT NULL")
        .toPandas()
    )
    assert set(zip(faults.measure, faults.source_id, faults.fault)) == {
        ("aqi", 0, "spike"),
        ("aqi", 1, "stuck"),
        ("temperature", 2, "wrong_unit"),
    }
    assert faults.score.min() >= 4
    stuck_hours = (faults[faults.fault == "stuck"].dt - T0) // HOUR
    assert sorted(stuck_hours) == list(range(20, 32))


def test_pollutant_increase_is_flagged_only_if_other_pollutants_stay_normal(
    spark, tmp_path
):
    rng = random.Random(2)
    payloads = []
    for hour in range(72):
        pm25 = rng.randint(40, 60) * (8 if 10 <= hour < 14 or 40 <= hour < 44 else 1)
        pm10 = rng.randint(20, 30) * (8 if 10 <= hour < 14 else 1)
        indicators = {"pm25": {"v": pm25}, "pm10": {"v": pm10}}
        payloads.append(air_payload(dt=T0 + hour * HOUR, aqi="-", iaqi=indicators))
    source_dir = write_inputs(tmp_path, air_raw=[make_batch(1, *payloads)])

    faults_df = jobs.sensor_anomaly_scores(spark, source_dir).where("fault IS NOT NULL")
    assert collect_sorted_tuples(faults_df, "measure", "dt", "fault") == [
        ("iaqi_pm25", T0 + hour * HOUR, "outlier") for hour in range(40, 44)
    ]


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (jobs.pm25_imputation, "predicted_pm25"),
        (jobs.water_conclusion_classifier, "predicted_failed"),
        (jobs.sensor_anomaly_scores, "score"),
    ],
)
def test_predictions_are_finite_on_small_edge_case_dataset(
    spark, awkward_dir, job, prediction
):
    predictions = job(spark, awkward_dir).toPandas()[prediction]
    assert len(predictions) and np.isfinite(predictions.astype(float)).all()


def test_score_sensors_does_not_broadcast_history(spark):
    readings_df = spark.range(50).selectExpr(
        "id % 5 AS source_id",
        f"id div 5 * {HOUR} AS dt",
        "48D AS lat",
        "2D AS lon",
        "id AS level",
    )
    scored_df = score_sensors(readings_df, [MeasureSpec("level", 0, 100, 5)], 4.0)
    assert sorted(row.value for row in scored_df.collect()) == list(range(50))
    assert "Broadcast" not in get_physical_plan(scored_df)
