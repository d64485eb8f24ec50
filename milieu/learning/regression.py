"""Linear regression of the air quality index (AQI) on weather features."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.plans.snapshots.reports import read_paired_responses
from milieu.runtime import create_single_row

WEATHER_FEATURES = ("temperature", "humidity", "pressure", "wind_speed")
# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def _solve_normal_equations(
    means: np.ndarray, covariance: np.ndarray
) -> tuple[list[float], float] | None:
    """Return ``([intercept, *slopes], r2)`` from moments that list the features, then the target."""
    stddevs = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(stddevs, stddevs)
    feature_corr = correlation[:-1, :-1]
    target_corr = correlation[:-1, -1]
    if (
        not np.isfinite(correlation).all()
        or np.linalg.eigvalsh(feature_corr)[0] < _COLLINEARITY_TOLERANCE
    ):
        return None
    standardized_slopes = np.linalg.solve(feature_corr, target_corr)
    slopes = standardized_slopes * stddevs[-1] / stddevs[:-1]
    intercept = means[-1] - slopes @ means[:-1]
    return [float(intercept), *slopes.tolist()], float(
        standardized_slopes @ target_corr
    )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Fit ordinary least squares on the complete rows and return ``term, coefficient, pairs, r2``.

    A single aggregation computes the centred moments, which also show whether the solution is
    unique. If it is not, or the target is constant, ``coefficient`` and ``r2`` are null rather
    than an arbitrary solution.
    """
    columns = [*feature_cols, target_col]
    complete_df = df.selectExpr(
        *(f"double({name}) AS {name}" for name in columns)
    ).dropna()
    row_count, has_variance, means, covariances = complete_df.agg(
        F.count("*"),
        F.expr(" AND ".join(f"min({name}) < max({name})" for name in columns)),
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(*sorted((a, b))) for a in columns for b in columns)),
    ).first()
    fit = (
        _solve_normal_equations(
            np.array(means), np.reshape(covariances, (len(columns), -1))
        )
        if has_variance
        else None
    )
    coefficients, r2 = fit or ([None] * len(columns), None)
    term_structs = F.arrays_zip(
        F.lit(["intercept", *feature_cols]), F.lit(coefficients).cast("array<double>")
    )
    return create_single_row(df.sparkSession).select(
        F.inline(term_structs).alias("term", "coefficient"),
        F.lit(row_count).cast("bigint").alias("pairs"),
        F.lit(r2).cast("double").alias("r2"),
    )


def aqi_weather_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress the AQI on the temperature, humidity, pressure and wind speed from the same poll."""
    pairs_df = read_paired_responses(spark, source_dir, "aqi", *WEATHER_FEATURES)
    return fit_least_squares(pairs_df, WEATHER_FEATURES, "aqi")
