"""Helpers for fitting linear models in a single pass and recording evaluation metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.clock import utc_now, timestamp_ntz_literal
from milieu.runtime import create_single_row
from milieu.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORES_SCHEMA = "model string, scored_at timestamp_ntz, metric string, value double"
# Large enough to guarantee a unique solution, small enough to add negligible bias.
_RIDGE_PENALTY = 1e-3
# Real AQI and concentration values are far below e**20; the cap only keeps extreme predictions finite.
_MAX_LOG = 20.0


def to_log_scale(value: Column | str) -> Column:
    """Apply a capped ``log1p`` to a pollution level to stabilise variance; negatives become null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.when(value >= 0, F.least(F.log1p(value), F.lit(_MAX_LOG)))


def from_log_scale(log_value: Column) -> Column:
    """Invert ``to_log_scale``, clamping so that the result is finite and non-negative."""
    return F.expm1(F.greatest(F.least(log_value, F.lit(_MAX_LOG)), F.lit(0.0)))


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Regress ``label`` on non-null ``features`` and return the prediction as a column expression.

    Rows with a null label are ignored. If no labelled rows remain, the prediction is 0.
    """
    labeled_df = train_df.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    ).dropna(subset="label")
    min_label, max_label = labeled_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(labeled_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))


def record_scores(
    predictions_df: DataFrame,
    metrics: Mapping[str, str],
    warehouse: Warehouse,
    model_name: str,
) -> None:
    """Evaluate SQL metrics on held-out predictions, log them and append them to ``model_scores``."""
    metrics_df = predictions_df.selectExpr(
        *(f"double({sql}) AS {name}" for name, sql in metrics.items())
    )
    scores = metrics_df.first().asDict()
    log.info("%s scored %s", model_name, scores)
    score_structs = [
        F.struct(
            F.lit(name).alias("metric"), F.lit(value).cast("double").alias("value")
        )
        for name, value in scores.items()
    ]
    run_df = create_single_row(
        warehouse.spark,
        model=F.lit(model_name),
        scored_at=timestamp_ntz_literal(utc_now()),
    )
    scores_df = run_df.select("*", F.inline(F.array(*score_structs)))
    warehouse.table("model_scores", SCORES_SCHEMA).append(scores_df)
