"""Iterative outlier removal (sigma clipping)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.operators.joins import null_safe_join
from milieu.operators.unions import union_by_name
from milieu.runtime import checkpoint_as_table


def _compute_moments(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``total``, min, max and ``scatter`` (variance times n(n - 1)) per key."""
    scatter = "sum(count) * sum(count * value * value) - pow(sum(count * value), 2)"
    return value_counts.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        F.expr("sum(count * value)").alias("total"),
        F.expr(f"IF(min(value) = max(value), 0D, greatest({scatter}, 0D))").alias(
            "scatter"
        ),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )


def _is_outlier(column: str, sigma: float) -> Column:
    # Avoid division and square roots so that integers on the threshold are compared exactly.
    return F.expr(
        f"scatter > 0 AND pow(n * {column} - total, 2) * (n - 1) > {sigma**2}D * n * scatter"
    )


def sigma_clip(
    df: DataFrame, keys: Sequence[str], column: str, sigma: float = 3
) -> DataFrame:
    """Iteratively remove each key's outliers until none remain.

    An outlier is more than ``sigma`` sample standard deviations from the mean. Returns ``keys,
    kept, removed, passes, mean, std``. Iterations operate on value counts, and only for keys that
    still have an outlier, so each processes much less data than the previous one.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    value_counts = checkpoint_as_table(values.groupBy(*keys, "value").count())
    history: list[DataFrame] = []
    while not (history and value_counts.isEmpty()):
        moments = _compute_moments(value_counts, keys)
        history.append(value_counts.withColumn("passes", F.lit(len(history))))
        unconverged = moments.filter(
            _is_outlier("lowest", sigma) | _is_outlier("highest", sigma)
        )
        inliers = null_safe_join(value_counts, unconverged, keys).filter(
            ~_is_outlier("value", sigma)
        )
        value_counts = checkpoint_as_table(inliers.select(*keys, "value", "count"))
    return (
        _compute_moments(union_by_name(history), [*keys, "passes"])
        .groupBy(*keys)
        .agg(
            F.min("n").alias("kept"),
            F.expr("max(n) - min(n)").alias("removed"),
            F.max("passes").alias("passes"),
            F.expr("max_by(total / n, passes)").alias("mean"),
            F.expr("max_by(sqrt(try_divide(scatter, n * (n - 1D))), passes)").alias(
                "std"
            ),
        )
    )
