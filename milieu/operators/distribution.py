"""Exact summary statistics and histograms for distributions of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.operators.joins import null_safe_join
from milieu.operators.ordered import with_range_slices, with_running_total
from milieu.runtime import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _interpolate_quantile(quantile: float) -> Column:
    """Interpolate between the two sorted values around position ``quantile * (n - 1)``."""
    lower = f"min(value) FILTER (WHERE _reached > floor({quantile}D * (_count - 1)))"
    upper = f"min(value) FILTER (WHERE _reached > ceil({quantile}D * (_count - 1)))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * ({quantile}D * (max(_count) - 1) % 1)"
    )


def summarize_values(
    value_counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute summary statistics per key from rows of a double ``value`` and its ``weight``.

    Returns ``value_count``, ``missing`` (the weight of null values), ``mean_value``,
    ``std_value`` (sample standard deviation), ``min_value``, the exact ``quantiles``,
    ``max_value`` and any ``extra_aggs``. Spark's built-in ``percentile`` holds all distinct values
    of a key in one task's memory, so they are ranked in parallel range slices instead.
    """
    sliced = with_range_slices(value_counts, keys, ["value"])
    non_null_weight = F.expr("IF(value IS NULL, 0, weight)")
    means = sliced.groupBy(*keys).agg(
        F.sum(non_null_weight).alias("_count"),
        F.try_divide(F.expr("sum(value * weight)"), F.sum(non_null_weight)).alias(
            "_mean"
        ),
    )
    ranked = with_running_total(sliced, keys, ["value"], non_null_weight, "_reached")
    stddev_sql = """CASE WHEN max(_count) < 2 THEN NULL WHEN min(value) = max(value) THEN 0D
                        ELSE sqrt(sum(weight * pow(value - _mean, 2)) / (max(_count) - 1)) END"""
    return (
        null_safe_join(ranked, means, keys)
        .groupBy(*keys)
        .agg(
            F.max("_count").alias("value_count"),
            (F.sum("weight") - F.max("_count")).alias("missing"),
            F.max("_mean").alias("mean_value"),
            F.expr(stddev_sql).alias("std_value"),
            F.min("value").alias("min_value"),
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
            F.max("value").alias("max_value"),
            *extra_aggs,
        )
    )


def _bin_edges(low: float, high: float, bins: int) -> list[float]:
    """Compute bin edges in exact arithmetic, so a value on an edge falls in the upper bin."""
    margin = Fraction(1, 2) if low == high else 0
    first = Fraction(repr(low)) - margin
    last = Fraction(repr(high)) + margin
    return [float(first + (last - first) * step / bins) for step in range(bins + 1)]


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Count a column's finite values in equal-width bins: ``bin, bin_low, bin_high, records``.

    The bins span the minimum to the maximum, or a unit interval centred on a constant value. The
    last bin includes its upper edge and empty bins are kept. Returns no rows if there are no
    finite values.
    """
    values = df.select(F.col(column).cast("double").alias("value"))
    value_counts = checkpoint(
        values.filter(F.abs("value") < math.inf).groupBy("value").count()
    )
    low, high = value_counts.agg(F.min("value"), F.max("value")).first()
    edges = _bin_edges(low or 0.0, high or 0.0, bins)
    bin_index = sum(
        ((F.col("value") >= edge).cast("int") for edge in edges[1:-1]), F.lit(0)
    )
    bin_counts = value_counts.groupBy(bin_index.alias("bin")).agg(
        F.sum("count").alias("records")
    )
    all_bins = df.sparkSession.range(0, 0 if low is None else bins, numPartitions=1)
    return (
        all_bins.select(F.col("id").cast("int").alias("bin"))
        .join(bin_counts, "bin", "left")
        .select(
            "bin",
            F.get(F.lit(edges), "bin").alias("bin_low"),
            F.get(F.lit(edges[1:]), "bin").alias("bin_high"),
            F.coalesce("records", F.lit(0)).alias("records"),
        )
    )
