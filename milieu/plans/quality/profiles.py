"""Summary statistics and missing-value reports for the clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milieu.operators.profiling import (
    completeness,
    describe,
    count_missing_by_column,
    select_numeric_columns,
    compute_value_ranges,
)
from milieu.operators.unions import union_with_label
from milieu.plans.datasets import load_clean_air, load_clean_tables, weather_rows
from milieu.runtime import checkpoint


def weather_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute mean, standard deviation, range and exact quartiles per numeric weather column."""
    return describe(select_numeric_columns(weather_rows(spark, source_dir))).drop(
        "missing"
    )


def air_value_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the range and mean of every numeric air column to help spot implausible values."""
    return compute_value_ranges(load_clean_air(spark, source_dir))


def clean_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the dimensions and the share of populated cells for each of the four clean tables."""
    reports = load_clean_tables(
        spark, source_dir, lambda _, df: checkpoint(completeness(df))
    )
    return union_with_label(reports, "table_name")


def missing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank the incomplete weather and air columns by missing-value count, highest first."""
    missing_counts = {
        "weather_clean": count_missing_by_column(weather_rows(spark, source_dir)),
        "air_clean": count_missing_by_column(load_clean_air(spark, source_dir)),
    }
    rank_window = Window.partitionBy("table_name").orderBy(
        F.desc("missing"), "column_name"
    )
    return (
        union_with_label(missing_counts, "table_name")
        .filter("missing > 0")
        .drop("row_count")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .orderBy("table_name", "rank_no")
    )
