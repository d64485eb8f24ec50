"""Reports on the unpacked water samples: name matching, compliance, incidents and coverage."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milieu.models import water
from milieu.operators.names import fuzzy_match_cities, match_cities
from milieu.plans.datasets import read_city_tables
from milieu.sources.inputs import read_input

# 2**15 registers give distinct counts a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15
# Tracking this many spellings bounds each count's error at 0.02% of the total row count.
_MAX_TRACKED_SPELLINGS = 20_000


def _read_samples(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "water_samples")


def commune_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each commune spelling to a monitored city and report the match type.

    Review rows whose ``match_kind`` is substring: a short name also matches any city whose name
    happens to contain it.
    """
    spelling_counts = (
        _read_samples(spark, source_dir)
        .groupBy(F.col(water.COMMUNE_COLUMN).alias("commune"))
        .agg(F.count("*").alias("samples"))
    )
    matched = match_cities(
        spelling_counts, "commune", *read_city_tables(spark, source_dir)
    )
    return matched.select("commune", "city", "match_kind", "samples")


def alias_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest aliases for spellings that differ from a city by an accent, separator or one typo."""
    unmatched = (
        commune_matches(spark, source_dir)
        .filter("city IS NULL AND commune IS NOT NULL")
        .select("commune", "samples")
    )
    suggestions = fuzzy_match_cities(
        unmatched, "commune", read_input(spark, source_dir, "cities")
    )
    return suggestions.select("commune", "city", "distance", "samples")


def water_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report compliance per monitored city and year, with city subtotals and a grand total.

    Each rate is the fraction of compliant samples among those with a pass or fail result.
    """
    conditions = {
        "samples": "true",
        "bact_failed": "plvconformitebacterio = 'N'",
        "bact_passed": "plvconformitebacterio = 'C'",
        "chem_failed": "plvconformitechimique = 'N'",
        "chem_passed": "plvconformitechimique = 'C'",
        "advisory_failed": "'N' IN (plvconformitereferencebact, plvconformitereferencechim)",
    }
    counts_by_spelling = (
        water.filter_valid_dates(_read_samples(spark, source_dir))
        .groupBy(water.COMMUNE_COLUMN, F.year("sample_date").alias("sample_year"))
        .agg(
            *(
                F.count_if(F.expr(predicate)).alias(name)
                for name, predicate in conditions.items()
            )
        )
    )
    return (
        match_cities(
            counts_by_spelling,
            water.COMMUNE_COLUMN,
            *read_city_tables(spark, source_dir),
        )
        .dropna(subset="city")
        .rollup("city", "sample_year")
        .agg(*(F.sum(name).alias(name) for name in conditions))
        .filter("samples > 0")
        .selectExpr(
            "nvl2(city, nvl2(sample_year, 'city_year', 'city'), 'all') AS grain",
            "city",
            "sample_year",
            "samples",
            "bact_failed",
            "chem_failed",
            "advisory_failed",
            "try_divide(bact_passed, bact_passed + bact_failed) AS bact_rate",
            "try_divide(chem_passed, chem_passed + chem_failed) AS chem_rate",
        )
    )


def water_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each network's periods of non-compliance and the date each one was cleared.

    Samples are first aggregated to one result per network and day, so even the largest window
    partition has at most one row per calendar day.
    """
    daily_results = (
        water.filter_valid_dates(_read_samples(spark, source_dir))
        .dropna(subset="cdreseau")
        .filter(water.has_verdict("N") | water.has_verdict("C"))
        .groupBy("cdreseau", "sample_date")
        .agg(F.max(water.has_verdict("N")).alias("failed"))
    )
    network_window = Window.partitionBy("cdreseau").orderBy("sample_date")
    prior_compliant_days = F.count_if(~F.col("failed")).over(
        network_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    failed_date = F.when(F.col("failed"), F.col("sample_date"))
    return (
        daily_results.withColumn("spell", prior_compliant_days)
        .groupBy("cdreseau", "spell")
        .agg(
            F.min(failed_date).alias("start_date"),
            F.max(failed_date).alias("last_failed_date"),
            F.count(failed_date).alias("failing_days"),
            F.max(F.when(~F.col("failed"), F.col("sample_date"))).alias("cleared_date"),
        )
        .filter("failing_days > 0")
        .withColumn("days_to_clear", F.datediff("cleared_date", "start_date"))
        .drop("spell")
    )


def water_sampling_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each supply network's sampling frequency and its longest gap between samples.

    ``longest_gap_start`` is the sample date that starts that gap; ties go to the earliest date.
    A network sampled on a single day has no gaps. Dates are deduplicated first, so each window
    partition has at most one row per calendar day.
    """
    sample_dates = (
        water.filter_valid_dates(_read_samples(spark, source_dir))
        .select("cdreseau", "sample_date")
        .dropna()
        .distinct()
    )
    next_date = F.lead("sample_date").over(
        Window.partitionBy("cdreseau").orderBy("sample_date")
    )
    longest_gap_start = (
        "min_by(sample_date, nvl2(gap, struct(-gap, sample_date), NULL))"
    )
    return (
        sample_dates.withColumn("gap", F.datediff(next_date, "sample_date"))
        .groupBy("cdreseau")
        .agg(
            F.count("*").alias("sample_days"),
            F.min("sample_date").alias("first_date"),
            F.max("sample_date").alias("last_date"),
            F.avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("longest_gap_days"),
            F.expr(longest_gap_start).alias("longest_gap_start"),
        )
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first, because the HLL sketch ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)


def approx_water_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the distinct samples, networks and communes per month, per year and overall.

    HLL sketches are built once per month, then merged for the yearly and overall estimates.
    """
    metrics = {
        "samples": "referenceprel",
        "networks": "cdreseau",
        "communes": water.COMMUNE_COLUMN,
    }
    return (
        water.filter_valid_dates(_read_samples(spark, source_dir))
        .groupBy(F.substring_index("dateprel", "-", 2).alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(_distinct_sketch(column).alias(name) for name, column in metrics.items()),
        )
        .withColumn(
            "period",
            F.expr("explode(array(month, substring_index(month, '-', 1), 'all'))"),
        )
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metrics
            ),
        )
    )


def frequent_communes(
    spark: SparkSession, source_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find the commune spellings with at least ``share`` of the samples, using a top-k sketch.

    The threshold is lowered by 10% so that the sketch's error causes no false negatives.
    """
    threshold = 0.9 * share
    top_k_expr = f"approx_top_k({water.COMMUNE_COLUMN}, {math.ceil(2 / threshold)}, {_MAX_TRACKED_SPELLINGS})"
    return (
        _read_samples(spark, source_dir)
        .filter(F.col(water.COMMUNE_COLUMN) != "")
        .agg(F.expr(top_k_expr).alias("frequent"), F.count("*").alias("total_rows"))
        .select(F.inline("frequent").alias("commune", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
