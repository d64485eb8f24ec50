"""Row-level data quality rules and violation counts for each table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import parse_iso_date
from milieu.operators.profiling import count_rule_violations
from milieu.operators.unions import union_with_label
from milieu.plans.datasets import load_clean_air, weather_rows
from milieu.sources.inputs import SAMPLE_COLUMNS, read_input

WEATHER_RULES = {
    "has_key": "city_id IS NOT NULL AND dt IS NOT NULL",
    "has_name": "coalesce(city_name, '') != ''",
    "position_on_earth": "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180",
    "temperature_in_celsius": "temperature BETWEEN -90 AND 60",
    "temperature_within_extremes": "temperature BETWEEN temp_min AND temp_max",
    "humidity_in_percent": "humidity BETWEEN 0 AND 100",
    "pressure_in_hpa": "pressure BETWEEN 850 AND 1100",
    "wind_possible": "wind_speed >= 0 AND wind_deg BETWEEN 0 AND 360",
    "sunrise_before_sunset": "sunrise < sunset",
}
AIR_RULES = {
    "has_key": "station_id IS NOT NULL AND dt IS NOT NULL",
    "has_index": "aqi IS NOT NULL",
    "position_on_earth": "lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180",
    "index_on_scale": "aqi BETWEEN 0 AND 500",
    "index_covers_pollutants": (
        "aqi >= greatest(iaqi_co, iaqi_no2, iaqi_o3, iaqi_pm10, iaqi_pm25, iaqi_so2)"
    ),
    "humidity_in_percent": "iaqi_humidity BETWEEN 0 AND 100",
    "pressure_in_hpa": "iaqi_pressure BETWEEN 850 AND 1100",
}
SAMPLE_RULES = {
    "has_key": "referenceprel IS NOT NULL AND cdreseau IS NOT NULL",
    "has_name": "coalesce(trim(nomcommuneprinc), '') != ''",
    "has_valid_date": "sample_date IS NOT NULL",
    "verdicts_known": " AND ".join(
        f"{name} IN ('C', 'N', 'S', 'D')"
        for name in SAMPLE_COLUMNS
        if "conformite" in name
    ),
}


def plausibility_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the weather, air and water rows that violate each plausibility rule.

    These rules catch values that pass type validation, such as a temperature in kelvin.
    Each table is scanned once for all its rules, and nulls violate only the ``has_*`` rules.
    """
    samples = read_input(spark, source_dir, "water_samples")
    dated_samples = samples.withColumn("sample_date", parse_iso_date(F.col("dateprel")))
    violations = {
        "weather_clean": count_rule_violations(
            weather_rows(spark, source_dir), WEATHER_RULES
        ),
        "air_clean": count_rule_violations(
            load_clean_air(spark, source_dir), AIR_RULES
        ),
        "water_samples": count_rule_violations(dated_samples, SAMPLE_RULES),
    }
    return union_with_label(violations, "table_name")
