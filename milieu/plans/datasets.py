"""Readers that provide the clean tables to reports.

A clean, streamed or merged table in the source directory is read directly if it is known to be up
to date with that directory's raw input, or if there is no raw input. Otherwise the table is derived
from the raw input, computing only what the report needs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from milieu.models import air, water, weather
from milieu.runtime import checkpoint, run_concurrently
from milieu.sources.archives import extract_samples, unpack_archives
from milieu.sources.coverage import is_up_to_date
from milieu.sources.inputs import read_documents, read_input, table_path

# Tables that may hold the cleaned data for each raw input, in lookup order.
_DERIVED_TABLES = {
    "weather_raw": ("weather_clean", "weather_live", "weather_merged"),
    "air_raw": ("air_clean", "air_live"),
    "water_archives": ("water_clean", "water_live"),
}


def _read_stored_table(
    spark: SparkSession, source_dir: str, input_name: str, columns: Sequence[str]
) -> DataFrame | None:
    for table_name in _DERIVED_TABLES[input_name]:
        if is_up_to_date(spark, source_dir, table_name, input_name):
            df = spark.read.parquet(table_path(source_dir, table_name))
            if set(columns) <= set(df.columns):
                return df.select(*columns)
    return None


def weather_rows(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = weather.COLUMNS
) -> DataFrame:
    """Load the clean weather table, optionally limited to ``columns`` (including the keys)."""
    if (
        stored_df := _read_stored_table(spark, source_dir, "weather_raw", columns)
    ) is not None:
        return stored_df
    return weather.clean(read_documents(spark, source_dir, "weather_raw"), columns)


def weather_readings(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Load the keys and ``columns`` of the clean weather table, dropping rows with a null key."""
    return weather_rows(spark, source_dir, [*weather.KEYS, *columns]).dropna(
        subset=weather.KEYS
    )


def load_clean_air(
    spark: SparkSession, source_dir: str, columns: Sequence[str] = air.COLUMNS
) -> DataFrame:
    """Load the clean air table, optionally limited to ``columns`` (including the keys).

    Detail columns require the raw payloads.
    """
    if (
        stored_df := _read_stored_table(spark, source_dir, "air_raw", columns)
    ) is not None:
        return stored_df
    return air.clean(read_documents(spark, source_dir, "air_raw"), columns)


def air_readings(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Load the keys and ``columns`` of the clean air table, dropping rows with a null key."""
    return load_clean_air(spark, source_dir, [*air.KEYS, *columns]).dropna(
        subset=air.KEYS
    )


def read_city_tables(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the monitored cities and their aliases."""
    return read_input(spark, source_dir, "cities"), read_input(
        spark, source_dir, "city_aliases"
    )


def water_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the clean water table."""
    if (
        stored_df := _read_stored_table(
            spark, source_dir, "water_archives", water.COLUMNS
        )
    ) is not None:
        return stored_df
    archives = read_documents(spark, source_dir, "water_archives")
    samples = extract_samples(unpack_archives(archives, water.SOURCE_COLUMNS))
    return water.clean_samples(
        checkpoint(samples.select(*water.SOURCE_COLUMNS)),
        *read_city_tables(spark, source_dir),
    ).select(*water.COLUMNS)


def load_clean_tables(
    spark: SparkSession,
    source_dir: str,
    job: Callable[[str, DataFrame], DataFrame] = lambda name, df: df,
    *,
    copies: bool = False,
) -> dict[str, DataFrame]:
    """Load the four clean tables, apply ``job(name, df)`` to each and return the results by name.

    The inputs are processed concurrently. Weather is parsed once for both ``weather_clean`` and
    ``dim_city``. Set ``copies`` if ``job`` writes all rows and returns the stored copy, so that
    ``dim_city`` can be built from that copy; otherwise the weather data is checkpointed.
    """

    def process_weather_tables() -> list[DataFrame]:
        if copies:
            stored_df = job("weather_clean", weather_rows(spark, source_dir))
            return [stored_df, job("dim_city", weather.get_latest_locations(stored_df))]
        clean_df = checkpoint(weather_rows(spark, source_dir))
        return run_concurrently(
            spark,
            lambda: job("weather_clean", clean_df),
            lambda: job("dim_city", weather.get_latest_locations(clean_df)),
        )

    (weather_df, locations_df), air_df, water_df = run_concurrently(
        spark,
        process_weather_tables,
        lambda: job("air_clean", load_clean_air(spark, source_dir)),
        lambda: job("water_clean", water_rows(spark, source_dir)),
    )
    return {
        "weather_clean": weather_df,
        "air_clean": air_df,
        "dim_city": locations_df,
        "water_clean": water_df,
    }
