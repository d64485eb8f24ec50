"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milieu.runtime import repartition_small_scan

SAMPLE_COLUMNS = (
    "referenceprel",
    "cddept",
    "cdreseau",
    "nomcommuneprinc",
    "dateprel",
    "heureprel",
    "conclusionprel",
    "plvconformitebacterio",
    "plvconformitechimique",
    "plvconformitereferencebact",
    "plvconformitereferencechim",
)

RAW_TABLES = ("weather_raw", "air_raw")
RAW_SCHEMA = "batch_id bigint, ingested_at timestamp_ntz, raw_json string"

SCHEMAS = {
    "cities": "ord bigint, city string, lat double, lon double",
    "city_aliases": "alias_name string, city string",
    "api_responses": """batch_id bigint, feed string, ord bigint, city string, http_status int,
        body string, error_text string, started_at timestamp_ntz, finished_at timestamp_ntz""",
    "poll_runs": """batch_id bigint, feed string, started_at timestamp_ntz,
        finished_at timestamp_ntz, failure string""",
    "weather_raw": RAW_SCHEMA,
    "air_raw": RAW_SCHEMA,
    "load_log": """load_id bigint, table_name string, batch_id bigint, loaded_at timestamp_ntz,
        row_count bigint""",
    "catalog_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "water_archives": """archive_id bigint, url string, file_name string,
        downloaded_at timestamp_ntz, zip_bytes binary""",
    "water_samples": ", ".join(f"{column} string" for column in SAMPLE_COLUMNS),
}

# Repartition keys that evenly distribute the tables holding whole documents.
_DOCUMENT_KEYS = {
    "api_responses": ("batch_id", "city"),
    "weather_raw": ("batch_id",),
    "air_raw": ("batch_id",),
    "catalog_pages": ("page_id",),
    "water_archives": ("archive_id",),
}


def table_path(base_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def input_columns(name: str) -> list[str]:
    """Return the declared columns of an input table, excluding discovered partition columns."""
    return [column.split()[0] for column in SCHEMAS[name].split(",")]


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))
    return df.selectExpr(*input_columns(name))


def read_documents(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning if needed to parse its JSON, HTML or ZIP on all cores."""
    return repartition_small_scan(
        read_input(spark, source_dir, name), *_DOCUMENT_KEYS[name]
    )
