"""Water quality table: drinking-water samples from the monitored cities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.clock import parse_iso_date
from milieu.operators.joins import join_lookup
from milieu.operators.names import match_cities

COMMUNE_COLUMN = "nomcommuneprinc"
# Source-to-target column mapping, in output order.
COLUMN_MAPPING = {
    "dateprel": "DATE_PLV",
    "nomcommuneprinc": "CITY_NAME",
    "plvconformitereferencebact": "CONFORMITE_REF_BACT",
    "plvconformitereferencechim": "CONFORMITE_REF_CHIM",
    "plvconformitebacterio": "CONFORMITE_BACT",
    "plvconformitechimique": "CONFORMITE_CHIM",
    "conclusionprel": "CONCLUSION_PLV",
}
SOURCE_COLUMNS = tuple(COLUMN_MAPPING)
COLUMNS = tuple(COLUMN_MAPPING.values())
SCHEMA = ", ".join(f"{name} string" for name in COLUMNS)


def filter_monitored_cities(
    df: DataFrame, cities: DataFrame, aliases: DataFrame, *, exact: bool = False
) -> DataFrame:
    """Keep the rows whose commune is a monitored city, adding the matched ``city``.

    Matching runs on the distinct commune names only and the result is joined back once, so
    ``df`` is scanned twice.
    """
    matches = match_cities(
        df.select(COMMUNE_COLUMN).distinct(),
        COMMUNE_COLUMN,
        cities,
        aliases,
        exact=exact,
    )
    return join_lookup(
        df, matches.select(COMMUNE_COLUMN, "city").dropna(), [COMMUNE_COLUMN]
    )


def clean_samples(
    samples: DataFrame, cities: DataFrame, aliases: DataFrame, *, exact: bool = False
) -> DataFrame:
    """Filter samples to the monitored cities and apply ``COLUMN_MAPPING``, keeping duplicates.

    Unmapped columns of ``samples`` are passed through.
    """
    monitored = filter_monitored_cities(samples, cities, aliases, exact=exact)
    return (
        monitored.withColumn(COMMUNE_COLUMN, F.col("city"))
        .drop("city")
        .withColumnsRenamed(COLUMN_MAPPING)
    )


def filter_valid_dates(samples: DataFrame) -> DataFrame:
    """Keep the source rows with a valid date, adding the parsed value as ``sample_date``."""
    return samples.withColumn("sample_date", parse_iso_date(F.col("dateprel"))).dropna(
        subset="sample_date"
    )


def has_verdict(code: str) -> Column:
    """Check if the bacterial or chemical result is ``code`` (C: compliant, N: non-compliant)."""
    return F.expr(
        f"plvconformitebacterio <=> '{code}' OR plvconformitechimique <=> '{code}'"
    )
