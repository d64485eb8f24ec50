"""Seed data for a new installation: the default cities and their aliases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from milieu.sources.inputs import SCHEMAS, table_path

# France's twenty largest cities with their latitude and longitude, in name-matching priority order.
FRENCH_CITIES = (
    ("Paris", 48.8566, 2.3522),
    ("Marseille", 43.2965, 5.3698),
    ("Lyon", 45.7640, 4.8357),
    ("Toulouse", 43.6045, 1.4440),
    ("Nice", 43.7102, 7.2620),
    ("Nantes", 47.2184, -1.5536),
    ("Montpellier", 43.6109, 3.8772),
    ("Strasbourg", 48.5734, 7.7521),
    ("Bordeaux", 44.8378, -0.5792),
    ("Lille", 50.6292, 3.0573),
    ("Rennes", 48.1173, -1.6778),
    ("Reims", 49.2583, 4.0317),
    ("Saint-Étienne", 45.4397, 4.3872),
    ("Le Havre", 49.4944, 0.1079),
    ("Toulon", 43.1242, 5.9280),
    ("Grenoble", 45.1885, 5.7245),
    ("Dijon", 47.3220, 5.0415),
    ("Angers", 47.4784, -0.5632),
    ("Nîmes", 43.8367, 4.3601),
    ("Villeurbanne", 45.7719, 4.8902),
)
# Spellings used in the water files for city names that contain an accent or an article.
FRENCH_ALIASES = {
    "NIMES": "Nîmes",
    "SAINT-ETIENNE": "Saint-Étienne",
    "HAVRE (LE)": "Le Havre",
}


def create_city_seed(
    spark: SparkSession, cities: Sequence[tuple[str, float, float]] = FRENCH_CITIES
) -> DataFrame:
    """Create a ``cities`` DataFrame from an ordered list of names and coordinates."""
    rows = [(index, *city) for index, city in enumerate(cities)]
    return spark.createDataFrame(rows, SCHEMAS["cities"])


def create_alias_seed(
    spark: SparkSession, aliases: Mapping[str, str] = FRENCH_ALIASES
) -> DataFrame:
    """Create a ``city_aliases`` DataFrame from a mapping of alias to canonical city name."""
    return spark.createDataFrame(list(aliases.items()), SCHEMAS["city_aliases"])


def seed_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the default city and alias tables to ``source_dir`` if missing, and return the cities."""
    for name, df in (
        ("cities", create_city_seed(spark)),
        ("city_aliases", create_alias_seed(spark)),
    ):
        df.hint("rebalance").write.parquet(table_path(source_dir, name), mode="ignore")
    return spark.read.parquet(table_path(source_dir, "cities"))
