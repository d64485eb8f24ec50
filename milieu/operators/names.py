"""Match place names against an ordered city list using only equi-joins.

The city list is expanded into every join key a name could match on, then deduplicated to the
first city per key. Each key therefore joins to at most one row, regardless of the list's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.functions.text import normalize_name
from milieu.runtime import checkpoint, repartition_small_scan


def _first_city_per_key(keyed_cities: DataFrame, key: str) -> DataFrame:
    # Hint a sort-merge join: Spark estimates the size from the city list and might broadcast
    # this table, although it is far larger.
    first_cities = keyed_cities.groupBy(key).agg(
        F.min(F.struct("ord", "city")).alias("first")
    )
    return first_cities.select(key, "first.*").hint("merge")


def _city_substrings(cities: DataFrame) -> DataFrame:
    """Return every non-empty substring of each lowercased city name."""
    return (
        repartition_small_scan(cities, "ord")
        .selectExpr("ord", "city", "lower(city) AS name")
        .withColumn("start", F.expr("explode(sequence(1, length(name)))"))
        .withColumn("stop", F.expr("explode(sequence(start, length(name)))"))
        .withColumn("fragment", F.expr("substring(name, start, stop - start + 1)"))
    )


def build_substring_lookup(cities: DataFrame, *, exact: bool = False) -> DataFrame:
    """Build a lookup table from each lowercased ``fragment`` to its first matching ``city``."""
    keyed_cities = (
        cities.withColumn("fragment", F.lower("city"))
        if exact
        else _city_substrings(cities)
    )
    return _first_city_per_key(keyed_cities.filter("fragment != ''"), "fragment")


def match_cities(
    names: DataFrame,
    column: str,
    cities: DataFrame,
    aliases: DataFrame,
    *,
    exact: bool = False,
) -> DataFrame:
    """Add the matching ``city`` and the ``match_kind`` for each name in ``column``.

    Aliases are resolved to their city first. A name then matches the first listed city that
    contains it, or that equals it if ``exact`` is set. Matching is case-insensitive, with no other
    normalization. Null and empty names never match, and the row count is preserved. For repeated
    calls, pass the materialized result of ``build_substring_lookup`` as ``cities``.
    """
    lookup = (
        cities
        if "fragment" in cities.columns
        else build_substring_lookup(cities, exact=exact)
    )
    match_kind = F.expr(
        """CASE WHEN city IS NULL THEN 'none' WHEN replacement IS NOT NULL THEN 'alias'
                WHEN fragment = lower(city) THEN 'exact' ELSE 'substring' END"""
    )
    replacements = aliases.selectExpr(f"alias_name AS {column}", "city AS replacement")
    return (
        names.join(replacements, column, "left")
        .withColumn("fragment", F.lower(F.coalesce("replacement", column)))
        .join(lookup, "fragment", "left")
        .select(*names.columns, "city", match_kind.alias("match_kind"))
    )


def _with_edit_keys(names: DataFrame) -> DataFrame:
    """Explode each normalized name in ``folded`` into join keys for fuzzy matching.

    The keys are the name itself and its variants with ``*`` inserted or substituted at each
    position. Two names share a wildcard key if and only if their edit distance is at most 1, so
    matches need no further verification.
    """
    edit_keys_sql = """concat(array(folded), flatten(transform(sequence(1, length(folded) + 1), at -> array(
                overlay(folded PLACING '*' FROM at FOR 0),
                overlay(folded PLACING '*' FROM at FOR 1)))))"""
    return names.withColumn("edit_key", F.explode(F.expr(edit_keys_sql)))


def fuzzy_match_cities(names: DataFrame, column: str, cities: DataFrame) -> DataFrame:
    """Add the ``city`` within edit distance 1 of each distinct row's name, and its ``distance``.

    Case, accents and separators are normalized first. The closest city is chosen, with ties broken
    by list order. Unmatched names are dropped.
    """
    normalized_cities = cities.select(
        "ord", "city", normalize_name(F.col("city")).alias("folded")
    )
    valid_cities = repartition_small_scan(
        checkpoint(normalized_cities.filter("folded != ''")), "ord"
    )
    lengths = valid_cities.selectExpr(
        "explode(sequence(length(folded) - 1, length(folded) + 1)) AS size"
    )
    candidates = (
        names.withColumn("folded", normalize_name(F.col(column)))
        .filter("folded != ''")
        .join(lengths.distinct(), F.length("folded") == F.col("size"), "left_semi")
    )
    return (
        _with_edit_keys(candidates)
        .join(
            _first_city_per_key(_with_edit_keys(valid_cities), "edit_key"), "edit_key"
        )
        .withColumn("distance", F.col("edit_key").contains("*").cast("int"))
        .groupBy(*names.columns)
        .agg(F.min(F.struct("distance", "ord", "city")).alias("best"))
        .select(*names.columns, "best.city", "best.distance")
    )
