"""Parse JSON text into one row per payload, and flatten maps with dynamic keys into columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.json_values import parse_json_array, parse_json_document
from milieu.session import SETTINGS

# The cheapest schema to parse, for documents that are only validated or counted.
EMPTY_OUTLINE = "boolean"
# A wide table is impractical beyond this many columns; use the long format instead.
MAX_WIDE_COLUMNS = 10_000


def _allow_duplicate_keys(df: DataFrame) -> None:
    # JSON may contain duplicate keys (last value wins); by default Spark rejects such documents.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _set_codegen_method_limit(df: DataFrame) -> None:
    # Casting a payload generates a method too large for the JVM to compile, unless Spark splits it.
    conf = df.sparkSession.conf
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    conf.set(limit_key, conf.get(limit_key, SETTINGS[limit_key]))


def with_payload(
    df: DataFrame, json_expr: str, schema: str = EMPTY_OUTLINE
) -> DataFrame:
    """Parse the SQL expression ``json_expr``, adding ``is_json`` and a ``payload`` with ``schema``.

    Parsing runs inside a single-row generator. With a plain column, Catalyst would inline the
    expression into every filter on it and parse the same document once per predicate.
    """
    _allow_duplicate_keys(df)
    parsed = df.withColumn(
        "_document", F.explode(F.array(parse_json_document(json_expr, schema)))
    )
    return parsed.selectExpr(
        "* EXCEPT (_document)",
        "_document IS NOT NULL AS is_json",
        "_document.value AS payload",
    )


def parse_batch_payloads(raw_df: DataFrame, schema: str = EMPTY_OUTLINE) -> Column:
    """Parse a raw batch into payloads with ``schema``, or null if it is not a JSON array."""
    _allow_duplicate_keys(raw_df)
    return parse_json_array("raw_json", schema)


def explode_batches(raw_df: DataFrame, schema: str) -> DataFrame:
    """Explode raw batches into one row per payload: ``batch_id, ingested_at, pos, payload``."""
    _set_codegen_method_limit(raw_df)
    payloads = F.posexplode(parse_batch_payloads(raw_df, schema)).alias(
        "pos", "payload"
    )
    return raw_df.select("batch_id", "ingested_at", payloads)


def discover_keys(df: DataFrame, column: str) -> list[str]:
    """Return the distinct keys of a map column, raising if there are over ``MAX_WIDE_COLUMNS``."""
    keys = (
        df.select(F.explode(F.map_keys(column))).distinct().take(MAX_WIDE_COLUMNS + 1)
    )
    if len(keys) > MAX_WIDE_COLUMNS:
        raise ValueError(
            f"{column} has over {MAX_WIDE_COLUMNS} keys; name the wanted ones, or keep it as a map."
        )
    return [key for (key,) in keys]


def map_to_columns(
    df: DataFrame, column: str, prefix: str, keys: Iterable[str]
) -> DataFrame:
    """Flatten a map into one column per key, sorted by key. Unlike a pivot, needs no shuffle."""
    other_columns = [name for name in df.columns if name != column]
    value_columns = [
        F.try_element_at(column, F.lit(key)).alias(prefix + key)
        for key in sorted(set(keys))
    ]
    return df.select(*other_columns, *value_columns)
