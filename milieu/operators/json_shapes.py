"""Structural profiling of JSON payloads, independent of their values."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.json_limits import truncate_to_limits_sql
from milieu.operators.unnest import parse_batch_payloads

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def explode_shapes(raw: DataFrame) -> DataFrame:
    """Explode raw batches into one row per payload: ``batch_id, ingested_at, pos, shape``.

    A shape is the payload's JSON with every string value replaced by "" and every number by 0.
    Billions of payloads share comparatively few shapes, which can be grouped as plain strings.
    """
    structure_pattern = rf'(?:[^"0-9-]++|{_JSON_STRING_PATTERN}\s*+:)*+'
    next_value_pattern = (
        rf'\G({structure_pattern})(?:(?=(")){_JSON_STRING_PATTERN}|[-+.0-9eE]++)'
    )
    # One regex pass replaces numbers with 0 and strings with ""0; the extra 0 is stripped below.
    masked_json = F.regexp_replace("raw_json", next_value_pattern, r"$1$2$2\0")
    shapes = F.coalesce(
        *(
            F.from_json(F.expr(json_sql), "array<string>")
            for json_sql in ("bare", truncate_to_limits_sql("bare"))
        )
    )
    return (
        raw.withColumn("bare", F.replace(masked_json, F.lit('""0'), F.lit('""')))
        .select(
            "batch_id",
            "ingested_at",
            F.posexplode(F.when(parse_batch_payloads(raw).isNotNull(), shapes)).alias(
                "pos", "shape"
            ),
        )
        .withColumn("shape", F.expr("""decode(shape, NULL, 'null', '', '""', shape)"""))
    )


def count_shapes(payloads: DataFrame) -> DataFrame:
    """Return each ``shape`` with its ``payloads`` count, ``first_seen`` and ``last_seen``.

    Payloads from a duplicate batch are counted once. Deduplication uses a hash of the shape, and
    the shape text is emitted in a separate row, so a task holds it once instead of once per payload.
    """
    metadata_and_shape_rows = """inline(array(
        struct(batch_id, ingested_at, pos, NULL AS shape),
        struct(NULL AS batch_id, NULL AS ingested_at, NULL AS pos, shape)))"""
    return (
        payloads.withColumn("digest", F.unhex(F.sha2("shape", 256)))
        .selectExpr("digest", metadata_and_shape_rows)
        .distinct()
        .groupBy("digest", "shape")
        .agg(
            F.count("pos").alias("payloads"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .groupBy("digest")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("shape", "payloads", "first_seen", "last_seen")
            )
        )
        .drop("digest")
    )


def _iter_leaves(shape: str) -> Iterator[tuple[str, str]]:
    type_names = {
        str: "string",
        int: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    stack = [("$", json.loads(shape))]
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict) and value:
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list) and value:
            stack += [(f"{path}[]", child) for child in value]
        else:
            yield path, type_names.get(type(value), "null")


def _distinct_leaves(shapes: pd.Series) -> pd.Series:
    return shapes.map(lambda shape: list(set(_iter_leaves(shape))))


def extract_leaves(shape: Column) -> Column:
    """Return the distinct ``(json_path, json_type)`` of a shape's scalars and empty containers."""
    return_type = "array<struct<json_path: string, json_type: string>>"
    return F.pandas_udf(_distinct_leaves, return_type)(shape)
