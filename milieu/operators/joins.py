"""Equi-joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.runtime import checkpoint

MAX_BROADCAST_BYTES = 64 << 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each join key column.

    Also use this to join an aggregate back to its source rows. A plain join would reuse the
    aggregate's partitioning, and AQE only splits a skewed key when both sides are freshly shuffled.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {right_key}" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, treating nulls as equal."""
    return null_safe_join(left, right.select(*keys).distinct(), keys, "left_semi")


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``left`` rows with no match in ``right``. Unlike ``NOT IN``, null excludes only null."""
    return null_safe_join(left, right.select(*keys), keys, "left_anti")


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join a derived lookup table, broadcasting it if small to avoid shuffling wide rows.

    The lookup is materialized and measured first because Spark's size estimate is unreliable.
    """
    lookup = checkpoint(lookup)
    (size_bytes,) = lookup.selectExpr("sum(octet_length(to_json(struct(*))))").first()
    strategy = "broadcast" if (size_bytes or 0) <= MAX_BROADCAST_BYTES else "merge"
    return null_safe_join(df, lookup.hint(strategy), keys)
