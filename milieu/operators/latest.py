"""Top-N selection and latest-record deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Keep the first ``n`` rows per key, numbered from 1 in ``rank_column``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``n`` rows from
    each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def keep_latest(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Null keys compare equal."""
    return top_n_per_key(
        rows, keys, [F.desc(name) for name in version], 1, "_rank"
    ).drop("_rank")
