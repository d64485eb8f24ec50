"""Partitioning and shared incremental load helpers for the readings tables.

Incrementally loaded tables are partitioned by ``PARTITION_DAY``: the UTC date of the measurement
or, for late-arriving data, the first day of its month. Late readings come from backfills and from
inactive sources, which repeat their last reading in every poll. Partitioning them by day would
make every run write small files across many historical partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.functions.clock import timestamp_ntz_literal
from milieu.sources.warehouse import Table, Warehouse

DAY_COLUMN = "day"
PARTITION_DAY = "filed_under"
MAX_FRESH_DAYS = 3
# Default ingestion times at which a backfill is split into runs.
RUN_CUTOFFS = ("2025-10-24", "2025-10-26")

_READING_DAY = "date(dt_utc)"
_READING_MONTH = f"trunc({_READING_DAY}, 'month')"


def split_into_runs(
    df: DataFrame, arrival_column: str, cutoffs: Sequence[datetime | str]
) -> list[tuple[int, DataFrame]]:
    """Split ``df`` by arrival time at ``cutoffs`` into (run number, rows) pairs, starting at 1."""
    runs = []
    for cutoff in cutoffs:
        runs.append(df.filter(F.col(arrival_column) < timestamp_ntz_literal(cutoff)))
        df = df.filter(F.col(arrival_column) >= timestamp_ntz_literal(cutoff))
    return list(enumerate([*runs, df], start=1))


def with_partition_day(payloads: DataFrame) -> DataFrame:
    """Add the ``PARTITION_DAY`` column to parsed payloads."""
    is_fresh = f"abs(datediff(date(ingested_at), {_READING_DAY})) <= {MAX_FRESH_DAYS}"
    return payloads.withColumn(
        PARTITION_DAY, F.expr(f"IF({is_fresh}, {_READING_DAY}, {_READING_MONTH})")
    )


def get_readings_table(warehouse: Warehouse, name: str, df: DataFrame) -> Table:
    """Return the table for ``df``, partitioned so a run only touches the days it has data for."""
    return warehouse.table(name, df.schema, PARTITION_DAY)


def get_candidate_partitions(table: Table, payloads: DataFrame) -> list[date | None]:
    """Return the day and month partitions that may contain the keys of ``payloads``."""
    candidates_expr = (
        f"explode(array({_READING_DAY}, {_READING_MONTH})) AS {PARTITION_DAY}"
    )
    return table.partitions_of(payloads.selectExpr(candidates_expr))


def upsert_readings(
    table: Table,
    payloads: DataFrame,
    keys: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert one payload per key, rewriting only the files that contain replaced rows."""
    table.merge_reduced(
        payloads, keys, reduce_fn, get_candidate_partitions(table, payloads)
    )


def overwrite_readings(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a clean table, partitioned by each reading's UTC ``day``, and read it back."""
    dated_df = df.withColumn(DAY_COLUMN, F.expr(_READING_DAY))
    table = warehouse.table(name, dated_df.schema, DAY_COLUMN)
    table.replace(dated_df)
    return table.read().drop(DAY_COLUMN)
