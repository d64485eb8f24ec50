"""Windowed aggregations over a response stream, with state stored in tables partitioned by hour.

Spark's built-in windows keep every key in memory until the watermark passes, and then drop late
data. Here late rows are never dropped, and a micro-batch reads only the partitions near its rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.clock import (
    HOUR,
    to_epoch_seconds,
    timestamp_to_ntz,
    ntz_to_timestamp,
)
from milieu.models.responses import RESPONSE_KEYS
from milieu.operators.joins import null_safe_semi_join
from milieu.runtime import cached
from milieu.sources.warehouse import Table, Warehouse
from milieu.streaming.runner import InputStreamRunner

# Partition column: whole hours since the epoch.
EVENT_HOUR = "event_hour"


def to_event_hour(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to its ``EVENT_HOUR`` value."""
    return F.floor(to_epoch_seconds(timestamp) / HOUR).cast("bigint")


def with_request_hour(responses: DataFrame) -> DataFrame:
    """Add the request's start hour. Duplicates share it, so it is a safe partition key."""
    return responses.withColumn(EVENT_HOUR, to_event_hour(F.col("started_at")))


def get_hourly_table(warehouse: Warehouse, name: str, df: DataFrame) -> Table:
    """Return a table with ``df``'s schema, partitioned so a micro-batch touches only its hours."""
    return warehouse.table(name, df.schema, EVENT_HOUR)


def maintain_window_aggregates(
    runner: InputStreamRunner,
    responses: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    *,
    length: int,
    step: int,
    name: str,
    interval: str | None,
) -> DataFrame:
    """Maintain and return table ``name`` of ``aggregations`` by ``keys`` and ``started_at`` window.

    Windows last ``length`` seconds and slide by ``step`` seconds. Deduplicated responses are stored
    in ``<name>_log``, from which each micro-batch recomputes only the windows it affects.
    """
    window_keys = [*keys, "window_start"]
    window_hours = math.ceil(length / HOUR)

    def assign_windows(df: DataFrame) -> DataFrame:
        window = F.window(
            ntz_to_timestamp(F.col("started_at")),
            f"{length} seconds",
            f"{step} seconds",
        )
        start = timestamp_to_ntz(F.col("window.start"))
        return df.withColumn("window", window).withColumn("window_start", start)

    def aggregate_windows(windowed: DataFrame) -> DataFrame:
        agg_exprs = (expr.alias(column) for column, expr in aggregations.items())
        aggregated = windowed.groupBy(*window_keys).agg(*agg_exprs)
        return aggregated.withColumn(EVENT_HOUR, to_event_hour(F.col("window_start")))

    events = with_request_hour(responses.dropna(subset="started_at"))
    log_table = get_hourly_table(runner.warehouse, f"{name}_log", events)
    table = get_hourly_table(
        runner.warehouse, name, aggregate_windows(assign_windows(log_table.read([])))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.dropDuplicates([*RESPONSE_KEYS, "started_at"])
        ) as deduped_df:
            hours = log_table.partitions_of(deduped_df)
            log_table.append_new(deduped_df, [*RESPONSE_KEYS, "started_at"], hours)
            nearby_hours = sorted(
                {
                    hour + offset
                    for hour in hours
                    for offset in range(-window_hours, window_hours + 1)
                }
            )
            affected_windows = assign_windows(deduped_df)
            window_rows = null_safe_semi_join(
                assign_windows(log_table.read(nearby_hours)),
                affected_windows,
                window_keys,
            )
            table.redo(
                affected_windows,
                aggregate_windows(window_rows),
                window_keys,
                nearby_hours,
            )

    runner.run(events, process_batch, name, interval)
    return table.read().drop(EVENT_HOUR)
