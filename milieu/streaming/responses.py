"""Streaming quality checks on the API responses of all feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import WEEK, truncate_timestamp, to_epoch_seconds
from milieu.models.responses import (
    RESPONSE_KEYS,
    HTTP_TOO_MANY_REQUESTS,
    USABLE,
    with_outcome,
)
from milieu.operators.ordered import collapse_runs
from milieu.operators.unions import union_by_name
from milieu.runtime import cached, map_concurrently
from milieu.sources.warehouse import Warehouse
from milieu.streaming.runner import InputStreamRunner
from milieu.streaming.windows import (
    EVENT_HOUR,
    get_hourly_table,
    maintain_window_aggregates,
    with_request_hour,
)

HALF_HOUR_SECONDS = 1800


def _count_outcomes(responses: DataFrame) -> DataFrame:
    window_start = truncate_timestamp(F.col("started_at"), HALF_HOUR_SECONDS).alias(
        "window_start"
    )
    return responses.groupBy(EVENT_HOUR, window_start, "feed", "outcome").agg(
        F.count("*").alias("responses")
    )


def stream_response_triage(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Route incoming responses to usable and rejected tables, and count outcomes per half hour.

    Both tables are deduplicated. Each micro-batch recomputes the counts for its hours from them,
    so late rows are counted in their event-time window and duplicates are ignored.
    """
    warehouse = Warehouse(spark, target_dir)
    runner = InputStreamRunner(source_dir, "api_responses", warehouse)
    classified = with_request_hour(with_outcome(runner.read()).drop("payload"))
    is_usable = F.col("outcome") == USABLE
    routes = {
        get_hourly_table(warehouse, "live_usable_responses", classified): is_usable,
        get_hourly_table(warehouse, "live_rejected_responses", classified): ~is_usable,
    }
    counts_table = get_hourly_table(
        warehouse, "outcome_counts", _count_outcomes(classified)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df.dropDuplicates(list(RESPONSE_KEYS))) as deduped_df:
            hours = counts_table.partitions_of(deduped_df)
            map_concurrently(
                spark,
                lambda table: table.append_new(
                    deduped_df.filter(routes[table]), RESPONSE_KEYS, hours
                ),
                routes,
            )
        counts_table.overwrite(
            _count_outcomes(union_by_name(t.read(hours) for t in routes)), hours
        )

    runner.run(classified, process_batch, "outcome_counts", interval)
    return counts_table.read().drop(EVENT_HOUR)


def stream_failure_bursts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    interval: str | None = None,
    max_gap: int = 45 * 60,
) -> DataFrame:
    """Sessionize failures by feed and city into bursts with gaps of at most ``max_gap`` seconds.

    The stream pre-aggregates into tumbling windows of ``max_gap`` seconds, so all failures in a
    window belong to the same burst. Bursts are built by merging these windows, so a late row can
    extend or merge bursts, and a city that fails continuously still has few rows.
    """
    runner = InputStreamRunner(
        source_dir, "api_responses", Warehouse(spark, target_dir)
    )
    failures = (
        with_outcome(runner.read())
        .filter(F.col("outcome") != USABLE)
        .select(*RESPONSE_KEYS, "started_at", "http_status")
    )
    aggregations = {
        "first_at": F.min("started_at"),
        "last_at": F.max("started_at"),
        "failures": F.count("*"),
        "rate_limited": F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS),
    }
    window_options = {"length": max_gap, "step": max_gap, "name": "failure_slots"}
    window_stats = maintain_window_aggregates(
        runner,
        failures,
        ["feed", "city"],
        aggregations,
        interval=interval,
        **window_options,
    )

    burst_aggregations = {
        "first_at": F.min,
        "last_at": F.max,
        "failures": F.sum,
        "rate_limited": F.sum,
    }
    bursts = collapse_runs(
        window_stats.withColumns(
            {
                bound: to_epoch_seconds(F.col(f"{bound}_at"))
                for bound in ("first", "last")
            }
        ),
        ["feed", "city"],
        "first",
        F.floor(F.col("first") / WEEK),
        max_gap=max_gap,
        until="last",
        totals=burst_aggregations,
    )
    return bursts.filter("failures >= 2").select("feed", "city", *burst_aggregations)
