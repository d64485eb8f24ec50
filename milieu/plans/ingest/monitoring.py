"""Monitoring metrics and reconciliation checks for polls and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import HOUR, truncate_timestamp, seconds_between
from milieu.models.responses import FEEDS, HTTP_TOO_MANY_REQUESTS, validate_responses
from milieu.operators.distribution import summarize_values
from milieu.operators.unions import union_with_label, union_by_name
from milieu.sources.inputs import RAW_TABLES, read_documents, read_input
from milieu.sources.warehouse import Warehouse


def ingest_metrics(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the status, duration and request counts of every polling run.

    ``status`` is 1 for a run that finished without error, even if all its requests failed.
    ``api_requests`` counts only usable responses.
    """
    run_keys = ["batch_id", "feed"]
    request_counts = (
        validate_responses(read_documents(spark, source_dir, "api_responses"))
        .groupBy(*run_keys)
        .agg(
            F.count_if("usable").alias("api_requests"),
            F.count_if(~F.col("usable")).alias("failed_requests"),
        )
    )
    duration = seconds_between(F.col("started_at"), F.col("finished_at"))
    runs = read_input(spark, source_dir, "poll_runs").select(
        *run_keys,
        F.expr("int(failure IS NULL AND finished_at IS NOT NULL)").alias("status"),
        duration.cast("double").alias("duration_seconds"),
    )
    metrics = runs.distinct().join(request_counts, run_keys, "left")
    return Warehouse(spark, target_dir).replace(
        "ingest_metrics", metrics.fillna(0, ["api_requests", "failed_requests"])
    )


def feed_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each feed's hourly success rate and exact latency quantiles in milliseconds."""
    latency_ms = (
        seconds_between(F.col("started_at"), F.col("finished_at")) * 1000
    ).cast("double")
    latency_counts = (
        validate_responses(read_documents(spark, source_dir, "api_responses"))
        .groupBy(
            "feed",
            truncate_timestamp(F.col("started_at"), HOUR).alias("hour_start"),
            F.when(latency_ms >= 0, latency_ms).alias("value"),
        )
        .agg(
            F.count("*").alias("weight"),
            F.count_if("usable").alias("usable"),
            F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias(
                "rate_limited"
            ),
        )
    )
    count_aggs = [
        F.sum("weight").alias("requests"),
        F.sum("usable").alias("usable"),
        F.sum("rate_limited").alias("rate_limited"),
    ]
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    return summarize_values(
        latency_counts, ["feed", "hour_start"], quantiles, count_aggs
    ).selectExpr(
        "feed",
        "hour_start",
        "requests",
        "usable",
        "rate_limited",
        "usable / requests AS success_rate",
        *quantiles,
        "max_value AS max_ms",
    )


def poll_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the polling status of every monitored city and feed.

    ``state`` is never_polled, never_answered, failing (the latest request failed) or answering.
    """
    poll_stats = (
        validate_responses(read_documents(spark, source_dir, "api_responses"))
        .groupBy("city", "feed")
        .agg(
            F.count("*").alias("requests"),
            F.count_if("usable").alias("usable"),
            F.expr("max(started_at) FILTER (WHERE usable)").alias("last_usable_at"),
            F.max_by("usable", "batch_id").alias("answering"),
        )
    )
    state_expr = """CASE WHEN requests = 0 THEN 'never_polled' WHEN usable = 0 THEN 'never_answered'
                    WHEN answering THEN 'answering' ELSE 'failing' END AS state"""
    return (
        read_input(spark, source_dir, "cities")
        .withColumn("feed", F.explode(F.lit(list(FEEDS))))
        .join(poll_stats, ["city", "feed"], "left")
        .fillna(0, ["requests", "usable"])
        .selectExpr(
            "ord", "city", "feed", "requests", "usable", "last_usable_at", state_expr
        )
    )


def get_latest_loads(load_log: DataFrame) -> DataFrame:
    """Return each table's latest load log entry, with its total load and row counts."""
    return (
        load_log.groupBy("table_name")
        .agg(
            F.max(F.struct("loaded_at", "load_id", "row_count")).alias("latest"),
            F.count("*").alias("loads"),
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("total_rows"),
        )
        .select("table_name", "latest.*", "loads", "total_rows")
    )


def last_loaded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each table's last load time, the watermark for its next incremental run."""
    return get_latest_loads(read_input(spark, source_dir, "load_log"))


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find raw batches that were lost, never logged, or stored or logged more than once."""
    stored_df = union_with_label(
        {
            name: read_input(spark, source_dir, name).select("batch_id")
            for name in RAW_TABLES
        },
        "table_name",
    )
    logged_df = (
        read_input(spark, source_dir, "load_log")
        .filter(F.col("table_name").isin(*RAW_TABLES) & F.col("batch_id").isNotNull())
        .selectExpr("table_name", "batch_id", "true AS is_entry")
    )
    finding_expr = """CASE WHEN stored_rows = 0 THEN 'lost' WHEN log_entries = 0 THEN 'unlogged'
                      WHEN stored_rows > 1 THEN 'stored_twice'
                      WHEN log_entries > 1 THEN 'logged_twice' END"""
    return (
        union_by_name([stored_df, logged_df])
        .groupBy("table_name", "batch_id")
        .agg(
            F.count_if(F.col("is_entry").isNull()).alias("stored_rows"),
            F.count("is_entry").alias("log_entries"),
        )
        .withColumn("finding", F.expr(finding_expr))
        .dropna(subset="finding")
    )
