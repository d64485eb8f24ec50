"""Building and sending the API requests for a poll."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import utc_now, timestamp_ntz_literal
from milieu.models.responses import FEEDS, Endpoints, build_requests
from milieu.runtime import create_single_row
from milieu.sources.inputs import SCHEMAS, read_input
from milieu.sources.transport import Transport, replay_feeds
from milieu.sources.warehouse import Warehouse

POLL_INTERVAL_SECONDS = 1800
# batch_id = half hours since the epoch * IDS_PER_HALF_HOUR + collector number.
IDS_PER_HALF_HOUR = 1_000_000


def request_plan(
    spark: SparkSession, source_dir: str, *, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """Build the request URLs for one poll from the city list, three per city."""
    return build_requests(read_input(spark, source_dir, "cities"), endpoints)


def _record_runs(
    warehouse: Warehouse,
    batch_id: int,
    started_at: datetime,
    failure_reason: str | None,
) -> None:
    runs = create_single_row(
        warehouse.spark,
        batch_id=F.lit(batch_id).cast("bigint"),
        started_at=timestamp_ntz_literal(started_at),
        finished_at=timestamp_ntz_literal(utc_now()),
        failure=F.lit(failure_reason).cast("string"),
    ).withColumn("feed", F.explode(F.lit(list(FEEDS))))
    warehouse.parted("poll_runs", SCHEMAS["poll_runs"]).write_part(runs, batch_id)


def fetch_feeds(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    transport: Transport | None = None,
    endpoints: Endpoints = Endpoints(),
    batch_id: int | None = None,
) -> DataFrame:
    """Send one poll's requests and store the responses and run metadata for downstream jobs.

    Failed requests are also stored in ``api_responses``. ``batch_id`` defaults to the id of the
    current half hour, and a poll that is already stored is not sent again. Without a
    ``transport``, the latest responses stored in the source directory are replayed.
    """
    if batch_id is None:
        batch_id = int(time.time() // POLL_INTERVAL_SECONDS) * IDS_PER_HALF_HOUR
    warehouse = Warehouse(spark, target_dir)
    table = warehouse.parted("api_responses", SCHEMAS["api_responses"])
    if batch_id not in table.parts():
        transport = transport or replay_feeds(
            read_input(spark, source_dir, "api_responses")
        )
        responses = transport(
            request_plan(spark, source_dir, endpoints=endpoints)
        ).withColumns(
            {
                "batch_id": F.lit(batch_id).cast("bigint"),
                "body": F.make_valid_utf8(F.col("content").cast("string")),
            }
        )
        started_at = utc_now()
        failure_reason = "the answers could not be stored"
        try:
            table.write_part(responses, batch_id)
            failure_reason = None
        finally:
            _record_runs(warehouse, batch_id, started_at, failure_reason)
    return table.read([batch_id]).select(
        "ord", "city", "feed", "http_status", "body", "error_text"
    )
