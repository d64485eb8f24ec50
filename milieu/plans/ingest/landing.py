"""Validating responses and landing them in the raw tables."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import utc_now, timestamp_ntz_literal
from milieu.models.responses import validate_responses, pack_polls
from milieu.operators.joins import null_safe_anti_join, null_safe_semi_join
from milieu.operators.unions import union_by_name
from milieu.runtime import cached
from milieu.sources.inputs import read_documents
from milieu.sources.raw import to_stored_schema, get_raw_table
from milieu.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

REJECTS_SCHEMA = "batch_id bigint, city string, http_status int, reason string"
# Up to this many new poll ids are pushed down as an IN filter; a larger backlog uses a semi join.
MAX_LISTED_POLLS = 1000


class LandingResult(NamedTuple):
    """A feed's raw table and the number of polls and payloads that one run appended."""

    table: Table
    polls: int
    payloads: int


def _filter_pending_polls(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the responses whose poll is not in ``landed``, comparing ids without reading bodies."""
    response_ids_df, landed_ids_df = (
        df.select("batch_id").distinct() for df in (responses, landed)
    )
    pending_ids_df = null_safe_anti_join(response_ids_df, landed_ids_df, ["batch_id"])
    ids = [batch_id for (batch_id,) in pending_ids_df.take(MAX_LISTED_POLLS + 1)]
    if len(ids) > MAX_LISTED_POLLS or None in ids:
        return null_safe_semi_join(responses, pending_ids_df, ["batch_id"])
    return responses.filter(F.col("batch_id").isin(ids))


def land_polls(
    responses: DataFrame,
    feed: str,
    warehouse: Warehouse,
    history: DataFrame | None = None,
) -> LandingResult:
    """Append a feed's new polls to ``<feed>_raw``, and their rejects to ``<feed>_rejects``.

    Each poll is a single row, so it is written atomically. Polls already in the raw table or in
    ``history`` are skipped without reading their response bodies.
    """
    raw_table = get_raw_table(warehouse, f"{feed}_raw")
    rejects_table = warehouse.table(f"{feed}_rejects", REJECTS_SCHEMA)
    pending_df = responses.filter(F.col("feed") == feed)
    if history is not None:
        pending_df = _filter_pending_polls(
            pending_df, union_by_name([raw_table.read(), history])
        )
    elif raw_table.exists():
        pending_df = _filter_pending_polls(pending_df, raw_table.read())
    with cached(pack_polls(pending_df, feed)) as polls:
        rejected_df = polls.select("batch_id", F.inline("rejects"))
        rejects_table.append_new(rejected_df.hint("rebalance"), ["batch_id", "city"])
        batches = to_stored_schema(
            polls.withColumn("ingested_at", timestamp_ntz_literal(utc_now()))
        )
        raw_table.append(batches, one_partition=True)
        totals = polls.agg(
            F.count("*"), F.sum("payload_count"), F.sum("rejected_count")
        ).first()
    poll_count, payload_count, rejected_count = (total or 0 for total in totals)
    log.info(
        "Landed %d %s polls and rejected %d responses", poll_count, feed, rejected_count
    )
    return LandingResult(raw_table, poll_count, payload_count)


def _ingest(
    spark: SparkSession, source_dir: str, target_dir: str | None, feed: str, ids: str
) -> DataFrame:
    responses = read_documents(spark, source_dir, "api_responses")
    batches = land_polls(responses, feed, Warehouse(spark, target_dir)).table.read()
    return batches.selectExpr(
        "batch_id",
        "payload_count",
        "rejected_count",
        f"source_ids AS {ids}",
        "raw_json",
    )


def weather_ingest(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Land each weather poll as one JSON array and return all raw batches with their place ids."""
    return _ingest(spark, source_dir, target_dir, "weather", "place_ids")


def air_ingest(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Land each air poll as one JSON array and return all raw batches with their station ids.

    The provider's status field is not checked, so its error responses are also landed.
    """
    return _ingest(spark, source_dir, target_dir, "air", "station_ids")


def response_rejects(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Split all responses into usable and rejected tables and return the rejects with reasons."""
    warehouse = Warehouse(spark, target_dir)
    with cached(
        validate_responses(read_documents(spark, source_dir, "api_responses"))
    ) as responses:
        warehouse.replace(
            "usable_responses", responses.filter("usable").drop("usable", "outcome")
        )
        rejected_df = warehouse.replace(
            "rejected_responses", responses.filter("NOT usable").drop("usable")
        )
    return rejected_df.selectExpr(
        "batch_id", "feed", "city", "http_status", "outcome AS reason"
    )
