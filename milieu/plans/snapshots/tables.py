"""Nested and wide tables built from the collected API responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milieu.models import snapshots
from milieu.models.responses import FEEDS
from milieu.operators.profiling import profile_wide_tables
from milieu.runtime import cached, checkpoint, run_concurrently
from milieu.sources.inputs import read_documents, read_input
from milieu.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

AIR_FEEDS = ("air",)
BUNDLE_FEEDS = ("weather", "pollution")


def read_poll_responses(
    spark: SparkSession, source_dir: str, feeds: Sequence[str], *fields: str
) -> DataFrame:
    """Read ``fields`` from the stored ``feeds`` responses, pivoted to one row per poll and city."""
    return snapshots.pivot_poll_responses(
        read_documents(spark, source_dir, "api_responses"), feeds, fields
    )


def _report_dropped(
    responses: DataFrame, feeds: Sequence[str], warehouse: Warehouse, table_name: str
) -> None:
    dropped = snapshots.get_dropped_responses(responses, feeds).hint("rebalance")
    table = warehouse.parted(table_name, dropped.schema)
    table.replace(dropped)
    log.info("Dropped answers are listed in %s", table.path)


def air_records(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Convert each successful air response into a nested record for the requested city.

    Failed responses and the provider's error envelopes are listed in ``dropped_air_answers``.
    """
    responses = read_poll_responses(
        spark, source_dir, AIR_FEEDS, *snapshots.AIR_RECORD_FIELDS
    )
    responses = checkpoint(responses.drop("air_body"))
    _report_dropped(
        responses, AIR_FEEDS, Warehouse(spark, target_dir), "dropped_air_answers"
    )
    return snapshots.air_records(responses)


def pollution_bundles(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Combine each city's pollution and weather responses from one poll into a nested record.

    If either request failed, the city is dropped and listed in ``dropped_bundle_answers``.
    """
    responses = checkpoint(read_poll_responses(spark, source_dir, BUNDLE_FEEDS))
    _report_dropped(
        responses, BUNDLE_FEEDS, Warehouse(spark, target_dir), "dropped_bundle_answers"
    )
    return snapshots.build_bundles(responses, read_input(spark, source_dir, "cities"))


def air_wide(
    spark: SparkSession, source_dir: str, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Flatten the air records into a wide table with one column per indicator.

    Pass ``keys`` to select indicators explicitly, which pins the schema and saves a scan.
    """
    responses = read_poll_responses(
        spark, source_dir, AIR_FEEDS, *snapshots.AIR_METRICS
    )
    return snapshots.build_wide_table(responses, snapshots.air_table_spec(), keys)


def weather_pollution_wide(
    spark: SparkSession, source_dir: str, *, keys: Sequence[str] = ()
) -> DataFrame:
    """Flatten the bundles into a wide table with one column per pollution component.

    Pass ``keys`` to select components explicitly, which pins the schema and saves a scan.
    """
    responses = read_poll_responses(
        spark, source_dir, BUNDLE_FEEDS, *snapshots.BUNDLE_METRICS
    )
    enriched = snapshots.with_city_coordinates(
        responses, read_input(spark, source_dir, "cities")
    )
    return snapshots.build_wide_table(enriched, snapshots.bundle_table_spec(), keys)


def snapshot_profile(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Profile each column of both wide tables, regardless of how many keys the responses contain.

    Reports missing values for every column, plus the mean, standard deviation, range and exact
    quartiles for numeric columns. Unusable responses are listed in ``dropped_answers``.
    """
    metrics = (*snapshots.AIR_METRICS, *snapshots.BUNDLE_METRICS)
    body_columns = (f"{feed}_body" for feed in FEEDS)
    table_specs = {
        snapshots.AIR_SOURCE: snapshots.air_table_spec(),
        snapshots.BUNDLE_SOURCE: snapshots.bundle_table_spec(),
    }
    warehouse = Warehouse(spark, target_dir)
    with cached(
        read_poll_responses(spark, source_dir, FEEDS, *metrics).drop(*body_columns)
    ) as responses:
        enriched = snapshots.with_city_coordinates(
            responses, read_input(spark, source_dir, "cities")
        )
        _, profile = run_concurrently(
            spark,
            lambda: _report_dropped(responses, FEEDS, warehouse, "dropped_answers"),
            lambda: checkpoint(profile_wide_tables(enriched, table_specs)),
        )
    for shape in profile.coalesce(1).groupBy("source", "row_count").count().collect():
        log.info("The %s table has %d rows and %d columns", *shape)
    return profile
