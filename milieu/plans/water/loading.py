"""Twice-monthly load of new water samples from the archives listed in the catalogue."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.functions.clock import utc_now, timestamp_ntz_literal
from milieu.models import water
from milieu.operators.joins import null_safe_anti_join
from milieu.operators.unions import union_by_name
from milieu.plans.datasets import read_city_tables
from milieu.plans.water.catalog import get_links_to_fetch, build_replay_transport
from milieu.runtime import checkpoint, create_single_row
from milieu.sources import paths
from milieu.sources.archives import (
    AUDIT_SCHEMA,
    extract_audits,
    extract_samples,
    unpack_archives,
)
from milieu.sources.catalog import FIRST_LOAD_SINCE
from milieu.sources.downloads import download
from milieu.sources.inputs import SCHEMAS, read_input, table_path
from milieu.sources.transport import Transport
from milieu.sources.warehouse import BASE_PART, MultipartTable, Warehouse

log = logging.getLogger(__name__)

WATER_TABLE = "water_clean"
# Downloaded archives are keyed by (href, updated); archives supplied as input by archive_id.
LOAD_AUDIT_SCHEMA = (
    f"href string, updated date, archive_id bigint, sha256 string, {AUDIT_SCHEMA}"
)
# A link with a new date counts as a new release and is loaded again.
_RELEASE_KEYS = ("href", "updated")


class ArchiveSink(NamedTuple):
    """A sample table and the audit table that records the source archives of each part.

    Samples have no primary key, so the audit table is what prevents duplicate loads. Audit rows
    are written first and take effect only once the matching sample part exists.
    """

    table: MultipartTable
    audit: MultipartTable
    keys: Sequence[str]

    def _earlier(self, part: int) -> list[int]:
        return [part_no for part_no in self.table.parts() if part_no < part]

    def _dealt_with(self, part: int) -> DataFrame:
        return self.audit.read(self._earlier(part)).filter("outcome != 'unreadable'")

    def unseen(self, archives: DataFrame, part: int) -> DataFrame:
        """Return the archives not processed in an earlier part. Unreadable ones are retried."""
        if not self._earlier(part):
            return archives
        return null_safe_anti_join(archives, self._dealt_with(part), self.keys)

    def unpack(self, archives: DataFrame, part: int) -> DataFrame:
        """Unpack the archives, skipping content an earlier part loaded under other key columns."""
        archives = archives.withColumn("sha256", F.sha2("zip_bytes", 256))
        is_loaded = None
        if self._earlier(part):
            other_key_audits = self._dealt_with(part).filter(F.isnull(self.keys[0]))
            hashes = other_key_audits.filter("outcome = 'read'").selectExpr(
                "sha256", "true AS held"
            )
            archives = archives.join(hashes.distinct(), "sha256", "left")
            is_loaded = F.isnotnull("held")
        return unpack_archives(
            archives, water.SOURCE_COLUMNS, [*self.keys, "sha256"], skip=is_loaded
        )

    def audit_of(self, unpacked: DataFrame) -> DataFrame:
        """Return the audit rows of the unpacked archives, aligned to the audit table's schema."""
        return union_by_name(
            [self.audit.read([]), extract_audits(unpacked, [*self.keys, "sha256"])]
        )

    def load(
        self, archives: DataFrame, part: int, cities: DataFrame, aliases: DataFrame
    ) -> int:
        """Write the monitored cities' samples as one part and return the row count."""
        unpacked = checkpoint(self.unpack(archives, part))
        self.audit.write_part(self.audit_of(unpacked), part)
        self.table.write_part(
            water.clean_samples(extract_samples(unpacked), cities, aliases), part
        )
        row_count = self.table.read([part]).count()
        log.info(
            "Appended %d water rows; each archive's outcome is in %s",
            row_count,
            self.audit.path,
        )
        return row_count


def get_water_sink(warehouse: Warehouse, keys: Sequence[str]) -> ArchiveSink:
    """Return the water table's sink. All rebuilds and loads share the same audit table."""
    audit = warehouse.parted("water_load_audit", LOAD_AUDIT_SCHEMA)
    return ArchiveSink(warehouse.parted(WATER_TABLE, water.SCHEMA), audit, keys)


class WaterLoadResult(NamedTuple):
    """The water table, the part added by a run, and that part's row count."""

    table: MultipartTable
    part: int
    row_count: int


def load_new_archives(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    since: datetime | str,
    transport: Transport | None,
) -> WaterLoadResult:
    """Download and append the releases dated after ``since`` that are not loaded yet."""
    sink = get_water_sink(warehouse, _RELEASE_KEYS)
    part = sink.table.next_part()
    links = get_links_to_fetch(spark, source_dir, since).select(
        *_RELEASE_KEYS, "page_url"
    )
    files = download(
        sink.unseen(links, part), transport or build_replay_transport(spark, source_dir)
    )
    return WaterLoadResult(
        sink.table, part, sink.load(files, part, *read_city_tables(spark, source_dir))
    )


def water_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    since: datetime | str = FIRST_LOAD_SINCE,
    transport: Transport | None = None,
) -> DataFrame:
    """Download the catalogue's new archives, append their samples and return the water table.

    Failed downloads and corrupt archives are recorded in ``water_load_audit`` and skipped. The
    append is atomic, and no release is appended twice.
    """
    warehouse = Warehouse(spark, target_dir)
    return load_new_archives(
        spark, source_dir, warehouse, since, transport
    ).table.read()


def water_incremental_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    transport: Transport | None = None,
) -> DataFrame:
    """Load only the archives updated since the last logged water load, and return the new rows.

    The target keeps a working copy of the load log, and the run is logged there after its rows are
    written. Entries are backfilled for earlier runs that wrote rows but stopped before logging.
    """
    warehouse = Warehouse(spark, target_dir)
    load_log = warehouse.parted("load_log", SCHEMAS["load_log"])
    if not load_log.parts() and paths.exists(spark, table_path(source_dir, "load_log")):
        load_log.write_part(read_input(spark, source_dir, "load_log"), BASE_PART)
    water_load_time = F.when(F.col("table_name") == WATER_TABLE, F.col("loaded_at"))
    last_id, last_loaded_at = (
        load_log.read().agg(F.max("load_id"), F.max(water_load_time)).first()
    )

    since = last_loaded_at or FIRST_LOAD_SINCE
    result = load_new_archives(spark, source_dir, warehouse, since, transport)

    unlogged_parts = sorted(set(result.table.parts()) - {BASE_PART, *load_log.parts()})
    for load_id, part in enumerate(unlogged_parts, start=(last_id or 0) + 1):
        log_entry = create_single_row(
            spark,
            load_id=F.lit(load_id).cast("bigint"),
            table_name=F.lit(WATER_TABLE),
            batch_id=F.lit(None).cast("bigint"),
            loaded_at=timestamp_ntz_literal(utc_now()),
            row_count=F.lit(result.table.read([part]).count()).cast("bigint"),
        )
        load_log.write_part(log_entry, part)
    return result.table.read([result.part])
