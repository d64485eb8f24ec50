"""Jobs that process previously downloaded archives.

Each job reads the ``water_archives`` table, or a folder of files if ``archive_dir`` is given.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milieu.models import water
from milieu.operators.joins import null_safe_join, null_safe_semi_join
from milieu.operators.latest import keep_latest
from milieu.operators.ordered import SLICE_COLUMN, with_lag_and_lead, with_range_slices
from milieu.plans.datasets import read_city_tables
from milieu.plans.increments import split_into_runs
from milieu.plans.water.loading import WATER_TABLE, get_water_sink
from milieu.runtime import cached, checkpoint, run_concurrently
from milieu.sources.archives import (
    extract_audits,
    read_archive_folder,
    extract_samples,
    unpack_archives,
)
from milieu.sources.coverage import covering
from milieu.sources.inputs import SAMPLE_COLUMNS, read_documents
from milieu.sources.warehouse import BASE_PART, Warehouse

log = logging.getLogger(__name__)

ARCHIVE_COLUMNS = (*SAMPLE_COLUMNS, "pourcentdebit")
SAMPLE_KEYS = ("referenceprel", "cdreseau")
RELEASE_COLUMNS = tuple(
    name for name in SAMPLE_COLUMNS if name not in ("cddept", "heureprel")
)
# Default download-time cutoffs that split a backfill into runs.
RELEASE_CUTOFFS = ("2025-10-10",)
# Length of the area code that prefixes each network code.
AREA_DIGITS = 3

_UNREADABLE_SCHEMA = "archive_id bigint, file_name string, problem string"
_RELEASES_SCHEMA = "referenceprel string, cdreseau string, archive_id bigint, area int"
_ROW_VERSION_COLUMNS = ("archive_id", "member", "row_no")


def _read_archives(
    spark: SparkSession, source_dir: str, archive_dir: str | None
) -> DataFrame:
    if archive_dir:
        return read_archive_folder(spark, archive_dir)
    return read_documents(spark, source_dir, "water_archives")


def _report_unreadable(unpacked: DataFrame, warehouse: Warehouse) -> None:
    table = warehouse.table("unreadable_archives", _UNREADABLE_SCHEMA)
    unreadable = (
        extract_audits(unpacked).filter("outcome = 'unreadable'").hint("rebalance")
    )
    table.append_new(unreadable, ["archive_id"])
    log.info("Unreadable archives are listed in %s", table.path)


def archive_audit(
    spark: SparkSession, source_dir: str, *, archive_dir: str | None = None
) -> DataFrame:
    """Report which archives are skipped, unreadable, empty or missing columns before loading."""
    archives = _read_archives(spark, source_dir, archive_dir)
    unpacked = unpack_archives(archives, water.SOURCE_COLUMNS, with_samples=False)
    return extract_audits(unpacked).drop("problem")


def archive_rows(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    archive_dir: str | None = None,
) -> DataFrame:
    """Read the sample rows of all archives into one table, aligning their columns by name.

    Unreadable archives produce no rows and are listed in ``unreadable_archives``.
    """
    archives = _read_archives(spark, source_dir, archive_dir)
    unpacked = checkpoint(unpack_archives(archives, ARCHIVE_COLUMNS))
    _report_unreadable(unpacked, Warehouse(spark, target_dir))
    return extract_samples(unpacked)


def water_clean(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    exact_names: bool = False,
) -> DataFrame:
    """Rebuild the water table from the samples of monitored cities, using canonical city names.

    Duplicate samples are kept because the table has no key. With ``exact_names``, a commune name
    must equal a city name instead of matching as a substring of it. Later loads skip the archives
    processed here.
    """
    warehouse = Warehouse(spark, target_dir)
    sink = get_water_sink(warehouse, ["archive_id"])
    with (
        covering(warehouse, WATER_TABLE, source_dir, "water_archives"),
        cached(
            sink.unpack(_read_archives(spark, source_dir, archive_dir), BASE_PART)
        ) as unpacked,
    ):
        cleaned = water.clean_samples(
            extract_samples(unpacked),
            *read_city_tables(spark, source_dir),
            exact=exact_names,
        )
        sink.table.replace(cleaned)
        run_concurrently(
            spark,
            lambda: sink.audit.replace(sink.audit_of(unpacked).hint("rebalance")),
            lambda: _report_unreadable(unpacked, warehouse),
        )
    return sink.table.read()


def merge_releases(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the samples from one batch of ``archives`` into ``water_current``.

    ``water_releases`` tracks which archives contain each sample. Release counts are recomputed
    from it rather than incremented, which makes reruns idempotent. Both tables are partitioned by
    the network code's area prefix, so reads and rewrites are mostly limited to a release's areas.
    """
    releases_table = warehouse.table("water_releases", _RELEASES_SCHEMA, "area")
    with cached(unpack_archives(archives, RELEASE_COLUMNS)) as unpacked:
        samples = extract_samples(unpacked)
        area = F.expr(f"try_cast(left(cdreseau, {AREA_DIGITS}) AS int)")
        valid_samples = samples.dropna(subset=SAMPLE_KEYS).withColumn("area", area)
        null_key_samples = samples.filter(
            "referenceprel IS NULL OR cdreseau IS NULL"
        ).hint("rebalance")
        quarantine = warehouse.table("water_quarantine", null_key_samples.schema)
        partitions = releases_table.partitions_of(valid_samples)
        batch_releases = valid_samples.select(*releases_table.schema.names).distinct()
        run_concurrently(
            warehouse.spark,
            lambda: _report_unreadable(unpacked, warehouse),
            lambda: quarantine.append_new(null_key_samples, _ROW_VERSION_COLUMNS),
            lambda: releases_table.append_new(
                batch_releases, [*SAMPLE_KEYS, "archive_id"], partitions
            ),
        )
        matched_releases = null_safe_semi_join(
            releases_table.read(partitions), valid_samples, SAMPLE_KEYS
        )
        release_counts = matched_releases.groupBy(*SAMPLE_KEYS).agg(
            F.count("*").alias("releases")
        )

        def keep_latest_release(df: DataFrame) -> DataFrame:
            latest = keep_latest(df.drop("releases"), SAMPLE_KEYS, _ROW_VERSION_COLUMNS)
            return latest.join(release_counts, list(SAMPLE_KEYS))

        incoming = valid_samples.withColumn("releases", F.lit(None).cast("bigint"))
        current_table = warehouse.table("water_current", incoming.schema, "area")
        current_table.merge(incoming, SAMPLE_KEYS, keep_latest_release, partitions)
    return current_table.read().select(*RELEASE_COLUMNS, "archive_id", "releases")


def water_release_merge(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    *,
    cutoffs: Sequence[str] = RELEASE_CUTOFFS,
) -> DataFrame:
    """Merge republished archives so that a correction replaces a sample instead of duplicating it.

    Keeps the row from the latest archive for each sample and network, regardless of how
    ``cutoffs`` splits the archives into runs. Rows with a null key go to ``water_quarantine``.
    """
    warehouse = Warehouse(spark, target_dir)
    archives = read_documents(spark, source_dir, "water_archives")
    for _, batch in split_into_runs(archives, "downloaded_at", cutoffs):
        current = merge_releases(batch, warehouse)
    return current


def water_release_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the added, dropped, corrected and unchanged samples in each republished archive.

    Each archive is compared with the previous readable one from its URL, by sample and network.
    """
    lineage_columns = ("archive_id", "url")
    archives = read_documents(spark, source_dir, "water_archives")
    unpacked = checkpoint(unpack_archives(archives, RELEASE_COLUMNS, lineage_columns))
    readable = (
        extract_audits(unpacked, lineage_columns)
        .filter("outcome = 'read'")
        .select(*lineage_columns)
    )
    sliced = with_range_slices(readable, ["url"], ["archive_id"])
    release_pairs = (
        with_lag_and_lead(
            sliced, ["url"], "archive_id", F.col(SLICE_COLUMN), ["archive_id"]
        )
        .selectExpr(*lineage_columns, "previous.archive_id AS previous_id")
        .dropna()
    )
    exploded_pairs = release_pairs.withColumn(
        "holder", F.explode(F.array("archive_id", "previous_id"))
    )
    sample_versions = (
        extract_samples(unpacked)
        .dropna(subset=SAMPLE_KEYS)
        .select(
            F.col("archive_id").alias("holder"),
            *SAMPLE_KEYS,
            F.struct(
                "member", "row_no", F.struct(*RELEASE_COLUMNS).alias("cells")
            ).alias("row"),
        )
    )
    comparison = (
        null_safe_join(sample_versions, exploded_pairs, ["holder"])
        .groupBy("archive_id", *SAMPLE_KEYS)
        .agg(
            F.expr("max(IF(holder = previous_id, row, NULL)).cells AS old"),
            F.expr("max(IF(holder = archive_id, row, NULL)).cells AS new"),
        )
    )
    change_conditions = {
        "added": "old IS NULL",
        "dropped": "new IS NULL",
        "corrected": "old != new",
        "unchanged": "old = new",
    }
    change_counts = comparison.groupBy("archive_id").agg(
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in change_conditions.items()
        )
    )
    return release_pairs.join(change_counts, "archive_id", "left").fillna(0)
