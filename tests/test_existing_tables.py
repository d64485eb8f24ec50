"""Tests for jobs on existing tables that are externally written, stale or uncompacted."""

import hashlib
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milieu import jobs
from milieu.models import water
from milieu.plans.ingest import compaction, landing
from milieu.sources import paths
from milieu.sources.transport import HttpTransport, HttpResponse
from milieu.sources.warehouse import MultipartTable, Warehouse
from tests import awkward
from tests.builders import (
    HOUR,
    T0,
    air_payload,
    make_archive_row,
    make_batch,
    card,
    to_datetime,
    make_page,
    make_response,
    make_sample_archive,
    weather_payload,
)
from tests.support import (
    list_data_files,
    append_input_file,
    get_physical_plan,
    read_warehouse_table,
    collect_sorted_tuples,
    write_inputs,
)

WATER_CSV_LINE = "0001,001,AVRONE,2025-01-01,new,N,C,C,C"


@pytest.fixture
def water_source(tmp_path):
    return write_inputs(
        tmp_path / "source",
        cities=awkward.CITIES,
        catalog_pages=[make_page(1, card("dis-1.zip"))],
        water_archives=[
            make_archive_row(1, make_sample_archive(WATER_CSV_LINE, WATER_CSV_LINE))
        ],
        api_responses=[
            make_response(n, "weather", "Avrone", weather_payload()) for n in (1, 2)
        ],
    )


def write_external_water_table(target_dir):
    """Write three rows with the column order reversed, simulating an external writer."""
    columns = {
        name: ["Toul" if name == "CITY_NAME" else "old"] * 3
        for name in water.COLUMNS[::-1]
    }
    table_dir = Path(target_dir, "water_clean.parquet")
    table_dir.mkdir(parents=True)
    pq.write_table(pa.table(columns), table_dir / "theirs.parquet")


@pytest.mark.parametrize("name", ["water_load", "water_incremental_load"])
def test_water_load_preserves_externally_written_rows(
    spark, water_source, target_dir, name
):
    write_external_water_table(target_dir)
    getattr(jobs, name)(spark, water_source, target_dir)
    rows = collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "water_clean"),
        "CITY_NAME",
        "CONCLUSION_PLV",
    )
    assert rows == [("Avrone", "new")] * 2 + [("Toul", "old")] * 3


def test_fetch_into_source_dir_preserves_existing_rows(spark, tmp_path):
    append_input_file(tmp_path, "cities", awkward.CITIES[:1])
    append_input_file(tmp_path, "catalog_pages", [make_page(1), make_page(2)])
    data_dir = append_input_file(
        tmp_path, "api_responses", [make_response(1, "air", "Avrone", "{}")]
    )
    transport = HttpTransport(
        requests_per_second=1000, send=lambda *_: HttpResponse(200, b"{}")
    )
    jobs.fetch_feeds(spark, data_dir, data_dir, transport=transport, batch_id=2)
    jobs.fetch_catalog(spark, data_dir, data_dir)
    assert collect_sorted_tuples(
        read_warehouse_table(spark, data_dir, "api_responses"), "batch_id"
    ) == [(1,), (2,), (2,), (2,)]
    assert collect_sorted_tuples(
        read_warehouse_table(spark, data_dir, "catalog_pages"), "page_id"
    ) == [(1,), (2,), (3,)]


def test_single_file_migration_recovers_from_interruption(spark, tmp_path, monkeypatch):
    pq.write_table(pa.table({"id": [7]}), tmp_path / "ids.parquet")
    warehouse = Warehouse(spark, str(tmp_path))
    original_move = paths.move

    def move_then_fail(*args):
        original_move(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(paths, "move", move_then_fail)
        warehouse.parted("ids", "id bigint")
    warehouse.parted("ids", "id bigint").write_part(spark.range(1), 1)
    pq.write_table(pa.table({"id": [8]}), tmp_path / "ids.parquet" / "later.parquet")
    assert collect_sorted_tuples(warehouse.parted("ids", "id bigint").read()) == [
        (0,),
        (7,),
        (8,),
    ]


def test_load_after_rebuild_does_not_duplicate_rows(spark, water_source, target_dir):
    for job in (jobs.water_clean, jobs.water_load, jobs.water_clean):
        assert job(spark, water_source, target_dir).count() == 2


def test_rerun_backfills_log_entry_of_interrupted_load(
    spark, water_source, target_dir, monkeypatch
):
    original_write_part = MultipartTable.write_part

    def fail_on_log_write(table, df, part):
        if table.path.endswith("load_log.parquet") and part:
            raise RuntimeError("stopped")
        original_write_part(table, df, part)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MultipartTable, "write_part", fail_on_log_write)
        jobs.water_incremental_load(spark, water_source, target_dir)
    assert jobs.water_incremental_load(spark, water_source, target_dir).isEmpty()
    assert collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "load_log"), "load_id", "row_count"
    ) == [(1, 2), (2, 0)]


def test_warehouse_takeover_reconciles_existing_and_new_rows(
    spark, water_source, target_dir
):
    write_external_water_table(target_dir)
    existing_batches = [
        make_batch(1, {}, {}),
        make_batch(1, {}, {}),
        (0, to_datetime(T0), "junk"),
    ]
    append_input_file(Path(target_dir), "weather_raw", existing_batches)
    assert collect_sorted_tuples(
        jobs.warehouse_takeover(spark, water_source, target_dir, runs=2)
    ) == [
        ("water_clean", "Avrone", 0, 2, None, 2),
        ("water_clean", "Toul", 3, 3, None, 0),
        ("weather_raw", "0", 1, 1, 0, None),
        ("weather_raw", "1", 2, 2, 4, None),
        ("weather_raw", "2", 0, 1, 1, None),
    ]


def make_poll_responses(batch_id):
    return [
        make_response(batch_id, "weather", "Avrone", weather_payload(place=batch_id)),
        make_response(batch_id, "air", "Avrone", air_payload(station=batch_id)),
    ]


def test_reports_read_materialized_table_only_when_up_to_date(spark, tmp_path):
    def get_count_and_input_tables(job):
        report_df = job(spark, data_dir)
        tables = {
            file.split(f"{tmp_path.name}/")[1].split(".")[0]
            for file in report_df.inputFiles()
        }
        return report_df.count(), *tables

    data_dir = append_input_file(tmp_path, "api_responses", make_poll_responses(1))
    jobs.scheduled_refresh(spark, data_dir, data_dir)
    assert get_count_and_input_tables(jobs.weather_daily) == (1, "weather_clean")

    append_input_file(tmp_path, "api_responses", make_poll_responses(2))
    for job in (jobs.weather_ingest, jobs.air_ingest):
        job(spark, data_dir, data_dir)
    assert get_count_and_input_tables(jobs.weather_daily) == (2, "weather_raw")

    for job in (jobs.stream_weather_clean, jobs.stream_air_clean):
        job(spark, data_dir, data_dir)
    assert get_count_and_input_tables(jobs.weather_daily) == (2, "weather_live")
    assert get_count_and_input_tables(jobs.air_daily) == (2, "air_live")
    assert jobs.dim_city(spark, data_dir).count() == 2


def test_ingest_rerun_pushes_down_filter_for_new_batches(
    spark, tmp_path, target_dir, monkeypatch
):
    jobs.weather_ingest(
        spark,
        append_input_file(tmp_path, "api_responses", make_poll_responses(1)),
        target_dir,
    )
    scan_metadata = []
    original_pack_polls = landing.pack_polls

    def capture_scan_metadata(pending_df, feed):
        scan_metadata.append(
            pending_df._jdf.queryExecution()
            .sparkPlan()
            .collectLeaves()
            .head()
            .metadata()
        )
        return original_pack_polls(pending_df, feed)

    monkeypatch.setattr(landing, "pack_polls", capture_scan_metadata)
    landed_df = jobs.weather_ingest(
        spark,
        append_input_file(tmp_path, "api_responses", make_poll_responses(2)),
        target_dir,
    )
    assert collect_sorted_tuples(landed_df, "batch_id") == [(1,), (2,)]
    assert "EqualTo(batch_id,2)" in scan_metadata[0].apply("PushedFilters")
    assert all("/landing_date=" in file for file in landed_df.inputFiles())


def test_clean_table_overwrites_existing_layout_and_prunes_day_partitions(
    spark, tmp_path, target_dir
):
    Warehouse(spark, target_dir).replace("weather_clean", spark.range(5).toDF("dt"))
    daily_payloads = [weather_payload(dt=T0), weather_payload(dt=T0 + 24 * HOUR)]
    for payloads in (daily_payloads, daily_payloads[1:]):
        source_dir = write_inputs(
            tmp_path / "source", weather_raw=[make_batch(1, *payloads)]
        )
        assert jobs.weather_clean(spark, source_dir, target_dir).count() == len(
            payloads
        )
    day_df = read_warehouse_table(spark, target_dir, "weather_clean").filter(
        "day = '2025-10-24'"
    )
    assert (
        "= 2025-10-24)]"
        in get_physical_plan(day_df).split("PartitionFilters")[1].split("Pushed")[0]
    )
    assert collect_sorted_tuples(day_df, "dt") == [(T0 + 24 * HOUR,)]


def test_compaction_deduplicates_quarantines_and_skips_compacted_partitions(
    spark, tmp_path
):
    def make_report_row(row, outcome, duplicate_count, payload_count):
        digest = row[2] and hashlib.sha256(row[2].encode()).hexdigest()
        return (
            "weather_raw",
            row[0],
            row[1].date(),
            outcome,
            duplicate_count,
            payload_count,
            digest,
        )

    first_batch = make_batch(1, {}, {})
    empty_batch = make_batch(2)
    next_day_batch = make_batch(5, {}, landed=T0 + 30 * HOUR)
    malformed_batch = (3, to_datetime(T0), "[{}")
    null_batch = (4, to_datetime(T0), None)
    append_input_file(tmp_path, "air_raw", [])
    append_input_file(
        tmp_path, "weather_raw", [first_batch, empty_batch, malformed_batch, null_batch]
    )
    data_dir = append_input_file(
        tmp_path,
        "weather_raw",
        [first_batch, first_batch, malformed_batch, next_day_batch],
    )
    expected = [
        make_report_row(first_batch, "kept", 2, 2),
        make_report_row(empty_batch, "kept", 0, 0),
        make_report_row(malformed_batch, "quarantined", 1, None),
        make_report_row(null_batch, "quarantined", 0, None),
        make_report_row(next_day_batch, "kept", 0, 1),
    ]
    original_files = list_data_files(data_dir, "weather_raw")
    assert collect_sorted_tuples(jobs.raw_compaction(spark, data_dir)) == expected
    assert list_data_files(data_dir, "weather_raw") == original_files
    assert (
        collect_sorted_tuples(jobs.raw_compaction(spark, data_dir, data_dir))
        == expected
    )
    compacted_files = list_data_files(data_dir, "weather_raw")
    assert sorted(file.parent.name for file in compacted_files) == [
        f"landing_date={date(2025, 10, day)}" for day in (23, 24)
    ]

    jobs.weather_ingest(
        spark,
        append_input_file(tmp_path, "api_responses", make_poll_responses(6)),
        data_dir,
    )
    assert (
        collect_sorted_tuples(jobs.raw_compaction(spark, data_dir, data_dir))[:-1]
        == expected
    )
    assert compacted_files < list_data_files(data_dir, "weather_raw")


def test_compaction_aborts_without_changes_if_batch_would_be_lost(
    spark, tmp_path, monkeypatch
):
    data_dir = append_input_file(
        tmp_path, "weather_raw", [make_batch(1), make_batch(2)]
    )
    deduplicate_batches = compaction._one_per_batch
    monkeypatch.setattr(
        compaction,
        "_one_per_batch",
        lambda df: deduplicate_batches(df).filter("batch_id = 1"),
    )
    with pytest.raises(RuntimeError, match="would lose batch 2"):
        compaction.compact(Warehouse(spark, data_dir), "weather_raw")
    assert collect_sorted_tuples(
        read_warehouse_table(spark, data_dir, "weather_raw"), "batch_id"
    ) == [(1,), (2,)]
