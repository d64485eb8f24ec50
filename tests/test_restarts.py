"""Test tables and incremental jobs under failures, reruns, duplicates and late-arriving data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from milieu import jobs
from milieu.operators.latest import keep_latest
from milieu.runtime import get_shared_dir
from milieu.sources import paths
from milieu.sources.warehouse import Warehouse
from milieu.streaming import runner
from tests import awkward, brute_force
from tests.builders import (
    HOUR,
    T0,
    air_payload,
    make_batch,
    make_response,
    weather_payload,
)
from tests.support import (
    assert_same_rows,
    list_data_files,
    append_input_file,
    run_named_query,
    read_warehouse_table,
    collect_sorted_tuples,
    write_inputs,
)

SCHEMA = "key int, version int, day date"
MONDAY = date(2025, 10, 20)
TUESDAY = date(2025, 10, 21)


def latest(rows):
    return keep_latest(rows, ["key"], ["version"])


@pytest.fixture
def warehouse(spark, target_dir):
    return Warehouse(spark, target_dir)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA)


def test_failed_replace_preserves_previous_table(spark, warehouse, target_dir):
    warehouse.replace("numbers", spark.range(3))
    failing_df = spark.range(100).select(
        F.expr("IF(id = 99, raise_error('lost'), id) AS id")
    )
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", failing_df)
    assert collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "numbers"), "id"
    ) == [(0,), (1,), (2,)]
    assert warehouse.replace("numbers", spark.range(9).filter("id < 0")).isEmpty()
    assert read_warehouse_table(spark, target_dir, "numbers").isEmpty()


def test_parts_are_aligned_to_schema_by_column_name(spark, warehouse):
    table = warehouse.parted("pairs", "a int, b string")
    table.write_part(spark.sql("SELECT 1 AS a, 'x' AS b"), 1)
    table.write_part(spark.sql("SELECT 'y' AS b, true AS extra, 2 AS a"), 2)
    assert collect_sorted_tuples(table.read()) == [(1, "x"), (2, "y")]
    table.replace(spark.sql("SELECT 3 AS a, 'z' AS b"))
    assert collect_sorted_tuples(table.read()) == [(3, "z")]


def test_merge_rewrites_only_files_with_changed_rows(warehouse, rows, target_dir):
    table = warehouse.table("facts", SCHEMA, "day")
    table.merge(rows((1, 1, MONDAY), (2, 2, TUESDAY), (3, 1, None)), ["key"], latest)
    files_before = list_data_files(target_dir, "facts")
    duplicate = (1, 1, MONDAY)
    stale = (2, 1, TUESDAY)
    updated = (3, 2, None)
    inserted = (4, 1, TUESDAY)
    table.merge(rows(duplicate, stale, updated, inserted), ["key"], latest)
    assert collect_sorted_tuples(table.read(), "key", "version") == [
        (1, 1),
        (2, 2),
        (3, 2),
        (4, 1),
    ]
    files_after = list_data_files(target_dir, "facts")
    assert {file.parent.name for file in files_before & files_after} == {
        f"day={MONDAY}",
        f"day={TUESDAY}",
    }
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before) == 2
    )
    assert not list(Path(f"{table.path}.pending").rglob("*.parquet"))


@pytest.mark.parametrize("renames", range(5))
def test_merge_interrupted_between_renames_loses_no_data(
    warehouse, rows, monkeypatch, renames
):
    table = warehouse.table("facts", SCHEMA, "day")
    table.append(rows((1, 1, MONDAY), (2, 1, MONDAY)))
    allowed_moves = iter(range(renames))
    original_move = paths.move

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise RuntimeError("stopped")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(paths, "move", move_or_fail)
        table.merge(rows((2, 2, MONDAY)), ["key"], latest)
    recovered_df = warehouse.table("facts", SCHEMA, "day").read()
    assert collect_sorted_tuples(recovered_df, "key", "version") == [
        (1, 1),
        (2, 2 if renames else 1),
    ]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    "name", ["weather_incremental", "weather_upsert", "air_incremental"]
)
def test_full_reload_is_idempotent(spark, awkward_dir, target_dir, name):
    job = getattr(jobs, name)
    job(spark, awkward_dir, target_dir)
    assert_same_rows(
        job(spark, awkward_dir, target_dir), run_named_query(awkward_dir, name)
    )


@pytest.mark.parametrize(
    "name", ["weather_incremental", "weather_upsert", "air_incremental"]
)
def test_historical_readings_are_partitioned_by_month(
    spark, tmp_path, target_dir, name
):
    def make_batches(make_payload):
        history = [make_payload(dt=T0 - days * 24 * HOUR) for days in range(0, 500, 5)]
        return [
            make_batch(1, *history[::2]),
            make_batch(2, *history, landed=T0 + 240 * HOUR),
        ]

    tables = {
        "weather_raw": make_batches(weather_payload),
        "air_raw": make_batches(air_payload),
    }
    source = write_inputs(tmp_path / "source", **tables)
    assert_same_rows(
        getattr(jobs, name)(spark, source, target_dir), run_named_query(source, name)
    )
    partition_days = [
        folder.name[-2:] for folder in Path(target_dir).glob("*.parquet/filed_under=*")
    ]
    assert sorted(partition_days) == ["01"] * 17 + ["23"]


def test_rejected_payloads_are_quarantined_once(spark, awkward_dir, target_dir):
    for _ in range(2):
        jobs.weather_clean(spark, awkward_dir, target_dir)
    violations = run_named_query(awkward_dir, "weather_type_violations")
    quarantine = collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "weather_quarantine")
    )
    assert [row[:2] for row in quarantine] == sorted(
        {(v["batch_id"], v["pos"]) for v in violations}
    )
    assert '"temp":"warm"' in quarantine[0][2]


STREAM_INPUTS = {
    "stream_weather_clean": "weather_raw",
    "stream_air_clean": "air_raw",
    "stream_response_triage": "api_responses",
    "stream_latest_conditions": "api_responses",
    "stream_aqi_windows": "api_responses",
    "stream_air_weather_join": "api_responses",
    "stream_band_changes": "api_responses",
    "stream_failure_bursts": "api_responses",
}


def delete_last_commit(target_dir):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    (commits_dir,) = Path(target_dir).glob("progress/*/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAM_INPUTS)
def test_streams_resume_with_late_and_duplicate_rows(
    spark, awkward_dir, tmp_path, target_dir, name
):
    job = getattr(jobs, name)
    table = STREAM_INPUTS[name]
    all_rows = awkward.tables()[table]
    job(spark, append_input_file(tmp_path, table, all_rows[::2]), target_dir)
    delete_last_commit(target_dir)
    result = job(
        spark,
        append_input_file(tmp_path, table, all_rows[1::2] + all_rows[::6]),
        target_dir,
    )
    assert_same_rows(result, run_named_query(awkward_dir, name))


def test_redelivered_archive_is_loaded_once(spark, awkward_dir, tmp_path, target_dir):
    append_input_file(tmp_path, "cities", awkward.CITIES)
    append_input_file(tmp_path, "city_aliases", awkward.ALIASES)
    archives = awkward.water_archives()
    jobs.stream_water_archives(
        spark, append_input_file(tmp_path, "water_archives", archives[1:]), target_dir
    )
    delete_last_commit(target_dir)
    source = append_input_file(tmp_path, "water_archives", archives[:3] + archives[:1])
    result = jobs.stream_water_archives(spark, source, target_dir)
    assert_same_rows(
        result, brute_force.build_water_rows(awkward_dir, None, "archive_id")
    )


def test_stale_station_does_not_repeatedly_rewrite_old_partition(
    spark, tmp_path, target_dir
):
    def ingest_batch(batch_id, day, *payloads):
        source = append_input_file(
            tmp_path,
            "air_raw",
            [make_batch(batch_id, *payloads, landed=T0 + day * 24 * HOUR)],
        )
        return collect_sorted_tuples(
            jobs.stream_air_clean(spark, source, target_dir), "station_id", "aqi"
        )

    old_partition = Path(target_dir, "air_live.parquet", "filed_under=2025-10-23")
    assert ingest_batch(1, 0, air_payload(7, aqi=1), air_payload(8, aqi=1)) == [
        (7, 1),
        (8, 1),
    ]
    assert ingest_batch(3, 30, air_payload(7, aqi=3)) == [(7, 3), (8, 1)]
    files_before = set(old_partition.iterdir())
    assert ingest_batch(4, 31, air_payload(7, aqi=4)) == [(7, 4), (8, 1)]
    assert set(old_partition.iterdir()) == files_before
    assert ingest_batch(2, 0, air_payload(7, aqi=2), air_payload(8, aqi=2)) == [
        (7, 4),
        (8, 2),
    ]
    assert ingest_batch(5, 0, air_payload(7, aqi=5)) == [(7, 5), (8, 2)]


def test_new_micro_batch_does_not_rewrite_backfilled_files(spark, tmp_path, target_dir):
    backfill = make_batch(
        1, *(air_payload(dt=T0 - days * 24 * HOUR) for days in (5, 50))
    )
    jobs.stream_air_clean(
        spark, append_input_file(tmp_path, "air_raw", [backfill]), target_dir
    )
    files_before = list_data_files(target_dir, "air_live")
    source = append_input_file(
        tmp_path, "air_raw", [backfill, make_batch(2, air_payload())]
    )
    assert jobs.stream_air_clean(spark, source, target_dir).count() == 3
    assert files_before < list_data_files(target_dir, "air_live")


def make_air_response(batch_id, aqi, hour):
    return make_response(
        batch_id, "air", "Avrone", air_payload(aqi=aqi), start=T0 + hour * HOUR
    )


def test_late_record_retracts_only_alert_of_the_day(spark, tmp_path, target_dir):
    source = append_input_file(
        tmp_path,
        "api_responses",
        [make_air_response(1, 10, 0), make_air_response(3, 200, 30)],
    )
    assert collect_sorted_tuples(
        jobs.stream_band_changes(spark, source, target_dir), "batch_id"
    ) == [(3,)]
    append_input_file(tmp_path, "api_responses", [make_air_response(2, 160, 1)])
    assert collect_sorted_tuples(
        jobs.stream_band_changes(spark, source, target_dir), "batch_id"
    ) == [(2,)]


def test_windows_include_arbitrarily_late_rows(spark, tmp_path, target_dir):
    for row in (
        make_air_response(2, 10, 100),
        make_air_response(3, 10, 101),
        make_air_response(1, 10, 0),
    ):
        source = append_input_file(tmp_path, "api_responses", [row])
        windows_df = jobs.stream_aqi_windows(spark, source, target_dir)
    assert [row.records for row in windows_df.sort("window_start").collect()] == [
        1,
        1,
        1,
        1,
        2,
        2,
        1,
    ]
    assert not list(Path(target_dir).glob("progress/*/state"))


@pytest.mark.parametrize(
    ("name", "table", "hours"),
    [
        ("stream_aqi_windows", "aqi_windows", {3, 4, 5}),
        ("stream_failure_bursts", "failure_slots", {4}),
        ("stream_response_triage", "outcome_counts", {5}),
        ("stream_air_weather_join", "air_weather", {5}),
        ("stream_band_changes", "band_changes", {6}),
    ],
)
def test_late_rows_rewrite_only_affected_hourly_partitions(
    spark, tmp_path, name, table, hours
):
    def make_responses(batch_id, hour, aqi, city):
        start = T0 + hour * HOUR
        failure = make_response(
            batch_id, "pollution", city, "{}", status=500, start=start
        )
        return [
            make_response(batch_id, "air", city, air_payload(aqi=aqi), start=start),
            failure,
        ]

    on_time_rows = [
        row
        for hour in range(10)
        for city in ("Avrone", "Toul")
        for row in make_responses(2 * hour, hour, 200 if hour % 2 else 10, city)
    ]
    late_weather = make_response(
        10, "weather", "Toul", weather_payload(), start=T0 + 5 * HOUR
    )
    data_dir = append_input_file(tmp_path, "api_responses", on_time_rows)
    getattr(jobs, name)(spark, data_dir, data_dir)
    files_before = list_data_files(data_dir, table)
    append_input_file(
        tmp_path, "api_responses", [*make_responses(11, 5, 70, "Toul"), late_weather]
    )
    getattr(jobs, name)(spark, data_dir, data_dir)
    rewritten_partitions = {
        file.parent.name for file in files_before - list_data_files(data_dir, table)
    }
    assert rewritten_partitions == {f"event_hour={T0 // HOUR + hour}" for hour in hours}


def test_running_stream_picks_up_replaced_input_file(
    spark, tmp_path, target_dir, monkeypatch
):
    batches = [make_batch(station, air_payload(station)) for station in (1, 2)]
    source = write_inputs(tmp_path, air_raw=batches[:1])
    sleep_calls = []

    def replace_then_stop(seconds):
        sleep_calls.append(seconds)
        if len(sleep_calls) == 2:
            raise InterruptedError
        write_inputs(tmp_path, air_raw=batches)

    monkeypatch.setattr(
        runner, "time", SimpleNamespace(monotonic=int, sleep=replace_then_stop)
    )
    with pytest.raises(InterruptedError):
        jobs.stream_air_clean(spark, source, target_dir, interval="30 minutes")
    assert sleep_calls == [1800, 1800]
    assert collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "air_live"), "station_id"
    ) == [(1,), (2,)]


def test_seeding_preserves_existing_city_list(spark, tmp_path):
    assert jobs.seed_cities(spark, str(tmp_path / "new")).count() == 20
    existing_dir = write_inputs(tmp_path / "own", cities=awkward.CITIES)
    assert collect_sorted_tuples(jobs.seed_cities(spark, existing_dir)) == sorted(
        awkward.CITIES
    )


def test_single_file_input_is_staged_with_zstd_compression(
    warehouse, tmp_path, target_dir
):
    source = write_inputs(tmp_path, weather_raw=[make_batch(1, weather_payload())])
    runner.InputStreamRunner(source, "weather_raw", warehouse)
    footers = [
        pq.read_metadata(path) for path in Path(target_dir, "inbox").rglob("*.parquet")
    ]
    assert [f.row_group(0).column(2).compression for f in footers if f.num_rows] == [
        "ZSTD"
    ]
