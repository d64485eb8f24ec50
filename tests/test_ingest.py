"""Tests for request planning, fetching, raw ingestion and the half-hourly refresh."""

import json
import time
from itertools import groupby, pairwise
from urllib.parse import quote

import numpy as np
import pytest

from milieu import jobs
from milieu.plans.ingest import refresh
from milieu.sources.transport import AccessKey, HttpTransport, HttpResponse, http_get
from tests import brute_force
from tests.builders import air_payload, make_batch, make_response, weather_payload
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_dicts,
    run_named_query,
    read_warehouse_table,
    collect_sorted_tuples,
    write_inputs,
)

INGEST_CASES = {
    "weather": (jobs.weather_ingest, "place_ids", ("id",)),
    "air": (jobs.air_ingest, "station_ids", ("data", "idx")),
}


def polls(source_dir, feed):
    rows = brute_force.read_responses(source_dir, feed)
    rows.sort(key=lambda row: (row["batch_id"], row["ord"], row["city"]))
    return {
        batch_id: list(group)
        for batch_id, group in groupby(rows, lambda row: row["batch_id"])
    }


def test_request_plan_encodes_city_names_and_coordinates(spark, source_dir):
    expected = []
    for city in read_input_rows(source_dir, "cities"):
        lat, lon = (
            np.format_float_positional(city[axis], trim="0") for axis in ("lat", "lon")
        )
        urls = {
            "weather": f"https://meteo.example/weather?lat={lat}&lon={lon}&units=metric&lang=fr",
            "pollution": f"https://meteo.example/air_pollution?lat={lat}&lon={lon}",
            "air": f"https://air.example/feed/{quote(city['city'], safe='')}/",
        }
        expected += [
            (city["ord"], city["city"], feed, url) for feed, url in urls.items()
        ]
    assert collect_sorted_tuples(jobs.request_plan(spark, source_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("feed", INGEST_CASES)
def test_ingest_writes_each_poll_once_as_json_array(
    spark, source_dir, target_dir, feed
):
    ingest, ids_column, id_path = INGEST_CASES[feed]
    expected = []
    for batch_id, responses in polls(source_dir, feed).items():
        payloads = [row["payload"] for row in responses if row["usable"]]
        expected.append(
            {
                "batch_id": batch_id,
                "payload_count": len(payloads),
                "rejected_count": len(responses) - len(payloads),
                ids_column: [
                    brute_force.parse_integer(brute_force.get_nested(payload, *id_path))
                    for payload in payloads
                ],
                "raw_json": payloads,
            }
        )
    ingest(spark, source_dir, target_dir)
    landed_rows = collect_dicts(ingest(spark, source_dir, target_dir))
    assert_same_rows(
        [row | {"raw_json": json.loads(row["raw_json"])} for row in landed_rows],
        expected,
    )
    expected_rejects = [
        row
        for row in run_named_query(source_dir, "response_rejects")
        if row.pop("feed") == feed
    ]
    assert_same_rows(
        read_warehouse_table(spark, target_dir, f"{feed}_rejects"), expected_rejects
    )


def test_usable_and_rejected_tables_preserve_response_bodies(
    spark, awkward_dir, target_dir
):
    jobs.response_rejects(spark, awkward_dir, target_dir)
    checked_responses = run_named_query(awkward_dir, "checked_responses")
    columns = ["batch_id", "feed", "city", "body"]
    for table, is_usable in (("usable_responses", True), ("rejected_responses", False)):
        rows = [
            row
            for row in checked_responses
            if (row["outcome"] == "usable") == is_usable
        ]
        expected = [{name: row[name] for name in columns} for row in rows]
        assert_same_rows(
            read_warehouse_table(spark, target_dir, table).select(*columns), expected
        )


def test_refresh_matches_full_rebuild_from_history_and_new_polls(
    spark, source_dir, tmp_path
):
    raw_tables = {}
    for feed in INGEST_CASES:
        raw_rows = read_input_rows(source_dir, f"{feed}_raw")
        existing_batch_ids = {row["batch_id"] for row in raw_rows}
        raw_tables[f"{feed}_raw"] = raw_rows + [
            make_batch(
                batch_id, *(row["payload"] for row in responses if row["usable"])
            )
            for batch_id, responses in polls(source_dir, feed).items()
            if batch_id not in existing_batch_ids
        ]
    full_history_dir = write_inputs(tmp_path, **raw_tables)
    expected = [
        {
            "feed": feed,
            "source_id": row[id_column],
            "dt": row["dt"],
            "city_name": row["city_name"],
            "measure": brute_force.parse_number(row[measure_column]),
        }
        for feed, id_column, measure_column in (
            ("weather", "city_id", "temperature"),
            ("air", "station_id", "aqi"),
        )
        for row in run_named_query(full_history_dir, f"{feed}_clean")
    ]
    assert_same_rows(jobs.scheduled_refresh(spark, source_dir), expected)


def test_refresh_resumes_after_failure_and_reports_read_its_output(
    spark, tmp_path, target_dir, monkeypatch
):
    source_dir = write_inputs(
        tmp_path,
        weather_raw=[make_batch(1, weather_payload(temp=1.0))],
        api_responses=[
            make_response(1, "weather", "Avrone", weather_payload(place=9)),
            make_response(2, "weather", "Avrone", weather_payload(temp=2.0)),
            make_response(2, "air", "Avrone", air_payload()),
        ],
    )

    def fail_rebuild(*_):
        raise RuntimeError("stopped after landing")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setitem(refresh._REBUILD_FUNCTIONS, "air", fail_rebuild)
        jobs.scheduled_refresh(spark, source_dir, target_dir)
    result = jobs.scheduled_refresh(spark, source_dir, target_dir)

    assert collect_sorted_tuples(result, "feed", "measure") == [
        ("air", 42.0),
        ("weather", 2.0),
    ]
    assert collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "weather_raw"), "batch_id"
    ) == [(2,)]
    runs_df = read_warehouse_table(spark, target_dir, "refresh_runs")
    assert collect_sorted_tuples(runs_df, "status", "usable_responses") == [
        (0, 2),
        (1, 0),
    ]
    report_df = jobs.weather_daily(spark, target_dir)
    assert all("weather_clean" in name for name in report_df.inputFiles())
    assert collect_sorted_tuples(report_df, "temperature_max") == [(2.0,)]


def test_fetch_feeds_isolates_failures_and_is_idempotent(spark, tmp_path, target_dir):
    cities = [(number, f"Ville {number}", 48.0, 2.0) for number in range(3)]
    source_dir = write_inputs(tmp_path, cities=cities)
    request_log = tmp_path / "sent.txt"

    def send(url, timeout):
        with request_log.open("a") as file:
            file.write(f"{time.monotonic()} {timeout}\n")
        if "Ville%201" in url:
            raise TimeoutError("timed out")
        return (
            HttpResponse(503, b"busy")
            if "pollution" in url
            else HttpResponse(200, "é".encode())
        )

    transport = HttpTransport(requests_per_second=20, connections=1, send=send)
    for _ in range(2):
        result = jobs.fetch_feeds(
            spark, source_dir, target_dir, transport=transport, batch_id=1
        )
    assert collect_sorted_tuples(
        result.filter("ord = 1"), "feed", "http_status", "body", "error_text"
    ) == [
        ("air", None, None, "TimeoutError: timed out"),
        ("pollution", 503, "busy", None),
        ("weather", 200, "é", None),
    ]
    request_times, timeouts = zip(
        *(map(float, line.split()) for line in request_log.read_text().splitlines())
    )
    assert result.count() == len(request_times) == 9
    assert set(timeouts) == {30.0}
    assert (
        np.median([later - earlier for earlier, later in pairwise(request_times)])
        >= 0.049
    )


def test_api_key_is_sent_only_to_its_host_and_redacted(monkeypatch):
    # Dummy key, not a real credential.
    monkeypatch.setenv("MADE_UP_KEY", "not/a/real/key")
    requested_urls = []

    def send(url, _):
        requested_urls.append(url)
        if "fail" in url:
            raise OSError(f"cannot reach {url}")
        return HttpResponse(401, b"not/a/real/key is invalid")

    transport = HttpTransport(
        access_keys={"a.example": AccessKey("key", "MADE_UP_KEY")}, send=send
    )
    urls = [
        "https://a.example/x?q=1",
        "https://a.example/fail",
        "https://b.example/fail",
    ]
    responses = [transport._answer(url) for url in urls]
    assert requested_urls == [
        f"{urls[0]}&key=not%2Fa%2Freal%2Fkey",
        f"{urls[1]}?key=not%2Fa%2Freal%2Fkey",
        urls[2],
    ]
    assert "real" not in repr(responses)


def test_http_get_rejects_file_urls():
    with pytest.raises(ValueError, match="not a web address"):
        http_get(f"file://{__file__}", 1)
