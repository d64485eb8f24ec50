"""Tests common to all jobs: empty input, physical plans and the CLI."""

import inspect
import json
import re
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.classic.dataframe import DataFrame

from milieu import cli, jobs
from milieu.models import air, snapshots, weather
from milieu.sources.inputs import read_input
from milieu.sources.transport import HttpTransport, HttpResponse
from tests.builders import air_payload, weather_payload
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def computed(monkeypatch):
    """Capture the DataFrames a job writes or checkpoints, since their plans do the real work."""
    captured_dfs = []
    write = DataFrame.write.fget
    checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: captured_dfs.append(df) or write(df))
    )
    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: captured_dfs.append(df) or checkpoint(df)
    )
    return captured_dfs


@pytest.mark.parametrize(
    ("table", "transform"),
    [
        ("weather_raw", weather.clean),
        ("air_raw", air.clean),
        (
            "air_raw",
            lambda df: air.get_latest_per_station(
                df, [*air.STATION_ATTRIBUTES, *air.ARRAY_COLUMNS]
            ),
        ),
        (
            "api_responses",
            lambda df: snapshots.get_paired_responses(df, ["aqi", "temperature"]),
        ),
    ],
)
def test_core_transforms_use_one_parse_and_one_shuffle(
    spark, sample_dir, table, transform
):
    plan = get_physical_plan(transform(read_input(spark, sample_dir, table)))
    assert (
        plan.count("parseJson") == plan.count("Exchange") == plan.count("FileScan") == 1
    )
    assert "Python" not in plan
    assert re.search("Exchange.*partial", plan, re.DOTALL | re.IGNORECASE)


def test_scan_pushes_down_feed_filter_and_prunes_columns(spark, sample_dir):
    responses_df = read_input(spark, sample_dir, "api_responses")
    pivoted_df = snapshots.pivot_poll_responses(responses_df, ["air"], ["aqi"])
    scan = get_physical_plan(pivoted_df.select("city", "aqi")).split("FileScan")[1]
    assert "EqualTo(feed,air)" in scan
    assert "started_at" not in scan


def test_air_clean_rounding_can_be_disabled(spark, awkward_dir):
    raw_df = read_input(spark, awkward_dir, "air_raw")
    columns = ("aqi", "iaqi_no2", "iaqi_temp")
    assert collect_sorted_tuples(
        air.clean(raw_df).filter("station_id = 8"), *columns
    ) == [(161, 13, -1)]
    unrounded_df = air.clean(raw_df, rounded=False)
    assert collect_sorted_tuples(unrounded_df.filter("station_id = 8"), *columns) == [
        (160.5, 12.5, -0.5)
    ]


def test_every_job_is_a_documented_cli_command():
    help_text = cli.build_parser().format_help()
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    for name in jobs.__all__:
        assert name in help_text
        assert f"`{name}`" in job_docs
        parameters = list(inspect.signature(getattr(jobs, name)).parameters)
        assert parameters[:2] == ["spark", "source_dir"]


def test_cli_passes_options_and_writes_output(spark, sample_dir, target_dir):
    cli.main(["aqi_histogram", sample_dir, "--bins", "4", "--output", target_dir])
    assert collect_sorted_tuples(spark.read.parquet(target_dir), "bin") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_pickled_transport_runs_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)._answer('x:y'))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(HttpTransport()),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert b"not a web address" in result.stdout


def test_fresh_install_runs_end_to_end(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    bodies = {"weather?": weather_payload(), "/feed/": air_payload(), "pollution": {}}

    def send(url, _):
        return HttpResponse(
            200, json.dumps(next(v for k, v in bodies.items() if k in url)).encode()
        )

    jobs.seed_cities(spark, data_dir)
    transport = HttpTransport(requests_per_second=1000, send=send)
    for batch_id in (1, 2):
        jobs.fetch_feeds(
            spark, data_dir, data_dir, transport=transport, batch_id=batch_id
        )
        refreshed_df = jobs.scheduled_refresh(spark, data_dir, data_dir)
    assert collect_sorted_tuples(refreshed_df, "feed", "measure") == [
        ("air", 42.0),
        ("weather", 10.5),
    ]
    assert set(
        collect_sorted_tuples(
            jobs.ingest_metrics(spark, data_dir), "status", "api_requests"
        )
    ) == {(1, 20)}
    assert jobs.dim_station(spark, data_dir).count() == 1
    assert jobs.stream_latest_conditions(spark, data_dir).count() == 20
