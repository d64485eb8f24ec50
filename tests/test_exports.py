"""Tests that exports round-trip losslessly through Spark and other readers."""

import csv
import json
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
import pytest

from milieu import jobs
from milieu.functions.json_values import json_text
from milieu.models import air, water, weather
from milieu.plans import datasets
from milieu.plans.quality import profiles
from tests import brute_force
from tests.support import assert_same_rows, run_named_query, collect_sorted_tuples

TEXT_COLUMNS = {
    f.name for f in (*weather.FIELDS, *air.FIELDS) if f.read is json_text
} | {*water.COLUMNS}


def build_expected_clean_tables(source_dir):
    tables = {
        name: run_named_query(source_dir, name)
        for name in ("weather_clean", "air_clean", "dim_city")
    }
    return tables | {"water_clean": brute_force.build_water_rows(source_dir)}


def read_csv_records(csv_dir):
    records = []
    for path in Path(csv_dir).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.reader(file)
    return records


def test_completeness_counts_null_cells(spark, source_dir):
    expected = []
    for table, rows in build_expected_clean_tables(source_dir).items():
        cells = [value for row in rows for value in row.values()]
        expected.append(
            {
                "table_name": table,
                "row_count": len(rows),
                "column_count": len(rows[0]),
                "total_cells": len(cells),
                "missing_cells": cells.count(None),
                "completeness_pct": 100 * (1 - cells.count(None) / len(cells)),
            }
        )
    assert_same_rows(jobs.clean_completeness(spark, source_dir), expected)


def test_completeness_profiles_air_and_weather_concurrently(
    spark, awkward_dir, monkeypatch
):
    air_started = Event()
    original_weather_rows = datasets.weather_rows
    original_completeness = profiles.completeness

    def load_weather_after_air_starts(*args):
        assert air_started.wait(60)
        return original_weather_rows(*args)

    def spy_completeness(df):
        if "station_id" in df.columns:
            air_started.set()
        return original_completeness(df)

    monkeypatch.setattr(datasets, "weather_rows", load_weather_after_air_starts)
    monkeypatch.setattr(profiles, "completeness", spy_completeness)
    row_counts = collect_sorted_tuples(
        jobs.clean_completeness(spark, awkward_dir), "table_name", "row_count"
    )
    assert dict(row_counts) == {
        table: len(rows)
        for table, rows in build_expected_clean_tables(awkward_dir).items()
    }
