"""Test snapshot records, wide tables, column profiles and the scatter plot sample."""

import json
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from milieu import cli, jobs
from milieu.models.snapshots import KNOWN_COMPONENTS, KNOWN_INDICATORS
from milieu.operators.unnest import MAX_WIDE_COLUMNS
from tests import brute_force
from tests.brute_force import get_nested, parse_number, parse_integer
from tests.builders import air_payload, make_response
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_dicts,
    run_named_query,
    read_warehouse_table,
    collect_sorted_tuples,
    write_inputs,
)


def air_records(source_dir):
    records = []
    for row in brute_force.read_responses(source_dir, "air"):
        data = get_nested(row["payload"], "data")
        if get_nested(row["payload"], "status") != "ok" or not isinstance(data, dict):
            continue
        time = get_nested(data, "time", "s")
        offset = get_nested(data, "time", "tz")
        geo = get_nested(data, "city", "geo")
        indicators = data.get("iaqi", {}).items()
        records.append(
            {
                "batch_id": row["batch_id"],
                "source": "aqicn",
                "city": row["city"],
                "timestamp": row["started_at"].isoformat(timespec="microseconds"),
                "data_timestamp": (
                    None if None in (time, offset) else f"{time}T{offset}"
                ),
                "aqi": parse_number(data.get("aqi")),
                "dominant_pollutant": data.get("dominentpol"),
                "station": {
                    "name": get_nested(data, "city", "name"),
                    "url": get_nested(data, "city", "url"),
                    "geo": geo and [parse_number(value) for value in geo],
                },
                "pollutants": {
                    k: parse_number(v.get("v"))
                    for k, v in indicators
                    if isinstance(v, dict)
                },
                "attributions": data.get("attributions", []),
                "forecast": data.get("forecast", {}),
            }
        )
    return records


def add_one_hot_columns(rows, column, prefix, known_keys):
    keys = sorted(set(known_keys).union(*(row[column] for row in rows)))
    for row in rows:
        values = row.pop(column)
        row.update({prefix + key: parse_number(values.get(key)) for key in keys})
    return rows


def air_wide(source_dir):
    rows = []
    for record in air_records(source_dir):
        geo = [get_nested(record, "station", "geo", axis) for axis in (0, 1)]
        geo_strings = (
            None
            if None in geo
            else [np.format_float_positional(v, trim="0") for v in geo]
        )
        passthrough_columns = (
            "batch_id",
            "city",
            "timestamp",
            "aqi",
            "dominant_pollutant",
        )
        rows.append(
            {name: record[name] for name in passthrough_columns}
            | {
                "station_name": record["station"]["name"],
                "station_geo": geo_strings and f"[{', '.join(geo_strings)}]",
                "pollutants": record["pollutants"],
            }
        )
    return add_one_hot_columns(rows, "pollutants", "pollutant_", KNOWN_INDICATORS)


def weather_pollution_wide(source_dir):
    rows = []
    for bundle in run_named_query(source_dir, "pollution_bundles"):
        weather = json.loads(bundle["weather"])
        pollution = get_nested(json.loads(bundle["air_pollution"]), "list", 0)
        rows.append(
            {name: bundle[name] for name in ("batch_id", "city", "timestamp")}
            | {
                "latitude": bundle["coordinates"]["lat"],
                "longitude": bundle["coordinates"]["lon"],
                "temperature": parse_number(get_nested(weather, "main", "temp")),
                "feels_like": parse_number(get_nested(weather, "main", "feels_like")),
                "humidity": parse_integer(get_nested(weather, "main", "humidity")),
                "pressure": parse_integer(get_nested(weather, "main", "pressure")),
                "wind_speed": parse_number(get_nested(weather, "wind", "speed")),
                "wind_deg": parse_integer(get_nested(weather, "wind", "deg")),
                "weather_main": get_nested(weather, "weather", 0, "main"),
                "weather_description": get_nested(weather, "weather", 0, "description"),
                "aqi_openweather": parse_integer(get_nested(pollution, "main", "aqi")),
                "components": get_nested(pollution, "components") or {},
            }
        )
    return add_one_hot_columns(rows, "components", "component_", KNOWN_COMPONENTS)


def test_air_records_match_reference_and_report_dropped_responses(
    spark, source_dir, target_dir
):
    records = collect_dicts(jobs.air_records(spark, source_dir, target_dir))
    for record in records:
        record.update(
            {name: json.loads(record[name]) for name in ("attributions", "forecast")}
        )
    assert_same_rows(records, air_records(source_dir))
    dropped_df = read_warehouse_table(spark, target_dir, "dropped_air_answers")
    assert len(records) + dropped_df.count() == len(
        brute_force.read_responses(source_dir, "air")
    )
    assert ("error_envelope",) in collect_sorted_tuples(dropped_df, "reason")


def test_bundles_report_feed_and_reason_for_dropped_cities(
    spark, awkward_dir, target_dir
):
    jobs.pollution_bundles(spark, awkward_dir, target_dir)
    dropped_df = read_warehouse_table(
        spark, target_dir, "dropped_bundle_answers"
    ).filter("batch_id = 2")
    assert collect_sorted_tuples(dropped_df, "city", "feed", "reason") == [
        ("Le Hâvre", "pollution", "no_response"),
        ("Le Hâvre", "weather", "request_failed"),
        ("Toul", "pollution", "no_response"),
    ]


@pytest.mark.parametrize("table", [air_wide, weather_pollution_wide])
def test_wide_tables_have_one_column_per_key(spark, source_dir, table):
    expected = table(source_dir)
    result = getattr(jobs, table.__name__)(spark, source_dir)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


def test_profile_matches_numpy(spark, source_dir):
    stat_names = (
        "mean_value",
        "std_value",
        "min_value",
        "p25",
        "p50",
        "p75",
        "max_value",
    )
    expected = []
    for source, build_rows in (
        ("aqicn", air_wide),
        ("openweather", weather_pollution_wide),
    ):
        rows = build_rows(source_dir)
        columns = {
            name: [r[name] for r in rows if r[name] is not None]
            for name in list(rows[0])[1:]
        }
        completeness = sum(map(len, columns.values())) / (len(rows) * len(columns))
        for name, values in columns.items():
            stats = [None] * len(stat_names)
            if values and not isinstance(values[0], str):
                stddev = np.std(values, ddof=1).item() if len(values) > 1 else None
                quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
                stats = [np.mean(values).item(), stddev, *quartiles]
            expected.append(
                {
                    "source": source,
                    "column_name": name,
                    "row_count": len(rows),
                    "missing": len(rows) - len(values),
                    "missing_pct": 100 * (1 - len(values) / len(rows)),
                    "completeness_pct": 100 * completeness,
                    **dict(zip(stat_names, stats)),
                }
            )
    assert_same_rows(jobs.snapshot_profile(spark, source_dir), expected)


def test_keys_exceeding_column_limit_can_be_profiled_or_selected(spark, tmp_path):
    indicators = {f"k{number}": {"v": number} for number in range(MAX_WIDE_COLUMNS + 1)}
    response = make_response(1, "air", "Avrone", air_payload(iaqi=indicators))
    source = write_inputs(tmp_path, api_responses=[response])
    profile_df = jobs.snapshot_profile(spark, source).filter(
        "column_name LIKE 'pollutant_k%'"
    )
    assert dict(collect_sorted_tuples(profile_df, "column_name", "p50")) == {
        f"pollutant_{key}": entry["v"] for key, entry in indicators.items()
    }
    assert jobs.air_wide(spark, source, keys=["k7", "none"]).first()[-2:] == (7.0, None)


def test_keys_that_differ_only_by_case_can_be_written(spark, tmp_path, target_dir):
    response = make_response(
        1, "air", "Avrone", air_payload(iaqi={"pm25": {"v": 1}, "PM25": {"v": 2}})
    )
    cli.main(
        [
            "air_wide",
            write_inputs(tmp_path, api_responses=[response]),
            "--output",
            target_dir,
        ]
    )
    (row,) = pq.read_table(target_dir).to_pylist()
    assert (row["pollutant_pm25"], row["pollutant_PM25"]) == (1, 2)


def test_cities_are_sorted_by_rank(spark, sample_dir, many_slices):
    ranking = jobs.cities_by_aqi(spark, sample_dir).collect()
    assert [row.rank_no for row in ranking] == list(range(1, len(ranking) + 1))
    assert ranking == sorted(ranking, key=lambda row: (row.aqi, row.city))


def test_scatter_sample_is_stratified_representative_and_deterministic(
    spark, sample_dir, tmp_path
):
    bands = {
        (row["batch_id"], row["city"]): row["band"]
        for row in run_named_query(sample_dir, "air_answers")
    }
    pairs = [
        tuple(row.values()) for row in run_named_query(sample_dir, "aqi_vs_temperature")
    ]
    pairs = [(*pair, bands[pair[:2]]) for pair in pairs if None not in pair]
    sampled_rows = collect_sorted_tuples(jobs.scatter_sample(spark, sample_dir))
    assert {row[:5] for row in sampled_rows} <= set(pairs)
    for band, size in Counter(pair[4] for pair in pairs).items():
        population = np.array([pair[3] for pair in pairs if pair[4] == band])
        sample = np.array([row[3] for row in set(sampled_rows) if row[4] == band])
        assert len(sample) == min(size, 200)
        assert {row[5] for row in sampled_rows if row[4] == band} == {
            size / len(sample)
        }
        assert (
            max(
                abs((sample <= t).mean() - (population <= t).mean()) for t in population
            )
            <= 0.2
        )

    reordered_dir = write_inputs(
        tmp_path, api_responses=read_input_rows(sample_dir, "api_responses")[::-1]
    )
    assert (
        collect_sorted_tuples(jobs.scatter_sample(spark, reordered_dir)) == sampled_rows
    )
