"""Tests that run jobs on small synthetic inputs and check hand-calculated results."""

from datetime import date, datetime

import numpy as np
import pytest

from milieu import jobs
from tests.builders import (
    HOUR,
    T0,
    air_payload,
    make_batch,
    card,
    to_datetime,
    pollution_payload,
    make_response,
    sample,
    weather_payload,
)
from tests.support import assert_same_rows, collect_sorted_tuples, write_inputs

DAY = 24 * HOUR
THURSDAY = date(2025, 10, 23)
FRIDAY = date(2025, 10, 24)
CITIES = [(0, "Avrone", 48.0, 2.0), (1, "Saint-Éloi", 47.0, 3.0)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: collect_sorted_tuples(
        job(spark, write_inputs(tmp_path, **tables))
    )


def make_forecast(day, avg):
    return {"day": str(day), "avg": avg, "max": 9, "min": "1"}


def test_air_detail_explodes_nested_collections_of_latest_reading(run):
    latest_payload = air_payload(
        dt=T0 + HOUR,
        iaqi={"o3": {"v": "1.5"}, "t": {}},
        forecast={
            "daily": {
                "uvi": [make_forecast(THURSDAY, 2.5), make_forecast("soon", "-")],
                "o3": [],
            }
        },
        attributions=[{"name": "Agency", "url": "u"}] * 2,
    )
    raw_batches = [
        make_batch(1, latest_payload),
        make_batch(2, air_payload(), air_payload(8, aqi="-", iaqi={})),
    ]
    rows = run(jobs.air_detail, air_raw=raw_batches)
    station = ("Avrone Gare", "https://air.example/7", 48.0, 2.0)
    assert {row[:8] for row in rows} == {
        (7, *station, 42, "pm25", to_datetime(T0)),
        (8, *station, None, "pm25", to_datetime(T0 - HOUR)),
    }
    assert [row[8:] for row in rows] == [
        *[("o3", 1.5, "uvi", THURSDAY, 3, 9, 1, "Agency", "u", None)] * 2,
        *[("o3", 1.5, "uvi", None, None, 9, 1, "Agency", "u", None)] * 2,
        *[("t", None, "uvi", THURSDAY, 3, 9, 1, "Agency", "u", None)] * 2,
        *[("t", None, "uvi", None, None, 9, 1, "Agency", "u", None)] * 2,
        (None,) * 10,
    ]


def test_attributions_use_latest_version_of_each_reading(run):
    attributions = [{"name": "A", "logo": "a.png"}, {"url": "b"}, {"url": "b"}]
    raw_batches = [
        make_batch(
            2,
            air_payload(attributions=attributions),
            air_payload(None, attributions=attributions),
        ),
        make_batch(
            1, air_payload(attributions=[{"name": "revised away"}]), air_payload(8)
        ),
    ]
    assert run(jobs.attributions_long, air_raw=raw_batches) == [
        (7, T0, "A", None, "a.png"),
        *[(7, T0, None, "b", None)] * 2,
    ]


def test_air_daily_counts_aqi_bands_and_selects_earliest_peak(run):
    readings = [
        (50, "o3"),
        (151, "pm10"),
        (100, ""),
        (151, ""),
        ("-", "pm10"),
        (148, "o3"),
    ]
    payloads = [
        air_payload(dt=T0 + hour * HOUR, aqi=aqi, dominentpol=pollutant)
        for hour, (aqi, pollutant) in enumerate(readings)
    ]
    missing_aqi_payload = air_payload(dt=T0 + DAY, aqi="-", dominentpol="")
    assert run(
        jobs.air_daily, air_raw=[make_batch(1, *payloads, missing_aqi_payload)] * 2
    ) == [
        (7, THURSDAY, 6, 120.0, 151, T0 + HOUR, 1, 1, 1, 2, "o3"),
        (7, FRIDAY, 1, None, None, None, 0, 0, 0, 0, None),
    ]


def test_forecast_accuracy_scores_latest_forecast_issued_each_day(run):
    def make_reading(station_id, dt, measured, *forecasts):
        return air_payload(
            station_id, dt, measured, forecast={"daily": {"pm25": list(forecasts)}}
        )

    payloads = [
        make_reading(7, T0, 10, make_forecast(THURSDAY, 999)),
        make_reading(
            7, T0 + HOUR, 20, make_forecast(THURSDAY, 16), make_forecast(FRIDAY, 25)
        ),
        make_reading(
            7, T0 + DAY, 30, make_forecast(THURSDAY, 0), make_forecast("2025-10-25", 5)
        ),
        make_reading(8, T0, 10, make_forecast(THURSDAY, 3)),
    ]
    assert run(jobs.forecast_accuracy, air_raw=[make_batch(1, *payloads)]) == [
        ("pm25", 0, 2, -3.0, 4.0, 5.0),
        ("pm25", 1, 1, -5.0, 5.0, 5.0),
    ]


def test_clock_collisions_reports_distinct_utc_timestamps_sharing_a_key(run):
    def make_reading(station_id, utc_offset):
        return air_payload(
            station_id, time={"v": T0, "iso": f"2025-10-23T00:00:00{utc_offset}"}
        )

    raw_batches = [
        make_batch(
            1, make_reading(7, "+01:00"), make_reading(8, "+01:00"), make_reading(8, "")
        ),
        make_batch(2, make_reading(7, "+02:00")),
    ]
    earlier = to_datetime(T0 - 2 * HOUR)
    later = to_datetime(T0 - HOUR)
    assert run(jobs.air_clock_collisions, air_raw=raw_batches) == [
        (7, T0, 2, earlier, later, earlier)
    ]


def test_reading_revisions_requires_two_distinct_values(run):
    payloads = [weather_payload(temp=value) for value in (4.0, 9.0, None, "warm", 4.0)]
    weather_raw = [
        make_batch(1, *payloads),
        make_batch(2, weather_payload(temp=5.0)),
    ] * 2
    air_raw = [make_batch(1, air_payload(aqi=42), air_payload(aqi=42.4))]
    assert run(jobs.reading_revisions, weather_raw=weather_raw, air_raw=air_raw) == [
        ("weather", 1, T0, 4, 3, 4.0, 5.0, 5.0)
    ]


def test_schema_drift_counts_each_leaf_once_per_payload(run):
    first_batch = make_batch(1, {"a": [{"b": 1}, {"b": 2}], "c": "3"})
    second_batch = make_batch(
        2, {"a": [{"b": 0.5}], "c": None, "d": {}}, True, landed=T0 + HOUR
    )
    first_ts = to_datetime(T0)
    second_ts = to_datetime(T0 + HOUR)
    tables = {
        "weather_raw": [first_batch, first_batch, second_batch],
        "air_raw": [make_batch(1, [])],
    }
    assert run(jobs.payload_schema_drift, **tables) == [
        ("air", "$", "array", 1, first_ts, first_ts),
        ("weather", "$", "boolean", 1, second_ts, second_ts),
        ("weather", "$.a[].b", "number", 2, first_ts, second_ts),
        ("weather", "$.c", "null", 1, second_ts, second_ts),
        ("weather", "$.c", "string", 1, first_ts, first_ts),
        ("weather", "$.d", "object", 1, second_ts, second_ts),
    ]


def test_plausibility_report_counts_only_rule_violations(run):
    payloads = [
        weather_payload(1),
        weather_payload(2, temp=283.6),
        weather_payload(3, temp=None),
    ]
    rows = run(
        jobs.plausibility_report,
        weather_raw=[make_batch(1, *payloads, weather_payload(None, name=""))],
        air_raw=[make_batch(1, air_payload(aqi=501), air_payload(8, aqi=5))],
        water_samples=[sample("AVRONE"), sample(" ", "2024-02-30", bact="c")],
    )
    assert [row for row in rows if row[3]] == [
        ("air_clean", "index_covers_pollutants", 2, 1, 50.0),
        ("air_clean", "index_on_scale", 2, 1, 50.0),
        ("water_samples", "has_name", 2, 1, 50.0),
        ("water_samples", "has_valid_date", 2, 1, 50.0),
        ("water_samples", "verdicts_known", 2, 1, 50.0),
        ("weather_clean", "has_key", 4, 1, 25.0),
        ("weather_clean", "has_name", 4, 1, 25.0),
        ("weather_clean", "temperature_in_celsius", 4, 1, 25.0),
    ]


def test_poll_coverage_classifies_all_four_states(run):
    statuses_by_feed = {
        "air": (500, 200),
        "pollution": (404, 500),
        "weather": (200, 500),
    }
    responses = [
        make_response(poll_id, feed, "Avrone", "{}", status=status, start=T0 + poll_id)
        for feed, statuses in statuses_by_feed.items()
        for poll_id, status in enumerate(statuses)
    ]
    assert run(jobs.poll_coverage, cities=CITIES, api_responses=responses * 2) == [
        (0, "Avrone", "air", 2, 1, to_datetime(T0 + 1), "answering"),
        (0, "Avrone", "pollution", 2, 0, None, "never_answered"),
        (0, "Avrone", "weather", 2, 1, to_datetime(T0), "failing"),
        *(
            (1, "Saint-Éloi", feed, 0, 0, None, "never_polled")
            for feed in statuses_by_feed
        ),
    ]


def test_guideline_exceedances_uses_mean_of_hourly_means(run):
    polls = [(0, 10), (60, 14), (120, -1), (HOUR, 20), (DAY, 15)]
    responses = [
        make_response(
            offset_seconds,
            "pollution",
            "Avrone",
            pollution_payload(pm2_5=value, o3=999),
            start=T0 + offset_seconds,
        )
        for offset_seconds, value in polls
    ]
    assert run(jobs.guideline_exceedances, api_responses=responses) == [
        ("Avrone", THURSDAY, "pm2_5", 2, 16.0, 15.0)
    ]


def test_pollution_rose_bins_wind_into_45_degree_sectors_and_calm(run):
    responses = []
    polls = [
        (338, 1.0, 100),
        (22, 3.0, 102),
        (23, 0.5, 7),
        (180, 0.4, 9),
        (None, 2.0, 1),
    ]
    for poll_id, (deg, speed, aqi) in enumerate(polls):
        weather = weather_payload(wind={"deg": deg, "speed": speed})
        payloads_by_feed = {
            "air": air_payload(aqi=aqi),
            "weather": weather,
            "pollution": pollution_payload(),
        }
        responses += [
            make_response(poll_id, feed, "Avrone", payload)
            for feed, payload in payloads_by_feed.items()
        ]
    assert run(jobs.pollution_rose, api_responses=responses) == [
        ("Avrone", "N", 2, 101.0, 1, 2.0),
        ("Avrone", "NE", 1, 7.0, 0, 0.5),
        ("Avrone", "calm", 1, 9.0, 0, 0.4),
    ]


def test_city_crosswalk_flags_primary_source_per_city_and_feed(run):
    locations = [(5, "Old"), ("5", None), (3, "A"), (3, "B"), (9, "C"), (None, "D")]
    responses = [
        make_response(
            poll_id, "weather", "Avrone", weather_payload(location_id, name=name)
        )
        for poll_id, (location_id, name) in enumerate(locations)
    ]
    responses += [responses[0], make_response(0, "air", "Avrone", air_payload())]
    assert run(jobs.city_crosswalk, api_responses=responses) == [
        ("Avrone", "air", 7, "Avrone Gare", 1, 1.0, True),
        ("Avrone", "weather", 3, "B", 2, 0.4, True),
        ("Avrone", "weather", 5, None, 2, 0.4, False),
        ("Avrone", "weather", 9, "C", 1, 0.2, False),
    ]


def test_load_reconciliation_reports_first_matching_finding(run):
    log_entries = [
        *(("weather_raw", batch_id) for batch_id in (1, 3, 3, 4, 4, None)),
        ("air_raw", 1),
        ("AIR_RAW", 2),
    ]
    load_log = [
        (load_id, *entry, to_datetime(T0), 1)
        for load_id, entry in enumerate(log_entries)
    ]
    raw_batches = [make_batch(batch_id) for batch_id in (1, 2, 2, 3, 3, 4)]
    assert run(
        jobs.load_reconciliation, load_log=load_log, weather_raw=raw_batches
    ) == [
        ("air_raw", 1, 0, 1, "lost"),
        ("weather_raw", 2, 2, 0, "unlogged"),
        ("weather_raw", 3, 2, 2, "stored_twice"),
        ("weather_raw", 4, 1, 2, "logged_twice"),
    ]


def test_alias_suggestions_are_within_edit_distance_one(run):
    names = [
        "SAINT ELOI",
        "SAINT ELOI",
        "AVRONNE",
        "AVORNE",
        "AVRON",
        "AVRANE",
        "-",
        None,
    ]
    tables = {
        "city_aliases": [("AVRANE", "Avrone")],
        "water_samples": map(sample, names),
    }
    assert run(jobs.alias_suggestions, cities=CITIES, **tables) == [
        ("AVRONNE", "Avrone", 1, 1),
        ("SAINT ELOI", "Saint-Éloi", 0, 2),
    ]


def test_compliance_rates_exclude_unassessed_samples(run):
    samples = [
        *[sample("AVRONE", "2024-01-01", "C", "S")] * 3,
        sample("AVRONE", "2025-01-01", "N", "C", plvconformitereferencechim="N"),
        sample("AVRONE", "2025-01-02", "c", "N"),
        sample("AVRONE", "2025-02-30", "N"),
        sample("AILLEURS", "2025-01-01", "N"),
    ]
    assert run(jobs.water_compliance, cities=CITIES, water_samples=samples) == [
        ("all", None, None, 5, 1, 1, 1, 0.75, 0.5),
        ("city", "Avrone", None, 5, 1, 1, 1, 0.75, 0.5),
        ("city_year", "Avrone", 2024, 3, 0, 0, 0, 1.0, None),
        ("city_year", "Avrone", 2025, 2, 1, 1, 1, 0.0, 0.5),
    ]


def test_water_incident_ends_on_next_compliant_day(run):
    daily_verdicts = [(1, "NC"), (1, "CC"), (2, "Sn"), (5, "SN"), (9, "SC"), (20, "NN")]
    samples = [
        sample("X", f"2025-01-{day:02}", *verdicts) for day, verdicts in daily_verdicts
    ]
    samples.append(sample("X", bact="N", network=None))
    assert run(jobs.water_incidents, water_samples=samples) == [
        ("001", date(2025, 1, 1), date(2025, 1, 5), 2, date(2025, 1, 9), 8),
        ("001", date(2025, 1, 20), date(2025, 1, 20), 1, None, None),
    ]


def test_longest_sampling_gap_breaks_ties_by_earliest_date(run):
    samples = [sample("X", f"2025-01-{day:02}") for day in (1, 3, 3, 8, 13, 32)]
    single_sample_date = date(2024, 3, 1)
    assert run(
        jobs.water_sampling_gaps, water_samples=[*samples, sample("X", network="002")]
    ) == [
        ("001", 4, date(2025, 1, 1), date(2025, 1, 13), 4.0, 5, date(2025, 1, 3)),
        ("002", 1, single_sample_date, single_sample_date, None, None, None),
    ]


def test_catalog_reconciliation_matches_on_resolved_urls(run):
    def make_card_with_href(href, *card_args):
        return card("dis", *card_args).replace("https://eau.example/dis", href)

    def make_download(archive_id, url_path, day=3, content=b"zip", suffix=""):
        return (
            archive_id,
            base_url + url_path,
            f"dis.zip{suffix}",
            datetime(2025, 8, day),
            content,
        )

    base_url = "https://eau.example/"
    updated_date = date(2025, 8, 2)
    cards = [
        make_card_with_href(" ../é 1.zip#top\n"),
        make_card_with_href("//eau.example/%C3%A9%201.zip", "1 mai 2025", "dept"),
        *map(
            make_card_with_href,
            ["/failed", "/unfinished", "missing?", "/outdated", " "],
        ),
        make_card_with_href("/excluded", "2 août 2025", "notice.pdf"),
        make_card_with_href("/undated", "1er août 2025"),
    ]
    page_bodies = [make_card_with_href("/withdrawn"), "".join(cards), "no cards today"]
    pages = [
        (page_id, f"{base_url}data/list", to_datetime(T0), html)
        for page_id, html in enumerate(page_bodies)
    ]
    archives = [
        make_download(1, "é 1.zip", content=None),
        make_download(2, "é%201.zip#x", day=2),
        make_download(3, "failed", content=None),
        make_download(4, "unfinished", suffix=".crdownload"),
        make_download(5, "outdated", day=1),
        make_download(6, "undated"),
        make_download(7, "withdrawn"),
    ]
    assert run(
        jobs.catalog_reconciliation, catalog_pages=pages, water_archives=archives
    ) == [
        (f"{base_url}%C3%A9%201.zip", 2, updated_date, 2, "current"),
        (f"{base_url}data/missing?", 1, updated_date, None, "missing"),
        (f"{base_url}excluded", 1, updated_date, None, "excluded"),
        (f"{base_url}failed", 1, updated_date, 3, "failed"),
        (f"{base_url}outdated", 1, updated_date, 5, "outdated"),
        (f"{base_url}undated", 1, None, 6, "undated"),
        (f"{base_url}unfinished", 1, updated_date, 4, "failed"),
        (f"{base_url}withdrawn", 0, None, 7, "unlisted"),
    ]


def test_aqi_map_grid_includes_stations_near_antimeridian_and_pole(spark, tmp_path):
    station_coords = [
        (48.0, 2.0),
        (48.0, 2.0),
        (48.13, 2.27),
        (-17.0, 179.95),
        (89.85, 30.0),
    ]
    payloads = [
        air_payload(
            station_id, T0 + HOUR + minute * 60, 10 * station_id + minute, position
        )
        for station_id, position in enumerate([*station_coords, (91.0, 2.0), None])
        for minute in (0, 30)
    ]
    grid_indexes = np.stack(
        np.meshgrid(np.arange(-899, 900), np.arange(-1800, 1800)), -1
    ).reshape(-1, 2)
    grid_indexes = grid_indexes[
        np.isin(grid_indexes[:, 0] // 10, [-18, -17, 47, 48, 89])
    ]

    def to_unit_vector(lat, lon):
        lat, lon = np.radians(lat), np.radians(lon)
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1
        )

    chords = to_unit_vector(*grid_indexes.T / 10)[:, None] - to_unit_vector(
        *np.transpose(station_coords)
    )
    distance_matrix = 2 * 6371 * np.arcsin(np.linalg.norm(chords, axis=-1) / 2)
    expected = [
        {
            "hour_utc": to_datetime(T0),
            "lat_index": int(lat_index),
            "lon_index": int(lon_index),
            "stations": int((distances_km <= 25).sum()),
            "aqi_estimate": float(
                np.average(
                    np.arange(15, 65, 10),
                    weights=(distances_km <= 25) / np.maximum(distances_km, 1) ** 2,
                )
            ),
        }
        for (lat_index, lon_index), distances_km in zip(grid_indexes, distance_matrix)
        if distances_km.min() <= 25
    ]
    assert {-1800, 1799} <= {
        row["lon_index"] for row in expected if row["lat_index"] < 0
    }
    source = write_inputs(tmp_path, air_raw=[make_batch(1, *payloads)])
    assert_same_rows(jobs.aqi_map_grid(spark, source), expected)
