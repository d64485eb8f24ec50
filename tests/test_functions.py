"""Edge-case tests for column functions."""

import random
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from milieu.functions import clock
from milieu.functions.bands import aqi_band, aqi_band_label
from milieu.functions.geo import haversine_km
from milieu.functions.json_values import json_number, json_type, json_whole
from milieu.functions.text import normalize_name, format_plain_decimal
from milieu.operators.unnest import with_payload
from milieu.runtime import session_settings


@pytest.fixture(
    autouse=True, params=[("Europe/Paris", "true"), ("Asia/Kathmandu", "false")]
)
def any_session(spark, request):
    timezone, ansi_enabled = request.param
    settings = {
        "spark.sql.session.timeZone": timezone,
        "spark.sql.ansi.enabled": ansi_enabled,
    }
    with session_settings(spark, settings):
        yield


def values(spark, inputs):
    return spark.range(1).select(F.explode(F.lit(list(inputs))).alias("x"))


def assert_expression_results(spark, expression, expected, prepare=lambda rows: rows):
    assert (
        dict(prepare(values(spark, expected)).select("x", expression).collect())
        == expected
    )


def parsed(rows):
    return with_payload(rows, "x", "variant")


def test_payload_must_be_single_valid_json_value(spark):
    valid = {
        " {}\n": "object",
        "[]": "array",
        "null": "null",
        '"1"': "string",
        "1e3": "number",
    }
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "1 2",
        "1,2",
        "1]",
        "1,2]",
        "NaN",
        "{'a':1}",
        "[1,]",
        "01",
    ]
    assert_expression_results(
        spark, json_type("payload"), valid | dict.fromkeys(invalid), parsed
    )


def test_json_number_accepts_only_numbers_and_plain_decimal_strings(spark):
    valid = {"2.5": 2.5, '"-0.5"': -0.5, "1e-7": 1e-7, '"007"': 7.0}
    invalid = [
        '"-"',
        '""',
        '" 1"',
        '"1\\n"',
        '"1e3"',
        '"NaN"',
        '"1d"',
        "true",
        "[1]",
        "{}",
        "null",
    ]
    assert_expression_results(
        spark, json_number("payload"), valid | dict.fromkeys(invalid), parsed
    )


def test_json_whole_rounds_half_away_from_zero(spark):
    expected = {
        '"48.8566"': 49,
        "2.5": 3,
        '"-0.5"': -1,
        "0.49999999999999999999": 0,
        "25e-1": 3,
    }
    extremes = {"9007199254740993": 2**53 + 1, "1e30": None, "1e400": None}
    assert_expression_results(spark, json_whole("payload"), expected | extremes, parsed)


def test_from_epoch_handles_both_paris_dst_transitions(spark):
    expected = {
        1743296399: datetime(2025, 3, 30, 1, 59, 59),
        1743296400: datetime(2025, 3, 30, 3),
        1761438600: datetime(2025, 10, 26, 2, 30),
        1761442200: datetime(2025, 10, 26, 2, 30),
        2**62: None,
    }
    assert_expression_results(
        spark, clock.from_epoch(F.col("x"), clock.LOCAL_TIMEZONE), expected
    )


def test_ntz_timestamps_are_unaffected_by_session_dst_gap(spark):
    timestamp = F.col("x").cast("timestamp_ntz")
    in_dst_gap = "2025-03-30 02:40:00.25"
    before_epoch = "1969-12-31 23:59:59"
    expected_iso = {
        in_dst_gap: "2025-03-30T02:40:00.250000",
        before_epoch: "1969-12-31T23:59:59.000000",
    }
    assert_expression_results(
        spark,
        clock.format_iso_timestamp(
            clock.timestamp_to_ntz(clock.ntz_to_timestamp(timestamp))
        ),
        expected_iso,
    )
    expected_truncated = {
        in_dst_gap: datetime(2025, 3, 30, 2, 30),
        before_epoch: datetime(1969, 12, 31, 23, 30),
    }
    assert_expression_results(
        spark, clock.truncate_timestamp(timestamp, 1800), expected_truncated
    )


def test_parse_iso_timestamp_requires_utc_offset(spark):
    expected = {
        "2025-10-26T02:00:00+02:00": datetime(2025, 10, 26, 0),
        "2025-10-26T02:00:00+01:00": datetime(2025, 10, 26, 1),
        "2025-03-30T02:00:00.5Z": datetime(2025, 3, 30, 2, 0, 0, 500_000),
    }
    invalid = ["2025-10-26T02:00:00", "2025-02-30T00:00:00Z", "2025", "now"]
    assert_expression_results(
        spark, clock.parse_iso_timestamp(F.col("x")), expected | dict.fromkeys(invalid)
    )


def test_parse_french_date(spark):
    expected = {"1 août 2025": date(2025, 8, 1), "29 FÉVRIER 2024": date(2024, 2, 29)}
    invalid = [
        "1er août 2025",
        "31 février 2025",
        "1 aout 2025",
        "011 mai 2025",
        "1 mai 25",
        "1 mai",
    ]
    assert_expression_results(
        spark,
        clock.parse_french_date(F.split("x", " ")),
        expected | dict.fromkeys(invalid),
    )


def test_period_index_floors_negative_values(spark):
    assert_expression_results(
        spark,
        clock.period_index("x", 10),
        {-11: -2, -10: -1, -1: -1, 0: 0, 9: 0, 10: 1},
    )


def test_format_plain_decimal_uses_shortest_form_without_exponent(spark):
    rng = random.Random(0)
    numbers = [0.0, 45.0, -0.0005, 1e-7, 0.001, 1e7, -12345678.9, 1.5e20, 0.1 + 0.2]
    numbers += [round(rng.uniform(-180, 180), rng.randint(0, 14)) for _ in range(200)]
    expected = {
        number: np.format_float_positional(number, trim="0") for number in numbers
    }
    assert_expression_results(spark, format_plain_decimal(F.col("x")), expected)


def test_normalize_name_lowercases_and_strips_accents_and_punctuation(spark):
    expected = {
        " Saint-Étienne (2e) ": "saint etienne 2e",
        "NÎMES": "nimes",
        "Œuf": "uf",
        "*": "",
    }
    assert_expression_results(spark, normalize_name(F.col("x")), expected)


def test_aqi_band_upper_bounds_are_inclusive(spark):
    expected = {
        50.0: "green",
        50.5: "yellow",
        100.0: "yellow",
        150.0: "orange",
        151.0: "red",
    }
    assert_expression_results(spark, aqi_band(F.col("x")), expected | {None: None})
    assert_expression_results(
        spark, aqi_band_label(F.col("x")), {0: "Bon", 51: "Modéré", 999: "Très mauvais"}
    )


def test_haversine_distance_across_antimeridian(spark):
    (km,) = spark.range(1).select(haversine_km("0", "179.5", "0", "-179.5")).first()
    assert km == pytest.approx(111.19492664)
