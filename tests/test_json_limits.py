"""Tests for valid JSON that exceeds Spark's parser limits and malformed JSON of any size."""

import json

from milieu import jobs
from milieu.operators.unnest import parse_batch_payloads
from tests.builders import T0, to_datetime, make_response, weather_payload
from tests.support import read_warehouse_table, collect_sorted_tuples, write_inputs

# Synthetic JSON members that each exceed a parser limit, so the enclosing document is rejected.
OVER_LIMIT_MEMBERS = [
    '"x": -1' + "0" * 1001 + "." + "5" * 1001,
    '"x": ' + '[{"k": ["]", ' * 400 + "0" + "]}]" * 400,
    '"' + 'k\\"' * 30_000 + '" : 1',
    '"x": "' + "s" * 20_000_001 + '"',
]


def make_payload_with_member(place_id, member):
    return f"{{{member}, {json.dumps(weather_payload(place_id, name='a,[b'))[1:]}"


def test_over_limit_member_does_not_drop_payloads(spark, tmp_path, target_dir):
    batches = [
        (
            n,
            to_datetime(T0),
            f" [{json.dumps(weather_payload(n))} ,\n{make_payload_with_member(n + 10, member)}] ",
        )
        for n, member in enumerate(OVER_LIMIT_MEMBERS)
    ]
    deeply_nested_payload = weather_payload(99, temp="DEEP")
    batches.append(
        (
            9,
            to_datetime(T0),
            json.dumps([deeply_nested_payload]).replace(
                '"DEEP"', "[" * 999 + "]" * 999
            ),
        )
    )
    source_dir = write_inputs(tmp_path, weather_raw=batches)
    assert collect_sorted_tuples(
        jobs.weather_clean(spark, source_dir, target_dir), "city_id", "city_name"
    ) == [
        *((n, "Avrone") for n in range(4)),
        *((n, "a,[b") for n in range(10, 14)),
    ]
    assert collect_sorted_tuples(
        read_warehouse_table(spark, target_dir, "weather_quarantine"), "batch_id", "pos"
    ) == [(9, 0)]


def test_over_limit_body_is_rejected_only_if_malformed(spark, tmp_path):
    bodies = [make_payload_with_member(1, member) for member in OVER_LIMIT_MEMBERS[:3]]
    truncated_bodies = [body[:-1] for body in bodies]
    responses = [
        make_response(n, "weather", "Avrone", body)
        for n, body in enumerate(bodies + truncated_bodies)
    ]
    rejects_df = jobs.response_rejects(
        spark, write_inputs(tmp_path, api_responses=responses)
    )
    assert collect_sorted_tuples(rejects_df, "batch_id", "reason") == [
        (n, "invalid_json") for n in (3, 4, 5)
    ]


def test_fallback_parser_accepts_only_single_well_formed_array(spark):
    over_limit = f"{{{OVER_LIMIT_MEMBERS[0]}}}"
    expected_counts = {
        f'[1, "a,b", {over_limit}, [], null, {over_limit}, 2]': 7,
        f"[{'1' * 2000}]": 1,
        f"[{over_limit},]": None,
        f"[,{over_limit}]": None,
        f"[{over_limit},,{over_limit}]": None,
        f"[{over_limit} {over_limit}]": None,
        f"[{over_limit}],[{over_limit}]": None,
        f"[{over_limit}]\x01[{over_limit}]": None,
        f'[{over_limit}, "open]': None,
        f'{{"a": {over_limit}, "b": {over_limit}}}': None,
    }
    raw_df = spark.createDataFrame(
        [(text,) for text in expected_counts], "raw_json string"
    )
    parsed_rows = raw_df.select("raw_json", parse_batch_payloads(raw_df)).collect()
    assert {
        text: payloads and len(payloads) for text, payloads in parsed_rows
    } == expected_counts


def test_oversized_batch_does_not_fail_job_or_drop_payloads(spark):
    element_sql = """concat('{"x": "', repeat('s', 4 << 20), '"}')"""
    raw_df = spark.range(2, numPartitions=2).selectExpr(
        "id",
        f"""IF(id = 0, repeat('junk ', int(id) + (13 << 20)),
               concat('[', repeat({element_sql} || ',', int(id) * 33), '1]')) AS raw_json""",
    )
    parsed_df = raw_df.withColumn("payloads", parse_batch_payloads(raw_df))
    assert collect_sorted_tuples(
        parsed_df.selectExpr("id", "array_size(payloads)")
    ) == [(0, None), (1, 34)]
