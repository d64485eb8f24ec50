"""Test the generic operators against brute-force references on random rows with one hot key."""

import math
import random
import statistics
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from milieu.functions.clock import period_index
from milieu.operators import ordered, profiling, unnest
from milieu.operators.clipping import sigma_clip
from milieu.operators.components import connected_components
from milieu.operators.distribution import histogram, summarize_values
from milieu.operators.joins import null_safe_anti_join
from milieu.operators.latest import keep_latest
from milieu.operators.names import match_cities
from milieu.operators.spatial import nearest_within, with_zones
from milieu.sources.seed import create_alias_seed, create_city_seed
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_slices")
SERIES_SCHEMA = "key int, time bigint, value bigint"


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def series(chance):
    """Return rows sorted by key and time, with varying gaps and runs of equal values."""
    rows, value = [], 0
    for key, length in enumerate([200, 25, 2, 1]):
        for time in sorted(chance.sample(range(-150, 150), length)):
            value = value if chance.random() < 0.7 else chance.choice([None, 0, 1, 5])
            rows.append((key, time, value))
    return rows


def group_by_key(rows):
    return [(key, list(group)) for key, group in groupby(rows, lambda row: row[0])]


def compute_component_labels(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def haversine_km(a, b):
    (lat1, lon1), (lat2, lon2) = np.radians(a), np.radians(b)
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))


def generate_positions(chance, count):
    """Generate coordinates in and around a dense cluster, on the date line and at the pole.

    Some of the coordinates are duplicated.
    """
    regions = [
        (48, 2, 0.003, 0.003),
        (48, 2, 0.25, 0.3),
        (0, 180, 0.1, 0.2),
        (89.9, 0, 0.1, 180),
    ]
    points = [
        (
            lat + chance.uniform(-dlat, dlat),
            (lon + chance.uniform(-dlon, dlon) + 180) % 360 - 180,
        )
        for lat, lon, dlat, dlon in regions
        for _ in range(count)
    ]
    return points + points[::9]


def test_deduplication_and_anti_join_are_null_safe(spark):
    df = spark.createDataFrame(
        [(None, None, 1), (None, None, 2), (1, 10, 3), (2, 20, 4)], SERIES_SCHEMA
    )
    latest_df = keep_latest(df, ["key", "time"], ["value"])
    assert collect_sorted_tuples(latest_df, "value") == [(2,), (3,), (4,)]
    assert collect_sorted_tuples(
        null_safe_anti_join(latest_df, df.filter("value < 4"), ["key", "time"])
    ) == [(2, 20, 4)]


def test_lag_and_lead_cross_slice_boundaries(spark, series):
    expected = []
    for key, group in group_by_key(series):
        times = [None, *(row[1] for row in group), None]
        expected += [(key, *triple) for triple in zip(times[1:], times, times[2:])]
    df = spark.createDataFrame(series, SERIES_SCHEMA)
    result = ordered.with_lag_and_lead(
        df, ["key"], "time", period_index("time", 10), ["time", "value"]
    )
    assert (
        collect_sorted_tuples(result, "key", "time", "previous.time", "next.time")
        == expected
    )


@pytest.mark.parametrize("max_gap", [None, 3])
def test_runs_cross_slice_boundaries(spark, series, max_gap):
    runs = []
    for key, time, value in series:
        last = runs[-1] if runs else None
        if (
            last
            and (last[0], last[3]) == (key, value)
            and time - last[2] <= (max_gap or math.inf)
        ):
            runs[-1] = (key, last[1], time, value, last[4] + 1, last[5] + time)
        else:
            runs.append((key, time, time, value, 1, time))
    result = ordered.collapse_runs(
        spark.createDataFrame(series, SERIES_SCHEMA),
        ["key"],
        "time",
        period_index("time", 12),
        state=["value"],
        max_gap=max_gap,
        totals={"time": F.sum},
    )
    assert (
        collect_sorted_tuples(
            result, "key", "run_start", "run_end", "value", "run_length", "time"
        )
        == runs
    )


def test_row_numbers_are_consecutive_across_slices(spark, series):
    df = spark.createDataFrame(series, SERIES_SCHEMA)
    sliced_df = ordered.with_range_slices(df, ["key"], ["time"])
    assert (
        sliced_df.filter("key = 0").select(ordered.SLICE_COLUMN).distinct().count() > 4
    )
    expected = [
        (key, rank, row[1])
        for key, group in group_by_key(series)
        for rank, row in enumerate(reversed(group), start=1)
    ]
    ranked_df = ordered.with_row_number(df, ["key"], [F.desc("time")], "rank")
    assert collect_sorted_tuples(ranked_df, "key", "rank", "time") == expected


def test_rolling_sums_exclude_window_start(spark, series):
    expected = [
        (
            key,
            time,
            sum(v or 0 for k, t, v in series if k == key and time - 20 < t <= time),
        )
        for key, time, _ in series
    ]
    df = spark.createDataFrame(series, SERIES_SCHEMA)
    result = ordered.with_rolling_sums(
        df, ["key"], "time", 20, {"total": F.col("value")}
    )
    assert collect_sorted_tuples(result, "key", "time", "total") == expected


def test_asof_join_matches_latest_row_within_tolerance(spark, series, chance):
    probes = [
        (n, chance.choice([0, 1, 1, 9, None]), chance.randint(-320, 320) / 2)
        for n in range(300)
    ]
    expected = []
    for probe_id, key, probe_time in probes:
        candidates = [
            (t, v) for k, t, v in series if k == key and 0 <= probe_time - t <= 5
        ]
        expected.append((probe_id, *(candidates[-1] if candidates else (None, None))))
    left_df = spark.createDataFrame(
        [*probes, (300, 0, None)], "number int, key int, asked double"
    )
    result = ordered.asof_join(
        left_df,
        spark.createDataFrame(series, SERIES_SCHEMA),
        ["key"],
        "asked",
        "time",
        5,
    )
    assert collect_sorted_tuples(result, "number", "time", "value") == [
        *expected,
        (300, None, None),
    ]


def test_weighted_quantiles_match_numpy(spark, chance):
    weighted_rows = [
        (0, 1e9 + chance.randint(0, 150), chance.randint(1, 9)) for _ in range(300)
    ]
    weighted_rows += [(1, 2.5, 1), (1, None, 4), (None, None, 2)]
    df = spark.createDataFrame(weighted_rows, "key int, value double, weight bigint")
    hot_key, single_value, all_null = collect_sorted_tuples(
        summarize_values(df, ["key"], {"p10": 0.1, "p95": 0.95})
    )
    values = [
        value for key, value, weight in weighted_rows if key == 0 for _ in range(weight)
    ]
    stats = (
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.1, 0.95, 1]),
    )
    assert hot_key == pytest.approx((0, len(values), 0, *stats), rel=1e-12)
    assert single_value == (1, 1, 4, 2.5, None, 2.5, 2.5, 2.5, 2.5)
    assert all_null == (None, 0, 2, *[None] * 6)


def test_nan_counts_as_missing_but_empty_string_does_not(spark):
    rows = [
        (1.0, ""),
        (2.0, "a"),
        (4.0, "a"),
        (10.0, "b"),
        (None, "b"),
        (math.nan, None),
    ]
    df = spark.createDataFrame(rows, "`a.b` double, text string")
    assert collect_sorted_tuples(
        profiling.describe(df), "column_name", "value_count", "p25", "p50", "p75"
    ) == [
        ("a.b", 4, 1.75, 3.0, 5.5),
        ("text", 5, None, None, None),
    ]
    assert collect_sorted_tuples(profiling.completeness(df)) == [(6, 2, 12, 3, 75.0)]
    assert collect_sorted_tuples(profiling.compute_value_ranges(df)) == [
        ("a.b", 1.0, 10.0, 4.25)
    ]


@pytest.mark.parametrize(
    ("values", "filled", "span"),
    [
        ([0.0, 5.0, 10.0, None], {0: 1, 5: 1, 9: 1}, (0, 10)),
        ([0.0, 0.3, 0.7, 1.0], {0: 1, 3: 1, 7: 1, 9: 1}, (0, 1)),
        ([4.0, 4.0], {5: 2}, (3.5, 4.5)),
    ],
)
def test_histogram_edges(spark, values, filled, span):
    bins = collect_sorted_tuples(
        histogram(spark.createDataFrame(zip(values), "x double"), "x")
    )
    assert [row[3] for row in bins] == [
        filled.get(bin_index, 0) for bin_index in range(10)
    ]
    assert (bins[0][1], bins[-1][2]) == span


def test_sigma_clip_iterates_until_convergence(spark, chance):
    rows = [
        (key, round(chance.paretovariate(1.2) * 10))
        for key in [0] * 150 + [1] * 30 + [2]
    ]
    expected = []
    for key, group in group_by_key(rows):
        values, iterations = [value for _, value in group], 0
        while len(values) > 1:
            mean, stddev = statistics.mean(values), statistics.stdev(values)
            if values == (
                inliers := [v for v in values if abs(v - mean) <= 3 * stddev]
            ):
                break
            values, iterations = inliers, iterations + 1
        stddev = statistics.stdev(values) if len(values) > 1 else None
        expected.append(
            (
                key,
                len(values),
                len(group) - len(values),
                iterations,
                np.mean(values),
                stddev,
            )
        )
    result = sigma_clip(
        spark.createDataFrame([*rows, (3, None)], "key int, x int"), ["key"], "x"
    )
    assert expected[0][3] > 2
    assert collect_sorted_tuples(result) == [pytest.approx(row) for row in expected]


def test_connected_components_on_chain_star_and_random_edges(spark, chance):
    chain = chance.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(450, node) for node in range(400, 500)]
    edges += [(chance.randint(600, 700), chance.randint(600, 700)) for _ in range(60)]
    expected = [
        pair
        for pair in compute_component_labels(range(701), edges).items()
        if pair[0] != pair[1]
    ]
    result = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    assert collect_sorted_tuples(result) == expected


def test_long_chain_converges_to_one_component(spark):
    edges_df = spark.range(20_000).selectExpr("id AS node", "id + 1 AS other")
    assert collect_sorted_tuples(
        connected_components(edges_df).groupBy("component").count()
    ) == [(0, 20_000)]


@pytest.mark.parametrize("capacity", [4, 1000])
def test_nearest_neighbour_and_count_match_brute_force(spark, chance, capacity):
    targets = generate_positions(chance, 60)
    probes = generate_positions(chance, 15) + targets[:3] + [(10.0, 10.0)]
    expected = []
    for probe in sorted(set(probes)):
        in_range = [
            (haversine_km(probe, point), n)
            for n, point in enumerate(targets)
            if haversine_km(probe, point) <= 10
        ]
        if in_range:
            expected.append(
                (
                    *probe,
                    min(in_range)[1],
                    pytest.approx(min(in_range)[0]),
                    len(in_range),
                )
            )
    target_rows = [
        (n, *point) for n, point in enumerate([*targets, (None, 2.0), (math.inf, 2.0)])
    ]
    result = nearest_within(
        spark.createDataFrame(probes, "lat double, lon double"),
        spark.createDataFrame(target_rows, "target_id int, lat double, lon double"),
        10,
        count=True,
        capacity=capacity,
    )
    assert collect_sorted_tuples(result) == expected


@pytest.mark.parametrize("capacity", [4, 1000])
def test_zones_match_brute_force_components(spark, chance, capacity):
    points = [
        (n % 2, n, *point) for n, point in enumerate(generate_positions(chance, 40))
    ]
    edges = [
        (a[1], b[1])
        for a in points
        for b in points
        if a[0] == b[0] and haversine_km(a[2:], b[2:]) <= 10
    ]
    zones = compute_component_labels(range(len(points)), edges)
    expected = [
        (n, zone, list(zones.values()).count(zone)) for n, zone in zones.items()
    ]
    df = spark.createDataFrame(points, "day int, id bigint, lat double, lon double")
    result = with_zones(df, "id", 10, keys=["day"], capacity=capacity)
    assert collect_sorted_tuples(result, "id", "zone_id", "zone_size") == expected


def test_names_match_first_french_city_by_substring(spark):
    exact_matches = {
        "NIMES": "Nîmes",
        "HAVRE (LE)": "Le Havre",
        "LILLE": "Lille",
        "TOULON": "Toulon",
    }
    substring_matches = {"TOUL": "Toulouse", "Y": "Lyon", "ILLE": "Marseille"}
    unmatched = dict.fromkeys(["PARIS 15", "Nimes", "BREST", "", None])
    names_df = spark.createDataFrame(
        zip(exact_matches | substring_matches | unmatched), "name string"
    )

    def get_matches(**options):
        matched_df = match_cities(
            names_df,
            "name",
            create_city_seed(spark),
            create_alias_seed(spark),
            **options,
        )
        return dict(collect_sorted_tuples(matched_df, "name", "city"))

    assert get_matches() == exact_matches | substring_matches | unmatched
    assert (
        get_matches(exact=True)
        == exact_matches | dict.fromkeys(substring_matches) | unmatched
    )


def test_too_many_keys_raise_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(unnest, "MAX_WIDE_COLUMNS", 3)
    with pytest.raises(ValueError, match="keep it as a map"):
        unnest.discover_keys(
            spark.range(4).selectExpr("map(string(id), 1) AS entries"), "entries"
        )
