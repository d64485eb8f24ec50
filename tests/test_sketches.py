"""Test that the approximate reports stay within their documented error bounds."""

from collections import Counter, defaultdict

import numpy as np

from milieu import jobs
from milieu.plans.weather.reports import MAIN_METRICS
from tests.support import read_input_rows, run_named_query


def test_quartile_rank_error_is_within_one_percent(spark, source_dir):
    groups = defaultdict(list)
    for row in run_named_query(source_dir, "weather_readings"):
        for metric in MAIN_METRICS:
            if row[metric] is not None:
                for day in (row["dt_utc_plus2"].date(), None):
                    groups[metric, day].append(row[metric])
    result = jobs.approx_weather_quartiles(spark, source_dir).collect()
    assert len(result) == len(groups)
    for row in result:
        values = np.array(groups[row.measure, row.local_date])
        assert row.value_count == len(values)
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def test_distinct_counts_are_within_five_percent(spark, source_dir):
    rows_by_period = defaultdict(list)
    for row in run_named_query(source_dir, "dated_samples"):
        if row["sample_date"]:
            for period in (row["dateprel"][:7], row["dateprel"][:4], "all"):
                rows_by_period[period].append(row)
    result = jobs.approx_water_coverage(spark, source_dir).collect()
    assert {row.period: row.row_count for row in result} == {
        k: len(v) for k, v in rows_by_period.items()
    }
    for period, _, *estimates in result:
        for estimate, column in zip(
            estimates, ("referenceprel", "cdreseau", "nomcommuneprinc")
        ):
            exact_count = len({row[column] for row in rows_by_period[period]} - {None})
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_frequent_communes_include_all_heavy_hitters_and_exclude_rare_names(
    spark, source_dir
):
    counts = Counter(
        filter(
            None,
            (
                r["nomcommuneprinc"]
                for r in read_input_rows(source_dir, "water_samples")
            ),
        )
    )
    total = counts.total()
    result = jobs.frequent_communes(spark, source_dir).collect()
    assert {row.commune for row in result} >= {
        k for k, n in counts.items() if n >= 0.005 * total
    }
    for commune, estimate, total_rows in result:
        assert total_rows == total
        assert counts[commune] >= 0.004 * total
        assert abs(estimate - counts[commune]) <= 0.001 * total
