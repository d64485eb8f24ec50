"""Test that hot keys are split across tasks and broadcasts are based on measured size."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from milieu.functions.clock import period_index
from milieu.models import air
from milieu.operators import joins
from milieu.operators.ordered import with_lag_and_lead
from milieu.runtime import cached, session_settings
from milieu.sources.archives import extract_samples, unpack_archives
from milieu.sources.inputs import read_input
from tests.builders import make_archive_row, make_sample_archive
from tests.support import get_physical_plan, write_inputs

# Adaptive query execution (AQE) thresholds, scaled down to trigger on test-sized data.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark):
    with session_settings(spark, SMALL_CLUSTER_CONF):
        df = spark.range(0, NUM_ROWS, numPartitions=8)
        yield df.selectExpr("id", "IF(id % 3 = 0, 0, id % 1000) AS key")


def test_join_with_own_aggregate_uses_skew_join(skewed):
    joined_df = joins.null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
    assert len(aggregated_df.collect()) == 1000
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_lag_and_lead_distribute_hot_key_across_tasks(skewed):
    result = with_lag_and_lead(skewed, ["key"], "id", period_index("id", 1000), ["id"])
    partition_counts = (
        result.groupBy(F.spark_partition_id()).agg(F.count("previous")).collect()
    )
    assert max(count for _, count in partition_counts) < NUM_ROWS / 10


def test_large_archive_is_distributed_across_tasks(skewed, tmp_path):
    content = make_sample_archive(
        *(f"{row},001,AVRONE,2025-01-01,ok,C,C,C,C" for row in range(NUM_ROWS))
    )
    source = write_inputs(tmp_path, water_archives=[make_archive_row(1, content)])
    archives_df = read_input(skewed.sparkSession, source, "water_archives")
    samples_df = extract_samples(unpack_archives(archives_df, ["referenceprel"]))
    in_order_count = F.count_if(F.expr("bigint(referenceprel) + 1 = row_no"))
    partition_counts = [
        count
        for _, count in samples_df.groupBy(F.spark_partition_id())
        .agg(in_order_count)
        .collect()
    ]
    assert sum(partition_counts) == NUM_ROWS
    assert max(partition_counts) < NUM_ROWS / 5


def test_stations_are_repartitioned_before_exploding_details(spark, sample_dir):
    latest_df = air.get_latest_per_station(
        read_input(spark, sample_dir, "air_raw"), air.ARRAY_COLUMNS
    )
    assert latest_df.rdd.getNumPartitions() == 1
    assert air.flatten_station_details(latest_df).rdd.getNumPartitions() >= 8


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1 << 20, "BroadcastHash"), (100, "SortMerge")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    skewed, monkeypatch, limit, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    joined_df = joins.join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert f"{strategy}Join" in get_physical_plan(joined_df)
    assert joined_df.count() == NUM_ROWS


def test_payload_cache_is_used_from_any_thread(spark, awkward_dir):
    def get_cached_plan():
        with cached(
            air.parse_payloads(read_input(spark, awkward_dir, "air_raw"))
        ) as parsed_df:
            return get_physical_plan(parsed_df.select("aqi"))

    for _ in range(2):
        with ThreadPoolExecutor() as pool:
            assert "InMemoryTableScan" in pool.submit(get_cached_plan).result()
