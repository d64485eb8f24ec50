"""Test that long strings and wide rows are not shuffled more than necessary."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from milieu.operators import sieve
from milieu.operators.json_shapes import count_shapes
from milieu.operators.latest import keep_latest
from milieu.plans.increments import (
    upsert_readings,
    get_readings_table,
    with_partition_day,
)
from milieu.plans.ingest import compaction
from milieu.sources.raw import to_stored_schema
from milieu.sources.warehouse import Warehouse
from tests.support import collect_sorted_tuples

TEXT_BYTES = 32_000
# SQL for a TEXT_BYTES-long pseudo-random string per ``id`` that shuffle compression cannot shrink.
RANDOM_TEXT_SQL = (
    "array_join(transform(sequence(1, 1000), n -> md5(concat_ws(':', id, n))), '')"
)


@pytest.fixture
def shuffled_bytes(spark):
    """Return a callable that reports the shuffle bytes written since the test started."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            f
            for folder in disk_manager.localDirsString()
            for f in Path(folder).rglob("*.data")
        }

    def get_file_size(file):
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    existing_files = list_shuffle_files()
    return lambda: sum(map(get_file_size, list_shuffle_files() - existing_files))


def test_count_shapes_does_not_shuffle_shape_per_payload(spark, shuffled_bytes):
    duplicated_batches_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "id % 100 div 10 AS batch_id", "id % 10 AS pos", "id % 2 AS id"
    )
    payloads_df = duplicated_batches_df.selectExpr(
        "*", "batch_id AS ingested_at", f"{RANDOM_TEXT_SQL} AS shape"
    )
    counts_df = count_shapes(payloads_df).withColumn("shape", F.length("shape"))
    assert collect_sorted_tuples(counts_df) == [(TEXT_BYTES, 50, 0, 9)] * 2
    assert shuffled_bytes() < 10 * TEXT_BYTES


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "MAX_WORDS", 2)
    df = spark.range(0, 200, numPartitions=1).selectExpr("id", "nullif(id, 0) AS key")
    keys_df = df.filter("id < 40").selectExpr("int(key) AS key")
    candidates, non_matches = (
        collect_sorted_tuples(part, "id")
        for part in sieve.KeyBloomFilter(keys_df, ["key"]).split(df)
    )
    assert candidates[:40] == [(n,) for n in range(40)]
    assert non_matches and sorted(candidates + non_matches) == [
        (n,) for n in range(200)
    ]


def test_deduplication_shuffles_only_duplicate_batches(spark, shuffled_bytes):
    ids_df = spark.range(0, 101, numPartitions=1).selectExpr("id % 100 AS id")
    batches_df = ids_df.selectExpr(
        "id AS batch_id",
        "TIMESTAMP_NTZ '2025-10-23 00:00:00' AS ingested_at",
        f"to_json(array({RANDOM_TEXT_SQL})) AS raw_json",
    )
    deduplicated_df = compaction._one_per_batch(to_stored_schema(batches_df))
    summary_df = deduplicated_df.selectExpr(
        "batch_id", "copies_removed", "payload_count", "length(raw_json)"
    )
    assert collect_sorted_tuples(summary_df) == [
        (n, int(n == 0), 1, TEXT_BYTES + 4) for n in range(100)
    ]
    assert shuffled_bytes() < 10 * TEXT_BYTES


def test_upsert_shuffles_new_readings_only_for_partitioned_write(
    spark, target_dir, shuffled_bytes
):
    def make_readings(start, stop, version):
        df = spark.range(start, stop, numPartitions=1).selectExpr(
            "id",
            f"{version} AS version",
            f"{RANDOM_TEXT_SQL} AS text",
            "DATE '2025-10-23' AS dt_utc",
        )
        return with_partition_day(df.withColumn("ingested_at", F.col("dt_utc")))

    table = get_readings_table(
        Warehouse(spark, target_dir), "readings", make_readings(0, 2, 1)
    )
    table.append(make_readings(0, 2, 1), one_partition=True)
    deduplicate = partial(keep_latest, keys=["id"], version=["version"])
    upsert_readings(table, make_readings(1, 101, 2), ["id"], deduplicate)
    assert shuffled_bytes() < 150 * TEXT_BYTES
    assert collect_sorted_tuples(table.read(), "id", "version") == [
        (0, 1),
        *((n, 2) for n in range(1, 101)),
    ]
