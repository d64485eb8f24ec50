"""Tests that groups and blocks reach their UDF intact and partition count scales with data size."""

import pyarrow as pa
import pytest

from milieu.llm import stages
from tests.llm.corpora import to_multiset


def listed(batches):
    group = pa.concat_batches(list(batches))
    yield pa.record_batch(
        {"key": group["key"][:1], "ids": [str(group["id"].to_pylist())]}
    )


def labelled(block, batches):
    for batch in batches:
        yield batch.select(["id"]).append_column(
            "label", pa.repeat(block["label"][0], len(batch))
        )


@pytest.mark.parametrize("extra_tasks", [0, 5])
def test_map_groups_scales_partitions_without_splitting_groups(spark, extra_tasks):
    expected_partitions = stages.shuffle_partition_count(spark) + extra_tasks
    size_bytes = (expected_partitions << 27) - 1 if extra_tasks else 0
    df = spark.range(999, -1, -1).selectExpr("id", "id % 3 AS key")
    result = stages.map_groups(
        df, "key", listed, "key long, ids string", ["id"], size_bytes
    )
    assert result.rdd.getNumPartitions() == expected_partitions
    assert to_multiset(result) == to_multiset(
        (key, str(list(range(key, 1000, 3)))) for key in range(3)
    )


def test_join_blocks_matches_on_key_and_passes_null_block_when_unmatched(spark):
    blocks = spark.createDataFrame(
        [(0, "even"), (7, "unused")], "key long, label string"
    )
    df = spark.range(500).selectExpr("id", "id % 2 AS key")
    result = stages.join_blocks(blocks, df, "key", labelled, "id long, label string")
    assert to_multiset(result) == to_multiset(
        (n, None if n % 2 else "even") for n in range(500)
    )
