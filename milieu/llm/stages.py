"""Helpers for materialising, partitioning and passing data between Spark stages."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milieu.llm.arrays import run_offsets
from milieu.runtime import session_settings, get_shared_dir

BatchIterator = Iterator[pa.RecordBatch]
Helper = TypeVar("Helper")

_MAX_TASK_BYTES = 128 << 20

# Shuffle files are never read again once a step's output is written, so Spark can delete them.
_STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}
# Rows can be several megabytes, so keep row groups small and check their size from the first row.
_STAGE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def settle(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared directory, so it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    with session_settings(spark, _STAGE_SPARK_CONF):
        df.write.options(**_STAGE_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partition_count(spark: SparkSession, size: int = 0) -> int:
    """Return the number of partitions for a shuffle of about ``size`` bytes.

    Uses the session setting, increased if it would leave cores idle or exceed 128 MB per task.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        spark.sparkContext.defaultParallelism,
        size // _MAX_TASK_BYTES + 1,
    )


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of ``column``, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Helper], *args: object
) -> Callable[[], Helper]:
    """Broadcast plain ``args`` and return a getter that tasks call to obtain ``factory(*args)``.

    Python workers cache broadcast values across tasks, so the helper is built once per worker.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_helper() -> Helper:
        state = broadcast_state.value
        if "helper" not in state:
            state["helper"] = factory(*state["arguments"])
        return state["helper"]

    return get_helper


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[BatchIterator], BatchIterator],
    schema: StructType | str,
    order_by: Sequence[str] = (),
    size: int = 0,
) -> DataFrame:
    """Group by the integer ``key`` and stream each group through ``func``, sorted by ``order_by``.

    Unlike ``applyInArrow``, this sorts within groups, and many small groups cost no more than one.
    ``size`` is the estimated input size in bytes, used to scale the number of partitions.
    """

    def split_by_key(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for start, end in pairwise(run_offsets(batch[key].to_numpy())):
                yield batch.slice(start, end - start)

    def apply_to_groups(batches: BatchIterator) -> BatchIterator:
        for _, group in groupby(
            split_by_key(batches), lambda batch: batch[key][0].as_py()
        ):
            yield from func(group)

    partitioned_df = df.repartition(shuffle_partition_count(df.sparkSession, size), key)
    return partitioned_df.sortWithinPartitions(key, *order_by).mapInArrow(
        apply_to_groups, schema
    )


def join_blocks(
    blocks: DataFrame,
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, BatchIterator], BatchIterator],
    schema: StructType | str,
    size: int = 0,
) -> DataFrame:
    """Cogroup the large rows of ``blocks`` with ``df`` on ``key``, without copying a block per row.

    ``func`` receives the block and an iterator over its matching rows. Each key must have at most
    one block; if it has none, the block columns are null. ``size`` is the estimated size of both
    sides in bytes.
    """

    def apply_with_block(group: BatchIterator) -> BatchIterator:
        first_batch = next(group)
        has_block = first_batch["side"][0].as_py() == 0
        yield from func(
            first_batch[:1], filter(len, chain([first_batch[int(has_block) :]], group))
        )

    union_df = blocks.withColumn("side", F.lit(0)).unionByName(
        df.withColumn("side", F.lit(1)), allowMissingColumns=True
    )
    return map_groups(union_df, key, apply_with_block, schema, ["side"], size)


def replicate_for_salts(
    df: DataFrame, salt_count: Column | str, salt_col: str = "lane"
) -> DataFrame:
    """Replicate each row for salts 0 to ``salt_count - 1``; the other join side uses one salt."""
    max_salt = (F.col(salt_count) if isinstance(salt_count, str) else salt_count).cast(
        "long"
    ) - 1
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), max_salt)))
