"""Helpers for checkpointing, caching, repartitioning and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="milieu-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_as_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint ``rows`` by writing Parquet and reading it back, for iterative self-joins.

    A regular checkpoint preserves Spark's size estimate, which each self-join squares until just
    computing the statistics takes hours. Reading from Parquet resets it to the actual size.
    """
    spark = rows.sparkSession
    path = f"{get_shared_dir(spark)}/pass-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def _set_active_session(spark: SparkSession) -> None:
    """Set the current thread's active session if it has none.

    Without one, Spark caches a plan under the default JSON settings and later lookups miss it.
    """
    session_class = spark._jvm.org.apache.spark.sql.SparkSession
    if session_class.getActiveSession().isEmpty():
        session_class.setActiveSession(spark._jsparkSession)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist them on exit."""
    _set_active_session(rows.sparkSession)
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan that has so few splits that most cores would be idle.

    Compressed JSON and ZIP content cost far more to decode than their size on disk suggests.
    Large tables already have enough splits and are never shuffled here.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > cores
        else rows.repartition(cores, *keys)
    )


def repartition_for_explode(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``rows`` ahead of an explode or another operation that increases the row count.

    Adaptive query execution would coalesce the partitions based on their small pre-explode size.
    The keys are rehashed so that Spark does not reuse an earlier shuffle on the same keys.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return rows.repartition(num_partitions, F.xxhash64(*keys))


def create_single_row(spark: SparkSession, **values: Column) -> DataFrame:
    """Create one row of literals, avoiding the Python workers that ``createDataFrame`` starts."""
    return spark.range(0, 1, numPartitions=1).withColumns(values).drop("id")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` concurrently on a few independent items and return the results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Like ``map_concurrently``, but for independent callables that take no arguments."""
    return map_concurrently(spark, lambda job: job(), jobs)
