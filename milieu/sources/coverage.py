"""Track whether a derived table is up to date with its input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from milieu.sources import paths
from milieu.sources.inputs import table_path
from milieu.sources.warehouse import Warehouse

_COVERAGE_MARKER = "_COVERS"


@contextmanager
def covering(
    warehouse: Warehouse, name: str, source_dir: str, input_name: str
) -> Iterator[None]:
    """Capture the input's version on entry and record it on table ``name`` on success."""
    spark = warehouse.spark
    target_path = table_path(warehouse.root, name)
    input_version = paths.version(spark, table_path(source_dir, input_name))
    yield
    if paths.exists(spark, target_path):
        paths.write_marker(spark, f"{target_path}/{_COVERAGE_MARKER}", input_version)


def is_up_to_date(
    spark: SparkSession, base_dir: str, name: str, input_name: str
) -> bool:
    """Return whether table ``name`` exists and its input, if any, is unchanged since the build."""
    target_path = table_path(base_dir, name)
    input_path = table_path(base_dir, input_name)
    if not paths.exists(spark, target_path):
        return False
    if not paths.exists(spark, input_path):
        return True
    return paths.read_marker(
        spark, f"{target_path}/{_COVERAGE_MARKER}"
    ) == paths.version(spark, input_path)
