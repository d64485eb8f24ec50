"""Crash-safe commit protocol for replacing a subset of a table's files.

New files are staged in ``<table>.pending`` along with a manifest of the files they replace. After
that only renames remain, which the next caller can complete after a crash. Nothing is deleted here:
replaced files are moved to ``<table>.replaced``, to be expired by the deployment's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import SparkSession

from milieu.sources import paths


def _list_data_files(spark: SparkSession, directory: str) -> Iterator[str]:
    for name in paths.list_child_names(spark, directory):
        if "=" in name:
            yield from (
                f"{name}/{file}"
                for file in paths.list_child_names(spark, f"{directory}/{name}")
            )
        else:
            yield name


def swap_files(
    spark: SparkSession,
    table_path: str,
    old_files: Sequence[str],
    write_fn: Callable[[str], None],
) -> None:
    """Replace ``old_files`` with what ``write_fn`` writes to the staging directory, unless it raises."""
    finish_swap(spark, table_path)
    staging_dir = f"{table_path}.pending"
    write_fn(staging_dir)
    manifest = {"id": uuid.uuid4().hex, "old_files": list(old_files)}
    paths.write_marker(spark, f"{staging_dir}/_DRAFT", json.dumps(manifest))
    paths.move(spark, f"{staging_dir}/_DRAFT", f"{staging_dir}/_READY")
    finish_swap(spark, table_path)


def finish_swap(spark: SparkSession, table_path: str) -> None:
    """Complete the remaining renames of a pending swap, if there is one."""
    staging_dir = f"{table_path}.pending"
    if (marker := paths.read_marker(spark, f"{staging_dir}/_READY")) is None:
        return
    manifest = json.loads(marker)
    for name in _list_data_files(spark, staging_dir):
        paths.move(spark, f"{staging_dir}/{name}", f"{table_path}/{name}")
    for index, file in enumerate(manifest["old_files"]):
        if paths.exists(spark, file):
            paths.move(
                spark, file, f"{table_path}.replaced/{manifest['id']}/{index}.parquet"
            )
    paths.move(spark, f"{staging_dir}/_READY", f"{staging_dir}/_DONE")


def move_into_subfolder(
    spark: SparkSession, table_path: str, subfolder: str, needed: bool
) -> None:
    """Move a single-file or unpartitioned table into ``subfolder`` of its own path, if ``needed``.

    The move takes two renames. If it is interrupted between them, the next call completes it
    regardless of ``needed``.
    """
    temp_path = f"{table_path}.moving"
    if needed:
        paths.move(spark, table_path, temp_path)
    if paths.exists(spark, temp_path):
        file_name = "" if paths.is_directory(spark, temp_path) else "adopted.parquet"
        paths.move(
            spark, temp_path, "/".join(filter(None, [table_path, subfolder, file_name]))
        )
