"""Output tables stored as plain Parquet directories, with writes that are safe to retry.

Overwrites rely on Spark's dynamic partition overwrite, which writes to a staging directory and
commits a partition only after the whole job succeeds. Updates are copy-on-write and rewrite only
the files that contain a changed row. Each table supports a single writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from milieu.operators.joins import (
    null_safe_join,
    null_safe_anti_join,
    null_safe_semi_join,
)
from milieu.operators.sieve import KeyBloomFilter
from milieu.runtime import cached, get_shared_dir
from milieu.sources import paths, publishing
from milieu.sources.inputs import table_path

PART_COLUMN = "part"
# Part number used for full-table overwrites and for externally written rows.
BASE_PART = 0
# Column holding each row's source file, added by ``Table.read(with_file=True)``.
FILE_COLUMN = "_file"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Marker file written to a partition that is about to be overwritten.
_OUTDATED_MARKER = "_OUTDATED"


def _format_partition_value(partition: Any) -> str:
    return _NULL_PARTITION if partition is None else str(partition)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct file paths in ``FILE_COLUMN``."""
    uris = df.select(FILE_COLUMN).dropna().distinct().collect()
    return [paths.uri_to_path(df.sparkSession, uri) for (uri,) in uris]


class Table:
    """A table with a declared schema, optionally partitioned by a date or numeric column.

    Writes resolve columns by name. Incremental writes read only the affected partitions. They
    evaluate the input DataFrame more than once, so cache it first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = _to_struct_type(schema)
        self.partition = partition

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return paths.exists(self.spark, self.path)

    def stored_partitions(self) -> list[str]:
        """Return the existing partition values, as formatted in their directory names."""
        prefix = f"{self.partition}="
        names = paths.list_child_names(self.spark, self.path)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def foreign_entries(self) -> list[str]:
        """List entries other than the table's own partitions, or ``[""]`` for a single-file table."""
        if self.exists() and not paths.is_directory(self.spark, self.path):
            return [""]
        names = paths.list_child_names(self.spark, self.path)
        return [name for name in names if not name.startswith(f"{self.partition}=")]

    def read(
        self, partitions: Sequence[Any] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table, or list and read only ``partitions``. A missing table reads as empty."""
        return self._scan(self._folders(partitions), with_file)

    def partitions_of(self, df: DataFrame) -> list[Any] | None:
        """Return the distinct partition values in ``df``, or None if the table is unpartitioned."""
        if self.partition is None:
            return None
        return [value for (value,) in df.select(self.partition).distinct().collect()]

    def append(self, df: DataFrame, *, one_partition: bool = False) -> None:
        """Append ``df``. Set ``one_partition`` to skip the shuffle if all rows share a partition."""
        df = self._aligned(df) if one_partition else self._laid_out(df)
        df.write.parquet(self.path, mode="append", partitionBy=self.partition)

    def append_new(
        self,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[Any] | None = None,
    ) -> None:
        """Append the rows whose key is not already in the table.

        Keys are looked up in ``partitions``, which defaults to the partitions of ``df``. The check
        is per row, so the append is idempotent and a retry completes a partial write.
        """
        if self.exists():
            df = null_safe_anti_join(
                df, self.read(partitions or self.partitions_of(df)), keys
            )
        self.append(df)

    def overwrite(self, df: DataFrame, partitions: Sequence[Any]) -> None:
        """Overwrite ``partitions``, and any other partitions present in ``df``, with ``df``."""
        # Dynamic overwrite skips partitions that receive no rows. Those still have their marker
        # after the write and are then truncated explicitly.
        directories = [
            f"{self.path}/{self.partition}={_format_partition_value(value)}"
            for value in partitions
        ]
        for directory in directories:
            if paths.exists(self.spark, directory):
                paths.write_marker(self.spark, f"{directory}/{_OUTDATED_MARKER}")
        writer = self._laid_out(df).write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, mode="overwrite", partitionBy=self.partition)
        for directory in directories:
            is_outdated = paths.exists(self.spark, f"{directory}/{_OUTDATED_MARKER}")
            if is_outdated or not paths.exists(self.spark, directory):
                self._no_rows().drop(self.partition).write.parquet(
                    directory, mode="overwrite"
                )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole partitioned table. Existing data is kept if computing ``df`` fails."""
        self.recover()
        if self.foreign_entries():
            self.make_folder()
            external_paths = [f"{self.path}/{name}" for name in self.foreign_entries()]
            partition_files = collect_file_paths(
                self.read(self.stored_partitions(), with_file=True)
            )
            self.exchange([*external_paths, *partition_files], self._laid_out(df))
        else:
            self.overwrite(df, self.stored_partitions())
        if not self.stored_partitions():
            self.overwrite(self._no_rows(), [None])

    def make_folder(self) -> None:
        """Convert a single-file table to a directory containing that file, to allow appends."""
        publishing.move_into_subfolder(
            self.spark, self.path, "", self.foreign_entries() == [""]
        )

    def exchange(
        self,
        old_files: Sequence[str],
        *dfs: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace ``old_files`` with the rows of ``dfs``, which may read from those same files.

        Each DataFrame is written to separate files. ``check`` receives all staged rows before the
        commit; if it raises, the table is left unchanged.
        """

        def write_staged(staging_dir: str) -> None:
            for index, df in enumerate(dfs):
                writer = self._aligned(df).write.option(
                    "partitionOverwriteMode", "static"
                )
                writer.parquet(
                    staging_dir, "append" if index else "overwrite", self.partition
                )
            if check:
                check(
                    Table(self.spark, staging_dir, self.schema, self.partition).read()
                )

        publishing.swap_files(self.spark, self.path, old_files, write_staged)

    def recover(self) -> None:
        """Complete any renames left pending by an interrupted write."""
        publishing.move_into_subfolder(self.spark, self.path, "", needed=False)
        publishing.finish_swap(self.spark, self.path)

    def update(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        update_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str],
        partitions: Sequence[Any] | None,
        added: DataFrame | None = None,
    ) -> None:
        """Replace the existing rows selected by ``filter_fn`` with the output of ``update_fn``.

        Both must return one row per key, and only ``partitions`` are scanned. Unchanged rows do not
        trigger a rewrite. Changed and new rows are written to separate files from the rest, which
        limits write amplification for keys that change on every run. Rows known to be new can be
        passed as ``added`` to insert them in the same write without a comparison.
        """

        def union_added(df: DataFrame) -> DataFrame:
            return (
                df if added is None else self._aligned(df).union(self._aligned(added))
            )

        self.recover()
        row_struct = F.struct(*(f"`{name}`" for name in self.schema.names))
        existing_df = filter_fn(self.read(partitions, with_file=True))
        updated_df = update_fn(existing_df.drop(FILE_COLUMN))
        if not self._folders(partitions):
            self.exchange([], self._laid_out(union_added(updated_df)))
            return
        joined_df = null_safe_join(
            existing_df.select(*keys, FILE_COLUMN, row_struct.alias("_old")),
            updated_df.select(*keys, row_struct.alias("_new")),
            keys,
            "full",
        )
        with cached(
            joined_df.filter("_old IS DISTINCT FROM _new").drop("_old")
        ) as changes_df:
            old_files = collect_file_paths(changes_df)
            output_dfs = [
                union_added(changes_df.filter("_new IS NOT NULL").select("_new.*"))
            ]
            if old_files:
                replaced_df = changes_df.dropna(subset=FILE_COLUMN)
                candidates_df, unchanged_df = KeyBloomFilter(replaced_df, keys).split(
                    self._scan(old_files)
                )
                output_dfs.append(
                    unchanged_df.union(
                        null_safe_anti_join(candidates_df, replaced_df, keys)
                    )
                )
            self.exchange(old_files, *map(self._laid_out, output_dfs))

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        partitions: Sequence[Any] | None = None,
    ) -> None:
        """Upsert ``df``, using ``reduce_fn`` to reduce incoming and existing rows to one per key.

        If a key can move between partitions, ``partitions`` must list all that may contain it.
        """
        self.update(
            lambda existing_df: null_safe_semi_join(existing_df, df, keys),
            lambda existing_df: reduce_fn(existing_df.unionByName(self._aligned(df))),
            keys,
            partitions or self.partitions_of(df),
        )

    def merge_reduced(
        self,
        df: DataFrame,
        keys: Sequence[str],
        reduce_fn: Callable[[DataFrame], DataFrame],
        partitions: Sequence[Any] | None,
    ) -> None:
        """Upsert like ``merge``, for a ``df`` that already has one row per key.

        Keys are matched first to build a Bloom filter. Full rows are merged only for keys that may
        exist on both sides; the rest are inserted directly.
        """
        self.recover()
        if not self._folders(partitions):
            self.exchange([], self._laid_out(df))
            return
        bloom_filter = KeyBloomFilter(
            null_safe_semi_join(self.read(partitions), df, keys), keys
        )
        candidates_df, new_df = bloom_filter.split(self._aligned(df))
        self.update(
            lambda existing_df: null_safe_semi_join(
                bloom_filter.split(existing_df)[0], candidates_df, keys
            ),
            lambda existing_df: reduce_fn(existing_df.unionByName(candidates_df)),
            keys,
            partitions,
            added=new_df,
        )

    def redo(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        keys: Sequence[str],
        partitions: Sequence[Any],
    ) -> None:
        """Replace all rows in ``partitions`` whose key appears in ``keys_df`` with ``df``."""
        self.update(
            lambda old_df: null_safe_semi_join(old_df, keys_df, keys),
            lambda _: df,
            keys,
            partitions,
        )

    def _folders(self, partitions: Sequence[Any] | None) -> list[str]:
        if partitions is None:
            return [self.path] if self.exists() else []
        names = sorted(
            set(map(_format_partition_value, partitions)).intersection(
                self.stored_partitions()
            )
        )
        return [f"{self.path}/{self.partition}={name}" for name in names]

    def _scan(self, input_paths: Sequence[str], with_file: bool = False) -> DataFrame:
        if input_paths:
            reader = self.spark.read.schema(self.schema)
            options = (
                {} if list(input_paths) == [self.path] else {"basePath": self.path}
            )
            df = reader.options(**options).parquet(*input_paths)
            file_expr = "_metadata.file_path"
        else:
            df, file_expr = self._no_rows(), "string(NULL)"
        return self._aligned(
            df, *([f"{file_expr} AS {FILE_COLUMN}"] if with_file else [])
        )

    def _aligned(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        return df.selectExpr(*(f"`{name}`" for name in self.schema.names), *extra_exprs)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files and split skewed partitions."""
        df = self._aligned(df)
        return (
            df
            if self.partition in (None, PART_COLUMN)
            else df.hint("rebalance", self.partition)
        )

    def _no_rows(self) -> DataFrame:
        null_struct = F.lit(None).cast(self.schema.toNullable()).alias("row")
        return self.spark.range(1).select(null_struct).select("row.*").limit(0)


class MultipartTable:
    """A table of numbered parts, each committed atomically.

    Intended for rows without a key, where a partial write is indistinguishable from a complete one.
    Readers ignore unpartitioned files next to the parts, so opening a table first moves externally
    written data into ``BASE_PART``. Open it before reading the same table in any other way.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        schema_with_part = StructType(
            [*_to_struct_type(schema), StructField(PART_COLUMN, LongType())]
        )
        self.path = path
        self._table = Table(spark, path, schema_with_part, PART_COLUMN)
        self._adopt_plain_files()

    def _adopt_plain_files(self) -> None:
        spark = self._table.spark
        base_part_dir = f"{PART_COLUMN}={BASE_PART}"
        external_entries = self._table.foreign_entries()
        if any("=" in name for name in external_entries):
            raise ValueError(
                f"{self.path} has partitions of its own and cannot take parts."
            )
        move_whole_table = bool(external_entries) and not self.parts()
        publishing.move_into_subfolder(
            spark, self.path, base_part_dir, move_whole_table
        )
        for name in [] if move_whole_table else external_entries:
            paths.move(
                spark, f"{self.path}/{name}", f"{self.path}/{base_part_dir}/{name}"
            )

    def parts(self) -> list[int]:
        """Return the committed part numbers in ascending order."""
        return sorted(map(int, self._table.stored_partitions()))

    def next_part(self) -> int:
        """Return the part number that follows the highest committed one."""
        return max(self.parts(), default=BASE_PART) + 1

    def read(self, parts: Sequence[int] | None = None) -> DataFrame:
        """Read the whole table or only the given parts."""
        return self._table.read(parts).drop(PART_COLUMN)

    def write_part(self, df: DataFrame, part: int) -> None:
        """Write or overwrite a single part."""
        self._table.overwrite(df.withColumn(PART_COLUMN, F.lit(part)), [part])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. Existing data is kept if computing ``df`` fails."""
        all_parts = sorted({BASE_PART, *self.parts()})
        self._table.overwrite(df.withColumn(PART_COLUMN, F.lit(BASE_PART)), all_parts)


class Warehouse:
    """A directory of output tables. ``root`` defaults to a new directory in shared cluster storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            root or f"{get_shared_dir(spark)}/warehouse-{uuid.uuid4().hex}"
        ).rstrip("/")

    def folder(self, name: str) -> str:
        """Return a directory path for non-table files, such as downloads or streaming checkpoints."""
        return f"{self.root}/{name}"

    def is_at(self, path: str) -> bool:
        """Return whether ``path`` is the warehouse root, comparing fully qualified paths."""
        return paths.qualify_path(self.spark, path) == paths.qualify_path(
            self.spark, self.root
        )

    def table(
        self, name: str, schema: StructType | str, partition: str | None = None
    ) -> Table:
        """Open the keyed table ``name``, recovering any interrupted write."""
        table = Table(self.spark, table_path(self.root, name), schema, partition)
        table.recover()
        return table

    def parted(self, name: str, schema: StructType | str) -> MultipartTable:
        """Open the multipart table ``name``."""
        return MultipartTable(self.spark, table_path(self.root, name), schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.parted(name, df.schema)
        table.replace(df)
        return table.read()
