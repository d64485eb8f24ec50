"""Read input tables as streams and run streaming queries into warehouse tables."""

from __future__ import annotations

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from milieu.sources import paths
from milieu.sources.coverage import covering
from milieu.sources.inputs import RAW_TABLES, SCHEMAS, read_input, table_path
from milieu.sources.warehouse import Warehouse

# A backlog is processed in this many micro-batches, or more if it exceeds the per-core file limit.
NUM_MICRO_BATCHES = 3
MAX_FILES_PER_CORE = 16

_ARRIVAL_TIME_COLUMNS = {
    "api_responses": "started_at",
    "weather_raw": "ingested_at",
    "air_raw": "ingested_at",
    "water_archives": "downloaded_at",
}


class InputStreamRunner:
    """Streams the input table ``name`` into a warehouse.

    A directory is read in place, including new files. A single file cannot span micro-batches, so
    each version of it is first staged as multiple files, range-partitioned by arrival time. Rows
    from an earlier version are then replayed and treated like any other duplicates.
    """

    def __init__(self, source_dir: str, name: str, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._spark = warehouse.spark
        self._source_dir = source_dir
        self._name = name
        self._table = table_path(source_dir, name)
        is_directory = paths.is_directory(self._spark, self._table)
        self._folder = (
            self._table if is_directory else warehouse.folder(f"inbox/{name}")
        )
        self._cut_new_version()

    def _cut_new_version(self) -> None:
        if self._folder == self._table:
            return
        staging_dir = f"{self._folder}/{paths.version(self._spark, self._table)}"
        if not paths.exists(self._spark, f"{staging_dir}/_COMPLETE"):
            num_files = NUM_MICRO_BATCHES * self._spark.sparkContext.defaultParallelism
            input_df = read_input(self._spark, self._source_dir, self._name)
            partitioned_df = input_df.repartitionByRange(
                num_files, _ARRIVAL_TIME_COLUMNS[self._name]
            )
            partitioned_df.write.parquet(staging_dir, "overwrite", compression="zstd")
            paths.write_marker(self._spark, f"{staging_dir}/_COMPLETE")

    def read(self) -> DataFrame:
        """Return the input table as a streaming DataFrame."""
        num_cores = self._spark.sparkContext.defaultParallelism
        num_files = paths.count_files(self._spark, self._folder)
        files_per_trigger = min(
            math.ceil(num_files / NUM_MICRO_BATCHES) or num_cores,
            MAX_FILES_PER_CORE * num_cores,
        )
        return (
            self._spark.readStream.schema(SCHEMAS[self._name])
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", files_per_trigger)
            # By default, Spark ignores a new file dated over a week before the latest one.
            .option("maxFileAge", "36500d")
            # Compaction deletes raw files and rewrites their rows to new ones.
            .option("ignoreMissingFiles", self._name in RAW_TABLES)
            .parquet(self._folder)
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        table: str,
        interval: str | None,
        mode: str = "append",
    ) -> None:
        """Process all available input into ``table``, either once or every ``interval``.

        ``process_batch`` receives each micro-batch and its ID. It must be idempotent, because Spark
        replays the last micro-batch after a restart. After each run, the table is marked as up to
        date with the input.
        """
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(mode)
            .option("checkpointLocation", self.warehouse.folder(f"progress/{table}"))
            .trigger(availableNow=True)
        )
        interval_seconds = self._seconds_of(interval) if interval else None
        while True:
            start_time = time.monotonic()
            with covering(self.warehouse, table, self._source_dir, self._name):
                self._cut_new_version()
                query = writer.start()
                try:
                    query.awaitTermination()
                finally:
                    query.stop()
            if interval_seconds is None:
                return
            time.sleep(max(0.0, start_time + interval_seconds - time.monotonic()))

    def _seconds_of(self, interval: str) -> float:
        trigger_class = self._spark._jvm.org.apache.spark.sql.streaming.Trigger
        return trigger_class.ProcessingTime(interval).intervalMs() / 1000
