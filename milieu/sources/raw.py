"""Raw warehouse tables: one row per ingested poll, partitioned by landing date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.sources.inputs import RAW_SCHEMA
from milieu.sources.warehouse import Table, Warehouse

LANDING_DATE = "landing_date"
# Batch metadata added by landing and compaction. Null for rows written by any other process.
_METADATA_COLUMNS = {
    "payload_count": "bigint",
    "rejected_count": "bigint",
    "source_ids": "array<bigint>",
    "copies_removed": "bigint",
}
STORED_SCHEMA = ", ".join(
    [RAW_SCHEMA, *map(" ".join, _METADATA_COLUMNS.items()), f"{LANDING_DATE} date"]
)


def to_stored_schema(df: DataFrame) -> DataFrame:
    """Add the landing date and any missing metadata columns of ``STORED_SCHEMA`` to raw batches."""
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _METADATA_COLUMNS.items()
        if name not in df.columns
    }
    return df.withColumns({**missing, LANDING_DATE: F.col("ingested_at").cast("date")})


def get_raw_table(warehouse: Warehouse, name: str) -> Table:
    """Return the raw table ``name``. Externally written tables stay unpartitioned until compacted."""
    table = warehouse.table(name, STORED_SCHEMA, LANDING_DATE)
    if not (external_entries := table.foreign_entries()):
        return table
    if any("=" in entry for entry in external_entries):
        raise ValueError(
            f"{table.path} is partitioned by something other than {LANDING_DATE}."
        )
    table.make_folder()
    return warehouse.table(name, STORED_SCHEMA)
