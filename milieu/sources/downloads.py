"""Download linked files and write them to storage from the executors."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milieu.sources import paths
from milieu.sources.archives import ARCHIVE_NAME_MARKER, PARTIAL_DOWNLOAD_MARKER
from milieu.sources.transport import IS_SUCCESSFUL, Transport

# File systems allow 255 bytes per name; the rest is reserved for the URL hash and the markers.
_MAX_NAME_LENGTH = 200


def download(links_df: DataFrame, transport: Transport) -> DataFrame:
    """Download each ``href``, adding ``file_name`` and ``zip_bytes`` (null if the request failed).

    Relative links require a ``page_url`` column to resolve against.
    """
    is_successful = F.expr(IS_SUCCESSFUL)
    return transport(links_df.withColumn("url", F.col("href"))).select(
        *links_df.columns,
        F.when(is_successful, F.col("file_name")).alias("file_name"),
        F.when(is_successful, F.col("content")).alias("zip_bytes"),
    )


def _safe_file_name(href: str, file_name: str | None) -> str:
    """Return a sanitized file name that is unique to the link and safe from path traversal.

    The manifest keeps the full name. Markers used to filter files are appended again if truncation
    removes them, so the same files are loaded under either name.
    """
    digest = hashlib.sha256(href.encode()).hexdigest()[:24]
    encoded = quote(file_name or "", safe="")
    truncated = encoded[:_MAX_NAME_LENGTH]
    lost_markers = [
        m
        for m in (ARCHIVE_NAME_MARKER, PARTIAL_DOWNLOAD_MARKER)
        if m in encoded and m not in truncated
    ]
    return "~".join([f"{digest}_{truncated}", *lost_markers])


def save_files(downloads_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each download to ``output_dir`` and return its manifest row, without the content.

    Each file is written to a hidden temporary path and renamed once complete. Task retries are
    idempotent, since they rewrite the same files.
    """
    # Without a scheme, PyArrow would resolve the path on each executor's local disk.
    output_uri = paths.qualify_path(downloads_df.sparkSession, output_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = pyarrow.fs.FileSystem.from_uri(output_uri)
        file_system.create_dir(root)
        for batch in batches:
            for href, name, content in zip(
                batch["href"], batch["file_name"], batch["zip_bytes"]
            ):
                if content.is_valid:
                    temp_path = f"{root}/.{uuid.uuid4().hex}.{PARTIAL_DOWNLOAD_MARKER}"
                    with file_system.open_output_stream(
                        temp_path, compression=None
                    ) as file:
                        file.write(content.as_buffer())
                    final_path = f"{root}/{_safe_file_name(href.as_py(), name.as_py())}"
                    file_system.move(temp_path, final_path)
            yield batch.drop_columns("zip_bytes")

    manifest_df = downloads_df.selectExpr(
        "href",
        "IF(zip_bytes IS NULL, 'failed', 'downloaded') AS outcome",
        "file_name",
        "bigint(length(zip_bytes)) AS byte_count",
        "sha2(zip_bytes, 256) AS sha256",
        "zip_bytes",
    )
    return manifest_df.mapInArrow(
        write_batches, manifest_df.drop("zip_bytes").schema.toNullable()
    )
