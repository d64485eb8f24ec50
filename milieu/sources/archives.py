"""Extract water samples from ZIP archives.

ZIP files are not splittable, so each archive is decompressed by one task. Its rows are emitted in
small blocks and rebalanced, so downstream stages run in parallel even for one very large archive.
"""

from __future__ import annotations

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, zip_longest
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# File name substrings that identify sample archives, partial downloads and sample members.
ARCHIVE_NAME_MARKER = "dis-"
PARTIAL_DOWNLOAD_MARKER = "crdownload"
MEMBER_NAME_MARKER = "PLV"
# CSV values that are read as null.
NULL_VALUES = ("", "NA", "N/A", "NULL")

AUDIT_SCHEMA = """file_name string, outcome string, members bigint, sample_rows bigint,
    missing_columns array<string>, problem string"""

_ROWS_PER_BLOCK = 512
_BLOCKS_PER_BATCH = 64
# Archives with more CSV data than this are read twice instead of being buffered during validation.
_HELD_BYTES = 16 << 20
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read downloaded files with the ``water_archives`` schema, using path hashes as ids."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return files.selectExpr(
        "xxhash64(path) AS archive_id",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "content AS zip_bytes",
    )


def is_sample_archive(file_name: Column) -> Column:
    """Return whether the file name identifies a fully downloaded sample archive."""
    return file_name.contains(ARCHIVE_NAME_MARKER) & ~file_name.contains(
        PARTIAL_DOWNLOAD_MARKER
    )


def _list_sample_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [
        m
        for m in archive.infolist()
        if MEMBER_NAME_MARKER in m.filename and not m.is_dir()
    ]


def _records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Yield CSV records, skipping lines that contain only spaces and tabs."""
    last_line: str | None = ""

    def track_last_line() -> Iterator[str]:
        nonlocal last_line
        for last_line in lines:
            yield last_line
        last_line = None

    for record in csv.reader(track_last_line()):
        if last_line is None:
            raise csv.Error("the text ends inside a quoted cell")
        if len(record) > 1 or last_line.strip(" \t\r\n"):
            yield record


def _read_blocks(
    archive: zipfile.ZipFile, columns: Sequence[str], missing_columns: set[str]
) -> Iterator[tuple]:
    """Yield blocks of rows as the member name, the row numbers and one value tuple per column.

    A column absent from the header has no values and is added to ``missing_columns``. Short rows
    are padded with empty strings.
    """
    for member in _list_sample_members(archive):
        with io.TextIOWrapper(
            archive.open(member), encoding="utf-8-sig", newline=""
        ) as stream:
            records = _records(stream)
            if (header := next(records, None)) is None:
                raise csv.Error(f"{member.filename} has no header")
            missing_columns.update(name for name in columns if name not in header)
            row_no = 1
            while block := list(islice(records, _ROWS_PER_BLOCK)):
                values = [
                    column[1:] for column in zip_longest(header, *block, fillvalue="")
                ]
                if len(values) > len(header):
                    raise csv.Error(
                        f"a row of {member.filename} is longer than the header"
                    )
                selected = (
                    values[header.index(name)] if name in header else ()
                    for name in columns
                )
                yield member.filename, range(row_no, row_no + len(block)), *selected
                row_no += len(block)


def _verify_other_members(archive: zipfile.ZipFile) -> None:
    """Read non-sample members to verify their checksums; sample members are checked when parsed."""
    for member in archive.infolist():
        if MEMBER_NAME_MARKER not in member.filename:
            with archive.open(member) as stream:
                while stream.read(1 << 20):
                    pass


def _open_archive(
    content: bytes | None, columns: Sequence[str]
) -> tuple[dict[str, Any], Iterable[tuple]]:
    """Validate a whole archive and return its audit record and row blocks (none if invalid)."""
    if content is None:
        return {"outcome": "unreadable", "problem": "no content"}, ()
    missing_columns: set[str] = set()
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        _verify_other_members(archive)
        members = _list_sample_members(archive)
        blocks = _read_blocks(archive, columns, missing_columns)
        if sum(member.file_size for member in members) <= _HELD_BYTES:
            blocks = validation_blocks = list(blocks)
        else:
            validation_blocks = _read_blocks(archive, columns, missing_columns)
        row_count = sum(len(row_numbers) for _, row_numbers, *_ in validation_blocks)
    except _CORRUPT_ARCHIVE_ERRORS as error:
        return {
            "outcome": "unreadable",
            "problem": f"{type(error).__name__}: {error}",
        }, ()
    if not members:
        return {"outcome": "no_member"}, ()
    stats = {
        "members": len(members),
        "sample_rows": row_count,
        "missing_columns": sorted(missing_columns),
    }
    return {"outcome": "read", **stats}, blocks


def unpack_archives(
    archives: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = ("archive_id",),
    *,
    with_samples: bool = True,
    skip: Column | None = None,
) -> DataFrame:
    """Unpack each archive (``keys, file_name, zip_bytes``) once.

    The result contains the sample rows and one audit row per archive; separate them with
    ``extract_samples`` and ``extract_audits``. The content of files skipped by name or by ``skip``
    is never sent to the Python workers.
    """
    array_fields = [
        "row_no array<bigint>",
        *(f"{name} array<string>" for name in columns),
    ]
    value_schema = StructType.fromDDL(
        f"member string, {', '.join(array_fields)}, audit struct<{AUDIT_SCHEMA}>"
    )
    schema = StructType([*archives.select(*keys).schema.toNullable(), *value_schema])
    arrow_schema = to_arrow_schema(schema)
    null_block = [None] * (1 + len(array_fields))

    def iter_audits_and_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            for row in zip(*batch.columns):
                *key, file_name, is_skipped, content = (value.as_py() for value in row)
                audit, blocks = {"outcome": "skipped"}, ()
                if not is_skipped:
                    audit, blocks = _open_archive(content, columns)
                yield *key, *null_block, {"file_name": file_name, **audit}
                if with_samples:
                    yield from ((*key, *block, None) for block in blocks)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_audits_and_blocks(batches)
        while batch := list(islice(rows, _BLOCKS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch)), schema=arrow_schema)

    is_skipped = F.coalesce(~is_sample_archive(F.col("file_name")), F.lit(False))
    if skip is not None:
        is_skipped |= skip
    content = F.when(~is_skipped, F.col("zip_bytes")).alias("content")
    udf_input = archives.select(
        *keys, "file_name", is_skipped.alias("skipped"), content
    )
    null_literals = ", ".join(f"'{value}'" for value in NULL_VALUES)
    value_exprs = (
        f"IF({name} IN ({null_literals}), NULL, {name}) AS {name}" for name in columns
    )
    return (
        udf_input.mapInArrow(unpack_batches, schema)
        .withColumn("first_row", F.get("row_no", 0))
        .hint("rebalance", *keys, "member", "first_row")
        .select(
            *keys, "member", "audit", F.inline_outer(F.arrays_zip("row_no", *columns))
        )
        .selectExpr(*keys, "member", "row_no", *value_exprs, "audit")
    )


def extract_samples(unpacked: DataFrame) -> DataFrame:
    """Return the CSV rows: the archive keys, ``member``, ``row_no`` and the requested columns."""
    return unpacked.where("audit IS NULL").drop("audit")


def extract_audits(
    unpacked: DataFrame, keys: Sequence[str] = ("archive_id",)
) -> DataFrame:
    """Return one audit row per archive; ``outcome`` is skipped, unreadable, no_member or read."""
    return unpacked.where("audit IS NOT NULL").select(*keys, "audit.*")
