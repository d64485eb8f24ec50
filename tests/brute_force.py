"""Naive Python reference implementations, for small tables, of logic plain SQL cannot express."""

from __future__ import annotations

import csv
import io
import json
import re
import zipfile
from decimal import ROUND_HALF_UP, Decimal

from milieu.models import water
from milieu.plans.water.archives import ARCHIVE_COLUMNS
from tests.support import read_input_rows, run_named_query

csv.field_size_limit(2**31 - 1)


def get_nested(value, *path):
    for key in path:
        if isinstance(key, int) and isinstance(value, list) and key < len(value):
            value = value[key]
        elif isinstance(key, str) and isinstance(value, dict):
            value = value.get(key)
        else:
            return None
    return value


def parse_number(value) -> float | None:
    is_numeric_string = isinstance(value, str) and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?", value
    )
    return float(value) if is_numeric_string or type(value) in (int, float) else None


def parse_integer(value) -> int | None:
    return (
        None
        if parse_number(value) is None
        else int(Decimal(str(value)).quantize(1, ROUND_HALF_UP))
    )


def read_responses(source_dir: str, feed: str) -> list[dict]:
    """Return a feed's distinct responses, with a ``usable`` flag and the parsed ``payload``."""
    rows = [
        row
        for row in run_named_query(source_dir, "checked_responses")
        if row["feed"] == feed
    ]
    for row in rows:
        row["usable"] = row["outcome"] == "usable"
        row["payload"] = json.loads(row["body"]) if row["usable"] else None
    return rows


def read_csv_members(content: bytes | None) -> dict[str, list[list[str]]] | None:
    """Return each sample file's CSV records, header first, or None if the archive is unreadable."""
    members = {}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        for name, data in {
            name: archive.read(name) for name in archive.namelist()
        }.items():
            if "PLV" in name:
                text = io.StringIO(data.decode().removeprefix("\ufeff"), newline="")
                members[name] = [
                    record for record in csv.reader(text, strict=True) if record
                ]
    except (zipfile.BadZipFile, UnicodeDecodeError, csv.Error):
        return None
    is_valid = all(
        rows and len(rows[0]) == max(map(len, rows)) for rows in members.values()
    )
    return members if is_valid else None


def is_wanted(archive: dict) -> bool:
    return "dis-" in archive["file_name"] and "crdownload" not in archive["file_name"]


def archive_rows(archives: list[dict]) -> list[dict]:
    rows = []
    for archive in filter(is_wanted, archives):
        for member, (header, *records) in (
            read_csv_members(archive["zip_bytes"]) or {}
        ).items():
            for row_no, record in enumerate(records, start=1):
                fields = {
                    k: v
                    for k, v in zip(header, record)
                    if v not in ("", "NA", "N/A", "NULL")
                }
                lineage = {
                    "archive_id": archive["archive_id"],
                    "member": member,
                    "row_no": row_no,
                }
                rows.append(
                    lineage | {name: fields.get(name) for name in ARCHIVE_COLUMNS}
                )
    return rows


def build_water_rows(
    source_dir: str, archives: list[dict] | None = None, *extra_columns: str
) -> list[dict]:
    city_names = [
        row["city"]
        for row in sorted(read_input_rows(source_dir, "cities"), key=lambda c: c["ord"])
    ]
    aliases = {
        row["alias_name"]: row["city"]
        for row in read_input_rows(source_dir, "city_aliases")
    }
    if archives is None:
        archives = read_input_rows(source_dir, "water_archives")
    rows = []
    for row in archive_rows(archives):
        name = aliases.get(row[water.COMMUNE_COLUMN], row[water.COMMUNE_COLUMN])
        if matches := [
            city for city in city_names if name and name.lower() in city.lower()
        ]:
            renamed = {new: row[old] for old, new in water.COLUMN_MAPPING.items()}
            rows.append(
                renamed
                | {"CITY_NAME": matches[0]}
                | {column: row[column] for column in extra_columns}
            )
    return rows
