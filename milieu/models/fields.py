"""Declarative mapping from JSON paths to typed columns.

Extracting an object from a parsed document copies it, which costs nearly as much as reparsing.
Each document is therefore cast once to a pruned schema: nested structs that contain only the
required paths, with the leaf values left as variants.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column

from milieu.functions.clock import (
    LOCAL_TIMEZONE,
    from_epoch,
    parse_iso_date,
    parse_iso_timestamp,
)
from milieu.functions.json_values import json_text, json_whole

# Deduplication order: for each key, the payload with the highest values in these columns is kept.
PAYLOAD_VERSION = ("batch_id", "pos")
# Ingestion metadata, excluded from the clean tables.
INGESTION_COLUMNS = (*PAYLOAD_VERSION, "ingested_at")


class Field(NamedTuple):
    """A column name, its JSON path (e.g. ``weather[0].id``) and the function that casts it."""

    name: str
    path: str
    read: Callable[[str], Column]

    def steps(self) -> list[str]:
        """Split the path into object keys and bracketed array indices."""
        return re.findall(r"\w+|\[\d+\]", self.path)

    def node(self, root: str = "payload") -> str:
        """Return SQL for this field's variant in ``root``, a column cast to a pruned schema."""
        for step in self.steps():
            root = (
                f"get({root}, {step[1:-1]})"
                if step.startswith("[")
                else f"{root}.`{step}`"
            )
        return root


def _schema_from_paths(paths: Sequence[Sequence[str]]) -> str:
    if not any(paths):
        return "variant"
    if not all(paths):
        raise ValueError("A value cannot be read both whole and by its parts.")
    if paths[0][0].startswith("["):
        return f"array<{_schema_from_paths([rest for _, *rest in paths])}>"
    children = defaultdict(list)
    for key, *rest in paths:
        children[key].append(rest)
    return f"struct<{', '.join(f'`{key}`: {_schema_from_paths(subpaths)}' for key, subpaths in children.items())}>"


def schema_from_fields(fields: Iterable[Field]) -> str:
    """Build the pruned DDL schema that contains only the paths of ``fields``."""
    return _schema_from_paths([field.steps() for field in fields])


def select_fields(fields: Iterable[Field], names: Iterable[str]) -> list[Field]:
    """Look up fields by name, in the order of ``names`` and without duplicates."""
    by_name = {field.name: field for field in fields}
    return [by_name[name] for name in dict.fromkeys(names)]


def extract_fields(fields: Iterable[Field], root: str = "payload") -> list[Column]:
    """Extract ``fields`` as typed, aliased columns from ``root``, which has their pruned schema."""
    return [field.read(field.node(root)).alias(field.name) for field in fields]


def utc_time(node: str) -> Column:
    """Convert epoch seconds to a UTC timestamp."""
    return from_epoch(json_whole(node))


def local_time(node: str) -> Column:
    """Convert epoch seconds to a timestamp in Paris local time."""
    return from_epoch(json_whole(node), LOCAL_TIMEZONE)


def moment(node: str) -> Column:
    """Parse an ISO timestamp with an offset and convert it to UTC."""
    return parse_iso_timestamp(json_text(node))


def calendar_day(node: str) -> Column:
    """Parse an ISO date."""
    return parse_iso_date(json_text(node))
