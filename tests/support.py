"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milieu import plain_sql
from milieu.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_arrow_table(name: str, rows: Iterable[Mapping[str, Any] | tuple]) -> pa.Table:
    columns = [column.split() for column in SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_inputs(
    source_dir: Path, **tables: Iterable[Mapping[str, Any] | tuple]
) -> str:
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def append_input_file(
    source_dir: Path, name: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> str:
    """Append a Parquet file to an input table stored as a directory."""
    table_dir = source_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet",
    )
    return str(source_dir)


def read_input_rows(source_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict[str, Any]]:
    return [row.asDict(recursive=True) for row in df.collect()]


def read_warehouse_table(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """Read a warehouse table as plain Parquet, as an external reader would."""
    return spark.read.parquet(f"{target_dir}/{name}.parquet")


def list_data_files(target_dir: str, name: str) -> set[Path]:
    return set(Path(target_dir, f"{name}.parquet").rglob("[!._]*.parquet"))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(source_dir: str, sql: str) -> list[dict[str, Any]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def run_named_query(source_dir: str, name: str) -> list[dict[str, Any]]:
    """Run the named ``plain_sql`` statement in DuckDB and return its rows."""
    return run_sql(source_dir, plain_sql.build_statement(name))


def _sort_key(row: Mapping[str, Any]) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [
        value for value in values if not isinstance(value, (float, list, dict))
    ]
    return repr(exact_values), [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _values_match(actual[k], expected[k]) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert rows match in any order: floats within a tolerance, the rest by type and value."""
    actual, expected = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"\nfound  {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)
