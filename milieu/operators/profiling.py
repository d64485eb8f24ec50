"""Column profiling for arbitrary tables, using a single scan per profile.

Null and NaN count as *missing*; empty strings do not. Columns are referenced by position, since
names derived from data may contain dots or differ only by case.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType

from milieu.operators.distribution import QUARTILES, summarize_values
from milieu.runtime import create_single_row

STATISTICS = ("mean_value", "std_value", "min_value", *QUARTILES, "max_value")


def _normalize_columns(rows: DataFrame) -> DataFrame:
    """Rename the columns to ``c0``, ``c1``, ... and replace NaN with null."""
    renamed = rows.toDF(*(f"c{position}" for position in range(len(rows.columns))))
    return renamed.selectExpr(
        *(
            (
                f"nanvl({field.name}, NULL) AS {field.name}"
                if isinstance(field.dataType, (DoubleType, FloatType))
                else field.name
            )
            for field in renamed.schema
        )
    )


def _list_columns(rows: DataFrame) -> DataFrame:
    """Return ``position, column_name`` for every column, even if the table is empty."""
    names = F.posexplode(F.lit(rows.columns)).alias("position", "column_name")
    return create_single_row(rows.sparkSession).select(names)


def _aggregate_columns(
    rows: DataFrame, build_metrics_sql: Callable[[str], str]
) -> DataFrame:
    """Return one row per column, aggregated with the select list from ``build_metrics_sql``."""
    normalized = _normalize_columns(rows)
    structs = ", ".join(
        f"struct({build_metrics_sql(name)})" for name in normalized.columns
    )
    return (
        normalized.selectExpr(f"array({structs}) AS figures")
        .select(F.posexplode("figures"))
        .select(F.get(F.lit(rows.columns), "pos").alias("column_name"), "col.*")
    )


def _is_numeric(data_type: DataType) -> bool:
    return isinstance(data_type, NumericType)


def select_numeric_columns(rows: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    numeric_columns = {
        f"c{position}": field.name
        for position, field in enumerate(rows.schema)
        if _is_numeric(field.dataType)
    }
    return (
        _normalize_columns(rows)
        .select(*numeric_columns)
        .toDF(*numeric_columns.values())
    )


def count_missing_by_column(rows: DataFrame) -> DataFrame:
    """Return ``column_name, row_count, missing, missing_pct`` for every column."""
    return _aggregate_columns(
        rows,
        lambda column: f"count(*) AS row_count, count(*) - count({column}) AS missing",
    ).withColumn("missing_pct", F.expr("try_divide(100D * missing, row_count)"))


def completeness(rows: DataFrame) -> DataFrame:
    """Return one row with the table's shape, missing cell count and completeness percentage."""
    return count_missing_by_column(rows).selectExpr(
        "max(row_count) AS row_count",
        "count(*) AS column_count",
        "sum(row_count) AS total_cells",
        "sum(missing) AS missing_cells",
        "100 * (1 - try_divide(sum(missing), sum(row_count))) AS completeness_pct",
    )


def compute_value_ranges(rows: DataFrame) -> DataFrame:
    """Return the min, max and mean of each numeric column that has a non-missing value."""
    return _aggregate_columns(
        select_numeric_columns(rows),
        lambda column: f"""double(min({column})) AS min_value, double(max({column})) AS max_value,
                         double(avg({column})) AS mean_value""",
    ).dropna(subset="min_value")


def count_rule_violations(rows: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return ``rule, row_count, violations, violation_pct`` for each SQL condition in ``rules``.

    As with a check constraint, a condition that evaluates to null is not a violation.
    """
    violation_counts = (
        F.struct(
            F.lit(name).alias("rule"),
            F.count_if(~F.expr(condition)).alias("violations"),
        )
        for name, condition in rules.items()
    )
    return (
        rows.agg(
            F.count("*").alias("row_count"), F.array(*violation_counts).alias("counts")
        )
        .select("row_count", F.inline("counts"))
        .select("rule", "row_count", "violations")
        .withColumn("violation_pct", F.expr("try_divide(100D * violations, row_count)"))
    )


def describe(rows: DataFrame) -> DataFrame:
    """Return ``value_count`` and ``missing`` per column, plus ``STATISTICS`` for numeric ones."""
    normalized = _normalize_columns(rows)
    values_sql = ", ".join(
        (
            f"double({field.name})"
            if _is_numeric(field.dataType)
            else f"nvl2({field.name}, 0D, NULL)"
        )
        for field in normalized.schema
    )
    value_counts = (
        normalized.selectExpr(f"posexplode(array({values_sql})) AS (position, value)")
        .groupBy("position", "value")
        .agg(F.count("*").alias("weight"))
    )
    is_numeric = F.get(
        F.lit([_is_numeric(field.dataType) for field in normalized.schema]), "position"
    )
    return (
        _list_columns(rows)
        .join(summarize_values(value_counts, ["position"]), "position", "left")
        .fillna(0, ["value_count", "missing"])
        .select(
            "column_name",
            "value_count",
            "missing",
            *(F.when(is_numeric, F.col(name)).alias(name) for name in STATISTICS),
        )
    )


class WideTableSpec(NamedTuple):
    """Definition of a wide table to profile without materializing it.

    The table contains the rows matching ``condition``. Its schema is ``columns`` plus one numeric
    column, prefixed with ``prefix``, for each key in ``known_keys`` or the map column ``entries``.
    """

    condition: str
    columns: Mapping[str, Column]
    entries: str
    prefix: str
    known_keys: Sequence[str]


_CELL_KEYS = ("source", "column_name", "numeric")


def _cell_struct_sql(source: str, name: str, is_numeric: bool, value: str) -> str:
    return f"""struct('{source}' AS source, {name} AS column_name, {is_numeric} AS numeric,
                      double({value}) AS value)"""


def _count_column_values(
    rows: DataFrame, specs: Mapping[str, WideTableSpec]
) -> DataFrame:
    """Return the frequency (``weight``) of each value per column, mapping non-numeric values to 0.

    Every declared column gets at least one row.
    """
    cell_arrays, placeholders = [], []
    for source, spec in specs.items():
        columns_struct = F.struct(
            *(column.alias(name) for name, column in spec.columns.items())
        )
        rows = rows.withColumn(f"_{source}", columns_struct)
        static_cells = []
        for field in rows.schema[f"_{source}"].dataType:
            is_numeric = _is_numeric(field.dataType)
            value = f"_{source}.`{field.name}`"
            value = value if is_numeric else f"nvl2({value}, 0, NULL)"
            static_cells.append(
                _cell_struct_sql(source, repr(field.name), is_numeric, value)
            )
            placeholders.append(
                _cell_struct_sql(source, repr(field.name), is_numeric, "NULL")
            )
        placeholders += [
            _cell_struct_sql(source, repr(spec.prefix + key), True, "NULL")
            for key in spec.known_keys
        ]
        entry_cell = _cell_struct_sql(
            source, f"'{spec.prefix}' || entry.key", True, "entry.value"
        )
        map_cells = f"transform(map_entries(coalesce({spec.entries}, map())), entry -> {entry_cell})"
        cell_arrays.append(
            f"IF({spec.condition}, array({', '.join(static_cells)}) || {map_cells}, array())"
        )
    return (
        rows.selectExpr(f"inline({' || '.join(cell_arrays)})")
        .groupBy(*_CELL_KEYS, F.expr("nanvl(value, NULL) AS value"))
        .agg(F.count("*").alias("weight"))
        .union(
            create_single_row(rows.sparkSession).selectExpr(
                f"inline(array({', '.join(placeholders)}))", "0L"
            )
        )
    )


def profile_wide_tables(
    rows: DataFrame, specs: Mapping[str, WideTableSpec]
) -> DataFrame:
    """Compute missing counts and ``STATISTICS`` per column and completeness per table in one scan.

    Values are counted in long format, so the maps may have any number of keys.
    """
    source_window = Window.partitionBy("source")
    missing_ratio = F.try_divide(
        F.sum("missing").over(source_window), F.sum("row_count").over(source_window)
    )
    return (
        summarize_values(_count_column_values(rows, specs), _CELL_KEYS)
        .withColumn(
            "row_count", F.max(F.expr("value_count + missing")).over(source_window)
        )
        .withColumn("missing", F.expr("row_count - value_count"))
        .select(
            "source",
            "column_name",
            "row_count",
            "missing",
            F.expr("try_divide(100D * missing, row_count)").alias("missing_pct"),
            (100 * (1 - missing_ratio)).alias("completeness_pct"),
            *(F.when(F.col("numeric"), F.col(name)).alias(name) for name in STATISTICS),
        )
    )


def compute_control_totals(
    rows: DataFrame, *, count_empty_text: bool = True
) -> DataFrame:
    """Compute per-column control totals for reconciling a copy of a table with its source.

    ``filled`` and ``distinct_values`` count non-null values; ``text_length`` counts the code points
    in a string column. Values are pre-aggregated before the shuffle, for all columns at once.
    """
    normalized = _normalize_columns(rows)
    types = [field.dataType.simpleString() for field in normalized.schema]
    # Unpivot into one value column per data type to avoid casting values to strings.
    column_by_type = {
        dtype: f"slot{i}" for i, dtype in enumerate(dict.fromkeys(["string", *types]))
    }

    def build_struct_sql(position: int) -> str:
        values = (
            f"CAST({f'c{position}' if dtype == types[position] else 'NULL'} AS {dtype}) AS {column}"
            for dtype, column in column_by_type.items()
        )
        return f"struct({position} AS position, {', '.join(values)})"

    is_populated = F.expr(
        " OR ".join(f"{column} IS NOT NULL" for column in column_by_type.values())
    )
    if not count_empty_text:
        is_populated &= ~F.col(column_by_type["string"]).eqNullSafe("")
    totals = (
        normalized.selectExpr(
            f"inline(array({', '.join(map(build_struct_sql, range(len(types))))}))"
        )
        .groupBy("position", *column_by_type.values())
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_populated, F.col("count"))).alias("filled"),
            F.count_if(is_populated).alias("distinct_values"),
            F.sum(F.length(column_by_type["string"]) * F.col("count")).alias(
                "text_length"
            ),
        )
    )
    is_string = F.get(F.lit(types), "position") == "string"
    return (
        _list_columns(rows)
        .join(totals, "position", "left")
        .fillna(0)
        .select(
            "column_name",
            (F.col("position") + 1).alias("column_no"),
            "row_count",
            "filled",
            "distinct_values",
            F.when(is_string, F.col("text_length")).alias("text_length"),
        )
    )
