"""Extract typed values from JSON.

A value is *numeric* if it is a JSON number or a plain decimal string, such as ``"-0.5"``.
Spark's own casts are more lenient: they also accept ``true``, ``"NaN"``, ``" 7"`` and ``"1e3"``.

A *node* is an untyped JSON value, given as a variant column name or SQL expression. Each function
builds a single SQL expression because the models use dozens of them per query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from milieu.functions.json_limits import (
    split_array_to_limits_sql,
    truncate_to_limits_sql,
)

_NUMBER_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"


def _parse_number_sql(json_sql: str, sql_type: str = "DOUBLE") -> str:
    """Build SQL that parses a number from a value's JSON text.

    Only JSON numbers start with a minus sign or a digit, so most values skip the regex.
    Referencing ``json_sql`` twice in the first condition triggers Spark's subexpression
    elimination, so it is evaluated only once.
    """
    return rf"""TRY_CAST(CASE WHEN {json_sql} >= '-' AND {json_sql} < ':' THEN {json_sql}
                              WHEN {json_sql} RLIKE r'\A"{_NUMBER_PATTERN}"\z' THEN btrim({json_sql}, '"')
                         END AS {sql_type})"""


def _variant_to_number_sql(node: str, sql_type: str = "DOUBLE") -> str:
    # to_json exposes both the node's type and its digits, and is cheaper than a variant cast.
    return _parse_number_sql(f"to_json({node})", sql_type)


def _parse_strict_sql(text: str, schema: str) -> str:
    """Build SQL that returns ``struct<value: schema>`` if the text is exactly one JSON value.

    ``try_parse_json`` ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash as a sentinel, and is accepted only if that hash is
    parsed as the second element.
    """
    hash_sql = f"xxhash64({text})"
    return f"""transform(
        array(try_parse_json(concat('[', {text}, ',', CAST({hash_sql} AS STRING), ']'))),
        sealed -> CASE WHEN try_variant_get(sealed, '$[1]', 'bigint') = {hash_sql}
          THEN struct(try_variant_get(sealed, '$[0]', '{schema}') AS value) END)[0]"""


def _with_retry(parse_sql: str, sql_type: str) -> Column:
    """Evaluate ``parse_sql`` with ``retry`` false, then with it true only if the result is null."""
    return F.expr(f"""aggregate(array(false, true), CAST(NULL AS {sql_type}),
                      (parsed, retry) -> coalesce(parsed, {parse_sql}))""")


def parse_json_document(column: str, schema: str) -> Column:
    """Parse text into ``struct<value: schema>``; null unless it is exactly one JSON value.

    Fields that do not match ``schema`` are set to null.
    """
    inputs_sql = f"array(IF(retry, {truncate_to_limits_sql(column)}, {column}))"
    parse_sql = (
        f"transform({inputs_sql}, text -> {_parse_strict_sql('text', schema)})[0]"
    )
    return _with_retry(parse_sql, f"struct<value: {schema}>")


def parse_json_array(column: str, element_schema: str) -> Column:
    """Parse exactly one JSON array, of any size, into ``array<element_schema>``; null otherwise."""
    sql_type = f"array<{element_schema}>"
    inputs_sql = f"IF(retry, {split_array_to_limits_sql(column)}, array({column}))"
    parse_sql = f"flatten(transform({inputs_sql}, text -> {_parse_strict_sql('text', sql_type)}.value))"
    return _with_retry(parse_sql, sql_type)


def json_node(node: str) -> Column:
    """Return the node as an untyped variant column."""
    return F.expr(node)


def json_source(node: str) -> Column:
    """Serialize the node to JSON text."""
    return F.expr(f"to_json({node})")


def json_type(node: str) -> Column:
    """Return the JSON type (string, number, boolean, null, array, object); SQL null if missing."""
    return F.expr(
        f"""decode(left(to_json({node}), 1), NULL, NULL, '{{', 'object', '[', 'array',
                   '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null', 'number')"""
    )


def json_text(node: str) -> Column:
    """Return strings unchanged and other values as JSON text; null if JSON null or missing."""
    return F.expr(f"CAST({node} AS STRING)")


def json_number(node: str) -> Column:
    """Parse the node as a double; null if non-numeric."""
    return F.expr(_variant_to_number_sql(node))


def json_whole(node: str) -> Column:
    """Parse the node as a bigint, rounding half away from zero; null if non-numeric."""
    return F.expr(
        f"TRY_CAST({_variant_to_number_sql(node, 'DECIMAL(38, 0)')} AS BIGINT)"
    )


def has_non_numeric_value(*nodes: str) -> Column:
    """Check whether any node is non-numeric, ignoring missing values and JSON nulls."""
    numeric_array_pattern = rf'\A\[(?:[-+.,0-9E]++|null|"{_NUMBER_PATTERN}")*+\]\z'
    return F.expr(
        f"to_json(array({', '.join(nodes)})) NOT RLIKE r'{numeric_array_pattern}'"
    )


def json_number_array(node: str) -> Column:
    """Parse a JSON array into an array of doubles."""
    return F.expr(
        f"transform(TRY_CAST({node} AS array<variant>), item -> {_variant_to_number_sql('item')})"
    )


def _parse_numeric_entries(map_sql: str, value_sql: str) -> Column:
    json_map_sql = f"transform_values({map_sql}, (name, entry) -> to_json({value_sql}))"
    return F.expr(
        f"transform_values({json_map_sql}, (name, source) -> {_parse_number_sql('source')})"
    )


def json_number_map(node: str) -> Column:
    """Parse a JSON object with arbitrary keys into a map of doubles; null if not an object."""
    return _parse_numeric_entries(f"TRY_CAST({node} AS map<string, variant>)", "entry")


def json_indicator_map(node: str, *, keep_bare: bool = False) -> Column:
    """Like ``json_number_map``, for entries that wrap their number as ``{"v": 12}``.

    Non-object entries are dropped, or kept with a null value if ``keep_bare`` is set.
    """
    map_sql = f"TRY_CAST({node} AS map<string, struct<v: variant>>)"
    if not keep_bare:
        map_sql = f"map_filter({map_sql}, (name, entry) -> entry IS NOT NULL)"
    return _parse_numeric_entries(map_sql, "entry.v")
