"""Truncate JSON text to fit the limits of Spark's parser.

The parser rejects an entire document for one number over 1,000 digits, one key over 50,000
characters, one string over 20 million, 1,000 levels of nesting, or a size of 128 MB. Such documents
are valid JSON and may contain an entire poll. These functions build SQL that truncates only the
oversized parts, for a retry after the initial parse fails. The stored text is never modified.
"""

from __future__ import annotations

# Minimum sizes preserved by truncation. 320 digits exceed the range of a double. A key or string
# may retain up to twice its limit in characters, and the parser may count each character twice.
MAX_DIGITS = 320
MAX_KEY_CHARACTERS = 12_000
MAX_STRING_CHARACTERS = 4_900_000
MAX_DEPTH = 200

# JSON forbids unescaped control characters, so this is a safe delimiter for splitting arrays.
_DELIMITER_SQL = "chr(1)"
_UNESCAPED_CHAR_PATTERN = r'[^"\\\x00-\x1F]'
_ESCAPE_PATTERN = r'\\["\\/bfnrt]|\\u\p{XDigit}{4}'
# A segment (``piece`` in the SQL) extends through the next bracket that is not inside a string.
_SEGMENT_PATTERN = r'(?s)(?=.)(?:"(?:[^"\\]++|\\.?)*+"?|[^"\[\]{}]++)*+.?'


def _string_prefix_pattern(max_chars: int) -> str:
    """Build a regex that matches a string up to its closing quote and captures its prefix.

    Unescaped characters are consumed in runs first because that is much faster.
    """
    quantifier = f"{{0,{max_chars}}}+"
    return f'("{_UNESCAPED_CHAR_PATTERN}{quantifier}(?:{_UNESCAPED_CHAR_PATTERN}|{_ESCAPE_PATTERN}){quantifier})(?:{_UNESCAPED_CHAR_PATTERN}++|{_ESCAPE_PATTERN})*+'


def _truncate_values_sql(text: str) -> str:
    key_pattern = rf'{_string_prefix_pattern(MAX_KEY_CHARACTERS)}("\s*+:)'
    string_pattern = f'{_string_prefix_pattern(MAX_STRING_CHARACTERS)}("?)'
    digits_pattern = f"([0-9]{{1,{MAX_DIGITS}}}+)[0-9]*+"
    return f"regexp_replace({text}, r'{key_pattern}|{string_pattern}|{digits_pattern}', '$1$2$3$4$5')"


def _depth_delta_sql(segment: str) -> str:
    return f"decode(right({segment}, 1), '[', 1, '{{', 1, ']', -1, '}}', -1, 0)"


def _truncate_json_sql(text: str, segment_sql: str) -> str:
    """Build SQL that truncates long values and empties containers nested beyond ``MAX_DEPTH``.

    Only the brackets of the emptied content are inspected. Depths are a prefix sum, computed with
    doubling strides because arrays cannot be appended to in place.
    """
    depths_sql = f"""aggregate(
        sequence(0, int(log2(size(pieces)))), transform(pieces, piece -> {_depth_delta_sql("piece")}),
        (sums, step) -> transform(
          sums, (own, at) -> own + coalesce(get(sums, at - shiftleft(1, step)), 0)))"""
    return f"""transform(array(regexp_extract_all({_truncate_values_sql(text)}, r'{_SEGMENT_PATTERN}', 0)), pieces ->
        array_join(transform({depths_sql}, (depth, at) -> CASE
          WHEN depth - {_depth_delta_sql("pieces[at]")} <= {MAX_DEPTH} THEN {segment_sql}
          WHEN depth = {MAX_DEPTH} THEN right(pieces[at], 1) END), ''))[0]"""


def _may_exceed_limits_sql(text: str) -> str:
    """Build a SQL predicate for text that starts like JSON and is long enough to hit a limit."""
    return rf"""octet_length({text}) > 1000 AND {text} RLIKE r'\A\s*+[-\["{{0-9]'
                AND NOT contains({text}, {_DELIMITER_SQL})"""


def truncate_to_limits_sql(text: str) -> str:
    """Build SQL that truncates rejected JSON; null if no limit could have caused the failure."""
    return f"IF({_may_exceed_limits_sql(text)}, {_truncate_json_sql(text, 'pieces[at]')}, NULL)"


def split_array_to_limits_sql(text: str) -> str:
    """Like ``truncate_to_limits_sql``, but also split a JSON array into smaller arrays."""
    delimited_sql = rf"""IF(at > 1 AND depth - {_depth_delta_sql("pieces[at]")} = 1,
                      regexp_replace(pieces[at], r'\A([ \t\r\n]*+),(?!\s*+\])',
                                     concat('$1]', {_DELIMITER_SQL}, '[')),
                      pieces[at])"""
    return f"IF({_may_exceed_limits_sql(text)}, split({_truncate_json_sql(text, delimited_sql)}, {_DELIMITER_SQL}), NULL)"
