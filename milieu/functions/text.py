"""String encoding, number formatting and name normalization."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(text: Column) -> Column:
    """Percent-encode a URL path segment, except for RFC 3986 unreserved characters."""
    encoded = F.url_encode(text)
    for form_style, path_style in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = F.replace(encoded, F.lit(form_style), F.lit(path_style))
    return encoded


def format_plain_decimal(number: Column) -> Column:
    """Format a double as its shortest decimal, with no exponent and at least one decimal place."""
    text = number.cast("string")
    sign = F.when(number < 0, "-").otherwise("")
    digits = F.regexp_replace(text, r"0*E.*|[-.]", "")
    exponent = F.substring_index(text, "E", -1).cast("int")
    small_decimal = F.concat(
        sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits
    )
    padded = F.rpad(digits, F.greatest(F.length(digits), exponent + 2), "0")
    large_decimal = F.concat(sign, F.overlay(padded, F.lit("."), exponent + 2, 0))
    return (
        F.when(~text.contains("E"), text)
        .when(exponent < 0, small_decimal)
        .otherwise(large_decimal)
    )


def _normalize_nfd(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFD")


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip accents and collapse non-alphanumeric runs into a single space.

    Spark has no Unicode decomposition, so that step runs in a pandas UDF. Apply this to distinct
    names rather than to every row.
    """
    decomposed = F.pandas_udf(_normalize_nfd, "string").asNondeterministic()(
        F.lower(name)
    )
    unaccented = F.regexp_replace(decomposed, r"\p{M}", "")
    return F.trim(F.regexp_replace(unaccented, "[^a-z0-9]+", " "))
