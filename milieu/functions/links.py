"""Browser-style URL resolution for links."""

from __future__ import annotations

import re
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, authority, path and query with their delimiters. Fragments are omitted because
# they are never sent to the server.
_URL_PARTS_PATTERN = re.compile(
    r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
)


def _remove_dot_segments(path: str) -> str:
    resolved: list[str] = []
    segments = path.split("/")
    for segment in segments:
        if segment == ".." and resolved not in ([], [""]):
            resolved.pop()
        elif segment not in (".", ".."):
            resolved.append(segment)
    return "/".join([*resolved, ""] if segments[-1] in (".", "..") else resolved)


def resolve_link(href: str, page_url: str | None = None) -> str:
    """Resolve ``href`` against ``page_url`` according to RFC 3986.

    Spaces and non-ASCII characters are percent-encoded; all other characters are preserved.
    ``urljoin`` is avoided because it drops empty segments and queries, changing the target resource.
    """
    scheme, authority, path, query = _URL_PARTS_PATTERN.match(href).groups("")
    if page_url and not scheme:
        scheme, base_authority, base_path, base_query = _URL_PARTS_PATTERN.match(
            page_url
        ).groups("")
        if authority or path.startswith("/"):
            path = _remove_dot_segments(path)
        elif path:
            base_dir = base_path[: base_path.rfind("/") + 1] or (
                "/" if base_authority else ""
            )
            path = _remove_dot_segments(base_dir + path)
        else:
            path, query = base_path, query or base_query
        authority = authority or base_authority
    url = scheme + authority + path + query
    return re.sub(r" |[^\x00-\x7f]", lambda match: quote(match[0]), url)


def _resolve_links_batch(hrefs: pd.Series, page_urls: pd.Series) -> pd.Series:
    return pd.Series(map(resolve_link, hrefs, page_urls), dtype=object)


def resolve_link_column(href: Column, page_url: Column) -> Column:
    """Apply ``resolve_link`` to a column of non-null links."""
    return F.pandas_udf(_resolve_links_batch, "string")(href, page_url.cast("string"))
