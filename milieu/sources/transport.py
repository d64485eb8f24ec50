"""Transports that execute a DataFrame of requests over HTTP or replay recorded responses.

A *transport* takes a DataFrame with a ``url`` column and returns every row once, with the columns
of ``RESPONSE_SCHEMA`` added. A failed request has an ``error_text`` and no content; an HTTP error
status is treated as a normal response. The result is lazy, so materialize it before reusing it.
"""

from __future__ import annotations

import http.client
import os
import posixpath
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milieu.functions.clock import utc_now, timestamp_ntz_literal
from milieu.functions.links import resolve_link
from milieu.operators.latest import keep_latest

Transport = Callable[[DataFrame], DataFrame]

RESPONSE_SCHEMA = """http_status int, content binary, file_name string, error_text string,
    started_at timestamp_ntz, finished_at timestamp_ntz"""
# SQL predicate that matches successful responses.
IS_SUCCESSFUL = "error_text IS NULL AND http_status < 400"


class AccessKey(NamedTuple):
    """The query parameter for an API key and the executor environment variable that holds the key."""

    parameter: str
    environment_variable: str


class HttpResponse(NamedTuple):
    """The status code, body and optional file name of an HTTP response."""

    status: int
    content: bytes
    file_name: str | None = None


def http_get(url: str, timeout: float) -> HttpResponse:
    """Send a GET request. Only HTTP(S) URLs are allowed, because links come from scraped pages."""
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError("not a web address")
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return HttpResponse(
            response.status, response.read(), response.headers.get_filename()
        )


@dataclass(frozen=True)
class HttpTransport:
    """Rate-limited transport that splits ``requests_per_second`` evenly over ``connections`` tasks.

    ``access_keys`` maps a host to its API key config. The key is read on the executor just before
    sending and redacted from the response, so it never appears in a query plan, column or log. Each
    ``url`` is resolved against the request's ``page_url``, if present, and URL-encoded.
    """

    requests_per_second: float = 1.0
    connections: int = 4
    timeout_seconds: float = 30.0
    access_keys: Mapping[str, AccessKey] = field(default_factory=dict)
    send: Callable[[str, float], HttpResponse] = http_get

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        response_schema = StructType.fromDDL(RESPONSE_SCHEMA)
        arrow_schema = to_arrow_schema(response_schema)
        interval_seconds = self.connections / self.requests_per_second

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_request_at = time.monotonic()
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    url = resolve_link(
                        (request["url"] or "").strip(), request.get("page_url")
                    )
                    time.sleep(max(0.0, next_request_at - time.monotonic()))
                    next_request_at = time.monotonic() + interval_seconds
                    response = pa.RecordBatch.from_pylist(
                        [self._answer(url)], arrow_schema
                    )
                    yield pa.record_batch(
                        batch.slice(index, 1).columns + response.columns,
                        batch.schema.names + response.schema.names,
                    )

        schema = StructType([*requests_df.schema.toNullable(), *response_schema])
        return requests_df.repartition(self.connections, "url").mapInArrow(
            send_requests, schema
        )

    def _signed(self, url: str) -> tuple[str, list[str]]:
        """Return the URL with its host's API key added, and the raw and encoded key to redact."""
        parts = urlsplit(url)
        key_config = self.access_keys.get(parts.hostname)
        if key_config is None:
            return url, []
        secret = os.environ[key_config.environment_variable]
        encoded = quote(secret, safe="")
        query = "&".join(
            filter(None, [parts.query, f"{key_config.parameter}={encoded}"])
        )
        return parts._replace(query=query).geturl(), [secret, encoded] if secret else []

    def _answer(self, url: str) -> dict[str, Any]:
        record: dict[str, Any] = {"started_at": utc_now()}
        secrets: list[str] = []
        try:
            signed_url, secrets = self._signed(url)
            response = self.send(signed_url, self.timeout_seconds)
            name = response.file_name or unquote(posixpath.basename(urlsplit(url).path))
            record.update(
                http_status=response.status, content=response.content, file_name=name
            )
        except (OSError, ValueError, http.client.HTTPException) as error:
            record["error_text"] = f"{type(error).__name__}: {error}"
        record["finished_at"] = utc_now()
        return {name: _redact_secrets(value, secrets) for name, value in record.items()}


def _redact_secrets(value: Any, secrets: list[str]) -> Any:
    for secret in secrets:
        if isinstance(value, str):
            value = value.replace(secret, "***")
        elif isinstance(value, bytes):
            value = value.replace(secret.encode(), b"***")
    return value


def _build_replay_transport(
    recordings_df: DataFrame, keys: list[str], version: str
) -> Transport:
    """Build a transport that joins each request to the latest recorded response on ``keys``."""
    latest_df = keep_latest(recordings_df, keys, [version]).withColumnRenamed(
        version, "_recording"
    )

    def transport(requests_df: DataFrame) -> DataFrame:
        error_text = F.expr("IF(_recording IS NULL, 'no recording', error_text)")
        now = timestamp_ntz_literal(utc_now())
        return requests_df.join(latest_df, keys, "left").select(
            *requests_df.columns,
            *(
                F.when(error_text.isNull(), F.col(name)).alias(name)
                for name in ("http_status", "content", "file_name")
            ),
            error_text.alias("error_text"),
            now.alias("started_at"),
            now.alias("finished_at"),
        )

    return transport


def replay_feeds(responses_df: DataFrame) -> Transport:
    """Return a transport that replays the latest stored response for each ``feed`` and ``city``."""
    recordings_df = responses_df.selectExpr(
        "feed",
        "city",
        "batch_id",
        "http_status",
        "binary(body) AS content",
        "string(NULL) AS file_name",
        "error_text",
    )
    return _build_replay_transport(recordings_df, ["feed", "city"], "batch_id")


def replay_pages(pages_df: DataFrame) -> Transport:
    """Return a transport that replays the latest stored catalog page for each ``url``."""
    recordings_df = pages_df.selectExpr(
        "url",
        "page_id",
        "200 AS http_status",
        "binary(html) AS content",
        "string(NULL) AS file_name",
        "IF(html IS NULL, 'page failed', NULL) AS error_text",
    )
    return _build_replay_transport(recordings_df, ["url"], "page_id")


def replay_downloads(archives_df: DataFrame) -> Transport:
    """Return a transport that replays the latest stored download for each ``url``."""
    recordings_df = archives_df.selectExpr(
        "url",
        "archive_id",
        "200 AS http_status",
        "zip_bytes AS content",
        "file_name",
        "IF(zip_bytes IS NULL, 'download failed', NULL) AS error_text",
    )
    return _build_replay_transport(recordings_df, ["url"], "archive_id")
