"""Fetch URLs on the executors.

A *transport* takes a DataFrame of requests (``url``, ``attempt``) and adds ``fetched_at``,
``status_code`` and ``body``. The status code is null if no response was received.
"""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

Transport = Callable[[DataFrame], DataFrame]
HttpResult = tuple[int | None, str | None]

REPLY_SCHEMA = (
    "url string, attempt int, fetched_at timestamp_ntz, status_code int, body string"
)


def http_get(url: str, timeout_seconds: float = 30.0) -> HttpResult:
    """Send a GET request and return its status code and body. Non-HTTP(S) URLs return ``(None, None)``."""
    try:
        if urlsplit(url).scheme not in ("http", "https"):
            return None, None
        with urlopen(url, timeout=timeout_seconds) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except HTTPError as exc:
        return exc.code, None
    except (OSError, HTTPException, ValueError):
        return None, None


def web_transport(
    fetch: Callable[[str], HttpResult] = http_get,
    connections: int | None = None,
    retry_delay_seconds: float = 10.0,
) -> Transport:
    """Build a transport that calls ``fetch`` from ``connections`` parallel tasks (one per core by default).

    The retry delay applies once per task, not once per request. Responses are yielded as they arrive, so each
    task holds only one body in memory at a time.
    """
    field_types = [pa.string(), pa.int32(), pa.timestamp("us"), pa.int32(), pa.string()]
    field_names = [column.split()[0] for column in REPLY_SCHEMA.split(", ")]

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        retry_at = time.monotonic() + retry_delay_seconds
        for request in (row for batch in batches for row in batch.to_pylist()):
            if request["attempt"] > 1:
                time.sleep(max(retry_at - time.monotonic(), 0))
            status, body = fetch(request["url"])
            response = (
                request["url"],
                request["attempt"],
                datetime.now(UTC).replace(tzinfo=None),
                status,
                body,
            )
            yield pa.record_batch(
                [pa.array([val], dtype) for val, dtype in zip(response, field_types)],
                field_names,
            )

    def transport(requests_df: DataFrame) -> DataFrame:
        num_partitions = (
            connections or requests_df.sparkSession.sparkContext.defaultParallelism
        )
        return requests_df.repartition(num_partitions, "url").mapInArrow(
            fetch_partition, REPLY_SCHEMA
        )

    return transport
