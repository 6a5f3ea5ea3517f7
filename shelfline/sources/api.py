"""Fetch pages from an offset-paginated HTTP API on the executors."""

import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfline.schemas import API_PAGE, select_fields

PAGE_SIZE = 100
TIMEOUT_SECONDS = 30
CONCURRENT_REQUESTS = 8

FETCHED_PAGE = select_fields(
    API_PAGE,
    "page_skip",
    "page_limit",
    "fetched_at",
    "elapsed_ms",
    "http_status",
    "body",
)
_ARROW_TYPES = (
    pa.int64(),
    pa.int32(),
    pa.timestamp("us"),
    pa.int32(),
    pa.int32(),
    pa.string(),
)
_ARROW_PAGE = pa.schema(zip(FETCHED_PAGE.names, _ARROW_TYPES, strict=True))


def scan_paged_api(
    spark: SparkSession,
    url: str,
    total: int,
    *,
    start: int = 0,
    page_size: int = PAGE_SIZE,
    timeout: float = TIMEOUT_SECONDS,
    concurrency: int = CONCURRENT_REQUESTS,
    on_error: Literal["raise", "record"] = "raise",
    open_url=urllib.request.urlopen,
) -> DataFrame:
    """Fetch the pages from offset ``start`` up to ``total``, returning one row per request.

    ``url`` contains ``{skip}`` and ``{limit}`` placeholders. At most ``concurrency`` requests run
    at once. An HTTP error, a timeout or a non-UTF-8 body fails the job. With ``on_error="record"``
    it yields a row with a null body instead, and a null status if none was received.
    ``open_url`` can be overridden to add authentication.

    Every action on the result repeats the requests, so materialize it before reuse.
    """

    # Both functions are nested so they are pickled by value and executors don't need this package.
    def fetch_page(offset: int) -> tuple[int | None, str | None]:
        page_url = url.format(skip=offset, limit=page_size)
        status = None
        try:
            with open_url(page_url, timeout=timeout) as response:
                status = response.status or 200
                return status, response.read().decode("utf-8-sig")
        except (OSError, HTTPException, UnicodeDecodeError) as error:
            if on_error == "raise":
                raise OSError(
                    f"the request at offset {offset} failed: {error}"
                ) from error
            return (
                error.code if isinstance(error, urllib.error.HTTPError) else status
            ), None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for offset in (
            offset for batch in batches for offset in batch["id"].to_pylist()
        ):
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            start_time = time.monotonic()
            status, body = fetch_page(offset)
            elapsed_ms = round(1000 * (time.monotonic() - start_time))
            page = (offset, page_size, fetched_at, elapsed_ms, status, body)
            yield pa.record_batch([[value] for value in page], schema=_ARROW_PAGE)

    return spark.range(start, total, page_size, concurrency).mapInArrow(
        fetch_partition, FETCHED_PAGE
    )
