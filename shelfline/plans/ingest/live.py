"""Fetch the full catalog from the live API."""

import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from shelfline.dates import resolve_batch_date
from shelfline.functions.json_text import parse_object
from shelfline.functions.raw_values import whole_number
from shelfline.plans.ingest.extract import ExtractionError
from shelfline.plans.ingest.pages import with_page_size
from shelfline.schemas import API_PAGE, TEXT, struct_of
from shelfline.scratch import materialize
from shelfline.sources.api import (
    CONCURRENT_REQUESTS,
    PAGE_SIZE,
    TIMEOUT_SECONDS,
    scan_paged_api,
)

ATTEMPTS = (1, 2)


@dataclass(frozen=True)
class CatalogApi:
    """Catalog API settings. ``url`` is a template with ``{skip}`` and ``{limit}`` placeholders.

    ``total`` is the number of records to request. If unset, the first page must provide a ``total``
    field, since empty pages can occur mid-catalog and do not signal the end of pagination. Override
    ``open_url`` to add authentication.
    """

    url: str
    total: int | None = None
    page_size: int = PAGE_SIZE
    timeout: float = TIMEOUT_SECONDS
    concurrency: int = CONCURRENT_REQUESTS
    open_url: Callable = urllib.request.urlopen


def _fetch_page_range(
    spark: SparkSession, api: CatalogApi, start: int, end: int
) -> DataFrame:
    pages = scan_paged_api(
        spark,
        api.url,
        end,
        start=start,
        page_size=api.page_size,
        timeout=api.timeout,
        concurrency=api.concurrency,
        on_error="record",
        open_url=api.open_url,
    )
    return materialize(with_page_size(pages))


def _fetch_using_reported_total(spark: SparkSession, api: CatalogApi) -> DataFrame:
    """Fetch the first page and, if it is valid, the remaining pages up to its ``total``."""
    first_page = _fetch_page_range(spark, api, 0, api.page_size)
    reported_total = whole_number(
        parse_object(col("body"), struct_of(total=TEXT))["total"]
    )
    page_size, total = first_page.select("page_size", reported_total).first()
    if page_size is None:
        return first_page
    if total is None or total < page_size:
        raise ExtractionError(
            "the API does not tell the catalog's size; configure a total"
        )
    if total <= api.page_size:
        return first_page
    return first_page.unionByName(_fetch_page_range(spark, api, api.page_size, total))


def _run_fetch_attempt(
    spark: SparkSession, api: CatalogApi
) -> tuple[DataFrame, int | None]:
    """Return one attempt's materialized pages and the offset of its first failed page, if any."""
    pages = (
        _fetch_using_reported_total(spark, api)
        if api.total is None
        else _fetch_page_range(spark, api, 0, api.total)
    )
    return pages, pages.where("page_size IS NULL").agg(F.min("page_skip")).first()[0]


def fetch_catalog(spark: SparkSession, api: CatalogApi) -> DataFrame:
    """Fetch all pages once, in parallel. Raise on any HTTP error, timeout or invalid body."""
    pages, failed_offset = _run_fetch_attempt(spark, api)
    if failed_offset is not None:
        raise ExtractionError(
            f"the page at offset {failed_offset} could not be fetched"
        )
    return pages


def fetch_day(
    spark: SparkSession, api: CatalogApi, batch_date: str | None = None
) -> DataFrame:
    """Fetch the catalog for a batch date, retrying the full fetch once if any page fails.

    Returns the request log of all attempts in the schema that extraction and the audits expect.
    """
    day = resolve_batch_date(batch_date)
    attempt_dfs = []
    for attempt in ATTEMPTS:
        pages, failed_offset = _run_fetch_attempt(spark, api)
        attempt_dfs.append(pages.withColumns({"dt": lit(day), "attempt": lit(attempt)}))
        if failed_offset is None:
            break
    requests = reduce(DataFrame.unionByName, attempt_dfs)
    request_id = xxhash64("dt", "attempt", "page_skip")
    return requests.withColumn("request_id", request_id).select(API_PAGE.names)
