"""The extract stage: land each day's API pages in the raw zone."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from shelfline.dates import resolve_batch_date
from shelfline.functions.json_text import build_json_object, json_string, tagged_json
from shelfline.operators.columns import add_lineage_columns
from shelfline.operators.days import is_in_days
from shelfline.plans.ingest.pages import is_valid_page, explode_tagged_records
from shelfline.plans.ingest.raw_files import recover_raw_zone
from shelfline.plans.results import flatten_products
from shelfline.schemas import API_RECORD, SOURCE_NAME
from shelfline.sources.partitions import WriteResult
from shelfline.sources.raw_zone import scan_raw_verbatim, write_json_lines
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)


class ExtractionError(RuntimeError):
    """Raised when the full catalog cannot be fetched."""


def get_first_successful_attempts(pages: DataFrame) -> dict[str, int]:
    """Map each day to its first attempt in which every page is valid, omitting days with none.

    Pages from different attempts are never mixed, since the catalog may change between attempts.
    """
    attempts = pages.groupBy("dt", "attempt").agg(
        bool_and(is_valid_page()).alias("is_usable")
    )
    return dict(
        attempts.where("is_usable").groupBy("dt").agg(F.min("attempt")).collect()
    )


def filter_pages_by_attempt(
    pages: DataFrame, attempt_by_day: Mapping[str, int]
) -> DataFrame:
    """Keep only the pages from each day's selected attempt."""
    is_selected = lit(False)
    for attempt in set(attempt_by_day.values()):
        days = [day for day in attempt_by_day if attempt_by_day[day] == attempt]
        is_selected |= (col("attempt") == attempt) & is_in_days(days)
    return pages.where(is_selected)


def _to_raw_lines(pages: DataFrame) -> DataFrame:
    """Serialize each record as a JSON line for the raw zone, with its ``dt``."""
    records = add_lineage_columns(explode_tagged_records(pages), col("dt"), SOURCE_NAME)
    json_fields = {
        key: (tagged_json if key in API_RECORD.names else json_string)(col(key))
        for key in records.drop("dt").columns
    }
    return records.select(build_json_object(json_fields).alias("line_text"), "dt")


def extract_days(pages: DataFrame, raw_root: str) -> WriteResult:
    """Overwrite the raw partition of each day in ``pages`` that has a successful attempt.

    JSON types and values are preserved at every depth, as is the formatting of numeric literals.
    Missing keys are written as null. The result lists the days written, including empty ones, and
    their row counts. Other partitions are left unchanged.
    """
    recover_raw_zone(pages.sparkSession, raw_root)
    attempt_by_day = get_first_successful_attempts(pages)
    lines = _to_raw_lines(filter_pages_by_attempt(pages, attempt_by_day))
    result = write_json_lines(lines, raw_root, attempt_by_day)
    log.info(
        "Landed %d records of %d days in %s",
        result.n_rows,
        len(attempt_by_day),
        raw_root,
    )
    return WriteResult(result.n_rows, sorted(attempt_by_day), result.rows_per_day)


def extract_day(pages: DataFrame, raw_root: str, batch_date: str | None = None) -> int:
    """Extract one batch date (default: today in UTC) and return the record count."""
    day = resolve_batch_date(batch_date)
    result = extract_days(pages.where(is_in_days([day])), raw_root)
    if not result.days:
        raise ExtractionError(f"no attempt on {day} fetched every page")
    return result.n_rows


def extract_api_to_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract every day in ``api_pages`` and return the uncleaned raw zone records."""
    stores = Stores.scratch(spark)
    extract_days(read_table(spark, sf_dir, "api_pages"), stores.raw)
    return flatten_products(scan_raw_verbatim(spark, stores.raw))
