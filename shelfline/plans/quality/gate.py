"""Validation stage: the five data quality checks a daily batch must pass before loading."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import bool_and

from shelfline.dates import date_range, resolve_batch_date
from shelfline.operators import checks
from shelfline.operators.checks import Check, QualityError, validate_suite
from shelfline.operators.days import build_day_index
from shelfline.plans.cleaning.products import read_numbers
from shelfline.schemas import MAX_PRICE
from shelfline.sources.clean_zone import (
    recover_clean_zone,
    scan_clean_days,
    write_clean_days,
)
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_ROWS_PER_DAY = 1_000_000

ID_IS_PRESENT = checks.not_null("id")
ID_IS_UNIQUE = checks.unique("id")
PRICE_IS_IN_RANGE = checks.between("price", 0, MAX_PRICE)
# A valid category consists of ASCII letters, digits, underscores, hyphens and spaces.
CATEGORY_IS_VALID = checks.regex("category", r"^[A-Za-z0-9_\- ]+$")


def build_load_checks(max_rows: int | None = MAX_ROWS_PER_DAY) -> tuple[Check, ...]:
    """Build the load checks. For larger catalogs, raise ``max_rows`` or pass None for no limit."""
    row_count_check = checks.row_count(1, max_rows)
    return (
        ID_IS_PRESENT,
        ID_IS_UNIQUE,
        row_count_check,
        PRICE_IS_IN_RANGE,
        CATEGORY_IS_VALID,
    )


LOAD_CHECKS = build_load_checks()


def validate_days(
    spark: SparkSession,
    clean_root: str,
    days: Sequence[str],
    suite: Sequence[Check] = LOAD_CHECKS,
) -> DataFrame:
    """Return one result per day and check, including days empty or missing in the clean zone."""
    recover_clean_zone(spark, clean_root)
    products = scan_clean_days(spark, clean_root, days)
    return validate_suite(products, suite, ["dt"], groups=build_day_index(spark, days))


def failed_checks(report: Sequence[Row]) -> dict[str, list[str]]:
    """Log a per-day report and return each day's failed checks in alphabetical order.

    The report has one row per day and check, so it is safe to collect regardless of batch size.
    """
    failures: dict[str, list[str]] = {}
    for row in sorted(report, key=lambda row: (row.dt, row.check_name)):
        log.info("Checked %s", row.asDict())
        failures.setdefault(row.dt, [])
        if not row.success:
            failures[row.dt].append(row.check_name)
    return failures


def validate_day(
    spark: SparkSession,
    clean_root: str,
    batch_date: str | None = None,
    suite: Sequence[Check] = LOAD_CHECKS,
) -> list[Row]:
    """Validate one batch date (default: today in UTC) and return the report.

    Raise ``QualityError`` with the report if any check fails.
    """
    report = validate_days(
        spark, clean_root, [resolve_batch_date(batch_date)], suite
    ).collect()
    if not all(row.success for row in report):
        raise QualityError(report)
    return report


def validate_clean_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every day in the date range of ``staged_products`` and flag the days that pass."""
    stores = Stores.scratch(spark)
    days = write_clean_days(
        read_table(spark, sf_dir, "staged_products"), stores.clean
    ).days
    report = validate_days(
        spark, stores.clean, date_range(days[0], days[-1]) if days else []
    )
    return report.withColumn(
        "day_passes", bool_and("success").over(Window.partitionBy("dt"))
    )


def validate_raw_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate ``raw_products`` per day, before cleaning masks duplicates and negative prices."""
    records = read_numbers(read_table(spark, sf_dir, "raw_products"))
    return validate_suite(records, LOAD_CHECKS, ["dt"])
