"""End-to-end batch pipeline: extract, transform, validate and load one or more days.

Each stage processes all of its days in one Spark job and persists its output for the next stage.
Stages overwrite whole date partitions, so retries, reruns and resumes are idempotent.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfline.dates import resolve_batch_date
from shelfline.frames import empty_frame, small_frame
from shelfline.operators.checks import Check
from shelfline.operators.days import distinct_days, is_in_days
from shelfline.plans.cleaning.products import deduplicate_records, cast_records
from shelfline.plans.cleaning.transform import transform_days
from shelfline.plans.ingest.extract import extract_days
from shelfline.plans.ingest.raw_files import restore_raw_files, recover_raw_zone
from shelfline.plans.loading.load import load_days
from shelfline.plans.quality.gate import LOAD_CHECKS, failed_checks, validate_days
from shelfline.plans.results import with_day_totals
from shelfline.schemas import CLEAN_PRODUCT, LONG, TEXT, struct_of
from shelfline.sources.clean_zone import (
    recover_clean_zone,
    write_clean_days,
    write_winners,
)
from shelfline.sources.partitions import list_days
from shelfline.sources.stores import Stores
from shelfline.sources.tables import read_table
from shelfline.sources.warehouse import load_table

log = logging.getLogger(__name__)

FAILED_STATUSES = ("extract_failed", "rejected")

_RUN_RESULT = struct_of(
    dt=TEXT, status=TEXT, landed_rows=LONG, clean_rows=LONG, failed_checks=TEXT
)


def _retry_once(stage: Callable, *args):
    try:
        return stage(*args)
    except Exception:
        log.exception("%s failed and is tried once more", stage.__name__)
        return stage(*args)


def _validate(
    spark: SparkSession, stores: Stores, days: Sequence[str], suite: Sequence[Check]
) -> list[Row]:
    return validate_days(spark, stores.clean, days, suite).collect()


def _validate_and_load(
    spark: SparkSession, stores: Stores, days: Sequence[str], suite: Sequence[Check]
) -> tuple[dict[str, list[str]], dict[str, int]]:
    """Load the days that pass validation; return failed checks and clean row counts by day.

    A rejected day stays in the clean zone and is not written to the warehouse.
    """
    check_results = _retry_once(_validate, spark, stores, days, suite)
    failures = failed_checks(check_results)
    passing_days = [day for day in days if not failures[day]]
    _retry_once(load_days, spark, stores, passing_days, "replace_days")
    return failures, {row.dt: row.element_count for row in check_results}


def _resolve_status(day_failures: list[str] | None, stores: Stores) -> str:
    """Derive a day's status from its failed checks (None if it never reached validation)."""
    if day_failures is None:
        return "extract_failed"
    if day_failures:
        return "rejected"
    return "loaded" if stores.warehouse else "load_skipped"


def _read_loaded_rows(
    spark: SparkSession, stores: Stores, days: Sequence[str]
) -> DataFrame:
    if stores.warehouse is None:
        return empty_frame(spark, CLEAN_PRODUCT)
    return stores.warehouse.read(spark, days)


def run_days(
    pages: DataFrame,
    stores: Stores,
    days: Sequence[str],
    suite: Sequence[Check] = LOAD_CHECKS,
) -> DataFrame:
    """Run all four stages on the ``pages`` for ``days`` and return one summary row per day.

    ``status`` is extract_failed, rejected, loaded or, if no warehouse is configured, load_skipped.
    A failed day does not block the others.
    """
    spark = pages.sparkSession
    extract_result = _retry_once(
        extract_days, pages.where(is_in_days(days)), stores.raw
    )
    _retry_once(transform_days, spark, stores, extract_result.days)
    failures, clean_counts = _validate_and_load(
        spark, stores, extract_result.days, suite
    )

    def build_report_row(day: str) -> tuple:
        counts = extract_result.rows_per_day.get(day, 0), clean_counts.get(day, 0)
        return (
            day,
            _resolve_status(failures.get(day), stores),
            *counts,
            ",".join(failures.get(day, [])),
        )

    report_df = small_frame(spark, map(build_report_row, days), _RUN_RESULT)
    loaded_df = _read_loaded_rows(
        spark, stores, [day for day in extract_result.days if not failures[day]]
    )
    return with_day_totals(
        report_df, loaded_df, loaded_rows=count("*"), loaded_stock=F.sum("stock")
    )


def run_day(
    pages: DataFrame,
    stores: Stores,
    batch_date: str | None = None,
    suite: Sequence[Check] = LOAD_CHECKS,
) -> DataFrame:
    """Run all four stages for one batch date, defaulting to today in UTC."""
    return run_days(pages, stores, [resolve_batch_date(batch_date)], suite)


def get_next_stages(pages: DataFrame, stores: Stores) -> dict[str, str]:
    """Return each day's next stage, or ``done``, based on the most downstream store it is in."""
    spark = pages.sparkSession
    next_stages = dict.fromkeys(distinct_days(pages), "extract")
    next_stages |= dict.fromkeys(list_days(spark, stores.raw), "transform")
    next_stages |= dict.fromkeys(list_days(spark, stores.clean), "validate")
    if stores.warehouse is not None:
        stores.warehouse.ensure_table(spark)
        next_stages |= dict.fromkeys(stores.warehouse.days(spark), "done")
    return next_stages


def resume_days(
    pages: DataFrame, stores: Stores, suite: Sequence[Check] = LOAD_CHECKS
) -> DataFrame:
    """Resume each day after its last completed stage and return one summary row per day."""
    spark = pages.sparkSession
    recover_raw_zone(spark, stores.raw)
    recover_clean_zone(spark, stores.clean)
    next_stages = get_next_stages(pages, stores)

    def get_days_at_stage(stage: str) -> list[str]:
        return [day for day in next_stages if next_stages[day] == stage]

    pending_pages = pages.where(is_in_days(get_days_at_stage("extract")))
    raw_days = (
        get_days_at_stage("transform")
        + _retry_once(extract_days, pending_pages, stores.raw).days
    )
    _retry_once(transform_days, spark, stores, raw_days)
    failures, _ = _validate_and_load(
        spark, stores, get_days_at_stage("validate") + raw_days, suite
    )
    failures |= {day: [] for day in get_days_at_stage("done")}

    report_df = small_frame(
        spark,
        [
            (day, stage, _resolve_status(failures.get(day), stores))
            for day, stage in next_stages.items()
        ],
        struct_of(dt=TEXT, resumed_at=TEXT, status=TEXT),
    )
    loaded_df = _read_loaded_rows(spark, stores, list(next_stages))
    return with_day_totals(
        report_df, loaded_df, warehouse_rows=count("*"), warehouse_stock=F.sum("stock")
    )


def backfill_days(
    archive: DataFrame,
    stores: Stores,
    first: str | None = None,
    last: str | None = None,
    suite: Sequence[Check] = LOAD_CHECKS,
) -> dict[str, list[str]]:
    """Clean, validate and load archived days from ``first`` to ``last`` (both optional, inclusive).

    Logs the five checks for each day and returns the failed check names by day.
    """
    if first:
        archive = archive.where(col("dt") >= resolve_batch_date(first))
    if last:
        archive = archive.where(col("dt") <= resolve_batch_date(last))
    days = distinct_days(archive)
    _retry_once(
        write_winners, deduplicate_records(cast_records(archive)), stores.clean, days
    )
    failures, _ = _validate_and_load(archive.sparkSession, stores, days, suite)
    return failures


def run_daily_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline for every day in ``api_pages``, starting from empty stores."""
    pages = read_table(spark, sf_dir, "api_pages")
    return run_days(pages, Stores.scratch(spark), distinct_days(pages))


def resume_stopped_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore the zones and the warehouse from their exports, then resume all incomplete days."""
    stores = Stores.scratch(spark)
    restore_raw_files(read_table(spark, sf_dir, "raw_lines"), stores.raw)
    write_clean_days(read_table(spark, sf_dir, "staged_products"), stores.clean)
    load_table(read_table(spark, sf_dir, "warehouse_products"), stores.warehouse)
    return resume_days(read_table(spark, sf_dir, "api_pages"), stores)


def backfill_raw_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill an empty warehouse from all of ``raw_products`` and return the loaded rows."""
    stores = Stores.scratch(spark)
    backfill_days(read_table(spark, sf_dir, "raw_products"), stores)
    loaded_df = stores.warehouse.read(spark)
    return loaded_df.select("dt", "id", "title", "category", "brand", "price", "stock")
