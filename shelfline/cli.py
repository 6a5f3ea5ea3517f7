"""Run the daily job, or one of its stages, from a scheduler or a shell.

The exit status is 1 if a day could not be extracted, is missing from a zone, failed validation, or
does not reconcile with its API pages.
"""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.config import Config
from shelfline.dates import resolve_batch_date
from shelfline.frames import empty_frame
from shelfline.operators.checks import QualityError
from shelfline.plans.cleaning.transform import transform_day
from shelfline.plans.ingest.extract import ExtractionError, extract_day
from shelfline.plans.ingest.live import fetch_day
from shelfline.plans.ingest.raw_files import compact_days
from shelfline.plans.ingest.reconciliation import compare_with_raw, is_discrepancy
from shelfline.plans.loading.daily import (
    FAILED_STATUSES,
    backfill_days,
    resume_days,
    run_day,
)
from shelfline.plans.loading.load import load_day
from shelfline.plans.loading.raw_table import add_raw_days
from shelfline.plans.loading.star import write_star
from shelfline.plans.quality.gate import validate_day
from shelfline.schemas import API_PAGE, ARCHIVED_RECORD
from shelfline.scratch import scratch_scope
from shelfline.session import build_session

log = logging.getLogger(__name__)


def _print_json(**values: object) -> None:
    print(json.dumps(values))


def _print_day_results(report: DataFrame) -> bool:
    results = sorted(report.collect())
    for result in results:
        _print_json(**result.asDict())
    return not any(result.status in FAILED_STATUSES for result in results)


def _read_logged_pages(spark: SparkSession, path: str | None) -> DataFrame:
    return (
        spark.read.schema(API_PAGE).parquet(path)
        if path
        else empty_frame(spark, API_PAGE)
    )


def _load_pages(
    spark: SparkSession, config: Config, options: argparse.Namespace
) -> DataFrame:
    if options.pages:
        return _read_logged_pages(spark, options.pages)
    if config.api is None:
        raise ExtractionError("configure an api or pass --pages")
    return fetch_day(spark, config.api, options.date)


def extract(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Fetch a date's pages and land their records in the raw zone."""
    pages = _load_pages(spark, config, options)
    _print_json(
        dt=options.date, landed_rows=extract_day(pages, config.stores.raw, options.date)
    )
    return True


def transform(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Clean a date's raw records and write them to the clean zone."""
    _print_json(
        dt=options.date, clean_rows=transform_day(spark, config.stores, options.date)
    )
    return True


def validate(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Validate a date's clean partition and print one line per check."""
    try:
        report = validate_day(spark, config.stores.clean, options.date, config.checks)
    except QualityError as error:
        report = error.report
    for check in report:
        _print_json(**check.asDict())
    return all(check.success for check in report)


def load(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Load a date's clean partition into the warehouse without validating it."""
    _print_json(
        dt=options.date,
        loaded_rows=load_day(spark, config.stores, options.date, options.mode),
    )
    return True


def daily(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Extract, transform and validate a date, and load it if it passes."""
    pages = _load_pages(spark, config, options)
    return _print_day_results(
        run_day(pages, config.stores, options.date, config.checks)
    )


def resume(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Resume every unfinished date from its last completed stage."""
    pages = _read_logged_pages(spark, options.pages)
    return _print_day_results(resume_days(pages, config.stores, config.checks))


def backfill(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Clean, validate and load a range of dates from the raw archive."""
    archive = spark.read.schema(ARCHIVED_RECORD).parquet(options.archive)
    failures = backfill_days(
        archive, config.stores, options.first, options.last, config.checks
    )
    for day, failed_checks in failures.items():
        _print_json(dt=day, failed_checks=",".join(failed_checks))
    return not any(failures.values())


def compact(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Compact a date's raw files into fewer, larger files."""
    _print_json(
        dt=options.date, n_lines=compact_days(spark, config.stores.raw, [options.date])
    )
    return True


def reconcile(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Compare a date's raw files with its logged pages, and print the fields that differ."""
    pages = _read_logged_pages(spark, options.pages).where(col("dt") == options.date)
    report = compare_with_raw(pages, config.stores.raw).withColumn(
        "differs", is_discrepancy()
    )
    if not (fields := report.collect()):
        raise ExtractionError(f"--pages holds no usable records of {options.date}")
    discrepancies = sorted(field for field in fields if field.differs)
    for field in discrepancies:
        _print_json(**field.asDict())
    return not discrepancies


def tabulate(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Add a date's raw records to the columnar raw table, and print the columns that changed."""
    changed = add_raw_days(
        spark, config.stores.raw, config.stores.raw_table, [options.date]
    )
    _print_json(
        dt=options.date,
        changed_columns={column.name: column.stored_type for column in changed},
    )
    return True


def star(spark: SparkSession, config: Config, options: argparse.Namespace) -> bool:
    """Load a date's warehouse rows into the star schema."""
    warehouse = config.stores.warehouse
    days = [options.date]
    if warehouse is None:
        raise FileNotFoundError("no warehouse is configured")
    warehouse.ensure_table(spark)
    if options.date not in warehouse.days(spark):
        raise FileNotFoundError(f"{warehouse.name} has no rows of {options.date}")
    facts = write_star(warehouse.read(spark, days), config.stores.star, days)
    _print_json(dt=options.date, n_facts=facts.n_rows)
    return True


_OPTIONS = {
    "--date": {
        "type": resolve_batch_date,
        "default": "",
        "help": "default: today in UTC",
    },
    "--pages": {
        "help": "a Parquet log of API pages, to be read instead of the live API"
    },
    "--mode": {
        "choices": ["replace_days", "append"],
        "default": "replace_days",
        "help": "default: replace_days; append doubles a day that is loaded twice",
    },
    "--archive": {"required": True, "help": "the raw archive, as Parquet"},
    "--first": {"help": "the first date; default: the archive's first"},
    "--last": {"help": "the last date; default: the archive's last"},
}
_COMMANDS = {
    daily: ["--date", "--pages"],
    extract: ["--date", "--pages"],
    transform: ["--date"],
    validate: ["--date"],
    load: ["--date", "--mode"],
    resume: ["--pages"],
    backfill: ["--archive", "--first", "--last"],
    compact: ["--date"],
    reconcile: ["--date", "--pages"],
    tabulate: ["--date"],
    star: ["--date"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__)
    parser.add_argument("--config", required=True, help="the deployment's JSON file")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, flags in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    config = Config.load(options.config)
    spark = build_session(config.spark)
    try:
        with scratch_scope(spark):
            return 0 if options.run(spark, config, options) else 1
    except (ExtractionError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
