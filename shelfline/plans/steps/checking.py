"""Data quality checks, run individually, as a suite, and as a quality gate."""

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import checks
from shelfline.operators.checks import Check, quality_gate, validate_suite
from shelfline.plans.cleaning.products import read_numbers
from shelfline.plans.quality import gate
from shelfline.plans.snapshots import latest_rows
from shelfline.scratch import materialize
from shelfline.sources.tables import read_table


def _run_check_per_raw_day(spark: SparkSession, sf_dir: str, check: Check) -> DataFrame:
    return validate_suite(
        read_numbers(read_table(spark, sf_dir, "raw_products")), [check], ["dt"]
    )


def missing_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each day of ``raw_products`` for missing or unparseable ids."""
    return _run_check_per_raw_day(spark, sf_dir, gate.ID_IS_PRESENT)


def duplicate_id_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each day of ``raw_products`` for duplicate ids."""
    return _run_check_per_raw_day(spark, sf_dir, gate.ID_IS_UNIQUE)


def batch_size_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each day of ``raw_products`` has a row count within the allowed range."""
    return _run_check_per_raw_day(
        spark, sf_dir, checks.row_count(1, gate.MAX_ROWS_PER_DAY)
    )


def price_range_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each day of ``raw_products`` for prices that are NaN, negative or above a million."""
    return _run_check_per_raw_day(spark, sf_dir, gate.PRICE_IS_IN_RANGE)


def category_pattern_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each day of ``raw_products`` for invalid category names."""
    return _run_check_per_raw_day(spark, sf_dir, gate.CATEGORY_IS_VALID)


def staged_day_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all five checks for each day present in ``staged_products``, in a single scan."""
    return validate_suite(
        read_table(spark, sf_dir, "staged_products"), gate.LOAD_CHECKS, ["dt"]
    )


def validated_price_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest prices of ``warehouse_products``, released only if ids and prices are sound."""
    prices = materialize(
        latest_rows(read_table(spark, sf_dir, "warehouse_products"), "price")
    )
    return quality_gate(
        prices, [gate.ID_IS_PRESENT, gate.ID_IS_UNIQUE, gate.PRICE_IS_IN_RANGE]
    )
