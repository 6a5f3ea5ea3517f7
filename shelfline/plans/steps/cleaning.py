"""Cleaning steps that turn raw records into clean rows, each applied to ``raw_products``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from shelfline.operators import columns
from shelfline.operators.dedup import dedup_by_key
from shelfline.plans.cleaning.products import (
    AMOUNTS,
    DEFAULTS,
    NUMBER_TYPES,
    PRICE_FLAG,
)
from shelfline.plans.snapshots import SNAPSHOT_KEY
from shelfline.schemas import DIMENSIONS, MAX_PRICE
from shelfline.sources.tables import read_table


def _archive(spark: SparkSession, sf_dir: str, *fields: str) -> DataFrame:
    return read_table(spark, sf_dir, "raw_products").select("dt", *fields)


def flat_dimensions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten ``dimensions`` into numeric width, height and depth columns."""
    records = _archive(spark, sf_dir, "id", "dimensions")
    return columns.flatten_struct(records, "dimensions", DIMENSIONS, "double")


def typed_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast id, price, rating, stock and weight to numeric types. Unparseable values become null."""
    return columns.cast_columns(_archive(spark, sf_dir, *NUMBER_TYPES), NUMBER_TYPES)


def creation_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse ``created_at`` as a date. Invalid values become null."""
    return columns.parse_dates(
        _archive(spark, sf_dir, "id", "created_at"), ["created_at"]
    )


def defaulted_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill null categories and brands with their default values."""
    return columns.fill_defaults(
        _archive(spark, sf_dir, "id", "category", "brand"), DEFAULTS
    )


def deduplicated_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate unfiltered numeric rows by day and id, keeping the highest price, then stock."""
    return dedup_by_key(typed_numbers(spark, sf_dir), SNAPSHOT_KEY, AMOUNTS)


def valid_numbers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the numeric columns of records whose price and stock are non-null and non-negative."""
    return columns.filter_non_negative(typed_numbers(spark, sf_dir), AMOUNTS)


def flagged_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's price with a flag for whether it is at most a million."""
    prices = typed_numbers(spark, sf_dir).select("dt", "id", "price")
    return columns.flag_threshold(prices, "price", MAX_PRICE, PRICE_FLAG)


def records_by_landing_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Set ``dt`` to each record's landing date, keeping its batch date as ``batch_dt``."""
    records = _archive(spark, sf_dir, "id", "landed_at").withColumnRenamed(
        "dt", "batch_dt"
    )
    with_landing_date = columns.add_partition_column(
        records, to_date("landed_at").cast("string")
    )
    return with_landing_date.select("dt", "id", "batch_dt")
