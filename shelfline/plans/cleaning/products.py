"""Product cleaning rules: flatten, cast, fill defaults, deduplicate, then flag and filter.

Deduplication runs before filtering, so a product is dropped for the day if its top-ranked record
is invalid. Keeping the top-ranked record rather than an arbitrary one makes reruns deterministic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.frames import lower_names
from shelfline.operators.columns import (
    all_non_negative,
    cast_columns,
    fill_defaults,
    flag_threshold,
    flatten_struct,
    parse_dates,
    project_fields,
    add_partition_column,
)
from shelfline.operators.dedup import dedup_by_key
from shelfline.plans.results import flatten_products
from shelfline.plans.snapshots import SNAPSHOT_KEY
from shelfline.schemas import (
    CLEAN_PRODUCT,
    DEFAULT_BRAND,
    DEFAULT_CATEGORY,
    DIMENSIONS,
    MAX_PRICE,
    RAW_RECORD,
    select_fields,
)
from shelfline.sources.clean_zone import VALID_FLAG
from shelfline.sources.tables import read_table

NUMBER_TYPES = {
    "id": "bigint",
    "price": "double",
    "rating": "double",
    "stock": "bigint",
    "weight": "double",
}
DEFAULTS = {"brand": DEFAULT_BRAND, "category": DEFAULT_CATEGORY}
AMOUNTS = ("price", "stock")
PRICE_FLAG = "is_price_reasonable"

TYPED_RECORD = select_fields(
    CLEAN_PRODUCT, *(name for name in CLEAN_PRODUCT.names if name != PRICE_FLAG)
)


def read_numbers(records: DataFrame) -> DataFrame:
    """Cast the top-level numeric columns of raw records, leaving other columns unchanged."""
    column_types = {
        name: dtype for name, dtype in NUMBER_TYPES.items() if name in records.columns
    }
    return cast_columns(records, column_types)


def cast_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten and cast raw records and fill defaults. Requires ``dt``; no rows are dropped."""
    return (
        records.transform(flatten_struct, "dimensions", DIMENSIONS, "double")
        .transform(read_numbers)
        .transform(parse_dates, ["created_at"])
        .transform(fill_defaults, DEFAULTS)
        .select(*TYPED_RECORD.names, *extra_cols)
    )


def is_valid() -> Column:
    """Check that a typed record's price and stock are both non-null and non-negative."""
    return all_non_negative(map(col, AMOUNTS))


def deduplicate_records(typed_records: DataFrame) -> DataFrame:
    """Return one record per day and id, in the clean schema plus an ``is_valid`` flag."""
    return (
        dedup_by_key(typed_records.select(TYPED_RECORD.names), SNAPSHOT_KEY, AMOUNTS)
        .transform(flag_threshold, "price", MAX_PRICE, PRICE_FLAG)
        .select(*CLEAN_PRODUCT.names, is_valid().eqNullSafe(True).alias(VALID_FLAG))
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Clean the raw records of any number of days, with a single shuffle."""
    return deduplicate_records(cast_records(records)).where(VALID_FLAG).drop(VALID_FLAG)


def clean_batch(records: DataFrame, batch_date: str | None = None) -> DataFrame:
    """Clean one date's records from any source, such as JSON read with an inferred schema.

    Fields may be missing or already typed, and their names are case-insensitive. The date defaults
    to today in UTC.
    """
    normalized = lower_names(project_fields(records, RAW_RECORD))
    return clean_records(add_partition_column(normalized, batch_date))


def clean_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaned products for every day in ``raw_products``."""
    return flatten_products(clean_records(read_table(spark, sf_dir, "raw_products")))
